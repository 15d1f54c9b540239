"""Score toxicity by comparing each window's compressed size under a toxic and a non-toxic zstandard dictionary.

Toxic documents consist mostly of neutral words, so on raw text random differences between the dictionaries outweigh
the signal. Two steps remove that noise. Words and their stems are hashed to fixed-width codes, which prevents partial
matches. Each dictionary is then trained on its class's text, excluding words with similar frequency in both classes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log1p
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barcast.llm.batches import (
    Words,
    to_binary_array,
    get_bytes_and_offsets,
    iter_text_chunks,
    lengths_to_offsets,
)
from barcast.llm.documents import text_or_empty
from barcast.llm.labelled import sample_labelled_documents
from barcast.llm.quality import sigmoid
from barcast.llm.segments import mix_bits
from barcast.sources.tables import create_literal_df
from barcast.workspace import cached

ORDINARY, TOXIC = 0, 1

# Candidate thresholds for calibration: bytes the toxic dictionary must save on a window before it counts as evidence.
WINDOW_THRESHOLDS = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0)

_STEM_BYTES = 5

# Cap each word's count per document so that one repetitive document cannot make it significant.
_MAX_CODE_OCCURRENCES = 2

# Prepended to every window. Otherwise zstandard stores a window uncompressed when it has only one or two matches.
_PRIMER = bytes(24)

_MIN_SAMPLES = 16
_NUM_MINHASHES = 3
_CALIBRATION_STEPS = 300


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_rows`` labelled documents are used, and ``dictionary_rows`` per dictionary.

    A word is associated with a class if it is at least ``min_lift`` times as frequent there. Toxic words also need a
    log-likelihood ratio of at least ``min_significance``. A window holds ``window_codes`` words and stems.
    """

    max_rows: int = 20_000
    dictionary_rows: int = 2_000
    dictionary_bytes: int = 32_768
    min_lift: float = 10.0
    min_significance: float = 12.0
    window_codes: int = 28


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic dictionaries, with the calibration that maps compressed size differences to a score.

    A text's evidence is the maximum number of bytes the toxic dictionary saves over consecutive windows, less
    ``window_threshold`` per window. ``weights`` map (1, log1p(evidence), log1p(evidence per window)) to log odds.
    """

    dictionaries: tuple[bytes, bytes]
    window_codes: int
    window_threshold: float
    weights: tuple[float, float, float]

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic based on all its windows, without a shuffle.

        A null or empty text has no evidence and scores like a non-toxic one. Identical texts get the same score. Other
        columns pass through, except that an existing ``score`` is overwritten.
        """
        evidence = _compute_evidence(
            text_or_empty(),
            self.dictionaries,
            self.window_codes,
            [self.window_threshold],
        )[0]
        log_odds = sum(weight * evidence[i] for i, weight in enumerate(self.weights))
        return docs.withColumn("score", 0.5 + 0.5 * F.tanh(log_odds / 2))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model to predict a 0/1 column of ``labels``; see ``sample_labelled_documents`` for which rows are used.

    Thresholds are calibrated on a held-out third of the sample, with dictionaries trained on the rest. The final
    dictionaries use the full sample. Near duplicates count once. Without toxic rows, every score is below 0.5.
    """

    @F.arrow_udf("codes array<long>, sketch array<long>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        encoded_texts = [
            codes for chunk in iter_text_chunks(texts) for codes in encode_words(chunk)
        ]
        columns = [
            pa.array(map(func, encoded_texts), pa.list_(pa.int64()))
            for func in (_cap_code_occurrences, _compute_minhashes)
        ]
        return pa.StructArray.from_arrays(columns, ["codes", "sketch"])

    sample = sample_labelled_documents(
        docs, labels, label_col, settings.max_rows
    ).withColumn("spelt", encode_udf("text"))
    with cached(sample.select("text", "label", "draw", "spelt.*")) as sample:
        examples = _deduplicate_sample(sample)
        is_holdout = F.pmod("draw", F.lit(3)) == 0
        calibration_dictionaries = _train_class_dictionaries(
            examples.filter(~is_holdout), settings
        )
        evidence = _compute_evidence(
            F.col("text"),
            calibration_dictionaries,
            settings.window_codes,
            WINDOW_THRESHOLDS,
        ).alias("evidence")
        holdout_rows = sorted(
            examples.filter(is_holdout).select("draw", "label", evidence).collect()
        )
        dictionaries = _train_class_dictionaries(examples, settings)

    holdout_labels = np.array([row.label for row in holdout_rows])
    evidence = np.array([row.evidence for row in holdout_rows]).reshape(
        len(holdout_rows), len(WINDOW_THRESHOLDS), 3
    )
    fits = [
        (*_fit_platt_scaling(evidence[:, i], holdout_labels), threshold)
        for i, threshold in enumerate(WINDOW_THRESHOLDS)
    ]
    _, weights, threshold = min(fits)
    return ToxicityModel(dictionaries, settings.window_codes, threshold, weights)


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as 64-bit hash codes of its lowercased words, preceding longer words with their stem's code."""
    data, offsets = get_bytes_and_offsets(texts)
    without_punctuation = data.tobytes().translate(
        bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
    )
    words = Words.of(
        to_binary_array(without_punctuation, np.diff(offsets)).view(pa.string())
    )
    lowercase_words = pc.utf8_lower(words.vocabulary).cast(pa.binary())
    stems = pc.binary_slice(lowercase_words, 0, _STEM_BYTES).dictionary_encode()

    def hash_values(values: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(xxh64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64
        )

    hash_pairs = np.column_stack(
        [
            mix_bits(hash_values(stems.dictionary))[stems.indices.to_numpy()],
            hash_values(lowercase_words),
        ]
    )
    emit_mask = np.ones((len(words.codes), 2), bool)
    emit_mask[:, 0] = (pc.binary_length(lowercase_words).to_numpy() > _STEM_BYTES)[
        words.codes
    ]
    ends = lengths_to_offsets(words.total() + words.total(emit_mask[:, 0]))[1:-1]
    return np.split(
        hash_pairs.take(words.codes, axis=0)[emit_mask].view(np.int64), ends
    )


def _cap_code_occurrences(codes: np.ndarray) -> np.ndarray:
    order = np.argsort(codes, kind="stable")
    return np.delete(
        codes,
        order[_MAX_CODE_OCCURRENCES:][
            codes[order[_MAX_CODE_OCCURRENCES:]]
            == codes[order[:-_MAX_CODE_OCCURRENCES]]
        ],
    )


def _compute_minhashes(codes: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature over shingles of eight codes."""
    hashes = np.append(codes, np.zeros(max(8 - len(codes), 0), np.int64)).view(
        np.uint64
    )
    signature = []
    for step in (1, 2, 4):
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
    for _ in range(_NUM_MINHASHES):
        hashes = mix_bits(hashes)
        signature.append(hashes.min())
    return np.array(signature).view(np.int64)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep rows that rank first in all their MinHash buckets. Duplicates would make rare words look significant."""
    minhashes = sample.select("label", "draw", F.posexplode("sketch"))
    first_rank_counts = (
        minhashes.groupBy("label", "pos", "col")
        .agg(F.min("draw").alias("draw"))
        .groupBy("draw")
        .count()
    )
    # Safe to broadcast because the sample size is bounded.
    return sample.join(
        F.broadcast(first_rank_counts.filter(F.col("count") == _NUM_MINHASHES)),
        "draw",
        "left_semi",
    )


def _train_class_dictionaries(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[bytes, bytes]:
    significant_codes = _select_significant_codes(examples, settings)
    occurrences = examples.select("label", "draw", F.explode("codes").alias("code"))
    occurrences = occurrences.join(F.broadcast(significant_codes), ["label", "code"])
    samples = occurrences.groupBy("label", "draw").agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )
    with cached(samples):
        class_samples = [
            samples.filter(F.col("label") == label).orderBy("draw")
            for label in (ORDINARY, TOXIC)
        ]
        code_columns = [
            df.limit(settings.dictionary_rows).toArrow()["codes"]
            for df in class_samples
        ]
    return tuple(
        _train_dictionary(
            [codes.values.to_numpy() for codes in column], settings.dictionary_bytes
        )
        for column in code_columns
    )


def _select_significant_codes(
    examples: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return the top codes per ``label``: toxic codes that meet the thresholds, and up to as many non-toxic codes."""
    class_totals = dict(examples.groupBy("label").agg(F.sum(F.size("codes"))).collect())
    toxic_prior = (class_totals.get(TOXIC, 0) + 1) / (sum(class_totals.values()) + 2)
    occurrences = examples.select("label", F.explode("codes").alias("code"))
    counts = occurrences.groupBy("code").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("uses")
    )
    is_toxic = F.col("toxic") > toxic_prior * F.col("uses")
    class_count = F.when(is_toxic, F.col("toxic")).otherwise(
        F.col("uses") - F.col("toxic")
    )
    class_prior = F.when(is_toxic, toxic_prior).otherwise(1 - toxic_prior)
    other_count = F.col("uses") - class_count
    significance = sum(
        F.zeroifnull(observed * F.log(observed / F.col("uses") / prior))
        for observed, prior in (
            (class_count, class_prior),
            (other_count, 1 - class_prior),
        )
    )
    candidates = counts.filter(
        class_count / class_prior >= settings.min_lift * other_count / (1 - class_prior)
    )
    candidates = candidates.select(
        is_toxic.cast("int").alias("label"), "code", significance.alias("significance")
    )
    with cached(candidates):
        ranked = candidates.orderBy(F.desc("significance"), "code")
        significant = ranked.filter(F.col("significance") >= settings.min_significance)
        toxic_rows = significant.filter(F.col("label") == TOXIC).take(
            settings.dictionary_bytes // 8
        )
        non_toxic_rows = ranked.filter(F.col("label") == ORDINARY).take(len(toxic_rows))
    return create_literal_df(
        examples.sparkSession,
        [row[:2] for row in toxic_rows + non_toxic_rows],
        "label int, code long",
    )


def _train_dictionary(samples: list[np.ndarray], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, falling back to the concatenated samples if there are too few."""
    chunks = [
        codes[start : start + 32].tobytes()
        for codes in samples
        for start in range(0, len(codes), 32)
    ]
    if len(chunks) < _MIN_SAMPLES:
        return b"".join(chunks)[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes, chunks, k=64, d=8, split_point=1.0
    ).as_bytes()


def _compute_evidence(
    text: Column,
    dictionaries: tuple[bytes, bytes],
    window_codes: int,
    thresholds: list[float],
) -> Column:
    """Compute the model's three input features for each threshold."""

    @F.arrow_udf("array<array<double>>")
    def evidence_udf(texts: pa.Array) -> pa.Array:
        compress_non_toxic, compress_toxic = _build_compressors(dictionaries)
        window_bytes = 8 * window_codes
        threshold_array = np.array(thresholds)[:, None]
        features = []
        for codes in (
            codes for chunk in iter_text_chunks(texts) for codes in encode_words(chunk)
        ):
            data = codes.tobytes()
            windows = (
                _PRIMER + data[start : start + window_bytes]
                for start in range(0, len(data), window_bytes)
            )
            cumulative_gains = np.cumsum(
                [
                    0,
                    *(
                        len(compress_non_toxic(window)) - len(compress_toxic(window))
                        for window in windows
                    ),
                ]
            )
            net_gains = cumulative_gains - threshold_array * np.arange(
                len(cumulative_gains)
            )
            max_subarray_gains = (
                net_gains - np.minimum.accumulate(net_gains, axis=1)
            ).max(axis=1)
            features.append(
                [
                    [1.0, log1p(gain), log1p(gain / len(cumulative_gains))]
                    for gain in max_subarray_gains
                ]
            )
        return pa.array(features, pa.list_(pa.list_(pa.float64())))

    return evidence_udf(text)


def _build_compressors(
    dictionaries: tuple[bytes, bytes],
) -> Iterator[Callable[[bytes], bytes]]:
    """Yield one compressor per dictionary, identical except for the content they can match.

    A dictionary's entropy tables would bias every window's compressed size, and its size affects how zstandard
    searches. Dictionaries are therefore loaded as raw content and padded to the same length.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=17,
        chain_log=16,
        search_log=3,
        write_dict_id=False,
    )
    for dictionary in dictionaries:
        padded = dictionary.rjust(max(map(len, dictionaries)) + 8, b"\xff")
        raw_dictionary = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        yield zstandard.ZstdCompressor(
            dict_data=raw_dictionary, compression_params=parameters
        ).compress


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Return the log loss and weights of a logistic fit to Platt's smoothed targets. Evidence weights are non-negative."""
    if not labels.any():
        return 0.0, (-log1p(len(labels) + 1), 0.0, 0.0)
    targets = np.where(
        labels,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )
    # This upper bound on the curvature ensures that every coordinate descent step lowers the loss.
    weights = np.zeros(3)
    curvatures = np.square(evidence).sum(axis=0) / 4 + 1e-9
    for _ in range(_CALIBRATION_STEPS):
        for i, column in enumerate(evidence.T):
            weights[i] -= (
                column @ (sigmoid(evidence @ weights) - targets) / curvatures[i]
            )
            weights[1:] = np.maximum(weights[1:], 0)
    log_odds = evidence @ weights
    return float(np.sum(np.logaddexp(0, log_odds) - targets * log_odds)), tuple(
        weights.tolist()
    )
