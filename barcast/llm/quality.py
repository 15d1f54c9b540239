"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barcast.llm.batches import (
    Words,
    get_bytes_and_offsets,
    iter_text_chunks,
    run_start_mask,
)
from barcast.llm.documents import text_or_empty
from barcast.llm.labelled import sample_labelled_documents
from barcast.llm.segments import mix_bits
from barcast.workspace import cached

_FEATURE_DTYPE = np.dtype([("index", "<u4"), ("value", "<f4")])

# Number of values per range when averaging the shards' optimiser states.
_VALUES_PER_RANGE = 16_384


@dataclass(frozen=True)
class QualitySettings:
    """Feature hashing and training hyperparameters.

    Training uses at most ``max_rows`` labelled documents, partitioned into ``shards``. In each of the ``epochs``,
    every shard starts from the shared state and makes one update per document, and the states are then averaged.
    ``alpha`` and ``beta`` set the per-feature learning rates, and ``l1`` and ``l2`` the regularisation strengths.
    """

    hash_bits: int = 18
    max_ngram: int = 2
    max_rows: int = 20_000
    shards: int = 4
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one weight per hash bucket, followed by the intercept. Most weights are zero."""

    weights: np.ndarray
    settings: QualitySettings

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 predicted from the full text alone, without a shuffle.

        Null text is scored as empty, and identical texts get identical scores. An existing ``score`` column is
        overwritten; other columns pass through.
        """
        return docs.withColumn("score", self._scorer(docs)(text_or_empty()))

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self._scorer(docs)(text_or_empty()) >= threshold)

    def _scorer(self, docs: DataFrame):
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        settings = self.settings

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            margins = []
            for chunk in iter_text_chunks(texts):
                rows, indices, values = hash_ngram_features(chunk, settings)
                margins.append(
                    np.bincount(rows, broadcast_weights.value[indices] * values)
                )
            return pa.array(sigmoid(np.concatenate(margins)))

        return score


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a text classifier on a 0/1 column of ``labels``; see ``sample_labelled_documents`` for row selection.

    The model does not depend on row order. With no labelled rows, every text scores 0.5.
    """

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in iter_text_chunks(texts)
                for row in _serialize_features(chunk, settings)
            ],
            pa.binary(),
        )

    sample = sample_labelled_documents(docs, labels, label_col, settings.max_rows)
    shards = sample.repartitionById(
        settings.shards, F.pmod("draw", F.lit(settings.shards)).cast("int")
    )
    examples = shards.sortWithinPartitions("draw").select(
        "label", extract_features("text").alias("features")
    )
    state = np.zeros((2, (1 << settings.hash_bits) + 1))
    with cached(examples):
        for _ in range(settings.epochs):
            state = _train_epoch(examples, state, settings)
    return QualityModel(_compute_ftrl_weights(*state, settings), settings)


def hash_ngram_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in COO format (row, index, value), sorted by row.

    N-grams are built from words and from word shapes, which generalise to words unseen in training. Counts are
    square-root scaled and L2-normalised. The last index is the intercept, with the value 1.
    """
    words = Words.of(texts)
    feature_count = (1 << settings.hash_bits) + 1
    word_hashes = np.fromiter(
        map(xxh64_intdigest, words.vocabulary.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )
    flat_indices = [np.arange(1, len(texts) + 1) * feature_count - 1]
    for tokens in (word_hashes[words.codes], _compute_word_shapes(words)):
        ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(settings.max_ngram):
            ngram_hashes = mix_bits(ngram_hashes[:-1] + tokens[offset:])
            text_ids = words.owners[offset:]
            indices = (ngram_hashes >> np.uint64(64 - settings.hash_bits)).astype(
                np.int64
            )
            flat_indices.append(
                (text_ids * feature_count + indices)[
                    text_ids == words.owners[: len(text_ids)]
                ]
            )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    rows, indices = np.divmod(flat_indices[run_starts], feature_count)
    counts = np.diff(run_starts, append=len(flat_indices))
    values = np.sqrt(counts / np.maximum(np.bincount(rows, counts) - 1, 1)[rows])
    return rows, indices, np.where(indices == feature_count - 1, 1.0, values)


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first and last character classes and whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("09", "AZ", "az"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    shapes = (
        char_classes[data[offsets[:-1]]] * 256 + char_classes[data[offsets[1:] - 1]]
    )
    return shapes[words.codes] * 2 + words.echoes() + 1


def _serialize_features(texts: pa.Array, settings: QualitySettings) -> list[bytes]:
    rows, indices, values = hash_ngram_features(texts, settings)
    features = np.rec.fromarrays([indices, values], _FEATURE_DTYPE)
    return [
        vector.tobytes()
        for vector in np.split(features, np.flatnonzero(run_start_mask(rows))[1:])
    ]


def _compute_ftrl_weights(
    grad_sums: np.ndarray, grad_sq_sums: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Return the FTRL weights that minimise the accumulated linear losses plus the regularisation penalties."""
    thresholded = np.clip(grad_sums, -settings.l1, settings.l1) - grad_sums
    return thresholded / (
        (settings.beta + np.sqrt(grad_sq_sums)) / settings.alpha + settings.l2
    )


def _apply_ftrl_update(
    state: np.ndarray, features: np.ndarray, label: int, settings: QualitySettings
) -> None:
    indices = features["index"].astype(np.intp)
    values = features["value"].astype(float)
    grad_sums = state[0, indices]
    grad_sq_sums = state[1, indices]
    weights = _compute_ftrl_weights(grad_sums, grad_sq_sums, settings)
    gradient = (sigmoid(np.sum(weights * values)) - label) * values
    state[1, indices] = new_sq_sums = grad_sq_sums + gradient**2
    state[0, indices] = (
        grad_sums
        + gradient
        - (np.sqrt(new_sq_sums) - np.sqrt(grad_sq_sums)) / settings.alpha * weights
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        example_count = 0
        for batch in batches:
            for label, features in zip(
                batch["label"].to_pylist(), batch["features"], strict=True
            ):
                _apply_ftrl_update(
                    local_state,
                    np.frombuffer(features.as_buffer(), _FEATURE_DTYPE),
                    label,
                    settings,
                )
            example_count += len(batch)
        shard_id = TaskContext.get().partitionId()
        flat_state = local_state.ravel()
        for start in range(
            0, len(flat_state) if example_count else 0, _VALUES_PER_RANGE
        ):
            payload = flat_state[start : start + _VALUES_PER_RANGE].tobytes()
            yield pa.record_batch(
                {
                    "start": [start],
                    "shard": [shard_id],
                    "seen": [example_count],
                    "numbers": [payload],
                }
            )

    def average_states(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard").to_pydict()
        mean = np.average(
            list(map(np.frombuffer, shards["numbers"])), axis=0, weights=shards["seen"]
        )
        return pa.table({"start": shards["start"][:1], "numbers": [mean.tobytes()]})

    # Average on the executors so the driver collects a single state, in small chunks, regardless of the shard count.
    ranges = examples.mapInArrow(
        train_shard, "start long, shard long, seen long, numbers binary"
    ).groupBy("start")
    averaged = state.flatten()
    for start, mean_bytes in ranges.applyInArrow(
        average_states, "start long, numbers binary"
    ).collect():
        averaged[start : start + _VALUES_PER_RANGE] = np.frombuffer(mean_bytes)
    broadcast_state.destroy()
    return averaged.reshape(state.shape)
