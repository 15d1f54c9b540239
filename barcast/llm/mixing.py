"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit within its target. The remainder is sampled in order of
exponential keys divided by each document's quality weight, so higher-quality documents tend to be selected first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import Words, iter_text_chunks
from barcast.llm.documents import document_key, text_or_empty, join_decisions
from barcast.llm.prefix_sums import with_exclusive_prefix_sum
from barcast.llm.repetition import SYMBOLS
from barcast.operators.joins import lookup_join
from barcast.workspace import checkpoint_df

# Lower bound on quality weights, so every document has a chance of being sampled.
MIN_QUALITY = 0.01


@dataclass(frozen=True)
class MixConfig:
    """Target composition of a source mix, measured in words.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list assigned round-robin to
    sources in code point order, nulls last. The total target is ``budget`` times the corpus size. Each source is
    capped at ``max_epochs`` times its size, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row to include in the mix. ``docs`` must have a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``quality`` and
    ``copies``. Documents are never split, so a source misses its target by at most half a document. ``quality``
    defaults to the fraction of words that contain no markup symbol and do not repeat the previous word; null, NaN and
    values below ``MIN_QUALITY`` are set to ``MIN_QUALITY``. Sampling keys are row hashes, so results are deterministic
    regardless of partitioning.

    Null is treated as a separate source. Null or empty text has size 0, and a source with only such texts contributes
    nothing. Duplicate rows are all counted and sampled together, but only as many as fit the target are included.
    Other columns are ignored.
    """
    allocations = _allocate_epochs(docs, config, quality).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    )
    allocations = allocations.withColumn(
        "copies", F.col("epochs") + (F.col("row") <= F.col("extra_rows")).cast("long")
    )
    return allocations.select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "quality",
        "copies",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Build the mix by emitting each row, with all its columns, as many times as ``plan_mix`` specifies."""
    allocations = checkpoint_df(
        _allocate_epochs(docs, config, quality).select(
            "key", "rows", "epochs", "extra_rows"
        )
    )
    all_rows_fit = F.col("extra_rows") == F.col("rows")
    copy_counts = allocations.select(
        "key", (F.col("epochs") + all_rows_fit.cast("long")).alias("copies")
    ).filter("copies > 0")
    selected_docs = join_decisions(docs, document_key("source"), copy_counts)
    mixed_docs = selected_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document")
    partial_allocations = allocations.filter(
        (F.col("extra_rows") > 0) & ~all_rows_fit
    ).select("key", "extra_rows")
    if not partial_allocations.isEmpty():
        mixed_docs = mixed_docs.union(
            _select_extra_rows(
                join_decisions(docs, document_key("source"), partial_allocations)
            )
        )
    return mixed_docs.select("document.*")


def _select_extra_rows(df: DataFrame) -> DataFrame:
    """Select the first ``extra_rows`` documents per key, ordered by hash because their other columns may differ."""
    row_hash = F.xxhash64(F.col("document").cast("string"))
    df = checkpoint_df(
        df.withColumns(
            {
                "variant": row_hash,
                "row": F.monotonically_increasing_id(),
                "one": F.lit(1),
            }
        )
    )
    return (
        with_exclusive_prefix_sum(df, "key", ["variant", "row"], "one")
        .filter("before < extra_rows")
        .select("document")
    )


def _allocate_epochs(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    """Compute each sampling unit's full ``epochs`` and ``extra_rows`` (rows that more than half fit the remainder)."""
    units = checkpoint_df(_build_sampling_units(docs, quality))
    targets = _compute_source_targets(
        checkpoint_df(units.groupBy("origin").agg(F.sum("words").alias("source_size"))),
        config,
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "key"), 12) + 0.5
    ) / 2.0**52
    keyed_units = units.withColumn("draw", -F.log(uniform) / F.col("quality"))
    ranked_units = lookup_join(
        with_exclusive_prefix_sum(keyed_units, "origin", ["draw", "key"], "words"),
        targets,
        ["origin"],
        ["key"],
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = F.col("target") - epochs * F.col("source_size") - F.col("before")
    extra_rows = F.least(F.ceil(F.try_divide(remaining_words, "size") - 0.5), "rows")
    return ranked_units.withColumns(
        {
            "epochs": epochs,
            "extra_rows": F.when(remaining_words > 0, extra_rows).otherwise(0),
        }
    )


def _build_sampling_units(docs: DataFrame, quality: Column | None) -> DataFrame:
    """Return one narrow row per distinct document. ``origin`` wraps its source in a non-null join key."""

    @F.arrow_udf("size long, plain_share double")
    def word_stats_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_word_stats(Words.of(chunk)) for chunk in iter_text_chunks(texts)]
        )

    source = F.col("source").cast("string")
    word_stats = word_stats_udf(text_or_empty())
    weight = F.nanvl(
        (word_stats.plain_share if quality is None else quality).cast("double"),
        F.lit(0.0),
    )
    doc_stats = docs.select(
        document_key("source"),
        F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
            "origin"
        ),
        word_stats["size"].alias("size"),
        F.greatest(weight, F.lit(MIN_QUALITY)).alias("quality"),
    )
    return doc_stats.groupBy("key", "origin", "size").agg(
        F.max("quality").alias("quality"),
        F.count("*").alias("rows"),
        F.sum("size").alias("words"),
    )


def _compute_word_stats(words: Words) -> pa.StructArray:
    has_symbol = pc.match_substring_regex(words.vocabulary, f"[{SYMBOLS}]").to_numpy(
        zero_copy_only=False
    )
    word_counts = words.total()
    plain_counts = words.total(~has_symbol[words.codes] & ~words.echoes())
    return pa.StructArray.from_arrays(
        [word_counts, plain_counts / np.maximum(word_counts, 1)],
        ["size", "plain_share"],
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked_sources = with_exclusive_prefix_sum(
        sources.withColumn("one", F.lit(1)), "one", ["origin"], "one"
    )
    round_robin_weight = F.array(*[F.lit(float(weight)) for weight in weights])[
        (F.col("before") % len(weights)).cast("int")
    ]
    return ranked_sources.select(*sources.columns, round_robin_weight.alias("weight"))


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources cover the shortfall."""
    sources = checkpoint_df(_assign_source_weights(sources, config.weights))
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(weight * words_per_weight, cap.cast("double")).alias("target"),
            )
        words_per_weight = (
            config.budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count
