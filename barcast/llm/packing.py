"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, pieces, and attention cost, which is the sum of the squared piece lengths
when attention stays within a piece. Pieces are processed in descending length order. Each is assigned to the sequence
with the smallest resulting weighted residual norm, among those that satisfy all three limits (Panigrahy et al., 2011).
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.dealing import Dealing
from barcast.llm.documents import text_or_empty
from barcast.llm.prefix_sums import with_exclusive_prefix_sum
from barcast.operators.joins import lookup_join
from barcast.workspace import checkpoint_df

# Approximate number of pieces that one task packs at a time.
POOL_PIECES = 32_768


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight of each capacity-normalised residual in the best-fit norm."""

    tokens: int = 2048
    pieces: int = 256
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if min(self.tokens, self.pieces, self.attention) < 1 or min(self.weights) < 0:
            raise ValueError(
                "Capacities must be positive and weights must not be negative"
            )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, isqrt(self.attention))


def plan_pools(
    docs: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = POOL_PIECES,
) -> Dealing:
    """Plan pools of at most about ``pool_pieces`` pieces, using byte length as an upper bound on the token count."""
    return Dealing.of(
        docs,
        F.floor(F.octet_length(text_or_empty()) / capacity.longest_piece) + 1,
        pool_pieces,
    )


def pack_pieces(
    pieces: DataFrame, pools: Dealing, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. The pieces of a sequence are contiguous.

    Pieces need a ``doc_id`` and a ``length`` from 1 to ``capacity.longest_piece``. They are hash-partitioned into
    ``pools`` on all columns, so every pool has the corpus's length distribution. Each pool is packed independently,
    and the partially filled sequences of all pools are then repacked together. Ties go to the earlier sequence and
    equal lengths are ordered by the hash, so the result does not depend on row order.

    Each duplicate row gets its own position, and heavily duplicated rows are spread across pools. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through, including nulls. Empty input
    returns no rows.
    """
    items = pieces.drop("sequence_id", "offset").select(
        "doc_id", F.struct("*").alias("item")
    )
    # Checkpoint because `folded` scans its input twice and tokenizing is expensive.
    items = pools.unfolded(
        pools.folded(checkpoint_df(items) if pools.crowded_marks else items)
    )
    items = items.select(
        "item",
        "item.length",
        F.xxhash64("item", F.expr("nullif(copy, 0)")).alias("draw"),
    )
    schema = (
        StructType([items.schema["item"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        order = np.lexsort([pool["draw"].to_numpy(), -lengths])
        assignments = np.empty((len(order), 2), np.int64)
        assignments[order] = pack_best_fit(lengths[order].tolist(), capacity)
        sequence_ids = assignments[:, 0] * pools.parts + key[0].as_py()
        return pa.table(
            {
                "item": pool["item"],
                "sequence_id": sequence_ids,
                "offset": assignments[:, 1],
            }
        )

    packed = items.groupBy(F.pmod("draw", F.lit(pools.parts))).applyInArrow(
        pack_pool, schema
    )
    if pools.parts == 1:
        return packed.select("item.*", "sequence_id", "offset")

    packed = checkpoint_df(packed).withColumn(
        "place", F.col("sequence_id") * capacity.tokens + F.col("offset")
    )
    repacked = _repack_partial_sequences(
        packed.select("place", "item.length", "sequence_id", "offset"), capacity
    )
    reassignments = repacked.select(
        "place", F.struct("sequence_id", "offset").alias("moved")
    )
    assignment_cols = [
        F.coalesce(f"moved.{name}", name).alias(name)
        for name in ("sequence_id", "offset")
    ]
    return lookup_join(packed, reassignments, ["place"], how="left").select(
        "item.*", *assignment_cols
    )


def _repack_partial_sequences(
    assignments: DataFrame, capacity: SequenceCapacity
) -> DataFrame:
    """Repack partially filled sequences and return each piece's final assignment, keyed by its original ``place``.

    Whole sequences are grouped into pools in ascending token count, and a pool's new packing is used only if it needs
    fewer sequences. This repeats until they all fit in one pool or a pass no longer reduces the sequence count.
    """
    has_capacity = (F.col("tokens") < capacity.tokens) & (
        F.col("pieces") < capacity.pieces
    )
    columns = assignments.columns

    def aggregate_by_sequence(df: DataFrame) -> DataFrame:
        piece_list = F.collect_list(F.struct(*columns)).alias("held")
        return df.groupBy("sequence_id").agg(
            F.sum("length").alias("tokens"), F.count("*").alias("pieces"), piece_list
        )

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.select(columns).sort_by(
            [("length", "descending"), ("place", "ascending")]
        )
        sequence_ids = np.unique(pool["sequence_id"].to_numpy())
        sequence_indices, offsets = np.array(
            pack_best_fit(pool["length"].to_pylist(), capacity), np.int64
        ).T
        if sequence_indices.max() + 1 >= len(sequence_ids):
            return pool
        return pa.table(
            [pool["place"], pool["length"], sequence_ids[sequence_indices], offsets],
            columns,
        )

    sequences = checkpoint_df(aggregate_by_sequence(assignments).filter(has_capacity))
    while True:
        sequence_count, repack_piece_count = sequences.agg(
            F.count("*"), F.sum(F.when(has_capacity, F.col("pieces")))
        ).first()
        partial_sequences = sequences.filter(has_capacity).withColumn("one", F.lit(1))
        with_prefix_sums = with_exclusive_prefix_sum(
            partial_sequences, "one", ["tokens", "sequence_id"], "pieces"
        )
        pooled = with_prefix_sums.select(
            F.floor(F.col("before") / POOL_PIECES).alias("pool"), F.inline("held")
        )
        repacked = aggregate_by_sequence(
            pooled.groupBy("pool").applyInArrow(repack_pool, assignments.schema)
        )
        sequences = checkpoint_df(sequences.filter(~has_capacity).unionByName(repacked))
        if (
            repack_piece_count or 0
        ) <= POOL_PIECES or sequences.count() == sequence_count:
            return sequences.select(F.inline("held"))


def pack_best_fit(
    lengths: list[int], capacity: SequenceCapacity
) -> list[tuple[int, int]]:
    """Pack pieces by best fit in the given order and return the sequence index and offset of each."""
    limits = np.array([capacity.tokens, capacity.pieces, capacity.attention], np.int64)
    scales = np.array(capacity.weights) / limits.astype(float) ** 2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_count, assignments = 0, []
    for length in lengths:
        if not 1 <= length <= capacity.longest_piece:
            raise ValueError(f"A piece of {length} tokens fits no sequence")
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(residuals[0, :sequence_count] >= length)
        remaining = residuals[:, candidates] - demand
        norms = np.where(
            remaining.min(axis=0) >= 0,
            scales @ np.square(remaining, dtype=float),
            np.inf,
        )
        if norms.min(initial=np.inf) < np.inf:
            sequence_index = candidates[norms.argmin()]
        else:
            sequence_index = sequence_count
            sequence_count = sequence_count + 1
        assignments.append(
            (sequence_index, capacity.tokens - residuals[0, sequence_index])
        )
        residuals[:, sequence_index] -= demand[:, 0]
    return assignments


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
