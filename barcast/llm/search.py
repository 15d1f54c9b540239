"""Exact top-k inner product search over vector-approximation (VA) files (Weber, Schek and Blott, 1998).

Vectors are partitioned into files of bounded size. Each file stores the quantisation cell index of every component
alongside the exact vectors. A search first scans the cells to bound every score, then scores exact vectors in
descending order of upper bound until no remaining candidate can change the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.dealing import Dealing
from barcast.workspace import checkpoint_df

_VA_FILE_SCHEMA = (
    "file long, ids binary, lows binary, highs binary, cells binary, vectors binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"

# Number of queries whose score bounds are held in memory at once.
_QUERY_BATCH_SIZE = 128

_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``; return null if the vector or a component is null, NaN or infinite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class VectorIndex:
    """An index of up to ``file_count`` VA-files, one per row of ``files``, which can be saved as Parquet and reused."""

    files: DataFrame
    file_count: int

    @staticmethod
    def of(vectors: DataFrame, bits: int = 6, file_rows: int = 8192) -> "VectorIndex":
        """Index every row with a ``vec_id`` and an integer ``vector``, using ``2 ** bits`` cells per dimension.

        Files have about ``file_rows`` rows, even if an id or an entire row is heavily duplicated. Rows with a null
        id, vector or component are skipped. Other columns are ignored.
        """
        if not 1 <= bits <= 8:
            raise ValueError("A cell number has 1 to 8 bits")
        partitioned, file_count = _partition_vectors(vectors, "file", file_rows)
        files = partitioned.groupBy("file").applyInArrow(
            lambda rows: _build_va_file(rows, bits), _VA_FILE_SCHEMA
        )
        return VectorIndex(checkpoint_df(files), file_count)

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return the ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed rows and are cogrouped with each file in blocks of about
        ``block_rows``. ``exclude_self`` skips vectors with the query's own id. Ties go to the smaller id, and all
        candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded, and scores are clamped
        to the int64 range. Duplicate indexed rows are all candidates, while queries are deduplicated. The result is
        empty if either input is empty.
        """
        query_blocks, block_count = _partition_vectors(
            queries.select("vec_id", "vector").distinct(), "block", block_rows
        )
        query_blocks = query_blocks.withColumn(
            "file", _explode_range(self.file_count)
        ).groupBy("file", "block")
        files = self.files.withColumn("block", _explode_range(block_count)).groupBy(
            "file", "block"
        )
        hits = files.cogroup(query_blocks).applyInArrow(
            lambda file, block: _search_va_file(file, block, k, exclude_self),
            _HITS_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    valid_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    valid_df = valid_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    plan = Dealing.of(valid_df, F.lit(1), rows_per_partition, "vec_id")
    partition_id = F.pmod(F.xxhash64("vec_id", "vector", "copy"), F.lit(plan.parts))
    return (
        plan.unfolded(plan.folded(valid_df))
        .withColumn(partition_col, partition_id)
        .drop("copy"),
        plan.parts,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_va_file(rows: pa.Table, bits: int) -> pa.Table:
    """Build one VA-file. Cells are equal-frequency bins per dimension, bounded by their minimum and maximum values."""
    rows = rows.sort_by("vec_id")
    vectors = _to_padded_matrix(rows["vector"], 1)
    cell_count = 1 << bits
    cells = np.empty(vectors.shape, np.uint8)
    lows, highs = np.empty((2, vectors.shape[1], cell_count))
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        bin_edges = sorted_values[np.arange(cell_count) * len(values) // cell_count]
        cells[:, dimension] = np.searchsorted(bin_edges, values, "right") - 1
        lows[dimension] = bin_edges
        highs[dimension] = sorted_values[
            np.append(np.searchsorted(sorted_values, bin_edges[1:]), len(values)) - 1
        ]
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "lows": lows,
        "highs": highs,
        "cells": cells,
        "vectors": vectors,
    }
    return pa.table(
        {"file": rows["file"][:1]}
        | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _search_va_file(
    file: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(file) and len(block):
        (record,) = file.to_pylist()
        ids = np.frombuffer(record["ids"], np.int64)
        vectors = np.frombuffer(record["vectors"], np.int64).reshape(len(ids), -1)
        width = vectors.shape[1]
        cells = (
            np.arange(width),
            np.frombuffer(record["cells"], np.uint8).reshape(vectors.shape),
        )
        lows, highs = (
            np.frombuffer(record[bound]).reshape(width, -1)[cells]
            for bound in ("lows", "highs")
        )
        queries = _to_padded_matrix(block["vector"], width)[:, :width]
        for query_id, query, (lower, upper) in zip(
            block["vec_id"].to_pylist(),
            queries,
            _iter_score_bounds(queries, lows, highs),
        ):
            rows = (
                np.flatnonzero(ids != query_id) if exclude_self else np.arange(len(ids))
            )
            top_rows, scores = _refine_top_k(
                query, vectors, rows, lower[rows], upper[rows], k
            )
            hits.append(
                np.array([np.full(len(top_rows), query_id), ids[top_rows], scores])
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _iter_score_bounds(
    queries: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper score bounds that each vector's cells imply."""
    centres = (lows + highs).T / 2
    radii = (highs - lows).T / 2
    # Widen by more than the worst-case floating-point summation error so that the bounds always hold.
    radii += (np.abs(centres) + radii) * (len(centres) + 4) * np.finfo(float).eps
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE].astype(float)
        midpoints = batch @ centres
        margins = np.abs(batch) @ radii
        yield from zip(midpoints - margins, np.floor(midpoints + margins))


def _refine_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate rows and their exact scores. Rows are sorted by id, so ties go to the lower index."""
    if (
        lower.min(initial=0) <= _INT64_INFO.min
        or upper.max(initial=0) >= _INT64_INFO.max
    ):
        # Use Python's arbitrary-precision integers to avoid int64 overflow.
        query, (lower, upper) = query.astype(object), np.clip(
            [lower, upper], _INT64_INFO.min, _INT64_INFO.max
        )
    if len(rows) > k:
        is_candidate = upper >= np.partition(lower, -k)[-k]
        rows = rows[is_candidate]
        upper = upper[is_candidate]
    order = np.argsort(-upper, kind="stable")
    top_rows = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    cursor = 0
    while cursor < len(order):
        if len(top_rows) == k and (int(scores[-1]), -top_rows[-1]) > (
            float(upper[order[cursor]]),
            -rows[order[cursor]],
        ):
            break
        batch_rows = rows[order[cursor : 2 * cursor + 2 * k]]
        batch_scores = np.clip(
            vectors[batch_rows] @ query, _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        top_rows = np.append(top_rows, batch_rows)
        scores = np.append(scores, batch_scores)
        cursor = cursor + len(batch_rows)
        top_indices = np.lexsort([top_rows, ~scores])[:k]
        top_rows = top_rows[top_indices]
        scores = scores[top_indices]
    return top_rows, scores
