"""Connected components of an edge list, computed by iterative graph contraction."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators.joins import lookup_join
from barcast.settings import Setting
from barcast.sources.outputs import write_table
from barcast.workspace import checkpoint_df, new_temp_path

# Switch to single-task union-find once the contracted graph has at most this many edges.
EDGES_PER_TASK = Setting("spark.barcast.taskLinks", 100_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the long-typed columns ``a`` and ``b`` with the ``root`` of its component.

    Each iteration rehashes the nodes and merges each into the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of nodes in expectation, on both chains and stars (Łącki, Mirrokni and Włodarczyk,
    2018). High-degree nodes are pre-aggregated and salted, and each iteration is written to the shared directory.
    """
    edges, merge_maps = checkpoint_df(edges), []
    for iteration in count():
        if edges.count() <= EDGES_PER_TASK.of(edges.sparkSession):
            break
        seed = F.lit(iteration)
        min_hash_node = F.when(
            F.xxhash64(seed, "a") < F.xxhash64(seed, "b"), F.col("a")
        ).otherwise(F.col("b"))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("root")
        )
        merge_map = checkpoint_df(
            candidates.groupBy("node").agg(
                F.min_by("root", F.xxhash64(seed, "root")).alias("root")
            )
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "a", "b", merge_map), "b", "a", merge_map
        ).filter("a != b")
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        # Write a table: a checkpoint would keep the join size estimate, which cubes each iteration and stalls planning.
        edges = write_table(
            edges, new_temp_path(edges.sparkSession, "contracted"), "links"
        )
        merge_maps.append(merge_map)

    roots = edges.coalesce(1).mapInArrow(_union_find, "node long, root long")
    for merge_map in reversed(merge_maps):
        roots = _replace_with_roots(merge_map, "root", "node", roots)
    return roots


def _replace_with_roots(
    df: DataFrame, node_column: str, other_column: str, roots: DataFrame
) -> DataFrame:
    """Replace each node in ``node_column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select(
        F.col("node").alias(node_column), F.col("root").alias("target")
    )
    joined = lookup_join(df, lookup, [node_column], [other_column], "left")
    return joined.select(
        other_column, F.coalesce("target", node_column).alias(node_column)
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
