"""Tests for exact top-k vector search against brute-force pairwise scoring."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import jobs, jobs_sql
from barcast.llm.search import VectorIndex, _refine_top_k, to_fixed_point
from barcast.sources.tables import create_literal_df
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (
                -min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in rows
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(("bits", "k"), [(1, 5), (6, 5), (8, 1000)])
def test_search_matches_brute_force_on_ties_and_edge_cases(spark, bits, k):
    rows = list(
        enumerate(np.random.default_rng(bits).integers(-40, 40, (300, 8)).tolist())
    )
    rows += [(n, [30] * 8) for n in range(300, 450)] + [
        (500, [0] * 8),
        (550, []),
        (600, [1] * 11),
        (600, [1] * 11),
    ]
    rows += [(650, [2**62, -(2**62), 3]), (700, [2**40 + 1] * 8)]
    vectors_df = add_conflicting_columns(
        create_literal_df(
            spark,
            [*rows, (750, None), (800, [1, None]), (None, [99] * 8)],
            VECTOR_SCHEMA,
        )
    )
    result_df = VectorIndex.of(vectors_df, bits, file_rows=100).top_k(
        vectors_df.filter("vec_id % 50 = 0"), k, block_rows=6
    )
    queries = dict(row for row in rows if row[0] % 50 == 0).items()
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(queries, rows, k))


def test_heavily_duplicated_rows_and_ids_are_balanced_across_index_files(spark):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-40, 40, (300, 4)).tolist())
    )
    rows += [(7, [9, 40, -3, 20])] * 600 + [(9, [n, -n, 1, 0]) for n in range(600)]
    vectors_df = create_literal_df(spark, rows, VECTOR_SCHEMA)
    index = VectorIndex.of(vectors_df, file_rows=100)
    rows_per_file = [
        len(np.frombuffer(file.ids, np.int64)) for file in index.files.collect()
    ]
    assert sum(rows_per_file) == len(rows) and max(rows_per_file) < 150
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert sorted(
        index.top_k(vectors_df.filter("vec_id % 50 = 0"), 5).collect()
    ) == sorted(expected)


def test_refinement_stops_early_once_top_k_is_final():
    scores = np.arange(1000.0)[::-1]
    # Only the first 100 vectors exist, so reading past them would fail.
    top_ids, _ = _refine_top_k(
        np.array([1]),
        scores[:100, None].astype(int),
        np.arange(1000),
        scores - 900,
        scores + 9,
        3,
    )
    assert top_ids.tolist() == [0, 1, 2]


def test_invalid_vectors_and_empty_inputs_return_no_rows(spark):
    rows = [
        (1, [-0.001, 0.5]),
        (2, [math.nan]),
        (3, [-math.inf]),
        (4, [None]),
        (5, None),
    ]
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = vectors_df.withColumn(
        "vector", to_fixed_point(F.col("embedding"), 256)
    )
    assert [row.vector for row in vectors_df.collect()] == [
        [-1, 128],
        None,
        None,
        None,
        None,
    ]
    assert VectorIndex.of(vectors_df.limit(0)).top_k(vectors_df, 3).collect() == []
    assert VectorIndex.of(vectors_df).top_k(vectors_df.limit(0), 3).collect() == []


def test_nearest_vectors_job_matches_reference_sql(spark, small_data):
    expected = duckdb.read_parquet(f"{small_data}/embeddings.parquet").query(
        "embeddings", jobs_sql.NEAREST_VECTORS
    )
    assert sorted(jobs.nearest_vectors(spark, small_data).collect()) == sorted(
        expected.fetchall()
    )
