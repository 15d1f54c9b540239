"""Tests for SimHash clustering and connected components against brute-force pairwise comparison."""

import random
from string import ascii_lowercase, ascii_uppercase

import pytest
from xxhash import xxh64_intdigest

from barcast.llm import jobs
from barcast.llm.components import EDGES_PER_TASK, connected_components
from barcast.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from barcast.sources.tables import create_literal_df
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    split_words,
)
from tests.support import override_conf, read_stored_rows


def simhash(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_duplicates(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = find_connected_components(
        (a, b)
        for _, a in fingerprints
        for _, b in fingerprints
        if (a ^ b).bit_count() <= 2
    )
    for doc_id, fingerprint in fingerprints:
        yield doc_id, fingerprint, min(
            (
                other_id
                for other_id, other in fingerprints
                if other_id is not None and other in clusters[fingerprint]
            ),
            default=None,
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_near_duplicate_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5)) for _ in range(100)
    } | {0, 1, 7, 1 << 63}
    fingerprints_df = create_literal_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(fingerprints_df, distance).collect()
    ]
    assert all((a ^ b).bit_count() <= distance for a, b in edges)
    assert find_connected_components(edges) == find_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < (a ^ b).bit_count() <= distance
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 300)]
        + [(500, 501), (501, 500)]
    )
    with override_conf(spark, {EDGES_PER_TASK.key: 20}):
        actual = connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    assert find_connected_components(actual) == find_connected_components(edges)
    assert (len(actual), len({row.root for row in actual})) == (
        len(find_connected_components(edges)),
        3,
    )


def test_repeated_contraction_does_not_inflate_plan_size_estimates(spark):
    with override_conf(spark, {EDGES_PER_TASK.key: 8}):
        components_df = connected_components(
            spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
        )
    assert [
        row["count"] for row in components_df.groupBy("root").count().collect()
    ] == [1001]
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**100
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows(70_000)
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    actual = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in cluster_near_duplicates(
            docs_df
        ).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_near_duplicates(rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        -1,
        900,
        903,
        904,
        905,
        906,
        906,
        None,
    ]
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data, "documents")
    ]
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_near_duplicates(rows)
    )
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
    assert sorted(jobs.near_duplicates(spark, small_data).collect()) == expected
