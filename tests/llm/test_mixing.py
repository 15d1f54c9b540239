"""Tests for source mixing against a reference budget allocation."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from barcast.llm import jobs
from barcast.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import override_conf, read_stored_rows


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and weights[name] * budget_per_weight > 3 * size
        }
        if not newly_capped:
            return {
                name: capped.get(name, weights[name] * budget_per_weight)
                for name in sizes
            }
        capped |= newly_capped


def assert_plan_matches_targets(plan):
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    for source, target in compute_expected_targets(sizes).items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert all(epochs <= row.copies <= min(epochs + 1, 3) for row in rows)


def test_skewed_sources_and_edge_cases_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", "Z", "é", None, "😀", "￮"]
    rows = [(n, generate_text(n, 5 + n % 90), sources[n % 8]) for n in range(800)]
    rows += [*make_edge_case_rows(), (950, "two words", "tiny"), (951, None, "")]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(docs_df, jobs.SOURCE_MIX).collect()
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows]
    assert to_sorted_tuples((row.doc_id, row.size) for row in plan) == to_sorted_tuples(
        expected_sizes
    )
    assert_plan_matches_targets(plan)
    mixed_df = mix_sources(docs_df.repartition(3), jobs.SOURCE_MIX)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_heavily_duplicated_row_is_split_at_target_size(spark):
    rows = [(n, generate_text(n, 10), "b") for n in range(80)] + [
        (None, generate_text(1, 10), "a"),
        (99, generate_text(2, 10), "c"),
    ] * 80
    docs_df = add_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    assert_plan_matches_targets(plan_mix(docs_df, jobs.SOURCE_MIX).collect())
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_rows = mix_sources(docs_df, jobs.SOURCE_MIX).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 150, "b": 60, "c": 30}
    assert Counter(row.source for row in set(mixed_rows)) == {"a": 80, "b": 60, "c": 30}
    assert to_sorted_tuples(
        mix_sources(docs_df.repartition(3), jobs.SOURCE_MIX).collect()
    ) == to_sorted_tuples(mixed_rows)


def test_sampling_prefers_high_quality_documents_and_excludes_unweighted_sources(spark):
    docs_df = create_documents_df(
        spark, [(n, "word", "a" if n < 3000 else "b") for n in range(4000)]
    )
    quality = F.expr("array(0.9D, 0.1D, double('nan'))[int(doc_id % 3)]")
    sampled_rows = [
        row
        for row in plan_mix(
            docs_df, MixConfig({"a": 1}, budget=0.05), quality
        ).collect()
        if row.copies
    ]
    counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert (len(sampled_rows), {row.source for row in sampled_rows}) == (200, {"a"})
    assert 165 <= counts[0] <= 190 and counts[2] < counts[1]


def test_source_mix_job_meets_targets(spark, small_data):
    plan = jobs.source_mix(spark, small_data).collect()
    expected_sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_stored_rows(small_data, "documents")
    }
    assert {row.doc_id: row.size for row in plan} == expected_sizes
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_plan_matches_targets(plan)
