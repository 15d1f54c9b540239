"""Tests that guard physical plans against scalability regressions."""

import re

import pytest

from barcast.models import scaler
from barcast.operators.joins import lookup_join
from barcast.operators.series import Series, _repartition_by_row_count
from barcast.plans import labels, panel, past_runs
from tests.support import get_executed_plan


@pytest.mark.parametrize("job", [labels.forward_targets, panel.series_order])
def test_features_share_one_shuffle_and_one_sort(spark, small_data, job):
    plan = get_executed_plan(job(spark, small_data))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def get_max_codegen_method_size(df, capsys):
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


@pytest.mark.parametrize("spread_by", [[], ["id"]])
def test_large_lookup_uses_sort_merge_join_despite_low_size_estimate(
    spark, as_if_large, spread_by
):
    lookup_df = spark.range(1).selectExpr("explode(sequence(0L, 999L)) AS key")
    joined_df = lookup_join(
        spark.range(500).selectExpr("id", "id % 2 AS key"),
        lookup_df,
        ["key"],
        spread_by,
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df) and joined_df.count() == 500


@pytest.mark.parametrize(
    ("row_count", "tasks"),
    [(40_000_000, 200), (300_000_000, 200), (1_000_000_000, 500)],
)
def test_series_partition_size_grows_before_partition_count_to_avoid_buffering(
    spark, row_count, tasks
):
    assert (
        _repartition_by_row_count(
            Series(spark.range(1), ("id",)), row_count
        ).rows.rdd.getNumPartitions()
        == tasks
    )


def test_top_predictions_applies_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(past_runs.top_predictions(spark, small_data)),
    )


def test_large_calendar_row_numbering_avoids_single_partition(
    spark, small_data, as_if_large
):
    plan = get_executed_plan(
        panel.trading_calendar(spark, small_data).drop("time_count")
    )
    assert "SinglePartition" not in plan
    assert re.search(r"hashpartitioning\(whole_table#\d+, slice#", plan)
