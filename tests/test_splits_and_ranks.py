"""Tests for time splits, row numbers, ranks and lookup joins against reference results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barcast.functions.signals import score_sort_key
from barcast.operators.joins import lookup_join
from barcast.operators.ranking import with_mean_ranks, with_row_number
from barcast.operators.splits import SPLITS, fit_time_split
from barcast.sources.tables import create_literal_df
from tests.support import day, get_executed_plan, to_pandas

# A daylight saving transition skips the first hour of this day in the session time zone.
DST_GAP_TIME = datetime(2017, 10, 15)


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([day(i) for i in range(20)], (14, 3, 3)),
        ([day(i) for i in range(90)], (62, 14, 14)),
        (
            [
                datetime(1930, 1, 1),
                *[day(0) + timedelta(microseconds=i) for i in range(999)],
            ],
            (700, 150, 150),
        ),
        ([DST_GAP_TIME + timedelta(seconds=37 * i) for i in range(100)], (70, 15, 15)),
        (
            [day(0) + timedelta(microseconds=3 * i) for i in range(20_011)],
            (14_007, 3_002, 3_002),
        ),
        ([day(0)], (0, 0, 1)),
        ([], (0, 0, 0)),
    ],
)
def test_time_split_assigns_exact_counts_of_distinct_timestamps(spark, times, expected):
    bars_df = create_literal_df(
        spark, zip(times + times[:5] * 30), "bar_time timestamp_ntz"
    )
    labelled_df = (
        bars_df.distinct()
        .withColumn("split", fit_time_split(bars_df).label())
        .orderBy("bar_time")
    )
    assert [row.split for row in labelled_df.collect()] == list(
        Counter(dict(zip(SPLITS, expected))).elements()
    )


def test_time_split_allows_empty_test_set_and_rejects_invalid_fractions(spark):
    bars_df = create_literal_df(
        spark, zip(map(day, range(10))), "bar_time timestamp_ntz"
    )
    split = fit_time_split(bars_df, 0.5, 0.5)
    assert (split.valid_from, split.test_from) == (day(5), None)
    with pytest.raises(ValueError):
        fit_time_split(bars_df, 0.9, 0.2)


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(2)
    rows = [
        (
            min(i % 9, 2),
            f"T{i}",
            rng.choice([None, 0.0, -0.0, 0.5, 0.5, rng.random(), -rng.random()]),
        )
        for i in range(2500)
    ]
    return create_literal_df(spark, rows, "run int, ticker string, score double")


@pytest.mark.parametrize("groups", [[], ["run"]])
def test_sliced_row_numbers_match_pandas_sort_order(scores, as_if_large, groups):
    ranked_pdf = to_pandas(
        with_row_number(scores, "place", score_sort_key(F.col("score")), groups)
    )
    ranked_pdf = ranked_pdf.sort_values(
        ["score", "ticker"], ascending=[False, True]
    ).assign(everything=0)
    assert (
        ranked_pdf.place == ranked_pdf.groupby(["everything", *groups]).cumcount() + 1
    ).all()


def test_ties_receive_mean_rank(scores, as_if_large):
    ranked_pdf = to_pandas(
        with_mean_ranks(scores.dropna(), ["score"], ["run"], "ticker")
    )
    assert len(ranked_pdf) == scores.dropna().count()
    assert (ranked_pdf.score_rank == ranked_pdf.groupby("run").score.rank()).all()


def test_small_lookup_is_broadcast(spark, scores):
    lookup_df = create_literal_df(
        spark, [(0, "zero"), (2, "two")], "run int, name string"
    )
    assert "salt" not in get_executed_plan(
        lookup_join(scores, lookup_df, ["run"], ["ticker"])
    )


def test_large_lookup_salts_skewed_keys_without_dropping_rows(
    spark, scores, as_if_large
):
    lookup_df = create_literal_df(
        spark, [(0, "zero"), (2, "two"), (7, "unused")], "run int, name string"
    )
    joined_df = lookup_join(scores, lookup_df, ["run"], ["ticker"])
    assert "salt" in get_executed_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(
        scores.join(lookup_df, "run").collect()
    )
