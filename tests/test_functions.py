"""Tests for horizons, dates, signals and metrics."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.functions.dates import add_weekdays
from barcast.functions.metrics import correlation, error_metrics
from barcast.functions.numbers import all_finite_sql
from barcast.functions.signals import classify_signal
from barcast.horizons import resolve_horizons
from barcast.operators.report import (
    build_chart_series,
    with_report_rank,
    build_report_rows,
)
from barcast.sources.tables import create_literal_df


def test_resolve_horizons_deduplicates_aliases_and_preserves_order():
    assert resolve_horizons([" 1 Month", "m", "D", "6-MONTH"]) == (
        "month",
        "day",
        "6month",
    )


@pytest.mark.parametrize("spellings", [["2m"], ["day", ""], []])
def test_resolve_horizons_rejects_unknown_or_empty_input(spellings):
    with pytest.raises(ValueError):
        resolve_horizons(spellings)


def test_add_weekdays_matches_numpy_for_every_start_day(spark):
    cases = [
        (date(2017, 10, 9) + timedelta(days), offset)
        for days in range(7)
        for offset in range(1, 261)
    ]
    df = create_literal_df(spark, cases, "start date, weekdays int")
    for start, offset, actual in df.withColumn(
        "end", add_weekdays(F.col("start"), F.col("weekdays"))
    ).collect():
        assert actual == np.busday_offset(start, offset, roll="backward")


def test_signal_thresholds_are_inclusive(spark):
    scores = [0.08, 0.0799, 0.02, 0.0199, -0.05, -0.0501, None, float("nan")]
    actual = (
        create_literal_df(spark, zip(scores), "score double")
        .select(classify_signal(F.col("score")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        "Buy",
        "Hold",
        "Hold",
        "Weak",
        "Weak",
        "Avoid",
        *["Insufficient Data"] * 2,
    ]


def test_all_finite_rejects_null_nan_and_infinity(spark):
    rows = [(-1.0, -1e308), (1.0, None), (np.nan, 1.0), (1.0, -np.inf)]
    actual = (
        create_literal_df(spark, rows, "a double, b double")
        .selectExpr(all_finite_sql(["a", "b"]))
        .collect()
    )
    assert [row[0] for row in actual] == [True, False, False, False]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(0.1, 0.05), (-0.1, 0.1), (0.0, -0.05), (0.2, 0.2)],
            (4, 0.075, 0.106066, 0.1, 0.75),
        ),
        ([(0.1, 0.1)] * 3, (3, 0, 0, 1, 1)),
        ([(0.1, 0.2)] * 3, (3, 0.1, 0.1, 0, 1)),
        ([(0.1, 0.0)], (1, 0.1, 0.1, None, 0)),
        ([], (0, None, None, None, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    actual = (
        create_literal_df(spark, pairs, "y double, p double")
        .agg(*error_metrics("y", "p"))
        .first()
    )
    assert tuple(actual) == pytest.approx(expected, abs=1e-6)


def test_correlation_with_constant_column_is_null(spark):
    df = create_literal_df(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (5.0, None)], "x double, y double"
    )
    assert df.agg(correlation(F.col("x"), F.col("y"))).first()[0] is None


@pytest.mark.parametrize(
    ("horizons", "expected", "charted"),
    [
        (
            ["day", "month"],
            [("B", "Avoid"), ("A", "Insufficient Data"), ("a", "Insufficient Data")],
            ["B"],
        ),
        (
            ["week"],
            [("a", "Buy"), ("A", "Weak"), ("B", "Insufficient Data")],
            ["a", "A"],
        ),
        (["day", "week"], [("A", "Hold"), ("B", "Buy"), ("a", "Buy")], ["A", "B"]),
    ],
)
def test_requested_horizons_determine_signals_ranking_and_chart(
    spark, horizons, expected, charted
):
    predictions = [
        ("A", 0.1, 0.0, None),
        ("B", 0.1, None, -0.2),
        ("a", None, 0.1, None),
    ]
    schema = "bar_time timestamp_ntz, close_price double, ticker string, pred_day double, pred_week double"
    rows = [(datetime(2017, 11, 11), 1.0, *row) for row in predictions]
    report_df = with_report_rank(
        build_report_rows(
            create_literal_df(spark, rows, f"{schema}, pred_month double"), horizons
        ),
        horizons,
    )
    assert [
        (row.ticker, row.signal) for row in report_df.orderBy("report_rank").collect()
    ] == expected
    assert [
        row.ticker
        for row in build_chart_series(report_df, horizons)
        .orderBy("report_rank")
        .collect()
    ] == charted
