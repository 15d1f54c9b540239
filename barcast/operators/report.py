"""The forecast report: one row per ticker with dates, predictions, a signal and a rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import add_weekdays, format_iso_date
from barcast.functions.signals import (
    score_sort_key,
    array_mean_ignore_nulls,
    classify_signal,
)
from barcast.horizons import HORIZON_BARS, PRIMARY_HORIZON, prediction_column
from barcast.operators.ranking import with_row_number

# Number of tickers in a shortlist.
TOP_TICKERS = 10


def get_ranking_horizon(horizons: Sequence[str]) -> str | None:
    """Return the horizon used for the signal and rank: the primary horizon, else the only one given, else None."""
    if PRIMARY_HORIZON in horizons:
        return PRIMARY_HORIZON
    return horizons[0] if len(horizons) == 1 else None


def report_date_columns(horizons: Sequence[str]) -> list[Column]:
    """Derive ``start_date`` and each horizon's ``target_<horizon>_date`` from ``bar_time``, as ISO date strings."""
    start = F.col("bar_time")
    targets = [
        format_iso_date(add_weekdays(start, HORIZON_BARS[name])).alias(
            f"target_{name}_date"
        )
        for name in horizons
    ]
    return [format_iso_date(start).alias("start_date"), *targets]


def build_report_rows(scored: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """Build report rows from the scored latest bars. Without a ranking horizon, the signal uses the mean prediction."""
    prediction_cols = [prediction_column(horizon) for horizon in horizons]
    ranking_horizon = get_ranking_horizon(horizons)
    score = (
        F.col(prediction_column(ranking_horizon))
        if ranking_horizon
        else array_mean_ignore_nulls(F.array(*prediction_cols))
    )
    latest_close = F.col("close_price").alias("latest_close")
    signal = classify_signal(score).alias("signal")
    return scored.select(
        "ticker", *report_date_columns(horizons), latest_close, *prediction_cols, signal
    )


def with_report_rank(report: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """Add ``report_rank``, ordered by the ranking horizon's prediction, or by ticker if there is no ranking horizon."""
    ranking_horizon = get_ranking_horizon(horizons)
    order = (
        score_sort_key(F.col(prediction_column(ranking_horizon)))
        if ranking_horizon
        else F.col("ticker")
    )
    return with_row_number(report, "report_rank", order)


def build_chart_series(report: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """Select a ranked report's chart data: non-null predictions for the primary horizon, or else the first horizon."""
    prediction_col = prediction_column(get_ranking_horizon(horizons) or horizons[0])
    return report.select("ticker", prediction_col, "report_rank").filter(
        F.col(prediction_col).isNotNull()
    )
