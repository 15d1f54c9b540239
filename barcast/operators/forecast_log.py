"""Transformations on the forecast log, which spans many runs, each with its own requested horizons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.functions.signals import select_by_horizon, array_mean_ignore_nulls
from barcast.horizons import HORIZONS, PRIMARY_HORIZON, prediction_column, target_column
from barcast.operators.joins import lookup_join
from barcast.operators.versions import get_latest_rows

FORECAST_KEY = ("run_id", "ticker", "horizon")


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast for each run, ticker and horizon, dropping duplicates left by retries."""
    return get_latest_rows(forecast_log, FORECAST_KEY, "forecast_id")


def get_requested_forecasts(forecast_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest forecasts requested by a run in ``runs``, with that run's ``run_at`` and ``horizons``."""
    forecasts = lookup_join(
        get_latest_forecasts(forecast_log), runs, ["run_id"], spread_by=["ticker"]
    )
    return forecasts.filter(F.array_contains("horizons", F.col("horizon")))


def run_ranking_horizon() -> Column:
    """Return each run's signal and ranking horizon: the primary horizon if requested, else its only one, else null."""
    horizons = F.col("horizons")
    return F.when(F.array_contains(horizons, PRIMARY_HORIZON), PRIMARY_HORIZON).when(
        F.size(horizons) == 1, horizons[0]
    )


def build_run_reports(forecasts: DataFrame) -> DataFrame:
    """Pivot forecasts to one row per run and ticker, with a ``pred_<horizon>`` column for every horizon.

    ``deciding_prediction`` is the sort key of the run's report, or null if the report is sorted by ticker.
    ``signal_score`` is that prediction, or the mean of all predictions if the run has no ranking horizon.
    """

    def get_prediction(horizon: Column) -> Column:
        return select_by_horizon(horizon, lambda name: F.col(prediction_column(name)))

    predictions = [
        F.max(F.when(F.col("horizon") == horizon, F.col("predicted_return"))).alias(
            prediction_column(horizon)
        )
        for horizon in HORIZONS
    ]
    mean_prediction = array_mean_ignore_nulls(F.transform("horizons", get_prediction))
    ranking_horizon = F.col("deciding_horizon")
    return (
        forecasts.groupBy("run_id", "run_at", "horizons", "ticker")
        .agg(F.max("bar_time").alias("bar_time"), *predictions)
        .withColumn("deciding_horizon", run_ranking_horizon())
        .withColumn("deciding_prediction", get_prediction(ranking_horizon))
        .withColumn(
            "signal_score",
            F.when(ranking_horizon.isNull(), mean_prediction).otherwise(
                F.col("deciding_prediction")
            ),
        )
    )


def with_outcomes(
    forecasts: DataFrame, targets: DataFrame, horizons: Sequence[str] = HORIZONS
) -> DataFrame:
    """Add each forecast's ``outcome``: the realised return of its bar over its horizon, null if unknown."""
    outcome = select_by_horizon(
        F.col("horizon"), lambda name: F.col(target_column(name)), horizons
    )
    return forecasts.join(targets, list(BAR_KEY), "left").select(
        *forecasts.columns, outcome.alias("outcome")
    )
