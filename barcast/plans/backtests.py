"""Backtests of logged forecasts against realised returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import correlation, error_metrics
from barcast.functions.signals import score_sort_key, classify_signal
from barcast.horizons import HORIZONS, PRIMARY_HORIZON, target_column
from barcast.operators.forecast_log import get_latest_forecasts, with_outcomes
from barcast.operators.joins import lookup_join
from barcast.operators.ranking import top_n_per_group, with_mean_ranks, with_row_number
from barcast.operators.report import TOP_TICKERS
from barcast.plans.inputs import load_bar_features
from barcast.sources.tables import read_table
from barcast.workspace import checkpoint_df

_RUN_HORIZON_KEY = ("run_id", "horizon")
_EVALUATION_COLUMNS = ("outcome", "predicted_return")


def _load_forecast_outcomes(
    spark: SparkSession, data_dir: str, horizons: Sequence[str] = HORIZONS
) -> DataFrame:
    targets = load_bar_features(
        spark, data_dir, [target_column(horizon) for horizon in horizons]
    )
    return with_outcomes(
        get_latest_forecasts(read_table(spark, data_dir, "forecast_log")),
        targets,
        horizons,
    )


def _load_realised_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_forecast_outcomes(spark, data_dir)
        .select(*_RUN_HORIZON_KEY, "ticker", *_EVALUATION_COLUMNS)
        .dropna()
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per run and horizon for forecasts that have both a prediction and an outcome."""
    return (
        _load_realised_forecasts(spark, data_dir)
        .groupBy(*_RUN_HORIZON_KEY)
        .agg(*error_metrics(*_EVALUATION_COLUMNS))
    )


def forecast_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between predicted and realised returns per run and horizon."""
    ranks = with_mean_ranks(
        checkpoint_df(_load_realised_forecasts(spark, data_dir)),
        _EVALUATION_COLUMNS,
        _RUN_HORIZON_KEY,
        "ticker",
    )
    return ranks.groupBy(*_RUN_HORIZON_KEY).agg(
        F.count("*").alias("row_count"),
        correlation(F.col("outcome_rank"), F.col("predicted_return_rank")).alias(
            "rank_correlation"
        ),
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the realised returns of logged forecasts by horizon and signal."""
    return (
        _load_forecast_outcomes(spark, data_dir)
        .groupBy("horizon", classify_signal(F.col("predicted_return")).alias("signal"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.count("outcome").alias("outcome_count"),
            F.avg("outcome").alias("mean_outcome"),
            F.avg((F.col("outcome") > 0).cast("double")).alias("up_share"),
        )
    )


def top_pick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean realised one-month return of each run's top ten tickers with that of all its scored tickers."""
    forecasts = _load_forecast_outcomes(spark, data_dir, [PRIMARY_HORIZON])
    scored = forecasts.filter(
        (F.col("horizon") == PRIMARY_HORIZON) & F.col("predicted_return").isNotNull()
    )
    scored = checkpoint_df(scored.select("run_id", "ticker", *_EVALUATION_COLUMNS))
    pick_stats = (
        top_n_per_group(
            scored,
            TOP_TICKERS,
            "place",
            score_sort_key(F.col("predicted_return")),
            ["run_id"],
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("pick_count"),
            F.count("outcome").alias("pick_outcomes"),
            F.avg("outcome").alias("pick_return"),
        )
    )
    market_returns = scored.groupBy("run_id").agg(
        F.avg("outcome").alias("market_return")
    )
    return pick_stats.join(market_returns, "run_id").withColumn(
        "excess_return", F.col("pick_return") - F.col("market_return")
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and realised returns by horizon and within-run decile (1 = highest predictions).

    Signals use fixed thresholds, so predictions must be accurate in magnitude as well as in rank order.
    """
    scored = (
        _load_forecast_outcomes(spark, data_dir)
        .select(*_RUN_HORIZON_KEY, "ticker", *_EVALUATION_COLUMNS)
        .dropna(subset="predicted_return")
    )
    ranked = with_row_number(
        scored, "place", score_sort_key(F.col("predicted_return")), _RUN_HORIZON_KEY
    )
    group_sizes = ranked.groupBy(*_RUN_HORIZON_KEY).agg(F.count("*").alias("places"))
    return (
        lookup_join(ranked, group_sizes, _RUN_HORIZON_KEY, spread_by=["ticker"])
        .filter("outcome IS NOT NULL")
        .groupBy(
            "horizon", F.expr("int((place - 1) * 10 div places + 1)").alias("decile")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg("predicted_return").alias("mean_prediction"),
            F.avg("outcome").alias("mean_outcome"),
        )
    )
