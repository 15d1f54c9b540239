"""Rebuild the reports of past runs from the forecast log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.functions.dates import add_weekdays, format_iso_date
from barcast.functions.signals import score_sort_key, select_by_horizon, classify_signal
from barcast.horizons import (
    DEFAULT_HORIZONS,
    HORIZON_BARS,
    HORIZONS,
    PRIMARY_HORIZON,
    prediction_column,
)
from barcast.operators.forecast_log import (
    FORECAST_KEY,
    get_latest_forecasts,
    get_requested_forecasts,
    run_ranking_horizon,
    build_run_reports,
)
from barcast.operators.joins import lookup_join
from barcast.operators.ranking import top_n_per_group, with_row_number
from barcast.operators.report import TOP_TICKERS
from barcast.operators.versions import get_latest_rows
from barcast.plans.panel import latest_bar
from barcast.sources.outputs import write_csv
from barcast.sources.tables import read_table
from barcast.workspace import resolve_output_dir

# A forecast is stale if its bar is more than this many calendar days older than its run.
STALE_AFTER_DAYS = 7


def _load_requested_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_log = read_table(spark, data_dir, "forecast_log")
    runs = read_table(spark, data_dir, "forecast_runs")
    return get_requested_forecasts(forecast_log, runs)


def target_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and target date of each logged forecast, counting its horizon in weekdays."""
    start_time = F.col("bar_time")
    weekdays = select_by_horizon(F.col("horizon"), HORIZON_BARS.get)
    return get_latest_forecasts(
        read_table(spark, data_dir, "forecast_log").drop("predicted_return")
    ).select(
        *FORECAST_KEY,
        format_iso_date(start_time).alias("start_date"),
        format_iso_date(add_weekdays(start_time, weekdays)).alias("target_date")
    )


def run_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the signal for each run and ticker. The run's requested horizons determine the scoring rule."""
    reports = build_run_reports(_load_requested_forecasts(spark, data_dir))
    return reports.select(
        "run_id",
        "ticker",
        "signal_score",
        classify_signal(F.col("signal_score")).alias("signal"),
    )


def ranked_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each run's ranked report and write it as CSV to the partition ``reports/run_id=<id>``."""
    reports = build_run_reports(_load_requested_forecasts(spark, data_dir))
    reports = with_row_number(
        reports, "report_rank", score_sort_key(F.col("deciding_prediction")), ["run_id"]
    )
    start_date = format_iso_date(F.col("bar_time")).alias("start_date")
    reports = reports.select(
        "run_id", "ticker", start_date, *map(prediction_column, HORIZONS), "report_rank"
    )
    output_dir = resolve_output_dir(spark, output_dir, "reports")
    write_csv(
        reports,
        output_dir,
        "reports",
        order=["run_id", "report_rank"],
        partition_by="run_id",
    )
    return reports


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers of each run's report, along with the ranking criterion."""
    reports = build_run_reports(_load_requested_forecasts(spark, data_dir))
    top_tickers = top_n_per_group(
        reports,
        TOP_TICKERS,
        "report_rank",
        score_sort_key(F.col("deciding_prediction")),
        ["run_id"],
    )
    ranked_by = "coalesce(deciding_horizon, 'ticker') AS ranked_by"
    return top_tickers.selectExpr(
        "run_id",
        "report_rank",
        "ticker",
        ranked_by,
        "deciding_prediction AS predicted_return",
    )


def chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's bar chart data in report order: month predictions if requested, else the first horizon's."""
    ranking_horizon = run_ranking_horizon()
    prediction = F.col("predicted_return")
    is_chart_horizon = F.col("horizon") == F.coalesce(
        ranking_horizon, F.col("horizons")[0]
    )
    forecasts = _load_requested_forecasts(spark, data_dir).filter(
        is_chart_horizon & prediction.isNotNull()
    )
    forecasts = with_row_number(
        forecasts,
        "chart_position",
        score_sort_key(F.when(ranking_horizon.isNotNull(), prediction)),
        ["run_id"],
    )
    return forecasts.select(*FORECAST_KEY, "predicted_return", "chart_position")


def prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ticker's latest close to its latest run's predictions; tickers never scored get nulls."""
    prediction_columns = [prediction_column(horizon) for horizon in DEFAULT_HORIZONS]
    reports = build_run_reports(_load_requested_forecasts(spark, data_dir)).select(
        "ticker", "run_at", "run_id", *prediction_columns
    )
    latest_predictions = get_latest_rows(reports, ["ticker"], "run_at", "run_id").drop(
        "run_at"
    )
    latest_closes = latest_bar(spark, data_dir).selectExpr(
        "ticker", "start_date", "close_price AS latest_close"
    )
    return latest_closes.join(latest_predictions, "ticker", "left")


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a ticker's month signal between consecutive runs."""
    # Retries are already deduplicated, so each window partition has at most one row per run, even for a hot ticker.
    ticker_window = Window.partitionBy("ticker").orderBy("run_at", "run_id")
    return (
        _load_requested_forecasts(spark, data_dir)
        .filter(F.col("horizon") == PRIMARY_HORIZON)
        .withColumn("signal", classify_signal(F.col("predicted_return")))
        .select(
            "ticker",
            "run_id",
            "signal",
            F.lag("run_id").over(ticker_window).alias("previous_run_id"),
            F.lag("signal").over(ticker_window).alias("previous_signal"),
        )
        .filter("signal != previous_signal")
    )


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, retried, unscored and stale tickers for each run and requested horizon.

    Runs with no logged forecasts are included with zero counts; they appear in no other report.
    """
    runs = read_table(spark, data_dir, "forecast_runs")
    requested_horizons = runs.select(
        "run_id", "run_at", F.explode("horizons").alias("horizon")
    )
    latest_values = [
        F.max_by(name, "forecast_id").alias(name)
        for name in ("bar_time", "predicted_return")
    ]
    forecast_log = read_table(spark, data_dir, "forecast_log")
    forecasts = forecast_log.groupBy(*FORECAST_KEY).agg(
        F.count("*").alias("attempts"), *latest_values
    )
    ticker_counts = (
        lookup_join(
            forecasts, requested_horizons, ["run_id", "horizon"], spread_by=["ticker"]
        )
        .groupBy("run_id", "horizon")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(F.col("attempts") > 1).alias("retried_tickers"),
            F.count_if(F.col("predicted_return").isNull()).alias("unscored_tickers"),
            F.count_if(F.datediff("run_at", "bar_time") > STALE_AFTER_DAYS).alias(
                "stale_tickers"
            ),
        )
    )
    return requested_horizons.join(ticker_counts, ["run_id", "horizon"], "left").fillna(
        0
    )
