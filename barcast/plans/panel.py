"""Profiling of the stored price bars: counts, ordering, duplicates, calendar, coverage and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, OHLCV_COLUMNS, BAR_VALUE_COLUMNS
from barcast.functions.dates import format_iso_date
from barcast.functions.numbers import all_finite_sql
from barcast.operators.bars import coverage, daily_bars, market_days
from barcast.operators.ranking import with_row_number
from barcast.operators.versions import get_latest_rows
from barcast.plans.inputs import load_bar_features, read_deduplicated_bars, price_bars

# 2^14 registers give the HyperLogLog sketches a standard error below 1 percent.
_SKETCH_BITS = 14

# Each condition is true for a bar that fails the check. The price_jump bounds catch a 2-for-1 split or reverse split.
BAR_QUALITY_CHECKS = {
    "missing_number": f"NOT {all_finite_sql(OHLCV_COLUMNS)}",
    "non_positive_price": "least(open_price, high_price, low_price, close_price) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": "greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price",
    "no_volume": "volume <= 0",
    "price_jump": "return_1d NOT BETWEEN -0.45D AND 0.8D",
}


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, bars, tickers and bar times, plus the earliest and latest bar time."""
    key_counts = (
        price_bars(spark, data_dir).groupBy(*BAR_KEY).agg(F.count("*").alias("copies"))
    )
    return key_counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
        F.count("*").alias("bar_count"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.count_distinct("bar_time").alias("time_count"),
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
    )


def approx_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bar times per year and overall ('all'), shuffling only HyperLogLog sketches."""
    yearly_sketches = (
        price_bars(spark, data_dir)
        .groupBy(F.year("bar_time").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("bar_time"), _SKETCH_BITS).alias("times"),
        )
    )
    aggregates = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers"),
        F.hll_sketch_estimate(F.hll_union_agg("times")).alias("approx_times"),
    ]
    by_year = yearly_sketches.groupBy(
        F.format_string("%04d", "year").alias("period_name")
    ).agg(*aggregates)
    return by_year.unionByName(
        yearly_sketches.agg(*aggregates).withColumn("period_name", F.lit("all"))
    )


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate key with its row count, distinct version count and the id kept by deduplication."""
    versions = (
        price_bars(spark, data_dir)
        .groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.max("bar_id").alias("bar_id"))
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.max("bar_id").alias("kept_bar_id"),
        )
        .filter("copies > 1")
    )


def series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by ticker and time, and number each ticker's bars chronologically from 1."""
    return load_bar_features(spark, data_dir, ["bar_no", "bar_id", *BAR_VALUE_COLUMNS])


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct bar times across all tickers and count the tickers that have a bar at each."""
    ticker_counts = (
        price_bars(spark, data_dir)
        .groupBy("bar_time")
        .agg(F.count_distinct("ticker").alias("ticker_count"))
    )
    calendar = with_row_number(ticker_counts, "time_no", F.col("bar_time"))
    time_count = calendar.agg(F.count("*")).scalar()
    return calendar.select(
        "bar_time", "time_no", time_count.alias("time_count"), "ticker_count"
    )


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each ticker, even if it is stale or contains nulls."""
    latest_bars = get_latest_rows(
        price_bars(spark, data_dir), ["ticker"], "bar_time", "bar_id"
    )
    return latest_bars.select(
        *BAR_KEY,
        format_iso_date(F.col("bar_time")).alias("start_date"),
        *BAR_VALUE_COLUMNS,
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's history length, gaps and staleness in market days (days on which any ticker traded)."""
    return coverage(
        read_deduplicated_bars(spark, data_dir, ["close_price"]),
        market_days(price_bars(spark, data_dir)),
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday bars into daily bars, so that windows and horizons are measured in days for every ticker."""
    return daily_bars(read_deduplicated_bars(spark, data_dir, OHLCV_COLUMNS))


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars failing ``BAR_QUALITY_CHECKS``. No job fixes them, so each nulls or distorts up to 200 later rows."""
    failed_checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in BAR_QUALITY_CHECKS.items()
    )
    bars = load_bar_features(spark, data_dir, [*OHLCV_COLUMNS, "return_1d"])
    return bars.withColumn(
        "faults", F.expr(f"concat_ws(',', {failed_checks_sql})")
    ).filter("faults != ''")
