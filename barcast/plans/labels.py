"""Training labels and the time-based split, with audits for label leakage and target date slippage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.functions.dates import add_weekdays
from barcast.horizons import (
    END_TIME_COLUMNS,
    HORIZON_BARS,
    HORIZONS,
    TARGET_COLUMNS,
    end_time_column,
    target_column,
)
from barcast.operators.reshape import per_horizon, with_empty_groups
from barcast.plans.inputs import load_bar_features, compute_time_split, price_bars


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every bar with its forward return over all seven horizons."""
    return load_bar_features(spark, data_dir, TARGET_COLUMNS)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every bar to 'train', 'valid' or 'test' using a 70/15/15 split of the distinct bar times."""
    bars = price_bars(spark, data_dir).select(*BAR_KEY).distinct()
    return bars.withColumn("split", compute_time_split(spark, data_dir).label())


def label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and validation labels whose horizon ends in a later split, which makes metrics optimistic."""
    split = compute_time_split(spark, data_dir)
    bars = load_bar_features(
        spark, data_dir, [*TARGET_COLUMNS, *END_TIME_COLUMNS]
    ).withColumn("split", split.label())
    count_exprs = []
    for horizon in HORIZONS:
        has_label = F.col(target_column(horizon)).isNotNull()
        is_leaking = has_label & (
            split.label(end_time_column(horizon)) != F.col("split")
        )
        count_exprs += [
            F.count_if(has_label).alias(f"labelled_{horizon}"),
            F.count_if(is_leaking).alias(f"leaking_{horizon}"),
        ]
    ticker_counts = bars.groupBy("ticker", "split").agg(*count_exprs)
    totals = (
        per_horizon(
            ticker_counts,
            ["split"],
            labelled="labelled_{}".format,
            leaking="leaking_{}".format,
        )
        .groupBy("horizon", "split")
        .agg(
            F.sum("labelled").alias("labelled_rows"),
            F.sum("leaking").alias("leaking_rows"),
            F.count_if(F.col("leaking") > 0).alias("leaking_tickers"),
        )
    )
    return with_empty_groups(
        totals, totals.columns[2:], horizon=HORIZONS, split=("train", "valid")
    )


def target_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calendar-day offset between each label's end bar and the weekday-based target date in reports."""
    slippage_columns = {
        f"slip_{horizon}": F.datediff(
            F.col(end_time_column(horizon)).cast("date"),
            add_weekdays(F.col("day"), bars_ahead),
        )
        for horizon, bars_ahead in HORIZON_BARS.items()
    }
    bars = load_bar_features(spark, data_dir, END_TIME_COLUMNS).withColumn(
        "day", F.col("bar_time").cast("date")
    )
    return (
        per_horizon(
            bars.withColumns(slippage_columns), ["ticker"], slip="slip_{}".format
        )
        .filter("slip IS NOT NULL")
        .groupBy("ticker", "horizon")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("slip") == 0).alias("on_time_rows"),
            F.min("slip").alias("min_slip"),
            F.max("slip").alias("max_slip"),
            F.avg("slip").alias("mean_slip"),
        )
    )
