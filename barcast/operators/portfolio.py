"""Valuation of an equal-weight portfolio that is rebalanced into each run's picks.

Prices are only needed at valuation times (the ``moment`` column): each rebalance and each end of day. The rows per
ticker in any group or window are therefore bounded by the number of valuation times, regardless of bar frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.joins import lookup_join
from barcast.operators.versions import get_latest_rows
from barcast.workspace import checkpoint_df


def compute_portfolio_history(
    bars: DataFrame, runs: DataFrame, picks: DataFrame
) -> DataFrame:
    """Compute portfolio value (starting at 1), return and drawdown for each date with a bar, from the first run on.

    At each ``run_at`` the portfolio is fully rebalanced, with equal weights, into the run's picks that have a price,
    or held as cash if none do. The highest ``run_id`` breaks ties. Prices are the latest positive close,
    forward-filled with no staleness limit.
    """
    runs = get_latest_rows(runs.select("run_id", "run_at"), ["run_at"], "run_id")
    valuation_times = checkpoint_df(_build_valuation_times(bars, runs))
    growth = _compute_holdings_growth(
        _get_valuation_prices(bars, runs), valuation_times, picks
    )

    # The unpartitioned windows below stay small because there is only one row per valuation time.
    time_window = Window.orderBy("moment", "run_at", F.desc("ends_day"))
    realized = F.product(F.when(F.col("ends_run"), F.col("growth"))).over(time_window)
    values = valuation_times.join(growth, ["run_id", "moment"], "left").fillna(
        {"growth": 1.0, "holding_count": 0}
    )
    daily = values.withColumn(
        "portfolio_value", F.coalesce(realized, F.lit(1.0)) * F.col("growth")
    ).filter("ends_day")
    value = F.col("portfolio_value")
    day_window = Window.orderBy("moment")
    return daily.select(
        F.col("moment").cast("date").alias("bar_date"),
        "run_id",
        "holding_count",
        value,
        (F.try_divide(value, F.lag(value, 1, 1.0).over(day_window)) - 1).alias(
            "daily_return"
        ),
        (1 - value / F.greatest(F.max(value).over(day_window), F.lit(1.0))).alias(
            "drawdown"
        ),
    )


def _end_of_day(time_col: str) -> Column:
    return F.expr(
        f"cast(date({time_col}) AS timestamp_ntz) + INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )


def _build_valuation_times(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's valuation times: its start, each end of day while it is active, and the next run's start."""
    day_ends = (
        bars.select(_end_of_day("bar_time").alias("moment"))
        .distinct()
        .withColumn("ends_day", F.lit(True))
    )
    run_starts = runs.withColumn("moment", F.col("run_at"))
    time_window = Window.orderBy("moment")
    active_run_cols = {
        name: F.last(name, ignorenulls=True).over(time_window) for name in runs.columns
    }
    run_ends = runs.withColumns(
        {
            "moment": F.lead("run_at").over(Window.orderBy("run_at")),
            "ends_run": F.lit(True),
        }
    )
    times = run_starts.unionByName(day_ends, allowMissingColumns=True).withColumns(
        active_run_cols
    )
    return (
        times.unionByName(run_ends, allowMissingColumns=True)
        .dropna(subset=["run_id", "moment"])
        .fillna(False)
    )


def _get_valuation_prices(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each ticker's latest positive close as of each valuation time, omitting times with no new close."""
    run_times = runs.groupBy(_end_of_day("run_at").alias("day_end")).agg(
        F.collect_list("run_at").alias("run_times")
    )
    closes = bars.filter("close_price > 0").withColumn(
        "day_end", _end_of_day("bar_time")
    )
    valuation_time = F.expr(
        "coalesce(array_min(filter(run_times, run_at -> run_at >= bar_time)), day_end) AS moment"
    )
    closes = lookup_join(closes, run_times, ["day_end"], ["ticker", "bar_time"], "left")
    return closes.groupBy("ticker", valuation_time).agg(
        F.max_by("close_price", "bar_time").alias("price")
    )


def _compute_holdings_growth(
    prices: DataFrame, valuation_times: DataFrame, picks: DataFrame
) -> DataFrame:
    """Compute the holding count and the mean ratio of price to entry price for each run and valuation time."""
    schedule = valuation_times.groupBy("run_id", "run_at").agg(
        F.collect_set("moment").alias("moments")
    )
    spine = lookup_join(picks, schedule, ["run_id"], ["ticker"])
    spine = spine.select("run_id", "ticker", F.explode("moments").alias("moment"))
    latest = F.last("price", ignorenulls=True).over(
        Window.partitionBy("ticker").orderBy("moment")
    )
    priced = (
        spine.unionByName(prices, allowMissingColumns=True)
        .withColumn("price", latest)
        .filter("run_id IS NOT NULL")
    )
    entry_price = F.first("price").over(
        Window.partitionBy("ticker", "run_id").orderBy("moment")
    )
    holdings = priced.withColumn("paid", entry_price).filter("paid IS NOT NULL")
    return holdings.groupBy("run_id", "moment").agg(
        F.count("*").alias("holding_count"),
        F.avg(F.col("price") / F.col("paid")).alias("growth"),
    )
