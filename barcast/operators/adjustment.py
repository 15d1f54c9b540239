"""Back-adjusting bars for stock splits, so that a split does not appear as a price drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import OHLCV_COLUMNS
from barcast.operators.joins import lookup_join
from barcast.operators.versions import get_latest_rows


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Divide prices and multiply volume by ``split_factor``, the product of the ticker's later split ratios.

    Actions are deduplicated by ticker and time, keeping the highest ``action_id``. An action applies only if its ratio
    is positive and it has taken effect by the ticker's latest bar, so that bar is never adjusted.
    """
    bars_with_year = bars.withColumn("year", F.year("bar_time"))
    joined_df = lookup_join(
        bars_with_year,
        _compute_yearly_factors(bars_with_year, actions),
        ["ticker", "year"],
        ["bar_time"],
        "left",
    )
    merge_sql = "(product, action) -> if(action.effective_time > bar_time, product * action.split_ratio, product)"
    factor_sql = (
        f"coalesce(aggregate(own_year, later_years, {merge_sql}), 1) AS split_factor"
    )
    adjusted_columns = {
        name: (
            F.expr("volume * split_factor")
            if name == "volume"
            else F.try_divide(name, "split_factor")
        )
        for name in OHLCV_COLUMNS
        if name in bars.columns
    }
    return joined_df.selectExpr(*bars.columns, factor_sql).withColumns(adjusted_columns)


def _compute_yearly_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each ticker and year's actions and the product of later years' split ratios, without sorting the bars."""
    ticker_years = bars.groupBy("ticker", "year").agg(
        F.max("bar_time").alias("last_time")
    )
    last_bar_times = ticker_years.groupBy("ticker").agg(
        F.max("last_time").alias("last_time")
    )
    effective_actions = (
        get_latest_rows(actions, ["ticker", "effective_time"], "action_id")
        .join(last_bar_times, "ticker")
        .filter("split_ratio > 0 AND effective_time <= last_time")
        .withColumn("year", F.year("effective_time"))
    )
    action = F.when(
        F.col("split_ratio").isNotNull(), F.struct("effective_time", "split_ratio")
    )
    later_years_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("year"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        effective_actions.unionByName(ticker_years, allowMissingColumns=True)
        .groupBy("ticker", "year")
        .agg(F.sort_array(F.collect_list(action)).alias("own_year"))
        .withColumn(
            "ratio",
            F.expr(
                "aggregate(own_year, 1D, (product, action) -> product * action.split_ratio)"
            ),
        )
        .withColumn(
            "later_years",
            F.coalesce(F.product("ratio").over(later_years_window), F.lit(1.0)),
        )
        .filter("size(own_year) > 0 OR later_years != 1")
    )
