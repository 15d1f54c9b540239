"""Jobs on split-adjusted price bars."""

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import BAR_KEY
from barcast.operators.adjustment import adjust_for_splits
from barcast.operators.portfolio import compute_portfolio_history
from barcast.operators.versions import get_latest_rows
from barcast.plans.inputs import read_deduplicated_bars, price_bars
from barcast.plans.past_runs import run_signals
from barcast.sources.outputs import write_table
from barcast.sources.storage import qualify_path
from barcast.sources.tables import read_table
from barcast.workspace import resolve_output_dir


def split_adjusted_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adjust prices and volumes for stock splits, so indicators and labels do not treat a split as a price drop.

    The result is written to ``price_bars`` in ``output_dir``, so the indicator, label and training jobs can use
    that directory as their ``data_dir``. The raw bars are left unchanged, and every run recomputes from them.
    """
    output_dir = resolve_output_dir(spark, output_dir, "adjusted")
    if qualify_path(spark, output_dir) == qualify_path(spark, data_dir):
        raise ValueError(
            "The adjusted bars would replace the raw ones; choose another output_dir"
        )
    bars = get_latest_rows(price_bars(spark, data_dir), BAR_KEY, "bar_id")
    adjusted_bars = adjust_for_splits(
        bars, read_table(spark, data_dir, "corporate_actions")
    )
    return write_table(adjusted_bars, output_dir, "price_bars.parquet").drop("bar_id")


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value and drawdown of a portfolio that holds each past run's Buy list until the next run."""
    closes = read_deduplicated_bars(spark, data_dir, ["close_price"])
    closes = adjust_for_splits(closes, read_table(spark, data_dir, "corporate_actions"))
    buy_signals = (
        run_signals(spark, data_dir).filter("signal = 'Buy'").select("run_id", "ticker")
    )
    return compute_portfolio_history(
        closes, read_table(spark, data_dir, "forecast_runs"), buy_signals
    )
