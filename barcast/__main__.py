"""CLI entry point for the forecast job: ``python -m barcast INPUT_DIR OUTPUT_DIR --horizons day month``."""

import argparse
from collections.abc import Sequence

from barcast.horizons import DEFAULT_HORIZONS, HORIZONS, parse_horizon
from barcast.models.network import NetworkSettings
from barcast.operators.report import TOP_TICKERS
from barcast.plans.forecast import forecast_with_models, run_forecast
from barcast.settings import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the forecast job and show the top-ranked rows of the report."""
    parser = argparse.ArgumentParser(
        prog="barcast", description="Forecast returns from a folder of price files."
    )
    parser.add_argument(
        "input_dir", help="folder with one or more <ticker>.*.txt CSV files per ticker"
    )
    parser.add_argument(
        "output_dir", help="folder for the tables, models, metrics and report"
    )
    parser.add_argument(
        "--horizons",
        nargs="+",
        type=parse_horizon,
        default=DEFAULT_HORIZONS,
        help=f"any of {', '.join(HORIZONS)}",
    )
    parser.add_argument(
        "--date-formats",
        nargs="+",
        default=(),
        help="Spark datetime patterns to try after ISO",
    )
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--models",
        help="an earlier run's models folder, to forecast with instead of training",
    )
    model_group.add_argument(
        "--shards",
        type=int,
        default=NetworkSettings.shards,
        help="shards that train side by side",
    )
    options = vars(parser.parse_args(argv))
    spark = session_builder().getOrCreate()
    models_dir = options.pop("models")
    shards = options.pop("shards")
    if models_dir:
        report = forecast_with_models(spark, models_dir=models_dir, **options)
    else:
        report = run_forecast(spark, settings=NetworkSettings(shards=shards), **options)
    report.orderBy("report_rank").show(TOP_TICKERS, truncate=False)


if __name__ == "__main__":
    main()
