"""Jobs that produce ranked forecasts per ticker, from saved models or end to end from a directory of price files."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, MODEL_INPUTS
from barcast.functions.signals import score_sort_key, classify_signal
from barcast.horizons import DEFAULT_HORIZONS, resolve_horizons
from barcast.models.network import NetworkSettings
from barcast.models.return_model import (
    MODELS_FOLDER,
    ReturnModel,
    read_models,
    save_models,
)
from barcast.models.scoring import get_input_columns, with_predictions
from barcast.operators.features import compute_latest_features
from barcast.operators.ranking import top_n_per_group, with_row_number
from barcast.operators.report import (
    TOP_TICKERS,
    build_chart_series,
    with_report_rank,
    report_date_columns,
    build_report_rows,
)
from barcast.plans.evaluation import publish_metrics
from barcast.plans.ingest import (
    build_modelling_table,
    delivered_folder,
    loading_agreed_bars,
)
from barcast.plans.inputs import (
    load_bar_features,
    load_latest_bar_features,
    price_bars,
    load_saved_models,
)
from barcast.plans.training import fit_horizons, publish_models
from barcast.sources import storage
from barcast.sources.outputs import write_csv
from barcast.workspace import (
    checkpoint_df,
    new_temp_path,
    resolve_output_dir,
    run_concurrently,
)


def publish_report(
    latest_features: DataFrame,
    models: Mapping[str, ReturnModel],
    horizons: Sequence[str],
    output_dir: str,
    chart: bool = False,
) -> DataFrame:
    """Score each ticker's latest features, write the ranked report to ``predictions`` and return it.

    If ``chart`` is true, also write the report's bar chart series to ``chart_data``.
    """
    report = checkpoint_df(
        with_report_rank(
            build_report_rows(
                with_predictions(latest_features, models, horizons), horizons
            ),
            horizons,
        )
    )
    sort_columns = ["report_rank"]
    write_tasks = [lambda: write_csv(report, output_dir, "predictions", sort_columns)]
    if chart:
        write_tasks.append(
            lambda: write_csv(
                build_chart_series(report, horizons),
                output_dir,
                "chart_data",
                sort_columns,
                hidden=sort_columns,
            )
        )
    run_concurrently(latest_features.sparkSession, *write_tasks)
    return report


def run_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    horizons: Iterable[str] = DEFAULT_HORIZONS,
    date_formats: Sequence[str] = (),
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Ingest a directory of price files, train and evaluate models, and publish a ranked forecast per ticker.

    A rerun overwrites the outputs. If the input is unchanged, training resumes where it stopped.
    """
    horizons = resolve_horizons(horizons)
    modelling_table = build_modelling_table(spark, input_dir, output_dir, date_formats)
    load_summary = modelling_table.agg(
        F.count("*").alias("row_count"), F.count_if("is_latest").alias("ticker_count")
    )
    complete_rows = modelling_table.filter("is_complete")
    networks, latest_features, _ = run_concurrently(
        spark,
        lambda: fit_horizons(
            complete_rows, horizons, f"{output_dir}/progress", settings=settings
        ),
        lambda: checkpoint_df(
            modelling_table.filter("is_latest")
            .select(*BAR_KEY, *MODEL_INPUTS)
            .hint("rebalance")
        ),
        lambda: write_csv(load_summary, output_dir, "load_summary"),
    )
    models = publish_models(spark, networks, output_dir)
    train_row_counts = {
        horizon: network.row_count for horizon, network in networks.items()
    }

    report, _ = run_concurrently(
        spark,
        lambda: publish_report(
            latest_features, models, horizons, output_dir, chart=True
        ),
        lambda: publish_metrics(complete_rows, models, output_dir, train_row_counts),
    )
    return report


def forecast_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered price files, using aliases of the day, week and month horizons."""
    output_dir = resolve_output_dir(spark, output_dir, "run")
    return run_forecast(
        spark,
        delivered_folder(spark, data_dir),
        output_dir,
        [" 1 Day", "W", "month", "m"],
    )


def forecast_with_models(
    spark: SparkSession,
    input_dir: str,
    models_dir: str,
    output_dir: str,
    horizons: Iterable[str] = DEFAULT_HORIZONS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish a ranked forecast for a directory of price files using an earlier run's ``models``, without training.

    ``models_dir`` must exist and is not modified. Horizons without a model get null predictions.
    """
    horizons = resolve_horizons(horizons)
    if not storage.exists(spark, models_dir):
        raise FileNotFoundError(f"There is no models folder at {models_dir}")
    models = read_models(spark, models_dir, horizons)
    with loading_agreed_bars(spark, input_dir, output_dir, date_formats) as bars:
        return publish_report(
            compute_latest_features(bars, version="version"),
            models,
            horizons,
            output_dir,
        )


def _export_saved_models(spark: SparkSession, data_dir: str) -> str:
    """Export the ``saved_models`` table to a temporary models directory and return its path."""
    export_dir = new_temp_path(spark, "saved-models")
    save_models(spark, load_saved_models(spark, data_dir), export_dir)
    return f"{export_dir}/{MODELS_FOLDER}"


def forecast_from_model_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast day, week, month and two-month returns for the delivered price files using exported saved models."""
    source_dirs = delivered_folder(spark, data_dir), _export_saved_models(
        spark, data_dir
    )
    output_dir = resolve_output_dir(spark, output_dir, "forecast")
    return forecast_with_models(
        spark, *source_dirs, output_dir, ["day", "week", "month", "2month"]
    )


def latest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Iterable[str] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Score each ticker's latest bar with the saved models, assign a signal and rank the tickers.

    Tickers with missing inputs and horizons without a model remain in the report with null predictions. Existing
    models in ``output_dir`` are neither used nor modified.
    """
    horizons = resolve_horizons(horizons)
    output_dir = resolve_output_dir(spark, output_dir, "forecast")

    def load_models() -> dict[str, ReturnModel]:
        return read_models(spark, _export_saved_models(spark, data_dir), horizons)

    latest_features, models = run_concurrently(
        spark,
        lambda: load_latest_bar_features(spark, data_dir, MODEL_INPUTS),
        load_models,
    )
    return publish_report(latest_features, models, horizons, output_dir)


def latest_forecast_single_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report for the three-month horizon only, which determines both the signal and the rank."""
    return latest_forecast(spark, data_dir, output_dir, [" 3 Months", "3-MONTH"])


def latest_forecast_blended(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the year, two-month and week report, ordered by ticker, with signals based on the mean prediction."""
    return latest_forecast(spark, data_dir, output_dir, ["year", "2month", "week"])


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by 20-bar momentum on their latest bar, as a model-free forecast."""
    indicators = ["momentum_20", "ma_20", "rsi_14"]
    momentum = F.col("momentum_20")
    latest_features = load_latest_bar_features(
        spark, data_dir, ["close_price", *indicators]
    ).filter(momentum.isNotNull())
    return top_n_per_group(
        latest_features, TOP_TICKERS, "report_rank", score_sort_key(momentum)
    ).select(
        "ticker",
        *report_date_columns(["month"]),
        F.col("close_price").alias("latest_close"),
        *indicators,
        classify_signal(momentum).alias("signal"),
        "report_rank",
    )


def month_end_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ranked one-month forecast as of each historical month end.

    Only a ticker's last bar in each month is scored. Its prediction is forward-filled to month ends before the next bar.
    """
    models = load_saved_models(spark, data_dir, ["month"])
    columns = list(
        dict.fromkeys(["close_price", "next_time", *get_input_columns(models)])
    )
    final_month = (
        price_bars(spark, data_dir).agg(F.trunc(F.max("bar_time"), "month")).scalar()
    )
    month_bounds = {
        "first_month": F.trunc("bar_time", "month"),
        "last_month": F.coalesce(
            F.add_months(F.trunc("next_time", "month"), -1), final_month
        ),
    }
    month_end_bars = (
        load_bar_features(spark, data_dir, columns)
        .withColumns(month_bounds)
        .filter("first_month <= last_month")
    )
    reports = (
        with_predictions(month_end_bars, models, ["month"])
        .withColumn(
            "month",
            F.explode(F.expr("sequence(first_month, last_month, INTERVAL 1 MONTH)")),
        )
        .selectExpr(
            "last_day(month) AS as_of",
            *BAR_KEY,
            "close_price AS latest_close",
            "pred_month",
        )
        .withColumn("signal", classify_signal(F.col("pred_month")))
    )
    return with_row_number(
        reports, "report_rank", score_sort_key(F.col("pred_month")), ["as_of"]
    )
