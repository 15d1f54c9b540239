"""Input table loaders shared across jobs.

``price_bars`` is deduplicated on ticker and bar time by keeping the row with the highest ``bar_id``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUE_COLUMNS, MODEL_INPUTS
from barcast.functions.numbers import all_finite_sql
from barcast.horizons import HORIZONS
from barcast.models.return_model import ReturnModel, models_from_table
from barcast.operators.features import add_features, compute_latest_features
from barcast.operators.formulas import FORMULAS
from barcast.operators.splits import TimeSplit, fit_time_split
from barcast.operators.versions import get_latest_rows
from barcast.sources.tables import read_table
from barcast.workspace import run_concurrently


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``price_bars`` table, including duplicates."""
    return read_table(spark, data_dir, "price_bars")


def read_deduplicated_bars(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the key and the given stored columns for the latest version of each bar."""
    raw_bars = price_bars(spark, data_dir).select(*BAR_KEY, "bar_id", *columns)
    return get_latest_rows(raw_bars, BAR_KEY, "bar_id").drop("bar_id")


def load_bar_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and the given stored or feature columns for each bar."""
    return add_features(
        _read_pruned_bars(spark, data_dir, columns), columns, "bar_id"
    ).selectExpr(*BAR_KEY, *columns)


def load_latest_bar_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the same columns as ``load_bar_features`` for each ticker's latest bar only."""
    return compute_latest_features(
        _read_pruned_bars(spark, data_dir, columns), columns, "bar_id"
    ).selectExpr(*BAR_KEY, *columns)


def _read_pruned_bars(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read only the required source columns, since Spark cannot prune columns through a sliced ticker's checkpoint."""
    formulas = [FORMULAS[name] for name in columns if name in FORMULAS]
    required_columns = [
        name
        for name in BAR_VALUE_COLUMNS
        if name in columns or any(formula.reads(name) for formula in formulas)
    ]
    return price_bars(spark, data_dir).select(*BAR_KEY, "bar_id", *required_columns)


def compute_time_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    """Compute the 70/15/15 train/validation/test split over the stored bar times."""
    return fit_time_split(price_bars(spark, data_dir))


def load_features_with_split(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the result of ``load_bar_features`` with a ``split`` column after the key columns."""
    features, split = run_concurrently(
        spark,
        lambda: load_bar_features(spark, data_dir, columns),
        lambda: compute_time_split(spark, data_dir),
    )
    return features.withColumn("split", split.label()).selectExpr(
        *BAR_KEY, "split", *columns
    )


def load_complete_rows(
    spark: SparkSession, data_dir: str, targets: Sequence[str]
) -> DataFrame:
    """Return the bars whose model inputs are all finite, with their split and the given targets, which may be null."""
    return load_features_with_split(spark, data_dir, [*MODEL_INPUTS, *targets]).filter(
        all_finite_sql(MODEL_INPUTS)
    )


def load_labeled_rows(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Return the complete rows that also have a finite value for ``target``."""
    return load_complete_rows(spark, data_dir, [target]).filter(
        all_finite_sql([target])
    )


def load_saved_models(
    spark: SparkSession, data_dir: str, horizons: Iterable[str] = HORIZONS
) -> dict[str, ReturnModel]:
    """Load the saved models for the given horizons, omitting horizons without a model."""
    return models_from_table(
        read_table(spark, data_dir, "saved_models").filter(
            F.col("horizon").isin(list(horizons))
        )
    )
