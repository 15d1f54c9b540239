"""Schemas and readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.functions.numbers import finite_or_null_sql

_BAR_SCHEMA = (
    "ticker string, bar_time timestamp_ntz, open_price double, high_price double, low_price double,"
    " close_price double, volume double, open_int bigint"
)

SCHEMAS = {
    "price_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "price_bars": f"bar_id bigint, {_BAR_SCHEMA}",
    "bar_feed": f"update_id bigint, sent_at timestamp_ntz, {_BAR_SCHEMA}",
    "saved_models": (
        "horizon string, target_column string, feature_columns array<string>, scaler_mean array<double>,"
        " scaler_scale array<double>, layers array<struct<weights: array<array<double>>, bias: array<double>>>"
    ),
    "forecast_runs": "run_id bigint, run_at timestamp_ntz, horizons array<string>",
    "forecast_log": (
        "forecast_id bigint, run_id bigint, ticker string, bar_time timestamp_ntz, horizon string,"
        " predicted_return double"
    ),
    "corporate_actions": "action_id bigint, ticker string, effective_time timestamp_ntz, split_ratio double",
}


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing non-finite values with null."""
    return nullify_non_finite(read_raw_table(spark, data_dir, name))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.selectExpr(
        *[
            f"{finite_or_null_sql(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per model) as a local relation, which needs no tasks to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
