"""Helpers for building test tables and comparing results."""

import csv
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.sources.tables import SCHEMAS

START = datetime(2017, 1, 2)


@contextmanager
def override_conf(spark, settings):
    """Set Spark session configs for the duration of the block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def day(number):
    return START + timedelta(days=number)


def make_bars(ticker, close_prices, step=timedelta(days=1), **column_overrides):
    """Build price bars from close prices.

    Other columns can be passed as lists. By default, open, high and low prices are derived from the close.
    """
    rows = []
    for index, close in enumerate(close_prices):
        base_price = close if close is not None and np.isfinite(close) else 10.0
        row = {
            "ticker": ticker,
            "bar_time": START + index * step,
            "close_price": close,
            "open_int": 0,
        }
        row |= {
            "open_price": base_price + index % 3 / 10,
            "high_price": base_price + 1,
            "low_price": base_price - 1 - index % 5 / 10,
        }
        rows.append(
            row
            | {"volume": 100.0 + index % 7}
            | {name: values[index] for name, values in column_overrides.items()}
        )
    return rows


def random_walk(length, seed, start=50.0):
    return (
        start * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    ).tolist()


def numbered(rows, id_column="bar_id"):
    return [{**row, id_column: index} for index, row in enumerate(rows)]


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts using the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write input tables to a directory as Parquet files and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(f"{data_dir}/{table_name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
        return pa.table(connection.sql(sql)).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    exact_columns = [name for name in actual if name not in float_columns]

    def cast_and_sort(pdf):
        pdf = pdf.assign(**{name: pdf[name].map(_as_text) for name in exact_columns})
        return pdf.astype(dict.fromkeys(float_columns, float)).sort_values(
            exact_columns + float_columns
        )

    actual, expected = cast_and_sort(actual), cast_and_sort(expected)
    for name in exact_columns:
        assert actual[name].tolist() == expected[name].tolist(), name
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-12, atol=tolerance, err_msg=name
        )


def _as_text(value):
    return str(list(value) if isinstance(value, np.ndarray) else value)


def read_csv_folder(output_dir):
    """Read all rows from a CSV output directory in part-file order."""
    part_files = sorted(Path(output_dir).glob("part-*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
