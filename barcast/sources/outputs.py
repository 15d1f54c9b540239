"""Job output writers. Each output is a fixed subdirectory of the output directory and is overwritten on rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from barcast.sources import storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use zstd because Snappy barely compresses doubles.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def parquet_options(df: DataFrame) -> dict[str, bool | str]:
    """Return Parquet writer options. Doubles skip dictionary encoding, as it wastes time on mostly unique indicators."""
    return _COMPRESSION | {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: str | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Write a Parquet table and read it back. With ``keep_others``, overwrite only the partitions present in ``df``."""
    path = f"{output_dir}/{name}"
    _create_overwrite_writer(df, path, partition_by, keep_others).options(
        **parquet_options(df)
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    order: Sequence[str] = (),
    hidden: Sequence[str] = (),
    partition_by: str | None = None,
) -> None:
    """Write CSV with a header, dropping ``hidden`` columns. Part files read in name order are sorted by ``order``."""
    path = f"{output_dir}/{name}"
    df = df.orderBy(*order) if order else df
    _create_overwrite_writer(
        df.drop(*hidden), path, partition_by, keep_others=True
    ).options(**_CSV_OPTIONS).csv(path)


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None, keep_others: bool
) -> DataFrameWriter:
    """Return a writer for a static or dynamic partition overwrite. Raise if ``path`` contains unrelated files."""
    spark_prefixes = (
        "part-",
        ".part-",
        "_SUCCESS",
        "._SUCCESS",
        "_temporary",
        ".spark-staging",
        f"{partition_by}=",
    )
    unexpected_entries = [
        name
        for name in storage.list_dir(df.sparkSession, path)
        if not name.startswith(spark_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Not replacing {path}: {unexpected_entries[0]} is not part of an earlier output"
        )
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    return writer.partitionBy(partition_by) if partition_by else writer
