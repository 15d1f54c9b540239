"""Shared document columns and helpers for joining narrow decision tables back to full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.joins import lookup_join

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB for the rest of the session, unless a limit is already configured.

    Spark's default batch of 10,000 documents is held in memory several times, off-heap and in the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key(*extra_columns: str) -> Column:
    """Build a join key that distinguishes documents even with duplicate or null ids. Duplicate rows share a key."""
    return F.struct(
        doc_id(), F.xxhash64(text_or_empty(), *extra_columns).alias("content")
    ).alias("key")


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Inner join documents to a narrow table with one row per ``key``, dropping unmatched documents.

    The original columns are nested in a ``document`` struct to avoid name collisions.
    """
    return lookup_join(
        docs.select(join_key, F.struct("*").alias("document")), decisions, ["key"]
    )
