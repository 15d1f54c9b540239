"""Helpers for running job steps concurrently and storing intermediate results so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="barcast-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given; otherwise log and return a new path in the shared directory."""
    if not output_dir:
        output_dir = new_temp_path(spark, prefix)
        logging.getLogger("barcast").warning(
            "No output_dir was given; writing to %s", output_dir
        )
    return output_dir


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory and return it with its lineage truncated."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def run_in_background(spark: SparkSession, *steps: Callable) -> Iterator[list[Future]]:
    """Run steps in background threads during a ``with`` block. On exit, wait for them and propagate any failure."""
    # Initialise the shared directory first, so that the steps do not race to create their own.
    get_shared_dir(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
        for future in futures:
            future.result()


def run_concurrently(
    spark: SparkSession, first_step: Callable, *other_steps: Callable
) -> list:
    """Run independent steps concurrently, so that their Spark jobs use otherwise idle cores. Return results in order."""
    with run_in_background(spark, *other_steps) as futures:
        return [first_step(), *[future.result() for future in futures]]
