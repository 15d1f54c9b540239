"""Distributed prefix sums over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.workspace import checkpoint_df


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the group's preceding rows. ``order_cols`` must have no ties.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes a local prefix sum and
    adds the group's total from preceding partitions. Only a partition's first group can have such an offset, so at
    most one row per partition is broadcast.
    """
    partitioned = checkpoint_df(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "part", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(group_col)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(group_col, "part").agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        group_col, "part", F.sum("total").over(preceding_partitions).alias("carried")
    ).dropna()
    preceding_rows = (
        Window.partitionBy(group_col, "part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = partitioned.withColumn("own", F.sum(value_col).over(preceding_rows))
    prefix_sums = prefix_sums.join(F.broadcast(offsets), [group_col, "part"], "left")
    return prefix_sums.select(
        *df.columns, (F.zeroifnull("carried") + F.zeroifnull("own")).alias("before")
    )
