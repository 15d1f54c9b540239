"""Exact row numbers and ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.joins import lookup_join
from barcast.operators.slicing import plan_slices
from barcast.workspace import checkpoint_df


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Column,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``weight``; ``order`` must be unique within a group.

    Large groups are summed per slice, and each slice is then offset by the total of the preceding slices.
    """
    keyed = checkpoint_df(df.withColumns({"sort_key": order, "whole_table": F.lit(0)}))
    groups = list(groups) or ["whole_table"]
    slice_plan = plan_slices(keyed, groups, "sort_key")

    def running_sum(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("sort_key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(weight).over(window)

    if slice_plan.cuts is None:
        return keyed.select(*df.columns, running_sum(*groups).alias(output_col))

    preceding_slices = (
        Window.partitionBy(*groups)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        slice_plan.assign(keyed, sliced_only=True)
        .groupBy(*groups, "slice")
        .agg(F.sum(weight).alias("slice_total"))
        .select(
            *groups,
            "slice",
            F.sum("slice_total").over(preceding_slices).alias("slice_offset"),
        )
    )
    # The offsets are safe to broadcast: there is one per slice, and the number of slices is bounded.
    sliced = slice_plan.assign(keyed).join(
        F.broadcast(offsets), [*groups, "slice"], "left"
    )
    total = running_sum(*groups, "slice") + F.coalesce("slice_offset", F.lit(0))
    return sliced.select(*df.columns, total.alias(output_col))


def with_row_number(
    df: DataFrame, output_col: str, order: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group in ascending ``order``, which must be unique within a group."""
    return with_running_total(df, output_col, F.lit(1), order, groups)


def with_mean_ranks(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``<column>_rank`` per column: each ``id_col``'s ascending rank in its group, using average ranks for ties."""
    values = df.unpivot(list(groups), list(columns), "ranked_column", "value")
    counts = values.groupBy(*groups, "ranked_column", "value").agg(
        F.count("*").alias("tied")
    )
    counts = with_running_total(
        counts, "last_rank", F.col("tied"), F.col("value"), [*groups, "ranked_column"]
    )
    for column in columns:
        ranks = counts.filter(F.col("ranked_column") == column).selectExpr(
            *groups,
            f"value AS {column}",
            f"last_rank - (tied - 1) / 2 AS {column}_rank",
        )
        df = lookup_join(df, ranks, [*groups, column], spread_by=[id_col])
    return df


def top_n_per_group(
    df: DataFrame, n: int, output_col: str, order: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group with their row numbers. Spark applies the limit before the shuffle."""
    ranked = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*groups).orderBy(order))
    )
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )
