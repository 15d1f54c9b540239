"""Range partitioning of large ordered groups into slices, so that no window runs over an entire skewed group.

Slice boundaries come from a hash sample of the data, so they follow its distribution and are deterministic
for any row order or partitioning. They only affect load balancing: every row belongs to exactly one slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.settings import SLICE_ROWS
from barcast.workspace import checkpoint_df

# Beyond this limit slices grow in size rather than number, which bounds the sample and the broadcast boundaries.
MAX_SLICES = 262_144

# A group or slice may reach this multiple of the target row count before splitting it is worth the extra jobs.
OVERFILL_FACTOR = 8

SAMPLES_PER_SLICE = 256

# Skewed groups are tracked by hash bucket, which bounds the collected list regardless of how many there are.
_NUM_HASH_BUCKETS = 4096


@dataclass(frozen=True)
class GroupSizes:
    """A table's total row count, largest group size and target rows per slice.

    ``hot_marks`` holds the hash buckets of the groups that are too large for one task.
    """

    total: int
    largest: int
    slice_rows: int
    hot_marks: tuple[int, ...]

    @property
    def skewed(self) -> bool:
        """Whether any group is too large for one task."""
        return self.largest > OVERFILL_FACTOR * self.slice_rows


def compute_group_sizes(rows: DataFrame, groups: Sequence[str]) -> GroupSizes:
    """Count the rows per group. Only the group columns are read, and only counts are shuffled."""
    slice_rows = SLICE_ROWS.of(rows.sparkSession)
    hot_buckets = F.collect_set(
        F.when(F.col("count") > OVERFILL_FACTOR * slice_rows, _hash_bucket(groups))
    )
    total, largest, buckets = (
        rows.groupBy(*groups)
        .count()
        .agg(F.sum("count"), F.max("count"), hot_buckets)
        .first()
    )
    return GroupSizes(
        total or 0,
        largest or 0,
        max(slice_rows, (total or 0) // MAX_SLICES),
        tuple(buckets),
    )


def _hash_bucket(groups: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*groups), F.lit(_NUM_HASH_BUCKETS))


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for a table's large groups.

    ``cuts`` has one row per sliced group with the sorted lower bounds of its slices 1, 2, ...; it is
    None if no group is sliced. ``crowded`` is true if duplicates of a few keys make any slice oversized.
    """

    groups: tuple[str, ...]
    order: str
    sizes: GroupSizes
    cuts: DataFrame | None = None
    most_cuts: int = 0
    crowded: bool = False

    def assign(self, rows: DataFrame, sliced_only: bool = False) -> DataFrame:
        """Add ``slice`` by binary search over the group's boundaries; unsliced groups get slice 0."""
        rows = rows.join(
            F.broadcast(self.cuts),
            list(self.groups),
            "inner" if sliced_only else "left",
        )
        rows = rows.withColumn("slice", F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            at_or_after_boundary = f"get(cuts, slice | {step - 1}) <= {self.order}"
            rows = rows.withColumn(
                "slice", F.expr(f"slice | if({at_or_after_boundary}, {step}, 0)")
            )
        return rows.drop("cuts")

    def last_slices(self, sliced_rows: DataFrame) -> DataFrame:
        """Keep the rows of each group's last slice."""
        rows = sliced_rows.join(F.broadcast(self.cuts), list(self.groups), "left")
        return rows.filter("cuts IS NULL OR slice = size(cuts)").drop("cuts")


def plan_slices(
    rows: DataFrame,
    groups: Sequence[str],
    order: str,
    version: str | None = None,
    min_keys: int = 1,
) -> SlicePlan:
    """Compute each group's slice boundaries on the ``order`` column.

    Every slice except a group's last holds at least ``min_keys`` distinct values of ``order``, and
    equal values share a slice. If values repeat, ``version`` must distinguish their rows.
    """
    groups, sizes = tuple(groups), compute_group_sizes(rows, groups)
    if not sizes.skewed:
        return SlicePlan(groups, order, sizes)

    samples_per_slice = max(SAMPLES_PER_SLICE, min_keys)
    stride = max(sizes.slice_rows // samples_per_slice, 1)
    row_hash = F.xxhash64(*groups, order, *([version] if version else []))
    sample = rows.filter(
        _hash_bucket(groups).isin(*sizes.hot_marks)
        & (F.pmod(row_hash, F.lit(stride)) == 0)
    )
    sample = sample.select(*groups, order, row_hash.alias("draw"))
    # If the sample is itself too large for one task, slice it recursively and subdivide each coarse slice separately.
    oversized = (
        stride > 1 and sizes.largest // stride > OVERFILL_FACTOR * sizes.slice_rows
    )
    coarse = (
        plan_slices(
            sample := checkpoint_df(sample), groups, order, "draw", samples_per_slice
        )
        if oversized
        else None
    )
    sample = (
        coarse.assign(sample)
        if coarse and coarse.cuts is not None
        else sample.withColumn("slice", F.lit(0))
    )

    key_index = (
        F.dense_rank().over(Window.partitionBy(*groups, "slice").orderBy(order)) - 1
    )
    # Merge a coarse slice's trailing partial slice into the previous one, since only a group's last may be undersized.
    is_full = (
        f"last_no % {samples_per_slice} = {samples_per_slice - 1}"
        if oversized
        else "true"
    )
    is_slice_start = F.expr(f"(slice > 0 OR fine_slice > 0) AND {is_full}")
    large_groups = checkpoint_df(
        sample.withColumn("key_no", key_index)
        .groupBy(
            *groups, "slice", F.expr(f"key_no div {samples_per_slice} AS fine_slice")
        )
        .agg(
            F.min(order).alias("first_key"),
            F.max("key_no").alias("last_no"),
            F.count("*").alias("sampled"),
        )
        .groupBy(*groups)
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_slice_start, F.col("first_key")))
            ).alias("cuts"),
            (F.max("sampled") > OVERFILL_FACTOR * samples_per_slice).alias("crowded"),
        )
        .filter("size(cuts) > 0 OR crowded")
    )
    max_boundaries, has_duplicate_skew = large_groups.agg(
        F.max(F.size("cuts")), F.max("crowded")
    ).first()
    boundaries = (
        large_groups.filter("size(cuts) > 0").drop("crowded")
        if max_boundaries
        else None
    )
    return SlicePlan(
        groups, order, sizes, boundaries, max_boundaries or 0, bool(has_duplicate_skew)
    )
