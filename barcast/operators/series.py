"""Partitioning of bars into ordered per-ticker series for window functions.

Most tickers form a single window partition. A very long one is split by time into slices, each padded with the
overlap bars that its windows need from adjacent slices. State that depends on the full history (forward fills,
exponential moving averages, bar numbers) is carried on the slice's *seed bar*: the bar just before the lookback
overlap, with its nulls forward-filled and its state attached. Results do not depend on the slice boundaries.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.operators.slicing import plan_slices
from barcast.operators.smoothing import (
    STATE_COLUMNS,
    STATE_TYPE,
    with_chained_states,
    with_digests,
    with_ema_states,
)
from barcast.operators.versions import get_latest_rows
from barcast.workspace import checkpoint_df

_MIN_TASK_ROWS = 10_000
_TASK_ROWS = 200_000
_MAX_TASK_ROWS = 2_000_000
_MAX_TASKS = 65_536

# Column names reserved for intermediate results; input columns with these names would be overwritten.
_WORKING_COLUMNS = {
    "owned",
    "position",
    "slice",
    "cuts",
    "superseded",
    "bars_before",
    "digest",
    "state",
}


@dataclass(frozen=True)
class Reach:
    """The lookback, lookahead and full-history state required to compute the values for one bar."""

    before: int = 0
    after: int = 0
    filled: tuple[str, ...] = ()
    smoothed: bool = False
    numbered: bool = False

    def __or__(self, other: "Reach") -> "Reach":
        return Reach(
            max(self.before, other.before),
            max(self.after, other.after),
            tuple(sorted({*self.filled, *other.filled})),
            self.smoothed or other.smoothed,
            self.numbered or other.numbered,
        )


@dataclass(frozen=True)
class Series:
    """A DataFrame of bars and its partition keys. All steps share one shuffle and one sort."""

    rows: DataFrame
    keys: tuple[str, ...]

    def add(self, expressions: Mapping[str, str]) -> "Series":
        """Add columns from SQL expressions.

        Two named windows are available: ``series``, ordered by time, and ``so_far``, cumulative up to the current row.
        """
        if not expressions:
            return self
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY bar_time"
        windows = {
            "series": f"OVER ({window_spec})",
            "so_far": f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        }
        select_exprs = [
            re.sub(
                r"OVER (series|so_far)\b",
                lambda match: windows[match[1]],
                f"{sql} AS {name}",
            )
            for name, sql in expressions.items()
        ]
        return replace(self, rows=self.rows.selectExpr("*", *select_exprs))

    def drop(self, columns: Iterable[str]) -> "Series":
        """Remove columns."""
        return replace(self, rows=self.rows.drop(*columns))

    def sorted_rows(self) -> DataFrame:
        """Sort within partitions by series keys and time. This is free after a window, which sorts the same way."""
        return self.rows.sortWithinPartitions(*self.keys, "bar_time")


def filled_column(column: str) -> str:
    """Return the name of a column's forward-filled copy."""
    return f"filled_{column}"


def build_ordered_series(
    bars: DataFrame, reach: Reach, version: str | None = None, ends_only: bool = False
) -> Series:
    """Partition and order bars so that windows within ``reach`` are exact on every row flagged ``owned``.

    Rows are deduplicated by ticker and time, keeping the highest ``version``; without one, keys must be
    unique. Adds ``position`` within the partition, the forward-filled columns, and ``bar_no`` if
    requested. A ticker's first bar may carry a ``resume`` state that seeds the EMAs.
    ``ends_only`` keeps only the last slice of each ticker.
    """
    if conflicts := _WORKING_COLUMNS.intersection(bars.columns):
        raise ValueError(
            f"Rename the columns {sorted(conflicts)}; computing features needs those names"
        )
    slice_plan = plan_slices(
        bars,
        ["ticker"],
        "bar_time",
        version,
        min_keys=max(reach.before + 1, reach.after),
    )
    if version and slice_plan.crowded:
        # Wrap the version in a struct so that nulls sort lowest instead of being skipped.
        bars = get_latest_rows(bars, BAR_KEY, f"struct({version})")
        version = None
    if reach.smoothed and slice_plan.cuts is not None and "resume" not in bars.columns:
        bars = bars.withColumn("resume", F.lit(None).cast(STATE_TYPE))
    if reach.numbered:
        bars = bars.withColumn("bars_before", F.lit(0).cast("bigint"))
    bars = bars.withColumn("owned", F.lit(True))

    if slice_plan.cuts is None:
        series = Series(bars, ("ticker",))
    else:
        sliced_series = Series(
            slice_plan.assign(bars, sliced_only=True), ("ticker", "slice")
        )
        overlap_bars = _build_overlap_bars(
            _get_slice_boundary_bars(
                _repartition_by_row_count(sliced_series, slice_plan.sizes.total),
                reach,
                version,
            ),
            reach,
        )
        df = slice_plan.assign(bars)
        df = df.unionByName(overlap_bars.select(*df.columns))
        series = replace(
            sliced_series, rows=slice_plan.last_slices(df) if ends_only else df
        )

    series = _deduplicate_and_fill(
        _repartition_by_row_count(series, slice_plan.sizes.total), reach, version
    )
    return series.add(
        {"bar_no": "first(bars_before) OVER so_far + position"}
        if reach.numbered
        else {}
    )


def trim_to_lookback(series: Series, reach: Reach) -> Series:
    """Trim each series to its last bar, that bar's lookback, and a seed bar carrying the state of earlier history."""
    is_followed_by = "lead(position, {}) OVER series IS NOT NULL".format
    series = series.add(
        {
            "too_old": is_followed_by(reach.before + 2),
            "opens": is_followed_by(reach.before + 1),
        }
    )
    df = series.rows
    if reach.smoothed:
        df = (
            with_ema_states(series.sorted_rows())
            .withColumn("resume", F.struct(*STATE_COLUMNS))
            .drop(*STATE_COLUMNS)
        )
    seed_cols = {
        column: F.expr(f"if(opens, {filled_column(column)}, {column})")
        for column in reach.filled
    }
    df = (
        df.filter("NOT too_old")
        .withColumns(seed_cols)
        .drop("too_old", "opens", "position")
    )
    return replace(series, rows=df).add({"position": "row_number() OVER series"})


def _repartition_by_row_count(series: Series, row_count: int) -> Series:
    """Repartition by row count. Spark's byte-based sizing would underestimate the downstream work.

    Up to the bypass merge threshold, Spark streams rows to shuffle files. Above it every task buffers, sorts and spills
    its whole input, so partitions grow to ``_MAX_TASK_ROWS`` before their number exceeds that threshold.
    """
    spark = series.rows.sparkSession
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = max(
        min(row_count // _MIN_TASK_ROWS, spark.sparkContext.defaultParallelism),
        min(row_count // _TASK_ROWS, bypass_threshold),
        min(row_count // _MAX_TASK_ROWS, _MAX_TASKS),
        2,
    )
    return replace(series, rows=series.rows.repartition(num_partitions, *series.keys))


def _deduplicate_and_fill(series: Series, reach: Reach, version: str | None) -> Series:
    """Drop superseded rows, then number and forward-fill the rest within their partition."""
    if version:
        next_time = F.lead("bar_time").over(
            Window.partitionBy(*series.keys).orderBy("bar_time", version)
        )
        flagged = series.rows.withColumn(
            "superseded", next_time.eqNullSafe(F.col("bar_time"))
        )
        series = replace(
            series, rows=flagged.filter("NOT superseded").drop("superseded")
        )
    fill_exprs = {
        filled_column(column): f"last({column}) IGNORE NULLS OVER so_far"
        for column in reach.filled
    }
    return series.add({"position": "row_number() OVER series", **fill_exprs})


def _get_slice_boundary_bars(
    series: Series, reach: Reach, version: str | None
) -> DataFrame:
    """Return the bars at the start and end of every slice, in one pass over the sliced tickers."""
    series = (
        _deduplicate_and_fill(series, reach, version)
        .add({"bars_left": "count(*) OVER (PARTITION BY ticker, slice) - position"})
        .add({"is_mark": f"position = 1 OR bars_left IN (0, {reach.before})"})
        .add(
            {
                "is_edge": f"is_mark OR position <= {reach.after} OR bars_left < {reach.before}"
            }
        )
    )
    df = (
        with_digests(series.sorted_rows(), "is_mark") if reach.smoothed else series.rows
    )
    return checkpoint_df(df.filter("is_edge"))


def _build_overlap_bars(boundary_bars: DataFrame, reach: Reach) -> DataFrame:
    """Copy boundary bars into the adjacent slices as lookback, lookahead and seed bars."""
    ticker_window = Window.partitionBy("ticker").orderBy("bar_time")
    preceding_markers = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_cols = {
        column: F.last(filled_column(column), ignorenulls=True).over(ticker_window)
        for column in reach.filled
    }
    if reach.numbered:
        slice_offset = F.sum(F.expr("if(bars_left = 0, position, 0)")).over(
            preceding_markers
        )
        seed_cols["bars_before"] = (
            F.coalesce(slice_offset, F.lit(0)) + F.col("position") - 1
        )
    markers = boundary_bars.filter("is_mark").withColumns(seed_cols)
    if reach.smoothed:
        markers = with_chained_states(markers)

    seed_bars = markers.filter(F.col("bars_left") == reach.before)
    lookback_bars = boundary_bars.filter(F.col("bars_left") < reach.before).unionByName(
        seed_bars
    )
    lookahead_bars = boundary_bars.filter(F.col("position") <= reach.after)
    return (
        lookback_bars.withColumn("slice", F.col("slice") + 1)
        .unionByName(lookahead_bars.withColumn("slice", F.col("slice") - 1))
        .withColumn("owned", F.lit(False))
    )
