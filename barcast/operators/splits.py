"""Chronological train/validation/test split, using exact quantiles of the distinct bar times."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import timestamp_literal

SPLITS = ("train", "valid", "test")
HELD_OUT_SPLITS = SPLITS[1:]

# Bucket widths of the successive histograms. The first has one row per calendar day, and each of the
# others has at most 1,440 rows per split boundary.
_BUCKET_WIDTHS = (
    "1 DAY",
    "1 MINUTE",
    "50 MILLISECOND",
    "50 MICROSECOND",
    "1 MICROSECOND",
)

# A bucket with at most this many distinct timestamps skips straight to the finest width.
_MAX_COLLECTED_TIMES = 10_000


@dataclass(frozen=True)
class TimeSplit:
    """Start times of the validation and test periods; None if a period would start after the last timestamp."""

    valid_from: datetime | None
    test_from: datetime | None

    def label(self, time_col: str = "bar_time") -> Column:
        """Return the split name for each timestamp in ``time_col``."""

        def is_at_or_after(start: datetime | None) -> Column:
            return (
                F.col(time_col) >= timestamp_literal(start) if start else F.lit(False)
            )

        return (
            F.when(is_at_or_after(self.test_from), "test")
            .when(is_at_or_after(self.valid_from), "valid")
            .otherwise("train")
        )


@dataclass(frozen=True)
class _TimeSearchRange:
    """A range of ``times`` distinct timestamps from ``first`` to ``last``, with the target at 0-based ``offset``."""

    first: datetime
    last: datetime
    times: int
    offset: int


def fit_time_split(
    bars: DataFrame, train_fraction: float = 0.7, valid_fraction: float = 0.15
) -> TimeSplit:
    """Split the distinct bar times of all tickers by the given fractions; the test period gets the remainder.

    Intraday data can have as many distinct times as bars, so they are never globally sorted or collected. Each
    boundary is found with a daily histogram, then successively finer histograms of the bucket that contains it.
    """
    if min(train_fraction, valid_fraction) < 0 or train_fraction + valid_fraction > 1:
        raise ValueError("The shares must not be negative, nor add up to more than 1")
    times = bars.select(F.col("bar_time").cast("timestamp_ntz"))
    days = _collect_histogram(times, _BUCKET_WIDTHS[0])
    count = sum(day["times"] for day in days)
    starts = (
        int(count * train_fraction),
        int(count * (train_fraction + valid_fraction)),
    )
    ranges = [
        _narrow_search_range(
            _TimeSearchRange(datetime.min, datetime.max, count, start), days
        )
        for start in starts
    ]

    for width in _BUCKET_WIDTHS[1:]:
        unresolved = [r for r in ranges if r and r.offset]
        if not unresolved:
            break
        filters = [
            F.col("bar_time").between(
                timestamp_literal(r.first), timestamp_literal(r.last)
            )
            for r in unresolved
        ]
        can_collect = all(r.times <= _MAX_COLLECTED_TIMES for r in unresolved)
        buckets = _collect_histogram(
            times.filter(reduce(or_, filters)),
            _BUCKET_WIDTHS[-1] if can_collect else width,
        )
        ranges = [
            _narrow_search_range(r, buckets) if r in unresolved else r for r in ranges
        ]
    return TimeSplit(*[r and r.first for r in ranges])


def _collect_histogram(times: DataFrame, width: str) -> list[dict]:
    bucket = F.expr(
        f"(bar_time - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {width}"
    )
    buckets = (
        times.distinct()
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.min("bar_time").alias("first"),
            F.max("bar_time").alias("last"),
            F.count("*").alias("times"),
        )
    )
    return buckets.toArrow().sort_by("bucket").to_pylist()


def _narrow_search_range(
    search_range: _TimeSearchRange, buckets: Iterable[dict]
) -> _TimeSearchRange | None:
    offset = search_range.offset
    for bucket in buckets:
        if search_range.first <= bucket["first"] <= search_range.last:
            if offset < bucket["times"]:
                return _TimeSearchRange(
                    bucket["first"], bucket["last"], bucket["times"], offset
                )
            offset -= bucket["times"]
    return None
