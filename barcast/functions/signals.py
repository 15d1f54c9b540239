"""Expressions that derive signals and report ordering from predicted returns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.horizons import HORIZONS

# Minimum predicted return for each signal, in descending order.
SIGNAL_THRESHOLDS = (("Buy", 0.08), ("Hold", 0.02), ("Weak", -0.05))
LOWEST_SIGNAL = "Avoid"
NO_SIGNAL = "Insufficient Data"


def classify_signal(score: Column) -> Column:
    """Map a predicted return to a signal."""
    signal = F.when(score.isNull() | F.isnan(score), NO_SIGNAL)
    for name, threshold in SIGNAL_THRESHOLDS:
        signal = signal.when(score >= threshold, name)
    return signal.otherwise(LOWEST_SIGNAL)


def array_mean_ignore_nulls(values: Column) -> Column:
    """Return the mean of an array's non-null values, summed left to right, or null if there are none."""
    non_null = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
    )


def score_sort_key(score: Column) -> Column:
    """Return an ascending sort key that puts the highest score first and nulls last, breaking ties by ticker."""
    return F.struct(
        score.isNull().alias("unscored"), (-score).alias("negated"), F.col("ticker")
    )


def select_by_horizon(
    horizon: Column,
    value_fn: Callable[[str], Column | int],
    horizons: Sequence[str] = HORIZONS,
) -> Column:
    """Select the value for each row's horizon, or null if the horizon is not in ``horizons``."""
    return F.coalesce(*[F.when(horizon == name, value_fn(name)) for name in horizons])
