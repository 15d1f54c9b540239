"""Computing any combination of per-bar features with a single shuffle of the bars."""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.columns import INDICATOR_COLUMNS
from barcast.operators.formulas import FORMULAS, Formula
from barcast.operators.series import (
    Reach,
    Series,
    build_ordered_series,
    trim_to_lookback,
)
from barcast.operators.smoothing import with_ema_states
from barcast.operators.trailing import Trailing, plan_rolling_steps

Features = Iterable[str] | Mapping[str, Formula]

_MAX_FUSED_FEATURES = 12


def add_features(
    bars: DataFrame, features: Features = INDICATOR_COLUMNS, version: str | None = None
) -> DataFrame:
    """Return one row per bar with its existing columns, followed by any requested features not already present.

    ``features`` are names from ``FORMULAS``, or a mapping of new names to formulas. Rows are deduplicated by
    ticker and time, keeping the highest ``version``; without a version column, keys must be unique.
    """
    formulas = _get_missing_formulas(bars, features)
    series = _with_features(
        build_ordered_series(bars, get_window_extent(formulas), version), formulas
    )
    return _select_output(series.rows.filter("owned"), bars.columns, formulas)


def compute_latest_features(
    bars: DataFrame, features: Features = INDICATOR_COLUMNS, version: str | None = None
) -> DataFrame:
    """Like ``add_features``, but return only each ticker's latest bar.

    Forward fills and EMAs still reflect the full history, but rolling windows run only over the lookback period.
    """
    formulas = _get_missing_formulas(bars, features)
    extent = get_window_extent(formulas)
    series = trim_to_lookback(
        build_ordered_series(bars, extent, version, ends_only=True), extent
    )
    series = _with_features(
        series.add({"is_latest": "lead(bar_time) OVER series IS NULL"}), formulas
    )
    return _select_output(series.rows.filter("is_latest"), bars.columns, formulas)


def get_window_extent(features: Features) -> Reach:
    """Return the combined window extent that the features require."""
    return reduce(
        or_, (formula.reach for formula in resolve_formulas(features).values()), Reach()
    )


def resolve_formulas(features: Features) -> dict[str, Formula]:
    """Return a mapping of feature names to formulas."""
    return (
        dict(features)
        if isinstance(features, Mapping)
        else {name: FORMULAS[name] for name in features}
    )


def _get_missing_formulas(bars: DataFrame, features: Features) -> dict[str, Formula]:
    formulas = features if isinstance(features, Mapping) else FORMULAS
    return {name: formulas[name] for name in features if name not in bars.columns}


def _with_features(series: Series, formulas: Mapping[str, Formula]) -> Series:
    series = series.add(
        {
            name: sql
            for formula in formulas.values()
            for name, sql in formula.helpers.items()
        }
    )
    shifts = {
        name: sql
        for formula in formulas.values()
        for name, sql in formula.shifts.items()
    }
    windows = sorted(
        {window for formula in formulas.values() for window in formula.windows}
    )
    prepare = (
        _prepare_windows_with_ema
        if get_window_extent(formulas).smoothed
        else _prepare_windows
    )
    feature_exprs = {
        name: formula.sql for name, formula in formulas.items() if formula.sql != name
    }
    return prepare(series, shifts, windows).add(feature_exprs)


def _prepare_windows_with_ema(
    series: Series, shifts: dict[str, str], windows: Sequence[Trailing]
) -> Series:
    return replace(
        series, rows=with_ema_states(series.add(shifts).sorted_rows(), windows)
    )


def _prepare_windows(
    series: Series, shifts: dict[str, str], windows: Sequence[Trailing]
) -> Series:
    steps = list(plan_rolling_steps(windows))
    last_lags, last_aggregates = steps.pop() if steps else ({}, {})
    for lags, aggregates in steps:
        series = series.add(lags).add(aggregates).drop(lags)
    # Every window step copies the whole row, so compute the shifts in the last step instead of adding another.
    return series.add(last_lags | shifts).add(last_aggregates)


def _select_output(
    df: DataFrame, bar_columns: Sequence[str], features: Collection[str]
) -> DataFrame:
    """Select the bar and feature columns. With many features, add an observed row count as an optimisation barrier.

    Otherwise Spark fuses downstream steps with the formulas into a method too long for the JVM to compile, and a
    filter on all the features is pushed down below them, where constraint inference takes exponential time.
    """
    df = df.selectExpr(
        *[f"`{name}`" for name in (*bar_columns, *features) if name != "resume"]
    )
    if len(features) <= _MAX_FUSED_FEATURES:
        return df
    return df.observe(f"features-{uuid.uuid4().hex}", F.count("*").alias("bars"))
