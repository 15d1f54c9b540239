"""Forecast horizons: lengths, aliases and column names."""

from collections.abc import Iterable

# Length of each horizon in bars.
HORIZON_BARS = {
    "day": 1,
    "week": 5,
    "month": 21,
    "2month": 42,
    "3month": 63,
    "6month": 126,
    "year": 252,
}
HORIZONS = tuple(HORIZON_BARS)
DEFAULT_HORIZONS = ("day", "week", "month")

# When requested, this horizon determines the report's signal, sort order and chart.
PRIMARY_HORIZON = "month"

# Aliases accepted in addition to each horizon's canonical name.
_HORIZON_ALIASES = {
    "day": ("1day", "1-day", "d"),
    "week": ("1week", "1-week", "w"),
    "month": ("1month", "1-month", "m"),
    "2month": ("2months", "2-month"),
    "3month": ("3months", "3-month"),
    "6month": ("6months", "6-month"),
    "year": ("1year", "1-year", "y"),
}


def parse_horizon(spelling: str) -> str:
    """Resolve a horizon name or alias to its canonical name, ignoring case and whitespace."""
    normalized = "".join(spelling.lower().split())
    for horizon, aliases in _HORIZON_ALIASES.items():
        if normalized == horizon or normalized in aliases:
            return horizon
    raise ValueError(f"Unknown horizon {spelling!r}; choose from {', '.join(HORIZONS)}")


def resolve_horizons(names: Iterable[str]) -> tuple[str, ...]:
    """Resolve names or aliases to deduplicated canonical names, preserving first-seen order."""
    horizons = tuple(dict.fromkeys(map(parse_horizon, names)))
    if not horizons:
        raise ValueError("Request at least one horizon")
    return horizons


def target_column(horizon: str) -> str:
    """Return the column name for a horizon's realised return."""
    return f"target_{horizon}"


def end_time_column(horizon: str) -> str:
    """Return the column name for the timestamp of a horizon's last bar."""
    return f"end_time_{horizon}"


def prediction_column(horizon: str) -> str:
    """Return the column name for a horizon's predicted return."""
    return f"pred_{horizon}"


TARGET_COLUMNS = tuple(map(target_column, HORIZONS))
END_TIME_COLUMNS = tuple(map(end_time_column, HORIZONS))
