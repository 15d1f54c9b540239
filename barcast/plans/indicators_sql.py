"""DuckDB reference queries for ``barcast.plans.indicators``."""

from barcast import columns
from barcast.plans.inputs_sql import SHARED_CTES


def _build_per_bar_query(source: str, *column_names: str) -> str:
    return f"{SHARED_CTES} SELECT ticker, bar_time, {', '.join(column_names)} FROM {source}"


RETURNS_AND_MOMENTUM = _build_per_bar_query(
    "windowed", *columns.RETURN_COLUMNS, *columns.MOMENTUM_COLUMNS
)
BAR_RANGES = _build_per_bar_query("windowed", *columns.PRICE_RANGE_COLUMNS)
VOLUME_INDICATORS = _build_per_bar_query("windowed", *columns.VOLUME_INDICATOR_COLUMNS)
MOVING_AVERAGES = _build_per_bar_query(
    "windowed", *columns.MOVING_AVERAGE_COLUMNS, *columns.MA_DISTANCE_COLUMNS
)
VOLATILITY = _build_per_bar_query("windowed", *columns.VOLATILITY_COLUMNS)
RSI = _build_per_bar_query("windowed", "rsi_14")
EMA = _build_per_bar_query("averages", "ema_12", "ema_26")
MACD = _build_per_bar_query(
    "macd_lines JOIN bars USING (ticker, bar_time)",
    "close_price",
    *columns.MACD_COLUMNS,
)
BOLLINGER_POSITION = _build_per_bar_query("windowed", "bollinger_pos")
FEATURE_TABLE = _build_per_bar_query("features", *columns.MODEL_INPUTS, "open_int")
