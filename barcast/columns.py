"""Column names shared by bars, indicators and models."""

BAR_KEY = ("ticker", "bar_time")
OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_VALUE_COLUMNS = (*OHLCV_COLUMNS, "open_int")

# Indicator lags and window lengths, in bars.
RETURN_LAGS = (1, 5, 20, 60)
MOMENTUM_LAGS = (10, 20, 60)
WINDOW_LENGTHS = (5, 10, 20, 50, 100, 200)

RETURN_COLUMNS = tuple(f"return_{lag}d" for lag in RETURN_LAGS)
MOMENTUM_COLUMNS = tuple(f"momentum_{lag}" for lag in MOMENTUM_LAGS)
MOVING_AVERAGE_COLUMNS = tuple(f"ma_{length}" for length in WINDOW_LENGTHS)
MA_DISTANCE_COLUMNS = tuple(f"close_vs_ma_{length}" for length in WINDOW_LENGTHS)
VOLATILITY_COLUMNS = tuple(f"volatility_{length}" for length in WINDOW_LENGTHS)
PRICE_RANGE_COLUMNS = ("hl_range", "co_range", "oc_gap")
VOLUME_INDICATOR_COLUMNS = ("volume_change", "volume_ma_20", "volume_vs_ma20")
MACD_COLUMNS = ("macd", "macd_signal", "macd_hist")

# The 36 indicators. Together with the OHLCV columns they form the 41 model inputs, in the order the models expect.
INDICATOR_COLUMNS = (
    *RETURN_COLUMNS,
    *MOVING_AVERAGE_COLUMNS,
    *VOLATILITY_COLUMNS,
    *PRICE_RANGE_COLUMNS,
    *VOLUME_INDICATOR_COLUMNS,
    *MA_DISTANCE_COLUMNS,
    *MOMENTUM_COLUMNS,
    "rsi_14",
    *MACD_COLUMNS,
    "bollinger_pos",
)
MODEL_INPUTS = (*OHLCV_COLUMNS, *INDICATOR_COLUMNS)
