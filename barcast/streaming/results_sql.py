"""DuckDB SQL for the streaming jobs' final results, which do not depend on how the input was batched."""

from barcast.horizons import DEFAULT_HORIZONS
from barcast.plans.forecast_sql import build_report_sql
from barcast.plans.inputs_sql import (
    NUMERIC_COLUMNS_SQL,
    SHARED_CTES,
    error_metrics_sql,
    build_shared_ctes,
)
from barcast.plans.panel_sql import DAILY_COLUMNS

STREAM_LATEST_BAR = f"""{SHARED_CTES}
SELECT ticker, bar_time, update_id, {NUMERIC_COLUMNS_SQL}
FROM feed_bars QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)"""

STREAM_DAILY_ROLLUP = (
    f"{SHARED_CTES} SELECT {DAILY_COLUMNS} FROM feed_bars GROUP BY ALL"
)

STREAM_INDICATORS = f"""{build_shared_ctes("merged_bars")}
SELECT ticker, bar_time, close_price, return_1d, ma_20, ma_200, volatility_20, rsi_14, macd, macd_signal, macd_hist,
       bollinger_pos
FROM features SEMI JOIN feed_bars USING (ticker, bar_time)"""

STREAM_FORECAST = build_report_sql(
    DEFAULT_HORIZONS,
    "pred_month",
    "pred_month DESC NULLS LAST, ticker",
    bars="merged_bars",
)

STREAM_FORECAST_ERRORS = f"""{SHARED_CTES}
SELECT horizon, count(*) AS row_count, {error_metrics_sql()}
FROM outcomes WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY horizon"""
