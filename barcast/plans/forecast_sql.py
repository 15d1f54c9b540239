"""DuckDB reference queries for ``barcast.plans.forecast``."""

from collections.abc import Sequence

from barcast.horizons import DEFAULT_HORIZONS, HORIZON_BARS
from barcast.plans.inputs_sql import (
    SHARED_CTES,
    format_each,
    build_shared_ctes,
    signal,
    weekday_after_sql,
)


def _date_columns_sql(horizons: Sequence[str]) -> str:
    target_dates = [
        f"{weekday_after_sql('bar_time', HORIZON_BARS[horizon])}::VARCHAR AS target_{horizon}_date"
        for horizon in horizons
    ]
    return ", ".join(["bar_time::DATE::VARCHAR AS start_date", *target_dates])


def build_report_sql(
    horizons: Sequence[str], score_expr: str, order_by: str, bars: str = "stored_bars"
) -> str:
    """Build the report query for ``horizons``, deriving the signal from ``score_expr`` and ranking by ``order_by``."""
    return f"""{build_shared_ctes(bars, to_score="latest")},
scored AS (
    SELECT ticker, bar_time, close_price, {format_each("max(p) FILTER (horizon = '{0}') AS pred_{0}", horizons)}
    FROM latest LEFT JOIN predictions USING (ticker, bar_time) GROUP BY ALL
)
SELECT ticker, {_date_columns_sql(horizons)}, close_price AS latest_close, {format_each("pred_{}", horizons)},
       {signal(score_expr)} AS signal, row_number() OVER (ORDER BY {order_by}) AS report_rank
FROM scored"""


LATEST_FORECAST = build_report_sql(
    DEFAULT_HORIZONS, "pred_month", "pred_month DESC NULLS LAST, ticker"
)

LATEST_FORECAST_SINGLE_HORIZON = build_report_sql(
    ["3month"], "pred_3month", "pred_3month DESC NULLS LAST, ticker"
)

LATEST_FORECAST_BLENDED = build_report_sql(
    ["year", "2month", "week"],
    "list_avg([pred_year, pred_2month, pred_week])",
    "ticker",
)

MOMENTUM_LEADERS = f"""{SHARED_CTES},
last_bars AS (SELECT * FROM windowed QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker))
SELECT ticker, {_date_columns_sql(["month"])}, close_price AS latest_close, momentum_20, ma_20, rsi_14,
       {signal("momentum_20")} AS signal, row_number() OVER (ORDER BY momentum_20 DESC, ticker) AS report_rank
FROM last_bars WHERE momentum_20 IS NOT NULL QUALIFY report_rank <= 10"""

MONTH_END_REPLAY = f"""{SHARED_CTES},
month_ends AS (
    SELECT ticker, last_day(unnest(generate_series(
        date_trunc('month', min(bar_time)), (SELECT max(bar_time) FROM bars), INTERVAL 1 MONTH))) AS as_of
    FROM bars GROUP BY ticker
),
standing AS (
    SELECT as_of, bars.ticker, bar_time, close_price
    FROM month_ends ASOF JOIN bars ON month_ends.ticker = bars.ticker AND (as_of + 1)::TIMESTAMP > bar_time
)
SELECT as_of, ticker, bar_time, close_price AS latest_close, p AS pred_month, {signal("p")} AS signal,
       row_number() OVER (PARTITION BY as_of ORDER BY p DESC NULLS LAST, ticker) AS report_rank
FROM standing LEFT JOIN (FROM predictions WHERE horizon = 'month') USING (ticker, bar_time)"""
