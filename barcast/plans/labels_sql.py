"""Equivalent DuckDB SQL queries for the plans in ``barcast.plans.labels``."""

from barcast.horizons import HORIZONS
from barcast.plans.inputs_sql import SHARED_CTES, format_each, weekday_after_sql

FORWARD_TARGETS = f"""{SHARED_CTES}
SELECT ticker, bar_time, {format_each("max(y) FILTER (horizon = '{0}') AS target_{0}", HORIZONS)} FROM labels GROUP BY ALL"""

TIME_SPLIT = f"{SHARED_CTES} SELECT ticker, bar_time, split FROM bars JOIN splits USING (bar_time)"

LABEL_LEAKAGE = f"""{SHARED_CTES},
labelled AS (
    SELECT ticker, horizon, own.split, own.split != later.split AS leaks
    FROM labels JOIN splits own USING (bar_time) JOIN splits later ON later.bar_time = end_time WHERE y IS NOT NULL
)
SELECT horizon, split, count(ticker) AS labelled_rows, count(*) FILTER (leaks) AS leaking_rows,
       count(DISTINCT ticker) FILTER (leaks) AS leaking_tickers
FROM (SELECT horizon, unnest(['train', 'valid']) AS split FROM horizon_lengths)
LEFT JOIN labelled USING (horizon, split) GROUP BY ALL"""

TARGET_DATE_SLIPPAGE = f"""{SHARED_CTES},
slips AS (SELECT ticker, horizon, end_time::DATE - {weekday_after_sql("bar_time", "bars_ahead")} AS slip FROM labels)
SELECT ticker, horizon, count(*) AS row_count, count(*) FILTER (slip = 0) AS on_time_rows,
       min(slip)::INTEGER AS min_slip, max(slip)::INTEGER AS max_slip, avg(slip) AS mean_slip
FROM slips WHERE slip IS NOT NULL GROUP BY ALL"""
