"""DuckDB reference queries for ``barcast.plans.adjusted``."""

from barcast.columns import OHLCV_COLUMNS
from barcast.plans.inputs_sql import SHARED_CTES, format_each
from barcast.plans.past_runs_sql import RUN_SIGNALS as _RUN_SIGNALS

SPLIT_ADJUSTED_BARS = f"""{SHARED_CTES},
standing AS (FROM corporate_actions QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, effective_time)),
counting AS (
    FROM standing JOIN (SELECT ticker, max(bar_time) AS last_time FROM bars GROUP BY ticker) USING (ticker)
    WHERE isfinite(split_ratio) AND split_ratio > 0 AND effective_time <= last_time
),
factors AS (
    SELECT bars.ticker, bar_time, coalesce(product(split_ratio), 1) AS split_factor
    FROM bars LEFT JOIN counting ON bars.ticker = counting.ticker AND effective_time > bar_time GROUP BY ALL
)
SELECT ticker, bar_time, {format_each("{0} / split_factor AS {0}", OHLCV_COLUMNS[:-1])},
       volume * split_factor AS volume, open_int, split_factor
FROM bars JOIN factors USING (ticker, bar_time)"""

PORTFOLIO_BACKTEST = f"""WITH
closes AS (SELECT ticker, bar_time, close_price FROM ({SPLIT_ADJUSTED_BARS}) WHERE close_price > 0),
runs AS (
    SELECT max(run_id) AS run_id, run_at, lead(run_at) OVER (ORDER BY run_at) AS sold_at
    FROM forecast_runs GROUP BY run_at
),
picks AS (FROM ({_RUN_SIGNALS}) JOIN runs USING (run_id) WHERE signal = 'Buy'),
holdings AS (
    SELECT run_id, sold_at, picks.ticker, close_price AS paid
    FROM picks ASOF JOIN closes ON picks.ticker = closes.ticker AND run_at >= bar_time
),
results AS (
    SELECT run_id, avg(close_price / paid) AS growth
    FROM holdings ASOF JOIN closes ON holdings.ticker = closes.ticker AND sold_at >= bar_time GROUP BY run_id
),
stakes AS (
    SELECT run_id, run_at,
           coalesce(product(growth) OVER (ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS stake
    FROM runs LEFT JOIN results USING (run_id)
),
dates AS (SELECT DISTINCT bar_time::DATE AS bar_date, bar_time::DATE + INTERVAL 1 DAY AS midnight FROM price_bars),
held AS (FROM dates ASOF JOIN stakes ON midnight > run_at LEFT JOIN holdings USING (run_id)),
valued AS (
    SELECT bar_date, run_id, count(paid) AS holding_count,
           any_value(stake) * coalesce(avg(close_price / paid), 1) AS portfolio_value
    FROM held ASOF LEFT JOIN closes ON held.ticker = closes.ticker AND midnight > bar_time GROUP BY bar_date, run_id
)
SELECT *, portfolio_value / lag(portfolio_value, 1, 1) OVER (ORDER BY bar_date) - 1 AS daily_return,
       1 - portfolio_value / greatest(1, max(portfolio_value) OVER (ORDER BY bar_date)) AS drawdown
FROM valued"""
