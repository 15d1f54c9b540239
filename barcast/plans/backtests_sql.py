"""DuckDB reference queries for ``barcast.plans.backtests``."""

from barcast.plans.inputs_sql import SHARED_CTES, format_each, error_metrics_sql, signal

_MEAN_RANK_SQL = (
    "rank() OVER (PARTITION BY run_id, horizon ORDER BY {0})"
    " + (count(*) OVER (PARTITION BY run_id, horizon, {0}) - 1) / 2 AS {0}_rank"
)

FORECAST_ERRORS = f"""{SHARED_CTES}
SELECT run_id, horizon, count(*) AS row_count, {error_metrics_sql()}
FROM outcomes WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY run_id, horizon"""

FORECAST_RANK_CORRELATION = f"""{SHARED_CTES},
ranks AS (SELECT *, {format_each(_MEAN_RANK_SQL, ["p", "y"])} FROM outcomes WHERE y IS NOT NULL AND p IS NOT NULL)
SELECT run_id, horizon, count(*) AS row_count,
       CASE WHEN min(p) < max(p) AND min(y) < max(y) THEN corr(p_rank, y_rank) END AS rank_correlation
FROM ranks GROUP BY run_id, horizon"""

SIGNAL_BACKTEST = f"""{SHARED_CTES}
SELECT horizon, {signal("p")} AS signal, count(*) AS forecast_count, count(y) AS outcome_count,
       avg(y) AS mean_outcome, avg((y > 0)::DOUBLE) AS up_share
FROM outcomes GROUP BY ALL"""

TOP_PICK_RETURNS = f"""{SHARED_CTES},
scored AS (
    SELECT run_id, y, row_number() OVER (PARTITION BY run_id ORDER BY p DESC, ticker) <= 10 AS picked
    FROM outcomes WHERE horizon = 'month' AND p IS NOT NULL
)
SELECT run_id, count(*) FILTER (picked) AS pick_count, count(y) FILTER (picked) AS pick_outcomes,
       avg(y) FILTER (picked) AS pick_return, avg(y) AS market_return, pick_return - market_return AS excess_return
FROM scored GROUP BY run_id"""

FORECAST_CALIBRATION = f"""{SHARED_CTES},
placed AS (
    SELECT *, (row_number() OVER (ranking ORDER BY p DESC, ticker) - 1) * 10 // count(*) OVER ranking + 1 AS decile
    FROM outcomes WHERE p IS NOT NULL WINDOW ranking AS (PARTITION BY run_id, horizon)
)
SELECT horizon, decile::INTEGER AS decile, count(*) AS row_count, avg(p) AS mean_prediction, avg(y) AS mean_outcome
FROM placed WHERE y IS NOT NULL GROUP BY ALL"""
