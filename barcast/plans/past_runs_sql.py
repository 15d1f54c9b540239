"""DuckDB SQL for the results of ``barcast.plans.past_runs``."""

from barcast.horizons import HORIZONS
from barcast.plans.inputs_sql import SHARED_CTES, format_each, signal, weekday_after_sql

_REPORT_CTES = f"""{SHARED_CTES},
with_rule AS (
    SELECT *, CASE WHEN len(horizons) = 1 THEN horizons[1] WHEN list_contains(horizons, 'month') THEN 'month'
                   ELSE 'ticker' END AS ranked_by
    FROM requested
),
reports AS (
    SELECT run_id, run_at, ranked_by, ticker, max(bar_time)::DATE::VARCHAR AS start_date,
           {format_each("max(p) FILTER (horizon = '{0}') AS pred_{0}", HORIZONS)},
           max(p) FILTER (horizon = ranked_by) AS predicted_return
    FROM with_rule GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY predicted_return DESC NULLS LAST, ticker) AS report_rank
    FROM reports
)"""

TARGET_DATES = f"""{SHARED_CTES}
SELECT run_id, ticker, horizon, bar_time::DATE::VARCHAR AS start_date,
       {weekday_after_sql("bar_time", "bars_ahead")}::VARCHAR AS target_date
FROM forecasts LEFT JOIN horizon_lengths USING (horizon)"""

RUN_SIGNALS = f"""{SHARED_CTES},
scores AS (
    SELECT run_id, ticker,
           CASE WHEN list_contains(horizons, 'month') THEN max(p) FILTER (horizon = 'month')
                ELSE sum(p ORDER BY list_position(horizons, horizon)) / count(p) END AS signal_score
    FROM requested GROUP BY run_id, horizons, ticker
)
SELECT *, {signal("signal_score")} AS signal FROM scores"""

RANKED_REPORTS = f"{_REPORT_CTES} SELECT run_id, ticker, start_date, {format_each('pred_{}', HORIZONS)}, report_rank FROM ranked"

TOP_PREDICTIONS = f"""{_REPORT_CTES}
SELECT run_id, report_rank, ticker, ranked_by, predicted_return FROM ranked WHERE report_rank <= 10"""

CHART_DATA = f"""{_REPORT_CTES}
SELECT run_id, ticker, horizon, p AS predicted_return,
       row_number() OVER (PARTITION BY run_id ORDER BY report_rank) AS chart_position
FROM requested JOIN ranked USING (run_id, ticker)
WHERE p IS NOT NULL AND horizon = CASE WHEN list_contains(horizons, 'month') THEN 'month' ELSE horizons[1] END"""

PREDICTION_LOOKUP = f"""{_REPORT_CTES},
last_bars AS (SELECT * FROM bars QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)),
newest AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_at DESC, run_id DESC) = 1)
SELECT ticker, bar_time::DATE::VARCHAR AS start_date, close_price AS latest_close, run_id,
       pred_day, pred_week, pred_month
FROM last_bars LEFT JOIN newest USING (ticker)"""

SIGNAL_CHANGES = f"""{SHARED_CTES},
signals AS (SELECT *, {signal("p")} AS signal FROM requested WHERE horizon = 'month')
SELECT ticker, run_id, signal, lag(run_id) OVER runs AS previous_run_id, lag(signal) OVER runs AS previous_signal
FROM signals WINDOW runs AS (PARTITION BY ticker ORDER BY run_at, run_id) QUALIFY signal != previous_signal"""

RUN_COVERAGE = f"""{SHARED_CTES},
attempts AS (SELECT run_id, ticker, horizon, count(*) AS attempts FROM forecast_log GROUP BY ALL)
SELECT run_id, horizon, run_at, count(ticker) AS ticker_count, count(*) FILTER (attempts > 1) AS retried_tickers,
       count(ticker) - count(p) AS unscored_tickers,
       count(*) FILTER (run_at::DATE - bar_time::DATE > 7) AS stale_tickers
FROM (SELECT run_id, run_at, unnest(horizons) AS horizon FROM forecast_runs)
LEFT JOIN (FROM forecasts JOIN attempts USING (run_id, ticker, horizon)) USING (run_id, horizon) GROUP BY ALL"""
