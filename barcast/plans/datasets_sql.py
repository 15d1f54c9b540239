"""DuckDB reference queries for ``barcast.plans.datasets``."""

from barcast.columns import MODEL_INPUTS
from barcast.plans.inputs_sql import MODEL_INPUTS_SQL, SHARED_CTES, format_each

_STATISTICS_CTES = f"""{SHARED_CTES},
statistics AS (
    SELECT horizon, feature, count(x) AS train_rows, avg(x) AS scaler_mean,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scaler_scale,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT horizon, unnest({list(MODEL_INPUTS)}) AS feature FROM horizon_lengths)
    LEFT JOIN (FROM clean_values WHERE split = 'train') USING (horizon, feature) GROUP BY ALL
)"""

_STANDARDIZED_INPUT_TEMPLATE = (
    "({0} - (SELECT scaler_mean FROM week WHERE feature = '{0}'))"
    " / (SELECT scaler_scale FROM week WHERE feature = '{0}') AS {0}"
)

TRAINING_ROWS = f"""{SHARED_CTES}
SELECT ticker, bar_time, split, {MODEL_INPUTS_SQL}, y AS target_month FROM clean WHERE horizon = 'month'"""

SPLIT_ROW_COUNTS = f"""{SHARED_CTES},
flagged AS (
    SELECT horizon, splits.split, complete.split IS NOT NULL AS is_complete, y
    FROM labels JOIN splits USING (bar_time) LEFT JOIN complete USING (ticker, bar_time)
)
SELECT horizon, split, count(is_complete) AS bar_count, count(*) FILTER (NOT is_complete) AS incomplete_rows,
       count(*) FILTER (is_complete AND y IS NULL) AS unlabelled_rows, count(y) FILTER (is_complete) AS clean_rows
FROM (SELECT horizon, unnest(['train', 'valid', 'test']) AS split FROM horizon_lengths)
LEFT JOIN flagged USING (horizon, split) GROUP BY ALL"""

SCORABLE_TICKERS = f"""{SHARED_CTES},
gaps AS (
    SELECT ticker, bar_time, [{format_each("CASE WHEN {0} IS NULL THEN '{0}' END", MODEL_INPUTS)}] AS names FROM latest
)
SELECT ticker, bar_time, bar_no AS bar_count, list_count(names) = 0 AS scorable,
       list_sort(list_filter(names, lambda name: name IS NOT NULL)) AS missing_inputs
FROM gaps JOIN numbered USING (ticker, bar_time)"""

SCALER_STATISTICS = f"{_STATISTICS_CTES} SELECT * EXCLUDE (correlation) FROM statistics"

STANDARDIZED_INPUTS = f"""{_STATISTICS_CTES},
week AS MATERIALIZED (FROM statistics WHERE horizon = 'week' AND train_rows > 0)
SELECT ticker, bar_time, split, {format_each(_STANDARDIZED_INPUT_TEMPLATE, MODEL_INPUTS)}, y AS target_week
FROM clean SEMI JOIN week USING (horizon)"""

FEATURE_DRIFT = f"""{_STATISTICS_CTES},
later AS (
    SELECT feature, split, (x - scaler_mean) / scaler_scale AS z
    FROM clean_values JOIN statistics USING (horizon, feature)
    WHERE horizon = 'month' AND split != 'train' AND train_rows > 0
)
SELECT feature, split, count(*) AS row_count, avg(z) AS mean_z, stddev_pop(z) AS std_z,
       avg((abs(z) > 3)::DOUBLE) AS outlier_share
FROM later GROUP BY ALL"""

FEATURE_TARGET_CORRELATION = f"""{_STATISTICS_CTES}
SELECT horizon, feature, train_rows AS row_count, correlation FROM statistics"""
