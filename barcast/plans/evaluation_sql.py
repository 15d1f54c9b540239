"""DuckDB reference queries for ``barcast.plans.evaluation``."""

from barcast.horizons import HORIZONS
from barcast.plans.inputs_sql import SHARED_CTES, format_each, error_metrics_sql

SCORE_HISTORY = f"""{SHARED_CTES}
SELECT ticker, bar_time, {format_each("max(p) FILTER (horizon = '{0}') AS pred_{0}", HORIZONS)}
FROM bars LEFT JOIN predictions USING (ticker, bar_time) GROUP BY ALL"""

_PREDICTION_LABEL_CTES = f"""{SHARED_CTES},
pairs AS (
    SELECT * FROM predictions JOIN labels USING (ticker, bar_time, horizon) JOIN splits USING (bar_time)
    WHERE y IS NOT NULL
)"""

EVALUATE_SAVED_MODELS = f"""{_PREDICTION_LABEL_CTES}
SELECT target_column AS target, {format_each("count(y) FILTER (split = '{0}') AS {0}_rows", ["train", "valid", "test"])},
       {error_metrics_sql("valid_", "split = 'valid'")}, {error_metrics_sql("test_", "split = 'test'")}
FROM saved_models LEFT JOIN pairs USING (horizon) GROUP BY target_column"""

VALIDATION_ERRORS = f"{_PREDICTION_LABEL_CTES} SELECT horizon, y - p AS error FROM pairs WHERE split = 'valid'"

TICKER_MODEL_ERRORS = f"""{_PREDICTION_LABEL_CTES}
SELECT ticker, count(*) AS row_count, avg(p - y) AS mean_error, {error_metrics_sql()}
FROM pairs WHERE horizon = 'month' AND split = 'test' GROUP BY ticker"""

BASELINE_METRICS = f"""{SHARED_CTES},
baselines AS (
    SELECT horizon, 'zero' AS baseline, 0::DOUBLE AS p FROM horizon_lengths
    UNION ALL
    SELECT horizon, 'train_mean', avg(y) FROM clean WHERE split = 'train' GROUP BY horizon
)
SELECT horizon, baseline, split, count(*) AS row_count, {error_metrics_sql()}
FROM clean JOIN baselines USING (horizon) WHERE split != 'train' GROUP BY horizon, baseline, split"""
