"""DuckDB SQL for the results of ``barcast.plans.updates``."""

from barcast.columns import BAR_VALUE_COLUMNS
from barcast.plans.inputs_sql import (
    MODEL_INPUTS_SQL,
    SHARED_CTES,
    format_each,
    build_shared_ctes,
)

BAR_UPSERT = f"""{SHARED_CTES}
SELECT merged.*,
       CASE WHEN stored.bar_id IS NULL THEN 'inserted'
            WHEN ({format_each("merged.{}", BAR_VALUE_COLUMNS)}) IS DISTINCT FROM ({format_each("stored.{}", BAR_VALUE_COLUMNS)}) THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM merged_bars merged LEFT JOIN stored_bars stored USING (ticker, bar_time)"""

INCREMENTAL_FEATURES = f"""{build_shared_ctes("merged_bars")}
SELECT ticker, bar_time, {MODEL_INPUTS_SQL}
FROM features JOIN (SELECT ticker, min(bar_time) AS since FROM feed_bars GROUP BY ticker) USING (ticker)
WHERE bar_time >= since"""

LABEL_BACKFILL = f"""
SELECT ticker, bar_time, horizon, stored.y AS old_target, merged.y AS new_target
FROM ({SHARED_CTES} FROM labels) stored JOIN ({build_shared_ctes("merged_bars")} FROM labels) merged USING (ticker, bar_time, horizon)
WHERE (stored.y IS NULL) != (merged.y IS NULL) OR abs(stored.y - merged.y) > 1e-12"""
