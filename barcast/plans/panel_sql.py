"""DuckDB SQL for the results of ``barcast.plans.panel``."""

from barcast.plans.inputs_sql import NUMERIC_COLUMNS_SQL, SERIES_WINDOW_SQL, SHARED_CTES

PANEL_SUMMARY = """
SELECT count(*) AS row_count, count(DISTINCT (ticker, bar_time)) AS bar_count, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT bar_time) AS time_count, min(bar_time) AS first_time, max(bar_time) AS last_time
FROM price_bars"""

DUPLICATE_BAR_KEYS = f"""{SHARED_CTES}
SELECT ticker, bar_time, count(*) AS copies, count(DISTINCT ({NUMERIC_COLUMNS_SQL}, open_int)) AS versions,
       max(bar_id) AS kept_bar_id
FROM stored_rows GROUP BY ALL HAVING count(*) > 1"""

SERIES_ORDER = f"""{SHARED_CTES}
SELECT ticker, bar_time, row_number() OVER series AS bar_no, bar_id, {NUMERIC_COLUMNS_SQL}, open_int FROM bars {SERIES_WINDOW_SQL}"""

TRADING_CALENDAR = """
SELECT bar_time, row_number() OVER (ORDER BY bar_time) AS time_no, count(*) OVER () AS time_count,
       count(DISTINCT ticker) AS ticker_count
FROM price_bars GROUP BY bar_time"""

LATEST_BAR = f"""{SHARED_CTES}
SELECT ticker, bar_time, bar_time::DATE::VARCHAR AS start_date, {NUMERIC_COLUMNS_SQL}, open_int
FROM bars QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)"""

TICKER_COVERAGE = f"""{SHARED_CTES},
days AS (SELECT *, dense_rank() OVER (ORDER BY bar_time::DATE) AS day_no FROM bars),
gaps AS (SELECT *, day_no - lag(day_no) OVER series - 1 AS gap FROM days {SERIES_WINDOW_SQL})
SELECT ticker, count(*) AS bar_count, count(*) - count(close_price) AS null_closes,
       min(bar_time)::DATE AS first_date, max(bar_time)::DATE AS last_date,
       max(day_no) - min(day_no) + 1 - count(DISTINCT day_no) AS missing_days, greatest(max(gap), 0) AS longest_gap,
       (SELECT max(day_no) FROM days) - max(day_no) AS stale_days
FROM gaps GROUP BY ticker"""

DAILY_COLUMNS = """ticker, bar_time::DATE AS bar_date,
       first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS close_price,
       sum(volume) AS volume, count(*) AS bar_count"""

DAILY_ROLLUP = f"{SHARED_CTES} SELECT {DAILY_COLUMNS} FROM bars GROUP BY ALL"

SUSPECT_BARS = f"""{SHARED_CTES}
SELECT ticker, bar_time, {NUMERIC_COLUMNS_SQL}, return_1d, concat_ws(',',
    CASE WHEN list_count([{NUMERIC_COLUMNS_SQL}]) < 5 THEN 'missing_number' END,
    CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 THEN 'non_positive_price' END,
    CASE WHEN high_price < low_price THEN 'high_below_low' END,
    CASE WHEN open_price NOT BETWEEN low_price AND high_price OR close_price NOT BETWEEN low_price AND high_price
         THEN 'outside_range' END,
    CASE WHEN volume <= 0 THEN 'no_volume' END,
    CASE WHEN return_1d < -0.45::DOUBLE OR return_1d > 0.8::DOUBLE THEN 'price_jump' END) AS faults
FROM changes WHERE faults != ''"""
