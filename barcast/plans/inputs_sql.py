"""DuckDB SQL for the definitions that many jobs share. ``SHARED`` is a WITH clause holding all of them.

The SQL takes the plainest route, with sliding frames and a recursive query, so that it checks the
jobs' faster ones independently.
"""

from collections.abc import Iterable

from barcast.columns import (
    OHLCV_COLUMNS,
    MODEL_INPUTS,
    MOMENTUM_LAGS,
    RETURN_LAGS,
    WINDOW_LENGTHS,
)
from barcast.horizons import HORIZON_BARS


def format_each(template: str, values: Iterable) -> str:
    """The template filled in with each value, separated by commas."""
    return ", ".join(template.format(value) for value in values)


def error_metrics_sql(prefix: str = "", where: str = "true") -> str:
    """The four metrics of outcome ``y`` and prediction ``p``."""
    only = f"FILTER ({where})"
    return f"""
        avg(abs(y - p)) {only} AS {prefix}mae,
        sqrt(avg((y - p) ** 2) {only}) AS {prefix}rmse,
        CASE WHEN count(y) {only} < 2 THEN NULL
             WHEN min(y) {only} = max(y) {only} THEN (sum((y - p) ** 2) {only} = 0)::DOUBLE
             ELSE 1 - avg((y - p) ** 2) {only} / var_pop(y) {only} END AS {prefix}r2,
        avg(((y > 0) = (p > 0))::DOUBLE) {only} AS {prefix}directional_accuracy"""


def signal(score: str) -> str:
    """The signal of a predicted return."""
    return f"""CASE WHEN {score} >= 0.08::DOUBLE THEN 'Buy' WHEN {score} >= 0.02::DOUBLE THEN 'Hold'
        WHEN {score} >= -0.05::DOUBLE THEN 'Weak' WHEN {score} IS NOT NULL THEN 'Avoid' ELSE 'Insufficient Data' END"""


def weekday_after_sql(time: str, count: str | int) -> str:
    """The n-th weekday after a time, looked up in ``weekday_offsets``."""
    return f"({time}::DATE + (SELECT days FROM weekday_offsets WHERE start = isodow({time}) AND nth = {count}))"


def _pct_change_sql(column: str, bars: int | str) -> str:
    return f"{column} / nullif(lag({column}, {bars}) OVER series, 0) - 1"


def _rolling_agg_sql(aggregate: str, column: str, length: int) -> str:
    frame = f"OVER (series ROWS {length - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {length} THEN {aggregate}({column}) {frame} END"


def _ema_step_sql(old: str, value: str, gap: str, span: int) -> str:
    new_weight = f"(2::DOUBLE / {span + 1})"
    old_weight = f"pow(1 - {new_weight}, {gap} + 1)"
    return f"coalesce(({old_weight} * {old} + {new_weight} * {value}) / ({old_weight} + {new_weight}), {old}, {value})"


NUMERIC_COLUMNS_SQL = ", ".join(OHLCV_COLUMNS)
MODEL_INPUTS_SQL = ", ".join(MODEL_INPUTS)
SERIES_WINDOW_SQL = "WINDOW series AS (PARTITION BY ticker ORDER BY bar_time)"

_FINITE_COLUMNS_SQL = format_each(
    "CASE WHEN isfinite({0}) THEN {0} END AS {0}", OHLCV_COLUMNS
)

_BAR_CTES = f"""
stored_rows AS (SELECT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM price_bars),
stored_bars AS (
    SELECT * FROM stored_rows QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY bar_id DESC) = 1
),
feed_bars AS (
    SELECT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM bar_feed WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY update_id DESC) = 1
),
merged_bars AS (
    SELECT ticker, bar_time, {NUMERIC_COLUMNS_SQL}, open_int FROM feed_bars
    UNION ALL
    SELECT ticker, bar_time, {NUMERIC_COLUMNS_SQL}, open_int FROM stored_bars ANTI JOIN feed_bars USING (ticker, bar_time)
)"""

_CALENDAR_CTES = f"""
horizon_lengths(horizon, bars_ahead) AS (VALUES {format_each("{}", HORIZON_BARS.items())}),
weekday_offsets AS (
    SELECT start, days::INTEGER AS days, row_number() OVER (PARTITION BY start ORDER BY days) AS nth
    FROM (SELECT start, unnest(range(1, 400)) AS days FROM range(1, 8) starts(start))
    WHERE (start - 1 + days) % 7 < 5
),
splits AS (
    SELECT bar_time, CASE WHEN place <= floor(total * 0.7::DOUBLE) THEN 'train'
                          WHEN place <= floor(total * 0.85::DOUBLE) THEN 'valid' ELSE 'test' END AS split
    FROM (SELECT bar_time, row_number() OVER (ORDER BY bar_time) AS place, count(*) OVER () AS total
          FROM bars GROUP BY bar_time)
)"""

_FEATURE_CTES = f"""
numbered AS MATERIALIZED (SELECT ticker, bar_time, close_price, row_number() OVER series AS bar_no FROM bars {SERIES_WINDOW_SQL}),
averages(ticker, bar_time, bar_no, ema_12, ema_26, macd_signal, gap) AS (
    SELECT ticker, bar_time, bar_no, close_price, close_price, 0 * close_price, 0 FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT bar.ticker, bar.bar_time, bar.bar_no,
           {_ema_step_sql("ema_12", "close_price", "gap", 12)} AS fast,
           {_ema_step_sql("ema_26", "close_price", "gap", 26)} AS slow,
           {_ema_step_sql("macd_signal", "(fast - slow)", "0", 9)},
           CASE WHEN close_price IS NULL THEN gap + 1 ELSE 0 END
    FROM averages JOIN numbered bar ON bar.ticker = averages.ticker AND bar.bar_no = averages.bar_no + 1
),
filled AS (
    SELECT *, {format_each("last_value({0} IGNORE NULLS) OVER series AS filled_{0}", OHLCV_COLUMNS)},
           close_price - lag(close_price) OVER series AS move
    FROM bars {SERIES_WINDOW_SQL}
),
changes AS (
    SELECT *, (abs(move) + move) / 2 AS gain, (abs(move) - move) / 2 AS loss,
           {format_each(_pct_change_sql("filled_close_price", "{0}") + " AS return_{0}d", RETURN_LAGS)},
           {format_each(_pct_change_sql("filled_close_price", "{0}") + " AS momentum_{0}", MOMENTUM_LAGS)},
           {_pct_change_sql("filled_open_price", 1)} AS oc_gap, {_pct_change_sql("filled_volume", 1)} AS volume_change
    FROM filled {SERIES_WINDOW_SQL}
),
rolling AS (
    SELECT *, {", ".join(f"{_rolling_agg_sql('avg', 'close_price', n)} AS ma_{n}" for n in WINDOW_LENGTHS)},
           {", ".join(f"{_rolling_agg_sql('stddev_samp', 'return_1d', n)} AS volatility_{n}" for n in WINDOW_LENGTHS)},
           {_rolling_agg_sql("avg", "volume", 20)} AS volume_ma_20,
           100 - 100 / (1 + {_rolling_agg_sql("avg", "gain", 14)} / nullif({_rolling_agg_sql("avg", "loss", 14)}, 0)) AS rsi_14,
           CASE WHEN {_rolling_agg_sql("min", "close_price", 20)} < {_rolling_agg_sql("max", "close_price", 20)}
                THEN {_rolling_agg_sql("stddev_samp", "close_price", 20)} END AS deviation_20
    FROM changes {SERIES_WINDOW_SQL}
),
windowed AS (
    SELECT *, {format_each("close_price / nullif(ma_{0}, 0) - 1 AS close_vs_ma_{0}", WINDOW_LENGTHS)},
           volume / nullif(volume_ma_20, 0) - 1 AS volume_vs_ma20,
           (high_price - low_price) / nullif(close_price, 0) AS hl_range,
           (close_price - open_price) / nullif(open_price, 0) AS co_range,
           (close_price - ma_20 + 2 * deviation_20) / (4 * deviation_20) AS bollinger_pos
    FROM rolling
),
macd_lines AS (SELECT *, ema_12 - ema_26 AS macd, ema_12 - ema_26 - macd_signal AS macd_hist FROM averages),
features AS (SELECT ticker, bar_time, {MODEL_INPUTS_SQL}, open_int FROM windowed JOIN macd_lines USING (ticker, bar_time))"""

_LABEL_CTES = f"""
labels AS (
    SELECT bar.ticker, bar.bar_time, horizon, bars_ahead, later.bar_time AS end_time,
           (later.close_price - bar.close_price) / nullif(bar.close_price, 0) AS y
    FROM (SELECT *, unnest({list(HORIZON_BARS)}) AS horizon FROM numbered) bar
    JOIN horizon_lengths USING (horizon)
    LEFT JOIN numbered later ON later.ticker = bar.ticker AND later.bar_no = bar.bar_no + bars_ahead
),
complete AS (SELECT * FROM features JOIN splits USING (bar_time) WHERE {" + ".join(MODEL_INPUTS)} IS NOT NULL),
clean AS (SELECT * FROM complete JOIN labels USING (ticker, bar_time) WHERE y IS NOT NULL),
clean_values AS (
    SELECT horizon, split, y, unnest({list(MODEL_INPUTS)}) AS feature, unnest([{MODEL_INPUTS_SQL}]) AS x FROM clean
)"""

_PREDICTION_CTES = f"""
neurons AS (
    SELECT horizon, depth, unit, layer.bias[unit] AS bias, list_transform(layer.weights, lambda w: w[unit]) AS weights
    FROM (SELECT *, generate_subscripts(layer.bias, 1) AS unit
          FROM (SELECT horizon, unnest(layers) AS layer, generate_subscripts(layers, 1) AS depth FROM saved_models))
),
layer_0 AS (
    SELECT ticker, bar_time, horizon, list(coalesce((value - mean) / scale, 0) ORDER BY place) AS x
    FROM (SELECT ticker, bar_time, unnest({list(MODEL_INPUTS)}) AS feature, unnest([{MODEL_INPUTS_SQL}]) AS value FROM to_score)
    JOIN (SELECT horizon, unnest(feature_columns) AS feature, unnest(scaler_mean) AS mean,
                 unnest(scaler_scale) AS scale, generate_subscripts(scaler_mean, 1) AS place
          FROM saved_models) USING (feature)
    GROUP BY ticker, bar_time, horizon HAVING count(value) = count(*)
),
layer_1 AS (
    SELECT ticker, bar_time, horizon, list(greatest(list_dot_product(x, weights) + bias, 0) ORDER BY unit) AS x
    FROM layer_0 JOIN neurons USING (horizon) WHERE depth = 1 GROUP BY ALL
),
layer_2 AS (
    SELECT ticker, bar_time, horizon, list(greatest(list_dot_product(x, weights) + bias, 0) ORDER BY unit) AS x
    FROM layer_1 JOIN neurons USING (horizon) WHERE depth = 2 GROUP BY ALL
),
predictions AS (
    SELECT ticker, bar_time, horizon, list_dot_product(x, weights) + bias AS p
    FROM layer_2 JOIN neurons USING (horizon) WHERE depth = 3
)"""

_FORECAST_CTES = """
forecasts AS (
    SELECT run_id, ticker, horizon, bar_time, CASE WHEN isfinite(predicted_return) THEN predicted_return END AS p
    FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker, horizon ORDER BY forecast_id DESC) = 1
),
requested AS (SELECT * FROM forecasts JOIN forecast_runs USING (run_id) WHERE list_contains(horizons, horizon)),
outcomes AS (SELECT forecasts.*, y FROM forecasts LEFT JOIN labels USING (ticker, bar_time, horizon))"""


def build_shared_ctes(bars: str = "stored_bars", to_score: str = "features") -> str:
    """The WITH clause over ``stored_bars`` or ``merged_bars``, scoring ``features`` or only the ``latest``."""
    return f"""WITH RECURSIVE {_BAR_CTES}, bars AS (FROM {bars}), {_CALENDAR_CTES}, {_FEATURE_CTES}, {_LABEL_CTES},
latest AS (SELECT * FROM features QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)),
to_score AS (FROM {to_score}), {_PREDICTION_CTES}, {_FORECAST_CTES}
"""


SHARED_CTES = build_shared_ctes()
