"""Definitions of all per-bar features: indicators, forward returns and bar numbers.

Offsets and window lengths are measured in bars, not days. A null operand or a zero divisor yields null.
"""

from dataclasses import dataclass, field

from barcast.columns import MOMENTUM_LAGS, RETURN_LAGS, WINDOW_LENGTHS
from barcast.horizons import HORIZON_BARS, end_time_column, target_column
from barcast.operators.series import Reach, filled_column
from barcast.operators.smoothing import STATE_COLUMNS
from barcast.operators.trailing import Trailing


@dataclass(frozen=True)
class Formula:
    """The SQL expression for one feature and its dependencies.

    ``helpers`` are intermediate per-bar columns that the ``windows`` aggregate. ``shifts`` are lag and lead
    expressions; naming them lets features share them and lets Spark evaluate them all in one pass.
    """

    sql: str
    reach: Reach = Reach()
    windows: tuple[Trailing, ...] = ()
    helpers: dict[str, str] = field(default_factory=dict)
    shifts: dict[str, str] = field(default_factory=dict)

    def reads(self, column: str) -> bool:
        """Return whether the feature depends on a bar column. Assumes derived column names contain the source name."""
        if self.reach.smoothed and column == "close_price":
            return True
        return any(
            column in sql
            for sql in (self.sql, *self.helpers.values(), *self.shifts.values())
        )


def relative_change(column: str, periods: int, fill_gaps: bool = True) -> Formula:
    """Ratio of a value to that ``periods`` bars earlier, minus 1. With ``fill_gaps``, both are forward-filled."""
    value, filled = (filled_column(column), (column,)) if fill_gaps else (column, ())
    lag_column = f"{value}_lag_{periods}"
    shifts = {lag_column: f"lag({value}, {periods}) OVER series"}
    return Formula(
        f"try_divide({value}, {lag_column}) - 1",
        Reach(periods, filled=filled),
        shifts=shifts,
    )


def moving_average(column: str, length: int) -> Formula:
    """Simple moving average of the last ``length`` values."""
    window = Trailing(column, length)
    return Formula(window.mean, Reach(length - 1), (window,))


def distance_from_average(column: str, length: int) -> Formula:
    """Ratio of a value to its moving average, minus 1."""
    window = Trailing(column, length)
    return Formula(
        f"try_divide({column}, {window.mean}) - 1", Reach(length - 1), (window,)
    )


def volatility(length: int) -> Formula:
    """Sample standard deviation of the last ``length`` one-bar returns, not annualised."""
    return_sql = "try_divide(last(close_price) IGNORE NULLS OVER so_far, lag(close_price) IGNORE NULLS OVER series) - 1"
    window = Trailing("step_return", length, spread=True)
    return Formula(
        window.deviation,
        Reach(length, filled=("close_price",)),
        (window,),
        {"step_return": return_sql},
    )


def relative_strength_index(length: int) -> Formula:
    """RSI from simple averages of gains and losses; null rather than 100 if the window has no losses."""
    change = "(close_price - lag(close_price) OVER series)"
    gains = Trailing("gain", length)
    losses = Trailing("loss", length)
    helpers = {
        "gain": f"if({change} < 0, 0, {change})",
        "loss": f"if({change} > 0, 0, -{change})",
    }
    rsi_sql = f"100 - 100 / (1 + try_divide({gains.total}, {losses.total}))"
    return Formula(rsi_sql, Reach(length), (gains, losses), helpers)


def bollinger_position(length: int, num_std: int = 2) -> Formula:
    """Bollinger %B of the close, with bands ``num_std`` standard deviations below (0) and above (1) its average."""
    mean_window = Trailing("close_price", length)
    std_window = Trailing("close_price", length, spread=True)
    position_sql = f"0.5D + try_divide(close_price - {mean_window.mean}, {2 * num_std} * {std_window.deviation})"
    return Formula(position_sql, Reach(length - 1), (mean_window, std_window))


def forward_return(periods: int) -> Formula:
    """Close-to-close return over the next ``periods`` bars; closes are not forward-filled."""
    lead_column = f"close_price_lead_{periods}"
    shifts = {lead_column: f"lead(close_price, {periods}) OVER series"}
    return Formula(
        f"try_divide({lead_column} - close_price, close_price)",
        Reach(after=periods),
        shifts=shifts,
    )


def forward_bar_time(periods: int) -> Formula:
    """Timestamp of the bar ``periods`` bars ahead."""
    lead_column = f"bar_time_lead_{periods}"
    return Formula(
        lead_column,
        Reach(after=periods),
        shifts={lead_column: f"lead(bar_time, {periods}) OVER series"},
    )


def smoothed(sql: str) -> Formula:
    """Formula for a SQL expression over the exponential moving averages of the close."""
    return Formula(sql, Reach(smoothed=True))


FORMULAS = {
    **{
        f"return_{periods}d": relative_change("close_price", periods)
        for periods in RETURN_LAGS
    },
    **{
        f"momentum_{periods}": relative_change("close_price", periods)
        for periods in MOMENTUM_LAGS
    },
    **{
        f"ma_{length}": moving_average("close_price", length)
        for length in WINDOW_LENGTHS
    },
    **{
        f"close_vs_ma_{length}": distance_from_average("close_price", length)
        for length in WINDOW_LENGTHS
    },
    **{f"volatility_{length}": volatility(length) for length in WINDOW_LENGTHS},
    "hl_range": Formula("try_divide(high_price - low_price, close_price)"),
    "co_range": Formula("try_divide(close_price - open_price, open_price)"),
    "oc_gap": relative_change("open_price", 1),
    "volume_change": relative_change("volume", 1),
    "volume_ma_20": moving_average("volume", 20),
    "volume_vs_ma20": distance_from_average("volume", 20),
    "rsi_14": relative_strength_index(14),
    "bollinger_pos": bollinger_position(20),
    **{name: smoothed(name) for name in STATE_COLUMNS},
    "macd": smoothed("ema_12 - ema_26"),
    "macd_hist": smoothed("ema_12 - ema_26 - macd_signal"),
    **{
        target_column(horizon): forward_return(periods)
        for horizon, periods in HORIZON_BARS.items()
    },
    **{
        end_time_column(horizon): forward_bar_time(periods)
        for horizon, periods in HORIZON_BARS.items()
    },
    "next_time": forward_bar_time(1),
    "bar_no": Formula("bar_no", Reach(numbered=True)),
    **{
        filled_column(column): Formula(filled_column(column), Reach(filled=(column,)))
        for column in ("open_price", "close_price", "volume")
    },
}
