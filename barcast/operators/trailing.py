"""Rolling sums and variances over the last N bars, built from ``lag`` instead of sliding frames.

Spark re-aggregates a sliding frame for every row, so a 200-bar window costs 200 updates per row. Here a
long window is aggregated from a few shorter ones: 200 bars are four blocks of 50, each ten blocks of 5.
Nothing is subtracted from a running total, so an outlier causes no rounding error after it leaves the window,
and equal values have a variance of exactly zero. A null or missing bar makes the result null.

``plan_rolling_steps`` implements this as window expressions. A plan that already sends its bars to Python for the
exponential moving averages uses ``BatchRollingAggregator`` in the same pass, which saves three wide window steps.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from barcast.arrays import to_numpy_array

# The block lengths aggregated by each successive window step.
_BLOCKS_BY_STEP = ((1,), (2, 5), (50,))


@dataclass(frozen=True, order=True)
class Trailing:
    """A rolling window over a column's last ``length`` values, for the mean or (with ``spread``) standard deviation."""

    column: str
    length: int
    spread: bool = False

    @property
    def total(self) -> str:
        """Name of the rolling sum column."""
        return f"{self.column}_sum_{self.length}" if self.length > 1 else self.column

    @property
    def squares(self) -> str:
        """Name of the column holding the sum of squared deviations from the window mean."""
        return f"{self.column}_squares_{self.length}"

    @property
    def statistic(self) -> str:
        """Name of the output column: ``squares`` if ``spread`` is set, otherwise ``total``."""
        return self.squares if self.spread else self.total

    @property
    def mean(self) -> str:
        """SQL expression for the rolling mean."""
        return f"({self.total} / {self.length})"

    @property
    def deviation(self) -> str:
        """SQL expression for the rolling sample standard deviation."""
        return f"sqrt({self.squares} / {self.length - 1})"

    @property
    def block(self) -> "Trailing":
        """The shorter window that this one is aggregated from."""
        sizes = (size for step in _BLOCKS_BY_STEP for size in step)
        return replace(
            self,
            length=max(
                size for size in sizes if size < self.length and self.length % size == 0
            ),
        )

    @property
    def block_lags(self) -> range:
        """Lag offsets, in bars, to the end of each block except the latest."""
        return range(self.block.length, self.length, self.block.length)


def plan_rolling_steps(
    windows: Iterable[Trailing],
) -> Iterator[tuple[dict[str, str], dict[str, str]]]:
    """Yield each step's lag and aggregate expressions, defining the columns that the windows' SQL references."""
    required = _resolve_window_dependencies(windows)
    for sizes in _BLOCKS_BY_STEP:
        lags, aggregates = {}, {}
        for window in (window for window in required if window.block.length in sizes):
            totals = _lagged_block_stats(window, window.block.total)
            aggregates[window.total] = " + ".join([window.block.total, *totals])
            lags |= totals
            if window.spread:
                squares = (
                    _lagged_block_stats(window, window.block.squares)
                    if window.block.length > 1
                    else {}
                )
                within_block = [window.block.squares, *squares] if squares else []
                aggregates[window.squares] = " + ".join(
                    [
                        *within_block,
                        _between_block_sum_of_squares(window.block, list(totals)),
                    ]
                )
                lags |= squares
        if aggregates:
            yield lags, aggregates


def _resolve_window_dependencies(windows: Iterable[Trailing]) -> list[Trailing]:
    """Return the windows and all the blocks they are aggregated from, in dependency order."""
    required = set()
    for window in windows:
        while window.length > 1:
            required.add(window)
            window = window.block
    return sorted(required)


def _lagged_block_stats(window: Trailing, statistic: str) -> dict[str, str]:
    """Return lag expressions for ``statistic`` on each block except the latest, keyed by column name."""
    return {
        f"{statistic}_lag_{lag}": f"lag({statistic}, {lag}) OVER series"
        for lag in window.block_lags
    }


def _between_block_sum_of_squares(block: Trailing, lagged_totals: list[str]) -> str:
    """Return SQL for the component of the sum of squares due to differences between block means."""
    deltas = [f"({total} - {block.total})" for total in lagged_totals]
    sum_of_squares = " + ".join(f"pow({delta}, 2)" for delta in deltas)
    square_of_sum = f"pow({' + '.join(deltas)}, 2)"
    return f"({sum_of_squares} - {square_of_sum} / {len(deltas) + 1}) / {block.length}"


class BatchRollingAggregator:
    """Computes block-based rolling statistics across the Arrow batches of a partition sorted by series and time."""

    def __init__(self, windows: Iterable[Trailing]):
        self._windows = _resolve_window_dependencies(windows)
        self._kept = max((window.length for window in self._windows), default=0)
        self._tails = {
            window.column: np.full(self._kept, np.nan) for window in self._windows
        }

    def advance(self, bars: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Compute each window's statistic for the next batch of bars, which must include their series ``position``."""
        arrays = {
            name: np.append(tail, to_numpy_array(bars[name]))
            for name, tail in self._tails.items()
        }
        self._tails = {name: values[-self._kept :] for name, values in arrays.items()}
        for window in self._windows:
            block, lags = window.block, (0, *window.block_lags)
            latest_total, *lagged_totals = [
                np.roll(arrays[block.total], lag) for lag in lags
            ]
            arrays[window.total] = sum(lagged_totals, latest_total)
            if window.spread:
                within_block = (
                    sum(np.roll(arrays[block.squares], lag) for lag in lags)
                    if block.length > 1
                    else 0
                )
                deltas = [total - latest_total for total in lagged_totals]
                between_block = sum(delta**2 for delta in deltas) - sum(
                    deltas
                ) ** 2 / len(lags)
                arrays[window.squares] = within_block + between_block / block.length

        positions = to_numpy_array(bars["position"])
        return {
            window.statistic: np.where(
                positions >= window.length,
                arrays[window.statistic][self._kept :],
                np.nan,
            )
            for window in self._windows
        }
