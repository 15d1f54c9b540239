"""Exact exponential moving averages (EMAs) for MACD, over series of any length.

Each value depends on the previous one, which no built-in window function expresses, so the sorted closes stream
through an Arrow UDF. A *state* holds the four ``STATE_COLUMNS`` values after a given bar.

A long series is smoothed in parallel slices. The recurrence is affine, so a slice's state transition can be
stored as a small *digest*; applying the digests in order gives every slice its initial state.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, DoubleType, StructField, StructType

from barcast.arrays import to_numpy_array, to_struct_array
from barcast.operators.trailing import BatchRollingAggregator, Trailing

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9

# ``close_gap`` counts the null closes since the last non-null close.
STATE_COLUMNS = ("ema_12", "ema_26", "macd_signal", "close_gap")
STATE_TYPE = StructType([StructField(name, DoubleType()) for name in STATE_COLUMNS])

_INITIAL_STATE = np.array([np.nan, np.nan, np.nan, 0.0])

# After this many bars an old value's weight underflows a double, so all longer gaps are equivalent.
_UNDERFLOW_BARS = 10_000


def _resume_ema(level: float, gap: float, values: np.ndarray, span: int) -> np.ndarray:
    history = np.concatenate(
        ([level], np.full(min(int(gap), _UNDERFLOW_BARS), np.nan), values)
    )
    return (
        pd.Series(history)
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()[len(history) - len(values) :]
    )


def _advance_state(state: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Return ``state`` followed by the state after each close, one per row."""
    fast_level, slow_level, signal_level, gap = state
    fast = _resume_ema(fast_level, gap, closes, FAST_SPAN)
    slow = _resume_ema(slow_level, gap, closes, SLOW_SPAN)
    signal = _resume_ema(signal_level, 0, fast - slow, SIGNAL_SPAN)
    bar_no = np.arange(1, len(closes) + 1)
    gaps = bar_no - np.maximum.accumulate(np.where(np.isnan(closes), -gap, bar_no))
    return np.vstack([state, np.column_stack([fast, slow, signal, gaps])])


@dataclass
class _Digest:
    """The state transition for a sequence of closes, applicable to any initial state.

    The first non-null close is stored separately because its weight depends on the preceding gap. The rest of the
    transition is affine: ``probes`` tracks the zero state over the closes and three basis states over zeros.
    """

    leading_nulls: int = 0
    first_close: float = np.nan
    probes: np.ndarray = field(default_factory=lambda: np.eye(4, k=-1))

    def extend(self, closes: np.ndarray) -> None:
        if np.isnan(self.first_close):
            non_null_indices = np.flatnonzero(~np.isnan(closes))
            if not len(non_null_indices):
                self.leading_nulls += len(closes)
                return
            self.leading_nulls += non_null_indices[0]
            self.first_close, closes = (
                closes[non_null_indices[0]],
                closes[non_null_indices[0] + 1 :],
            )
        inputs = [closes, *[0 * closes] * 3]
        self.probes = np.array(
            [
                _advance_state(probe, values)[-1]
                for probe, values in zip(self.probes, inputs)
            ]
        )

    def apply(self, state: np.ndarray) -> np.ndarray:
        nulls = np.full(min(self.leading_nulls, _UNDERFLOW_BARS), np.nan)
        if np.isnan(self.first_close):
            return np.append(
                _advance_state(state, nulls)[-1, :3], state[3] + self.leading_nulls
            )
        levels = _advance_state(state, np.append(nulls, self.first_close))[-1, :3]
        return np.append(
            self.probes[0, :3] + levels @ self.probes[1:, :3], self.probes[0, 3]
        )

    def pack(self) -> bytes:
        return np.append([self.leading_nulls, self.first_close], self.probes).tobytes()

    @classmethod
    def unpack(cls, packed: bytes) -> "_Digest":
        values = np.frombuffer(packed)
        return cls(int(values[0]), values[1], values[2:].reshape(4, 4))


def _state_from_struct(struct: dict) -> np.ndarray:
    return np.array([struct[name] for name in STATE_COLUMNS], float)


def _check_order(positions: np.ndarray, previous_position: int) -> None:
    if not np.all(
        (positions == 1) | (np.diff(positions, prepend=previous_position) == 1)
    ):
        raise RuntimeError("Bars reached the exponential averages out of order")


class _EmaSmoother:
    """Computes EMA states across the Arrow batches of a partition sorted by series and time."""

    def __init__(self):
        self._state, self._position = _INITIAL_STATE, 0

    def advance(self, bars: pa.RecordBatch) -> dict[str, np.ndarray]:
        closes = to_numpy_array(bars["close_price"])
        positions = to_numpy_array(bars["position"])
        is_first_bar = positions == 1
        has_resume_col = "resume" in bars.column_names
        _check_order(positions, self._position)
        states = np.empty((len(closes), len(STATE_COLUMNS)), order="F")
        for start, stop in pairwise(
            np.union1d(np.flatnonzero(is_first_bar), [0, len(closes)])
        ):
            if (
                is_first_bar[start]
                and has_resume_col
                and (resume := bars["resume"][start].as_py())
            ):
                states[start:stop] = _advance_state(
                    _state_from_struct(resume), closes[start + 1 : stop]
                )
            else:
                states[start:stop] = _advance_state(
                    _INITIAL_STATE if is_first_bar[start] else self._state,
                    closes[start:stop],
                )[1:]
            self._state, self._position = states[stop - 1], positions[stop - 1]
        return dict(zip(STATE_COLUMNS, states.T))


def _compute_digests(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    digest, previous_position = _Digest(), 0
    for close, position, is_marker in batches:
        _check_order(to_numpy_array(position), previous_position)
        closes = to_numpy_array(close)
        start = 0
        previous_position = position[-1].as_py()
        packed = [None] * len(closes)
        for end in np.flatnonzero(to_numpy_array(is_marker)):
            digest.extend(closes[start : end + 1])
            packed[end], digest, start = digest.pack(), _Digest(), end + 1
        digest.extend(closes[start:])
        yield pa.array(packed, pa.binary())


def _make_order_dependent_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create a UDF that depends on preceding rows. Marking it nondeterministic prevents filter pushdown past it."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def with_ema_states(df: DataFrame, windows: Sequence[Trailing] = ()) -> DataFrame:
    """Add ``STATE_COLUMNS``, and rolling statistics for any ``windows``, to partitions sorted by series and time.

    A series starts where ``position`` is 1. If that row has a ``resume`` state, it seeds the series' EMAs.
    """
    resume_cols = ["resume"] if "resume" in df.columns else []
    input_cols = list(
        dict.fromkeys(
            [
                "close_price",
                "position",
                *resume_cols,
                *[window.column for window in windows],
            ]
        )
    )
    output_cols = [
        *STATE_COLUMNS,
        *[window.statistic for window in windows if window.length > 1],
    ]

    def smooth(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        smoother = _EmaSmoother()
        aggregator = BatchRollingAggregator(windows)
        for columns in batches:
            bars = pa.record_batch(list(columns), names=input_cols)
            results = smoother.advance(bars) | aggregator.advance(bars)
            yield to_struct_array({name: results[name] for name in output_cols})

    state = _make_order_dependent_udf(
        smooth, ", ".join(f"{name} double" for name in output_cols)
    )(*input_cols)
    return df.withColumn("state", state).select("*", "state.*").drop("state")


def with_digests(df: DataFrame, marker_col: str) -> DataFrame:
    """Add a ``digest`` of the closes since the previous marker to each row flagged by ``marker_col``.

    Partitions must be sorted, and each series must end on a marker row.
    """
    return df.withColumn(
        "digest",
        _make_order_dependent_udf(_compute_digests, BinaryType())(
            "close_price", "position", marker_col
        ),
    )


def with_chained_states(markers: DataFrame) -> DataFrame:
    """Set ``resume`` to the full-history EMA state on each marker row. A ticker has only a few markers per slice."""

    def apply_digests(ticker_markers: pa.Table) -> pa.Table:
        ticker_markers = ticker_markers.sort_by("bar_time")
        states = [_INITIAL_STATE]
        for seed, packed in zip(
            ticker_markers["resume"].to_pylist(), ticker_markers["digest"].to_pylist()
        ):
            states.append(
                _Digest.unpack(packed).apply(states[-1])
                if seed is None
                else _state_from_struct(seed)
            )
        resume = pa.StructArray.from_arrays(
            list(np.transpose(states[1:])), STATE_COLUMNS
        )
        return ticker_markers.set_column(
            ticker_markers.schema.get_field_index("resume"), "resume", resume
        )

    return markers.groupBy("ticker").applyInArrow(apply_digests, markers.schema)
