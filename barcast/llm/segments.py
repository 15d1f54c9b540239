"""Split texts into overlapping segments so that identical byte windows can be shuffled to the same partition.

A window's *anchor* is its minimizer, the smallest hash among its fixed-length substrings, so identical windows have
the same anchor regardless of position. A *segment* is a run of consecutive windows in one text with the same anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barcast.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    concat_ranges,
    run_start_mask,
)

# Cap the segment size, since periodic text can keep the same anchor indefinitely.
MAX_WINDOWS_PER_SEGMENT = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Per-segment start offsets, window counts, anchors and content fingerprints (``variants``), which may collide."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    variants: np.ndarray


def find_segments(data: np.ndarray, offsets: np.ndarray, window_bytes: int) -> Segments:
    """Split the texts at ``offsets`` into segments so that each window belongs to exactly one."""
    # Longer anchors give fewer chance matches; shorter ones give fewer segments.
    anchor_bytes = max(1, window_bytes * 9 // 16)
    empty_ints = np.empty(0, np.int64)
    empty_hashes = np.empty(0, np.uint64)
    chunk_results = [(empty_ints, empty_ints, empty_hashes, empty_hashes)]
    start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, start_limits])
    for base in range(0, len(data) - window_bytes + 1, CHUNK_BYTES):
        hashes = rolling_hashes(
            data[base : base + CHUNK_BYTES + window_bytes - 1], anchor_bytes
        )
        minimizers = _sliding_minima(hashes, window_bytes - anchor_bytes + 1)
        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(minimizers))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(minimizers))
        in_bounds = (
            base + starts
            < start_limits[np.searchsorted(offsets, base + starts, "right") - 1]
        )
        starts, window_counts = _split_long_segments(
            starts[in_bounds], lengths[in_bounds]
        )
        fingerprints = (
            mix_bits(hashes[starts])
            + hashes[starts + window_counts - 1 + window_bytes - anchor_bytes]
        )
        chunk_results.append(
            (base + starts, window_counts, mix_bits(minimizers[starts]), fingerprints)
        )
    return Segments(*map(np.concatenate, zip(*chunk_results, strict=True)))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``width`` bytes."""
    count = len(data) - width + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 8 * min(width, 8)) - 1
    )
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes = mix_bits(hashes + words[offset : offset + count])
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values. The mapping is bijective, so it introduces no collisions."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def contents(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the bytes of each segment as an Arrow binary array."""
    max_length = int(lengths.max(initial=1))
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )[starts]
    return to_binary_array(rows[np.arange(max_length) < lengths[:, None]], lengths)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_long_segments(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    split_counts = -(-lengths // MAX_WINDOWS_PER_SEGMENT)
    offsets = (
        concat_ranges(np.zeros_like(split_counts), split_counts)
        * MAX_WINDOWS_PER_SEGMENT
    )
    return np.repeat(starts, split_counts) + offsets, np.minimum(
        np.repeat(lengths, split_counts) - offsets, MAX_WINDOWS_PER_SEGMENT
    )
