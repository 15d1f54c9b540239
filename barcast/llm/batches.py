"""Texts and words as Arrow and NumPy arrays inside tasks. A word is a run of anything but ASCII white space."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels work on about this much text at a time, which bounds their memory and keeps their arrays in cache.
CHUNK_BYTES = 1 << 19


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offset of each value and of the end."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    width = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, width, strings.offset + len(strings) + 1)[
        strings.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut bytes into consecutive values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of many integer ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal spans, in order."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the spans."""
    flips = np.zeros(size + 1, bool)
    flips[np.concatenate(merge_spans(starts, ends))] = True
    return np.logical_xor.accumulate(flips)[:size]


def mask_to_text_spans(covered: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The maximal covered runs in each of the texts at ``offsets``, counted from the start of the text."""
    before = np.append(False, covered)
    after = np.append(covered, False)
    inside = before & after
    inside[offsets] = False
    starts = np.flatnonzero(after & ~inside)
    ends = np.flatnonzero(before & ~inside)
    firsts = np.searchsorted(starts, offsets)
    bases = np.repeat(offsets[:-1], np.diff(firsts))
    spans = pa.StructArray.from_arrays([starts - bases, ends - bases], ["start", "end"])
    return pa.ListArray.from_arrays(firsts.astype(np.int32), spans)


def iter_text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts with about ``size`` bytes each."""
    _, offsets = get_bytes_and_offsets(texts)
    return (texts[start:end] for start, end in runs(offsets[:-1] // size))


@dataclass(frozen=True)
class Words:
    """The words of some texts in order: ``codes`` index ``vocabulary`` and ``owners`` index the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split texts into words."""
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        filled = pc.greater(pc.binary_length(flat), 0)
        encoded = flat.filter(filled).dictionary_encode()
        owners = pc.list_parent_indices(parts).filter(filled)
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            owners.to_numpy(),
            len(texts),
        )

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Per text, the sum of a whole number per word, or else the number of words."""
        return np.bincount(self.owners, values, self.text_count).astype(np.int64)

    def echoes(self) -> np.ndarray:
        """Whether each word repeats the one before it in its text."""
        return ~(run_start_mask(self.codes) | run_start_mask(self.owners))
