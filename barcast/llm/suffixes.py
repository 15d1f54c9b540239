"""Suffix arrays and longest common prefix (LCP) arrays for the part of a corpus processed by one task."""

import numpy as np

from barcast.llm.batches import concat_ranges, run_start_mask

# Maximum number of symbols compared per iteration.
_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(keys: np.ndarray, depth: int = 1) -> np.ndarray:
    """Build a suffix array by prefix doubling; a suffix sorts before any longer suffix that starts with it.

    ``keys`` orders the suffixes by their first ``depth`` symbols. Each iteration sorts only those still tied.
    """
    size = len(keys)
    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    unresolved = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while True:
        is_run_start = run_start_mask(keys)
        ranks[suffix_array[unresolved]] = (
            np.maximum.accumulate(unresolved * is_run_start) + 1
        )
        unresolved = unresolved[~(is_run_start & np.roll(is_run_start, -1))]
        if len(unresolved) == 0:
            return suffix_array
        tied_suffixes = suffix_array[unresolved]
        keys = (
            ranks[tied_suffixes] * (size + 1)
            + ranks[np.minimum(tied_suffixes + depth, size)]
        )
        order = np.argsort(keys)
        suffix_array[unresolved], keys, depth = (
            tied_suffixes[order],
            keys[order],
            2 * depth,
        )


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor. The last symbol must be unique.

    Only adjacent suffixes with different preceding symbols (irreducible LCP values) are compared. Every other value
    is one less than that of the previous text position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    bwt = symbols[suffix_array - 1]
    run_ends = np.flatnonzero(bwt[1:] != bwt[:-1])
    starts = suffix_array[run_ends + 1]
    previous_starts = suffix_array[run_ends]
    match_ends = np.arange(size)
    matched_length = 0
    width = 1
    while len(starts):
        offsets = np.arange(matched_length, matched_length + width)
        mismatches = symbols.take(
            starts[:, None] + offsets, mode="clip"
        ) != symbols.take(previous_starts[:, None] + offsets, mode="clip")
        has_mismatch = mismatches.any(axis=1)
        match_ends[starts[has_mismatch]] += matched_length + mismatches[
            has_mismatch
        ].argmax(axis=1)
        starts = starts[~has_mismatch]
        previous_starts = previous_starts[~has_mismatch]
        matched_length = matched_length + width
        width = max(
            1, min(matched_length, _COMPARISON_BATCH_SIZE // max(len(starts), 1))
        )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def burrows_wheeler(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of ``data`` followed by a sentinel. The sentinel is 0 and byte b is b + 1."""
    symbol_bits, depth = 9, 7
    symbols = np.concatenate([data.astype(np.uint16) + 1, np.zeros(depth, np.uint16)])
    keys = np.zeros(len(data) + 1, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(keys)]
    suffix_array = build_suffix_array(keys, depth)
    return symbols[suffix_array - 1], suffix_array


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array from the Burrows-Wheeler transform alone, with values capped at ``max_lcp``.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). The intervals of substrings of
    one length are extended backwards by every symbol that precedes them. An interval with an unvisited right boundary
    sets the LCP there to that length and is extended in turn. Boundaries not reached by ``max_lcp`` keep that value.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, np.int32)
    last_to_first[symbol_order] = np.arange(size)
    is_run_start = run_start_mask(bwt[symbol_order])
    previous_occurrence = np.where(is_run_start, -1, np.roll(symbol_order, 1)).astype(
        np.int32
    )[last_to_first]
    next_occurrence = np.where(
        np.roll(is_run_start, -1), size, np.roll(symbol_order, -1)
    ).astype(np.int32)[last_to_first]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        positions = concat_ranges(starts, widths)
        # A symbol's first and last occurrence in an interval map to the boundaries of the extended interval.
        # Intervals for the same substring length are disjoint, so sorting pairs the boundaries up again.
        first_occurrences = positions[
            previous_occurrence[positions] < np.repeat(starts, widths)
        ]
        last_occurrences = positions[
            next_occurrence[positions] >= np.repeat(ends, widths)
        ]
        starts = np.sort(last_to_first[first_occurrences])
        ends = np.sort(last_to_first[last_occurrences]) + 1
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
    return lcp[:size]
