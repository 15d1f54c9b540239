"""Quality rules that reject repetitive documents, using a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    Words,
    iter_text_chunks,
    span_coverage_mask,
    lengths_to_offsets,
    mask_to_text_spans,
)
from barcast.llm.documents import text_or_empty
from barcast.llm.suffixes import build_lcp_array, build_suffix_array

# Markup and decorative characters.
SYMBOLS = "#*$%&|<>"

_REPETITION_STATS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " repeated_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_window_percent``
    percent of them are in repeated windows of ``window_words`` words. It is also rejected if maximal repeats of at
    least ``min_repeat_words`` words cover more than the fraction ``max_covered`` of its word characters, or if any
    repeat is longer than ``max_repeat_words``.
    """

    min_words: int = 10
    window_words: int = 5
    max_window_percent: int = 20
    min_repeat_words: int = 4
    max_covered: float = 0.2
    max_repeat_words: int = 200


def with_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add the ``repetition`` stats struct and the ``base_failed`` and ``kept`` flags, without a shuffle.

    The struct counts words, their code points, symbols, non-blank lines that duplicate an earlier line, and words in
    repeated windows. For maximal repeats, it holds the code points covered, the maximum length in words, and their
    union as spans of word positions. First occurrences are included, and occurrences may overlap.

    Each text is evaluated in full and independently, so duplicate rows get identical flags. Null or empty text has no
    words and fails. The three output columns are overwritten if they exist; other columns pass through.
    """

    @F.arrow_udf(_REPETITION_STATS_SCHEMA)
    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_repetition_stats(chunk, rules)
                for chunk in iter_text_chunks(texts)
            ]
        )

    stats = F.col("repetition")
    too_repetitive = (
        100 * stats.n_repeat_words > rules.max_window_percent * stats.n_words
    )
    base_failed = (stats.n_words < rules.min_words) | too_repetitive
    within_limits = (stats.repeated_chars <= rules.max_covered * stats.word_chars) & (
        stats.longest_repeat <= rules.max_repeat_words
    )
    with_stats = docs.withColumn("repetition", compute_stats(text_or_empty()))
    return with_stats.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _find_maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length, in words, of each maximal repeat occurrence not contained in a longer one."""
    # Give each text its own alphabet and end sentinel so that matches cannot cross texts.
    positions = np.arange(len(words.codes)) + words.owners
    symbols = -1 - np.arange(len(positions) + words.text_count)
    symbols[positions] = words.owners * len(words.vocabulary) + words.codes
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)

    # The innermost LCP interval around a suffix gives the longest repeat starting there, which is right-maximal.
    # It is also left-maximal if it ends after the repeat that starts at the previous word.
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    repeat_lengths = repeat_lengths[positions]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _compute_repetition_stats(
    texts: pa.Array, rules: RepetitionRules
) -> pa.StructArray:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    starts, lengths = _find_maximal_repeats(words)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        return span_coverage_mask(
            starts[lengths >= min_length],
            (starts + lengths)[lengths >= min_length],
            len(word_lengths),
        )

    repeat_mask = build_repeat_mask(rules.min_repeat_words)
    longest_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeats, words.owners[starts], lengths)

    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    columns = {
        "n_words": words.total(),
        "word_chars": words.total(word_lengths),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS.encode()))
            for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": words.total(build_repeat_mask(rules.window_words)),
        "repeated_chars": words.total(word_lengths * repeat_mask),
        "longest_repeat": longest_repeats,
        "repeats": mask_to_text_spans(repeat_mask, lengths_to_offsets(words.total())),
    }
    return pa.record_batch(columns).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
