"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import jobs, segments
from barcast.llm.dealing import Dealing
from barcast.llm.substrings import remove_repeated_substrings
from barcast.llm.suffixes import (
    build_bounded_lcp_array,
    burrows_wheeler,
    build_lcp_array,
)
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan, read_stored_rows


def brute_force_substring_dedup(rows, min_length):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for rank, doc_id, data in sorted(ranked_docs, key=lambda row: row[0]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_seen_rank.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80), st.integers(1, 20))
def test_bounded_and_full_lcp_arrays_match_naive_suffix_sort(data, limit):
    expected_suffix_array = sorted(range(len(data) + 1), key=lambda start: data[start:])
    expected_lcp = [
        0,
        *[
            len(os.path.commonprefix([bytes(data[a:]), bytes(data[b:])]))
            for a, b in zip(expected_suffix_array, expected_suffix_array[1:])
        ],
    ]
    bwt, suffix_array = burrows_wheeler(np.array(data, np.uint8))
    assert suffix_array.tolist() == expected_suffix_array
    assert build_bounded_lcp_array(bwt, limit).tolist() == [
        min(length, limit) for length in expected_lcp
    ]
    assert build_lcp_array(np.array([*data, -1]), suffix_array).tolist() == expected_lcp


def test_identical_windows_share_anchor_across_chunks_and_texts(monkeypatch):
    monkeypatch.setattr(segments, "CHUNK_BYTES", 97)
    texts = [
        generate_text(1).encode(),
        b"",
        b"short",
        b"ab" * 200,
        generate_text(1).encode()[13:],
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    actual = segments.find_segments(np.frombuffer(data, np.uint8), offsets, 50)
    anchors = {}
    starts = []
    for segment_start, num_windows, anchor in zip(
        actual.starts, actual.windows, actual.anchors
    ):
        starts += range(segment_start, segment_start + num_windows)
        assert all(
            anchors.setdefault(data[pos : pos + 50], anchor) == anchor
            for pos in range(segment_start, segment_start + num_windows)
        )
    assert starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 49)
    ]


@pytest.mark.parametrize(("length", "hot_segments"), [(50, 32_768), (50, 3), (9, 20)])
def test_substring_dedup_matches_brute_force(spark, length, hot_segments):
    passage = generate_text(1, 40)
    rng = random.Random(2)
    excerpts = [passage[rng.randrange(60) : rng.randrange(90, 200)] for _ in range(60)]
    rows = [
        (n, generate_text(n, 20) + excerpt + generate_text(-n - 99, 9))
        for n, excerpt in enumerate(excerpts)
    ]
    digits = "".join(map(str, range(100, 200)))
    rows += [
        (70, digits[:49]),
        (71, digits[:49]),
        (72, digits[60:110]),
        (73, digits[60:110]),
        (74, digits[120:150]),
    ]
    rows += [
        (75, digits[150:180]),
        (76, digits[120:180]),
        (77, "la " * 30),
        *make_edge_case_rows(9000),
    ]
    actual = remove_repeated_substrings(
        add_conflicting_columns(create_documents_df(spark, rows)),
        length,
        20_000,
        hot_segments,
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, length)
    )


def test_heavily_duplicated_rows_are_processed_once_and_all_copies_returned(spark):
    rows = [
        (1, generate_text(1, 30)),
        *[(2, generate_text(1, 20) + generate_text(2, 9))] * 4500,
        (2, generate_text(3)),
        *[(None, generate_text(3))] * 90,
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = Dealing.of(docs_df, docs_df.n_chars, 20_000).folded(
        docs_df.select("doc_id", "text")
    )
    assert sorted(row.copies for row in deduped_df.collect()) == [1, 1, 90, 4500]
    actual = remove_repeated_substrings(docs_df, block_bytes=20_000).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_empty_input_or_null_text(spark, rows):
    assert remove_repeated_substrings(create_documents_df(spark, rows)).collect() == [
        (1, 0, [], b"")
    ] * len(rows)


def test_repeated_substrings_job_matches_brute_force_with_single_file_scan(
    spark, small_data
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            rows, 50
        )
    ]
    result_df = jobs.repeated_substrings(spark, small_data)
    assert sorted(result_df.collect()) == expected
    assert (
        get_executed_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
