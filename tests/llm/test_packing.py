"""Round-trip tests for tokenization and sequence packing against the reference tokenizer's token IDs."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm import jobs, packing
from barcast.llm.dealing import Dealing
from barcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    plan_pools,
)
from barcast.llm.tokens import CachedWordEncoder
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
)
from tests.support import read_stored_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "word",
    "É",
    "12",
    "!",
    "😀",
    "<|endoftext|>",
]


def read_tokenizer_file(filename=jobs.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def brute_force_pack(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            yield doc_id, piece_index, max(end - 2048, 0), min(end, 2048), token_ids[
                max(end - 2048, 0) : end
            ].tobytes()


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request):
    return CachedWordEncoder(read_tokenizer_file(request.param))


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_cached_word_encoder_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_best_fit_enforces_capacity_limits_and_ranks_candidates_by_weight():
    assert pack_best_fit([6, 7, 3], SequenceCapacity(10, 9, 100)) == [
        (0, 0),
        (1, 0),
        (1, 7),
    ]
    assert pack_best_fit([1, 1, 1], SequenceCapacity(10, 2, 100)) == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]
    assert pack_best_fit([5, 5, 2], SequenceCapacity(10, 9, 30)) == [
        (0, 0),
        (1, 0),
        (0, 5),
    ]
    assert pack_best_fit([9, 3, 3, 1], SequenceCapacity(10, 3, 100, (0, 1, 0)))[-1] == (
        1,
        6,
    )
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_best_fit([6], SequenceCapacity(10, 9, 30))


def test_packing_preserves_all_tokens_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(9000),
        (1, " a" * 2047),
        (2, " a" * 2048),
        (3, " a" * 4095),
    ]
    packed_df = pack_pieces(
        add_conflicting_columns(
            jobs.document_pieces(
                add_conflicting_columns(create_documents_df(spark, rows))
            )
        ),
        Dealing(3),
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 2048
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual += [
            (doc_id, part.tobytes()) for doc_id, part in zip(sequence.doc_ids, parts)
        ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (piece[0], piece[-1]) for piece in brute_force_pack(rows)
    )


def test_heavily_duplicated_rows_are_balanced_across_pools(spark):
    rows = [
        *[(7, "again and again")] * 5000,
        *[(None, None)] * 700,
        *make_edge_case_rows(3000),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    pools = plan_pools(docs_df, pool_pieces=500)
    packed_rows = pack_pieces(
        add_conflicting_columns(jobs.document_pieces(docs_df)), pools
    ).collect()
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        brute_force_pack(rows)
    )
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert (
        np.bincount([row.sequence_id % pools.parts for row in packed_rows]).max() < 600
    )


@pytest.mark.parametrize("pool_pieces", [1000, 30])
def test_merges_partially_filled_sequences_across_pools(
    spark, monkeypatch, pool_pieces
):
    monkeypatch.setattr(packing, "POOL_PIECES", pool_pieces, raising=False)
    pieces_df = spark.range(100).selectExpr("id AS doc_id", "10 AS length")
    packed_rows = pack_pieces(
        pieces_df, Dealing(16), SequenceCapacity(tokens=100)
    ).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(100))
    sequence_ids = {row.sequence_id for row in packed_rows}
    assert len(sequence_ids) == 10
    assert {(row.sequence_id, row.offset) for row in packed_rows} == {
        (n, 10 * slot) for n in sequence_ids for slot in range(10)
    }


def test_packed_sequences_job_produces_near_optimal_packing(spark, small_data):
    packed_pdf = (
        jobs.packed_sequences(spark, small_data)
        .orderBy("sequence_id", "offset")
        .toPandas()
    )
    expected_pieces = brute_force_pack(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data, "documents")
    )
    assert sorted(map(tuple, packed_pdf.values[:, :5])) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == packed_pdf.offset + packed_pdf.length
    ).all() and end_offsets.max() <= 2048
    assert packed_pdf.sequence_id.nunique() <= packed_pdf.length.sum() / 2048 + 3
