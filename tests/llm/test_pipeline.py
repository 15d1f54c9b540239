"""Tests for each stage of the corpus pipeline. The email address used here is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest

import corpus_pipeline
from barcast.llm.components import EDGES_PER_TASK
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
)
from tests.llm.test_privacy import find_entities
from tests.support import override_conf, read_stored_rows


@pytest.fixture(scope="module")
def pieces(spark, small_data):
    return corpus_pipeline.run(spark, small_data)


def test_each_stage_processes_previous_stage_output(pieces, small_data):
    output_dir = Path(urlparse(pieces.inputFiles()[0]).path).parents[1]
    raw_pdf = pd.read_parquet(f"{small_data}/documents.parquet")
    filtered_pdf, deduped_pdf, redacted_pdf, mixed_pdf, packed_pdf = (
        pd.read_parquet(output_dir / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        pdf.dtypes.equals(raw_pdf.dtypes)
        for pdf in (filtered_pdf, deduped_pdf, redacted_pdf, mixed_pdf)
    )
    assert (
        set(raw_pdf.doc_id)
        > set(filtered_pdf.doc_id)
        > set(deduped_pdf.doc_id)
        == set(redacted_pdf.doc_id)
        > set(mixed_pdf.doc_id)
    )
    assert set(
        pd.read_parquet(f"{small_data}/labels.parquet").query("quality == 1").doc_id
    ) <= set(filtered_pdf.doc_id)
    assert deduped_pdf.text.is_unique and not filtered_pdf.text.is_unique
    assert any(map(find_entities, deduped_pdf.text)) and not any(
        map(find_entities, redacted_pdf.text)
    )
    assert redacted_pdf.n_chars.tolist() == list(map(len, redacted_pdf.text))
    assert (
        sorted(packed_pdf.query("piece == 0").doc_id)
        == sorted(mixed_pdf.doc_id)
        != sorted(set(mixed_pdf.doc_id))
    )
    assert packed_pdf.groupby("sequence_id").length.sum().max() <= 2048


def test_large_corpus_code_paths_produce_same_sequences(
    spark, small_data, pieces, as_if_large
):
    with override_conf(spark, {EDGES_PER_TASK.key: 0}):
        assert to_sorted_tuples(
            corpus_pipeline.run(spark, small_data).collect()
        ) == to_sorted_tuples(pieces.collect())


def test_all_stages_handle_edge_cases_and_conflicting_columns(
    spark, small_data, tmp_path
):
    high_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(small_data, "labels")
        if row["quality"]
    }
    text = next(
        row["text"]
        for row in read_stored_rows(small_data, "documents")
        if row["doc_id"] in high_quality_ids
    )
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark,
            [
                *make_edge_case_rows(9000),
                *[(None, f"{text} me@mail.example", None)] * 2,
            ],
        )
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, small_data)
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes
        assert {(row.key, row.score, row.spans, row.row) for row in rows} == {
            ("mine",) * 4
        }
        last_words = [row.text.split()[-1] for row in rows if row.source is None]
        assert set(last_words) == {"[EMAIL]" if name == "pii" else "me@mail.example"}
        assert (len(last_words) == 1) == (name == "simhash_near_dedup")
    assert (
        corpus_pipeline.pack_into_sequences(spark, docs_df, small_data)
        .where("piece = 0")
        .count()
        == docs_df.count()
    )


def test_all_stages_return_no_rows_for_empty_input(spark, small_data):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), small_data).collect() == []
