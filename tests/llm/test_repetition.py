"""Tests for the repetition rules against brute-force n-gram counts."""

from collections import Counter

from barcast.llm import jobs
from barcast.llm.repetition import with_repetition
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, read_stored_rows


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count, repeated_word_count = sum(map((text or "").count, "#*$%&|<>")), len(
        find_repeated_ngram_positions(words, 5)
    )
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = [
        (1, "a|b\n\n \na|b\na|b \n \n<x>"),
        (2, "a b c d e a b c d e"),
        (3, "c d e a b"),
        *make_edge_case_rows(),
    ]
    actual = with_repetition(
        add_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
            "*", "1 AS kept"
        )
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(rows)
    for row in actual:
        words, metrics = split_words(row.text), row.repetition
        assert (*metrics[:5], row.base_failed, row.key) == (
            *compute_base_counts(row.text),
            "mine",
        )
        assert {
            pos for start, end in metrics.repeats for pos in range(start, end)
        } == find_repeated_ngram_positions(words, 4)
        assert metrics.repeated_chars == sum(
            len(words[pos]) for pos in find_repeated_ngram_positions(words, 4)
        )
        assert not find_repeated_ngram_positions(words, metrics.longest_repeat + 1)
        assert metrics.longest_repeat == 0 or find_repeated_ngram_positions(
            words, metrics.longest_repeat
        )


def test_maximal_repeat_rules_reject_documents_that_pass_base_rules(spark):
    repeated_slogan = " ".join(
        f"purchase wonderful products today {n}" for n in range(20)
    )
    long_repeat = " ".join(
        [generate_text(1, 250), generate_text(2, 3000), generate_text(1, 250)]
    )
    result_df = with_repetition(
        create_documents_df(
            spark, enumerate([generate_text(3), repeated_slogan, long_repeat])
        )
    ).orderBy("doc_id")
    assert result_df.select("base_failed", "kept").collect() == [
        (False, True),
        (False, False),
        (False, False),
    ]
    assert with_repetition(create_documents_df(spark, [])).collect() == []


def test_repetition_rules_job_computes_counts_in_single_pass(spark, small_data):
    result_df = jobs.repetition_rules(spark, small_data)
    expected = [
        (row["doc_id"], *compute_base_counts(row["text"]))
        for row in read_stored_rows(small_data, "documents")
    ]
    assert sorted(row[:7] for row in result_df.collect()) == sorted(expected)
    assert (
        get_executed_plan(result_df).count("Exchange"),
        get_executed_plan(result_df).count("measure("),
    ) == (0, 1)
