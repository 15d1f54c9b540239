"""Tests for URL rules, canonicalization and blocklist filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from barcast.llm import jobs
from barcast.llm.bloom import MAX_BLOCKS, BloomFilter
from barcast.llm.urls import canonical_url, classify_urls
from barcast.sources.tables import create_literal_df
from tests.llm.corpus import add_conflicting_columns, to_sorted_tuples
from tests.support import get_executed_plan


def create_urls_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?a=http://b.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "https://www.a.net:443/x/?utm_source=y": (
            "www.a.net:443",
            "/x/",
            None,
            "block",
        ),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://b.net/"
        + "x/" * 100_000: ("b.net", "/" + "x/" * 100_000, None, "allow"),
    }
    blocklist_df = create_urls_df(
        spark,
        [
            "http://a.net/x",
            "http://a.net/x",
            "http://example.org/listed",
            None,
            "",
            "nothing",
        ],
    )
    actual = (
        jobs.url_verdicts(create_urls_df(spark, expected), blocklist_df)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in actual] == list(expected.values())


def test_equivalent_urls_share_canonical_form(spark):
    url_variants = [
        "HTTP://me@WWW.A.net.:80//p//q/?b=2&&utm_medium=x&a=1#top",
        "https://a.net/p/q?a=1&b=2&gclid=7",
    ]
    assert create_urls_df(spark, url_variants).select(
        canonical_url(F.col("url"))
    ).distinct().collect() == [("a.net/p/q?a=1&b=2",)]


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_exact_join_removes_bloom_filter_false_positives(spark, max_blocks):
    urls = [f"http://a.net/{n}" for n in range(2000)] + ["http://a.net/0"] * 1000
    pages_df = add_conflicting_columns(create_urls_df(spark, urls)).selectExpr(
        "*", "1 AS verdict", "2 AS possible", "3 AS canonical"
    )
    result_df = classify_urls(
        pages_df.union(pages_df),
        create_urls_df(spark, urls[:2000:2]),
        max_blocks=max_blocks,
    )
    expected = [
        (url, "allow" if int(url[-1]) % 2 else "block", 2, 3) for url in urls * 2
    ]
    assert to_sorted_tuples(
        result_df.select("url", "verdict", "possible", "canonical").collect()
    ) == to_sorted_tuples(expected)
    assert "ShuffledHashJoin" in get_executed_plan(result_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits_df = BloomFilter.of(spark.range(10_000), "id").possible_hits(
        spark.range(110_000), "id"
    )
    assert hits_df.filter("id < 10000").count() == 10_000
    assert hits_df.count() < 10_300


def test_handles_empty_input_or_blocklist(spark):
    urls_df = create_urls_df(spark, ["http://a.net/"])
    empty_df = create_urls_df(spark, [])
    assert [row.verdict for row in classify_urls(urls_df, empty_df).collect()] == [
        "allow"
    ]
    assert classify_urls(empty_df, urls_df).collect() == []
