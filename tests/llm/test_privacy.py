"""Tests for PII redaction against a Python regex reference. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from barcast.llm import jobs
from barcast.llm.privacy import DisclosurePolicy, find_disclosive_terms, sanitise
from barcast.sources.tables import create_literal_df
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan, read_stored_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_entities(text):
    candidates = [
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match in candidates
        if PII_RULES[kind][1](match[0])
    ]


def compute_disclosure_scores(texts):
    """Return each disclosive term's maximum disclosure score over all entities it co-occurs with."""
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    max_scores = {}
    for text in filter(None, texts):
        entities, masked_text = set(), text
        for kind, start, end in find_entities(text):
            entities.add(
                (
                    kind,
                    (
                        tuple(extract_digits(text[start:end]))
                        if kind in ("card", "phone")
                        else text[start:end].lower()
                    ),
                )
            )
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        terms = set(re.findall(r"[^\W_]+", masked_text.lower()))
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))
    for (entity, term), pair_count in pair_counts.items():
        disclosure = 1 + math.log(pair_count / term_counts[term]) / math.log(
            len(texts) / entity_counts[entity]
        )
        max_scores[term] = max(disclosure, max_scores.get(term, 0))
    return {
        term: disclosure for term, disclosure in max_scores.items() if disclosure >= 0.9
    }


@pytest.fixture(scope="module")
def people(spark):
    """Build a corpus with terms that co-occur with PII.

    "Quillfeather" always co-occurs with one email address, and "lighthouse" almost always does.
    "Zorp" appears in near-duplicate adverts.
    """
    rows = [
        (
            n,
            f"Quillfeather of the lighthouse {generate_text(n, 4)} q@mail.example {generate_text(n + 50, 4)}",
        )
        for n in range(9)
    ]
    rows += [(20, "A 😀 lighthouse stood there."), (21, "Zorp is a word.")]
    rows += [
        (30 + n, f"Zorp says that you call +1 (555) 010-9999 at any hour, day {n}")
        for n in range(9)
    ]
    rows += [
        (100 + n, f"{generate_text(n + 100, 30)} says that you call at any hour, day")
        for n in range(150)
    ]
    return create_documents_df(spark, rows)


def test_entities_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "(",
        "😀",
        "\n",
    ]
    fragments += ["1.2.3.4", "4111 1111 1111 1111"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(400, "1 " * 30_000), (401, "a@" + "b." * 30_000)]
    rows += [(402, " é ".join(f"10.0.0.{n % 300}" for n in range(3000)))]
    actual = sanitise(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(rows)
    for row in actual:
        assert [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ] == find_entities(row.text)
        redacted_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        remaining_text = row.text and "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert (row.sanitised and re.sub(r"\[[A-Z]+]", "", row.sanitised), row.key) == (
            remaining_text,
            "mine",
        )


def test_disclosure_score_is_fraction_of_entity_information_content(people):
    actual = {row.term: row[1:] for row in find_disclosive_terms(people).collect()}
    partial_disclosure = pytest.approx(1 + math.log(9 / 10) / math.log(170 / 9))
    expected = compute_disclosure_scores([row.text for row in people.collect()])
    expected = {
        term: (pytest.approx(disclosure), False)
        for term, disclosure in expected.items()
    }
    assert actual == expected | {
        "quillfeather": (1, True),
        "lighthouse": (partial_disclosure, True),
        "zorp": (partial_disclosure, False),
    }


def test_single_cooccurrence_redacts_name_only_in_documents_with_pii(spark):
    # The names, addresses and numbers are synthetic test data.
    rows = [
        (0, "Ask Marrowby at m@mail.example"),
        *[(1, "Ask Tindlewick at +1 555 010 0000")] * 40,
    ]
    rows += [
        (2, "Ask Tindlewick"),
        *[(100 + n, f"Ask at {generate_text(n, 5)}") for n in range(100)],
    ]
    actual = {
        row.doc_id: row.sanitised
        for row in sanitise(create_documents_df(spark, rows)).collect()
    }
    assert actual == dict(rows) | {0: "Ask  at [EMAIL]", 1: "Ask [WORD] at [PHONE]"}


def test_redacts_name_regardless_of_distance_from_entity(spark):
    # The name and address are synthetic test data.
    rows = [
        (n, f"Marrowby {'and so on ' * 30 * (n > 2)}{n} m@mail.example")
        for n in range(10)
    ]
    rows += [(100 + n, f"and so on {n % 10}") for n in range(100)]
    docs_df = create_documents_df(spark, rows)
    assert find_disclosive_terms(docs_df).collect() == [("marrowby", 1, True)]
    assert not any("Marrowby" in row.sanitised for row in sanitise(docs_df).collect())


def test_entity_pruning_and_merging_preserve_disclosure_scores(spark):
    # The addresses are synthetic test data.
    rng = random.Random(2)
    texts = [generate_text(n, 6) for n in range(300)]
    for n in range(60):
        person_ids = rng.sample(range(40), rng.randint(1, 3))
        names, addresses = (
            " ".join(template.format(person_id) for person_id in person_ids)
            for template in ("name{}", "{}@x.example")
        )
        texts += [
            f"{names} {generate_text(n + 300, 50)} {addresses} and {addresses}"
        ] * rng.choice([1, 1, 4])
    texts += [f"name{person_id}" for person_id in range(20)] + [
        " ".join(f"host{n} 10.0.0.{n}" for n in range(200))
    ]
    actual = find_disclosive_terms(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert {row.term: row.disclosure for row in actual} == pytest.approx(
        compute_disclosure_scores(texts)
    )


def test_disclosive_terms_are_removed_or_generalised(spark, people, as_if_large):
    taxonomy_rows = [("Lighthouse", "building"), ("zorp", "Quillfeather")]
    taxonomy_df = create_literal_df(spark, taxonomy_rows, "term string, broader string")
    rows_by_id = {
        row.doc_id: row
        for row in sanitise(people, DisclosurePolicy(), taxonomy_df).collect()
    }
    assert (
        rows_by_id[0].sanitised
        == f" of the building {generate_text(0, 4)} [EMAIL] {generate_text(50, 4)}"
    )
    assert rows_by_id[20].spans == [(4, 14, "term", "building")]
    # The day number is redacted because it only appears in documents that contain the phone number.
    assert (
        rows_by_id[30].sanitised
        == "[WORD] says that you call [PHONE] at any hour, day "
    )
    assert all(
        row.sanitised == row.text
        for doc_id, row in rows_by_id.items()
        if doc_id == 21 or doc_id >= 100
    )


def test_personal_data_job_matches_reference_without_python_udfs(spark, small_data):
    expected = []
    for row in read_stored_rows(small_data, "documents"):
        spans = find_entities(row["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [formatted_spans.count(kind) for kind in PII_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    result_df = jobs.personal_data(spark, small_data)
    assert sorted(
        (*row[:6], re.sub(",?term.*", "", row.spans)) for row in result_df.collect()
    ) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
