"""Helpers for building small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random
import re

from barcast.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key document row salt salts count copies spans score label draw block receiver item offset".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=120):
    """Generate random text that mixes a few frequent words with many rare ones."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pa re si tö vu xa ze".split()
    words = [
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    ]
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame with the documents schema from (doc_id, text[, source]) tuples."""
    full_rows = [
        (doc_id, text, "en", (*source, "web")[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(long_text_words=60_000):
    """Return rows covering null, empty and very long texts, duplicate rows, and duplicate, null or negative IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "één WORD 😀"),
        (904, generate_text(904, long_text_words)),
        (905, generate_text(905)),
        (905, generate_text(905)),
        (906, generate_text(906)),
        (906, generate_text(907)),
        (None, generate_text(906)),
        (None, generate_text(908)),
        (-1, "la " * 700),
    ]


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*",
        *[
            f"'mine' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
