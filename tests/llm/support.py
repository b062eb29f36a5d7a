"""Small test corpora and helpers for reference implementations of the operators."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic texts: null, blank, very short, non-ASCII, unusual whitespace and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "Two words",
    "Ünï cödé 😀  no break \x00 nul 😀 ÜNÏ",
    "x" * 70_000,
    "7" * 20_000,
    " " * 20_000 + "end",
    "la " * 6_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random three-letter lowercase words."""
    word_ids = (rng.randrange(vocab_size) + 700 for _ in range(n_words))
    return [
        "".join(chr(97 + word_id // 26**pos % 26) for pos in range(3))
        for word_id in word_ids
    ]


def with_edge_case_rows(texts):
    """Return (ID, text) rows plus edge cases, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[2]),
        (None, texts[3]),
        (None, "a text without an id"),
    ]


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(rows, schema).coalesce(2)


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
