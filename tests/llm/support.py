"""Helpers for building test documents. All texts are synthetic."""

import random
import re
import string

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Null ids and texts, empty and blank texts, a duplicate row, an id with two texts, and characters
# that count as whitespace in Unicode but not in ASCII.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "one row\nthat comes twice"),
    (9004, "one row\nthat comes twice"),
    (9005, "first text of this id"),
    (9005, "Zweiter Text \x1c İß 😀 \x00 漢字"),
]


def make_words(rng, count, alphabet=string.ascii_lowercase):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def make_sentence(seed, count=60):
    return " ".join(make_words(random.Random(seed), count)) + "."


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (id, text) pairs or plain texts, whose index is the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, pairs, "doc_id bigint, text string")


def with_extra_columns(df, *names):
    """Add a literal column for each name, with that name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_dicts(df)}


def brute_force_components(token_sets, threshold_percent):
    """Label each set with its connected component's lowest index, by all-pairs Jaccard similarity."""
    labels = list(range(len(token_sets)))
    for i, tokens in enumerate(token_sets):
        for j in range(i):
            overlap = len(tokens & token_sets[j])
            if overlap and 100 * overlap >= threshold_percent * (
                len(tokens) + len(token_sets[j]) - overlap
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = (
                    labels if low == high else [low if x == high else x for x in labels]
                )
    return labels
