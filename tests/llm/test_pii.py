"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.pii import find_personal_data, plant_examples, train_detector
from logtally.llm.pii.candidates import find_strict_spans
from logtally.llm.pii.trees import fit_platt_scaling, fit_trees, sigmoid
from logtally.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    collect_dicts,
    make_sentence,
    make_documents_df,
    with_extra_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FUZZ_FRAGMENTS = [
    *"a@.-+ (_é05",
    "a@b.c",
    "1.2.3.4",
    "256",
    "4111111111111111",
    "+1 555 010 9999",
]


def is_valid_match(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == reference_pii_spans(text)


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.1)
    labels = rng.random(len(true_probs)) < true_probs
    margins = fit_trees(features[:8000], labels[:8000]).margins(features[8000:])
    scale, shift = fit_platt_scaling(margins, labels[8000:])
    assert np.abs(sigmoid(scale * margins + shift) - true_probs[8000:]).mean() < 0.06


@pytest.fixture(scope="module")
def examples(spark):
    return plant_examples(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *map(make_sentence, range(30))]),
        8000,
    )


@pytest.fixture(scope="module")
def detector(examples):
    return train_detector(examples.filter("hash(text) % 4 <> 0"))


def test_precision_and_recall_on_holdout_set(examples, detector):
    holdout_df = examples.filter("hash(text) % 4 = 0").withColumnRenamed(
        "spans", "planted"
    )
    rows = collect_dicts(find_personal_data(holdout_df, detector))
    predicted, expected = (
        {
            (i, span["start"], span["end"])
            for i, row in enumerate(rows)
            for span in row[column]
        }
        for column in ("spans", "planted")
    )
    assert len(predicted & expected) >= 0.95 * len(expected)
    assert len(predicted & expected) >= 0.95 * len(predicted)


def test_redacts_based_on_format_and_context(spark, detector):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    expected = {
        "😀 ann@mail.example and 10.0.0.1": "😀 <EMAIL> and <IP>",
        "pay 4111 1111 1111 1111, ring +1 (555) 010-9999": "pay <CARD>, ring <PHONE>",
        "write to ann [at] example [dot] org soon": "write to <EMAIL> soon",
        "her phone is 5550109999 now": "her phone is <PHONE> now",
        "try (555) 210-9999 now": "try <PHONE> now",
        "ssn: 123-45-6789": "ssn: <SSN>",
        "send it to DE89370400440532013000 today": "send it to <IBAN> today",
        f'token = "{key}"': 'token = "<SECRET>"',
        "a.4111111111111111@mail.example": "<EMAIL>",
    }
    non_pii_texts = [
        "her order is 5550109999 now",
        f"commit {key}",
        "on 2024-03-05 12:30:45 we met at home. Then",
        "it was 4111111111111112 or so",
    ]
    result = collect_dicts(
        find_personal_data(
            make_documents_df(spark, [*expected, *non_pii_texts]), detector
        )
    )
    redacted = {row["text"]: row["redacted_text"] for row in result}
    assert redacted == expected | dict(zip(non_pii_texts, non_pii_texts))


def test_non_ascii_email_is_fully_redacted_and_keeps_strict_span(spark, detector):
    emails = [
        "ann.müller@example.com",
        "josé.ruiz@example.org",
        "ann@mail.bücher.example.de",
    ]
    texts = [f"write to {email} soon" for email in emails]
    result = collect_dicts(
        find_personal_data(make_documents_df(spark, texts), detector)
    )
    assert [row["redacted_text"] for row in result] == ["write to <EMAIL> soon"] * len(
        emails
    )
    for row in result:
        strict_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["strict"]
        ]
        assert strict_spans == reference_pii_spans(row["text"]) != []


def test_handles_edge_case_rows_and_column_name_collisions(spark, detector):
    docs_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "spans", "kind"
    )
    result = collect_dicts(find_personal_data(docs_df, detector))
    assert [(row["redacted_text"], row["spans"], row["kind"]) for row in result] == [
        (text, [], "kind") for _, text in EDGE_CASE_ROWS
    ]


def test_detects_pii_after_very_long_words_and_numbers(spark, detector):
    text = f"{'a' * 10**6} x {'7' * 10**6}.1.1.1 x ann@mail.example"
    (row,) = collect_dicts(
        find_personal_data(make_documents_df(spark, [text]), detector)
    )
    assert row["redacted_text"].endswith(" x <EMAIL>")


def test_empty_tables(spark, examples):
    empty_df = make_documents_df(spark, [])
    assert find_personal_data(
        empty_df, train_detector(plant_examples(empty_df, 200))
    ).isEmpty()
    with pytest.raises(ValueError, match="Too few"):
        train_detector(examples.limit(0))


def test_sample_documents_match_reference(spark, small_data):
    result = collect_by_doc_id(personal_data(spark, small_data))
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        row, spans = result[doc["doc_id"]], sorted(
            reference_pii_spans(doc["text"]), key=lambda s: s[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_PATTERNS
        )
        extra_spans = [
            span
            for span in row["spans"].split(",")
            if span and span not in serialized_spans
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert [span[:6] for span in extra_spans] == ["secret"] * doc[
            "text"
        ].lower().count('token = "')
