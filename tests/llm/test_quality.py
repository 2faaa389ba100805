"""Tests for line-level quality rules, and for word statistics against a pure-Python reference."""

from collections import Counter

import pyarrow.parquet as pq

from logtally.llm.quality import QualityRules, apply_quality_rules, filter_by_quality
from logtally.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_by_doc_id,
    collect_dicts,
    make_sentence,
    make_documents_df,
    with_extra_columns,
)
from tests.support import get_executed_plan

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    ]


def test_statistics_match_reference_for_edge_case_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        "a a a a",
        "a b",
        "c a b\nc\n\n\nc\nc \n<#>",
        make_sentence(0, 300_000) * 2,
    ]
    result = collect_dicts(
        apply_quality_rules(make_documents_df(spark, rows).coalesce(1))
    )
    assert len(result) == len(rows)
    for row in result:
        assert [row[name] for name in STATISTIC_COLUMNS] == reference_statistics(
            row["text"]
        )
        assert not row["kept"]
        assert (row["clean_text"] is None) == (row["text"] is None)


def test_each_rule_removes_only_matching_lines(spark):
    prose = [
        make_sentence(1),
        "",
        "Yes.",
        'She said: "A | B."',
        make_sentence(2) + " Terms of use.",
    ]
    navigation = ["Home | News | About us.", "Shop > Tools > Saws", "Read more..."]
    boilerplate = ["Copyright 2020 Example. All rights reserved.", "Yes."]
    punctuation = ["no end here", "WIN!! NOW!!", "a$$$ b###."]
    text = "\n".join([*navigation, *prose, *boilerplate, *punctuation])
    (row,) = collect_dicts(apply_quality_rules(make_documents_df(spark, [text])))
    assert row["clean_text"] == "\n".join(prose)
    counts = [
        row[f"n_{rule}_lines"] for rule in ("navigation", "boilerplate", "punctuation")
    ]
    assert counts == [3, 2, 3]
    assert row["kept"]


def test_keeps_paragraph_with_short_fragment_after_complete_sentences(spark):
    paragraphs = [
        make_sentence(0) + " And then",
        f'"{make_sentence(1)}" she said',
        "漢字" * 60 + "。漢",
    ]
    fragments = [
        "Dr. Who",
        f"{make_sentence(2, 30)} {make_sentence(3)[:-1]}",
        make_sentence(4) + "example",
    ]
    texts = [paragraphs[0], "\n".join([*paragraphs, *fragments])]
    paragraph_row, mixed_row = collect_dicts(
        apply_quality_rules(make_documents_df(spark, texts))
    )
    assert (paragraph_row["kept"], paragraph_row["lost_chars"]) == (True, 0)
    assert mixed_row["clean_text"] == "\n".join(paragraphs)
    assert mixed_row["n_punctuation_lines"] == len(fragments)


def test_lost_chars_threshold_is_inclusive(spark):
    docs_df = make_documents_df(spark, ["abcde.\nwxyz", "abcde.\nvwxyz"])
    result = collect_by_doc_id(apply_quality_rules(docs_df, QualityRules(min_words=1)))
    assert [(row["lost_chars"], row["kept"]) for row in result.values()] == [
        (4, True),
        (5, False),
    ]


def test_colliding_columns_are_overwritten_by_annotation_but_preserved_by_filter(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [make_sentence(0) + "\nHome"]), "KEPT", "a.b", "others"
    )
    (row,) = collect_dicts(apply_quality_rules(docs_df))
    assert (row["kept"], row["a.b"]) == (True, "a.b")
    assert collect_dicts(filter_by_quality(docs_df)) == [
        {
            "doc_id": 0,
            "text": make_sentence(0),
            "KEPT": "KEPT",
            "a.b": "a.b",
            "others": "others",
        }
    ]


def test_empty_table(spark):
    assert filter_by_quality(make_documents_df(spark, [])).isEmpty()


def test_filter_evaluates_rules_once_without_shuffle(spark):
    plan = get_executed_plan(
        filter_by_quality(make_documents_df(spark, [make_sentence(0)]))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_quality_verdicts_match_labels(spark, small_data):
    result = collect_by_doc_id(quality_verdicts(spark, small_data))
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        assert [
            result[doc["doc_id"]][name] for name in STATISTIC_COLUMNS
        ] == reference_statistics(doc["text"])
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pylist()
    labeled_rows = [(label["quality"], result[label["doc_id"]]) for label in labels]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
