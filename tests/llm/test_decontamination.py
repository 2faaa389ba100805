"""Test the q-gram filter and banded alignment against an unbanded edit distance reference.

The benchmark items and their deliberately corrupted copies are synthetic.
"""

import random

import pyarrow.parquet as pq
import pytest

from logtally.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from logtally.llm.queries import benchmark_leaks
from logtally.llm.tables import BENCHMARK_SCHEMA
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    collect_dicts,
    make_sentence,
    make_documents_df,
    with_extra_columns,
)
from tests.support import to_multiset, get_executed_plan, make_df

BENCHMARK_ITEM = (
    "Which planet of the solar system has the longest day, and by how much?"
)


def make_benchmark_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), BENCHMARK_SCHEMA)


def substring_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", *"abcd"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize(("percent", "block_chars"), [(0, 1000), (8, 1000), (20, 100)])
def test_finds_exactly_the_matches_within_edit_threshold(spark, percent, block_chars):
    rng = random.Random(percent)

    def make_random_text(length):
        return "".join(rng.choices("abcd", k=length))

    items = [make_random_text(length) for length in (20, 26, 50, 77, 100)] + ["ab" * 20]
    texts = [
        make_random_text(rng.choice([0, 9]))
        + apply_random_edits(rng, item, edits)
        + make_random_text(rng.choice([0, 9]))
        for item in items
        for edits in range(0, len(item) // 3 + 1)
    ]
    rules = LeakRules(edit_percent=percent)
    docs_df = make_documents_df(spark, texts).coalesce(2)
    for row in collect_dicts(
        find_leaks(docs_df, make_benchmark_df(spark, items), rules, block_chars)
    ):
        distances = enumerate(
            substring_edit_distance(item, row["text"]) for item in items
        )
        expected = [
            (i, edits)
            for i, edits in distances
            if edits <= len(items[i]) * percent // 100
        ]
        assert [(leak["item_id"], leak["edits"]) for leak in row["leaks"]] == expected
        for leak in row["leaks"]:
            span = row["text"][leak["start"] : leak["end"]]
            assert (
                substring_edit_distance(items[leak["item_id"]], span) == leak["edits"]
            )


def test_finds_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    prefix = "😀 " + make_sentence(0, 300_000)
    leaked_text = BENCHMARK_ITEM[:-1].upper().replace(" ", " |\n")
    (row,) = collect_dicts(
        find_leaks(
            make_documents_df(spark, [prefix + leaked_text]),
            make_benchmark_df(spark, [BENCHMARK_ITEM]),
        )
    )
    assert row["leaks"] == [
        {
            "item_id": 0,
            "start": len(prefix),
            "end": len(prefix + leaked_text),
            "edits": 0,
        }
    ]


def test_flags_long_excerpt_but_not_short_phrase_or_split_item(spark):
    long_item = make_sentence(1, 200)
    docs_df = make_documents_df(
        spark,
        [
            long_item[333:485],
            long_item[333:400],
            BENCHMARK_ITEM[:35],
            BENCHMARK_ITEM[35:],
        ],
    )
    result = collect_dicts(
        find_leaks(
            docs_df.coalesce(1), make_benchmark_df(spark, [long_item, BENCHMARK_ITEM])
        )
    )
    assert [row["contaminated"] for row in result] == [True, False, False, False]


def test_finds_excerpt_at_any_offset(spark):
    spaced_item = make_sentence(2, 70)[:-1]
    unspaced_item = make_sentence(3, 50)[:-1].replace(" ", "")
    words = spaced_item.split()
    texts = [
        item[start : start + 100]
        for item in (spaced_item, unspaced_item)
        for start in range(len(item) - 99)
    ]
    texts += [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    docs_df = make_documents_df(
        spark, [f"0000000000 {text} 0000000000" for text in texts]
    ).coalesce(2)
    result = collect_dicts(
        find_leaks(docs_df, make_benchmark_df(spark, [spaced_item, unspaced_item]))
    )
    assert [row["contaminated"] for row in result] == [True] * len(texts)


def test_reports_minimum_edit_distance_across_passages(spark):
    rng = random.Random(0)
    rules = LeakRules(passage_chars=30, edit_percent=12, min_chars=10, passage_words=4)
    items = [make_sentence(n, 9)[:-1] for n in range(3)]
    excerpts = [
        items[n % 3][rng.randrange(25) :][: rng.randint(20, 45)] for n in range(90)
    ]
    texts = [
        " ".join(apply_random_edits(rng, text, rng.randint(0, 7)).split())
        for text in excerpts
    ]
    docs_df = make_documents_df(spark, texts).coalesce(1)
    for row in collect_dicts(
        find_leaks(docs_df, make_benchmark_df(spark, items), rules)
    ):
        expected = []
        for item_id, item in enumerate(items):
            passages = [item[start : start + 30] for start in range(len(item) - 29)]
            passages += [
                " ".join(item.split()[start : start + 4]) for start in range(6)
            ]
            distances = [
                (substring_edit_distance(passage, row["text"]), len(passage))
                for passage in passages
            ]
            if match_distances := [
                edits for edits, size in distances if edits <= size * 12 // 100
            ]:
                expected.append((item_id, min(match_distances)))
        assert [(leak["item_id"], leak["edits"]) for leak in row["leaks"]] == expected


def test_large_benchmark_gives_same_leaks_without_collecting_to_driver(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [(n % 5, make_sentence(n, 40)) for n in range(8)] + [
        (None, BENCHMARK_ITEM),
        (9, None),
        (9, "?" * 30),
    ]
    texts = [
        apply_random_edits(rng, rows[n % 8][1][n * 2 :][:130], n % 12)
        for n in range(40)
    ]
    docs_df = make_documents_df(
        spark, [*texts, BENCHMARK_ITEM, BENCHMARK_ITEM, "?!", *EDGE_CASE_ROWS]
    )
    docs_df = with_extra_columns(docs_df, "key", "leaks")
    benchmark_df = make_df(spark, rows * 2, BENCHMARK_SCHEMA)
    expected = collect_dicts(find_leaks(docs_df, benchmark_df))
    assert sum(row["contaminated"] for row in expected) > 30

    def forbid_string_columns(action):
        def wrapper(df, *args, **kwargs):
            assert "string" not in dict(df.dtypes).values()
            return action(df, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark_df),
                name,
                forbid_string_columns(getattr(type(benchmark_df), name)),
            )
        joined_df = find_leaks(docs_df, benchmark_df, block_chars=500)
    assert sorted(map(repr, collect_dicts(joined_df))) == sorted(map(repr, expected))


def test_chunked_search_finds_all_leaks_in_repetitive_text(spark):
    docs_df = make_documents_df(spark, ["ab" * 20_000 + BENCHMARK_ITEM])
    (row,) = collect_dicts(
        find_leaks(docs_df, make_benchmark_df(spark, ["ab" * 40, BENCHMARK_ITEM]))
    )
    assert [(leak["item_id"], leak["start"]) for leak in row["leaks"]] == [
        (0, 0),
        (1, 40_000),
    ]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    edge_case_items = [(1, None), (2, ""), (3, "a"), (4, "?!"), (None, BENCHMARK_ITEM)]
    benchmark_df = make_df(spark, edge_case_items * 2, BENCHMARK_SCHEMA)
    extra_cols = ("leaks", "contaminated", "earlier_leaks")
    clean_df = with_extra_columns(make_documents_df(spark, EDGE_CASE_ROWS), *extra_cols)
    docs_df = clean_df.union(
        with_extra_columns(
            make_documents_df(spark, [BENCHMARK_ITEM, BENCHMARK_ITEM]), *extra_cols
        )
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        clean_df
    )
    assert (
        sum(
            row["contaminated"]
            for row in collect_dicts(find_leaks(docs_df, benchmark_df))
        )
        == 2
    )
    assert "Exchange" not in get_executed_plan(drop_contaminated(docs_df, benchmark_df))


@pytest.mark.parametrize("items", [[], ["too short"]])
def test_empty_tables(spark, items):
    (row,) = collect_dicts(
        find_leaks(
            make_documents_df(spark, [BENCHMARK_ITEM]), make_benchmark_df(spark, items)
        )
    )
    assert (row["contaminated"], row["leaks"]) == (False, [])
    assert find_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, [BENCHMARK_ITEM])
    ).isEmpty()


def test_finds_leaks_in_sample_data(spark, small_data):
    result = collect_by_doc_id(benchmark_leaks(spark, small_data))
    items = pq.read_table(f"{small_data}/benchmark.parquet")["text"].to_pylist()
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        contains_item = any(item.casefold() in doc["text"].casefold() for item in items)
        assert result[doc["doc_id"]]["contaminated"] == contains_item
    assert any(row["contaminated"] for row in result.values())
