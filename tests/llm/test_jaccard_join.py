"""Test the token-group join and union-find against brute-force pairwise comparison."""

import random
from collections import Counter

import duckdb
import pytest

from logtally.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
)
from logtally.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from logtally.llm.union_find import empty_forest, union_sets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_by_doc_id,
    brute_force_components,
    collect_dicts,
    make_sentence,
    make_documents_df,
    with_extra_columns,
    make_words,
)
from tests.support import to_multiset, make_df


def make_word_shingles(text, width):
    words = [word.encode().lower() for word in WORD_PATTERN.findall(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = make_words(rng, rng.randint(0, 1), "xy")
    return edited


def make_near_duplicate_texts(rng):
    """Generate a near-duplicate cluster, edit chains, texts sharing a passage, and threshold pairs."""
    base = make_words(rng, 120)
    passage = make_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(450)]
    for _ in range(6):
        texts.append(make_words(rng, rng.randint(30, 150)))
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [make_words(rng, rng.randint(0, 30)) + passage for _ in range(80)]
    for size in range(1, 12):
        words = make_words(rng, 5 * size + 5)
        texts += [words[: 4 * size + 4], words[: 5 * size + 4 + size % 2]]
    return [*map(" ".join, texts), "a b", "A\tB", "a b c", "É", "é", "a " * 9, "a " * 5]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (90, 5), (50, 2)])
def test_components_match_brute_force(spark, percent, width):
    texts = make_near_duplicate_texts(random.Random(percent))
    shingle_sets = [make_word_shingles(text, width) for text in texts]
    expected = brute_force_components(shingle_sets, percent)
    result = collect_by_doc_id(
        find_similar_components(
            make_documents_df(spark, texts), SimilarityConfig(percent, width)
        )
    )
    assert [result[n]["n_shingles"] for n in range(len(texts))] == list(
        map(len, shingle_sets)
    )
    assert [result[n]["component_id"] for n in range(len(texts))] == expected
    assert {
        n: row["component_size"] for n, row in result.items() if row["is_first"]
    } == Counter(expected)


def test_deduplicates_edge_case_rows_and_very_long_texts(spark):
    long_text = make_sentence(0, 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (7, "A text without an id"),
        (2, long_text),
        (1, long_text + " more"),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "row_key", "node", "copy"
    )
    result = collect_dicts(drop_near_duplicates(docs_df))
    duplicates = {(None, "a text without an id"), (2, long_text)}
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        set(rows) - duplicates
    )
    assert all(list(row) == docs_df.columns and row["copy"] == "copy" for row in result)


@pytest.mark.parametrize("texts", [[], [None, "", "", " "]])
def test_texts_without_words_form_singleton_components(spark, texts):
    result_df = find_similar_components(make_documents_df(spark, texts))
    actual_df = result_df.select("doc_id", "n_shingles", "component_id")
    assert to_multiset(actual_df) == to_multiset([(n, 0, n) for n in range(len(texts))])


def test_sample_documents_match_sql(spark, small_data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
    )
    expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert to_multiset(near_duplicate_groups(spark, small_data)) == to_multiset(
        expected
    )


def test_union_find_merges_shuffled_chain_in_two_batches(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = list(zip(chain, chain[1:])) + [(99, 99)]
    forest_df = empty_forest(spark)
    for edge_batch in (edges[::2], edges[1::2]):
        forest_df = union_sets(
            forest_df, make_df(spark, edge_batch, "node bigint, other bigint")
        )
    assert to_multiset(forest_df) == to_multiset(
        [(node, -20) for node in range(-19, 20)]
    )
