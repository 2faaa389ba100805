"""Test cross-parsing against a naive substring search, and accuracy on held-out documents."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.language_id import (
    build_automaton,
    count_phrases,
    identify_languages,
    train_language_models,
)
from logtally.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    collect_dicts,
    make_documents_df,
    with_extra_columns,
)
from tests.support import make_df

ENGLISH = "the weather was fine and the children went out to play in the garden "
GERMAN = "das wetter war schön und die kinder gingen zum spielen in den garten "
CHINESE = "".join(map(chr, range(0x4E00, 0x4EC8)))


def reference_greedy_phrases(text, sample):
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.lists(st.text("abcd", max_size=80), max_size=4))
def test_phrase_counts_match_greedy_reference(sample, texts):
    phrase_counts, lengths = count_phrases(
        pa.array(texts, pa.string()), [build_automaton(sample)]
    )
    assert phrase_counts[:, 0].tolist() == [
        reference_greedy_phrases(text, sample) for text in texts
    ]
    assert lengths.tolist() == list(map(len, texts))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (CHINESE, "zh"),
        (None, "x"),
        ("1", "y"),
        ("a", None),
    ]
    return make_df(spark, rows * 2, "text string, lang string")


def test_prediction_uses_full_text(spark, labelled):
    automata = train_language_models(labelled)
    assert sorted(automata) == ["de", "en", "zh"]
    texts = [ENGLISH * 5_000 + GERMAN * 30_000, "THE CHILDREN PLAY!", CHINESE[150:170]]
    result = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), automata)
    )
    assert [result[doc_id]["lang_pred"] for doc_id in range(3)] == ["de", "en", "zh"]


def test_only_texts_without_letters_are_undetermined(spark, labelled):
    docs_df = with_extra_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, "12 + 3 😀"]), "score", "lang"
    )
    result = collect_dicts(identify_languages(docs_df, train_language_models(labelled)))
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    for row in result:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letters
        assert 1 / 3 <= row["score"] <= 1 if has_letters else row["score"] == 0


def test_breaks_ties_alphabetically(spark):
    automata = {lang: build_automaton(ENGLISH) for lang in ("b", "a")}
    (row,) = collect_dicts(
        identify_languages(make_documents_df(spark, ["fine"]), automata)
    )
    assert (row["lang_pred"], row["score"]) == ("a", 0.5)


def test_empty_tables(spark, labelled):
    automata = train_language_models(labelled.limit(0))
    assert (
        collect_dicts(identify_languages(make_documents_df(spark, ["a"]), automata))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), automata).isEmpty()


def test_training_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_models(labelled, max_languages=2)


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_data, tmp_path
):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    true_labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 5 == 0
    }
    masked_docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in true_labels else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    result = collect_by_doc_id(document_languages(spark, str(tmp_path)))
    assert {
        doc_id for doc_id, row in result.items() if row["held_out"]
    } == true_labels.keys()
    num_correct = sum(
        result[doc_id]["lang_pred"] == lang for doc_id, lang in true_labels.items()
    )
    assert num_correct >= 0.97 * len(true_labels)
