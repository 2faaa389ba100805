"""Test best-fit bin packing against a linear search, and document pack/unpack round trips."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm.packing import (
    Vocabulary,
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    storage_order_label,
    encode_texts,
)
from logtally.llm.queries import packed_token_ids
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_sentence,
    make_documents_df,
    with_extra_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def unpack_documents(packed_df, vocabulary):
    """Decode packed rows into (doc_id, text) pairs, sorted by shard, block and input order."""
    table = packed_df.toArrow()
    chunks_by_doc = defaultdict(dict)
    matrices = as_matrix(table).tolist(), as_matrix(table, "position_ids").tolist()
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        assert row["cu_seqlens"][-1] == row["n_tokens"]
        assert set(ids[row["n_tokens"] :]) <= {vocabulary.end_id}
        for segment, (start, end) in zip(
            row["segments"], pairwise(row["cu_seqlens"]), strict=True
        ):
            assert positions[start:end] == list(range(end - start))
            doc_key = (
                row["shard"],
                row["block"],
                segment["ordinal"],
                segment["doc_id"],
            )
            chunks_by_doc[doc_key][segment["start"]] = ids[start:end]
    encoding, docs = vocabulary.encoding(), []
    for doc_key, chunks in sorted(chunks_by_doc.items()):
        ids = [token for start in sorted(chunks) for token in chunks[start]]
        assert len(chunks) == -(-len(ids) // len(matrices[0][0]))
        assert ids.pop() == vocabulary.end_id
        docs.append((doc_key[-1], encoding.decode(ids)))
    return docs


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.lists(st.integers(1, n)), st.just(n))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    sizes, capacity = case
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(
        sum(sizes[index] for index in bin_items) for bin_items in bins
    ) == sorted(loads)
    assert sorted(index for bin_items in bins for index in bin_items) == list(
        range(len(sizes))
    )


@settings(deadline=None)
@given(st.lists(st.text("the's 1.  \n\t\x1c\xa0\u2003é😀", max_size=40), max_size=20))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoding = vocabulary.encoding()
    actual = encode_texts(pa.array(texts, pa.string()), encoding)
    assert [ids.tolist() for ids in actual] == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_edge_case_rows_and_oversized_texts_round_trip(spark, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_sentence(0, 50_000)),
        (2, "<|endoftext|> is only text"),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows).coalesce(1), "shard", "row"
    )
    packed_df = pack_documents(docs_df, vocabulary, row_tokens=64, block_tokens=20)
    assert unpack_documents(packed_df, vocabulary) == [
        row for row in rows if row[1] is not None
    ]


def test_very_long_words_and_whitespace_runs_round_trip(spark, vocabulary):
    rows = [(1, "a" * 300_000), (2, "x" + " " * 1_100_000 + "y")]
    packed_df = pack_documents(make_documents_df(spark, rows).coalesce(1), vocabulary)
    assert unpack_documents(packed_df, vocabulary) == rows


def test_large_vocabulary_uses_wider_token_id_type(spark):
    large_vocabulary = Vocabulary({bytes([byte]): 70_000 + byte for byte in range(256)})
    packed_df = pack_documents(
        make_documents_df(spark, ["hé"]), large_vocabulary, row_tokens=5
    )
    assert as_matrix(packed_df.toArrow()).tolist() == [
        [70_104, 70_195, 70_169, 70_256, 70_256]
    ]


def test_preserves_storage_order_regardless_of_file_size(spark, vocabulary, tmp_path):
    rows = [
        (n, make_sentence(n, random.Random(n // 5).randint(1, 300))) for n in range(100)
    ]
    partitioned_df = make_documents_df(spark, rows).repartitionByRange(20, "doc_id")
    partitioned_df.sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mix"))
    docs_df = spark.read.parquet(str(tmp_path / "mix"))
    assert (
        unpack_documents(
            pack_documents(docs_df, vocabulary, shard=storage_order_label()), vocabulary
        )
        == rows
    )


def test_empty_table(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_sample_documents_round_trip_with_minimal_padding(
    spark, vocabulary, small_data
):
    packed_df = packed_token_ids(spark, small_data)
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    assert to_multiset(unpack_documents(packed_df, vocabulary)) == to_multiset(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    assert packed_df.selectExpr("avg(n_tokens)").first()[0] > 0.99 * 2048
