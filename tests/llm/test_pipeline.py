"""End-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logtally.llm.frames import materialize_stage
from logtally.llm.packing import Vocabulary
from logtally.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_dicts,
    make_sentence,
    with_extra_columns,
)
from tests.llm.test_packing import unpack_documents
from tests.support import make_df

BENCHMARK_ITEM = make_sentence(99, 20)


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "benchmark": ([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA),
        "documents": ([], DOCUMENTS_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(make_df(spark, *table).toArrow(), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    texts = {n: make_sentence(n) for n in range(30)} | {
        30: make_sentence(30) + "\nHome | News | About",
        31: make_sentence(31).replace(" ", "$$$ "),
        32: make_sentence(0) + " Almost.",
        33: f"{make_sentence(33)} {BENCHMARK_ITEM}",
    }
    rows = [(n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()]
    rows += [rows[5], *((*row, None, None, None) for row in EDGE_CASE_ROWS)]
    docs_df = with_extra_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "kept", "leaks", "key", "shard"
    )

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in filter_stages:
        docs_df = materialize_stage(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            collect_dicts(docs_df.orderBy("_metadata.file_name", "_metadata.row_index"))
        )
    cleaned_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_outputs
    )
    assert sorted(cleaned_ids) == sorted([*range(31), 5, 32, 33])
    assert sorted(deduplicated_ids) == [*range(31), 33]
    assert sorted(decontaminated_ids) == list(range(31))
    assert [
        sum(n % 3 == source for n in mixed_ids) for source in range(3)
    ] == pytest.approx([31 / 6, 31 / 3, 31 / 2], abs=0.5)
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "kept"
        for row in stage_outputs[-1]
    )
    assert unpack_documents(pack_stage(spark, docs_df, folder), Vocabulary.load()) == [
        (n, make_sentence(n)) for n in mixed_ids
    ]


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
