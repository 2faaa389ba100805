"""Test mix targets against iterative redistribution, and positions against the schedule's integral."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logtally.llm.mixing import (
    annealing_schedule,
    mix_sources,
    schedule_from_weights,
    plan_mix,
)
from logtally.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_dicts,
    with_extra_columns,
)
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus_df(spark, doc_counts, word_count_fn=lambda: 10):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        [(n, "w " * word_count_fn(), source) for n, source in enumerate(sources)],
        SCHEMA,
    )


def reference_redistributed_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * source_sizes[name]
            for name in shares
            if shares[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_valid_mixing_plan(plan, rows):
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for (_, text, source), num_copies in Counter(rows).items():
        size = num_copies * len(WORD_PATTERN.findall(text or ""))
        source_sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_redistributed_targets(source_sizes)
    assert Counter(row["doc_id"] for row in plan) == Counter(row[0] for row in rows)
    for row in plan:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
        assert all(0 < position <= 1 for position in row["positions"])
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in source_sizes
    )


def test_plan_is_valid_for_sample_documents(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    assert_valid_mixing_plan(collect_dicts(source_mix(spark, small_data)), rows)


def test_handles_edge_case_rows_small_sources_and_conflicting_columns(spark):
    sources = ["big"] * 150 + ["é", "Z", "Z", "Z", None, "😀", "￿"] + ["mid"] * 12
    rows = [(n, "w " * (n % 17), source) for n, source in enumerate(sources)]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [(500, "", "wordless")]
    docs_df = with_extra_columns(
        make_df(spark, rows, SCHEMA), "size", "key", "positions"
    )
    plan = collect_dicts(plan_mix(docs_df, annealing_schedule()))
    assert_valid_mixing_plan(plan, rows)

    samples = sorted(
        (position, str(row["doc_id"])) for row in plan for position in row["positions"]
    )
    mixed_df = mix_sources(docs_df, annealing_schedule())
    assert mixed_df.columns == docs_df.columns
    assert Counter(str(row["doc_id"]) for row in collect_dicts(mixed_df)) == Counter(
        sample[1] for sample in samples
    )


def test_source_distribution_follows_weight_schedule(spark):
    docs_df = make_corpus_df(spark, {"early": 500, "late": 500, "unlisted": 5})
    schedule = schedule_from_weights({"early": [2, 0], "late": [0, 0, 4]})
    plan = collect_dicts(plan_mix(docs_df, schedule, total_words=15_000))
    samples = sorted(
        (position, row["source"], row["doc_id"])
        for row in plan
        for position in row["positions"]
    )
    for progress in (0.1, 0.5, 0.75, 1):
        source_counts = Counter(
            source for position, source, _ in samples if position <= progress
        )
        assert source_counts["early"] == pytest.approx(
            750 * (2 * progress - progress**2), abs=1
        )
        assert source_counts["late"] == pytest.approx(
            750 * max(2 * progress - 1, 0) ** 2, abs=1
        )
        assert source_counts["unlisted"] == 0
    mixed_rows = collect_dicts(mix_sources(docs_df, schedule, total_words=15_000))
    assert [row["doc_id"] for row in mixed_rows] == [doc_id for _, _, doc_id in samples]


def test_plan_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(0)
    docs_df = make_corpus_df(spark, {"a": 60, "b": 30}, lambda: rng.randint(1, 50))

    def collect_plan(df, seed):
        return collect_dicts(
            plan_mix(df, annealing_schedule(), seed=seed).orderBy("doc_id")
        )

    assert (
        collect_plan(docs_df, 0)
        == collect_plan(docs_df.repartition(5), 0)
        != collect_plan(docs_df, 1)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs_df = make_df(spark, rows, SCHEMA)
    plan = collect_dicts(plan_mix(docs_df, annealing_schedule()))
    assert [(row["target"], row["taken"]) for row in plan] == [(0, 0)] * len(rows)
    assert mix_sources(docs_df, annealing_schedule()).isEmpty()
