"""Test fuzzy line deduplication against brute-force comparison. Corrupted lines are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logtally.llm import frames, line_dedup
from logtally.llm.line_dedup import LineSimilarityConfig, deduplicate_lines
from logtally.llm.queries import deduplicated_lines
from logtally.sources import scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    brute_force_components,
    collect_dicts,
    make_sentence,
    make_documents_df,
    with_extra_columns,
)

SHINGLE_WIDTH = LineSimilarityConfig().shingle_chars


def make_char_shingles(line, width=SHINGLE_WIDTH):
    line = line.strip().lower()
    return {
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    }


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(1, len(line) - 1)
        line = line[:pos] + rng.choice("é😀漢") + line[pos + 1 :]
    return line


def get_kept_doc_ids(spark, lines, config):
    result = collect_by_doc_id(
        deduplicate_lines(make_documents_df(spark, lines), config)
    )
    removals_per_doc = [result[n]["removed_lines"] for n in range(len(lines))]
    return [
        removals[0]["kept_doc_id"] if removals else n
        for n, removals in enumerate(removals_per_doc)
    ]


@pytest.mark.parametrize("width", [SHINGLE_WIDTH, 12])
def test_large_lsh_buckets_match_brute_force(spark, width):
    rng = random.Random(0)
    lines = [
        apply_random_edits(rng, make_sentence(0), rng.randint(2, 5)) for _ in range(200)
    ]
    lines += [
        make_sentence(100 + n, rng.randint(4, 20)) + make_sentence(1)
        for n in range(100)
    ]
    lines.append(make_sentence(2))
    for _ in range(25):
        lines.append(apply_random_edits(rng, lines[-1], 2))
    rng.shuffle(lines)
    # With so few rows per band, the probability that LSH misses a pair is below 1 in 100,000.
    kept_ids = get_kept_doc_ids(
        spark, lines, LineSimilarityConfig(shingle_chars=width, bands=12, band_rows=2)
    )
    assert kept_ids == brute_force_components(
        [make_char_shingles(line, width) for line in lines], 80
    )


@pytest.mark.parametrize("paired_blocks", [0, 64])
def test_multi_block_candidate_groups_match_brute_force(
    spark, monkeypatch, paired_blocks
):
    monkeypatch.setattr(line_dedup, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(line_dedup, "_PAIRED_BLOCKS", paired_blocks)
    rng = random.Random(1)
    lines = [
        apply_random_edits(rng, make_sentence(0), rng.randint(2, 10)) for _ in range(80)
    ]
    lines += [apply_random_edits(rng, line, 4) for line in lines]
    kept_ids = get_kept_doc_ids(
        spark, lines, LineSimilarityConfig(bands=12, band_rows=1)
    )
    assert kept_ids == brute_force_components(
        [make_char_shingles(line) for line in lines], 80
    )
    assert 1 < len(set(kept_ids)) < 80


def test_pairs_just_below_threshold_are_not_materialized(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    rng = random.Random(0)
    phrases = [[make_sentence(2 * pos + n, 4) for n in range(2)] for pos in range(24)]
    lines = [make_sentence(99) + " ".join(map(rng.choice, phrases)) for _ in range(300)]
    kept_ids = get_kept_doc_ids(spark, lines, LineSimilarityConfig())
    num_rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert kept_ids == brute_force_components(
        [make_char_shingles(line) for line in lines], 80
    )
    assert 0 < num_rows_written < 50 * len(lines)


def test_default_bands_find_pairs_at_threshold_and_none_below(spark):
    lines = []
    texts = [make_sentence(n).replace(" ", "_") for n in range(610)]
    # A duplicate shingle would raise a pair's Jaccard similarity from 80/101 to the threshold.
    texts = [
        text
        for text in texts
        if len(make_char_shingles(text[: SHINGLE_WIDTH + 100])) == 101
    ]
    for n, text in enumerate(texts[:600]):
        lines += [text[: SHINGLE_WIDTH + 79], text[: SHINGLE_WIDTH + 99 + n % 2]]
    kept_ids = get_kept_doc_ids(spark, lines, LineSimilarityConfig())
    match_counts = Counter(n % 2 for n in range(600) if kept_ids[2 * n + 1] == 2 * n)
    assert match_counts[0] >= 0.98 * 300
    assert match_counts[1] == 0


def test_bands_find_pairs_at_threshold_across_line_lengths(spark):
    rng, lines = random.Random(2), []
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x4E40)]
    sizes = [5, 10, 25, 70, 130, 135, 160, 400] * 250
    for size in sizes:
        text = "".join(rng.choices(alphabet, k=size + SHINGLE_WIDTH - 1))
        lines += [text, text[size // 5 :]]
    kept_ids = get_kept_doc_ids(spark, lines, LineSimilarityConfig())
    misses_by_size = Counter(
        size for n, size in enumerate(sizes) if kept_ids[2 * n + 1] != 2 * n
    )
    assert misses_by_size.total() <= 0.01 * len(sizes)
    assert all(count <= 0.02 * 250 for count in misses_by_size.values())


@pytest.mark.parametrize(
    ("paired_blocks", "step"), [(0, "line-prefixes"), (64, "parities")]
)
def test_no_step_runs_python_on_executors(spark, monkeypatch, paired_blocks, step):
    steps = []

    def materialize_spy(df, label):
        steps.append((label, df))
        return scratch.materialize(df, label)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    monkeypatch.setattr(line_dedup, "_PAIRED_BLOCKS", paired_blocks)
    rng = random.Random(3)
    lines = [
        apply_random_edits(rng, make_sentence(0), rng.randint(2, 10)) for _ in range(20)
    ]
    result_df = deduplicate_lines(make_documents_df(spark, lines))
    for label, df in [*steps, ("result", result_df)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("EvalPython|InArrow|InPandas", plan), label
    assert step in dict(steps)


def test_hash_ring_elements_are_non_nullable_for_primitive_sort(spark):
    lines_df = make_documents_df(spark, ["short", make_sentence(0)]).toDF(
        "node", "content"
    )
    rings_df = line_dedup._build_hash_rings(lines_df, LineSimilarityConfig())
    assert lines_df.schema["content"].nullable
    assert not rings_df.schema["ring"].dataType.containsNull


def test_duplicate_shingles_count_once(spark):
    text_a = make_sentence(0, 30)
    text_b = make_sentence(1, 30)
    lines = [text_a, text_a * 5, text_b * 20, text_b * 20 + make_sentence(2, 12)]
    assert get_kept_doc_ids(
        spark, lines, LineSimilarityConfig(bands=12, band_rows=1)
    ) == [0, 0, 2, 3]


def test_short_lines_match_despite_changed_letter_or_dropped_word(spark):
    lines = []
    for length in range(50, 121, 5):
        text_a, text_b = (
            make_sentence(seed)[: length - 1] + "." for seed in (length, length + 1)
        )
        middle = length // 2
        lines += [text_a, f"{text_a[:middle]}é{text_a[middle + 1 :]}"]
        space_pos = text_b.index(" ", middle)
        lines += [f"{text_b[:space_pos]} to{text_b[space_pos:]}", text_b]
    assert get_kept_doc_ids(spark, lines, LineSimilarityConfig()) == [
        n - n % 2 for n in range(len(lines))
    ]


def test_keeps_first_occurrence_with_edge_case_rows_and_conflicting_columns(spark):
    long_line = make_sentence(0, 30_000)
    rows = [(2, "Menu\n\nown\n \nown\n"), (1, " MENU\r"), (3, "menu"), (4, long_line)]
    rows += [(5, f"x\n{long_line}!\nthat comes twice"), *EDGE_CASE_ROWS]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "key", "removed", "removed_lines", "line"
    )
    result = collect_dicts(deduplicate_lines(docs_df))
    changed_texts = {2: "\nown\n \n", 3: "", 5: "x\nthat comes twice", 9004: "one row"}
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        (doc_id, changed_texts.get(doc_id, text)) for doc_id, text in rows
    )
    assert all((row["key"], row["removed"]) == ("key", "removed") for row in result)
    assert next(row["removed_lines"] for row in result if row["doc_id"] == 2) == [
        {"line": 0, "kept_doc_id": 1, "kept_line": 0},
        {"line": 4, "kept_doc_id": 2, "kept_line": 2},
    ]


def test_empty_table(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_deduplicates_lines_in_sample_documents(spark, small_data):
    result = collect_by_doc_id(deduplicated_lines(spark, small_data))
    kept_lines = [
        line
        for row in result.values()
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert len(kept_lines) == len(set(kept_lines))
    removed_keys = {
        (n, removal["line"])
        for n, row in result.items()
        for removal in row["removed_lines"]
    }
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        doc_id, lines = doc["doc_id"], enumerate(doc["text"].split("\n"))
        row = result[doc_id]
        assert row["text"] == "\n".join(
            line for index, line in lines if (doc_id, index) not in removed_keys
        )
        assert not removed_keys & {
            (removal["kept_doc_id"], removal["kept_line"])
            for removal in row["removed_lines"]
        }
