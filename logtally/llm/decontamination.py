"""Detect benchmark contamination by approximate string matching with the q-gram lemma.

A match of an m-character passage with k edits shares at least m + 1 - q(k + 1) of its q-grams,
all on k + 1 adjacent diagonals. Counting shared q-grams per diagonal band therefore filters out
almost all text with no false negatives (Rasmussen, Stoye and Myers, 2006). Banded alignment then
verifies each candidate region. Each item is indexed once, in full. A passage can start at any
offset in the item, and only the hits within its bounds count towards it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    normalize_chars,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_slices,
)
from logtally.llm.frames import (
    annotate,
    apply_text_filter,
    materialize_stage,
    unique_column_name,
    sanitize_text,
)
from logtally.operators.joins import lookup_join

_LEAKS_TYPE = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"
_GRAMS_SCHEMA = "key bigint, gram bigint, position bigint"
_ITEM_GRAMS_SCHEMA = "item bigint, gram bigint, place bigint, q bigint, needed bigint"
_MATCH_COLUMNS = ("key", "item_id", "edits", "start", "shortness", "end")
_ALPHANUMERIC_CATEGORIES = "LMN"
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_MAX_FILTER_BITS = 26
_LOW_32_BITS_MASK = 0xFFFFFFFF
# Batch sizes for counting q-gram hits and aligning candidate regions.
_HIT_BATCH_SIZE = 1 << 20
_REGION_BATCH_SIZE = 1 << 14

BenchmarkItem = tuple[int | None, str]


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Lengths refer to text normalized as described in ``find_leaks``.

    Attributes:
        passage_chars: The passage length. Every substring of this length in an item is a passage,
            and a shorter item is a passage in its entirety.
        edit_percent: The insertions, deletions and substitutions allowed per 100 characters.
        min_chars: The minimum item length. Shorter items could match by chance and are ignored.
        gram_chars: The q-gram length, which only affects performance. It is halved for any item
            with a passage that could otherwise match without sharing a q-gram.
        passage_words: Every run of this many words is also a passage if its length is between
            ``min_chars`` and ``passage_chars``. Longer runs already contain a fixed-length passage.
    """

    passage_chars: int = 100
    edit_percent: int = 8
    min_chars: int = 20
    gram_chars: int = 10
    passage_words: int = 13

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50 and 1 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "Need 0 <= edit_percent < 50 and 1 <= min_chars <= passage_chars"
            )
        if self.passage_words < 1:
            raise ValueError("Need 1 <= passage_words")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Search each document's full text for passages from ``benchmark`` (``item_id``, ``text``).

    Both sides are normalized: case is ignored and non-alphanumeric characters act as word
    separators. Null and empty texts on either side never match, and duplicate rows get the same
    result. The benchmark is scanned twice: once to compute its size and once for matching.

    Args:
        docs: The documents.
        benchmark: The evaluation items.
        rules: The leak detection settings.
        block_chars: The broadcast threshold in characters. A benchmark up to this size is sent to
            every task, and the documents are scanned once with no shuffle. A larger one is joined
            to the documents' q-grams, which gives the same result but shuffles a row per character.

    Returns:
        ``docs`` with ``contaminated`` and ``leaks`` columns. ``leaks`` holds the best passage match
        for each matched item: its ``edits``, and its ``start`` and exclusive ``end`` in code
        points. Ties are broken by earliest start, then by longest passage.
    """
    items = benchmark.select("item_id", sanitize_text()).filter(
        F.length("text") >= rules.min_chars
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0]
    if not total_chars:
        docs = docs.drop("leaks").withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    elif total_chars <= block_chars:
        matcher_factory = partial(
            _PassageMatcher, [tuple(row) for row in items.collect()], rules
        )
        docs = annotate(docs, f"leaks {_LEAKS_TYPE}", matcher_factory)
    else:
        docs = _find_leaks_by_join(docs.drop("leaks"), items, rules)
    return docs.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, leaving the rest unchanged."""
    return apply_text_filter(
        docs, lambda df: find_leaks(df, benchmark, rules).filter("NOT contaminated")
    )


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Add ``leaks`` to ``docs`` using distributed joins, so no node has to hold all ``items``."""
    texts = docs.select(sanitize_text()).filter("text <> ''").distinct()
    texts = materialize_stage(texts.withColumn("key", F.xxhash64("text")), "leak-texts")
    items = materialize_stage(
        items.distinct().withColumn("item", F.xxhash64("item_id", "text")), "leak-items"
    )
    pairs = lookup_join(
        materialize_stage(
            _find_candidate_pairs(texts, items, rules), "leak-candidates"
        ),
        texts,
        ["key"],
    )
    pairs = lookup_join(pairs, items.withColumnRenamed("text", "item_text"), ["item"])
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    matches = pairs.sortWithinPartitions("item").mapInArrow(
        partial(_verify_candidates, rules), schema
    )

    best_matches = matches.groupBy("key", "item_id").agg(
        F.min(F.struct(*_MATCH_COLUMNS[2:])).alias("best")
    )
    leak = F.struct("item_id", "best.start", "best.end", "best.edits")
    join_key = unique_column_name(docs, "key")
    leaks_by_text = best_matches.groupBy(F.col("key").alias(join_key)).agg(
        F.collect_list(leak).alias("leaks")
    )
    joined = lookup_join(
        docs.withColumn(join_key, F.xxhash64(sanitize_text())),
        leaks_by_text,
        [join_key],
        "left",
    )
    return joined.withColumn(
        "leaks", F.coalesce("leaks", F.array()).cast(_LEAKS_TYPE)
    ).drop(join_key)


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the (text ``key``, ``item``) pairs that meet the q-gram hit threshold in any band."""
    item_qgrams = materialize_stage(
        items.mapInArrow(partial(_extract_item_qgrams, rules), _ITEM_GRAMS_SCHEMA),
        "item-grams",
    )
    widths = [row["q"] for row in item_qgrams.select("q").distinct().collect()]
    hits = lookup_join(
        texts.mapInArrow(partial(_extract_text_qgrams, widths), _GRAMS_SCHEMA),
        item_qgrams,
        ["gram"],
    )
    bucket_width = max(rules.passage_chars * rules.edit_percent // 100, 1)
    bucket = F.floor((F.col("position") - F.col("place")) / bucket_width)
    hits = hits.withColumn("band", F.explode(F.array(bucket - 1, bucket)))
    bands = hits.groupBy("key", "item", "needed", "band").agg(
        F.count("*").alias("hits")
    )
    return bands.filter("hits >= needed").select("key", "item").distinct()


def _extract_qgrams(
    code_points: np.ndarray, text_indices: np.ndarray, q: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, 64-bit hash and offset of each q-gram in the normalized texts."""
    hashes = _hash_qgrams(code_points, q, _HASH_MULTIPLIER_64).view(np.int64)
    starts = np.flatnonzero(text_indices[: len(hashes)] == text_indices[q - 1 :])
    return (
        text_indices[starts],
        hashes[starts],
        starts - sizes_to_offsets(np.bincount(text_indices))[text_indices[starts]],
    )


def _extract_text_qgrams(
    widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        code_points, text_indices, _ = normalize_chars(
            batch["text"], _ALPHANUMERIC_CATEGORIES
        )
        for q in widths:
            row_indices, hashes, positions = _extract_qgrams(
                code_points, text_indices, q
            )
            keys = batch["key"].take(row_indices)
            yield pa.record_batch({"key": keys, "gram": hashes, "position": positions})


def _extract_item_qgrams(
    rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        code_points, item_indices, _ = normalize_chars(
            batch["text"], _ALPHANUMERIC_CATEGORIES
        )
        starts, sizes = _extract_passages(code_points, item_indices, rules)
        q_values, min_hits = _compute_qgram_thresholds(
            len(batch), item_indices[starts], sizes, rules
        )
        for q in np.unique(q_values[q_values > 0]).tolist():
            row_indices, hashes, positions = _extract_qgrams(
                code_points, item_indices, q
            )
            columns = {
                "item": batch["item"].take(row_indices),
                "gram": hashes,
                "place": positions,
            }
            columns |= {"q": q_values[row_indices], "needed": min_hits[row_indices]}
            yield pa.record_batch(columns).filter(pa.array(q_values[row_indices] == q))


def _verify_candidates(
    rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the best match, if any, for each (text, item) pair. Expects rows grouped by item."""
    for batch in _slice_batches(batches):
        group_starts = np.flatnonzero(run_start_mask(batch["item"].to_numpy())).tolist()
        match_rows = []
        for start, end in pairwise([*group_starts, len(batch)]):
            item = batch["item_id"][start].as_py(), batch["item_text"][start].as_py()
            best_by_text = _PassageMatcher([item], rules).best_matches(
                batch["text"][start:end]
            )
            for key, text_matches in zip(
                batch["key"][start:end].to_pylist(), best_by_text
            ):
                match_rows += [
                    (key, item_id, *match) for item_id, match in text_matches.items()
                ]
        if match_rows:
            columns = [pa.array(column, pa.int64()) for column in zip(*match_rows)]
            yield pa.record_batch(columns, names=_MATCH_COLUMNS)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def _hash_qgrams(
    code_points: np.ndarray, q: int, multiplier: np.integer = _HASH_MULTIPLIER_32
) -> np.ndarray:
    """Hash each q-gram. Collisions only add hits to a band, so they cause no false negatives."""
    hashes = np.zeros(max(len(code_points) - q + 1, 0), dtype=multiplier.dtype)
    for offset in range(q):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= multiplier
    return hashes


def _extract_passages(
    code_points: np.ndarray, item_indices: np.ndarray, rules: LeakRules
) -> tuple[np.ndarray, ...]:
    """Return the start and size of every passage in the normalized items, sorted by start."""
    lengths = np.bincount(item_indices)
    widths = np.minimum(lengths, rules.passage_chars)
    counts = lengths - widths + 1
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], counts)
    sizes = np.repeat(widths, counts)

    is_item_start = run_start_mask(item_indices)
    is_space = code_points == ord(" ")
    span_ends = np.flatnonzero(np.roll(is_item_start | is_space, -1))[
        rules.passage_words - 1 :
    ]
    span_starts = np.flatnonzero(is_item_start | np.roll(is_space, 1))[: len(span_ends)]
    span_sizes = span_ends + 1 - span_starts
    is_short_span = (item_indices[span_starts] == item_indices[span_ends]) & (
        span_sizes < widths[item_indices[span_starts]]
    )
    starts = np.append(starts, span_starts[is_short_span])
    sizes = np.append(sizes, span_sizes[is_short_span])

    order = np.argsort(starts, kind="stable")
    order = order[sizes[order] >= rules.min_chars]
    return starts[order], sizes[order]


def _compute_qgram_thresholds(
    num_items: int, item_indices: np.ndarray, sizes: np.ndarray, rules: LeakRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's q and the minimum band hit count for a match of any of its passages.

    ``item_indices`` and ``sizes`` have one entry per passage. Items with no passages get q = 0.
    """
    num_segments = sizes * rules.edit_percent // 100 + 1
    q_values = np.zeros(num_items, np.int64)
    min_hits = np.full(num_items, rules.passage_chars, np.int64)
    q_values[item_indices] = rules.gram_chars
    while (too_long := q_values[item_indices] * num_segments > sizes).any():
        q_values[np.unique(item_indices[too_long])] //= 2
    np.minimum.at(
        min_hits, item_indices, sizes + 1 - q_values[item_indices] * num_segments
    )
    return q_values, min_hits


class _QGramIndex:
    """An inverted index from q-gram hash to item and offset within the item, sorted by hash."""

    def __init__(
        self,
        q: int,
        code_points: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        counts = sizes - q + 1
        offsets = concat_ranges(np.zeros_like(starts), counts)
        hashes = _hash_qgrams(code_points, q)[np.repeat(starts, counts) + offsets]
        order = np.argsort(hashes)
        self.q = q
        self.items = np.repeat(item_indices.astype(np.int32), counts)[order]
        self.places = offsets.astype(np.int32)[order]
        self._hashes, hash_counts = np.unique(hashes, return_counts=True)
        self._bounds = sizes_to_offsets(hash_counts)
        self._shift = 32 - min(len(self._hashes).bit_length() + 5, _MAX_FILTER_BITS)
        self._occupied = np.zeros(1 << (32 - self._shift), dtype=bool)
        self._occupied[self._hashes >> self._shift] = True

    def probe(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, first index entry and entry count of each q-gram hit in ``text``."""
        hashes = _hash_qgrams(text, self.q)
        positions = np.flatnonzero(self._occupied.take(hashes >> self._shift))
        slots = np.searchsorted(self._hashes, hashes[positions])
        is_indexed = self._hashes.take(slots, mode="clip") == hashes[positions]
        entry_starts = self._bounds[slots[is_indexed]]
        return (
            positions[is_indexed],
            entry_starts,
            self._bounds[slots[is_indexed] + 1] - entry_starts,
        )


class _PassageMatcher:
    """Searches texts for passages from one block of benchmark items."""

    def __init__(self, items: list[BenchmarkItem], rules: LeakRules) -> None:
        self._item_ids, texts = zip(*items)
        self._points, item_indices, _ = normalize_chars(
            pa.array(texts), _ALPHANUMERIC_CATEGORIES
        )
        lengths = np.bincount(item_indices, minlength=len(items))
        self._item_starts = sizes_to_offsets(lengths)
        self._starts, self._sizes = _extract_passages(self._points, item_indices, rules)
        self._items = item_indices[self._starts]
        self._budgets = self._sizes * rules.edit_percent // 100
        self._step = max(int(self._budgets.max(initial=0)), 1)
        self._reach = rules.passage_chars + self._step

        q_values, self._needed = _compute_qgram_thresholds(
            len(items), self._items, self._sizes, rules
        )
        self._indexes = []
        for q in np.unique(q_values[q_values > 0]).tolist():
            items_for_q = np.flatnonzero(q_values == q)
            index = _QGramIndex(
                q,
                self._points,
                items_for_q,
                self._item_starts[items_for_q],
                lengths[items_for_q],
            )
            self._indexes.append(index)

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        best_by_text = self.best_matches(texts)
        leaks = [
            [
                (item_id, start, end, edits)
                for item_id, (edits, start, _, end) in text_matches.items()
            ]
            for text_matches in best_by_text
        ]
        return {"leaks": leaks}

    def best_matches(self, texts: pa.Array) -> list[dict]:
        """Return the minimum [edits, start, -passage size, end] for each text and item ID."""
        normalized = normalize_chars(texts, _ALPHANUMERIC_CATEGORIES)
        # Concatenate the texts with enough padding that no alignment can span two of them.
        padding = self._step + 1
        positions = np.arange(len(normalized.points)) + padding * (
            normalized.owners + 1
        )
        padded_text = np.zeros(
            len(positions) + padding * (len(texts) + 1), dtype=np.uint32
        )
        padded_text[positions] = normalized.points

        best_by_text = [{} for _ in range(len(texts))]
        for index in self._indexes:
            for regions in self._regions(index, padded_text, 0, len(padded_text)):
                matches = self._matches(
                    padded_text, positions, normalized.owners, *regions
                )
                passages, edits, first_chars, last_chars = matches
                match_columns = (
                    normalized.owners[first_chars],
                    self._items[passages],
                    edits,
                )
                spans = (
                    normalized.origins[first_chars],
                    -self._sizes[passages],
                    normalized.origins[last_chars] + 1,
                )
                for text_index, item_index, *match in np.column_stack(
                    [*match_columns, *spans]
                ).tolist():
                    item_id = self._item_ids[item_index]
                    best_by_text[text_index][item_id] = min(
                        match, best_by_text[text_index].get(item_id, match)
                    )
        return best_by_text

    def _regions(
        self, index: _QGramIndex, text: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield regions that pass the q-gram filter: passage, lowest diagonal and minimum edits."""
        positions, entry_starts, counts = index.probe(text[start:end])
        if counts.sum() > _HIT_BATCH_SIZE and end - start > 4 * self._reach:
            middle = (start + end) // 2
            yield from self._regions(index, text, start, middle + self._reach)
            yield from self._regions(index, text, middle, end)
            return
        entries = concat_ranges(entry_starts, counts)
        item_indices = index.items[entries].astype(np.int64)
        offsets = index.places[entries]
        buckets = (
            np.repeat(positions + start, counts) - offsets + len(self._points)
        ) // self._step
        bands, hits = self._band_hits(
            item_indices << 32 | buckets, self._item_starts[item_indices] + offsets
        )
        for band_indices, passages in self._touched(bands, hits):
            start_keys = band_indices << 32 | self._starts[passages]
            qgram_counts = self._sizes[passages] - index.q + 1
            missing_counts = qgram_counts - (
                np.searchsorted(hits, start_keys + qgram_counts)
                - np.searchsorted(hits, start_keys)
            )
            min_edits = (np.maximum(missing_counts, 0) + index.q - 1) // index.q
            candidates = np.flatnonzero(min_edits <= self._budgets[passages])
            for batch_start in range(0, len(candidates), _REGION_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + _REGION_BATCH_SIZE]
                band_keys = bands[band_indices[batch]]
                min_diagonals = (
                    (band_keys & _LOW_32_BITS_MASK) - 1
                ) * self._step - len(self._points)
                passage_offsets = (
                    self._starts[passages[batch]] - self._item_starts[band_keys >> 32]
                )
                yield passages[batch], min_diagonals + passage_offsets, min_edits[batch]

    def _band_hits(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return keys of bands with enough hits, and their sorted hits as band << 32 | position."""
        order = np.argsort(keys)
        bucket_starts = np.flatnonzero(run_start_mask(keys[order]))
        bucket_keys = keys[order[bucket_starts]]
        counts = np.diff(bucket_starts, append=len(keys))
        # A band spans two adjacent buckets, so bands overlap and one contains all hits of a match.
        counts[:-1] += counts[1:] * (np.diff(bucket_keys) == 1)
        candidates = np.flatnonzero(counts >= self._needed[bucket_keys >> 32])
        band_indices = np.repeat(np.arange(len(candidates)), counts[candidates])
        return bucket_keys[candidates], np.sort(
            band_indices << 32
            | positions[
                order[concat_ranges(bucket_starts[candidates], counts[candidates])]
            ]
        )

    def _touched(
        self, bands: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (band, passage) pairs where the passage overlaps a large enough cluster of hits."""
        cluster_starts = np.flatnonzero(
            np.diff(hits, prepend=-self._reach) >= self._reach
        )
        cluster_sizes = np.diff(cluster_starts, append=len(hits))
        item_indices = bands[hits[cluster_starts] >> 32] >> 32
        meets_threshold = cluster_sizes >= self._needed[item_indices]
        first_hits = hits[cluster_starts[meets_threshold]]
        last_hits = hits[(cluster_starts + cluster_sizes - 1)[meets_threshold]]
        earliest_starts = np.maximum(
            (first_hits & _LOW_32_BITS_MASK) - self._reach,
            self._item_starts[item_indices[meets_threshold]],
        )
        passages = np.searchsorted(self._starts, earliest_starts)
        counts = (
            np.searchsorted(self._starts, last_hits & _LOW_32_BITS_MASK, "right")
            - passages
        )
        batch_starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(counts)[:-1] // _HIT_BATCH_SIZE)
        ).tolist()
        for start, end in pairwise([*batch_starts, len(counts)]):
            batch = slice(start, end)
            yield np.repeat(first_hits[batch] >> 32, counts[batch]), concat_ranges(
                passages[batch], counts[batch]
            )

    def _matches(
        self,
        text: np.ndarray,
        positions: np.ndarray,
        text_indices: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
        min_edits: np.ndarray,
    ) -> np.ndarray:
        """Return matches as (passage, edits, first char, last char), including each pair's best.

        A long match contains a passage at every offset. To avoid aligning them all, the region with
        the best lower bound is aligned first for each (text, item) pair. The rest are pruned unless
        they could tie or beat it on edit count, then start position.
        """

        def align_regions(mask: np.ndarray) -> np.ndarray:
            matched_passages, edits, starts, ends = self._align(
                text, passages[mask], diagonals[mask]
            )
            first_chars = np.searchsorted(positions, starts)
            last_chars = np.searchsorted(positions, ends) - 1
            return np.stack([matched_passages, edits, first_chars, last_chars])

        def pack_pair_keys(
            char_indices: np.ndarray, passage_indices: np.ndarray
        ) -> np.ndarray:
            return (
                text_indices.take(char_indices, mode="clip").astype(np.int64) << 32
                | self._items[passage_indices]
            )

        earliest_starts = np.searchsorted(positions, diagonals)
        pair_keys = pack_pair_keys(earliest_starts, passages)
        lower_bounds = min_edits << 32 | earliest_starts
        # A region on the boundary between two texts could match either, so always align it.
        in_first_pass = pair_keys != pack_pair_keys(
            np.searchsorted(positions, diagonals + 3 * self._step), passages
        )
        order = np.lexsort((lower_bounds, in_first_pass, pair_keys))
        top_candidates = order[run_start_mask(pair_keys[order])]
        in_first_pass[top_candidates] = True
        matched_passages, edits, first_chars, _ = matches = align_regions(in_first_pass)

        unique_keys = pair_keys[top_candidates]
        matched_keys = pack_pair_keys(first_chars, matched_passages)
        best_scores = np.full(len(unique_keys), np.iinfo(np.int64).max)
        is_known_pair = np.isin(matched_keys, unique_keys)
        np.minimum.at(
            best_scores,
            np.searchsorted(unique_keys, matched_keys[is_known_pair]),
            (edits << 32 | first_chars)[is_known_pair],
        )
        in_second_pass = ~in_first_pass & (
            lower_bounds <= best_scores[np.searchsorted(unique_keys, pair_keys)]
        )
        return np.hstack([matches, align_regions(in_second_pass)])

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage, edits, start and end of each banded alignment within the edit budget.

        Each DP cell stores edits * width + its starting diagonal, so one minimum tracks both.
        """
        width = 3 * self._step
        band = np.arange(width)
        costs = np.tile(band, (len(passages), 1))
        limits = (self._budgets[passages] + 1) * width
        active = np.arange(len(passages))
        row = 0
        while len(active):
            previous_row = costs[active]
            passage_chars = self._points[self._starts[passages[active]] + row]
            text_chars = text.take(diagonals[active, None] + row + band, mode="clip")
            current_row = previous_row + width * (text_chars != passage_chars[:, None])
            np.minimum(
                current_row[:, :-1],
                previous_row[:, 1:] + width,
                out=current_row[:, :-1],
            )
            current_row = (
                np.minimum.accumulate(current_row - band * width, axis=1) + band * width
            )
            costs[active] = current_row
            row += 1
            active = active[
                (current_row.min(axis=1) < limits[active])
                & (row < self._sizes[passages[active]])
            ]
        regions, end_offsets = np.nonzero(costs < limits[:, None])
        edits, start_offsets = np.divmod(costs[regions, end_offsets], width)
        passages = passages[regions]
        diagonals = diagonals[regions]
        return (
            passages,
            edits,
            diagonals + start_offsets,
            diagonals + end_offsets + self._sizes[passages],
        )
