"""Cluster similar sets using prefix filtering, with no all-pairs comparison or false negatives.

Tokens are ordered by ascending frequency. The first token that two similar sets share must be in
the prefix of both, because enough tokens must follow it to reach the required overlap (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets are therefore joined only on
their rare tokens, and a passage that appears in a third of all sets generates no candidate pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.llm.arrays import sizes_to_offsets, run_start_mask
from logtally.llm.frames import get_shuffle_partitions, materialize_stage
from logtally.llm.union_find import find_roots, union_sets
from logtally.operators.joins import lookup_join

# Approximate number of tokens that a task counts or ranks at a time.
_TOKENS_PER_PARTITION = 1 << 18
_COUNT_COLUMNS = ("tokens", "holders", "smallest")
_COUNTS_SCHEMA = "target bigint, origin bigint, tokens array<bigint>, holders array<bigint>, smallest array<int>"
_RANKED_SCHEMA = pa.schema(
    {"node": pa.int64(), "size": pa.int64()}
    | dict.fromkeys(["tokens", "prefix", "rooms"], pa.list_(pa.int64()))
)
# Neither set may exceed the other's maximum match size (`room`).
_SIZE_FILTER_CONDITION = "size <= other_room AND other_size <= room"


def validate_similarity_percent(percent: int) -> None:
    """Raise ``ValueError`` unless ``percent`` is in (0, 100], so only overlapping sets match."""
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity must be from 1 to 100 percent, not {percent}")


def with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute prefixes for the sets (``node``, ``tokens``) with enough shared tokens to match.

    Returns:
        ``node``, its full ``size``, the ``tokens`` that also occur in other sets, and its
        ``prefix``: the tokens that could be the first one shared with a similar set. ``rooms``
        holds the maximum size of such a set for each prefix token.
    """
    total_tokens = sets.agg(F.sum(F.size("tokens"))).first()[0] or 0
    num_partitions = max(
        total_tokens // _TOKENS_PER_PARTITION, get_shuffle_partitions(sets)
    )
    blocks = sets.select(
        F.pmod("node", F.lit(num_partitions)).alias("target"), "node", "tokens"
    )

    # Pre-aggregate token counts per block, shuffle them as arrays to be summed, and send the totals
    # back the same way. Each token is shuffled once per block, regardless of its frequency.
    def count_tokens(block: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(block["tokens"]).to_numpy()
        tokens = _flatten_column(block, "tokens")
        counts, _ = _aggregate_token_counts(
            tokens, np.ones_like(tokens), np.repeat(sizes, sizes)
        )
        return _partition_counts_by_target(block, counts[0] % num_partitions, counts)

    def merge_counts(partials: pa.Table) -> pa.Table:
        counts, inverse = _aggregate_token_counts(
            *(_flatten_column(partials, name) for name in _COUNT_COLUMNS)
        )
        origins = np.repeat(
            partials["origin"], pc.list_value_length(partials["tokens"])
        )
        is_shared = counts[1][inverse] > 1
        return _partition_counts_by_target(
            partials,
            origins[is_shared],
            [column[inverse[is_shared]] for column in counts],
        )

    def rank_block(block: pa.Table, token_counts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_rank_tokens(block, token_counts, percent)), _RANKED_SCHEMA
        )

    partial_counts = blocks.groupBy("target").applyInArrow(count_tokens, _COUNTS_SCHEMA)
    global_counts = materialize_stage(
        partial_counts.groupBy("target").applyInArrow(merge_counts, _COUNTS_SCHEMA),
        "token-counts",
    )
    cogrouped = blocks.groupBy("target").cogroup(global_counts.groupBy("target"))
    return cogrouped.applyInArrow(rank_block, from_arrow_schema(_RANKED_SCHEMA))


def union_similar_sets(
    forest: DataFrame,
    sets: DataFrame,
    verify_candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the components of all similar ``sets`` in ``forest``.

    The first pass compares each set with the best candidate group for each of its prefix tokens.
    This takes linear work and merges large clusters of near duplicates. The second pass checks all
    remaining candidates, but only across components, avoiding pairwise comparisons in a cluster.

    Args:
        forest: The union-find forest of components found so far.
        sets: The result of ``with_prefixes``, plus a ``holder`` column identifying each set's
            comparison group, or its own node if it has no group.
        verify_candidates: Takes rows of ``node`` and ``holder``, and returns edges (``node``,
            ``other``) that connect the node to every similar set in that group.
    """
    prefix_entry = F.inline(F.arrays_zip("prefix", "rooms")).alias("token", "room")
    entries = sets.select("node", "holder", "size", prefix_entry)
    forest = union_sets(forest, verify_candidates(_find_best_candidates(entries)))
    entries_with_roots = materialize_stage(find_roots(entries, forest), "prefixes")
    candidates = materialize_stage(
        _find_cross_component_pairs(entries_with_roots), "candidates"
    )
    return (
        forest
        if candidates.isEmpty()
        else union_sets(forest, verify_candidates(candidates))
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _aggregate_token_counts(
    tokens: np.ndarray, frequencies: np.ndarray, min_sizes: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return distinct tokens with total frequency and minimum set size, plus inverse indices."""
    order = np.argsort(tokens)
    is_run_start = run_start_mask(tokens[order])
    starts = np.flatnonzero(is_run_start)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    aggregates = np.add.reduceat(frequencies[order], starts), np.minimum.reduceat(
        min_sizes[order], starts
    )
    return [tokens[order[starts]], *aggregates], inverse


def _partition_counts_by_target(
    source: pa.Table, targets: np.ndarray, counts: list[np.ndarray]
) -> pa.Table:
    """Group ``counts`` into one row of arrays per target partition."""
    order = np.argsort(targets)
    unique_targets, sizes = np.unique(targets, return_counts=True)
    list_arrays = (
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), column[order])
        for column in counts
    )
    origin = np.full(len(unique_targets), source["target"][0].as_py())
    return pa.table(
        {
            "target": unique_targets,
            "origin": origin,
            **dict(zip(_COUNT_COLUMNS, list_arrays)),
        }
    )


def _rank_tokens(
    block: pa.Table, token_counts: pa.Table, percent: int
) -> Iterator[dict]:
    if not len(token_counts):
        return
    (shared_tokens, frequencies, min_sizes), _ = _aggregate_token_counts(
        *(_flatten_column(token_counts, name) for name in _COUNT_COLUMNS)
    )
    for node, tokens in zip(block["node"].to_pylist(), block["tokens"].to_numpy()):
        indices = np.searchsorted(shared_tokens, tokens)
        indices = indices[shared_tokens.take(indices, mode="clip") == tokens]
        # Shared tokens remaining from each position, while the threshold is still reachable.
        max_overlaps = np.arange(len(indices), (len(tokens) * percent - 1) // 100, -1)
        if len(max_overlaps):
            prefix_indices = indices[
                np.lexsort((indices, frequencies[indices]))[: len(max_overlaps)]
            ]
            max_match_sizes = max_overlaps * (100 + percent) // percent - len(tokens)
            can_match = max_match_sizes >= min_sizes[prefix_indices]
            row = (
                node,
                len(tokens),
                shared_tokens[indices],
                shared_tokens[prefix_indices[can_match]],
                max_match_sizes[can_match],
            )
            yield dict(zip(_RANKED_SCHEMA.names, row))


def _find_best_candidates(entries: DataFrame) -> DataFrame:
    best = entries.groupBy("token").agg(
        F.expr("max((room / size, holder, size, room)) AS best")
    )
    best = best.selectExpr(
        "token", "best.holder", "best.size AS other_size", "best.room AS other_room"
    )
    candidates = lookup_join(entries.drop("holder"), best, ["token"]).where(
        _SIZE_FILTER_CONDITION
    )
    return candidates.select("node", "holder").distinct()


def _find_cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Per token, pair a component's sets with the groups of components with more sets for it."""
    components = entries.groupBy("token", "root").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("room").alias("room"),
    )
    other_components = components.toDF(
        "token", "other_root", "other_sets", "other_size", "other_room"
    )
    is_smaller = "sets < other_sets OR sets = other_sets AND root < other_root"
    component_pairs = lookup_join(components, other_components, ["token"]).where(
        f"({is_smaller}) AND {_SIZE_FILTER_CONDITION}"
    )
    groups = entries.groupBy("token", F.col("root").alias("other_root"), "holder").agg(
        F.min("size").alias("other_size"), F.max("room").alias("other_room")
    )
    probes = lookup_join(
        entries.drop("holder"),
        component_pairs.select("token", "root", "other_root"),
        ["token", "root"],
    )
    candidates = lookup_join(probes, groups, ["token", "other_root"]).where(
        _SIZE_FILTER_CONDITION
    )
    return candidates.select("node", "holder").distinct()
