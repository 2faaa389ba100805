"""Exact Jaccard self-join on word shingles, with a token-group matrix.

Similar documents are partitioned into groups, and each group stores the union of its tokens. A
document's overlap with that union is an upper bound on its overlap with any member, so a group is
searched only for the documents that pass this filter (Li, Yu and Koudas, "LES3", 2021).

Documents with identical shingle sets share one *node*, so duplicates are compared only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    iter_slices,
    split_words,
)
from logtally.llm.frames import (
    annotate,
    row_key,
    get_shuffle_partitions,
    materialize_stage,
    unique_column_name,
    sanitize_text,
)
from logtally.llm.prefix_filter import (
    validate_similarity_percent,
    union_similar_sets,
    with_prefixes,
)
from logtally.llm.union_find import empty_forest, find_roots
from logtally.operators.joins import lookup_join

# Approximate limits on the sets and tokens in a group, or in one batch of queries against it.
_MAX_GROUP_SETS = 128
_MAX_GROUP_TOKENS = 1 << 17
# Approximate batch sizes for the uniqueness check: tokens per bucket, and text bytes per slice.
_TOKENS_PER_BUCKET = 1 << 20
_POSTING_BYTES = 16 << 20
_MULTIPLE_OWNERS = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        percent: Minimum Jaccard similarity of their shingle sets, as a percentage.
        shingle_words: Words per shingle. A shorter text is treated as a single shingle.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        validate_similarity_percent(self.percent)


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find connected components of similar documents, with no false positives or negatives.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A null or blank text has
    no shingles and matches nothing. Duplicate rows are preserved. Other columns are ignored.

    Returns:
        One row per row of ``docs``, with ``doc_id``, ``row_key``, ``n_shingles``, ``component_id``
        (the smallest id in the component, null only if all its ids are null) and ``component_size``
        (its row count). ``is_first`` marks the document with that id, with ties broken by the
        smallest row key.
    """
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    profile_fn = partial(_profile_texts, similarity.shingle_words)
    profiles = annotate(
        keyed_docs, "n_shingles bigint, node bigint", lambda: profile_fn
    ).drop("text")
    profiles = materialize_stage(
        profiles.withColumn("node", F.coalesce("node", "row_key")), "profiles"
    )

    sets = materialize_stage(
        _find_candidate_sets(keyed_docs, profiles, similarity), "shingles"
    )
    sets = materialize_stage(with_prefixes(sets, similarity.percent), "shared-shingles")
    # Group by MinHash: two sets share a minimum token with probability close to their similarity.
    sets = _assign_subgroups(
        sets.withColumn("holder", F.array_min("tokens")), F.size("tokens")
    )
    sets = materialize_stage(
        sets.withColumn("holder", F.xxhash64("holder", "part")).drop("part"), "grouped"
    )
    matrix = materialize_stage(_build_token_group_matrix(sets), "token-groups")
    verify_fn = partial(_search_candidate_groups, sets, matrix, similarity.percent)
    forest = union_similar_sets(empty_forest(docs.sparkSession), sets, verify_fn)

    profiles_with_roots = find_roots(profiles, forest)
    components = profiles_with_roots.groupBy("root").agg(
        F.expr("min((doc_id IS NULL, doc_id, row_key)) AS first"),
        F.count("*").alias("rows"),
    )
    return lookup_join(profiles_with_roots, components, ["root"]).selectExpr(
        "doc_id",
        "row_key",
        "n_shingles",
        "first.doc_id AS component_id",
        "rows AS component_size",
        "row_key = first.row_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of ``find_similar_components``: the one with the smallest id."""
    key_col = unique_column_name(docs, "row_key")
    row_number_col = unique_column_name(docs, "copy")
    canonical_keys = find_similar_components(docs, similarity).filter("is_first")
    canonical_keys = materialize_stage(
        canonical_keys.select(F.col("row_key").alias(key_col)), "firsts"
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    deduplicated = (
        docs.withColumn(key_col, row_key())
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    for text_slice in iter_slices(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.ids
        ]
        for start, end in pairwise(
            np.searchsorted(words.owners, range(len(texts[text_slice]) + 1))
        ):
            width = min(shingle_words, max(end - start, 1))
            shingles = word_hashes[start : end - width + 1].copy()
            for offset in range(1, width):
                shingles *= np.uint64(0x9E3779B97F4A7C15)
                shingles += word_hashes[start + offset : end - width + 1 + offset]
            shingles.sort()
            yield shingles[run_start_mask(shingles)].view(np.int64)


def _hash_token_set(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def _profile_texts(shingle_words: int, texts: pa.Array) -> dict[str, list]:
    sets = list(iter_shingle_sets(texts, shingle_words))
    return {
        "n_shingles": [len(tokens) for tokens in sets],
        "node": [_hash_token_set(tokens) if len(tokens) else None for tokens in sets],
    }


def _find_candidate_sets(
    keyed_docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``tokens`` for the sets that may have a match.

    At 80%, a set cannot match if more than a fifth of its tokens occur nowhere else. This prunes
    most documents before their tokens are exploded into rows.
    """
    nodes = profiles.filter("n_shingles > 0").groupBy("node", "n_shingles")
    nodes = nodes.agg(F.min("row_key").alias("row_key"))
    total_tokens = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = nodes.join(
        _count_unique_tokens(keyed_docs, total_tokens, similarity), "node", "left"
    ).filter(f"100 * coalesce(n_unique, 0) <= {100 - similarity.percent} * n_shingles")
    candidate_keys = materialize_stage(candidates.select("row_key", "node"), "linkable")
    candidate_texts = (
        keyed_docs.join(candidate_keys.hint("shuffle_hash"), "row_key")
        .select("node", "text")
        .distinct()
    )

    def compute_shingles(texts: pa.Array) -> dict[str, list]:
        return {"tokens": list(iter_shingle_sets(texts, similarity.shingle_words))}

    return annotate(
        candidate_texts, "tokens array<bigint>", lambda: compute_shingles
    ).drop("text")


def _count_unique_tokens(
    docs: DataFrame, total_tokens: int, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``n_unique``, a lower bound on the number of tokens exclusive to each ``node``.

    Only a range of hash values is sampled, two thirds wider than the fraction that must be unique.
    Sampling and hash collisions can only lower the bound, which at worst keeps a set in the join.
    """
    sample_percent = min((100 - similarity.percent) * 5 // 3 + 1, 100)
    num_buckets = max(
        total_tokens * sample_percent // 100 // _TOKENS_PER_BUCKET,
        4 * get_shuffle_partitions(docs),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"], _POSTING_BYTES):
                sets = iter_shingle_sets(
                    batch["text"][text_slice], similarity.shingle_words
                )
                sampled_sets = {
                    _hash_token_set(tokens): tokens[tokens % 100 < sample_percent]
                    for tokens in sets
                }
                yield _build_postings(sampled_sets, num_buckets)

    schema = "bucket bigint, marks array<int>, nodes array<bigint>"
    postings = docs.select(sanitize_text()).mapInArrow(emit_postings, schema)
    owners = postings.groupBy("bucket").applyInArrow(
        _find_unique_token_owners, "node bigint"
    )
    return owners.groupBy("node").agg(F.count("*").alias("n_unique"))


def _find_token_owners(
    tokens: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each one's node, or ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(tokens)
    tokens, nodes = tokens[order], nodes[order]
    starts = np.flatnonzero(run_start_mask(tokens))
    has_single_owner = np.minimum.reduceat(nodes, starts) == np.maximum.reduceat(
        nodes, starts
    )
    return tokens[starts], np.where(has_single_owner, nodes[starts], _MULTIPLE_OWNERS)


def _build_postings(sets: dict[int, np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Build one row of postings per bucket, with tokens deduplicated across ``sets``."""
    tokens = np.concatenate(list(sets.values()))
    nodes = np.repeat(
        np.fromiter(sets, np.int64), [len(token_set) for token_set in sets.values()]
    )
    keys, nodes = _find_token_owners(
        (tokens >> 32) % num_buckets << 32 | tokens & 0xFFFFFFFF, nodes
    )
    bucket_ids, counts = np.unique(keys >> 32, return_counts=True)
    split_by_bucket = partial(pa.ListArray.from_arrays, sizes_to_offsets(counts))
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "marks": split_by_bucket(keys.astype(np.int32)),
            "nodes": split_by_bucket(nodes),
        }
    )


def _find_unique_token_owners(bucket: pa.Table) -> pa.Table:
    _, nodes = _find_token_owners(
        *(pc.list_flatten(bucket[name]).to_numpy() for name in ("marks", "nodes"))
    )
    return pa.table({"node": nodes[nodes != _MULTIPLE_OWNERS]})


def _assign_subgroups(sets: DataFrame, token_count: Column) -> DataFrame:
    """Add a salt column, ``part``, that splits each ``holder`` group into small subgroups."""
    load_factor = F.greatest(
        F.count("*") / _MAX_GROUP_SETS, F.sum(token_count) / _MAX_GROUP_TOKENS
    )
    subgroup_counts = sets.groupBy("holder").agg(F.ceil(load_factor).alias("parts"))
    sets = lookup_join(sets, subgroup_counts, ["holder"])
    return sets.withColumn("part", F.pmod("node", "parts")).drop("parts")


def _build_token_group_matrix(sets: DataFrame) -> DataFrame:
    """Aggregate each group's ``members`` and ``vocabulary``, the sorted union of their tokens."""
    members = F.sort_array(F.collect_list(F.struct("node", "size", "tokens")))
    vocabulary = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
    return (
        sets.groupBy("holder")
        .agg(members.alias("members"))
        .withColumn("vocabulary", vocabulary)
    )


def _search_candidate_groups(
    sets: DataFrame, matrix: DataFrame, percent: int, candidates: DataFrame
) -> DataFrame:
    """Return edges connecting each candidate ``node`` to all its matches in group ``holder``."""
    queries = lookup_join(candidates, sets.select("node", "size", "tokens"), ["node"])
    queries = _assign_subgroups(
        materialize_stage(queries, "queries"), F.col("size")
    ).groupBy("holder", "part")
    queries = queries.agg(
        F.collect_list(F.struct("node", "size", "tokens")).alias("queries")
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(batch["vocabulary"], batch["members"], batch["queries"])
            results = (
                _search_group(*(cell.values for cell in group), percent)
                for group in groups
            )
            edges = np.array(
                [edge for group_edges in results for edge in group_edges], np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})

    return lookup_join(queries, matrix, ["holder"]).mapInArrow(
        search_batches, "node bigint, other bigint"
    )


def _search_group(
    group_tokens: pa.Array,
    members: pa.StructArray,
    queries: pa.StructArray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield edges from each query to similar members, one per known component of members."""
    vocabulary = group_tokens.to_numpy()
    member_nodes = members.field("node").to_numpy()
    member_sizes = members.field("size").to_numpy()
    roots = np.arange(len(members))
    incidence = None
    for query in queries:
        tokens = query["tokens"].values.to_numpy()
        query_size = query["size"].as_py()
        token_indices = np.searchsorted(vocabulary, tokens)
        token_indices = token_indices[
            vocabulary.take(token_indices, mode="clip") == tokens
        ]
        if 100 * len(token_indices) < percent * max(
            query_size, query_size + member_sizes.min() - len(token_indices)
        ):
            continue
        if incidence is None:
            incidence = _build_incidence_matrix(vocabulary, members.field("tokens"))
        overlaps = incidence[token_indices].sum(axis=0)
        matched_roots = np.unique(
            roots[100 * overlaps >= percent * (query_size + member_sizes - overlaps)]
        )
        yield from (
            (query["node"].as_py(), member_nodes[root]) for root in matched_roots
        )
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]


def _build_incidence_matrix(vocabulary: np.ndarray, sets: pa.ListArray) -> np.ndarray:
    """Build a boolean matrix indicating whether each token (row) is in each set (column)."""
    incidence = np.zeros((len(vocabulary), len(sets)), dtype=bool)
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())
    incidence[np.searchsorted(vocabulary, sets.flatten()), set_indices] = True
    return incidence
