"""Remove exact and near-duplicate lines across a corpus using MinHash LSH.

Every step is a DataFrame operation, so the executors run no Python.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.frames import (
    broadcast_if_small,
    row_key,
    get_shuffle_partitions,
    materialize_stage,
    unique_column_name,
)
from logtally.llm.prefix_filter import validate_similarity_percent, union_similar_sets
from logtally.llm.union_find import empty_forest, find_roots, union_sets
from logtally.operators.joins import lookup_join

# Target number of band hashes to sort per partition.
_PART_HASHES = 1 << 19
# A task compares up to two blocks at a time. Each line counts as its text size plus a fixed
# overhead, which also bounds the number of pairs.
_BLOCK_BYTES = 1 << 20
_LINE_BYTES = 256
# Replicating a line to more blocks than this costs more than ranking its shingles by frequency.
_PAIRED_BLOCKS = 64
# A line's parity bitmap XOR-folded into a few columns, which joins compare far faster than arrays.
_FOLDS = [f"fold_{index}" for index in range(16)]


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and LSH settings for detecting near-duplicate lines.

    Attributes:
        percent: Minimum Jaccard similarity of two lines' shingle sets, ignoring case and
            surrounding whitespace. A line shorter than a shingle is treated as a single shingle.
        shingle_chars: Characters per shingle. Changing one character alters this many shingles, so
            by default a 49-character line with no repeated shingles still matches after one change.
        bands: Number of LSH bands. A pair with similarity s becomes a candidate with probability
            about 1 - (1 - s ** band_rows) ** bands: by default 99.7% at 0.8, and 99.99% at 0.85.
        band_rows: Hashes per band. Lower values cause more collisions between unrelated lines.
    """

    percent: int = 80
    shingle_chars: int = 5
    bands: int = 25
    band_rows: int = 7

    def __post_init__(self) -> None:
        validate_similarity_percent(self.percent)


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster, ordered by ``doc_id`` and line number.

    Lines are split on ``\\n``. Blank lines are always kept. A null text stays null, and a text with
    all its lines removed becomes empty. Null ids sort first. Rows with the same id and text are
    treated as one document, and each gets the same result.

    Returns:
        ``docs`` with the remaining lines as ``text``, plus ``removed_lines``. Each entry has the
        zero-based ``line`` number and the retained line's ``kept_doc_id`` and ``kept_line``.
    """
    occurrence_counts = materialize_stage(_count_occurrences(docs), "uses")
    bucket_members = materialize_stage(
        _find_bucket_members(docs, occurrence_counts, similarity), "buckets"
    )
    candidates = materialize_stage(
        _find_candidate_lines(docs, occurrence_counts, bucket_members), "suspect-lines"
    )
    contents = (
        candidates.filter("content IS NOT NULL").select("node", "content").distinct()
    )
    forest = _cluster_lines(
        bucket_members, materialize_stage(contents, "contents"), similarity
    )

    occurrences = find_roots(candidates.drop("content"), forest)
    position = F.struct("doc_id", "key", "line")
    clusters = occurrences.groupBy("root").agg(
        F.min(position).alias("first"), F.count("*").alias("uses")
    )
    removal = F.struct(
        "line",
        F.col("first.doc_id").alias("kept_doc_id"),
        F.col("first.line").alias("kept_line"),
    )
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "removed")
    duplicates = lookup_join(occurrences, clusters.filter("uses > 1"), ["root"]).filter(
        position != F.col("first")
    )
    removals = duplicates.groupBy(F.col("key").alias(key_col))
    removals = materialize_stage(
        removals.agg(F.sort_array(F.collect_set(removal)).alias(removed_col)),
        "removals",
    )

    lines = F.split("text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col(f"{removed_col}.line")
    )
    # Bind the lines to a lambda variable so the text is split once, rather than once per line.
    retained_lines = F.transform(
        F.array(lines), lambda arr: F.transform(retained_indices, lambda i: arr[i])
    )[0]
    output_columns = {
        "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "removed_lines": F.coalesce(removed_col, F.array()),
    }
    removals = broadcast_if_small(removals, candidates.count())
    joined = docs.join(removals, row_key() == F.col(key_col), "left")
    return joined.withColumns(output_columns).drop(key_col, removed_col)


def _cluster_lines(
    bucket_members: DataFrame, contents: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Build a union-find forest of the connected components of near-duplicate lines.

    Each line is first compared with its leaders, which merges large clusters in linear time. Only
    lines left outside a leader's component are then compared with the rest of its group, block by
    block. Groups with too many such lines fall back to prefix filtering on their rarest shingles.
    No similar pair within a bucket is missed.
    """
    groups = materialize_stage(_build_leader_groups(bucket_members), "circles")
    forest = union_sets(
        empty_forest(bucket_members.sparkSession),
        _verify_pairs(contents, similarity, groups),
    )
    unresolved_groups = materialize_stage(
        _split_unresolved_groups(groups, contents, forest), "open-circles"
    )
    is_small = F.col("apart") <= _PAIRED_BLOCKS
    if not (small_groups := unresolved_groups.filter(is_small)).isEmpty():
        forest = _union_by_blocks(forest, small_groups, contents, similarity)
    if (large_groups := unresolved_groups.filter(~is_small)).isEmpty():
        return forest
    return _union_by_prefixes(
        forest, lookup_join(contents, large_groups, ["node"], "left_semi"), similarity
    )


def _build_leader_groups(bucket_members: DataFrame) -> DataFrame:
    """Pair each ``leader`` with the other lines in all buckets that it leads.

    A bucket's leader is the line with the most collisions, which is likely the original. Lines that
    share many buckets therefore share only a few groups.
    """
    collisions = bucket_members.groupBy("node").agg(
        F.sum(F.col("lines") - 1).alias("collisions")
    )
    scored_members = lookup_join(bucket_members, collisions, ["node"])
    leaders = scored_members.groupBy("bucket").agg(
        F.expr("max((collisions, node)).node AS leader")
    )
    groups = lookup_join(bucket_members, leaders, ["bucket"]).select("leader", "node")
    return groups.filter("node <> leader").distinct()


def _split_unresolved_groups(
    groups: DataFrame, contents: DataFrame, forest: DataFrame
) -> DataFrame:
    """Split groups with pairs left to compare into ``blocks``, and assign each line a ``block``.

    The first ``apart`` blocks hold the unmatched lines, which are outside their leader's component.
    """

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.col("bytes") + _LINE_BYTES))
        return F.least(F.count_if(condition), F.ceil(total_bytes / _BLOCK_BYTES))

    is_unmatched = F.col("root") != F.col("leader_root")
    line_sizes = contents.select("node", F.octet_length("content").alias("bytes"))
    lines = find_roots(
        find_roots(lookup_join(groups, line_sizes, ["node"]), forest),
        forest,
        "leader",
        "leader_root",
    )
    group_stats = lines.groupBy("leader").agg(
        F.count("*").alias("lines"),
        F.avg("bytes").alias("mean_bytes"),
        count_blocks(is_unmatched).alias("apart"),
        (count_blocks(is_unmatched) + count_blocks(~is_unmatched)).alias("blocks"),
    )
    lines = lookup_join(
        lines, group_stats.filter("apart > 0 AND lines > 1"), ["leader"]
    )
    matched_block = F.expr("apart + pmod(node, blocks - apart)")
    block = F.when(is_unmatched, F.pmod("node", "apart")).otherwise(matched_block)
    return lines.withColumn("block", block).drop("bytes", "lines", "leader_root")


def _union_by_blocks(
    forest: DataFrame,
    groups: DataFrame,
    contents: DataFrame,
    similarity: LineSimilarityConfig,
) -> DataFrame:
    """Union each unmatched line in ``groups`` with all its near-duplicates in the same group.

    Each line's best candidate per tile is verified first, followed by all remaining candidate pairs
    that span different components. A line's text is shuffled only to tiles where it has such a
    pair, once per tile rather than once per pair.
    """

    def find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return _filter_without_pushdown(
            _generate_tile_pairs(left, right, similarity.percent), F.col("slack") >= 0
        )

    def explode_nodes(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr("tile", "explode(array(node, other_node)) AS node")

    def semi_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        return lookup_join(left, right, join_keys, "left_semi")

    tiles = _build_tiles(
        materialize_stage(
            _with_parity_bitmaps(groups, contents, similarity), "parities"
        )
    )
    pairs = _generate_tile_pairs(tiles, tiles, similarity.percent)
    best_pairs = pairs.groupBy("tile", "node").agg(
        F.expr("max((slack, other_node)) AS best")
    )
    best_pairs = materialize_stage(
        best_pairs.filter("best.slack >= 0").select("tile", "node", "best.other_node"),
        "best",
    )
    if best_pairs.isEmpty():
        return forest
    texts = semi_join(contents, explode_nodes(best_pairs), "node")
    forest = union_sets(
        forest, _verify_pairs(texts, similarity, best_pairs.drop("tile"))
    )

    tiles = find_roots(semi_join(tiles, best_pairs, "tile"), forest)
    remaining_nodes = materialize_stage(
        explode_nodes(
            find_candidate_pairs(semi_join(tiles, best_pairs, "tile", "node"), tiles)
        ).distinct(),
        "chances",
    )
    if remaining_nodes.isEmpty():
        return forest
    tiles = lookup_join(
        semi_join(tiles, remaining_nodes, "tile", "node"),
        semi_join(contents, remaining_nodes, "node"),
        ["node"],
    )
    tiles = materialize_stage(tiles, "tiles")
    return union_sets(
        forest, _filter_similar_pairs(find_candidate_pairs(tiles, tiles), similarity)
    )


def _with_parity_bitmaps(
    groups: DataFrame, contents: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Add each line's shingle set ``size``, ``parities`` bitmap of 64-bit words, and XOR folds.

    A bit is set if an odd number of shingles hash to it. The Hamming distance of two bitmaps is a
    lower bound on the sets' symmetric difference, which prunes most pairs with no false negatives.
    """
    num_words = len(_FOLDS) + F.floor(F.col("mean_bytes") / 24)
    # Pad every line in a group with the same token per word, so that no word is missing.
    padding_tokens = F.sequence(F.lit(0), 64 * (num_words - 1), F.lit(64))
    padded_shingles = F.concat(_shingle_set("content", similarity), padding_tokens)
    # Each line is in only a few groups, and both aggregations reuse this join's partitioning.
    lines = groups.join(contents.hint("merge"), "node").withColumn(
        "tokens", padded_shingles
    )
    tokens = lines.withColumn("token", F.explode_outer("tokens"))
    word_index = F.pmod(F.shiftright("token", 6), num_words).alias("word")
    bitmap_words = tokens.groupBy("node", "leader", word_index).agg(
        F.expr("bit_xor(shiftleft(1L, int(token & 63))) AS bits"),
        F.expr("count(*) - 1 AS size"),
    )
    folds = (
        F.expr(f"bit_xor(if(word % {len(_FOLDS)} = {index}, bits, 0)) AS {name}")
        for index, name in enumerate(_FOLDS)
    )
    parities = F.expr("sort_array(collect_list((word, bits))).bits AS parities")
    bitmaps = bitmap_words.groupBy("leader", "node").agg(
        F.sum("size").alias("size"), parities, *folds
    )
    return groups.join(bitmaps, ["leader", "node"])


def _build_tiles(lines: DataFrame) -> DataFrame:
    """Pair each unmatched block with every block in its group (itself included) as a ``tile``."""
    paired_block = F.expr("explode(sequence(0L, if(block < apart, blocks, apart) - 1))")
    tile_id = F.xxhash64(
        "leader", F.least("block", "facing"), F.greatest("block", "facing")
    )
    return lines.withColumn("facing", paired_block).withColumn("tile", tile_id)


def _generate_tile_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Join ``left`` rows in the first block of each tile with ``right`` rows in its second block.

    The join excludes pairs in the same component and pairs pruned by the folded bitmaps.
    Right-side columns are prefixed with ``other_``. A pair with negative ``slack`` is not similar.
    """
    left_lines, right_lines = left.filter("block <= facing"), right.filter(
        "block >= facing"
    )
    right_lines = right_lines.toDF(*(f"other_{name}" for name in right_lines.columns))

    max_distance = f"(size + other_size) * {100 - percent} DIV {100 + percent}"
    folded_distance = " + ".join(f"bit_count({name} ^ other_{name})" for name in _FOLDS)
    join_condition = (
        "tile = other_tile AND root <> other_root AND (block < other_block OR node < other_node)"
        f" AND greatest(abs(size - other_size), {folded_distance}) <= {max_distance}"
    )
    word_distances = (
        "zip_with(parities, other_parities, (own, other) -> bit_count(own ^ other))"
    )
    slack = F.expr(
        f"aggregate({word_distances}, {max_distance}, (rest, bits) -> rest - bits)"
    )
    return left_lines.join(
        right_lines.hint("merge"), F.expr(join_condition)
    ).withColumn("slack", slack)


def _union_by_prefixes(
    forest: DataFrame, contents: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Union all near-duplicates in ``contents``, comparing only lines that share a rare shingle."""
    contents = materialize_stage(contents, "unsettled")
    verify_fn = partial(_verify_pairs, contents, similarity)
    sets = materialize_stage(_compute_prefixes(contents, similarity), "line-prefixes")
    return union_similar_sets(
        forest, sets.withColumn("holder", F.col("node")), verify_fn
    )


def _compute_prefixes(
    contents: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Compute each line's ``size``, ``prefix`` and ``rooms``, as defined in ``prefix_filter``."""
    percent = similarity.percent
    sets = contents.select("node", _shingle_set("content", similarity).alias("tokens"))
    tokens = sets.selectExpr(
        "node", "bigint(size(tokens)) AS size", "explode_outer(tokens) token"
    )
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("size").alias("low")
    )
    shared_tokens = lookup_join(tokens, token_stats.filter("holders > 1"), ["token"])
    # Count the shared tokens remaining from each position, with tokens ordered rarest first.
    reverse_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("token")
    )
    ranked = shared_tokens.withColumn(
        "rest", F.row_number().over(reverse_window).cast("bigint")
    )
    ranked = ranked.withColumn(
        "room", F.expr(f"rest * {100 + percent} DIV {percent} - size")
    )
    prefix_tokens = ranked.filter(f"100 * rest >= {percent} * size AND room >= low")
    prefixes = prefix_tokens.groupBy("node", "size").agg(
        F.expr("collect_list((token, room)) AS entries")
    )
    return prefixes.selectExpr(
        "node", "size", "entries.token AS prefix", "entries.room AS rooms"
    )


def _lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", row_key().alias("key"), F.split("text", "\n").alias("lines")
    )
    lines = keyed_docs.select(
        "doc_id", "key", F.posexplode_outer("lines").alias("line", "content")
    )
    return lines.filter(F.col("content").rlike(r"\S")).withColumn(
        "node", F.xxhash64("content")
    )


def _occurrence_id() -> Column:
    return F.xxhash64("key", "line")


def _count_occurrences(docs: DataFrame) -> DataFrame:
    """Count each distinct line's occurrences (``uses``) and, if it repeats, pick a ``chosen`` one."""
    representative_id = F.when(F.count("*") > 1, F.min(_occurrence_id()))
    return (
        _lines(docs)
        .groupBy("node")
        .agg(F.count("*").alias("uses"), representative_id.alias("chosen"))
    )


def _find_bucket_members(
    docs: DataFrame, occurrence_counts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return ``bucket``, ``node`` and the ``lines`` count for buckets where distinct lines collide.

    Only one occurrence of a repeated line gets a signature, so duplicates do not skew its buckets.
    """
    num_partitions = max(
        occurrence_counts.count() * similarity.bands // _PART_HASHES,
        get_shuffle_partitions(docs),
    )
    duplicates = occurrence_counts.filter("uses > 1").select("node", "chosen")
    lines = lookup_join(
        _lines(docs),
        broadcast_if_small(duplicates, duplicates.count()),
        ["node"],
        "left",
    )
    lines = lines.filter(F.isnull("chosen") | (F.col("chosen") == _occurrence_id()))
    band_hashes = _compute_lsh_bands(
        lines.select("node", F.make_valid_utf8("content").alias("content")), similarity
    )

    bucket_window = Window.partitionBy("bucket")
    with_counts = band_hashes.repartition(num_partitions, "bucket").withColumn(
        "lines", F.count("*").over(bucket_window)
    )
    # Nearly every bucket has one row. Check only the rest for distinct lines vs. duplicate documents.
    has_distinct_lines = F.min("node").over(bucket_window) < F.max("node").over(
        bucket_window
    )
    bucket_members = (
        with_counts.filter("lines > 1")
        .withColumn("shared", has_distinct_lines)
        .filter("shared")
    )
    return bucket_members.select("bucket", "node", "lines").distinct()


def _compute_lsh_bands(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return each ``node`` with the ``bucket`` of each of its LSH bands.

    Bands start at evenly spaced points on the hash ring, and each takes the line's next
    ``band_rows`` hashes from that point. All bands therefore share one hash per shingle and one
    sort, whereas a separate permutation per row would rescan the shingles each time.
    """
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias("band")
    bands = _build_hash_rings(lines, similarity).select("*", band, F.lit(0).alias("at"))
    bands = bands.withColumn(
        "start", F.expr(f"band * {(1 << 32) // similarity.bands}L")
    )
    # Binary search for the first hash at or after the band's start, one index bit at a time.
    for step in (1 << bit for bit in reversed(range(29))):
        next_index = F.expr(f"if(get(ring, at | {step - 1}) < start, at | {step}, at)")
        bands = bands.withColumn("at", next_index)
    row_hashes = (
        F.expr(f"get(ring, (at + {row}) % size(ring))")
        for row in range(similarity.band_rows)
    )
    return bands.select("node", F.xxhash64("band", *row_hashes).alias("bucket"))


def _build_hash_rings(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return each ``node`` with its ``ring``: the sorted, distinct 32-bit hashes of its shingles.

    On a short ring, bands would overlap and their misses would be correlated. The number of hashes
    per shingle is therefore doubled until the ring is long enough, which preserves similarity. If a
    line's largest possible match needs fewer doublings, the line also gets rings at those levels.
    """
    band_rows = similarity.band_rows
    min_ring_size = max(
        3 * similarity.bands * band_rows // 4, 2 * band_rows * band_rows
    )

    def count_doublings(size: Column) -> Column:
        return sum(
            (size * (1 << exponent) < min_ring_size).cast("int")
            for exponent in range(min_ring_size.bit_length())
        )

    hashes = F.array_distinct(_hash_shingles("content", similarity, F.crc32)).alias(
        "hashes"
    )
    size = F.size("hashes").cast("bigint")
    doubling_levels = F.sequence(
        count_doublings(F.floor(size * 100 / similarity.percent)), count_doublings(size)
    )
    sets = lines.select("node", hashes).withColumn(
        "doublings", F.explode(doubling_levels)
    )
    rehashed = "transform(hashes, own -> shiftrightunsigned(xxhash64(own, copy), 32))"
    expanded_hashes = (
        f"flatten(transform(sequence(1, shiftleft(1, doublings)), copy -> {rehashed}))"
    )
    return sets.selectExpr(
        "node", f"sort_array(if(doublings = 0, hashes, {expanded_hashes})) AS ring"
    )


def _find_candidate_lines(
    docs: DataFrame, occurrence_counts: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Return all occurrences of duplicate or colliding lines; only the latter keep ``content``."""
    duplicates = occurrence_counts.filter("uses > 1").selectExpr(
        "node", "false AS collides"
    )
    candidates = duplicates.union(bucket_members.selectExpr("node", "true")).groupBy(
        "node"
    )
    candidates = materialize_stage(
        candidates.agg(F.bool_or("collides").alias("collides")), "suspects"
    )
    lines = lookup_join(
        _lines(docs), broadcast_if_small(candidates, candidates.count()), ["node"]
    )
    content = F.when(F.col("collides"), F.make_valid_utf8("content"))
    return lines.withColumn("content", content).drop("collides")


def _verify_pairs(
    contents: DataFrame, similarity: LineSimilarityConfig, pairs: DataFrame
) -> DataFrame:
    """Return the ``pairs`` of distinct lines whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.toDF("node", "other_node").filter("node <> other_node").distinct()
    pairs = lookup_join(
        pairs, contents.toDF("other_node", "other_content"), ["other_node"]
    )
    return _filter_similar_pairs(lookup_join(pairs, contents, ["node"]), similarity)


def _filter_similar_pairs(
    pairs: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``other`` for the ``pairs`` whose contents are near-duplicates."""
    shingle_columns = (
        _hash_shingles(name, similarity) for name in ("content", "other_content")
    )
    sets = pairs.select("node", "other_node", *shingle_columns).toDF(
        "node", "other", "ours", "theirs"
    )
    intersection_size = F.size(F.array_intersect("ours", "theirs")).cast("bigint")
    union_size = F.size(F.array_union("ours", "theirs")).cast("bigint")
    return _filter_without_pushdown(
        sets, 100 * intersection_size >= similarity.percent * union_size
    ).select("node", "other")


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter through a generator so Spark cannot push an expensive predicate down into a join."""
    return (
        df.withColumn("holds", F.explode(F.array(condition)))
        .filter("holds")
        .drop("holds")
    )


def _shingle_set(line: str, similarity: LineSimilarityConfig) -> Column:
    """Return the distinct shingle hashes of the column named by ``line``."""
    return F.array_distinct(_hash_shingles(line, similarity))


def _hash_shingles(
    line: str,
    similarity: LineSimilarityConfig,
    hash_fn: Callable[[Column], Column] = F.xxhash64,
) -> Column:
    """Hash each shingle of the column named by ``line``."""
    # UTF-32 is fixed-width, so a shingle can be sliced without scanning the preceding characters.
    encoded = F.encode(F.lower(F.btrim(line, F.lit(" \t\r"))), "UTF-32")
    # Lines are never null, but Spark sorts hashes as primitives only if their type is non-nullable.
    encoded = F.coalesce(encoded, F.lit(b""))
    shingle_bytes = 4 * similarity.shingle_chars

    def hash_encoded_shingles(line_bytes: Column) -> Column:
        last_start = F.greatest(F.length(line_bytes) - shingle_bytes + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(4))
        return F.transform(
            starts, lambda start: hash_fn(F.substring(line_bytes, start, shingle_bytes))
        )

    # Bind the bytes to a lambda variable so the line is encoded once, rather than once per shingle.
    return F.transform(F.array(encoded), hash_encoded_shingles)[0]
