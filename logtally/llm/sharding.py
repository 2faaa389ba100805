"""Sort documents into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Exact histogram passes refine the partition boundaries, reading only keys and sizes. The
documents themselves are then shuffled once.
"""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.frames import (
    get_shuffle_partitions,
    materialize_stage,
    unique_column_name,
)

# Probes per pass for each boundary that is not yet within tolerance.
_NUM_PROBES = 16
_SIGN_BIT = 1 << 63


class _KeyRange(NamedTuple):
    """A histogram bucket: its minimum and maximum 128-bit key, size in bytes and row count."""

    low: int
    high: int
    size: int
    rows: int


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    max_partition_bytes: int = 1 << 30,
) -> DataFrame:
    """Sort ``docs`` by ``key`` and ``doc_id``, and split them into shards of nearly equal size.

    The default key is a hash of the text, which randomizes the corpus order and co-locates equal
    texts. Rows with the same key are split only if no boundary around them is within tolerance.
    Null keys and ids sort first. Rows with the same key and id cannot be split, so a boundary may
    be off by half their size, or by half a very long document. Small inputs leave some shards empty.

    Args:
        docs: The documents.
        num_shards: The number of shards.
        key: An integer sort key.
        tolerance: Allowed deviation of a boundary from its target, as a fraction of shard bytes.
        max_partition_bytes: Approximate maximum size of the partitions that each shard is sorted
            in, with one task per partition.

    Returns:
        ``docs`` with ``size``, the text's UTF-8 byte length (0 if null) plus one for a separator;
        the zero-based ``shard``; and ``slot``, the row's consecutive zero-based index in its shard.
        Rows are ordered by shard and slot.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    sort_cols = [F.xxhash64("text") if key is None else key, F.col("doc_id")]
    major, minor = (
        F.coalesce(column.cast("bigint"), F.lit(-_SIGN_BIT)) for column in sort_cols
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    keys = materialize_stage(
        docs.select(major, minor, size).toDF("major", "minor", "size"), "keys"
    )

    buckets = _compute_histogram(keys, [])
    total_bytes = sum(bucket.size for bucket in buckets)
    partitions_per_shard = -(
        -max(total_bytes // max_partition_bytes + 1, get_shuffle_partitions(docs))
        // num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    # Boundaries within a shard only balance tasks, so they may be off by a quarter of a partition.
    targets = [
        (
            total_bytes * i / num_partitions,
            (
                total_bytes / num_partitions / 4
                if i % partitions_per_shard
                else tolerance * total_bytes / num_shards
            ),
        )
        for i in range(1, num_partitions)
    ]
    splitters, rows_below = (
        _find_splitters(keys, buckets, targets) if buckets else ([], [])
    )

    partition_col = unique_column_name(docs, "part")
    row_offsets = np.array([0, *rows_below])
    slot_offsets = (
        row_offsets
        - row_offsets[
            np.arange(len(row_offsets)) // partitions_per_shard * partitions_per_shard
        ]
    )
    # A JSON literal is a single node in the query plan, regardless of the number of partitions.
    slot_offsets_col = F.from_json(F.lit(str(slot_offsets.tolist())), "array<bigint>")
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(major, minor)) - 1
    )
    new_columns = {
        "size": size,
        "shard": F.expr(f"int({partition_col} DIV {partitions_per_shard})"),
        "slot": F.get(slot_offsets_col, F.col(partition_col)) + row_index,
    }
    partitioned = docs.withColumn(
        partition_col, _probe_rank(splitters, major, minor)
    ).repartitionById(num_partitions, partition_col)
    return partitioned.withColumns(new_columns).drop(partition_col)


def _find_splitters(
    keys: DataFrame, buckets: list[_KeyRange], targets: list[tuple[float, float]]
) -> tuple[list[int], list[int]]:
    """Find a splitter key and the row count below it for each (byte offset, tolerance) target."""
    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        edges = [*(bucket.low for bucket in buckets), buckets[-1].high + 1]
        split_indices, probes, unresolved = [], set(), Counter()
        for target_bytes, tolerance_bytes in targets:
            bucket_index = bisect_right(byte_offsets, target_bytes) - 1
            error, split_index = min(
                (abs(byte_offsets[edge] - target_bytes), edge)
                for edge in (bucket_index, bucket_index + 1)
            )
            split_indices.append(split_index)
            probes.update(edges[bucket_index : bucket_index + 2])
            if (
                error > tolerance_bytes
                and buckets[bucket_index].low < buckets[bucket_index].high
            ):
                unresolved[bucket_index] += 1
        if not unresolved:
            row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
            return [edges[split_index] for split_index in split_indices], [
                row_offsets[split_index] for split_index in split_indices
            ]
        for bucket_index, count in unresolved.items():
            probes.update(_generate_probes(buckets[bucket_index], count * _NUM_PROBES))
        buckets = _compute_histogram(keys, sorted(probes))


def _generate_probes(bucket: _KeyRange, count: int) -> list[int]:
    """Return evenly spaced keys that split a bucket by sort key, or by id if it has only one."""
    shift = 64 if bucket.low >> 64 < bucket.high >> 64 else 0
    low = bucket.low >> shift
    high = bucket.high >> shift
    return [(high - (high - low) * step // count) << shift for step in range(count)]


def _compute_histogram(keys: DataFrame, probes: list[int]) -> list[_KeyRange]:
    """Return the sorted non-empty buckets between probes. Each task pre-aggregates its rows."""
    key = F.struct("major", "minor")
    histogram = keys.groupBy(_probe_rank(probes, F.col("major"), F.col("minor"))).agg(
        F.min(key), F.max(key), F.sum("size"), F.count("*")
    )
    return sorted(
        _KeyRange(_pack_key(*low), _pack_key(*high), size, rows)
        for _, low, high, size, rows in histogram.collect()
    )


def _pack_key(major: int, minor: int) -> int:
    return (major + _SIGN_BIT) << 64 | (minor + _SIGN_BIT)


def _probe_rank(probes: list[int], major: Column, minor: Column) -> Column:
    """Count the sorted ``probes`` that are less than or equal to each row's key."""
    bounds = np.array(
        [probe.to_bytes(16, "big") for probe in probes if probe < 2**128], "S16"
    )

    @F.arrow_udf("int")
    def rank(majors: pa.Array, minors: pa.Array) -> pa.Array:
        unsigned_pairs = np.column_stack([majors, minors]).view(np.uint64) ^ np.uint64(
            _SIGN_BIT
        )
        keys = unsigned_pairs.astype(">u8").view("S16").ravel()
        return pa.array(np.searchsorted(bounds, keys, side="right"), pa.int32())

    return rank(major, minor)
