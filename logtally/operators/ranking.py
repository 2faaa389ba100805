"""Count hits and rank them within groups.

Ranks are dense: ties share a rank and leave no gap, so counts 4, 4, 2, 1 rank 1, 1, 2, 3.
"Top K" means the K highest distinct counts, which can be far more than K rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.columns import add_optimizer_barrier
from logtally.operators.joins import lookup_join
from logtally.sources.scratch import save_table

# Groups are hashed into this many threshold buckets, which bounds the data sent to each task.
_NUM_THRESHOLD_BUCKETS = 4096


def validate_top_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"K must be at least 1, not {k}")


def count_hits(requests: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by ``keys`` and return the row count of each group as ``hits``."""
    return requests.groupBy(*keys).agg(F.count("*").alias("hits"))


def count_daily_hits(requests: DataFrame, key: str) -> DataFrame:
    """Count ``hits`` per ``date`` and ``key``. Null dates are grouped as a separate day."""
    return count_hits(requests, "date", key)


def sum_hits(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum pre-aggregated hit counts by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("hits").alias("hits"))


def roll_up_hits(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Sum hits like ``sum_hits`` and add each group's row count as ``count_col``."""
    return counts.groupBy(*keys).agg(
        F.sum("hits").alias("hits"), F.count("*").alias(count_col)
    )


def with_dense_rank(
    rows: DataFrame, within: Sequence[str], by: str = "hits"
) -> DataFrame:
    """Add ``rank``, the dense rank of ``by`` in descending order within each group."""
    return lookup_join(rows, _rank_distinct_values(rows, within, by), [*within, by])


def filter_top_k(
    rows: DataFrame,
    within: Sequence[str],
    k: int,
    by: str = "hits",
    levels_path: str | None = None,
) -> DataFrame:
    """Return the rows of ``with_dense_rank`` whose rank is at most ``k``.

    Each group's ``k`` highest distinct values feed both a pre-filter and a join. Spark reuses their
    shuffle exchanges across the two, unless the input is cached. For cached ``rows``, pass a new
    directory as ``levels_path``: the values are then computed once, eagerly, and read from there.
    """
    validate_top_k(k)
    top_values = _rank_distinct_values(rows, within, by).filter(F.col("rank") <= k)
    if levels_path:
        top_values = save_table(top_values, levels_path)
    return lookup_join(
        rows.filter(_is_top_k_candidate(top_values, within, by)),
        top_values,
        [*within, by],
    )


def top_rows(
    rows: DataFrame,
    within: Sequence[str],
    k: int,
    by: str = "hits",
    levels_path: str | None = None,
) -> DataFrame:
    """Return the result of ``filter_top_k`` without the rank column."""
    return filter_top_k(rows, within, k, by, levels_path).drop("rank")


def report_sort_order(key: str) -> list[Column]:
    """Return the sort order: date (nulls first), hits descending, then ``key`` as a tiebreaker."""
    return [F.asc_nulls_first("date"), F.desc("hits"), F.asc(key)]


def get_top_k_per_day(requests: DataFrame, key: str, k: int) -> DataFrame:
    """Return ``date``, ``key`` and ``hits`` for each day's top ``k`` counts, in report order."""
    return top_rows(count_daily_hits(requests, key), ["date"], k).orderBy(
        report_sort_order(key)
    )


def _rank_distinct_values(rows: DataFrame, within: Sequence[str], by: str) -> DataFrame:
    """Rank each group's distinct values instead of its rows.

    A window over the rows would shuffle a busy day, or millions of ties, into one task. Counts
    that sum to n have fewer than sqrt(2n) distinct values, so this window stays small. Adaptive
    query execution uses runtime statistics to broadcast the join back or split skewed partitions.
    """
    rank_window = Window.partitionBy(*within).orderBy(F.desc(by))
    return (
        rows.select(*within, by)
        .distinct()
        .withColumn("rank", F.dense_rank().over(rank_window))
    )


def _is_top_k_candidate(
    top_values: DataFrame, within: Sequence[str], by: str
) -> Column:
    """Build a predicate that prunes rows below their group's ``top_values`` before the shuffle.

    Groups that hash to the same bucket use the lowest of their thresholds, so no top-K row is lost.
    """
    bucket = F.pmod(F.hash(*within), F.lit(_NUM_THRESHOLD_BUCKETS))
    bucket_thresholds = top_values.groupBy(bucket.alias("slot")).agg(
        F.min(by).alias("floor")
    )
    threshold_map = bucket_thresholds.agg(
        F.expr("map_from_entries(collect_list((slot, floor))) AS floors")
    )
    threshold_array = add_optimizer_barrier(threshold_map).selectExpr(
        f"transform(sequence(0, {_NUM_THRESHOLD_BUCKETS - 1}), slot -> floors[slot])"
    )
    return F.coalesce(F.col(by) >= F.get(threshold_array.scalar(), bucket), F.lit(True))
