"""Compute exact percentiles over large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.joins import lookup_join

_BUCKET_BITS = 16


def compute_exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of a non-null integer column, grouped by ``key_col``.

    To avoid sorting a whole group in one task, value counts are split into buckets (``band``) of
    65,536 consecutive values. One window computes cumulative counts across buckets and another
    within each bucket; together they give each value's rank in its group.

    Returns:
        The key, ``count``, ``sum``, a column ``p<N>`` for each of ``percentiles``, and ``max``.
    """
    histogram = (
        df.groupBy(key_col, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", F.shiftright(value_col, _BUCKET_BITS))
    )
    group_window = Window.partitionBy(key_col)
    bucket_offsets = (
        histogram.groupBy(key_col, "band")
        .agg(F.sum("copies").alias("in_band"))
        .select(
            key_col,
            "band",
            (
                F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band")
            ).alias("below"),
            F.sum("in_band").over(group_window).alias("total"),
        )
    )
    bucket_window = Window.partitionBy(key_col, "band").orderBy(value_col)
    cumulative_counts = lookup_join(
        histogram.withColumn("through", F.sum("copies").over(bucket_window)),
        bucket_offsets,
        [key_col, "band"],
    )
    rank = F.col("below") + F.col("through")
    return cumulative_counts.groupBy(key_col).agg(
        F.sum("copies").alias("count"),
        F.sum(F.col(value_col) * F.col("copies")).alias("sum"),
        *[
            F.min(F.when(rank * 100 >= F.col("total") * p, F.col(value_col))).alias(
                f"p{p}"
            )
            for p in percentiles
        ],
        F.max(value_col).alias("max"),
    )
