"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, using null-safe equality.

    Use this wherever ``df`` may have a hot key. Spark broadcasts ``lookup_df`` if it is small and
    otherwise splits skewed partitions, but only if both sides come directly from a shuffle. In a
    plain join, a table just aggregated by the join key is not shuffled again, so the hot key stays
    in one task. Null-safe keys are partitioned differently, which forces that shuffle.

    Args:
        df: The large side of the join.
        lookup_df: The lookup table, typically an aggregate of ``df``.
        on: The join keys, present on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_aliases = {key: f"_key_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
