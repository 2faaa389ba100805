"""Mine frequent pairs and triples with Agrawal and Srikant's level-wise Apriori algorithm."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.joins import lookup_join
from logtally.sources.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: float,
    min_baskets: int = 2,
) -> DataFrame:
    """Find the itemsets of size two or three that meet the minimum support.

    The result is exact. Four optimizations limit the number of candidates to count:

    * Infrequent items are pruned before baskets are built. At most ``mean basket size /
      min_support`` items are frequent, which bounds even a basket that contains every item.
    * Identical baskets are deduplicated and weighted by their count.
    * The largest baskets are excluded from candidate pair generation. They are only checked for
      pairs whose count in the other baskets is close enough to the threshold.
    * A triple is counted only if all three of its pairs are frequent.

    Args:
        df: One row per occurrence of an item; duplicates within a basket are ignored.
        basket_cols: The columns that identify a basket.
        item_col: The column that holds the item.
        min_support: The minimum fraction of baskets that must contain an itemset.
        min_baskets: The minimum basket count for an itemset, regardless of ``min_support``.

    Returns:
        ``item_1`` < ``item_2`` < ``item_3`` (null for a pair), ``baskets`` and ``support``.
    """
    basket_items = materialize(
        df.select(*basket_cols, F.col(item_col).alias("item")).distinct(), "members"
    )
    basket_count = basket_items.select(*basket_cols).distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    baskets = materialize(
        _build_weighted_baskets(basket_items, basket_cols, min_count), "baskets"
    )

    max_size, excluded_count = _find_basket_size_limit(baskets, min_count // 2)
    is_large = F.size("items") > max_size
    small_basket_pairs = _starts(baskets.filter(~is_large)).withColumn(
        "item_2", F.explode("later")
    )
    candidate_pairs = materialize(
        _filter_by_support(small_basket_pairs, 2, min_count - excluded_count),
        "promising",
    )
    large_basket_pairs = _extend_itemsets(
        _starts(baskets.filter(is_large)), candidate_pairs, 2
    ).drop("later")
    pairs = materialize(
        _filter_by_support(
            candidate_pairs.unionByName(large_basket_pairs), 2, min_count
        ),
        "pairs",
    )

    triples = _filter_by_support(
        _extend_itemsets(_extend_itemsets(_starts(baskets), pairs, 2), pairs, 3),
        3,
        min_count,
    )
    return (
        triples.unionByName(pairs, allowMissingColumns=True)
        .withColumnRenamed("weight", "baskets")
        .withColumn("support", F.col("baskets") / basket_count)
    )


def _build_weighted_baskets(
    basket_items: DataFrame, basket_cols: Sequence[str], min_count: int
) -> DataFrame:
    """Return each distinct sorted array of frequent ``items`` and its basket count, ``weight``."""
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    return (
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )


def _find_basket_size_limit(baskets: DataFrame, max_excluded: int) -> tuple[int, int]:
    """Return the smallest size exceeded by at most ``max_excluded`` baskets, and their count."""
    size_counts = baskets.groupBy(F.size("items")).agg(F.sum("weight")).collect()
    excluded_count = 0
    for size, count in sorted(size_counts, reverse=True):
        if excluded_count + count > max_excluded:
            return size, excluded_count
        excluded_count += count
    return 0, excluded_count


def _starts(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per item (``item_1``), with subsequent items in ``later``."""
    return baskets.selectExpr("*", "posexplode(items) AS (place, item_1)").selectExpr(
        "weight", "item_1", "slice(items, place + 2, size(items)) AS later"
    )


def _extend_itemsets(itemsets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Extend itemsets to ``size`` with each later item paired with all their items in ``pairs``."""
    last_item_col = f"item_{size - 1}"
    extensions = (
        pairs.groupBy("item_1")
        .agg(F.collect_list("item_2"))
        .toDF(last_item_col, "partners")
    )
    return (
        lookup_join(itemsets, extensions, [last_item_col])
        .withColumn("later", F.array_intersect("later", "partners"))
        .drop("partners")
        .withColumn(f"item_{size}", F.explode("later"))
    )


def _filter_by_support(itemsets: DataFrame, size: int, min_count: int) -> DataFrame:
    item_cols = [f"item_{i}" for i in range(1, size + 1)]
    support_counts = itemsets.groupBy(item_cols).agg(F.sum("weight").alias("weight"))
    return support_counts.filter(F.col("weight") >= min_count)
