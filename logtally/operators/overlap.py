"""Find pairs of large sets with a high overlap coefficient (set similarity join)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.sources.scratch import materialize


def overlapping_sets(
    df: DataFrame, set_col: str, element_col: str, min_overlap: float
) -> DataFrame:
    """Find pairs of sets whose intersection covers at least ``min_overlap`` of the smaller set.

    Two optimizations avoid a full self-join on the element column:

    * Elements that belong to exactly the same sets are merged into one weighted *bundle*, so a
      million elements with identical membership cost as much as one.
    * Each set generates candidates only from its rarest bundles, using just enough of them that
      any match must share at least one (prefix filtering). An element common to all sets then
      generates no candidates. The exact overlap is computed for each candidate pair.

    Args:
        df: One row per occurrence of an element in a set; duplicates are ignored.
        set_col: The column that identifies the set.
        element_col: The column that holds the element.
        min_overlap: The minimum overlap coefficient, in (0, 1].

    Returns:
        ``name_a`` < ``name_b``, their sizes ``size_a`` and ``size_b``, and ``shared``.
    """
    bundles = materialize(
        _group_elements_by_membership(df, set_col, element_col), "bundles"
    )
    prefix_limits = materialize(
        _compute_prefix_filter_limits(bundles, min_overlap), "sets"
    )
    inverted_index = bundles.filter("holders > 1").selectExpr("bundle", "name AS other")

    candidates = (
        bundles.join(prefix_limits, "name")
        .filter("holders BETWEEN 2 AND max_holders")
        .join(inverted_index, "bundle")
        .select("name", "size", "other")
        .distinct()
        .join(prefix_limits.selectExpr("name AS other", "size AS other_size"), "other")
        .filter("size < other_size OR (size = other_size AND name < other)")
    )
    overlaps = (
        candidates.join(bundles, "name")
        .join(inverted_index, ["bundle", "other"])
        .groupBy("name", "size", "other", "other_size")
        .agg(F.sum("elements").alias("shared"))
        .filter(F.col("shared") / F.col("size") >= min_overlap)
    )
    return overlaps.selectExpr(
        "least(name, other) AS name_a",
        "greatest(name, other) AS name_b",
        "if(name < other, size, other_size) AS size_a",
        "if(name < other, other_size, size) AS size_b",
        "shared",
    )


def _group_elements_by_membership(
    df: DataFrame, set_col: str, element_col: str
) -> DataFrame:
    """Return a row per set and bundle, with its counts of sets (``holders``) and ``elements``.

    A bundle is keyed by a 128-bit fingerprint of its set names, which avoids collecting them into
    a list. The input is deduplicated first, so each element has at most one row per set.
    """
    memberships = df.select(
        F.col(set_col).alias("name"), F.col(element_col).alias("element")
    ).distinct()
    element_window = Window.partitionBy("element")
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(half), "name")).over(element_window).alias(half)
        for half in ("low", "high")
    ]
    return (
        memberships.select(
            "name", F.count("*").over(element_window).alias("holders"), *fingerprint
        )
        .groupBy("name", "holders", "low", "high")
        .agg(F.count("*").alias("elements"))
        .select("name", "holders", "elements", F.struct("low", "high").alias("bundle"))
    )


def _compute_prefix_filter_limits(bundles: DataFrame, min_overlap: float) -> DataFrame:
    """Return each set's ``size`` and ``max_holders``, the bundle frequency limit for its prefix."""
    frequency_counts = bundles.groupBy("name", "holders").agg(
        F.sum("elements").alias("elements")
    )
    set_window = Window.partitionBy("name")
    suffix_size = F.sum("elements").over(set_window.orderBy(F.desc("holders")))
    return (
        frequency_counts.withColumns(
            {"size": F.sum("elements").over(set_window), "as_common": suffix_size}
        )
        .filter(F.col("as_common") / F.col("size") >= min_overlap)
        .groupBy("name", "size")
        .agg(F.max("holders").alias("max_holders"))
    )
