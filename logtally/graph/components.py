"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.joins import lookup_join
from logtally.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest connected node, ignoring direction.

    The smallest node of a component has no row of its own. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which roughly halve a chain's length per iteration and never increase the edge count.
    """
    links = checkpoint(
        edges.filter("source <> target")
        .selectExpr("greatest(source, target) AS high", "least(source, target) AS low")
        .distinct()
    )
    while not _is_star_forest(links):
        links = checkpoint(_small_star(_large_star(links)))
    return links.selectExpr("high AS node", "low AS component")


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbors to its smallest neighbor."""
    joined = _with_min_neighbor(links, "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    joined = _with_min_neighbor(links, "high", "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _with_min_neighbor(links: DataFrame, join_key: str, how: str) -> DataFrame:
    min_neighbors = links.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(links, min_neighbors, [join_key], how)


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
