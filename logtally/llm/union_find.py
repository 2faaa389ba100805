"""Distributed union-find over an edge table, with state in DataFrames rather than local memory.

A *forest* maps each ``node`` to its ``root``, the smallest node in its set. Roots have no row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.frames import materialize_stage
from logtally.operators.joins import lookup_join


def empty_forest(spark: SparkSession) -> DataFrame:
    """Return a forest in which every node is a singleton set."""
    return spark.sql("SELECT 0L AS node, 0L AS root WHERE false")


def find_roots(
    df: DataFrame, forest: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Look up the root of each row's ``node_col`` in ``forest`` and store it in ``root_col``."""
    roots = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("found_root")
    )
    joined = lookup_join(df, roots, [node_col], "left")
    return joined.withColumn(root_col, F.coalesce("found_root", node_col)).drop(
        "found_root"
    )


def union_sets(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the forest after merging the sets of ``node`` and ``other`` for each edge.

    Each iteration attaches every root to its smallest neighbour and compresses the paths. Two
    iterations at least halve the number of sets that still have an edge between them.
    """
    while not (
        edges := materialize_stage(_map_edges_to_roots(forest, edges), "links")
    ).isEmpty():
        new_parents = edges.groupBy("node").agg(F.min("other").alias("root"))
        forest = _compress_paths(forest.unionByName(new_parents))
    return forest


def _map_edges_to_roots(forest: DataFrame, edges: DataFrame) -> DataFrame:
    root_edges = find_roots(
        find_roots(edges, forest, "node", "node"), forest, "other", "other"
    )
    ordered = root_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return ordered.filter("node <> other").distinct()


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Replace parents with grandparents (pointer jumping) until every parent is a root."""
    while True:
        grandparents = materialize_stage(
            find_roots(parents, parents, "root", "above"), "forest"
        )
        parents = grandparents.selectExpr("node", "above AS root")
        if grandparents.filter("above <> root").isEmpty():
            return parents
