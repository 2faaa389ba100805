"""Unweighted shortest-path distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.graph.components import connected_components
from logtally.operators.joins import lookup_join
from logtally.sources.filesystem import join_path
from logtally.sources.scratch import (
    load_table,
    materialize,
    save_table,
    new_scratch_path,
)

_STEPS_PER_CHECKPOINT = 5
# Double the stride only if that adds at most this many new paths per existing path.
_MAX_PATH_GROWTH = 4


def compute_hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``depth`` from the nearest ``start_nodes.node``.

    Runs a breadth-first search with no depth limit. Every few steps, visited nodes are saved and
    their incoming edges are dropped. If that does not halve the edge count, the search is in long
    chains, such as a crawler following pagination links. It then doubles its *stride*, the number
    of hops per step, unless that would add too many paths. Both thresholds are ratios, so the
    sequence of steps does not depend on the scale of the graph.
    """
    folder = new_scratch_path(edges.sparkSession, "depths")
    # Zero-length self-loops carry visited nodes over to the next step.
    with_loops = (
        "stack(2, source, target, 1, target, target, 0) AS (source, target, length)"
    )
    paths = materialize(edges.selectExpr(with_loops).distinct(), "paths")
    visited = start_nodes.select("node", F.lit(0).alias("depth")).distinct()
    depth, stride, pruned = 0, 1, False
    while True:
        visited = save_table(visited, join_path(folder, f"up_to={depth}"))
        frontier = visited.filter(F.col("depth") == depth)
        if frontier.isEmpty():
            return load_table(edges.sparkSession, folder, visited.schema).select(
                "node", "depth"
            )

        prev_path_count = paths.count()
        visited_targets = visited.selectExpr("node AS target")
        paths = materialize(
            lookup_join(paths, visited_targets, ["target"], "left_anti"), "paths"
        )
        if depth and 2 * paths.count() > prev_path_count:
            if not pruned and not _is_doubling_cheap(paths, stride):
                paths = materialize(_filter_connected_edges(frontier, paths), "paths")
                pruned = True
            if _is_doubling_cheap(paths, stride):
                paths = materialize(_double_paths(paths, stride), "paths")
                stride = 2 * stride

        visited = frontier
        for _ in range(_STEPS_PER_CHECKPOINT):
            visited = _step(visited, paths, depth)
            depth = depth + stride


def _step(visited: DataFrame, paths: DataFrame, depth: int) -> DataFrame:
    """Expand the frontier by following the outgoing paths of the nodes at ``depth``."""
    return (
        lookup_join(paths, visited.withColumnRenamed("node", "source"), ["source"])
        .filter(f"depth = {depth} OR length = 0")
        .groupBy(F.expr("target AS node"))
        .agg(F.expr("min(depth + length) AS depth"))
    )


def _filter_connected_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep only the edges of connected components that contain at least one of ``nodes``."""
    components = connected_components(edges).withColumnRenamed("node", "source")
    labeled = lookup_join(edges, components, ["source"], "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "source"))
    matched = lookup_join(
        labeled, nodes.selectExpr("node AS source"), ["source"], "left_semi"
    )
    return lookup_join(
        labeled, matched.select("component").distinct(), ["component"]
    ).drop("component")


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest paths of up to ``stride`` hops to cover up to ``2 * stride`` hops."""
    longest = paths.filter(F.col("length") == stride).selectExpr(
        "source AS origin", "target AS via"
    )
    extended = longest.join(paths, F.expr("via = source")).selectExpr(
        "origin AS source", "target", f"length + {stride} AS length"
    )
    all_paths = paths.unionByName(extended)
    return all_paths.groupBy("source", "target").agg(F.min("length").alias("length"))


def _is_doubling_cheap(paths: DataFrame, stride: int) -> bool:
    """Estimate from node degrees whether the join in ``_double_paths`` is small but non-empty."""
    endpoints = paths.selectExpr(
        f"stack(2, target, int(length = {stride}), 0, source, 0, 1) AS (node, arrives, leaves)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("arrives").alias("arriving"), F.sum("leaves").alias("leaving")
    )
    new_count, current_count = degrees.selectExpr(
        "sum(arriving * leaving)", "sum(leaving)"
    ).first()
    return bool(new_count) and new_count <= _MAX_PATH_GROWTH * current_count
