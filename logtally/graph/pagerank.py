"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.joins import lookup_join
from logtally.sources.scratch import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 5
_TELEPORT_NODE_ID = -1


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` after a fixed number of iterations.

    Scores start uniform. A node distributes a ``damping`` fraction of its score over its outgoing
    edges, in proportion to their ``weight``. The remainder, or the whole score of a dangling node,
    is distributed uniformly over all nodes.
    """
    edges = materialize(edges, "edges")
    # Iterating on numeric IDs is much cheaper than on names. Materializing keeps the IDs stable.
    nodes = materialize(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("id", F.monotonically_increasing_id()),
        "nodes",
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _build_transitions(edges, nodes, damping, uniform_prob), "flows"
    )

    # The targets of one iteration become the sources of the next.
    next_source = F.col("target").alias("source")
    next_score = F.sum(F.col("score") * F.col("share")).alias("score")
    teleport_edges = transitions.filter(F.col("source") == _TELEPORT_NODE_ID)
    scores = teleport_edges.select(
        next_source, (F.col("share") * uniform_prob).alias("score")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(transitions, scores, ["source"])
            .groupBy(next_source)
            .agg(next_score)
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = checkpoint(scores)
    return scores.join(nodes, F.expr("source = id")).select("node", "score")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition table: the ``share`` of score sent from ``source`` to ``target`` IDs.

    Teleportation is modeled as a virtual *teleport node*, whose score is the amount every node
    receives in the next iteration. Each contribution to a node also credits the teleport node with
    the fraction that node will teleport, so an iteration needs no separate global aggregation.
    """
    teleport_prob = F.when(F.col("outgoing").isNull(), uniform_prob).otherwise(
        (1 - damping) * uniform_prob
    )
    targets = nodes.select("node", "id", teleport_prob.alias("spread"))
    graph_edges = (
        edges.join(nodes, F.expr("source = node"))
        .selectExpr(
            "id AS source", "target AS node", f"{damping}D * weight / outgoing AS share"
        )
        .join(targets, "node")
    )
    teleport_edges = targets.withColumns(
        {"source": F.lit(_TELEPORT_NODE_ID), "share": F.lit(1.0)}
    )
    return (
        graph_edges.unionByName(teleport_edges)
        .selectExpr(
            "source",
            f"stack(2, id, share, {_TELEPORT_NODE_ID}L, share * spread) AS (target, share)",
        )
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )
