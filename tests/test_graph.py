"""Test graph algorithms against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest

from logtally.graph.components import connected_components
from logtally.graph.distances import compute_hop_distances
from logtally.graph.pagerank import page_rank
from logtally.plans.visits import VIEW_TABLES, page_importance
from tests.support import make_df, fetch_sql_rows


def reference_page_rank(edges, iterations=20, damping=0.85):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_weights)
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def reference_distances(edges, start):
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in edges if source in frontier
        } - depths.keys()
        depth += 1
    return depths


def make_edges_df(spark, edges):
    return make_df(spark, edges, "source int, target int")


def test_page_importance(spark, data_dir):
    transitions_sql = f"WITH {VIEW_TABLES} SELECT from_page, to_page, count(*) FROM moves GROUP BY ALL"
    expected = reference_page_rank(fetch_sql_rows(data_dir, transitions_sql))
    assert dict(page_importance(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_with_dangling_nodes_self_loops_and_duplicate_edges(
    spark, iterations
):
    edges = [(1, 2, 3), (1, 3, 1), (1, 3, 1), (2, 2, 1), (2, 4, 5), (5, 1, 1)]
    scores = page_rank(
        make_df(spark, edges, "source int, target int, weight int"), iterations, 0.7
    )
    assert dict(scores.collect()) == pytest.approx(
        reference_page_rank(edges, iterations, 0.7)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_distances_follow_long_chains_and_shortcuts(spark, seed):
    rng = random.Random(seed)
    shortcuts = [(rng.randrange(90), rng.randrange(90)) for _ in range(8)]
    unreachable = [(100, 101), (101, 100), (101, 5), (102, 102), (103, 7)]
    edges = [*pairwise(range(80)), (79, 0), (3, 3), *shortcuts, *unreachable]
    actual = compute_hop_distances(
        make_edges_df(spark, edges), make_df(spark, [(0,)], "node int")
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        reference_distances(edges, 0).items()
    )


def test_distances_on_long_path_with_back_edges_and_shortcuts(spark):
    rng = random.Random(0)
    path_edges = list(pairwise(range(1500)))
    back_edges = [(target, source) for source, target in path_edges[700:]]
    shortcuts = [
        (node, node + rng.randint(2, 9)) for node in rng.sample(range(1500), 60)
    ]
    disconnected_clique = list(permutations(range(2000, 2060), 2))
    edges = path_edges + back_edges + shortcuts + disconnected_clique
    actual = compute_hop_distances(
        make_edges_df(spark, edges), make_df(spark, [(0,)], "node int")
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        reference_distances(edges, 0).items()
    )


def test_distances_through_clique_between_chains(spark):
    edges = [
        *pairwise(range(24)),
        *permutations(range(23, 40), 2),
        *pairwise(range(39, 50)),
    ]
    actual = compute_hop_distances(
        make_edges_df(spark, edges), make_df(spark, [(0,)], "node int")
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        reference_distances(edges, 0).items()
    )


def test_distances_are_empty_without_start_nodes(spark):
    assert compute_hop_distances(
        make_edges_df(spark, [(1, 2)]), make_df(spark, [], "node int")
    ).isEmpty()


def test_connected_components_of_shuffled_chain_and_random_edges(spark):
    rng = random.Random(0)
    chain = list(pairwise(rng.sample(range(500), 500)))
    edges = chain + [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)
    ]
    undirected_edges = edges + [(target, source) for source, target in edges]
    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(
                reference_distances(undirected_edges, node).keys() - {node}, node
            )
    assert dict(connected_components(make_edges_df(spark, edges)).collect()) == expected
