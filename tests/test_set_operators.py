"""Tests for set overlap, frequent itemsets and percentiles against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from logtally.operators.itemsets import find_frequent_itemsets
from logtally.operators.overlap import overlapping_sets
from logtally.operators.percentiles import compute_exact_percentiles
from tests.support import to_multiset, make_df


def generate_skewed_sets(num_sets, num_elements):
    """Generate random sets that are heavily skewed toward low-valued elements."""
    rng = random.Random(0)
    weights = [1 / (rank + 1) for rank in range(num_elements)]
    sizes = (rng.randint(1, 14) for _ in range(num_sets))
    return [set(rng.choices(range(num_elements), weights, k=size)) for size in sizes]


def make_membership_df(spark, sets):
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    return make_df(spark, rows + rows[::3], "name int, element int")


@pytest.mark.parametrize("share", [0.3, 0.5, 1.0])
def test_overlapping_sets_match_brute_force(spark, share):
    sets = generate_skewed_sets(60, 50)
    sets += [sets[0], sets[0], {999}]
    expected = [
        (id_a, id_b, len(a), len(b), len(a & b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if len(a & b) / min(len(a), len(b)) >= share
    ]
    assert to_multiset(
        overlapping_sets(make_membership_df(spark, sets), "name", "element", share)
    ) == to_multiset(expected)


def test_frequent_itemsets_handle_basket_containing_all_items(spark):
    baskets = generate_skewed_sets(99, 30)
    itemset_counts = Counter(
        itemset
        for basket in [*baskets, range(30)]
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        ((*itemset, None)[:3] + (n, n / 100))
        for itemset, n in itemset_counts.items()
        if n >= 7
    ]
    baskets_df = make_membership_df(spark, [*baskets, range(50_000)])
    assert to_multiset(
        find_frequent_itemsets(baskets_df, ["name"], "element", min_support=0.07)
    ) == to_multiset(expected)


def test_percentiles_are_exact_across_buckets(spark):
    rng = random.Random(0)
    groups = {
        "spread": [rng.randrange(-(10**6), 10**7) for _ in range(1000)],
        "tied": [7] * 99 + [2**53 + 1],
        None: [5],
    }
    expected = []
    for key, values in groups.items():
        percentiles = [
            sorted(values)[-(-percent * len(values) // 100) - 1]
            for percent in (1, 50, 99)
        ]
        expected.append((key, len(values), sum(values), *percentiles, max(values)))
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, rows, "key string, value bigint")
    assert to_multiset(
        compute_exact_percentiles(df, "key", "value", [1, 50, 99])
    ) == to_multiset(expected)
