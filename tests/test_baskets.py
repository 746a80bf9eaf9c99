"""Tests comparing the basket operators with brute-force pair enumeration."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from ordermart.operators import baskets
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture(scope="module")
def contents():
    """Return the item sets of three overlapping baskets larger than a tile, plus many small baskets."""
    rng = random.Random(3)
    large_baskets = [range(300), range(150, 460), range(280, 600)]
    small_baskets = [
        {0, *rng.sample(range(270, 310), 2), rng.randrange(700)} for _ in range(300)
    ]
    return [set(items) for items in (*large_baskets, *small_baskets, [900], [0])]


@pytest.fixture(scope="module")
def stored(spread, contents):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    edge_case_rows = [(None, 1), (None, 2), (5, None), *rows[:40]]
    return baskets.Baskets.of(
        frame(spread, "cart int, thing int", rows + edge_case_rows), "cart", "thing"
    )


@pytest.fixture(scope="module")
def shared(contents):
    return Counter(
        pair for items in contents for pair in itertools.permutations(items, 2)
    )


def test_small_and_oversized_baskets_preserve_members_and_have_unique_ids(
    spread, monkeypatch
):
    monkeypatch.setattr(baskets, "_MAX_GATHERED_ROWS", 3)
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(["ab", "aab", "abcde", "ccccc", "z"])
        for item in items
    ]
    result = baskets.Baskets.of(
        frame(spread, "cart int, thing string", rows), "cart", "thing"
    )
    members = sorted(collect_rows(result.members))
    actual = [
        (
            size,
            "".join(
                item for *basket_key, item in members if basket_key == [basket_id, size]
            ),
        )
        for basket_id, size in collect_rows(result.sizes)
    ]
    assert_same_rows(actual, [(2, "ab"), (2, "ab"), (5, "abcde"), (1, "c"), (1, "z")])
    assert len(members) == 11


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_frequent_pairs(stored, contents, shared, min_shared):
    counts = Counter(item for items in contents for item in items)
    expected = [
        (a, b, n, counts[a], counts[b])
        for (a, b), n in shared.items()
        if a < b and n >= min_shared
    ]
    assert_same_rows(baskets.find_frequent_pairs(stored, min_shared), expected)


@pytest.mark.parametrize("max_twin_baskets", [64, 1])
def test_neighbour_counts(stored, shared, monkeypatch, max_twin_baskets):
    monkeypatch.setattr(baskets, "_MAX_TWIN_BASKETS", max_twin_baskets)
    assert_same_rows(
        baskets.count_neighbours(stored), Counter(a for a, _ in shared).items()
    )


def test_pagerank(stored, shared):
    items = sorted({a for a, _ in shared})
    weights = np.array([[shared[a, b] for b in items] for a in items])
    scores = np.full(len(items), 1 / len(items))
    for _ in range(3):
        scores = 0.15 / len(items) + 0.85 * weights @ (scores / weights.sum(axis=0))
    assert_same_rows(
        baskets.pagerank(stored, iterations=3, store_every=2),
        zip(items, scores, strict=True),
    )


def test_basket_with_every_product_avoids_pair_explosion(spark):
    num_products = 200_000
    df = spark.range(num_products).selectExpr(
        "id AS item", "explode(array(-1, id, id ^ 1)) AS basket"
    )
    skewed_baskets = baskets.Baskets.of(df, "basket", "item")
    assert collect_rows(
        baskets.find_frequent_pairs(skewed_baskets, 3).groupBy("shared").count()
    ) == [(3, num_products // 2)]
    assert collect_rows(
        baskets.count_neighbours(skewed_baskets).groupBy("neighbours").count()
    ) == [(num_products - 1, num_products)]


def test_labels_propagate_one_hop_per_iteration(spread):
    basket_items = [
        ["red1", "red2", "blue", "a"],
        ["blue", "a"],
        ["a", "b"],
        ["b", "c", "stranger"],
        ["d", "e"],
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    members_df = frame(spread, "basket int, item string", rows)
    labels = [
        ("red1", "red"),
        ("red2", "red"),
        ("blue", "blue"),
        *((item, None) for item in "abcdef"),
    ]
    propagated_df = baskets.spread_labels(
        members_df, frame(spread, "item string, label string", labels)
    )
    expected_reachable = [("a", "blue", 1, 2), ("b", "blue", 2, 1), ("c", "blue", 3, 1)]
    assert_same_rows(
        propagated_df,
        [*expected_reachable, *((item, None, None, None) for item in "def")],
    )
