"""Test basket analysis against brute force at different large-basket thresholds."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.support import assert_rows, collect_rows, write_source
from tillhouse.operators.baskets import Baskets, union_itemsets
from tillhouse.operators.centrality import compute_pagerank
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.baskets import frequent_product_sets, product_centrality


@pytest.fixture(scope="module")
def lines() -> list[tuple[int, int]]:
    rng = random.Random(3)
    baskets = [
        rng.choices(range(-3, 25), k=rng.choice([1, 2, 3, 4, 4, 9, 14]))
        for _ in range(70)
    ]
    baskets += [[40, 41, 42, 43, 44, 45]] * 3 + [[50, 51], [60] * 12, [61]]
    return [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]


def build_baskets(lines) -> list[list[int]]:
    orders = {order for order, _ in lines}
    return [
        sorted({product for line_order, product in lines if line_order == order})
        for order in orders
    ]


def exact_ranks(lines) -> list[tuple]:
    weights = Counter(
        pair for basket in build_baskets(lines) for pair in permutations(basket, 2)
    )
    products = sorted({product for product, _ in weights})
    matrix = np.array(
        [[weights[a, b] for b in products] for a in products], dtype=float
    )
    system = np.eye(len(products)) - 0.85 * matrix / matrix.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(products), 0.15 / len(products)))
    return list(zip(products, (matrix > 0).sum(axis=0), scores))


def assert_ranks(actual, lines) -> None:
    actual, expected = sorted(collect_rows(actual)), exact_ranks(lines)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-7
    )


@pytest.mark.parametrize("ordinary_lines", [0, 4, 20])
def test_frequent_itemsets(spark, lines, ordinary_lines):
    counts = Counter(
        itemset
        for basket in build_baskets(lines)
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    df = literal_frame(spark, lines, "order_id bigint, product_id bigint")
    actual = union_itemsets(
        Baskets(df, ordinary_lines).frequent_sets(min_orders=3, max_size=4)
    )
    assert_rows(
        actual, [(list(ids), len(ids), n) for ids, n in counts.items() if n >= 3]
    )


def test_centrality_with_large_baskets_and_disconnected_components(spark, lines):
    df = literal_frame(spark, lines, "order_id bigint, product_id bigint")
    assert_ranks(compute_pagerank(Baskets(df, ordinary_lines=4), 0.85, 1e-8), lines)


def test_centrality_on_edge_case_dataset(spark, awkward, awkward_rows):
    lines = [line[1:3] for line in awkward_rows["order_items"]]
    assert_ranks(product_centrality(spark, awkward), lines)


@pytest.mark.usefixtures("like_a_cluster")
def test_centrality_shuffles_edges_once_across_iterations(spark, event_log):
    rng = random.Random(5)
    lines = [
        (order, product)
        for order in range(150)
        for product in rng.sample(range(200), 20)
    ]
    edges = {
        pair for basket in build_baskets(lines) for pair in permutations(basket, 2)
    }
    baskets = Baskets(
        literal_frame(spark, lines, "order_id bigint, product_id bigint"), 20
    )
    with event_log.recording():
        assert_ranks(compute_pagerank(baskets, 0.85, 1e-8), lines)
    stages = event_log.per_task(
        "Shuffle Write Metrics", "Shuffle Records Written"
    ).values()
    assert sum(sum(tasks) >= len(edges) for tasks in stages) == 1


def test_centrality_without_order_lines(spark, empty):
    assert product_centrality(spark, empty).isEmpty()


def test_large_baskets_are_not_exploded_into_pairs(spark):
    """Enumerating the pairs in these two baskets would produce ten billion rows."""
    large_df = spark.range(200_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    small_df = literal_frame(spark, [(2, 7), (2, 8), (2, -1)], large_df.schema)
    baskets = Baskets(large_df.union(small_df), ordinary_lines=10)
    assert_rows(baskets.frequent_sets(min_orders=3, max_size=2)[2], [(7, 8, 3)])
    neighbours = baskets.neighbour_counts(baskets.ordinary_counts(2))
    assert_rows(
        neighbours.groupBy("neighbours").count(),
        [(99_999, 99_998), (100_000, 2), (2, 1)],
    )


def test_shuffle_for_overlapping_mid_sized_orders_is_bounded_by_pair_count(
    spark, tmp_path, event_log
):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(1_200), 200)) for _ in range(40)]
    pairs = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (0, n, item, 1, Decimal(1))
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    source = write_source(tmp_path, {"order_items": rows})
    with event_log.recording():
        actual = frequent_product_sets(spark, source, min_orders=5, max_size=2)
        assert_rows(actual, [(list(pair), 2, n) for pair, n in pairs.items() if n >= 5])
    stages = event_log.per_task(
        "Shuffle Write Metrics", "Shuffle Records Written"
    ).values()
    assert sum(map(sum, stages)) <= pairs.total()
    assert max(map(max, stages)) <= pairs.total() / 4
