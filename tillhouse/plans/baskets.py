"""Market basket analysis. A basket is the set of products that share an order id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets, union_itemsets
from tillhouse.operators.centrality import compute_pagerank
from tillhouse.operators.joins import join_parents
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

# Pairs are enumerated for orders up to this size. For larger orders, a join lookup is cheaper.
_MAX_LINES_FOR_COUNTS = 1_000
# PageRank reads the pairs on every iteration, so it enumerates them only for small orders.
_MAX_LINES_FOR_RANKS = 40


def products_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of a pair's observed count to its expected count under independence.
    """
    baskets = Baskets(Shop(spark, source).lines, _MAX_LINES_FOR_COUNTS)
    pairs, product_counts = run_concurrently(
        spark,
        lambda: baskets.frequent_sets(min_orders, max_size=2)[2],
        lambda: stage(baskets.orders_per_product()),
    )
    pairs = pairs.toDF("product_a", "product_b", "orders_both")
    with_orders_a = join_parents(
        pairs, product_counts.toDF("product_a", "orders_a"), "product_a"
    )
    expected_count = (
        F.col("orders_a").cast("double") * F.col("orders_b") / baskets.count
    )
    return (
        join_parents(
            with_orders_a,
            product_counts.toDF("product_b", "orders_b"),
            "product_b",
            like=pairs,
        )
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b")
        .withColumn("lift", F.col("orders_both") / expected_count)
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: frequent itemsets that occur in at least ``min_orders`` orders."""
    baskets = Baskets(Shop(spark, source).lines, _MAX_LINES_FOR_COUNTS)
    return union_itemsets(baskets.frequent_sets(min_orders, max_size))


def product_centrality(
    spark: SparkSession, source: str, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph.

    Scores are PageRank values weighted by shared order count, and sum to 1. Stockouts of the
    most central products have the largest impact on other sales.
    """
    return compute_pagerank(
        Baskets(Shop(spark, source).lines, _MAX_LINES_FOR_RANKS), damping, tolerance
    )
