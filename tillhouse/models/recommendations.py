"""Recommend products based on purchases by buyers in the same taste group.

A buyer's taste group is their preferred category. Each group ranks the products its buyers own,
backfilled from a global popularity ranking, and each buyer gets the top products they do not own
yet. This avoids both pairwise buyer comparisons and a cross join of groups and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.operators import sales
from tillhouse.operators.frames import top_per_group, union_all
from tillhouse.operators.joins import join_parents
from tillhouse.operators.ordering import number_rows, row_number, with_ordered_scans
from tillhouse.sources.dataset import publish
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

# Pseudo-count of average buyers used to smooth each group's scores toward global popularity.
_PRIOR_BUYERS = 20
# This many top ranks cover nearly all buyers and are small enough to broadcast.
_HEAD = 1_000
# Ranks are split into pages so that each page's owned products fit in a single bitmask.
_PAGE_SIZE = 60


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 10,
    holdout_days: int = 180,
) -> DataFrame:
    """Write the top ``count`` recommendations for each buyer, ranked best first.

    The last ``holdout_days`` days are excluded from training so they can be used for evaluation;
    pass 0 in production. ``score`` is the smoothed fraction of buyers in the same taste group who
    own the product.
    """
    shop = Shop(spark, source)
    cutoff = F.date_sub(sales.latest_order_date(shop.orders), holdout_days)
    orders = shop.orders.filter(F.col("order_date") <= cutoff)
    orders = join_parents(
        orders, shop.customers.select("customer_id"), "customer_id", "left_semi"
    )
    products = shop.products.select("product_id", "category_id")
    purchases = stage(
        sales.with_product_and_order(shop.lines, products, orders)
        .select("customer_id", "product_id", "category_id")
        .distinct()
    )
    popularity = stage(
        purchases.groupBy("product_id").agg(F.count("*").alias("all_buyers"))
    )
    buyers = stage(_assign_taste_groups(purchases, popularity))
    purchases = stage(
        join_parents(purchases.drop("category_id"), buyers, "customer_id")
    )
    rankings = stage(_rank_candidates(products, popularity, buyers, purchases, count))

    fits_top_ranks = F.col("products") + count <= _HEAD
    top_rankings = stage(rankings.filter(F.col("rank") <= _HEAD))
    recommendations = union_all(
        _select_top_unowned(
            buyers.filter(tier_filter), purchases.filter(tier_filter), ranked, count
        )
        for tier_filter, ranked in (
            (fits_top_ranks, top_rankings),
            (~fits_top_ranks, rankings),
        )
    )
    return publish(recommendations, "recommendations", target)


def _assign_taste_groups(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each buyer's preferred category (``taste``) and distinct product count (``products``).

    Popular products are down-weighted because they reveal less about a buyer's preferences.
    """
    return (
        join_parents(purchases, popularity, "product_id")
        .withColumn("most_buyers", popularity.agg(F.max("all_buyers")).scalar())
        .groupBy("customer_id", F.col("category_id").alias("taste"))
        .agg(
            F.count("*").alias("products"),
            F.sum(F.col("most_buyers") + 1 - F.col("all_buyers")).alias("evidence"),
        )
        .groupBy("customer_id")
        .agg(
            F.max_by("taste", F.struct("evidence", "taste")).alias("taste"),
            F.sum("products").alias("products"),
        )
    )


def _rank_candidates(
    products: DataFrame,
    popularity: DataFrame,
    buyers: DataFrame,
    purchases: DataFrame,
    count: int,
) -> DataFrame:
    """Return enough candidates per group for any of its buyers, with ``score`` and 1-based ``rank``.

    Products with no purchases in a group rank by global popularity, so only the top ones are needed.
    """
    buyer_counts = (
        products.select("product_id").join(popularity, "product_id", "left").fillna(0)
    )
    global_ranking = number_rows(
        buyer_counts, [F.desc("all_buyers"), "product_id"], "standing"
    )
    taste_groups = stage(
        buyers.groupBy("taste").agg(
            F.count("*").alias("size"), (F.max("products") + count).alias("depth")
        )
    )
    required_ranks = taste_groups.select(
        "taste", F.explode(F.sequence(F.lit(1), "depth")).alias("standing")
    )
    fallback_candidates = join_parents(
        required_ranks, global_ranking, "standing"
    ).select("taste", "product_id", F.lit(0))
    candidates = stage(
        purchases.select("taste", "product_id", F.lit(1).alias("buyers"))
        .union(fallback_candidates)
        .groupBy("taste", "product_id")
        .agg(F.sum("buyers").alias("buyers"))
    )
    pseudo_count = _PRIOR_BUYERS * F.col("all_buyers") / F.col("everybody")
    score = (F.col("buyers") + pseudo_count) / (F.col("size") + _PRIOR_BUYERS)
    scored_df = (
        join_parents(candidates, global_ranking, "product_id")
        .transform(join_parents, taste_groups, "taste", like=candidates)
        .withColumn("everybody", buyers.agg(F.count("*")).scalar())
        .select("taste", "product_id", score.alias("score"))
    )
    return with_ordered_scans(
        scored_df, [F.desc("score"), "product_id"], ["taste"], rank=row_number()
    )


def _select_top_unowned(
    buyers: DataFrame, purchases: DataFrame, ranked: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` products that each buyer does not already own.

    Only ranks up to ``count`` plus the buyer's number of owned products need to be checked.
    """
    rank = F.col("rank")
    max_rank = F.col("products") + count
    page = F.floor((rank - 1) / _PAGE_SIZE)
    page_start = F.col("page") * _PAGE_SIZE + 1
    rank_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), ((rank - 1) % _PAGE_SIZE).cast("int")
    )
    owned_bitmasks = (
        join_parents(purchases, ranked, ["product_id", "taste"])
        .filter(rank <= max_rank)
        .groupBy("customer_id", page.alias("page"))
        .agg(F.bit_or(rank_bit).alias("taken"))
    )
    unowned_ranks = (
        buyers.withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), F.floor((max_rank - 1) / _PAGE_SIZE))),
        )
        .join(owned_bitmasks, ["customer_id", "page"], "left")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(page_start, F.least(page_start + _PAGE_SIZE - 1, max_rank))
            ),
        )
        .filter(zero_if_null("taken").bitwiseAND(rank_bit) == 0)
        .select("customer_id", "taste", "rank")
    )
    return (
        top_per_group(unowned_ranks, ["customer_id"], ["rank"], count)
        .transform(join_parents, ranked, ["taste", "rank"], like=buyers)
        .select("customer_id", "place", "product_id", "score")
    )
