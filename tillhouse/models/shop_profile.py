"""Summarize a real shop as a small set of shareable distributions.

A profile contains no customer names, emails, product names or IDs. A location or other value is
suppressed unless at least ``min_group`` rows share it, and numeric values are stored as quantiles
winsorized to mask the ``min_group`` most extreme rows in each tail. This reduces the risk of
re-identifying a customer, but it is not differential privacy.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import array_literal
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.times import to_utc_date
from tillhouse.operators import sales
from tillhouse.operators.joins import join_parents
from tillhouse.operators.ordering import row_number, with_ordered_scans
from tillhouse.schema import HOME_COUNTRY
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

# Number of equally likely values stored per distribution, regardless of the shop's size.
_NUM_QUANTILES = 2_000
_QUANTILES_PER_CATEGORY = 200
# Orders this recent may still be in progress, so their statuses are profiled separately.
_RECENT_DAYS = 14
_NUM_STATUS_CONTEXTS = 4


@dataclass(frozen=True)
class ShopProfile:
    """Statistical profile of a shop. Lookup rows are referenced by 1-based index in the name lists."""

    categories: list[str]
    statuses: list[str]
    customers: int
    last_day: int
    signup_days: list[float]
    days_to_first_order: list[float]
    orders_per_customer: list[float]
    order_days: list[float]
    status_by_situation: list[list[int]]
    lines_per_order: list[float]
    quantities: list[float]
    price_ratios: list[float]
    line_categories: list[int]
    loyalty: float
    """Fraction of order lines drawn from the buyer's preferred category rather than at random."""
    products_by_category: list[int]
    prices_by_category: list[list[float]]
    """Prices at evenly spaced sales ranks within each category, from best seller to worst."""
    popularity_by_category: list[list[float]]
    """Per-category quantiles of each order line's relative product rank, from 0 (best seller) to 1."""


def status_context(last_day: int) -> Column:
    """Return the status distribution index, based on whether an order is recent and international."""
    is_recent = F.unix_date("order_date") > last_day - _RECENT_DAYS
    return 2 * is_recent.cast("int") + (F.col("country") != HOME_COUNTRY).cast("int")


def same_category_rate(sales_df: DataFrame) -> DataFrame:
    """Compute the probability that two of a buyer's lines share a category, averaged over buyers."""
    count = F.col("count").cast("double")
    buyers = (
        sales_df.groupBy("customer_id", "category_id")
        .count()
        .groupBy("customer_id")
        .agg(F.sum(count * (count - 1)).alias("alike"), F.sum(count).alias("count"))
    )
    return buyers.agg(
        F.avg(F.try_divide("alike", count * (count - 1))).alias("same_category_rate")
    )


def build_profile(shop: Shop, min_group: int) -> ShopProfile:
    """Profile a shop, collecting only the two lookup tables and fixed-size aggregates to the driver."""
    categories = dict(sorted(shop["categories"].collect()))
    statuses = dict(sorted(shop["order_statuses"].collect()))
    partial_profiles = run_concurrently(
        shop.spark,
        lambda: _profile_customers(shop, min_group),
        lambda: _profile_orders(shop, list(statuses), min_group),
        lambda: _profile_order_items(shop, list(categories), min_group),
        lambda: _profile_products(shop, list(categories)),
    )
    profile_fields = {
        name: value for part in partial_profiles for name, value in part.items()
    }
    return ShopProfile(
        list(categories.values()), list(statuses.values()), **profile_fields
    )


def count_customers_by_location(shop: Shop, min_group: int) -> DataFrame:
    """Count ``customers`` by ``country`` and ``city``, nulling values for groups below ``min_group``.

    The number of locations grows with the shop, so they are kept in a table outside the profile.
    """
    meets_threshold = F.col("customers") >= min_group
    customer_count = F.sum("customers").alias("customers")
    return (
        shop.customers.groupBy("country", "city")
        .agg(F.count("*").alias("customers"))
        .groupBy("country", F.when(meets_threshold, F.col("city")).alias("city"))
        .agg(customer_count)
        .groupBy(F.when(meets_threshold, F.col("country")).alias("country"), "city")
        .agg(customer_count)
    )


def _profile_customers(shop: Shop, min_group: int) -> dict:
    order_history = shop.orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.min("order_date").alias("first_order")
    )
    signup_date = to_utc_date("created_at")
    return {
        "customers": shop.customers.count(),
        **_compute_winsorized_quantiles(
            shop.customers.join(order_history, "customer_id", "left"),
            min_group,
            orders_per_customer=zero_if_null("orders"),
            signup_days=F.unix_date(signup_date),
            days_to_first_order=F.datediff("first_order", signup_date),
        ),
    }


def _profile_orders(shop: Shop, status_ids: list[int], min_group: int) -> dict:
    last_day = shop.orders.agg(zero_if_null(F.max(F.unix_date("order_date")))).first()[
        0
    ]
    customer_orders = join_parents(shop.orders, shop.customers, "customer_id")
    orders_with_status = customer_orders.join(shop.statuses, "status_id")
    counts = sorted(
        orders_with_status.groupBy(status_context(last_day), "status_id")
        .count()
        .collect()
    )
    statuses_by_context = [
        _build_sampling_table(
            [
                (status_ids.index(status) + 1, n)
                for row_context, status, n in counts
                if row_context == context
            ]
        )
        for context in range(_NUM_STATUS_CONTEXTS)
    ]
    order_sizes = shop.orders.join(
        shop.lines.groupBy("order_id").count(), "order_id", "left"
    )
    return {
        "last_day": last_day,
        "status_by_situation": statuses_by_context,
        **_compute_winsorized_quantiles(
            order_sizes,
            min_group,
            order_days=F.unix_date("order_date"),
            lines_per_order=zero_if_null("count"),
        ),
    }


def _profile_order_items(shop: Shop, category_ids: list[int], min_group: int) -> dict:
    sales_df = sales.categorised_sales(shop)
    counts = sorted(sales_df.groupBy("category_id").count().collect())
    total_lines = sum(count for _, count in counts)
    # Two lines share a category if both use the buyer's preference, and otherwise only by chance.
    baseline_rate = sum((count / total_lines) ** 2 for _, count in counts)
    excess_rate = max(
        (same_category_rate(sales_df).first()[0] or 0.0) - baseline_rate, 0.0
    )
    price_ratio = F.try_divide(
        F.col("unit_price").cast("double"), F.col("price").cast("double")
    )
    lines_with_price = join_parents(shop.lines, shop.products, "product_id")
    return {
        "line_categories": _build_sampling_table(
            [(category_ids.index(key) + 1, n) for key, n in counts]
        ),
        "loyalty": math.sqrt(excess_rate / (1 - baseline_rate)) if excess_rate else 0.0,
        **_compute_winsorized_quantiles(
            lines_with_price,
            min_group,
            quantities=F.col("quantity"),
            price_ratios=price_ratio,
        ),
    }


def _profile_products(shop: Shop, category_ids: list[int]) -> dict:
    """Profile category sizes, prices and popularity. Products are public, so nothing is suppressed."""
    products = stage(
        shop.products.join(shop.categories, "category_id")
        .join(shop.lines.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id", "category_id", "price", zero_if_null("count").alias("sales")
        )
    )
    sort_cols = [F.desc("sales"), "product_id"]
    category_sizes = products.groupBy("category_id").agg(F.count("*").alias("size"))
    ranked_df = with_ordered_scans(
        products, sort_cols, ["category_id"], rank=row_number()
    )
    relative_rank = (F.col("rank") - 0.5) / F.col("size")
    ranked_df = stage(
        join_parents(ranked_df, category_sizes, "category_id").withColumn(
            "standing", relative_rank
        )
    )

    prices = (
        ranked_df.groupBy(
            "category_id", "size", F.floor(_QUANTILES_PER_CATEGORY * F.col("standing"))
        )
        .agg(
            F.min(F.struct("rank", F.col("price").cast("double").alias("price"))).alias(
                "leader"
            )
        )
        .groupBy("category_id", "size")
        .agg(F.sort_array(F.collect_list("leader"))["price"])
    )
    rank_quantiles = (
        join_parents(shop.lines, ranked_df, "product_id")
        .groupBy("category_id")
        .agg(_midpoint_quantiles(F.col("standing"), _QUANTILES_PER_CATEGORY))
    )
    stats_by_category = {
        key: stats
        for key, *stats in prices.join(rank_quantiles, "category_id", "left").collect()
    }
    ordered_stats = [stats_by_category.get(key, (0, [], [])) for key in category_ids]
    return {
        "products_by_category": [size for size, _, _ in ordered_stats],
        "prices_by_category": [prices for _, prices, _ in ordered_stats],
        "popularity_by_category": [
            quantiles or [] for _, _, quantiles in ordered_stats
        ],
    }


def _midpoint_quantiles(col: Column, num_quantiles: int = _NUM_QUANTILES) -> Column:
    """Aggregate a column into approximate quantiles at the midpoints of equal-frequency bins."""
    midpoints = array_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    return F.percentile_approx(col.cast("double"), midpoints, 5 * num_quantiles)


def _compute_winsorized_quantiles(
    df: DataFrame, min_group: int, **columns: Column
) -> dict[str, list[float]]:
    """Return each column's winsorized quantiles, or an empty list if too few values are non-null."""
    summary_df = df.agg(
        *(F.struct(F.count(col), _midpoint_quantiles(col)) for col in columns.values())
    )
    distributions = {}
    for name, (count, quantiles) in zip(columns, summary_df.first()):
        if count <= 2 * min_group:
            distributions[name] = []
            continue
        tail_size = min(
            math.ceil(_NUM_QUANTILES * min_group / count), (_NUM_QUANTILES - 1) // 2
        )
        distributions[name] = [
            min(max(q, quantiles[tail_size]), quantiles[-1 - tail_size])
            for q in quantiles
        ]
    return distributions


def _build_sampling_table(value_counts: list[tuple]) -> list:
    """Build a fixed-size list that repeats values in proportion to their counts."""
    if not value_counts:
        return []
    cumulative_counts = list(accumulate(count for _, count in value_counts))
    midpoints = (
        (i + 0.5) / _NUM_QUANTILES * cumulative_counts[-1]
        for i in range(_NUM_QUANTILES)
    )
    return [
        value_counts[bisect_right(cumulative_counts, midpoint)][0]
        for midpoint in midpoints
    ]
