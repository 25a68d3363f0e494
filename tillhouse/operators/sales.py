"""Shared metrics, filters and joins that keep the sales reports consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import percentage, revenue, total
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import join_parents
from tillhouse.schema import CANCELLED
from tillhouse.sources.shop import Shop


def order_values(lines: DataFrame) -> DataFrame:
    """Compute ``order_total`` for each order with lines. The orders table stores no total."""
    return lines.groupBy("order_id").agg(revenue().alias("order_total"))


def sales_by(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate order lines by ``keys`` into ``units_sold`` and ``revenue``."""
    return lines.groupBy(*keys).agg(
        F.sum("quantity").alias("units_sold"), revenue().alias("revenue")
    )


def spend_per_customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``total_orders``, ``total_spent`` and ``last_order_date`` per customer.

    Orders without lines are excluded. Lines are summed per order first to avoid a distinct count.
    """
    return (
        orders.join(order_values(lines), "order_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            total("order_total").alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def compute_rfm_metrics(shop: Shop, orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics per known customer in ``orders``."""
    recency = F.datediff(latest_order_date(shop.orders), "last_order_date")
    return (
        spend_per_customer(orders, shop.lines)
        .join(shop.customers, "customer_id")
        .select(
            "customer_id", recency.alias("recency_days"), "total_orders", "total_spent"
        )
    )


def filter_by_status(orders: DataFrame, statuses: DataFrame, status: str) -> DataFrame:
    """Filter orders by exact status name and add that name as the ``status`` column.

    The name is resolved to ids first because, unlike a join, a filter is pushed down to the scan.
    """
    ids = [
        row.status_id for row in statuses.filter(F.col("status") == status).collect()
    ]
    return orders.filter(F.col("status_id").isin(ids)).withColumn(
        "status", F.lit(status)
    )


def read_orders_by_status(shop: Shop, status: str) -> DataFrame:
    """Read orders with the given status, using the copy sorted by status if one exists."""
    orders = shop.sorted_by("orders", "status_id").withColumnRenamed("id", "order_id")
    return filter_by_status(orders, shop.statuses, status)


def with_contacts(orders: DataFrame, shop: Shop) -> DataFrame:
    """Inner join customer contact details to ``orders``, which must have a ``status`` column."""
    customers = shop.customers.withColumnRenamed("name", "customer_name")
    return join_parents(orders, customers, "customer_id").select(
        "order_id", "customer_name", "email", "city", "order_date", "status"
    )


def non_cancelled_orders(shop: Shop) -> DataFrame:
    """Return orders with a known status other than ``cancelled``."""
    non_cancelled_statuses = shop.statuses.filter(F.col("status") != CANCELLED)
    return shop.orders.join(non_cancelled_statuses, "status_id", "left_semi")


def categorised_products(shop: Shop) -> DataFrame:
    """Return ``product_id`` and ``category_id`` for products whose category exists."""
    matched_products = shop.products.join(shop.categories, "category_id", "left_semi")
    return matched_products.select("product_id", "category_id")


def with_product_and_order(
    lines: DataFrame, products: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order lines to their orders and products, handling skew on either join key."""
    with_order = join_parents(lines, orders, "order_id", how)
    return join_parents(with_order, products, "product_id", how, like=lines)


def categorised_sales(shop: Shop) -> DataFrame:
    """Add order columns and ``category_id`` to lines whose order, product and category exist."""
    return with_product_and_order(shop.lines, categorised_products(shop), shop.orders)


def latest_order_date(orders: DataFrame) -> Column:
    """Return the latest order date, used as the as-of date to keep reports reproducible."""
    return orders.agg(F.max("order_date")).scalar()


def cancellations_per_month(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count ``total_orders`` and ``cancelled_orders`` per month, excluding unknown statuses."""
    counts = orders.groupBy(
        month_start("order_date").alias("month_start"), "status_id"
    ).count()
    cancelled = F.when(F.col("status") == CANCELLED, F.col("count")).otherwise(0)
    return (
        counts.join(statuses, "status_id")
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("total_orders"),
            F.sum(cancelled).alias("cancelled_orders"),
        )
    )


def cancel_rate() -> Column:
    return percentage(F.col("cancelled_orders"), F.col("total_orders")).alias(
        "cancel_rate_pct"
    )
