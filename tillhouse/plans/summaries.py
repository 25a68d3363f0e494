"""Common counts and totals, each computed with a single group-by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import percentage, revenue, rounded_ratio
from tillhouse.functions.times import month_label, to_utc_date
from tillhouse.operators import sales
from tillhouse.schema import CANCELLED
from tillhouse.sources.shop import Shop


def orders_per_status(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per status id, including ids missing from the status table."""
    return (
        Shop(spark, source)
        .orders.groupBy("status_id")
        .agg(F.count("*").alias("orders_count"))
    )


def status_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each status id's percentage of all orders."""
    total_orders = Shop(spark, source).orders.agg(F.count("*")).scalar()
    share = percentage(F.col("orders_count"), F.col("all_orders")).alias("share_pct")
    counts = orders_per_status(spark, source).withColumn("all_orders", total_orders)
    return counts.select("status_id", share)


def status_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct customers and order dates per status id."""
    return (
        Shop(spark, source)
        .orders.groupBy("status_id")
        .agg(
            F.count_distinct("customer_id").alias("customers_count"),
            F.count_distinct("order_date").alias("days_count"),
        )
    )


def order_value_per_status(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average order value per status id, excluding orders without lines."""
    shop = Shop(spark, source)
    avg_order_value = rounded_ratio(F.sum("order_total"), F.count("*"))
    orders_with_totals = shop.orders.join(sales.order_values(shop.lines), "order_id")
    return orders_with_totals.groupBy("status_id").agg(
        avg_order_value.alias("avg_order_value")
    )


def largest_orders(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Return the top ``count`` orders by order total."""
    order_totals = sales.order_values(Shop(spark, source).lines)
    return order_totals.orderBy(F.desc("order_total"), "order_id").limit(count)


def units_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Sum units sold per product id."""
    lines = Shop(spark, source).lines
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))


def revenue_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Sum revenue per product id."""
    return (
        Shop(spark, source).lines.groupBy("product_id").agg(revenue().alias("revenue"))
    )


def product_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count order lines and distinct orders per product id."""
    return (
        Shop(spark, source)
        .lines.groupBy("product_id")
        .agg(
            F.count("*").alias("lines_count"),
            F.count_distinct("order_id").alias("orders_count"),
        )
    )


def average_price_paid(spark: SparkSession, source: str) -> DataFrame:
    """Average the unit price over each product's lines, rounded half away from zero to cents."""
    avg_price = rounded_ratio(F.sum("unit_price"), F.count("*"))
    return (
        Shop(spark, source)
        .lines.groupBy("product_id")
        .agg(avg_price.alias("avg_price"))
    )


def products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Count products per category id and include the category name."""
    shop = Shop(spark, source)
    counts = shop.products.groupBy("category_id").agg(
        F.count("*").alias("products_count")
    )
    return shop.categories.join(counts, "category_id")


def repeat_customers(
    spark: SparkSession, source: str, min_orders: int = 10
) -> DataFrame:
    """Find the customer ids with at least ``min_orders`` orders in any status."""
    orders = Shop(spark, source).orders
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders_count"))
    return counts.filter(F.col("orders_count") >= min_orders)


def cancellations_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Count total and cancelled orders per customer id, excluding unknown statuses."""
    shop = Shop(spark, source)
    cancelled_count = F.count_if(F.col("status") == CANCELLED)
    return (
        shop.orders.join(shop.statuses, "status_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders_count"),
            cancelled_count.alias("cancelled_orders"),
        )
    )


def customers_per_city(spark: SparkSession, source: str) -> DataFrame:
    """Count customers per country and city."""
    customers = Shop(spark, source).customers
    return customers.groupBy("country", "city").agg(
        F.count("*").alias("customers_count")
    )


def countries_by_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count customers per country, sorted by count in descending order."""
    customers = Shop(spark, source).customers
    counts = customers.groupBy("country").agg(F.count("*").alias("customers_count"))
    return counts.orderBy(F.desc("customers_count"), "country")


def signups_per_month(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers who signed up in each UTC month."""
    month = month_label(to_utc_date("created_at")).alias("month")
    return (
        Shop(spark, source).customers.groupBy(month).agg(F.count("*").alias("signups"))
    )
