"""Customer analytics: profiles, RFM scores, cohort retention and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percentage, revenue, total
from tillhouse.functions.times import month_label, month_number, month_start
from tillhouse.operators import sales
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import all_of, union_all
from tillhouse.operators.joins import join_parents
from tillhouse.operators.ordering import with_quantile_scores
from tillhouse.sources.dataset import publish
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

# Accounts that match on all columns of any of these keys are treated as the same person.
_MATCH_KEYS = (["email"], ["name", "city"])


def customer_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish one profile per customer, including customers with no orders.

    Only non-cancelled orders with lines are counted. Orders are aggregated per customer and day
    before computing the gaps between them, which limits each window partition to one row per day.
    """
    shop = Shop(spark, source)
    orders = sales.non_cancelled_orders(shop)
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_stats = (
        orders.join(sales.order_values(shop.lines), "order_id")
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"), total("order_total").alias("spent"))
        .withColumn("gap", F.datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            total("spent").alias("total_spent"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max(F.coalesce("gap", F.when(F.col("orders") > 1, 0))).alias(
                "longest_gap_days"
            ),
        )
    )
    by_spend_desc = F.struct(-F.col("spent"), "category_id")
    top_categories = (
        sales.with_product_and_order(shop.lines, shop.products, orders)
        .groupBy("customer_id", "category_id")
        .agg(revenue().alias("spent"))
        .groupBy("customer_id")
        .agg(F.min_by("category_id", by_spend_desc).alias("top_category_id"))
    )
    profiles = (
        shop.customers.select("customer_id")
        .join(order_stats, "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .fillna(0, ["total_orders", "total_spent"])
    )
    return publish(profiles, "customer_summary", target)


def customer_rfm_scores(spark: SparkSession, source: str, levels: int = 5) -> DataFrame:
    """Score every buyer from 1 to ``levels`` on recency, frequency and spend; higher is better."""
    shop = Shop(spark, source)
    return with_quantile_scores(
        sales.compute_rfm_metrics(shop, sales.non_cancelled_orders(shop)),
        levels,
        recency_score=-F.col("recency_days"),
        frequency_score=F.col("total_orders"),
        spend_score=F.col("total_spent"),
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month.

    Both windows have at most one row per calendar month in each partition.
    """
    shop = Shop(spark, source)
    months_since = month_number("month") - month_number("cohort")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        sales.non_cancelled_orders(shop)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .join(shop.customers.select("customer_id"), "customer_id")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .select(
            month_label("cohort").alias("cohort"),
            months_since.alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            percentage(F.col("active_customers"), cohort_size).alias("retention_pct"),
        )
    )


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group likely duplicate accounts, using the minimum customer id as the group id.

    Accounts match on email, or on name and city, ignoring case and surrounding spaces. Each is
    linked only to the minimum id with the same match key, so a frequent key adds one edge per
    account rather than one per pair.
    """
    customers = Shop(spark, source).customers
    edges = union_all(_link_to_min_id(customers, columns) for columns in _MATCH_KEYS)
    members = connected_components(edges).toDF("customer_id", "group_id")
    sizes = stage(members.groupBy("group_id").agg(F.count("*").alias("group_size")))
    return join_parents(members, sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )


def _link_to_min_id(customers: DataFrame, columns: list[str]) -> DataFrame:
    normalized_columns = (F.lower(F.trim(column)).alias(column) for column in columns)
    accounts = customers.select("customer_id", *normalized_columns).filter(
        all_of(F.col(column) != "" for column in columns)
    )
    duplicate_keys = (
        accounts.groupBy(columns)
        .agg(F.min("customer_id").alias("smallest"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    return join_parents(accounts, duplicate_keys, columns).select(
        "customer_id", "smallest"
    )
