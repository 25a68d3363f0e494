"""Purchasing and warehouse reports: best sellers, ABC analysis, idle products and pick lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_TYPE, revenue
from tillhouse.functions.times import quarter_label
from tillhouse.operators import sales
from tillhouse.operators.frames import top_per_group
from tillhouse.operators.joins import join_parents
from tillhouse.operators.ordering import row_number, running_sum, with_ordered_scans
from tillhouse.schema import NEW
from tillhouse.sources.shop import Shop


def top_products_per_category(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by units sold per category and quarter."""
    shop = Shop(spark, source)
    quarter = F.trunc("order_date", "quarter").alias("quarter")
    product_sales = sales.sales_by(
        sales.categorised_sales(shop), "category_id", quarter, "product_id"
    )
    order_by = [F.desc("units_sold"), "product_id"]
    return (
        top_per_group(product_sales, ["category_id", "quarter"], order_by, count)
        .join(shop.products.select("product_id", "product_name"), "product_id")
        .select(
            "category_id",
            quarter_label("quarter").alias("quarter"),
            "place",
            "product_id",
            "product_name",
            "units_sold",
            "revenue",
        )
    )


def product_abc_classes(
    spark: SparkSession, source: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of total
    revenue, in class B if they account for less than ``b_percent``, and otherwise in class C.
    """
    shop = Shop(spark, source)
    product_revenue = (
        shop.lines.groupBy("product_id")
        .agg(revenue().alias("revenue"))
        .filter(F.col("revenue") > 0)
        .join(shop.products.select("product_id"), "product_id")
    )
    ranked = with_ordered_scans(
        product_revenue,
        [F.desc("revenue"), "product_id"],
        place=row_number(),
        running_revenue=running_sum("revenue"),
    )
    total_revenue = F.col("whole")
    scaled_preceding_revenue = 100 * (F.col("running_revenue") - F.col("revenue"))
    abc_class = (
        F.when(scaled_preceding_revenue < a_percent * total_revenue, "A")
        .when(scaled_preceding_revenue < b_percent * total_revenue, "B")
        .otherwise("C")
    )
    return ranked.withColumn("whole", ranked.agg(F.sum("revenue")).scalar()).select(
        "product_id",
        "revenue",
        "place",
        F.col("running_revenue").cast(AMOUNT_TYPE),
        abc_class.alias("abc_class"),
    )


def idle_products(spark: SparkSession, source: str, idle_days: int = 180) -> DataFrame:
    """List products that were never ordered or last ordered at least ``idle_days`` days ago."""
    shop = Shop(spark, source)
    last_order_dates = (
        join_parents(shop.lines, shop.orders, "order_id")
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_ordered"))
    )
    return (
        shop.products.withColumnRenamed("product_name", "name")
        .join(last_order_dates, "product_id", "left")
        .withColumn(
            "idle_days",
            F.datediff(sales.latest_order_date(shop.orders), "last_ordered"),
        )
        .filter(F.col("last_ordered").isNull() | (F.col("idle_days") >= idle_days))
    )


def pending_pick_list(spark: SparkSession, source: str, status: str = NEW) -> DataFrame:
    """Build a pick list for pending orders, with the units needed and oldest order per product."""
    shop = Shop(spark, source)
    return (
        join_parents(shop.lines, sales.read_orders_by_status(shop, status), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("orders_count"),
            F.min(F.struct("order_date", "order_id")).alias("oldest"),
        )
        .join(shop.products, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "units",
            "orders_count",
            F.col("oldest.order_id").alias("oldest_order_id"),
            F.col("oldest.order_date").alias("oldest_order_date"),
        )
    )
