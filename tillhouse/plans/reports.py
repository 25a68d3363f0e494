"""The shop's recurring business reports.

Where possible, order lines are pre-aggregated by product or order before joining. No join uses a
broadcast hint: Spark chooses a broadcast join when its size statistics show that one side is
small, and otherwise hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_TYPE, revenue, rounded_ratio, total
from tillhouse.functions.times import month_label
from tillhouse.operators import sales
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import join_parents
from tillhouse.schema import NEW, SHOP
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop


def pending_orders(spark: SparkSession, source: str, status: str = NEW) -> DataFrame:
    """List pending orders with customer contact details, oldest first."""
    shop = Shop(spark, source)
    pending_df = sales.read_orders_by_status(shop, status)
    return sales.with_contacts(pending_df, shop).orderBy("order_date", "order_id")


def category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, units and revenue per category, highest revenue first.

    Includes cancelled orders. An order is counted once for each category in which it has lines.
    """
    shop = Shop(spark, source)
    return (
        join_parents(shop.lines, shop.products, "product_id")
        .groupBy("category_id")
        .agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.sum("quantity").alias("units_sold"),
            revenue().alias("revenue"),
        )
        .join(shop.categories, "category_id")
        .select("category_id", "category", "orders_count", "units_sold", "revenue")
        .orderBy(F.desc("revenue"), "category_id")
    )


def top_products(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top products by units sold, with their category and revenue."""
    shop = Shop(spark, source)
    return (
        sales.sales_by(shop.lines, "product_id")
        .join(shop.products, "product_id")
        .join(shop.categories, "category_id")
        .select("product_id", "product_name", "category", "units_sold", "revenue")
        .orderBy(F.desc("units_sold"), "product_id")
        .limit(count)
    )


def loyal_customers(
    spark: SparkSession, source: str, min_orders: int = 10, count: int = 20
) -> DataFrame:
    """Return the top customers by total spend among those with at least ``min_orders`` orders.

    Cancelled orders and orders without lines are excluded from both order count and spend.
    """
    shop = Shop(spark, source)
    return (
        sales.spend_per_customer(sales.non_cancelled_orders(shop), shop.lines)
        .filter(F.col("total_orders") >= min_orders)
        .join(shop.customers, "customer_id")
        .select("customer_id", "name", "email", "city", "total_orders", "total_spent")
        .orderBy(F.desc("total_spent"), "customer_id")
        .limit(count)
    )


def monthly_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Report the percentage of orders cancelled for each month that has orders."""
    shop = Shop(spark, source)
    return (
        sales.cancellations_per_month(shop.orders, shop.statuses)
        .orderBy("month_start")
        .select(
            month_label("month_start").alias("month"),
            "total_orders",
            "cancelled_orders",
            sales.cancel_rate(),
        )
    )


def country_order_value(spark: SparkSession, source: str) -> DataFrame:
    """Report buyer count, order count and average order value per country, most orders first.

    Includes orders in any status, but excludes orders without lines.
    """
    shop = Shop(spark, source)
    return (
        sales.spend_per_customer(shop.orders, shop.lines)
        .join(shop.customers, "customer_id")
        .groupBy("country")
        .agg(
            F.count("*").alias("customers_count"),
            F.sum("total_orders").alias("orders_count"),
            rounded_ratio(F.sum("total_spent"), F.sum("total_orders")).alias(
                "avg_order_value"
            ),
        )
        .orderBy(F.desc("orders_count"), "country")
    )


def top_products_by_units(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Return the top products by units as a post-load check, even if their category is missing."""
    shop = Shop(spark, source)
    return (
        shop.lines.groupBy("product_id")
        .agg(F.sum("quantity").alias("total_qty"))
        .join(shop.products, "product_id")
        .select("product_id", F.col("product_name").alias("name"), "total_qty")
        .orderBy(F.desc("total_qty"), "product_id")
        .limit(count)
    )


def table_row_counts(
    spark: SparkSession, source: str, tables: Sequence[str] = tuple(SHOP)
) -> DataFrame:
    """Return the row count of each table."""
    shop = Shop(spark, source)
    counts = union_with_label(
        {name: shop[name].agg(F.count("*").alias("row_count")) for name in tables}
    )
    return counts.orderBy(F.array_position(F.lit(list(tables)), F.col("table_name")))


# Maps each published report to the column summed for its control total.
_REPORT_CONTROL_COLUMNS = {
    pending_orders: "order_id",
    category_sales: "revenue",
    top_products: "revenue",
    loyal_customers: "total_spent",
    monthly_cancellations: "cancel_rate_pct",
    country_order_value: "avg_order_value",
}


def publish_reports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the six business reports and publish them together as tables at ``target``.

    Returns each published report's row count and a control total for reconciliation.
    """
    dataset = Dataset(spark, target)
    dataset.replace_all(
        {report.__name__: report(spark, source) for report in _REPORT_CONTROL_COLUMNS}
    )
    dataset.commit()
    summaries = {
        report.__name__: dataset[report.__name__].agg(
            F.count("*").alias("row_count"),
            total(F.col(column).cast(AMOUNT_TYPE)).alias("control_total"),
        )
        for report, column in _REPORT_CONTROL_COLUMNS.items()
    }
    return union_with_label(summaries, "report")
