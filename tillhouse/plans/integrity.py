"""Data quality checks for constraint violations in the shop tables and incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import constraints
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.schema import CUSTOMERS, SHOP, SHOP_TABLES
from tillhouse.sources.shop import Shop, read_feed

# Columns in each feed that map to a NOT NULL column in the target table.
_REQUIRED_IN_FEEDS = {
    "incoming_customers": ["name", "email", "city", "country", "created_at"],
    "incoming_lines": ["id", "order_id", "product_id", "quantity", "unit_price"],
    "order_changes": ["order_id", "customer_id", "status_id", "order_date"],
    "price_changes": ["price"],
}


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate or null primary keys in each table, including incoming order lines."""
    shop = Shop(spark, source)
    ids = {name: shop[name].select("id") for name in SHOP}
    incoming_ids = read_feed(spark, source, "incoming_lines").select("id")
    ids["order_items"] = ids["order_items"].union(incoming_ids)
    return union_with_label(
        {name: constraints.broken_keys(df) for name, df in ids.items()}
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each required feed column after applying defaults."""
    feeds = {name: read_feed(spark, source, name) for name in _REQUIRED_IN_FEEDS}
    feeds["incoming_customers"] = constraints.fill_defaults(
        feeds["incoming_customers"], CUSTOMERS
    )
    return union_with_label(
        {
            name: constraints.count_nulls(feeds[name], columns)
            for name, columns in _REQUIRED_IN_FEEDS.items()
        }
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate values in unique columns, including incoming customers."""
    shop = Shop(spark, source)
    values = {
        (table.name, column): shop[table.name].select(column)
        for table in SHOP_TABLES
        for column in table.unique
    }
    incoming_emails = read_feed(spark, source, "incoming_customers").select("email")
    values["customers", "email"] = values["customers", "email"].union(incoming_emails)
    return union_all(
        constraints.find_duplicate_values(df, column).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("repeated_value"),
            "occurrences",
        )
        for (name, column), df in values.items()
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find orphan records, returning one row per child row and violated foreign key."""
    shop = Shop(spark, source)
    return constraints.find_orphans(shop, sizes=constraints.count_table_rows(shop))
