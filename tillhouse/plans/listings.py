"""Row-level extracts for support staff, mailing tools and other systems."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_TYPE, line_amount, to_money
from tillhouse.functions.times import format_iso_timestamp, month_label, to_utc_date
from tillhouse.operators import sales
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import join_parents
from tillhouse.schema import HOME_COUNTRY
from tillhouse.sources.shop import Shop


def customer_contacts(spark: SparkSession, source: str) -> DataFrame:
    """List each customer's contact details."""
    customers = Shop(spark, source).customers
    return customers.select(
        "customer_id", F.col("name").alias("customer_name"), "email", "city"
    )


def customers_at_home(
    spark: SparkSession, source: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """List customers whose country exactly matches ``country``."""
    customers = Shop(spark, source).customers
    return customers.filter(F.col("country") == country).select(
        "customer_id", "name", "city"
    )


def customers_abroad(
    spark: SparkSession, source: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """List customers whose country differs from ``country``."""
    customers = Shop(spark, source).customers
    return customers.filter(F.col("country") != country).select(
        "customer_id", "name", "country"
    )


def mail_recipients(spark: SparkSession, source: str) -> DataFrame:
    """Format each customer as a ``name <email>`` mailing list recipient."""
    recipient = F.concat("name", F.lit(" <"), "email", F.lit(">"))
    return Shop(spark, source).customers.select(
        "customer_id", recipient.alias("recipient")
    )


def lower_case_emails(spark: SparkSession, source: str) -> DataFrame:
    """Normalise customer emails to lowercase for matching against other systems."""
    return Shop(spark, source).customers.select(
        "customer_id", F.lower("email").alias("email")
    )


def signup_times_as_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each customer's sign-up timestamp as an ISO 8601 string in UTC."""
    customers = Shop(spark, source).customers
    return customers.select(
        "customer_id", format_iso_timestamp("created_at").alias("created_at")
    )


def signup_days(spark: SparkSession, source: str) -> DataFrame:
    """List each customer's sign-up date in UTC."""
    customers = Shop(spark, source).customers
    return customers.select(
        "customer_id", to_utc_date("created_at").alias("signup_date")
    )


def customer_activity(spark: SparkSession, source: str) -> DataFrame:
    """Union sign-ups and orders into an activity log without deduplicating same-day orders."""
    signups = signup_days(spark, source).withColumnRenamed("signup_date", "day")
    orders = Shop(spark, source).orders.select(
        "customer_id", F.col("order_date").alias("day")
    )
    return union_with_label({"signup": signups, "order": orders}, "activity")


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    """List each customer's orders with their email address."""
    shop = Shop(spark, source)
    history = join_parents(shop.orders, shop.customers, "customer_id")
    return history.select("customer_id", "email", "order_id", "order_date")


def customer_purchases(spark: SparkSession, source: str) -> DataFrame:
    """List order lines with their customer and order status."""
    shop = Shop(spark, source)
    orders = join_parents(shop.orders, shop.customers, "customer_id")
    return (
        join_parents(shop.lines, orders, "order_id")
        .join(shop.statuses, "status_id")
        .select(
            "line_id",
            "customer_id",
            "country",
            "order_id",
            "status",
            "product_id",
            "quantity",
        )
    )


def orders_with_status(spark: SparkSession, source: str) -> DataFrame:
    """List orders with their status name."""
    shop = Shop(spark, source)
    return shop.orders.join(shop.statuses, "status_id").select(
        "order_id", "order_date", "status"
    )


def orders_with_value(spark: SparkSession, source: str) -> DataFrame:
    """List orders with their total value, excluding orders without lines."""
    shop = Shop(spark, source)
    return shop.orders.join(sales.order_values(shop.lines), "order_id")


def orders_oldest_first(spark: SparkSession, source: str) -> DataFrame:
    """List all orders sorted by date, then by id."""
    return Shop(spark, source).orders.orderBy("order_date", "order_id")


def order_months(spark: SparkSession, source: str) -> DataFrame:
    """List the accounting month of every order."""
    return Shop(spark, source).orders.select(
        "order_id", month_label("order_date").alias("month")
    )


def line_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Calculate the amount of each order line."""
    amount = line_amount().cast(AMOUNT_TYPE).alias("line_amount")
    return Shop(spark, source).lines.select("line_id", "order_id", amount)


def line_returns(spark: SparkSession, source: str) -> DataFrame:
    """List returned units per order line; the value is null unless the quantity is negative."""
    returned_units = F.when(F.col("quantity") < 0, -F.col("quantity").cast("long"))
    return Shop(spark, source).lines.select(
        "line_id", returned_units.alias("returned_units")
    )


def lines_with_product(spark: SparkSession, source: str) -> DataFrame:
    """List order lines with the product name, unit price paid and current list price."""
    shop = Shop(spark, source)
    return join_parents(shop.lines, shop.products, "product_id").select(
        "line_id",
        "product_id",
        "product_name",
        "unit_price",
        F.col("price").alias("list_price"),
    )


def converted_prices(
    spark: SparkSession, source: str, rate: float = 1.0842
) -> DataFrame:
    """Convert list prices at ``rate`` using exact decimals, rounding half cents away from zero."""
    converted = to_money(F.col("price") * F.lit(Decimal(str(rate)))).alias(
        "converted_price"
    )
    return Shop(spark, source).products.select("product_id", "price", converted)
