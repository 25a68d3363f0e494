"""Deterministic synthetic values for the rows of a real dataset.

Each job preserves a table's ids and regenerates selected attributes with the synthetic data
generators. Join the results back on id to mask personal data or reshape a copy for load tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import invented
from tillhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tillhouse.operators import synthetic
from tillhouse.operators.pricing import stamp_prices
from tillhouse.sources.shop import Shop


def customer_draws(
    spark: SparkSession, source: str, label: str = "holdout", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded random value in [0, 1) per customer for experiment group assignment."""
    random_value = RandomDraws(seed, "customers", "id")(label)
    return Shop(spark, source)["customers"].select("id", random_value.alias("draw"))


def stand_in_identities(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic name and a matching, unique email address for each customer."""
    rng = RandomDraws(seed, "customers", "id")
    return Shop(spark, source)["customers"].select(
        "id",
        invented.person_name(rng).alias("name"),
        invented.email_address(rng, F.col("id")).alias("email"),
    )


def stand_in_cities(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a uniformly sampled domestic city."""
    city = invented.domestic_city(RandomDraws(seed, "customers", "id"))
    return Shop(spark, source)["customers"].select("id", city.alias("city"))


def stand_in_locations(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a random city and country, either both domestic or both foreign."""
    location = invented.location(RandomDraws(seed, "customers", "id"))
    return (
        Shop(spark, source)["customers"].withColumn("at", location).select("id", "at.*")
    )


def stand_in_signup_times(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customer sign-up timestamps uniformly distributed over the trading period."""
    created_at = invented.trading_timestamp(RandomDraws(seed, "customers", "id"))
    return Shop(spark, source)["customers"].select("id", created_at.alias("created_at"))


def stand_in_prices(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a list price for each product from a right-skewed distribution."""
    price = invented.list_price(RandomDraws(seed, "products", "id"))
    return Shop(spark, source)["products"].select("id", price.alias("price"))


def stand_in_statuses(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a status for each order from the default status distribution."""
    status_id = invented.status_id(RandomDraws(seed, "orders", "id"))
    return Shop(spark, source)["orders"].select("id", status_id.alias("status_id"))


def stand_in_line_slots(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate two to four numbered line keys for each order."""
    return synthetic.generate_line_keys(Shop(spark, source)["orders"], seed)


def stand_in_quantities(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a random quantity from one to five for each order line."""
    quantity = invented.quantity(RandomDraws(seed, "order_items", "id"))
    return Shop(spark, source)["order_items"].select("id", quantity.alias("quantity"))


def lines_at_list_price(spark: SparkSession, source: str) -> DataFrame:
    """Reprice each order line at the current list price to mask discounts."""
    shop = Shop(spark, source)
    return stamp_prices(shop.lines, shop.products).select(shop.lines.columns)
