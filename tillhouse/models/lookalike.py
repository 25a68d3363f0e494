"""Generate a synthetic shop of any size that mimics a real one but contains no real customers.

Generation uses only the source shop's profile. It preserves the relationships that reports depend
on: customer and product skew, seasonality, status by order age and destination, prices by
category, and buyers' category affinity.
"""

from __future__ import annotations

import math
from dataclasses import asdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import invented
from tillhouse.functions.draws import DEFAULT_SEED, RandomDraws, mixture, uniform_choice
from tillhouse.functions.literals import array_literal
from tillhouse.functions.money import from_cents, zero_if_null
from tillhouse.models.shop_profile import (
    ShopProfile,
    count_customers_by_location,
    build_profile,
    same_category_rate,
    status_context,
)
from tillhouse.operators import sales, synthetic
from tillhouse.operators.constraints import require_no_orphans
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.joins import join_parents
from tillhouse.operators.ordering import number_rows, running_sum, with_ordered_scans
from tillhouse.schema import CANCELLED, HOME_COUNTRY
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

_NUMBERS = "array<double>"
_NUMBER_LISTS = "array<array<double>>"
_COMPARISON_SCHEMA = "measure string, source_value double, lookalike_value double"
_MAX_CENTS = 10**12 - 1
_SAMPLING_BUCKET_SIZE = 256


def gen_lookalike_dataset(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scale: float = 1.0,
    min_group: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile the source and write a synthetic dataset ``scale`` times its size to ``target``.

    Also stores the profile and location counts. Returns summary metrics of both shops side by side.
    """
    shop = Shop(spark, source)
    dataset = Dataset.replacing(spark, target)
    profile = build_profile(shop, min_group)
    write_lookalike(
        dataset, profile, count_customers_by_location(shop, min_group), scale, seed
    )
    source_metrics, lookalike_metrics = map_concurrently(
        spark, _compute_summary_metrics, [shop, Shop(spark, dataset.root)]
    )
    comparison_rows = [
        (metric, source_metrics[metric], lookalike_metrics[metric])
        for metric in source_metrics
    ]
    return literal_frame(spark, comparison_rows, _COMPARISON_SCHEMA)


def write_lookalike(
    dataset: Dataset,
    profile: ShopProfile,
    locations: DataFrame,
    scale: float,
    seed: int,
) -> None:
    """Generate, validate and commit the six tables using only a profile and its location counts."""
    spark = dataset.spark
    dataset.replace("profile_places", locations)
    category_sizes = [
        math.ceil(count * scale) for count in profile.products_by_category
    ]
    customers = _sample_customer_locations(
        dataset["profile_places"], profile, round(profile.customers * scale), seed
    )
    dataset.replace_all(
        {
            "categories": synthetic.build_lookup_table(spark, profile.categories),
            "order_statuses": synthetic.build_lookup_table(spark, profile.statuses),
            "products": _generate_products(spark, profile, category_sizes, seed),
            "orders": _orders(customers, profile, seed),
        }
    )
    dataset.replace_all(
        {
            "customers": _generate_customers(
                customers, dataset["orders"], profile, seed
            ),
            "order_items": _generate_order_items(
                dataset, profile, category_sizes, seed
            ),
        }
    )
    require_no_orphans(dataset)
    dataset.notes.update(ready=True, seed=seed, profile=asdict(profile))
    dataset.commit()


def _sample_empirical(
    quantiles: list[float], draw: Column, otherwise: float = 0.0
) -> Column:
    return F.coalesce(
        uniform_choice(draw, array_literal(quantiles, _NUMBERS)), F.lit(otherwise)
    )


def _interpolate_quantiles(quantiles: Column, draw: Column) -> Column:
    """Linearly interpolate sorted quantiles so that values between them can also be sampled."""
    position = draw * (F.size(quantiles) - 1)
    lower_index = F.floor(position).cast("int")
    low = F.get(quantiles, lower_index)
    high = F.get(quantiles, lower_index + 1)
    return low + (position - lower_index) * (high - low)


def _lookup_by_category(values: list, data_type: str) -> Column:
    return F.get(
        array_literal(values, data_type), (F.col("category_id") - 1).cast("int")
    )


def _sample_customer_locations(
    locations: DataFrame, profile: ShopProfile, num_customers: int, seed: int
) -> DataFrame:
    """Generate base customer rows, sampling locations weighted by their source customer counts."""
    draws = RandomDraws(seed, "customers", "id")
    sample_index = F.col("ticket")
    range_end = F.col("tickets") - 1
    range_start = F.col("tickets") - F.col("customers")
    buckets = F.sequence(
        F.floor(range_start / _SAMPLING_BUCKET_SIZE),
        F.floor(range_end / _SAMPLING_BUCKET_SIZE),
    )
    locations = with_ordered_scans(
        locations, ["country", "city"], tickets=running_sum("customers")
    )
    return stage(
        synthetic.id_range(locations.sparkSession, num_customers)
        .withColumn("ticket", F.floor(draws("place") * profile.customers))
        .withColumn("bucket", F.floor(sample_index / _SAMPLING_BUCKET_SIZE))
        .join(locations.withColumn("bucket", F.explode(buckets)), "bucket")
        .filter(sample_index.between(range_start, range_end))
        .select(
            "id",
            invented.person_name(draws).alias("name"),
            invented.email_address(draws, F.col("id")).alias("email"),
            F.coalesce("city", invented.town_name(draws)).alias("city"),
            F.coalesce("country", invented.foreign_country(draws)).alias("country"),
            _sample_empirical(profile.orders_per_customer, draws("orders")).alias(
                "orders"
            ),
        )
    )


def _generate_customers(
    customers: DataFrame, orders: DataFrame, profile: ShopProfile, seed: int
) -> DataFrame:
    """Add ``created_at``, no earlier than the profile's first signup day.

    For customers with orders, signup precedes the first order by a sampled lead time.
    """
    draws = RandomDraws(seed, "customers", "id")
    first_orders = (
        orders.groupBy("customer_id").agg(F.min("order_date")).toDF("id", "first")
    )
    buyer_signup_day = F.unix_date("first") - _sample_empirical(
        profile.days_to_first_order, draws("lead")
    )
    signup_day = F.coalesce(
        buyer_signup_day,
        _sample_empirical(profile.signup_days, draws("day"), profile.last_day),
    )
    signup_day = F.greatest(
        signup_day, F.lit(min(profile.signup_days, default=profile.last_day))
    )
    created_at = F.timestamp_millis(F.floor((signup_day + draws("time")) * 86_400_000))
    return customers.join(first_orders, "id", "left").withColumn(
        "created_at", created_at
    )


def _product_id_offset(category_sizes: list[int]) -> Column:
    """Return the offset of the category's contiguous product ID range, ordered best seller first."""
    return _lookup_by_category([0, *accumulate(category_sizes)], "array<bigint>")


def _scaled_price(price: Column, factor: Column) -> Column:
    cents = F.floor(100 * price.cast("double") * factor + 0.5)
    return from_cents(F.greatest(F.least(cents, F.lit(_MAX_CENTS)), F.lit(-_MAX_CENTS)))


def _generate_products(
    spark: SparkSession, profile: ShopProfile, category_sizes: list[int], seed: int
) -> DataFrame:
    """Generate products priced close to source products of similar sales rank in their category."""
    draws = RandomDraws(seed, "products", "id")
    category_id = sum(
        (
            (F.col("id") > last_id).cast("long")
            for last_id in accumulate(category_sizes)
        ),
        F.lit(1),
    )
    relative_rank = (
        F.col("id") - _product_id_offset(category_sizes) - 0.5
    ) / _lookup_by_category(category_sizes, "array<bigint>")
    base_price = uniform_choice(
        relative_rank, _lookup_by_category(profile.prices_by_category, _NUMBER_LISTS)
    )
    return (
        synthetic.id_range(spark, sum(category_sizes))
        .withColumn("category_id", category_id.cast("long"))
        .withColumn("name", invented.product_name(draws))
        .withColumn("price", _scaled_price(base_price, 0.9 + 0.2 * draws("price")))
    )


def _orders(customers: DataFrame, profile: ShopProfile, seed: int) -> DataFrame:
    draws = RandomDraws(seed, "orders", "customer_id", "line_no")
    order_day = F.round(
        _interpolate_quantiles(
            array_literal(profile.order_days, _NUMBERS), draws("day")
        )
    )
    statuses = array_literal(profile.status_by_situation, "array<array<bigint>>")
    status_id = uniform_choice(
        draws("status"), F.get(statuses, status_context(profile.last_day))
    )
    orders = (
        synthetic.fan_out(
            customers.withColumnRenamed("id", "customer_id"), F.col("orders")
        )
        .withColumn("day", F.coalesce(order_day, F.lit(profile.last_day)).cast("int"))
        .withColumn("order_date", F.date_from_unix_date("day"))
        .withColumn("status_id", F.coalesce(status_id, F.lit(1)))
        .select("customer_id", "line_no", "order_date", "status_id")
    )
    return number_rows(orders, ["order_date", "customer_id", "line_no"], "id")


def _generate_order_items(
    dataset: Dataset, profile: ShopProfile, category_sizes: list[int], seed: int
) -> DataFrame:
    draws = RandomDraws(seed, "order_items", "order_id", "line_no")
    order_sizes = profile.lines_per_order if profile.line_categories else []
    orders = dataset["orders"].select(F.col("id").alias("order_id"), "customer_id")
    order_lines = synthetic.fan_out(
        orders,
        _sample_empirical(
            order_sizes, RandomDraws(seed, "orders", "order_id")("lines")
        ),
    )

    categories = array_literal(profile.line_categories, "array<int>")
    preference_draw = RandomDraws(seed, "customers", "customer_id")("favourite")
    category_draw = mixture(
        draws("loyal"), profile.loyalty, preference_draw, draws("category")
    )
    popularity = _lookup_by_category(profile.popularity_by_category, _NUMBER_LISTS)
    relative_rank = zero_if_null(_interpolate_quantiles(popularity, draws("product")))
    product_id = (
        _product_id_offset(category_sizes)
        + 1
        + F.floor(relative_rank * _lookup_by_category(category_sizes, "array<bigint>"))
    )
    price_ratio = _sample_empirical(profile.price_ratios, draws("price"), otherwise=1.0)
    prices = dataset["products"].select(F.col("id").alias("product_id"), "price")
    return (
        number_rows(order_lines, ["order_id", "line_no"], "id")
        .withColumn("category_id", uniform_choice(category_draw, categories))
        .withColumn("product_id", product_id)
        .transform(join_parents, prices, "product_id", "left")
        .withColumn(
            "quantity",
            _sample_empirical(profile.quantities, draws("quantity"), 1.0).cast("int"),
        )
        .withColumn("unit_price", _scaled_price(F.col("price"), price_ratio))
    )


def _compute_summary_metrics(shop: Shop) -> dict[str, float | None]:
    """Compute a shop's row counts and purchasing metrics."""

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    def approx_median(column: str) -> Column:
        return F.percentile_approx(column, 0.5, 1_000)

    def collect_metrics(summary: DataFrame) -> dict:
        return (
            summary.select([summary[c].cast("double") for c in summary.columns])
            .first()
            .asDict()
        )

    count = F.count("*")
    summaries = [
        shop.customers.agg(
            count.alias("customers"),
            fraction_where(F.col("country") == HOME_COUNTRY).alias("home_share"),
        ),
        shop.products.agg(
            count.alias("products"), approx_median("price").alias("median_price")
        ),
        shop.orders.join(shop.statuses, "status_id").agg(
            count.alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            fraction_where(F.col("status") == CANCELLED).alias("cancelled_share"),
            fraction_where(F.month("order_date") == 12).alias("december_share"),
        ),
        shop.lines.agg(count.alias("lines"), F.avg("quantity").alias("units_per_line")),
        sales.order_values(shop.lines).agg(
            approx_median("order_total").alias("median_order_value")
        ),
        same_category_rate(sales.categorised_sales(shop)),
    ]
    rows = map_concurrently(shop.spark, collect_metrics, summaries)
    return {name: value for row in rows for name, value in row.items()}
