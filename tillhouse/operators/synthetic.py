"""Generate synthetic shop tables of any size. Each row is determined by the seed and its id."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import invented
from tillhouse.functions.draws import RandomDraws, uniform_int
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.ordering import (
    number_rows_without_shuffle,
    number_rows,
    running_sum,
    with_ordered_scans,
)

# Foreign key targets: a DataFrame with an ``id`` column, or a contiguous range of ids.
Parents = DataFrame | range

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 5_000_000


def id_range(spark: SparkSession, count: int) -> DataFrame:
    """Return ids 1 to ``count``, scaling the number of partitions to the row count."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(1, parallelism, math.ceil(count / _MAX_ROWS_PER_TASK))
    return spark.range(1, count + 1, numPartitions=num_partitions)


def build_lookup_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a lookup table that assigns ids to ``names`` in order, starting at 1."""
    return literal_frame(
        spark, enumerate(names, start=1), "id bigint, name string"
    ).coalesce(1)


def fan_out(parents: DataFrame, child_count: Column) -> DataFrame:
    """Repeat each row ``child_count`` times (possibly 0), numbering the copies in ``line_no``."""
    line_numbers = F.when(
        child_count > 0, F.sequence(F.lit(1), child_count.cast("int"))
    )
    return parents.withColumn("line_no", F.explode(line_numbers))


def assign_random_parent(
    df: DataFrame, parents: Parents, draw: Column, foreign_key: str
) -> DataFrame:
    """Sample a parent uniformly per row, adding its id as ``foreign_key`` and its other columns.

    Ids are sampled directly from a range. A DataFrame's ids may have gaps, so its rows are
    numbered and a row number is sampled instead.
    """
    parent_count = len(parents) if isinstance(parents, range) else parents.count()
    if parent_count == 0 and not df.isEmpty():
        raise ValueError(f"there are no rows to draw {foreign_key} from")
    if isinstance(parents, range):
        return df.withColumn(
            foreign_key, uniform_int(draw, parents.start, parents.stop - 1)
        )
    numbered = number_rows(
        parents.withColumnRenamed("id", foreign_key), [foreign_key], "_drawn"
    )
    df = df.withColumn("_drawn", uniform_int(draw, 1, parent_count))
    return df.join(numbered, "_drawn").drop("_drawn")


def customers(spark: SparkSession, count: int, seed: int) -> DataFrame:
    draws = RandomDraws(seed, "customers", "id")
    location = invented.location(draws)
    return id_range(spark, count).select(
        "id",
        invented.person_name(draws).alias("name"),
        invented.email_address(draws, F.col("id")).alias("email"),
        location["city"].alias("city"),
        location["country"].alias("country"),
        invented.trading_timestamp(draws).alias("created_at"),
    )


def products(
    spark: SparkSession, categories: Parents, count: int, seed: int
) -> DataFrame:
    draws = RandomDraws(seed, "products", "id")
    return assign_random_parent(
        id_range(spark, count), categories, draws("category"), "category_id"
    ).select(
        "id",
        invented.product_name(draws).alias("name"),
        "category_id",
        invented.list_price(draws).alias("price"),
    )


def orders(
    spark: SparkSession, customer_ids: Parents, count: int, seed: int
) -> DataFrame:
    draws = RandomDraws(seed, "orders", "id")
    return assign_random_parent(
        id_range(spark, count), customer_ids, draws("customer"), "customer_id"
    ).select(
        "id",
        "customer_id",
        invented.status_id(draws).alias("status_id"),
        to_utc_date(invented.trading_timestamp(draws)).alias("order_date"),
    )


def generate_line_keys(
    orders_df: DataFrame,
    seed: int,
    per_order: tuple[int, int] = invented.LINES_PER_ORDER,
) -> DataFrame:
    """Generate ``order_id`` and ``line_no`` keys for a random number of lines per order."""
    return fan_out(
        orders_df.select(F.col("id").alias("order_id")),
        _sample_line_count(seed, per_order),
    )


def order_items(orders_df: DataFrame, products_df: DataFrame, seed: int) -> DataFrame:
    """Generate lines for ``orders_df``, numbered by order id and priced from ``products_df``.

    Line ids come from a running sum of line counts, so only the order ids need sorting.
    """
    draws = _line_draws(seed)
    line_count = _sample_line_count(seed, invented.LINES_PER_ORDER)
    order_ids = orders_df.select(F.col("id").alias("order_id"))
    with_last_id = with_ordered_scans(
        order_ids, ["order_id"], last_id=running_sum(line_count)
    )
    line_keys = fan_out(with_last_id, line_count).withColumn(
        "id", F.col("last_id") - line_count + F.col("line_no")
    )
    prices = products_df.select("id", F.col("price").alias("unit_price"))
    return _finalize_order_items(
        assign_random_parent(line_keys, prices, draws("product"), "product_id"), draws
    )


def order_items_without_shuffle(
    spark: SparkSession,
    orders: int,
    products: int,
    per_order: tuple[int, int],
    seed: int,
) -> DataFrame:
    """Generate the same rows as :func:`order_items` for this module's orders and products.

    No shuffle is needed: orders are already sorted by id, and prices are recomputed from product ids.
    """
    draws = _line_draws(seed)
    line_keys = number_rows_without_shuffle(
        generate_line_keys(id_range(spark, orders), seed, per_order), "id"
    )
    lines = assign_random_parent(
        line_keys, range(1, products + 1), draws("product"), "product_id"
    )
    price = invented.list_price(RandomDraws(seed, "products", "product_id"))
    return _finalize_order_items(lines.withColumn("unit_price", price), draws)


def _sample_line_count(seed: int, per_order: tuple[int, int]) -> Column:
    return invented.line_count(RandomDraws(seed, "orders", "order_id"), per_order)


def _line_draws(seed: int) -> RandomDraws:
    return RandomDraws(seed, "order_items", "order_id", "line_no")


def _finalize_order_items(lines: DataFrame, draws: RandomDraws) -> DataFrame:
    quantity = invented.quantity(draws).alias("quantity")
    return lines.select("id", "order_id", "product_id", quantity, "unit_price")
