"""Estimates from mergeable sketches. Every row is read, but only sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators import sales
from tillhouse.operators.baskets import explode_subsets
from tillhouse.operators.frames import build_date_spine, union_with_label
from tillhouse.operators.joins import join_parents
from tillhouse.operators.statistics import SKETCH_BITS, estimated_statistics, hot_keys
from tillhouse.schema import SHOP, SHOP_TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import stage

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Amounts below this have at most 15 significant digits, so they round-trip through a double.
_EXACT_DOUBLE_LIMIT = 10**13


def approx_table_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's distinct count, for planning on very large datasets."""
    shop = Shop(spark, source)
    return union_with_label({name: estimated_statistics(shop[name]) for name in SHOP})


def approx_hot_keys(
    spark: SparkSession, source: str, share: float = 0.0075
) -> DataFrame:
    """Find foreign key values that account for at least ``share`` of their table's rows."""
    shop = Shop(spark, source)
    fk_columns = {
        table.name: [key.column for key in table.foreign_keys]
        for table in SHOP_TABLES
        if table.foreign_keys
    }
    results = map_concurrently(
        spark, lambda name: hot_keys(shop[name], fk_columns[name], share), fk_columns
    )
    return union_with_label(dict(zip(fk_columns, results)))


def approx_rolling_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 30 and 365 days for each date."""
    orders = Shop(spark, source).orders.withColumnRenamed("order_date", "sales_date")
    daily_sketches = stage(
        orders.unionByName(
            build_date_spine(orders, "sales_date"), allowMissingColumns=True
        )
        .groupBy("sales_date")
        .agg(
            F.count("customer_id").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "day_no", F.datediff("sales_date", orders.agg(F.min("sales_date")).scalar())
        )
    )
    # An unpartitioned window is safe here: it holds only one count per calendar day.
    orders_30d = F.sum("orders").over(Window.orderBy("sales_date").rowsBetween(-29, 0))
    return (
        daily_sketches.select("sales_date", orders_30d.alias("orders_30d"))
        .join(_rolling_distinct(daily_sketches, 30, "buyers_30d"), "sales_date")
        .join(_rolling_distinct(daily_sketches, 365, "buyers_365d"), "sales_date")
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of order values per country."""
    shop = Shop(spark, source)
    order_totals = (
        join_parents(
            shop.orders, shop.customers.select("customer_id", "country"), "customer_id"
        )
        .join(sales.order_values(shop.lines), "order_id")
        .select("country", "order_total")
    )
    total_as_double = F.col("order_total").cast("double")
    quantiles = F.percentile_approx(
        total_as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    country_stats = stage(
        order_totals.groupBy("country").agg(
            F.count("*").alias("orders_count"), quantiles.alias("marks")
        )
    )
    quantile_columns = {name: F.col("marks")[i] for i, name in enumerate(_QUANTILES)}
    if country_stats.filter(
        F.exists("marks", lambda x: F.abs(x) >= _EXACT_DOUBLE_LIMIT)
    ).isEmpty():
        amounts = (
            quantile.cast("decimal(38,2)").alias(name)
            for name, quantile in quantile_columns.items()
        )
        return country_stats.select("country", "orders_count", *amounts)

    # The sketch uses doubles, which lose precision on large amounts, so look up the exact totals.
    amounts = (
        F.min(F.when(total_as_double == quantile, F.col("order_total"))).alias(name)
        for name, quantile in quantile_columns.items()
    )
    return (
        order_totals.join(country_stats, "country")
        .groupBy("country", "orders_count")
        .agg(*amounts)
    )


def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of categories, for cross-selling.

    Pairs are built from one sketch per category, which avoids a self-join on customer-level rows.
    """
    buyer_sketches = stage(
        sales.categorised_sales(Shop(spark, source))
        .groupBy("category_id")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    category_ids = buyer_sketches.agg(
        F.sort_array(F.collect_list("category_id")).alias("ids")
    )
    return (
        explode_subsets(category_ids, "ids", 2)
        .toDF("category_a", "category_b")
        .join(buyer_sketches.toDF("category_a", "a"), "category_a")
        .join(buyer_sketches.toDF("category_b", "b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("buyers_either"),
            F.least(intersection_size, union_size).alias("buyers_both"),
        )
    )


def _rolling_distinct(
    daily_sketches: DataFrame, window_days: int, output_column: str
) -> DataFrame:
    """Estimate a rolling distinct count by merging the HLL sketches of the last ``window_days``.

    Dates are split into blocks of ``window_days`` from the first day, so every window is a suffix
    of one block plus a prefix of the next. This takes two cumulative unions per block instead of
    ``window_days`` unions per day.
    """
    block_window = Window.partitionBy(F.floor(F.col("day_no") / window_days))
    prefix_union = F.hll_union_agg("sketch").over(block_window.orderBy("sales_date"))
    suffix_union = F.hll_union_agg("sketch").over(
        block_window.orderBy(F.desc("sales_date"))
    )
    prefixes = daily_sketches.select("sales_date", prefix_union.alias("late"))
    suffixes = daily_sketches.select(
        F.date_add("sales_date", window_days - 1).alias("sales_date"),
        suffix_union.alias("early"),
    )
    merged_sketch = F.coalesce(F.hll_union("early", "late"), "late")
    return prefixes.join(suffixes, "sales_date", "left").select(
        "sales_date", F.hll_sketch_estimate(merged_sketch).alias(output_column)
    )
