"""Sales time series, plus order-level and line-level fact tables for analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    AMOUNT_TYPE,
    line_amount,
    zero_if_null,
    percentage,
    revenue,
    total,
)
from tillhouse.functions.times import (
    month_label,
    month_number,
    month_start,
    quarter_label,
    year_label,
)
from tillhouse.operators import sales
from tillhouse.operators.frames import build_date_spine, latest_per_key
from tillhouse.operators.joins import join_parents
from tillhouse.plans.order_flow import APPLIED_EVENTS
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import DELETED, Dataset, publish
from tillhouse.sources.maintenance import open_for_update
from tillhouse.sources.shop import Shop, read_feed
from tillhouse.sources.workspace import stage

_SUMMARY = "monthly_sales"
_LEDGER = "monthly_sales_orders"
_SUMMARY_KEY = ["month", "status_id"]


def order_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each order's line count, product count, units and total (0 if it has no lines)."""
    shop = Shop(spark, source)
    metrics = shop.lines.groupBy("order_id").agg(
        F.count("*").alias("lines_count"),
        F.count_distinct("product_id").alias("products_count"),
        F.sum("quantity").alias("units"),
        revenue().alias("order_total"),
    )
    totals = shop.orders.join(metrics, "order_id", "left").fillna(
        0, metrics.columns[1:]
    )
    return publish(totals, "order_totals", target)


def sales_fact_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish one denormalised row per order line, with null columns for any missing parent."""
    shop = Shop(spark, source)
    orders = join_parents(shop.orders, shop.customers, "customer_id", "left")
    # Join the lookup tables last to keep their name columns out of the large shuffles.
    facts = (
        sales.with_product_and_order(shop.lines, shop.products, orders, "left")
        .join(shop.statuses, "status_id", "left")
        .join(shop.categories, "category_id", "left")
        .select(
            "line_id",
            "order_id",
            "order_date",
            "status",
            "customer_id",
            "country",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            line_amount().cast(AMOUNT_TYPE).alias("line_amount"),
        )
    )
    return publish(facts, "sales_facts", target)


def category_sales_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Report category sales by month, by quarter, by year and over ``all`` time.

    Within each period, a buyer is counted only in the month of their first purchase in a category.
    This makes the distinct buyer count additive, so all four levels roll up from monthly totals.
    The window that finds those months runs over one row per month in each partition.
    """
    shop = Shop(spark, source)
    categorised_lines = join_parents(
        shop.lines, sales.categorised_products(shop), "product_id"
    )
    sales_aggs = [
        F.sum("units_sold").alias("units_sold"),
        total("revenue").alias("revenue"),
    ]
    orders_agg = F.sum("orders_count").alias("orders_count")
    prev_month = F.lag("month").over(
        Window.partitionBy("category_id", "customer_id").orderBy("month")
    )
    is_first_month = F.col("before").isNull()
    new_buyers = [
        F.count_if(is_first_month | (F.col("before") < F.trunc("month", unit)))
        for unit in ("month", "quarter", "year")
    ]
    periods = (
        month_label("month"),
        quarter_label("month"),
        year_label("month"),
        F.lit("all"),
    )
    return (
        sales.sales_by(categorised_lines, "order_id", "category_id")
        .join(shop.orders, "order_id")
        .groupBy("category_id", "customer_id", month_start("order_date").alias("month"))
        .agg(F.count("*").alias("orders_count"), *sales_aggs)
        .withColumn("before", prev_month)
        .groupBy("category_id", "month")
        .agg(
            orders_agg,
            F.array(*new_buyers, F.count_if(is_first_month)).alias("buyers"),
            *sales_aggs,
        )
        .select("*", F.posexplode(F.array(*periods)).alias("level", "period"))
        .join(shop.categories, "category_id")
        .groupBy("category_id", "period", "category")
        .agg(
            orders_agg,
            F.sum(F.get("buyers", "level")).alias("buyers_count"),
            *sales_aggs,
        )
    )


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily revenue with its 7-day rolling sum, running total and 52-week lag.

    Days without orders are included. The windows run over one row per calendar day.
    """
    shop = Shop(spark, source)
    daily_totals = (
        shop.orders.join(sales.order_values(shop.lines), "order_id", "left")
        .groupBy("order_date")
        .agg(F.count("*").alias("orders_count"), total("order_total").alias("revenue"))
    )
    date_window = Window.orderBy("order_date")
    return (
        build_date_spine(shop.orders, "order_date")
        .join(daily_totals, "order_date", "left")
        .fillna(0)
        .select(
            F.col("order_date").alias("sales_date"),
            "orders_count",
            "revenue",
            F.sum("revenue").over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
            F.sum("revenue").over(date_window).alias("revenue_to_date"),
            F.lag("revenue", 52 * 7).over(date_window).alias("revenue_year_ago"),
        )
    )


def cancellation_spikes(
    spark: SparkSession, source: str, baseline_months: int = 6, factor: int = 2
) -> DataFrame:
    """Flag months whose cancellation rate is at least ``factor`` times the trailing baseline.

    The window runs over one row per month, and rates are compared as exact fractions.
    """
    shop = Shop(spark, source)
    window = Window.orderBy(month_number("month_start")).rangeBetween(
        -baseline_months, -1
    )
    cancelled = F.col("cancelled_orders")
    orders = F.col("total_orders")
    prior_cancelled = F.sum(cancelled).over(window)
    prior_orders = F.sum(orders).over(window)
    dtype = "decimal(18,0)"
    is_spike = (
        cancelled.cast(dtype) * prior_orders
        >= (factor * prior_cancelled).cast(dtype) * orders
    )
    return sales.cancellations_per_month(shop.orders, shop.statuses).select(
        month_label("month_start").alias("month"),
        sales.cancel_rate(),
        percentage(prior_cancelled, prior_orders).alias("baseline_pct"),
        F.coalesce((cancelled > 0) & is_spike, F.lit(False)).alias("is_spike"),
    )


def refresh_monthly_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the summary table of order count and revenue by month and status.

    A ledger table tracks which group each order is counted in. Each run first applies changes that
    other jobs made to orders and lines since the last run, then new events from the feed. A changed
    order is subtracted from its old group and added to its new one; other groups are not rewritten.
    Returns every summary row with its refreshed values and the deltas from the feed events.
    """
    shop, dataset = open_for_update(spark, source, target)
    source_state = [shop.state("orders"), shop.state("order_items")]
    if _SUMMARY not in dataset:
        dataset.replace(_LEDGER, _build_ledger_entries(shop, dataset))
        dataset.replace(
            _SUMMARY,
            _aggregate_signed_totals(dataset[_LEDGER].withColumn("sign", F.lit(1))),
        )
        dataset.commit()
    elif None in source_state or source_state != dataset.notes.get(_LEDGER):
        _apply_ledger_changes(
            dataset,
            _get_table_changes(dataset[_LEDGER], _build_ledger_entries(shop, dataset)),
        )

    events = read_feed(spark, source, "order_changes")
    refreshed = _apply_ledger_changes(
        dataset, _get_event_changes(dataset[_LEDGER], events)
    )
    dataset.notes[_LEDGER] = source_state
    dataset.commit()
    return refreshed


def _build_ledger_entries(shop: Shop, dataset: Dataset) -> DataFrame:
    """Build one ledger entry per order with its total, ``cell`` and ``stored`` values.

    ``cell`` is the status and date used for aggregation; ``stored`` is the same pair as held in
    the orders table. Lines may arrive before their order. For an order that was merged and later
    deleted, ``stored`` is a struct of nulls, distinguishing it from one that was never stored.
    """
    orders = shop.orders
    if APPLIED_EVENTS in dataset:
        orders = orders.join(
            dataset[APPLIED_EVENTS].select("order_id"), "order_id", "full"
        )
    order_groups = orders.select(
        "order_id", F.struct("status_id", "order_date").alias("cell")
    )
    null_event = F.lit(None).cast("struct<changed_at: timestamp, event_id: bigint>")
    return order_groups.join(sales.order_values(shop.lines), "order_id", "full").select(
        "order_id",
        "order_total",
        "cell",
        F.col("cell").alias("stored"),
        null_event.alias("event"),
    )


def _get_table_changes(ledger: DataFrame, current_entries: DataFrame) -> DataFrame:
    """Return the new and ``old`` ledger entries for orders whose status, date or total changed."""
    order_unchanged = F.col("stored").eqNullSafe(F.col("old.stored"))
    total_unchanged = F.col("order_total").eqNullSafe(F.col("old.order_total"))
    summary_group = F.when(order_unchanged, F.col("old.cell")).otherwise(F.col("cell"))
    return (
        current_entries.join(_as_old_entries(ledger), "order_id", "full")
        .filter(~(order_unchanged & total_unchanged))
        .withColumns({"cell": summary_group, "event": F.col("old.event")})
    )


def _get_event_changes(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return the new and ``old`` entries for orders with an event newer than the last applied."""
    valid_events = events.dropna(subset=["status_id", "order_date"]).select(
        "order_id",
        F.struct("status_id", "order_date").alias("cell"),
        F.struct("changed_at", "event_id").alias("event"),
    )
    latest = stage(latest_per_key(valid_events, ["order_id"], ["event"]))
    return (
        latest.join(
            _as_old_entries(ledger.join(latest, "order_id", "left_semi")),
            "order_id",
            "left",
        )
        .filter(F.isnull("old.event") | (F.col("event") > F.col("old.event")))
        .select("*", "old.order_total", "old.stored")
    )


def _as_old_entries(ledger: DataFrame) -> DataFrame:
    entry = F.struct("order_total", "cell", "stored", "event")
    return ledger.select("order_id", entry.alias("old"))


def _apply_ledger_changes(dataset: Dataset, changes: DataFrame) -> DataFrame:
    """Upsert changes into the ledger and summary; return every summary row with its deltas."""
    changes = stage(changes)
    retractions = changes.select("old.order_total", "old.cell", F.lit(-1).alias("sign"))
    additions = changes.select("order_total", "cell", F.lit(1).alias("sign"))
    deltas = _aggregate_signed_totals(retractions.union(additions)).toDF(
        *_SUMMARY_KEY, "orders_change", "revenue_change"
    )
    refreshed = stage(
        dataset[_SUMMARY]
        .join(deltas, _SUMMARY_KEY, "full")
        .fillna(0)
        .withColumn("orders_count", F.col("orders_count") + F.col("orders_change"))
        .withColumn(
            "revenue", (F.col("revenue") + F.col("revenue_change")).cast(AMOUNT_TYPE)
        )
    )

    changed_rows = refreshed.filter(
        (F.col("orders_change") != 0) | (F.col("revenue_change") != 0)
    )
    summary_updates = changed_rows.withColumn(DELETED, F.col("orders_count") == 0)
    run_concurrently(
        dataset.spark,
        lambda: dataset.upsert(_SUMMARY, summary_updates, _SUMMARY_KEY),
        lambda: dataset.upsert(_LEDGER, changes, ["order_id"]),
    )
    return refreshed


def _aggregate_signed_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by month and status, weighting each order by ``sign``."""
    return (
        orders.select("sign", "order_total", "cell.*")
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "status_id")
        .agg(
            F.sum("sign").alias("orders_count"),
            total(F.col("sign") * zero_if_null("order_total")).alias("revenue"),
        )
        .withColumn("month", month_label("month"))
    )
