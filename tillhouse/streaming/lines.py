"""Streaming jobs that incrementally update tables from incoming order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.times import MICROS_PER_HOUR, to_utc_date
from tillhouse.operators import sales
from tillhouse.operators.constraints import with_violations
from tillhouse.operators.frames import any_null, top_per_group
from tillhouse.operators.joins import repartition_for_fan_out, join_parents
from tillhouse.schema import ORDER_ITEMS, PAID
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import DELETED, Dataset
from tillhouse.sources.maintenance import open_for_update
from tillhouse.sources.workspace import stage
from tillhouse.streaming.runner import (
    MicroBatchConfig,
    deduplicate_stream,
    run_incremental_stream,
    read_feed_stream,
    filter_by_batch_keys,
)

# Deduplication key: rows that match on these columns are redeliveries of the same order line.
_ORDER_LINE_COLUMNS = [*ORDER_ITEMS.columns, "added_at"]


def stream_ingest_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Validate and deduplicate order lines into ``accepted_lines`` and ``rejected_lines``.

    When valid lines share an id, the one with the smallest ``row_no`` is accepted, even if it
    arrives late and replaces a previously accepted line. Returns the union of both tables.
    """
    shop, dataset = open_for_update(spark, source, target)
    accepted_table = "accepted_lines"
    rejected_table = "rejected_lines"
    stream = read_feed_stream(spark, source, "incoming_lines", pace).select(
        *_ORDER_LINE_COLUMNS, "row_no"
    )
    dataset.ensure(accepted_table, stream.schema)
    dataset.ensure(
        rejected_table,
        stream.select(*_ORDER_LINE_COLUMNS, F.lit("").alias("outcome")).schema,
    )

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return df.groupBy(_ORDER_LINE_COLUMNS).agg(F.min("row_no").alias("row_no"))

    def process_batch(batch_df: DataFrame) -> None:
        rejection_reason = F.when(
            any_null(_ORDER_LINE_COLUMNS), "null_value"
        ).otherwise(F.get("violations", 0))
        checked_df = with_violations(batch_df, ORDER_ITEMS, shop.look_up)
        checked_df = stage(
            checked_df.select(*batch_df.columns, rejection_reason.alias("outcome"))
        )
        valid_df = checked_df.filter(F.isnull("outcome")).drop("outcome")

        candidates = deduplicate_lines(
            valid_df.unionByName(
                filter_by_batch_keys(valid_df, dataset[accepted_table], "id")
            )
        )
        id_stats = candidates.groupBy("id").agg(
            F.min("row_no").alias("first"), F.count("*").alias("lines")
        )
        ranked_df = stage(join_parents(candidates, id_stats, "id", like=valid_df))
        is_accepted = F.col("row_no") == F.col("first")

        invalid_df = (
            checked_df.filter(F.isnotnull("outcome"))
            .select(*_ORDER_LINE_COLUMNS, "outcome")
            .distinct()
        )
        id_conflicts = ranked_df.filter(F.col("lines") > 1).select(
            *_ORDER_LINE_COLUMNS, F.lit("id_taken"), is_accepted
        )
        rejected_updates = invalid_df.withColumn(DELETED, F.lit(False)).union(
            id_conflicts
        )
        run_concurrently(
            spark,
            lambda: dataset.upsert(
                accepted_table, ranked_df.filter(is_accepted), ["id"]
            ),
            lambda: dataset.upsert(
                rejected_table, rejected_updates, _ORDER_LINE_COLUMNS
            ),
        )

    run_incremental_stream(dataset, accepted_table, stream, process_batch, pace)
    accepted_df = dataset[accepted_table].select(
        *_ORDER_LINE_COLUMNS, F.lit("accepted").alias("outcome")
    )
    return accepted_df.unionByName(dataset[rejected_table])


def stream_category_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain order count, units and revenue per UTC day and category in ``live_category_sales``.

    A state table tracks the orders already counted for each day and category, so an order whose
    lines span multiple micro-batches is counted only once.
    """
    shop, dataset = open_for_update(spark, source, target)
    report_table = "live_category_sales"
    state_table = "live_category_sales_orders"
    group_keys = ["sales_date", "category_id", "category"]
    dedup_keys = ["sales_date", "category_id", "order_id"]
    dataset.ensure(state_table, "sales_date date, category_id bigint, order_id bigint")
    dataset.ensure(
        report_table,
        "sales_date date, category_id bigint, category string, orders_count bigint, "
        "units_sold bigint, revenue decimal(38,2)",
    )

    def process_batch(lines: DataFrame) -> None:
        enriched_lines = join_parents(lines, shop.products, "product_id").join(
            shop.categories, "category_id"
        )
        counted_orders = filter_by_batch_keys(
            lines, dataset[state_table], "order_id"
        ).withColumn("orders_count", F.lit(0))
        order_sales = stage(
            sales.sales_by(
                enriched_lines.withColumn("sales_date", to_utc_date("added_at")),
                *group_keys,
                "order_id",
            )
            .join(counted_orders, dedup_keys, "left")
            .fillna(1, ["orders_count"])
        )
        existing_totals = dataset[report_table]
        updated_totals = (
            existing_totals.unionByName(order_sales.select(existing_totals.columns))
            .groupBy(group_keys)
            .agg(F.sum("orders_count"), F.sum("units_sold"), total("revenue"))
            .toDF(*existing_totals.columns)
        )
        run_concurrently(
            spark,
            lambda: dataset.replace(report_table, updated_totals),
            lambda: dataset.append(
                state_table, order_sales.filter(F.col("orders_count") == 1)
            ),
        )

    run_incremental_stream(
        dataset,
        report_table,
        _read_deduplicated_lines(spark, source, pace),
        process_batch,
        pace,
    )
    return dataset[report_table]


def stream_top_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    window_days: int = 7,
    top_n: int = 10,
) -> DataFrame:
    """Maintain the top products per sliding window ending on each UTC day in ``live_top_products``.

    Units are stored per day and product, and only the windows affected by new lines are reranked.
    A product return can therefore move another product back into the top N.
    """
    dataset = Dataset(spark, target)
    ranking_table = "live_top_products"
    daily_units_table = "live_top_products_units"
    dataset.ensure(daily_units_table, "day date, product_id bigint, units bigint")
    dataset.ensure(
        ranking_table, "last_day date, place int, product_id bigint, units_sold bigint"
    )
    max_offset_days = window_days - 1
    window_end = F.explode(
        F.array(*(F.date_add("day", offset) for offset in range(window_days)))
    )

    def process_batch(lines: DataFrame) -> None:
        lines = lines.withColumn("day", to_utc_date("added_at"))
        daily_units = lines.groupBy("day", "product_id").agg(
            F.sum("quantity").alias("units")
        )
        dataset.append(daily_units_table, daily_units)

        batch_days = lines.agg(F.collect_set(F.unix_date("day"))).first()[0]
        if not batch_days:
            return
        min_date, max_date = (
            F.date_from_unix_date(F.lit(day))
            for day in (min(batch_days), max(batch_days))
        )
        affected_window_ends = sorted(
            {day + offset for day in batch_days for offset in range(window_days)}
        )
        window_totals = (
            dataset[daily_units_table]
            .filter(
                F.col("day").between(
                    F.date_sub(min_date, max_offset_days),
                    F.date_add(max_date, max_offset_days),
                )
            )
            .withColumn("last_day", window_end)
            .filter(F.unix_date("last_day").isin(affected_window_ends))
            .groupBy("last_day", "product_id")
            .agg(F.sum("units").alias("units_sold"))
        )
        top_products = top_per_group(
            window_totals, ["last_day"], [F.desc("units_sold"), "product_id"], top_n
        )
        dataset.upsert(ranking_table, top_products, ["last_day", "place"])

    run_incremental_stream(
        dataset,
        ranking_table,
        _read_deduplicated_lines(spark, source, pace),
        process_batch,
        pace,
    )
    return dataset[ranking_table]


def stream_paid_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    within_hours: int = 24,
) -> DataFrame:
    """Append lines added within ``within_hours`` of their order's payment to ``paid_lines`` for picking.

    Either side of the join may arrive first or arbitrarily late, so both are retained indefinitely.
    They are stored as Parquet rather than as join state, which is far cheaper and lets a skewed
    order be split across tasks. Each micro-batch joins its new rows against the other side.
    """
    shop, dataset = open_for_update(spark, source, target)
    output_table = "paid_lines"
    lines_table = "paid_lines_added"
    payments_table = "paid_lines_payments"
    lines = read_feed_stream(spark, source, "incoming_lines", pace).select(
        "row_no", "order_id", "product_id", "quantity", "added_at"
    )
    events = read_feed_stream(spark, source, "order_changes", pace)
    payments = sales.filter_by_status(events, shop.statuses, PAID).select(
        "event_id", "order_id", F.col("changed_at").alias("paid_at")
    )
    dataset.ensure(lines_table, lines.schema)
    dataset.ensure(payments_table, payments.schema)
    dataset.ensure(
        output_table,
        _join_payments_within_hours(
            dataset[lines_table], dataset[payments_table], within_hours
        ).schema,
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_lines = batch_df.filter(F.isnotnull("row_no")).select(lines.columns)
        existing_payments = filter_by_batch_keys(
            batch_df, dataset[payments_table], "order_id"
        )
        new_payments = (
            batch_df.filter(F.isnotnull("event_id")).select(payments.columns).distinct()
        )
        new_payments = stage(
            new_payments.join(existing_payments, "event_id", "left_anti")
        )
        existing_lines = filter_by_batch_keys(
            new_payments, dataset[lines_table], "order_id"
        )
        matched_df = _join_payments_within_hours(
            new_lines, existing_payments.unionByName(new_payments), within_hours
        )
        matched_df = matched_df.union(
            _join_payments_within_hours(existing_lines, new_payments, within_hours)
        )
        run_concurrently(
            spark,
            lambda: dataset.append(output_table, matched_df),
            lambda: dataset.append(lines_table, new_lines),
            lambda: dataset.append(payments_table, new_payments),
        )

    combined_stream = lines.unionByName(payments, allowMissingColumns=True).dropna(
        subset=["order_id"]
    )
    run_incremental_stream(dataset, output_table, combined_stream, process_batch, pace)
    return dataset[output_table]


def _read_deduplicated_lines(
    spark: SparkSession, source: str, pace: MicroBatchConfig
) -> DataFrame:
    """Read the order line stream, dropping duplicates and rows that contain nulls."""
    return deduplicate_stream(
        read_feed_stream(spark, source, "incoming_lines", pace)
        .select(_ORDER_LINE_COLUMNS)
        .dropna()
    )


def _join_payments_within_hours(
    lines: DataFrame, payments: DataFrame, hours: int
) -> DataFrame:
    """Join each line to its order's payments made at most ``hours`` before or after it was added.

    Timestamps are binned into intervals of that length and the bin is part of the join key, so a
    line is compared only with payments in its own bin and the two adjacent bins.
    """
    tolerance_micros = hours * MICROS_PER_HOUR
    added_micros = F.unix_micros("added_at")
    paid_micros = F.unix_micros("paid_at")
    candidate_bins = F.sequence(
        F.floor(paid_micros / tolerance_micros) - 1,
        F.floor(paid_micros / tolerance_micros) + 1,
    )
    binned_lines = repartition_for_fan_out(lines).withColumn(
        "slot", F.floor(added_micros / tolerance_micros)
    )
    payments = payments.withColumn("slot", F.explode(candidate_bins))
    return (
        join_parents(binned_lines, payments, ["order_id", "slot"], like=lines)
        .filter(F.abs(added_micros - paid_micros) <= tolerance_micros)
        .select(
            "row_no",
            "event_id",
            "order_id",
            "product_id",
            "quantity",
            "added_at",
            "paid_at",
        )
    )
