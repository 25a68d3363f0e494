"""Streaming jobs for the order change feed. Results depend on event time, not arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import MICROS_PER_HOUR, month_label
from tillhouse.operators import sales
from tillhouse.operators.frames import latest_per_key, union_all
from tillhouse.operators.joins import join_parents
from tillhouse.schema import NEW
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

_ORDER_STATE_COLUMNS = ["customer_id", "status_id", "order_date"]
_EVENT_SORT_COLUMNS = ["changed_at", "event_id"]


def stream_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain each order's current state and event count in the ``order_status`` table.

    A late event is counted but never overwrites a newer one.
    """
    dataset = Dataset(spark, target)
    table = "order_status"
    events = deduplicate_stream(_read_complete_events(spark, source, pace))
    events = events.withColumn("events_count", F.lit(1).cast("long"))
    dataset.ensure(table, events.schema)

    def process_batch(batch_df: DataFrame) -> None:
        latest_state = F.max_by(
            F.struct(*_ORDER_STATE_COLUMNS, *_EVENT_SORT_COLUMNS),
            F.struct(*_EVENT_SORT_COLUMNS),
        )
        orders = (
            batch_df.unionByName(
                filter_by_batch_keys(batch_df, dataset[table], "order_id")
            )
            .groupBy("order_id")
            .agg(
                latest_state.alias("state"), F.sum("events_count").alias("events_count")
            )
        )
        dataset.upsert(
            table, orders.select("order_id", "state.*", "events_count"), ["order_id"]
        )

    run_incremental_stream(dataset, table, events, process_batch, pace)
    return dataset[table].drop("event_id")


def stream_pending_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain the warehouse's unprocessed orders in the ``live_pending_orders`` table.

    The table is initialized from the stored orders; change events then upsert or delete rows.
    """
    (shop, dataset), table = (
        open_for_update(spark, source, target),
        "live_pending_orders",
    )

    def get_pending_orders(orders: DataFrame) -> DataFrame:
        return sales.with_contacts(
            sales.filter_by_status(orders, shop.statuses, NEW), shop
        ).drop("status")

    def process_batch(latest_states: DataFrame) -> None:
        updates = latest_states.select("order_id").join(
            get_pending_orders(latest_states), "order_id", "left"
        )
        dataset.upsert(
            table, updates.withColumn(DELETED, F.isnull("order_date")), ["order_id"]
        )

    if table not in dataset:
        dataset.replace(table, get_pending_orders(shop.orders))
    run_incremental_stream(
        dataset,
        table,
        _stream_latest_order_states(spark, source, pace),
        process_batch,
        pace,
    )
    return dataset[table]


def stream_monthly_cancellations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain the monthly cancellation rate in the ``live_cancellations`` table.

    A state table stores each order's last counted status and date, so that its previous
    contribution can be retracted before the new one is added.
    """
    shop, dataset = open_for_update(spark, source, target)
    report_table = "live_cancellations"
    state_table = "live_cancellations_orders"
    state_columns = ["order_id", "status_id", "order_date"]
    measures = ["total_orders", "cancelled_orders"]

    def compute_deltas(orders: DataFrame, sign: int) -> DataFrame:
        monthly_counts = sales.cancellations_per_month(orders, shop.statuses)
        signed_measures = (
            (sign * F.col(measure)).alias(measure) for measure in measures
        )
        return monthly_counts.select(
            month_label("month_start").alias("month"), *signed_measures
        )

    def merge_counts(*count_dfs: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(measure).alias(measure) for measure in measures)
        monthly_counts = union_all(count_dfs).groupBy("month").agg(*sum_exprs)
        return monthly_counts.filter(F.col("total_orders") > 0).select(
            "*", sales.cancel_rate()
        )

    def process_batch(latest_states: DataFrame) -> None:
        previous_states = filter_by_batch_keys(
            latest_states, dataset[state_table], "order_id"
        )
        existing_totals = dataset[report_table].select("month", *measures)
        run_concurrently(
            spark,
            lambda: dataset.replace(
                report_table,
                merge_counts(
                    existing_totals,
                    compute_deltas(previous_states, -1),
                    compute_deltas(latest_states, 1),
                ),
            ),
            lambda: dataset.upsert(
                state_table, latest_states.select(state_columns), ["order_id"]
            ),
        )

    if report_table not in dataset:
        orders = shop.orders.select(state_columns)
        dataset.replace_all(
            {state_table: orders, report_table: merge_counts(compute_deltas(orders, 1))}
        )
    run_incremental_stream(
        dataset,
        report_table,
        _stream_latest_order_states(spark, source, pace),
        process_batch,
        pace,
    )
    return dataset[report_table]


def stream_stalled_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    timeout_hours: int = 24,
) -> DataFrame:
    """Maintain alerts in ``stalled_orders`` for orders that stay new longer than ``timeout_hours``.

    Timeouts use the maximum event time seen. An alert is raised when an order changes status after
    its deadline or is still new when event time passes it. The alert is retracted if a late event
    shows that the status changed by the deadline.
    """
    shop, dataset = open_for_update(spark, source, target)
    alerts_table = "stalled_orders"
    history_table = "stalled_orders_events"
    pending_table = "stalled_orders_waiting"
    dataset.ensure(
        history_table, "order_id bigint, changed_at timestamp, is_new boolean"
    )
    for table in (alerts_table, pending_table):
        dataset.ensure(
            table, "order_id bigint, opened_at timestamp, moved_at timestamp"
        )
    deadline = F.unix_micros("opened_at") + timeout_hours * MICROS_PER_HOUR

    def process_batch(batch_df: DataFrame) -> None:
        events = batch_df.join(shop.statuses, "status_id").select(
            "order_id", "changed_at", (F.col("status") == NEW).alias("is_new")
        )
        batch_max_time = events.agg(F.max(F.unix_micros("changed_at"))).first()[0]
        if batch_max_time is None:
            return
        max_event_time = dataset.notes["event_clock"] = max(
            batch_max_time, dataset.notes.get("event_clock", batch_max_time)
        )
        dataset.append(history_table, events.distinct())

        affected_orders = _aggregate_wait_intervals(
            stage(filter_by_batch_keys(batch_df, dataset[history_table], "order_id"))
        )
        timed_out_orders = dataset[pending_table].filter(deadline < max_event_time)
        timed_out_orders = timed_out_orders.join(
            batch_df.select("order_id").distinct(), "order_id", "left_anti"
        )
        candidates = stage(affected_orders.unionByName(timed_out_orders))
        is_stalled = (
            F.coalesce(F.unix_micros("moved_at"), F.lit(max_event_time)) > deadline
        )
        is_resolved = is_stalled | F.col("moved_at").isNotNull()
        run_concurrently(
            spark,
            lambda: dataset.upsert(
                alerts_table, candidates.withColumn(DELETED, ~is_stalled), ["order_id"]
            ),
            lambda: dataset.upsert(
                pending_table, candidates.withColumn(DELETED, is_resolved), ["order_id"]
            ),
        )

    stream = read_feed_stream(spark, source, "order_changes", pace)
    run_incremental_stream(
        dataset,
        alerts_table,
        stream.select("order_id", "status_id", "changed_at"),
        process_batch,
        pace,
    )
    return dataset[alerts_table]


def _read_complete_events(
    spark: SparkSession, source: str, pace: MicroBatchConfig
) -> DataFrame:
    events = read_feed_stream(spark, source, "order_changes", pace)
    return events.select(
        "order_id", *_ORDER_STATE_COLUMNS, *_EVENT_SORT_COLUMNS
    ).dropna(subset=_ORDER_STATE_COLUMNS)


def _stream_latest_order_states(
    spark: SparkSession, source: str, pace: MicroBatchConfig
) -> DataFrame:
    """Emit the latest event seen so far for every order present in each micro-batch."""
    return latest_per_key(
        _read_complete_events(spark, source, pace), ["order_id"], _EVENT_SORT_COLUMNS
    )


def _aggregate_wait_intervals(events: DataFrame) -> DataFrame:
    """Return when each order first entered the new status and when, if ever, it first left it."""
    opened_at = F.min("changed_at").alias("opened_at")
    opened_orders = events.filter("is_new").groupBy("order_id").agg(opened_at)
    is_transition = ~F.col("is_new") & (F.col("changed_at") >= F.col("opened_at"))
    return (
        join_parents(events, opened_orders, "order_id")
        .groupBy("order_id", "opened_at")
        .agg(F.min(F.when(is_transition, F.col("changed_at"))).alias("moved_at"))
    )
