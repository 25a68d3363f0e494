"""Apply delete requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import id_sum
from tillhouse.operators.deletes import cascade, requested_ids
from tillhouse.operators.frames import union_with_label
from tillhouse.schema import CASCADE
from tillhouse.session import map_concurrently
from tillhouse.sources.maintenance import ensure_table, open_for_update
from tillhouse.streaming.runner import (
    MicroBatchConfig,
    run_incremental_stream,
    read_feed_stream,
)

# The tables affected by a cascading delete, mapped to their lookup columns.
_AFFECTED_COLUMNS = {
    "customers": ["id"],
    "orders": ["id", "customer_id"],
    "order_items": ["order_id"],
}


def stream_cascade_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Delete the requested customers and orders from a stored copy, cascading to dependent rows.

    Each micro-batch looks up rows in sorted copies created on the first run. It writes only the
    deleted ids and commits all three tables in one version, so readers never see a partial cascade.
    Deletes are logged in the ``deleted_rows`` table. Returns the totals per table.
    """
    (shop, dataset), log_table = open_for_update(spark, source, target), "deleted_rows"
    map_concurrently(
        spark,
        lambda name: ensure_table(shop, dataset, name, _AFFECTED_COLUMNS[name]),
        _AFFECTED_COLUMNS,
    )
    dataset.ensure(log_table, "table_name string, id bigint, cause string")

    def apply_deletes(batch_df: DataFrame) -> None:
        ids_to_delete = cascade(shop.look_up, requested_ids(batch_df, CASCADE))
        map_concurrently(
            spark,
            lambda name: dataset.delete(name, ids_to_delete[name].select("id")),
            ids_to_delete,
        )
        dataset.append(log_table, union_with_label(ids_to_delete))

    requests_df = read_feed_stream(spark, source, "delete_requests", pace)
    run_incremental_stream(
        dataset,
        log_table,
        requests_df.select("customer_id", "order_id"),
        apply_deletes,
        pace,
    )

    aggregates = F.count("*").alias("remaining_rows"), id_sum().alias(
        "remaining_id_sum"
    )
    deleted_counts_df = (
        dataset[log_table].groupBy("table_name").agg(F.count("*").alias("deleted_rows"))
    )
    return (
        union_with_label(
            {name: dataset[name].agg(*aggregates) for name in _AFFECTED_COLUMNS}
        )
        .join(deleted_counts_df, "table_name", "left")
        .fillna(0, ["deleted_rows"])
        .select("table_name", "remaining_rows", "deleted_rows", "remaining_id_sum")
    )
