"""Check that streaming results are independent of batching, event order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from tests import corner_shop
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_datetime,
    write_rows,
    write_source,
)
from tillhouse.definitions import sql_definition
from tillhouse.jobs import get_all_jobs
from tillhouse.operators.constraints import find_orphans
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop
from tillhouse.streaming.deletes import stream_cascade_delete
from tillhouse.streaming.orders import stream_order_status, stream_stalled_orders
from tillhouse.streaming.runner import MicroBatchConfig

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
FEEDS = ("incoming_lines", "order_changes", "delete_requests")
ONE_FILE_PER_BATCH = MicroBatchConfig(files_per_batch=1)


def write_feed_part(source: str, feed: str, part: int, rows: list[tuple]) -> None:
    write_rows(Path(source) / f"{feed}.parquet" / f"part-{part}.parquet", feed, rows)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_with_restarts_match_reference_sql(
    spark, awkward_rows, tmp_path, target, stopped_at_commit, name
):
    """One micro-batch fails before its commit; another is committed and then replayed by Spark."""
    job = STREAMING_JOBS[name]
    source = write_source(tmp_path / "source", awkward_rows, leave_out=FEEDS)
    for feed in FEEDS:
        rows = random.Random(feed).sample(awkward_rows[feed], len(awkward_rows[feed]))
        for part in range(3):
            write_feed_part(source, feed, part, rows[part::3])

    with stopped_at_commit(2, published=True):
        job(spark, source, target, ONE_FILE_PER_BATCH)
    with stopped_at_commit(3):
        job(spark, source, target, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, source, target, ONE_FILE_PER_BATCH), source, sql_definition(job)
    )
    assert Dataset(spark, target).version == 4


def test_alert_is_raised_on_timeout_and_retracted_by_late_event(
    spark, tmp_path, target
):
    source = write_source(tmp_path / "source", corner_shop.TABLES, leave_out=FEEDS)

    def process_event(event_id: int, order_id: int, status_id: int, timestamp: str):
        event = (
            event_id,
            order_id,
            1,
            status_id,
            date(2026, 3, 1),
            utc_datetime(timestamp),
            utc_datetime(timestamp),
        )
        write_feed_part(source, "order_changes", event_id, [event])
        return stream_stalled_orders(spark, source, target)

    assert_rows(process_event(1, 70, 1, "2026-03-01"), [])
    assert_rows(
        process_event(2, 71, 2, "2026-03-02T00:00:01"),
        [(70, utc_datetime("2026-03-01"), None)],
    )
    assert_rows(process_event(3, 70, 2, "2026-03-02"), [])


def test_cascade_delete_commits_atomically(spark, tmp_path, target):
    source = write_source(tmp_path / "source", corner_shop.TABLES, leave_out=FEEDS)
    for customer_id in (1, 3):
        request = (
            customer_id,
            customer_id,
            None,
            None,
            None,
            None,
            utc_datetime("2026-06-01"),
        )
        write_feed_part(source, "delete_requests", customer_id, [request])
    stream_cascade_delete(spark, source, target, ONE_FILE_PER_BATCH)
    for version, customer_count in enumerate([5, 4, 3], start=1):
        shop = Shop(spark, source, Dataset(spark, target, version))
        assert shop.customers.count() == customer_count and find_orphans(shop).isEmpty()


def test_running_stream_ingests_new_files(spark, tmp_path, target):
    source = str(tmp_path / "source")
    now = utc_datetime("2026-03-01")
    write_feed_part(source, "order_changes", 0, [])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_order_status,
            spark,
            source,
            target,
            MicroBatchConfig(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for step in (1, 2):
                write_feed_part(
                    source,
                    "order_changes",
                    step,
                    [(step, 70, 1, step, now.date(), now, now)],
                )
                query.processAllAvailable()
                status_df = Dataset(spark, target)["order_status"]
                assert_rows(
                    status_df.select("status_id", "events_count"), [(step, step)]
                )
        finally:
            query.stop()
    assert future.result().count() == 1
