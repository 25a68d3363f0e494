"""Test dataset state after write jobs, including interrupted runs and reruns."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from tests.support import (
    assert_rows,
    utc_datetime,
    collect_rows,
    write_rows,
    write_source,
)
from tillhouse.operators.constraints import fill_defaults, find_orphans
from tillhouse.plans import loading, revenue
from tillhouse.plans.generation import rebuild_dataset
from tillhouse.schema import CUSTOMERS, SHOP
from tillhouse.session import session_settings
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming.deletes import stream_cascade_delete
from tillhouse.streaming.lines import stream_ingest_lines

NOW = utc_datetime("2026-06-15")


def signup(row_no: int, email: str) -> tuple:
    """A sign-up made up for the tests."""
    return row_no, "Mari Mets", email, "Valga", None, False, "2026-06-15T08:30:00.250Z"


def make_delete_request(
    request_id: int, customer=None, order=None, product=None
) -> tuple:
    return request_id, customer, order, product, None, None, NOW


def make_order_event(event_id: int, order_id: int, status_id: int) -> tuple:
    return event_id, order_id, 1, status_id, date(2024, 3, 31), NOW, NOW


def make_incoming_line(row_no: int, line_id: int, order_id: int) -> tuple:
    return row_no, row_no, line_id, order_id, 1, 1, Decimal(1_000), NOW


def ids(dataset: Dataset, name: str) -> list[int]:
    return sorted(row[0] for row in collect_rows(dataset[name]))


@pytest.fixture
def delivery(tmp_path_factory):
    """Return a factory for feed-only sources, forcing jobs to read tables from their target."""
    return lambda **feeds: write_source(
        tmp_path_factory.mktemp("feeds"), feeds, leave_out=SHOP
    )


@pytest.fixture
def loaded(spark, corner, target) -> str:
    loading.bulk_load(spark, corner, target)
    return target


def test_fills_missing_column_with_default(spark):
    assert_rows(fill_defaults(spark.range(1), CUSTOMERS), [(0, "Estonia")])


def test_monthly_sales_refresh_rewrites_only_changed_aggregates(
    spark, loaded, delivery
):
    def make_event(event_id: int, status_id: int, event_date: str) -> tuple:
        return (
            event_id,
            6,
            1,
            status_id,
            date(2024, 3, 31),
            utc_datetime(event_date),
            NOW,
        )

    def refresh_and_get_changes(source: str) -> list[tuple]:
        rows = collect_rows(revenue.refresh_monthly_sales(spark, source, loaded))
        return sorted(row for row in rows if row[-2:] != (0, 0))

    feed_dir = delivery(order_changes=[make_event(1, 4, "2024-04-02")])
    assert refresh_and_get_changes(feed_dir) == [
        ("2024-03", 3, 0, 0, -1, -30),
        ("2024-03", 4, 1, 30, 1, 30),
    ]
    initial = Dataset(spark, loaded, version=2)
    refreshed = Dataset(spark, loaded)
    assert (
        refreshed.tables["monthly_sales"].folders
        == initial.tables["monthly_sales"].folders
    )
    assert sum(refreshed.tables["monthly_sales"].changes.values()) == 2

    assert not refresh_and_get_changes(feed_dir)
    assert not refresh_and_get_changes(
        delivery(order_changes=[make_event(2, 2, "2024-04-01")])
    )
    assert_rows(
        Dataset(spark, loaded)["monthly_sales"].filter("month = '2024-03'"),
        [
            ("2024-03", 2, 1, 0),
            ("2024-03", 4, 1, 30),
            ("2024-03", 5, 1, Decimal("25.50")),
        ],
    )


def test_small_micro_batch_avoids_full_scan_of_order_items(
    spark, target, tmp_path, event_log
):
    def run_streams() -> None:
        for job in (stream_ingest_lines, stream_cascade_delete):
            job(spark, str(tmp_path), target)

    # Each feed has a recent key and a very old one.
    feeds = {
        "delete_requests": [
            make_delete_request(1, order=3),
            make_delete_request(2, order=59_000),
        ],
        "incoming_lines": [
            make_incoming_line(1, 10**6, 60_000),
            make_incoming_line(2, 5, 60_000),
        ],
    }
    for name in feeds:
        (tmp_path / f"{name}.parquet").mkdir()
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "3000"}):
        rebuild_dataset(
            spark, target=target, customers=1_000, products=50, orders=60_000
        )
        run_streams()

    for name, rows in feeds.items():
        write_rows(tmp_path / f"{name}.parquet" / "new.parquet", name, rows)
    with event_log.recording():
        run_streams()
    dataset = Dataset(spark, target)
    assert dataset["order_items"].filter("order_id IN (3, 59000)").isEmpty()
    assert ids(dataset, "accepted_lines") == [10**6]
    assert event_log.rows_read() < dataset.tables["order_items"].written_rows / 8
