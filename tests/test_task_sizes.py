"""Check that load and audit task counts scale with table size, even with few shuffle partitions."""

from datetime import date
from decimal import Decimal

import pytest

from tests import corner_shop
from tests.support import collect_rows, write_source
from tillhouse.operators import joins
from tillhouse.operators.constraints import broken_keys
from tillhouse.plans import integrity, loading, transfer
from tillhouse.session import session_settings

ROWS_PER_TASK = 1_000


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write 2,000 orders with three items each, plus three orphaned order items."""
    orders = [(n, n % 5 + 1, n % 5 + 1, date(2024, 1, 1)) for n in range(2_000)]
    products = [(n, "thing", 1, Decimal(1)) for n in range(500)]
    order_items = [(n, n // 3, n % 500, 1, Decimal(1)) for n in range(6_003)]
    tables = corner_shop.TABLES | {
        "orders": orders,
        "products": products,
        "order_items": order_items,
    }
    return write_source(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def in_small_tasks(spark, event_log, monkeypatch):
    """Return a runner that collects a job's rows and asserts per-task shuffle reads are bounded."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(joins, "_SAMPLE_BYTES", 2_000)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def run(job) -> list[tuple]:
        with event_log.recording(), session_settings(spark, settings):
            rows = collect_rows(job())
        stages = event_log.per_task(
            "Shuffle Read Metrics", "Total Records Read"
        ).values()
        assert max(map(max, stages)) <= 2.5 * ROWS_PER_TASK
        return rows

    return run


def test_bulk_load_audit_limits_task_size(spark, shop, in_small_tasks):
    report = in_small_tasks(lambda: loading.bulk_load(spark, shop))
    assert {row[0]: row[3] for row in report if row[3]} == {"order_items": 3}


def test_counting_hot_and_null_keys_limits_task_size(spark, in_small_tasks):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id = 4 THEN 1 WHEN id % 3 = 1 THEN id END AS id"
    df = spark.range(12_000, numPartitions=16).selectExpr(key_expr)
    violations = in_small_tasks(lambda: broken_keys(df, row_count=12_000))
    assert dict(violations) == {0: 4_000, 1: 2, None: 4_000} and len(violations) == 3


def test_foreign_key_check_limits_task_size(spark, shop, in_small_tasks):
    orphans = in_small_tasks(lambda: integrity.check_foreign_keys(spark, shop))
    expected = [
        ("order_items", n, "order_id", "orders", 2_000) for n in range(6_000, 6_003)
    ]
    assert sorted(orphans) == expected


def test_sql_script_restore_writes_less_than_dump_size(
    spark, shop, in_small_tasks, event_log
):
    report = in_small_tasks(lambda: transfer.restore_sql_script(spark, shop))
    assert ("order_items", 6_003, sum(range(6_003)), 0, 6_003, 0, 0) in report
    dump_size = sum(
        len(row[-1]) for row in collect_rows(transfer.export_sql_dump(spark, shop))
    )
    bytes_written = event_log.per_task("Output Metrics", "Bytes Written").values()
    assert sum(map(sum, bytes_written)) < dump_size / 2


def test_orphan_quarantine_limits_task_size(spark, shop, in_small_tasks):
    report = in_small_tasks(lambda: loading.load_with_quarantine(spark, shop))
    assert [row for row in report if any(row[2:])] == [("order_items", 6_000, 3, 0)]
