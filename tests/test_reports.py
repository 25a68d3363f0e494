"""Test the business reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, assert_rows, query_duckdb, collect_rows
from tillhouse.definitions import sql_definition
from tillhouse.plans import reports
from tillhouse.sources.dataset import Dataset

EXPECTED = {
    reports.pending_orders: [
        (1, "Kai Tamm", "kai.1@example.com", "Tartu", date(2024, 1, 31), "new"),
        (4, "Ana Silva", "ana.3@example.com", "Porto", date(2024, 1, 31), "new"),
    ],
    reports.category_sales: [
        (2, "Toys", 3, 4, Decimal(91)),
        (1, "Home", 4, 12, Decimal("65.94")),
    ],
    reports.top_products: [
        (1, "Steel Lamp", "Home", 6, Decimal(60)),
        (2, "Steel Lamp", "Home", 6, Decimal("5.94")),
        (3, "Wooden Train", "Toys", 4, Decimal(91)),
    ],
    reports.loyal_customers: [],
    reports.monthly_cancellations: [
        ("2024-01", 4, 1, Decimal(25)),
        ("2024-03", 3, 1, Decimal("33.33")),
    ],
    reports.country_order_value: [
        ("Estonia", 2, 4, Decimal("32.61")),
        ("Portugal", 1, 2, Decimal("13.25")),
    ],
    reports.top_products_by_units: [
        (1, "Steel Lamp", 6),
        (2, "Steel Lamp", 6),
        (3, "Wooden Train", 4),
    ],
    reports.table_row_counts: [
        ("categories", 3),
        ("order_statuses", 5),
        ("customers", 5),
        ("products", 4),
        ("orders", 7),
        ("order_items", 8),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows_in_order(spark, corner, report):
    assert_rows(report(spark, corner), EXPECTED[report], ordered=True)


def test_loyalty_threshold_is_inclusive_and_ignores_cancelled_orders(spark, corner):
    loyal_df = reports.loyal_customers(spark, corner, min_orders=2)
    assert_rows(
        loyal_df, [(1, "Kai Tamm", "kai.1@example.com", "Tartu", 2, Decimal("85.50"))]
    )


def test_publish_reports_overwrites_previous_reports(spark, corner, awkward, target):
    initial_summary = collect_rows(reports.publish_reports(spark, corner, target))
    assert ("loyal_customers", 0, 0) in initial_summary

    control_columns = (
        "order_id revenue revenue total_spent cancel_rate_pct avg_order_value".split()
    )
    summary = collect_rows(reports.publish_reports(spark, awkward, target))
    for (name, *totals), column in zip(summary, control_columns, strict=True):
        sql = sql_definition(getattr(reports, name))
        assert_matches_sql(
            Dataset(spark, target)[name], awkward, f"FROM ({' '.join(sql.split())})"
        )
        expected = query_duckdb(
            awkward, f"SELECT count(*), coalesce(sum({column}), 0) FROM ({sql})"
        )
        assert [tuple(totals)] == collect_rows(expected)
