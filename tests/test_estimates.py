"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import query_duckdb, collect_rows, source_rows
from tillhouse.plans import estimates
from tillhouse.schema import SHOP, SHOP_TABLES


@pytest.fixture(params=["awkward", "medium"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_tolerance(
    estimate: int, exact: int, scale: int | None = None
) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_approx_distinct_counts(spark, source):
    values_by_column = {
        (name, column): column_values
        for name, table in SHOP.items()
        for column, column_values in zip(table.columns, zip(*source_rows(source, name)))
    }
    for name, column, row_count, estimate in collect_rows(
        estimates.approx_table_statistics(spark, source)
    ):
        values = values_by_column.pop((name, column))
        assert estimate <= row_count == len(values)
        assert_within_tolerance(estimate, len(set(values)))
    assert not values_by_column


def test_approx_rolling_buyers(spark, source):
    days, buyers = zip(
        *sorted((row[3], row[1]) for row in source_rows(source, "orders"))
    )
    actual = sorted(collect_rows(estimates.approx_rolling_buyers(spark, source)))
    day_offsets = range((days[-1] - days[0]).days + 1)
    assert [row[0] for row in actual] == [
        days[0] + timedelta(offset) for offset in day_offsets
    ]
    for day, orders_30d, *buyer_estimates in actual:
        buyers_30d, buyers_365d = (
            buyers[
                bisect_right(days, day - timedelta(window_days)) : bisect_right(
                    days, day
                )
            ]
            for window_days in (30, 365)
        )
        assert orders_30d == len(buyers_30d)
        for estimate, window_buyers in zip(buyer_estimates, (buyers_30d, buyers_365d)):
            assert_within_tolerance(estimate, len(set(window_buyers)))
            assert window_buyers or estimate == 0


def test_approx_order_value_quantiles(spark, source):
    sql = """
        SELECT country, list(total ORDER BY total)
        FROM (SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS total
              FROM shop_order_items GROUP BY ALL)
        JOIN shop_orders o ON order_id = o.id
        JOIN shop_customers c ON customer_id = c.id
        GROUP BY ALL
    """
    totals_by_country = dict(collect_rows(query_duckdb(source, sql)))
    for country, count, *quantiles in collect_rows(
        estimates.approx_order_value_quantiles(spark, source)
    ):
        totals = totals_by_country.pop(country)
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in totals
            assert bisect_left(totals, quantile) <= (probability + 0.01) * count
            assert bisect_right(totals, quantile) >= (probability - 0.01) * count
    assert not totals_by_country


def test_approx_hot_keys(spark, source):
    expected = []
    for table in SHOP_TABLES:
        rows = source_rows(source, table.name)
        for key in table.foreign_keys:
            counts = Counter(row[table.columns.index(key.column)] for row in rows)
            hot_keys = [
                (value, n) for value, n in counts.items() if n >= 0.0075 * len(rows)
            ]
            expected += [
                (table.name, key.column, *hot_key, len(rows)) for hot_key in hot_keys
            ]
    assert sorted(collect_rows(estimates.approx_hot_keys(spark, source))) == sorted(
        expected
    )


def test_approx_category_overlap(spark, source):
    sql = """
        SELECT category_id, list(DISTINCT customer_id)
        FROM shop_order_items
        JOIN shop_orders o ON order_id = o.id
        JOIN shop_products p ON product_id = p.id
        WHERE category_id IN (SELECT id FROM shop_categories)
        GROUP BY ALL
    """
    buyers = {
        category: set(customers)
        for category, customers in collect_rows(query_duckdb(source, sql))
    }
    actual = sorted(collect_rows(estimates.approx_category_overlap(spark, source)))
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for a, b, union_size, intersection_size in actual:
        assert 0 <= intersection_size <= union_size
        assert_within_tolerance(union_size, len(buyers[a] | buyers[b]))
        assert_within_tolerance(
            intersection_size,
            len(buyers[a] & buyers[b]),
            scale=len(buyers[a] | buyers[b]),
        )


def test_estimates_handle_empty_input(spark, empty):
    assert {
        row[2:] for row in collect_rows(estimates.approx_table_statistics(spark, empty))
    } == {(0, 0)}
    assert estimates.approx_rolling_buyers(spark, empty).isEmpty()
    assert estimates.approx_order_value_quantiles(spark, empty).isEmpty()
    assert estimates.approx_hot_keys(spark, empty).isEmpty()
    assert estimates.approx_category_overlap(spark, empty).isEmpty()
