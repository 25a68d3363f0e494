"""Test jobs against corner shop results computed by hand, independently of the reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tests import corner_shop
from tests.support import assert_rows, write_source
from tillhouse.plans import customers, listings, revenue, summaries

EXPECTED_ROWS = {
    summaries.orders_per_status: [(1, 2), (2, 1), (3, 1), (4, 1), (5, 2)],
    summaries.status_shares: [
        (1, 28.57),
        (2, 14.29),
        (3, 14.29),
        (4, 14.29),
        (5, 28.57),
    ],
    summaries.status_reach: [(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 2, 2)],
    summaries.order_value_per_status: [(1, 28.25), (3, 30), (4, 40), (5, 15.23)],
    summaries.largest_orders: [
        (1, 55.5),
        (3, 40),
        (6, 30),
        (7, 25.5),
        (2, 4.95),
        (4, 0.99),
    ],
    summaries.units_per_product: [(1, 6), (2, 6), (3, 4)],
    summaries.revenue_per_product: [(1, 60), (2, 5.94), (3, 91)],
    summaries.product_reach: [(1, 3, 2), (2, 2, 2), (3, 3, 3)],
    summaries.average_price_paid: [(1, 10), (2, 0.99), (3, 23.67)],
    summaries.products_per_category: [(1, "Home", 2), (2, "Toys", 1), (3, "Garden", 1)],
    summaries.cancellations_per_customer: [(1, 3, 1), (2, 1, 0), (3, 2, 1), (5, 1, 0)],
    summaries.countries_by_customers: [("Estonia", 3), ("Norway", 1), ("Portugal", 1)],
    customers.customer_rfm_scores: [
        (1, 0, 2, 85.5, 4, 4, 4),
        (2, 90, 1, 40, 1, 1, 2),
        (3, 60, 1, 0.99, 2, 1, 1),
    ],
    customers.cohort_retention: [
        ("2024-01", 0, 3, 3, 100),
        ("2024-01", 2, 3, 1, 33.33),
        ("2024-03", 0, 1, 1, 100),
    ],
    revenue.cancellation_spikes: [
        ("2024-01", 25, None, False),
        ("2024-03", 33.33, 25, False),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_matches_hand_computed_rows(spark, corner, job):
    expected = [
        [Decimal(str(v)) if isinstance(v, float) else v for v in row]
        for row in EXPECTED_ROWS[job]
    ]
    assert_rows(job(spark, corner), expected)


def test_flags_spike_at_exactly_twice_baseline_rate(spark, tmp_path):
    orders = [order for order in corner_shop.TABLES["orders"] if order[0] != 5]
    source = write_source(tmp_path, corner_shop.TABLES | {"orders": orders})
    expected = [("2024-01", 25, None, False), ("2024-03", 50, 25, True)]
    assert_rows(revenue.cancellation_spikes(spark, source), expected)


def test_converted_half_cents_round_away_from_zero(spark, tmp_path):
    products = [(sign, "Lamp", 1, sign * Decimal("36.50")) for sign in (1, -1)]
    source = write_source(tmp_path, {"products": products})
    converted_df = listings.converted_prices(spark, source, rate=1.15)
    assert_rows(
        converted_df.drop("price"), [(1, Decimal("41.98")), (-1, Decimal("-41.98"))]
    )
