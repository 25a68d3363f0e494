"""A shop of 32 sound rows, small enough to check by hand. Its people are made up for the tests.

Two products share a name and tie on units, a product repeats within order 1, line 5 was not sold
at the list price, order 5 has no lines, customer 4 no orders and category 3 no sales.
"""

from datetime import date
from decimal import Decimal

from tests.support import utc_datetime
from tillhouse.schema import STATUSES

TABLES = {
    "categories": [(1, "Home"), (2, "Toys"), (3, "Garden")],
    "order_statuses": list(enumerate(STATUSES, start=1)),
    "customers": [
        (
            1,
            "Kai Tamm",
            "kai.1@example.com",
            "Tartu",
            "Estonia",
            utc_datetime("2022-01-01"),
        ),
        (
            2,
            "Ott Õun",
            "ott.2@example.com",
            "Pärnu",
            "Estonia",
            utc_datetime("2023-05-06T07:08:09.123"),
        ),
        (
            3,
            "Ana Silva",
            "ana.3@example.com",
            "Porto",
            "Portugal",
            utc_datetime("2024-02-29T23:59:59"),
        ),
        (
            4,
            "Kai Tamm",
            "kai.4@example.com",
            "Võru",
            "Estonia",
            utc_datetime("2025-01-01T12:00:00"),
        ),
        (
            5,
            "Lee Berg",
            "lee.5@example.com",
            "Oslo",
            "Norway",
            utc_datetime("2023-12-31"),
        ),
    ],
    "products": [
        (1, "Steel Lamp", 1, Decimal("10.00")),
        (2, "Steel Lamp", 1, Decimal("0.99")),
        (3, "Wooden Train", 2, Decimal("25.50")),
        (4, "Clay Pot", 3, Decimal("1990.99")),
    ],
    "orders": [
        (1, 1, 1, date(2024, 1, 31)),
        (2, 1, 5, date(2024, 1, 15)),
        (3, 2, 4, date(2024, 1, 1)),
        (4, 3, 1, date(2024, 1, 31)),
        (5, 5, 2, date(2024, 3, 1)),
        (6, 1, 3, date(2024, 3, 31)),
        (7, 3, 5, date(2024, 3, 10)),
    ],
    "order_items": [
        (1, 1, 1, 2, Decimal("10.00")),
        (2, 1, 1, 1, Decimal("10.00")),
        (3, 1, 3, 1, Decimal("25.50")),
        (4, 2, 2, 5, Decimal("0.99")),
        (5, 3, 3, 2, Decimal("20.00")),
        (6, 4, 2, 1, Decimal("0.99")),
        (7, 6, 1, 3, Decimal("10.00")),
        (8, 7, 3, 1, Decimal("25.50")),
    ],
}
