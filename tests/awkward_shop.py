"""Generate a small retail dataset covering the edge cases that the table schemas allow.

It includes 64-bit and negative ids, orphaned foreign keys, ties, extreme amounts, special
characters, duplicates, nulls, and hot keys that account for a third of their table. All personal
data and corrupted text are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import utc_datetime

EDGE_CASE_NAMES = [
    "",
    " ",
    "NULL",
    "Kai Tamm",
    " kai tamm ",
    "KAI TAMM",
    "\tKai Tamm",
    'O\'Hara, "Jo"',
    "line\nbreak\r\n",
    "back\\slash\\",
    "');--",
    "Õie Ä̈r 😀",
    "～ ﻿\x00",
    "x'y" * 3_000,
]
SIGNUP_TIMES = [
    None,
    "",
    "2026-06-15T08:30:00Z",
    "2026-06-15T08:30:00.250+03:00",
    "2026-06-15T23:30:00-05:30",
    "1900-01-01T00:00:00.001+14:00",
    "1969-12-31T23:59:59.999Z",
    "2999-12-31T23:59:59-14:00",
    "2026-06-15T08:30:00+14:01",
    "2026-06-15T08:30:00+03:60",
    "1899-12-31T23:59:59.000Z",
    "0000-01-01T00:00:00.000Z",
    "2024-02-29T00:00:00.000Z",
    "2026-02-29T00:00:00.000Z",
    "2026-06-15T24:00:00.000Z",
    "2026-06-15T23:59:60.000Z",
    "2026-06-15t08:30:00.250z",
    "2026-06-15T08:30:00.25Z",
    "2026-06-15T08:30:00.250Z\n",
    " 2026-06-15T08:30:00.250Z",
    "２０２６-06-15T08:30:00.250Z",
]
_LARGE_ID = 2**62
_UNKNOWN_IDS = [-99, 2**40]


def build_tables(seed: int = 7, scale: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        ids = [
            -5,
            0,
            _LARGE_ID,
            _LARGE_ID + 7,
            _LARGE_ID + 9,
            *rng.sample(range(1, 4 * count), count - 5),
        ]
        return rng.sample(ids, count)

    def pick_skewed_key(parent_ids: list[int]) -> int:
        return rng.choices(
            [parent_ids[0], rng.choice(parent_ids), rng.choice(_UNKNOWN_IDS)],
            [33, 63, 4],
        )[0]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_price() -> Decimal:
        cents = rng.choice([0, 1, 99, 250, 250, 4_999, 5_000, 12_345, 199_099, -5_001])
        return Decimal(cents if rng.random() < 0.98 else 899_999_999_999).scaleb(-2)

    def random_quantity() -> int:
        return rng.choices([rng.randint(-1, 5), 2**31 - 1, -(2**31)], [98, 1, 1])[0]

    def random_date() -> date:
        return date(2024, 10, 30) + timedelta(
            rng.choice([0, 1, 62, 150, 400]) + rng.randrange(70)
        )

    def random_timestamp() -> datetime:
        offset = timedelta(
            hours=6 * rng.randrange(50), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return utc_datetime("2026-03-01") + offset

    def random_email() -> str:
        number = rng.choices([0, rng.randrange(150 * scale)], [1, 2])[0]
        return rng.choice(["{}@a.example", " {}@a.example", "{}@A.example", ""]).format(
            number
        )

    def random_location() -> tuple[str, str]:
        country = rng.choice(
            ["Estonia", "Estonia", "estonia", "Estonia ", "", "😀", "～"]
        )
        return (
            rng.choice(["Tartu", "TARTU ", "Võru", "", f"Town {rng.randrange(30)}"]),
            country,
        )

    def random_name() -> str:
        return rng.choice(
            [rng.choice(EDGE_CASE_NAMES), f"Name {rng.randrange(40 * scale)}"]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [(3 * i - 10, *row) for i, row in enumerate(rows)]

    categories = [
        (3, "Café, Bar"),
        (1, "Tinker's"),
        (-2, "Twin"),
        (_LARGE_ID, "Twin"),
        (8, "Unused"),
    ]
    statuses = [
        (4, "new"),
        (1, "paid"),
        (9, "sent"),
        (2, "cancelled"),
        (_LARGE_ID, "New"),
        (6, "new"),
    ]
    category_ids = [row[0] for row in categories[:4]]
    status_ids = [row[0] for row in statuses]
    customer_ids = generate_ids(60 * scale)
    product_ids = generate_ids(70 * scale)
    order_ids = generate_ids(400 * scale)
    line_ids = generate_ids(1_500 * scale)
    recent_order_ids = order_ids[: 60 * scale]
    weighted_product_ids = product_ids[:8] * 8 + product_ids[:-6]

    def make_line_values(candidate_order_ids: list[int]) -> tuple:
        return (
            pick_skewed_key(candidate_order_ids),
            pick_skewed_key(weighted_product_ids),
            random_quantity(),
            random_price(),
        )

    def make_signup() -> tuple:
        sent_at = rng.choice([rng.choice(SIGNUP_TIMES), "2026-06-15T08:30:00.250Z"])
        return (
            *map(maybe_null, (random_name(), random_email(), *random_location())),
            rng.random() < 0.7,
            sent_at,
        )

    def make_incoming_line() -> tuple:
        line_id = rng.choices(
            [10**7 + rng.randrange(150 * scale), rng.choice(line_ids)], [30, 1]
        )[0]
        values = (line_id, *make_line_values(recent_order_ids))
        return (
            *(values if rng.random() < 0.7 else map(maybe_null, values)),
            random_timestamp(),
        )

    def make_order_change(event_id: int) -> tuple:
        state = map(
            maybe_null,
            (pick_skewed_key(customer_ids), pick_skewed_key(status_ids), random_date()),
        )
        return (
            event_id,
            pick_skewed_key(recent_order_ids),
            *state,
            random_timestamp(),
            random_timestamp(),
        )

    def make_price_change(change_id: int) -> tuple:
        changed_at = utc_datetime(random_date().isoformat()) - timedelta(
            microseconds=rng.choice([0, 1])
        )
        return (
            change_id,
            pick_skewed_key(product_ids),
            maybe_null(random_price()),
            changed_at,
        )

    def make_delete_request() -> tuple:
        id_pools = (
            customer_ids[1:],
            order_ids,
            product_ids,
            [8, *category_ids],
            status_ids,
        )
        target_ids = (
            rng.choice(pool + _UNKNOWN_IDS * 3) if rng.random() < 0.3 else None
            for pool in id_pools
        )
        return *target_ids, random_timestamp()

    tables = {
        "categories": categories,
        "order_statuses": statuses,
        "customers": [
            (id_, random_name(), random_email(), *random_location(), random_timestamp())
            for id_ in customer_ids
        ],
        "products": [
            (id_, random_name(), pick_skewed_key(category_ids), random_price())
            for id_ in product_ids
        ],
        "orders": [
            (
                id_,
                pick_skewed_key(customer_ids[:40]),
                pick_skewed_key(status_ids),
                random_date(),
            )
            for id_ in order_ids
        ],
        "order_items": [(id_, *make_line_values(order_ids)) for id_ in line_ids],
    }
    incoming_lines = add_duplicates([make_incoming_line() for _ in range(250 * scale)])
    return tables | {
        "incoming_customers": add_row_ids(
            add_duplicates([make_signup() for _ in range(250 * scale)])
        ),
        "incoming_lines": add_row_ids(
            [(rng.randrange(-5, 220 * scale), *row) for row in incoming_lines]
        ),
        "order_changes": add_duplicates(
            [make_order_change(id_) for id_ in generate_ids(350 * scale)]
        ),
        "price_changes": add_duplicates(
            [make_price_change(id_) for id_ in generate_ids(400 * scale)]
        ),
        "delete_requests": add_row_ids(
            [make_delete_request() for _ in range(70 * scale)]
        ),
        "dump_statements": add_row_ids(
            [(text,) for text in _build_sql_dump(tables, rng)]
        ),
    }


def insert_statement(table: str, row: tuple) -> str:
    def to_sql_literal(value) -> str:
        if isinstance(value, datetime):
            value = value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        if isinstance(value, str | date):
            return "'" + str(value).replace("'", "''") + "'"
        return f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)

    return f"INSERT INTO {table} VALUES({','.join(map(to_sql_literal, row))});"


def _build_sql_dump(
    tables: dict[str, list[tuple]], rng: random.Random
) -> list[str | None]:
    """Build a stale SQL dump with duplicate keys and deliberately corrupted statements."""
    valid = [
        insert_statement(name, row) for name in tables for row in tables[name][2:120]
    ]
    duplicates = [
        insert_statement(name, (rng.choice(rows)[0], *rng.choice(rows)[1:]))
        for name, rows in tables.items()
        for _ in range(8)
    ]
    truncated = [text[: rng.randrange(len(text))] for text in rng.sample(valid, 30)]
    edge_cases = [
        None,
        "",
        "COMMIT;",
        "INSERT INTO scratch VALUES(1);",
        "insert into categories VALUES(70,'a');",
        " INSERT INTO categories VALUES(71,'a');",
        "INSERT INTO categories VALUES(72,'a');\n",
        "INSERT INTO categories VALUES(73, 'a');",
        "INSERT INTO categories VALUES(74,NULL);",
        "INSERT INTO categories VALUES(75,'a'b');",
        "INSERT INTO categories VALUES(+76,'a');",
        "INSERT INTO categories VALUES(0077,'''');",
        "INSERT INTO categories VALUES(77,'again');",
        "INSERT INTO categories VALUES(9223372036854775808,'a');",
        "INSERT INTO categories VALUES(-9223372036854775808,'a');",
        "INSERT INTO products VALUES(9001,'a',1,1.234);",
        "INSERT INTO products VALUES(9002,'a',1,10000000000);",
        "INSERT INTO products VALUES(9003,'a',1,-9999999999.99);",
        "INSERT INTO products VALUES(9004,'a',1,1.);",
        "INSERT INTO orders VALUES(9001,1,1,'2022-02-29');",
        "INSERT INTO orders VALUES(9002,1,1,'2022-2-1');",
        "INSERT INTO order_items VALUES(90001,1,1,2147483648,1);",
        "INSERT INTO order_items VALUES(90002,1,1,1,1,1);",
        "INSERT INTO customers VALUES(9001,'a','b','c','d','2022-03-04T24:00:00.000Z');",
    ]
    statements = valid + duplicates + truncated + edge_cases
    return rng.sample(statements, len(statements))
