"""Schemas and constraints for the shop's six tables, and schemas for their input feeds.

Parquet does not enforce constraints, so these declarations are the source of truth: reads,
validation, cascading deletes and load order are all derived from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from graphlib import TopologicalSorter
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY, INSTANT = DateType(), TimestampType()
MONEY = DecimalType(12, 2)

CASCADE, RESTRICT = "cascade", "restrict"

HOME_COUNTRY = "Estonia"
NEW, PAID, CANCELLED = "new", "paid", "cancelled"
# Order lifecycle statuses, sorted by status id.
STATUSES = (NEW, PAID, "shipped", "delivered", CANCELLED)


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the ``id`` of a row in the ``parent`` table."""

    column: str
    parent: str
    on_delete: str = RESTRICT

    @property
    def subject(self) -> str:
        """The name of the referenced entity, such as ``order`` for ``order_id``."""
        return self.column.removesuffix("_id")


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Its primary key is always the column ``id``."""

    name: str
    schema: StructType
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def columns_of_type(self, data_type: DataType) -> list[str]:
        return [column.name for column in self.schema if column.dataType == data_type]

    def to_json(self) -> dict:
        return {
            "name": self.name,
            "schema": self.schema.jsonValue(),
            "primary_key": "id",
            "unique": list(self.unique),
            "foreign_keys": [asdict(key) for key in self.foreign_keys],
            "defaults": self.defaults,
        }

    @classmethod
    def from_json(cls, data: dict) -> Table:
        return cls(
            name=data["name"],
            schema=StructType.fromJson(data["schema"]),
            unique=tuple(data["unique"]),
            foreign_keys=tuple(ForeignKey(**key) for key in data["foreign_keys"]),
            defaults=data["defaults"],
        )


class TableProvider(Protocol):
    """A lookup of DataFrames by table name, such as a ``Shop``, a ``Dataset`` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def _non_nullable_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype, nullable=False) for name, dtype in columns.items()]
    )


def _nullable_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


CATEGORIES = Table(
    "categories", _non_nullable_schema(id=ID, name=TEXT), unique=("name",)
)
ORDER_STATUSES = Table(
    "order_statuses", _non_nullable_schema(id=ID, name=TEXT), unique=("name",)
)
CUSTOMERS = Table(
    "customers",
    _non_nullable_schema(
        id=ID, name=TEXT, email=TEXT, city=TEXT, country=TEXT, created_at=INSTANT
    ),
    unique=("email",),
    defaults={"country": HOME_COUNTRY},
)
PRODUCTS = Table(
    "products",
    _non_nullable_schema(id=ID, name=TEXT, category_id=ID, price=MONEY),
    foreign_keys=(ForeignKey("category_id", "categories"),),
)
ORDERS = Table(
    "orders",
    _non_nullable_schema(id=ID, customer_id=ID, status_id=ID, order_date=DAY),
    foreign_keys=(
        ForeignKey("customer_id", "customers", CASCADE),
        ForeignKey("status_id", "order_statuses"),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    _non_nullable_schema(
        id=ID, order_id=ID, product_id=ID, quantity=COUNT, unit_price=MONEY
    ),
    foreign_keys=(
        ForeignKey("order_id", "orders", CASCADE),
        ForeignKey("product_id", "products"),
    ),
)

# Parents come before their children.
SHOP_TABLES = (CATEGORIES, ORDER_STATUSES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
SHOP = {table.name: table for table in SHOP_TABLES}

# A standby copy stores its own non-lookup tables under these names and shares the lookup tables.
STANDBY = {
    name: f"standby_{name}"
    for name in ("customers", "products", "orders", "order_items")
}

# Schemas of the raw input feeds, before validation.
FEEDS = {
    "incoming_customers": _nullable_schema(
        row_no=ID,
        name=TEXT,
        email=TEXT,
        city=TEXT,
        country=TEXT,
        country_given=FLAG,
        created_at=TEXT,
    ),
    "incoming_lines": _nullable_schema(
        row_no=ID,
        batch_id=ID,
        id=ID,
        order_id=ID,
        product_id=ID,
        quantity=COUNT,
        unit_price=MONEY,
        added_at=INSTANT,
    ),
    "order_changes": _nullable_schema(
        event_id=ID,
        order_id=ID,
        customer_id=ID,
        status_id=ID,
        order_date=DAY,
        changed_at=INSTANT,
        received_at=INSTANT,
    ),
    "price_changes": _nullable_schema(
        change_id=ID, product_id=ID, price=MONEY, changed_at=INSTANT
    ),
    "delete_requests": _nullable_schema(
        request_id=ID,
        customer_id=ID,
        order_id=ID,
        product_id=ID,
        category_id=ID,
        status_id=ID,
        requested_at=INSTANT,
    ),
    "dump_statements": _nullable_schema(line_no=ID, sql_text=TEXT),
    **{
        standby_name: SHOP[name].schema.toNullable()
        for name, standby_name in STANDBY.items()
    },
}


def group_by_dependency_level(
    tables: Iterable[Table] = SHOP_TABLES,
) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, each table in a later group than its parents."""
    by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter()
    for table in by_name.values():
        sorter.add(
            table.name,
            *(key.parent for key in table.foreign_keys if key.parent in by_name),
        )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        yield [by_name[name] for name in ready]
        sorter.done(*ready)
