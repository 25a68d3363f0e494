"""Read the shop's tables and feeds with their declared schemas.

A source folder is either a dataset written by this library or plain Parquet, with a file or a
folder called ``shop_<table>.parquet`` per table and ``<feed>.parquet`` per feed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tillhouse.operators.lookups import filter_by_keys_with_pruning
from tillhouse.schema import FEEDS, SHOP, SHOP_TABLES, STANDBY
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import join_path

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """Source files do not have the declared columns and types."""


class Shop:
    """The six tables of a source folder, loaded lazily.

    ``shop["orders"]`` returns a table as stored. The properties rename ``id`` and ``name`` to
    match the foreign keys, so that any two tables can be joined by column name.
    """

    def __init__(
        self, spark: SparkSession, source: str, overlay: Dataset | None = None
    ):
        """Tables in the ``overlay`` dataset take precedence over those in ``source``."""
        self.spark = spark
        self._source = source
        self._datasets = [
            dataset for dataset in (overlay, Dataset(spark, source)) if dataset
        ]
        for dataset in self._datasets:
            if dataset.notes.get("ready") is False:
                log.warning(
                    "%s failed its foreign key audit when it was loaded", dataset.root
                )
            if violations := dataset.notes.get("broken_rules"):
                log.warning(
                    "%s was loaded with rows that break rules: %s",
                    dataset.root,
                    violations,
                )

    def __getitem__(self, name: str) -> DataFrame:
        if dataset := self._holder(name):
            return dataset[name]
        return self.spark.read.schema(SHOP[name].schema).parquet(self._plain_path(name))

    def create_views(self) -> None:
        """Register each of the six tables as a Spark SQL temp view with the same name."""
        for name in SHOP:
            self[name].createOrReplaceTempView(name)

    def sorted_by(self, name: str, column: str) -> DataFrame:
        """Return a table in the layout best suited to filtering on ``column``."""
        dataset = self._holder(name)
        return dataset.sorted_by(name, column) if dataset else self[name]

    def look_up(self, name: str, column: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the given keys, pruning the scan when the key set is small."""
        return filter_by_keys_with_pruning(
            self.sorted_by(name, column), column, keys_df
        )

    def state(self, name: str) -> list[str] | None:
        """Return a token that changes whenever the table does, or None for unversioned files."""
        dataset = self._holder(name)
        return dataset and [
            *dataset.tables[name].folders,
            *dataset.tables[name].changes,
        ]

    def last_id(self, name: str) -> int | None:
        """Return the highest id a table is known to have contained, or None if there is none."""
        if last_ids := [
            dataset.tables[name].last_id
            for dataset in self._datasets
            if name in dataset
        ]:
            return max(
                (last_id for last_id in last_ids if last_id is not None), default=None
            )
        return self[name].agg({"id": "max"}).first()[0]

    def reserved_ids(self) -> dict[str, int]:
        """Return the highest id ever issued for each table tracked by a stored dataset."""
        return {name: self.last_id(name) for name in SHOP if self._holder(name)}

    def stored_types(self) -> dict[str, dict[str, DataType]]:
        """Return the actual column names and types in each table's files."""

        def read_column_types(name: str) -> dict[str, DataType]:
            dataset = self._holder(name)
            df = (
                dataset[name]
                if dataset
                else self.spark.read.parquet(self._plain_path(name))
            )
            return {field.name: field.dataType for field in df.schema}

        return dict(zip(SHOP, map_concurrently(self.spark, read_column_types, SHOP)))

    def require_declared_schemas(self) -> None:
        """Raise on missing, extra or mistyped columns, which an explicit read schema can hide."""
        types_by_table = self.stored_types()
        for table in SHOP_TABLES:
            expected = {field.name: field.dataType for field in table.schema}
            actual = types_by_table[table.name]
            mismatched = [
                name
                for name in expected | actual
                if expected.get(name) != actual.get(name)
            ]
            if mismatched:
                raise SchemaMismatch(
                    f"{table.name} does not fit its schema in {', '.join(mismatched)}"
                )

    @property
    def categories(self) -> DataFrame:
        return self["categories"].withColumnsRenamed(
            {"id": "category_id", "name": "category"}
        )

    @property
    def statuses(self) -> DataFrame:
        return self["order_statuses"].withColumnsRenamed(
            {"id": "status_id", "name": "status"}
        )

    @property
    def customers(self) -> DataFrame:
        return self["customers"].withColumnRenamed("id", "customer_id")

    @property
    def products(self) -> DataFrame:
        return self["products"].withColumnsRenamed(
            {"id": "product_id", "name": "product_name"}
        )

    @property
    def orders(self) -> DataFrame:
        return self["orders"].withColumnRenamed("id", "order_id")

    @property
    def lines(self) -> DataFrame:
        return self["order_items"].withColumnRenamed("id", "line_id")

    def _holder(self, name: str) -> Dataset | None:
        return next((dataset for dataset in self._datasets if name in dataset), None)

    def _plain_path(self, name: str) -> str:
        return join_path(self._source, f"shop_{name}.parquet")


def feed_path(source: str, name: str) -> str:
    return join_path(source, f"{name}.parquet")


def read_feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all rows currently available in a feed."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(source, name))


def read_standby(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the six tables of a source folder's standby replica, which enforces no constraints."""
    shop = Shop(spark, source)
    return {
        name: read_feed(spark, source, STANDBY[name]) if name in STANDBY else shop[name]
        for name in SHOP
    }
