"""A versioned folder of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder deletes it before the new rows are
persisted. So every write goes to a new folder, and a numbered manifest, written last, lists the
folders that make up each table::

    <root>/orders/rows-<random>/part-*.parquet
    <root>/_versions/00000002.json

Readers use the latest manifest, so they never see partial writes from a failed job, and
earlier versions stay readable. A dataset supports only one writer at a time.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import all_of, latest_per_key, literal_frame
from tillhouse.operators.joins import is_broadcastable
from tillhouse.schema import SHOP, Table, TableProvider, group_by_dependency_level
from tillhouse.session import map_concurrently
from tillhouse.sources.files import (
    HadoopFileSystem,
    ManifestLog,
    unique_path,
    join_path,
    writer,
)
from tillhouse.sources.workspace import new_output_folder, stage

log = logging.getLogger(__name__)

# Maps folder paths, relative to the dataset root, to their row counts.
Folders = dict[str, int]

DELETED = "_deleted"
_SEQUENCE = "_sequence"

# Frequent small writes are compacted once a table spans more folders than this.
MAX_FOLDERS = 16
# Adjacent values in a sorted copy are similar, so Parquet v2 delta encodings compress them well.
_SORTED_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass
class TableMetadata:
    """The manifest entry for one table."""

    schema: dict
    rules: dict | None = None
    last_id: int | None = None
    folders: Folders = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    changes: Folders = field(default_factory=dict)
    sorted_copies: dict[str, Folders] = field(default_factory=dict)
    seconds: float = 0.0

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def written_rows(self) -> int:
        """The row count of the table's base folders, before pending changes are applied."""
        return sum(self.folders.values())


class Dataset:
    """A dataset snapshot plus any uncommitted changes, which ``commit`` publishes."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        """Open the latest or the given version. Without ``root``, start in a new folder."""
        self.spark = spark
        self.root = str(root) if root else new_output_folder(spark, "dataset")
        self._manifests = ManifestLog(spark, self.root, "_versions")
        self.version = self._manifests.latest_number() if version is None else version
        manifest = self._manifests.read(self.version) if self.version else {}
        self.notes: dict = manifest.get("notes", {})
        self.tables = {
            name: TableMetadata(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @classmethod
    def replacing(cls, spark: SparkSession, root: str | None = None) -> Dataset:
        """Start with no tables, so that the next commit replaces the whole dataset at ``root``."""
        dataset = cls(spark, root)
        dataset.tables, dataset.notes = {}, {}
        return dataset

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's current rows."""
        return self._current(self.tables[name], self.tables[name].folders)

    def rules(self, name: str) -> Table:
        """Return the keys, required columns, defaults and delete rules stored with a table."""
        return Table.from_json(self.tables[name].rules)

    def last_id(self, name: str) -> int:
        """Return the highest id ever written to or reserved for a table, or 0 if there is none."""
        return self.tables[name].last_id or 0

    def sorted_by(self, name: str, column: str) -> DataFrame:
        """Read a table for filtering on ``column``, using the copy sorted by it if one exists."""
        table = self.tables[name]
        return self._current(table, table.sorted_copies.get(column, table.folders))

    def create(self, name: str, schema: StructType, rules: Table | None = None) -> None:
        """Create an empty, typed table. A shop table keeps its constraints and its highest id."""
        rules = rules or SHOP.get(name)
        last_id = self.tables[name].last_id if name in self else None
        stored_schema = (rules.schema if rules else schema).jsonValue()
        self.tables[name] = TableMetadata(
            stored_schema, rules and rules.to_json(), last_id
        )

    def ensure(self, name: str, schema: StructType | str) -> None:
        """Create a table if it does not exist."""
        if name not in self:
            self.create(
                name, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def replace(self, name: str, rows: DataFrame, rules: Table | None = None) -> None:
        """Overwrite a table with ``rows``."""
        self.create(name, rows.schema, rules)
        self.append(name, rows)

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Like :meth:`replace`, but keep the table definition and rebuild its sorted copies."""
        self.ensure(name, rows.schema)
        table = self.tables[name]
        sort_key = next(iter(table.sorted_copies), None)
        table.folders = self._write(
            name, rows.select(table.struct.names), sort_key, is_whole=True
        )
        table.changes = {}
        if sort_key:
            self.store_sorted(
                name, self[name], list(table.sorted_copies), in_order=True
            )

    def fold(self, name: str) -> None:
        """Compact a table's pending changes into its base folders and sorted copies.

        If the changed keys are small enough to broadcast, each folder is copied without them. That
        preserves its sort order, so only the new rows are sorted. Otherwise the table is rewritten.
        """
        table = self.tables[name]
        changes = self._newest_changes(table)
        keys = changes.select(table.key)
        if not is_broadcastable(keys):
            self.rewrite(name, self[name])
            return

        def drop_changed_keys(order: str | None, folders: Folders) -> Folders:
            def rewrite_folder(folder: str) -> Folders:
                unchanged = _exclude_keys(
                    self._read({folder: folders[folder]}, table.struct), keys
                )
                return self._write(
                    name, unchanged, order, len(folders) == 1, in_order=True
                )

            results = map_concurrently(self.spark, rewrite_folder, folders)
            return {
                folder: row_count
                for result in results
                for folder, row_count in result.items()
            }

        self._change_copies(name, drop_changed_keys)
        table.changes = {}
        self.append(name, changes.filter(~F.col(DELETED)))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def load(self, tables: TableProvider) -> None:
        """Replace the six shop tables, parents before their children."""
        for level in group_by_dependency_level():
            self.replace_all({table.name: tables[table.name] for table in level})

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table and its sorted copies, creating the table if needed."""
        self.ensure(name, rows.schema)
        table = self.tables[name]
        if table.changes:
            self.upsert(name, rows, table.key)
            return
        rows = self._for_each_copy(name, rows)

        def append_and_compact(order: str | None, folders: Folders) -> Folders:
            folders = folders | self._write(name, rows, order, is_whole=not folders)
            if len(folders) <= MAX_FOLDERS:
                return folders
            by_size = sorted(folders.items(), key=lambda item: item[1])
            small = by_size[: MAX_FOLDERS // 2]
            large = by_size[MAX_FOLDERS // 2 :]
            return dict(large) | self._write(
                name, self._read(dict(small), table.struct), order
            )

        self._change_copies(name, append_and_compact)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or update one row per key; a row with ``DELETED`` true deletes its key.

        Only the given rows are written; they are merged on read with the table or its sorted
        copies. Beyond ``MAX_FOLDERS`` change folders, they are compacted: into the table if they
        reach a quarter of its row count, otherwise into a single change folder.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        if name not in self or not (
            self.tables[name].written_rows or self.tables[name].changes
        ):
            self.append(
                name,
                rows.filter(~F.col(DELETED)).drop(DELETED).sortWithinPartitions(*key),
            )
            return
        table = self.tables[name]
        columns = table.struct.fieldNames()
        changes = rows.select(
            *columns, DELETED, F.lit(len(table.changes)).alias(_SEQUENCE)
        )
        table.changes |= self._write(name, changes.sortWithinPartitions(*key))
        table.key = list(key)
        if len(table.changes) <= MAX_FOLDERS:
            return
        if 4 * sum(table.changes.values()) >= table.written_rows:
            self.rewrite(name, self[name])
        else:
            compacted = self._newest_changes(table).withColumn(_SEQUENCE, F.lit(0))
            table.changes = self._write(name, compacted)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows with the given distinct keys, writing only tombstones."""
        empty = self._read({}, self.tables[name].struct)
        tombstones = empty.unionByName(keys, allowMissingColumns=True).withColumn(
            DELETED, F.lit(True)
        )
        self.upsert(name, tombstones, keys.columns)

    def store_sorted(
        self, name: str, rows: DataFrame, columns: Sequence[str], in_order: bool = False
    ) -> None:
        """Store a table sorted by the first column, with a sorted copy for each of the others.

        The copies stay in sync with later changes. ``in_order`` means the stored table is already
        sorted by the first column. The id is part of every sort key, so the rows of a skewed value
        can be split across multiple files.
        """
        if not in_order:
            self.create(name, rows.schema)
        table = self.tables[name]
        table.sorted_copies = dict.fromkeys(columns, {}) | {columns[0]: table.folders}
        self._change_copies(
            name,
            lambda order, folders: folders
            or self._write(name, rows, order, is_whole=True),
        )

    def reserve_ids(self, name: str, up_to: int | None) -> None:
        """Advance a table's id high-water mark to ``up_to``, so that those ids are not reissued."""
        table = self.tables[name]
        if up_to is not None and (table.last_id is None or up_to > table.last_id):
            table.last_id = up_to

    def commit(self) -> None:
        """Publish all changes atomically as the next version."""
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        self._manifests.publish(
            self.version + 1, {"tables": tables, "notes": self.notes}
        )
        self.version += 1

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not referenced by the latest versions, for the owner's retention policy."""
        referenced = set()
        for version in self._manifests.numbers()[-keep_versions:]:
            for table in Dataset(self.spark, self.root, version).tables.values():
                referenced.update(
                    table.folders, table.changes, *table.sorted_copies.values()
                )
        fs = HadoopFileSystem(self.spark)
        return [
            join_path(self.root, name, folder)
            for name in fs.names_in(self.root)
            for folder in fs.names_in(join_path(self.root, name))
            if folder.startswith("rows-") and join_path(name, folder) not in referenced
        ]

    def _read(self, folders: Folders, schema: StructType) -> DataFrame:
        paths = [
            join_path(self.root, folder)
            for folder, row_count in folders.items()
            if row_count
        ]
        if not paths:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self, table: TableMetadata, folders: Folders) -> DataFrame:
        """Read one copy of a table and apply its pending changes (merge-on-read)."""
        rows = self._read(folders, table.struct)
        if not table.changes:
            return rows
        changes = self._newest_changes(table)
        unchanged = _exclude_keys(rows, changes.select(table.key))
        return unchanged.unionByName(
            changes.filter(~F.col(DELETED)).select(rows.columns)
        )

    def _for_each_copy(self, name: str, rows: DataFrame) -> DataFrame:
        """Select the table's columns, materializing once if several sorted copies need the rows."""
        table = self.tables[name]
        rows = rows.select(table.struct.fieldNames())
        return stage(rows) if len(table.sorted_copies) > 1 else rows

    def _change_copies(
        self, name: str, update: Callable[[str | None, Folders], Folders]
    ) -> None:
        """Apply ``update`` to each sorted copy's folders, or to an unsorted table's folders."""
        table = self.tables[name]
        copies = table.sorted_copies or {None: table.folders}
        updated = map_concurrently(
            self.spark, lambda order: update(order, copies[order]), copies
        )
        table.folders, table.sorted_copies = updated[0], dict(
            zip(table.sorted_copies, updated)
        )

    def _newest_changes(self, table: TableMetadata) -> DataFrame:
        schema = table.struct.add(DELETED, "boolean").add(_SEQUENCE, "integer")
        changes = self._read(table.changes, schema)
        return (
            latest_per_key(changes, table.key, [_SEQUENCE])
            if len(table.changes) > 1
            else changes
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        order: str | None = None,
        is_whole: bool = False,
        in_order: bool = False,
    ) -> Folders:
        """Write rows to a new folder, sorted by ``order`` if given; return it with its row count.

        An empty folder is returned only if it holds the whole table, to preserve the schema.
        """
        table = self.tables[name]
        rows = rows.orderBy(order, "id") if order and not in_order else rows
        folder = unique_path(name, "rows")
        metric_exprs = [F.count("*").alias("rows")]
        if table.rules:
            metric_exprs.append(F.max("id").alias("last_id"))
        observation = Observation()
        start_time = time.perf_counter()
        options = _SORTED_WRITE_OPTIONS if order else {}
        df_writer = writer(rows.observe(observation, *metric_exprs)).options(**options)
        df_writer.parquet(join_path(self.root, folder))
        metrics = observation.get
        seconds = time.perf_counter() - start_time
        table.seconds += seconds
        self.reserve_ids(name, metrics.get("last_id"))
        log.info("wrote %d rows of %s in %.2f s", metrics["rows"], name, seconds)
        return {folder: metrics["rows"]} if metrics["rows"] or is_whole else {}


def publish(rows: DataFrame, name: str, target: str | None) -> DataFrame:
    """Store rows as one table of the dataset at ``target``, and return the stored table."""
    dataset = Dataset(rows.sparkSession, target)
    dataset.replace(name, rows)
    dataset.commit()
    return dataset[name]


def _exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    join_condition = all_of(
        rows[column].eqNullSafe(keys[column]) for column in keys.columns
    )
    return rows.join(keys, join_condition, "left_anti")
