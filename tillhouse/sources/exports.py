"""Portable exports: data files plus a manifest with schemas, constraints, counts and checksums.

The manifest is written last, so a folder without one is an incomplete export.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checksums import checksum
from tillhouse.schema import SHOP_TABLES, Table, TableProvider
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import ManifestLog, unique_path, join_path, writer

# JSON Lines is the text format: unlike CSV, it preserves nulls, empty strings and line breaks.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


class InvalidExportError(ValueError):
    """An export is incomplete, corrupt or failed authentication, so nothing was restored."""


def write_export(
    spark: SparkSession,
    tables: TableProvider,
    folder: str,
    file_format: str = "parquet",
    table_defs: Sequence[Table] = SHOP_TABLES,
    reserved_ids: Mapping[str, int] | None = None,
) -> None:
    """Export tables to ``folder``, computing row counts and checksums during the write.

    ``reserved_ids`` holds the highest id ever issued for tables where, after deletes, it exceeds
    the highest remaining id.
    """
    options = FORMAT_OPTIONS[file_format]

    def write_table(table: Table) -> dict:
        observation = Observation()
        path = new_table_folder(table)
        df = _observe_metrics(tables[table.name].select(table.columns), observation)
        writer(df).options(**options).save(join_path(folder, path), file_format)
        return {"table": table.to_json(), "folder": path, **observation.get}

    entries = map_concurrently(spark, write_table, table_defs)
    manifest = {
        "format": file_format,
        "tables": entries,
        "reserved_ids": dict(reserved_ids or {}),
    }
    publish_manifest(spark, folder, manifest)


def restore_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> Dataset:
    """Restore an export as a new dataset, using only the export's files.

    Nothing is committed if a record is unreadable or a table's row count or checksum is wrong.
    """
    manifest = read_manifest(spark, folder)
    if manifest["format"] not in FORMAT_OPTIONS:
        raise InvalidExportError(f"the export is in the format {manifest['format']}")

    def restore_table(dataset: Dataset, table: Table, entry: dict) -> None:
        reader = spark.read.schema(table.schema).options(
            **FORMAT_OPTIONS[manifest["format"]]
        )
        df = reader.load(
            join_path(folder, entry["folder"]), manifest["format"], mode="FAILFAST"
        )
        observation = Observation()
        dataset.replace(table.name, _observe_metrics(df, observation), table)
        for metric, actual in observation.get.items():
            if actual != entry[metric]:
                raise InvalidExportError(
                    f"{table.name} has {metric} {actual}, not {entry[metric]}"
                )

    return restore_tables(spark, manifest, target, restore_table)


def restore_tables(
    spark: SparkSession,
    manifest: dict,
    target: str | None,
    restore_table: Callable[[Dataset, Table, dict], None],
) -> Dataset:
    """Call ``restore_table`` for every table in a manifest, and commit only if all succeed."""
    dataset = Dataset.replacing(spark, target)

    def restore_entry(entry: dict) -> None:
        table = Table.from_json(entry["table"])
        with refusing_unreadable(table.name):
            restore_table(dataset, table, entry)
        dataset.reserve_ids(table.name, manifest["reserved_ids"].get(table.name))

    map_concurrently(spark, restore_entry, manifest["tables"])
    dataset.commit()
    return dataset


def new_table_folder(table: Table) -> str:
    """Return a unique path for a table's data, so files from an aborted export are never read."""
    return unique_path(table.name, "rows")


def publish_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    manifest_log = ManifestLog(spark, folder, "_manifests")
    manifest_log.publish(manifest_log.latest_number() + 1, manifest)


def is_export(spark: SparkSession, folder: str) -> bool:
    return ManifestLog(spark, folder, "_manifests").latest_number() > 0


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read an export's latest manifest and validate its paths, since it is untrusted input."""
    manifest_log = ManifestLog(spark, folder, "_manifests")
    version = manifest_log.latest_number()
    if not version:
        raise InvalidExportError(f"{folder} holds no finished export")
    try:
        manifest = manifest_log.read(version)
        table_paths = [
            f"{entry['table']['name']}:{entry['folder']}"
            for entry in manifest["tables"]
        ]
    except (Py4JJavaError, ValueError, KeyError, TypeError) as error:
        raise InvalidExportError("the manifest is unreadable") from error
    if not all(
        re.fullmatch(r"(\w+):\1/rows-\w+", table_path) for table_path in table_paths
    ):
        raise InvalidExportError("the manifest points outside the export")
    return manifest


@contextmanager
def refusing_unreadable(name: str) -> Iterator[None]:
    """Re-raise Spark errors from processing a table's files as ``InvalidExportError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise InvalidExportError(
            f"the files of {name} could not be restored"
        ) from error


def _observe_metrics(df: DataFrame, observation: Observation) -> DataFrame:
    return df.observe(
        observation,
        F.count("*").alias("row_count"),
        F.max("id").alias("last_id"),
        checksum(df.columns).alias("checksum"),
    )
