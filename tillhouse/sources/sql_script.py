"""Export a dataset as a multi-file SQL script that a database or this library can load.

The manifest lists the files and their sizes in execution order: the DDL, each table's inserts
(parent tables before child tables), and the commit. The script runs as a single transaction, so a
truncated script restores nothing.

Values may contain line breaks and text that looks like a statement. Each insert is therefore
followed by a comment with a random token, which lets Spark split the files without parsing SQL.

Insert files may be gzipped. Their content is the same, and a restore reads either form.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checksums import checksum
from tillhouse.operators.frames import any_null, union_all
from tillhouse.schema import SHOP_TABLES, Table, TableProvider
from tillhouse.session import map_concurrently
from tillhouse.sources import exports, sql_dump
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.exports import InvalidExportError
from tillhouse.sources.files import HadoopFileSystem, join_path, writer

FORMAT = "sql"


def write_script(
    spark: SparkSession,
    tables: TableProvider,
    folder: str,
    table_defs: Sequence[Table] = SHOP_TABLES,
    reserved_ids: Mapping[str, int] | None = None,
    compression: str = "none",
) -> None:
    token = secrets.token_hex(8)
    fs = HadoopFileSystem(spark)
    separator = f"\n-- {token}\n"
    options = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}

    def write_inserts(table: Table) -> dict:
        observation = Observation()
        path = exports.new_table_folder(table)
        inserts_df = tables[table.name].select(
            sql_dump.insert_statement(table).alias("sql_text")
        )
        text_writer = writer(
            inserts_df.observe(observation, *_manifest_metrics())
        ).options(**options)
        text_writer.text(join_path(folder, path), lineSep=separator)
        return {"table": table.to_json(), "folder": path, **observation.get}

    def write_sql_file(prefix: str, *statements: str) -> dict[str, int]:
        name = f"{prefix}-{token}.sql"
        content = "".join(f"{line}\n" for line in statements).encode()
        fs.publish(join_path(folder, name), content)
        return {name: len(content)}

    entries = map_concurrently(spark, write_inserts, table_defs)
    file_sizes = write_sql_file(
        "begin", "BEGIN;", *map(sql_dump.create_statement, table_defs)
    )
    file_sizes |= _get_insert_file_sizes(fs, folder, entries) | write_sql_file(
        "commit", "COMMIT;"
    )
    manifest = {
        "format": FORMAT,
        "files": file_sizes,
        "separator": separator,
        "tables": entries,
        "reserved_ids": dict(reserved_ids or {}),
    }
    exports.publish_manifest(spark, folder, manifest)


def restore_script(
    spark: SparkSession, folder: str, target: str | None = None
) -> Dataset:
    """Restore a dataset using only a script's folder. Nothing is committed if it is invalid."""
    manifest = _read_validated_manifest(spark, folder)

    def restore_table(dataset: Dataset, table: Table, entry: dict) -> None:
        read_metrics = Observation()
        parse_metrics = Observation()
        statements_df = _read_statements(spark, folder, manifest, entry).observe(
            read_metrics, *_manifest_metrics()
        )
        malformed_count = F.count_if(any_null(table.required)).alias("damaged")
        df = sql_dump.parse_inserts(statements_df, table).observe(
            parse_metrics, malformed_count
        )
        dataset.replace(table.name, df, table)
        if (
            parse_metrics.get["damaged"]
            or not read_metrics.get.items() <= entry.items()
        ):
            raise InvalidExportError(f"the inserts into {table.name} are damaged")

    return exports.restore_tables(spark, manifest, target, restore_table)


def read_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a script's inserts as ``sql_text``, each with a unique ``line_no``."""
    manifest = _read_validated_manifest(spark, folder)
    inserts_df = union_all(
        _read_statements(spark, folder, manifest, entry) for entry in manifest["tables"]
    )
    return inserts_df.select(
        F.monotonically_increasing_id().alias("line_no"), "sql_text"
    )


def _manifest_metrics() -> list[Column]:
    return [F.count("*").alias("row_count"), checksum(["sql_text"]).alias("checksum")]


def _read_statements(
    spark: SparkSession, folder: str, manifest: dict, entry: dict
) -> DataFrame:
    path = join_path(folder, entry["folder"])
    return spark.read.text(path, lineSep=manifest["separator"]).toDF("sql_text")


def _get_insert_file_sizes(
    fs: HadoopFileSystem, folder: str, entries: Sequence[dict]
) -> dict[str, int]:
    return {
        join_path(entry["folder"], name): size
        for entry in entries
        for name, size in fs.sizes_in(join_path(folder, entry["folder"])).items()
    }


def _read_validated_manifest(spark: SparkSession, folder: str) -> dict:
    manifest = exports.read_manifest(spark, folder)
    fs = HadoopFileSystem(spark)
    if manifest["format"] != FORMAT:
        raise InvalidExportError(f"the export is in the format {manifest['format']}")
    actual_sizes = fs.sizes_in(folder) | _get_insert_file_sizes(
        fs, folder, manifest["tables"]
    )
    for name, expected_size in manifest["files"].items():
        if actual_sizes.get(name) != expected_size:
            raise InvalidExportError(f"{name} is missing or cut off")
    return manifest
