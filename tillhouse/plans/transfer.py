"""Export, encrypt, transfer, restore and compare whole datasets."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checksums import content_totals
from tillhouse.functions.money import id_sum
from tillhouse.operators.comparison import audit_copy, difference_counts
from tillhouse.operators.constraints import IntegrityError
from tillhouse.operators.frames import literal_frame, union_with_label, union_summaries
from tillhouse.schema import INSTANT, SHOP, Table, TableProvider
from tillhouse.session import map_concurrently
from tillhouse.sources import encrypted, exports, sql_dump, sql_script
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop, read_feed, read_standby
from tillhouse.sources.workspace import new_output_folder, temporary_folder

_MANIFEST_REPORT_SCHEMA = """
    table_name string, load_order int, column_names string, row_count bigint, last_id bigint,
    checksum string
"""
_TRIAL_REPORT_SCHEMA = (
    "scenario string, accepted boolean, restored_rows bigint, reason string"
)


def export_dataset(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export all schemas and rows to a self-describing folder, and return its manifest."""
    shop = Shop(spark, source)
    folder = target or new_output_folder(spark, "export")
    exports.write_export(
        spark, shop, folder, file_format, reserved_ids=shop.reserved_ids()
    )
    report_rows = []
    for load_order, entry in enumerate(
        exports.read_manifest(spark, folder)["tables"], start=1
    ):
        table = Table.from_json(entry["table"])
        metrics = entry["row_count"], entry["last_id"], entry["checksum"]
        report_rows.append((table.name, load_order, ",".join(table.columns), *metrics))
    return literal_frame(spark, report_rows, _MANIFEST_REPORT_SCHEMA)


def export_encrypted(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    passphrase: str | None = None,
) -> DataFrame:
    """Write an encrypted export, and return its row and block counts per table.

    Without ``target`` this is a trial run, and the passphrase defaults to a random one.
    """
    if target and not passphrase:
        raise ValueError("an export that is to be kept needs a passphrase")
    shop = Shop(spark, source)
    folder = target or new_output_folder(spark, "export")
    passphrase = passphrase or secrets.token_urlsafe()
    encrypted.write_encrypted(
        spark, shop, folder, passphrase, reserved_ids=shop.reserved_ids()
    )
    report_rows = [
        (entry["table"]["name"], entry["row_count"], entry["blocks"])
        for entry in exports.read_manifest(spark, folder)["tables"]
    ]
    return literal_frame(
        spark, report_rows, "table_name string, row_count bigint, blocks bigint"
    )


def restore_backup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    passphrase: str | None = None,
) -> DataFrame:
    """Restore the export or SQL script in ``source``, decrypting it if a passphrase is given.

    Returns control totals per restored table.
    """
    if passphrase is not None:
        return _control_totals(
            encrypted.restore_encrypted(spark, source, passphrase, target)
        )
    is_script = exports.read_manifest(spark, source)["format"] == sql_script.FORMAT
    restore = sql_script.restore_script if is_script else exports.restore_export
    return _control_totals(restore(spark, source, target))


def import_dataset(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy a dataset losslessly via a JSON export, and return the restored customers."""
    with temporary_folder(spark, "export") as folder:
        export_dataset(spark, source, folder, "json")
        return exports.restore_export(spark, folder, target)["customers"]


def import_encrypted(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    passphrase: str | None = None,
) -> DataFrame:
    """Copy a dataset via an encrypted export, and return the restored customers."""
    passphrase = passphrase or secrets.token_urlsafe()
    with temporary_folder(spark, "export") as folder:
        export_encrypted(spark, source, folder, passphrase)
        return encrypted.restore_encrypted(spark, folder, passphrase, target)[
            "customers"
        ]


def encrypted_transfer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    passphrase: str | None = None,
    receiving_folder: str | None = None,
) -> DataFrame:
    """Transfer a dataset securely: encrypt, copy, decrypt, restore, verify and clean up.

    The export is staged in a temporary folder inside ``receiving_folder``. Without a
    passphrase, a random one is generated for this run only. Returns control totals and mismatch
    counts per restored table. Raises ``IntegrityError`` if any row differs from the source.
    """
    passphrase = passphrase or secrets.token_urlsafe()
    with (
        temporary_folder(spark, "outgoing") as outgoing,
        temporary_folder(spark, "incoming", receiving_folder) as incoming,
    ):
        export_encrypted(spark, source, outgoing, passphrase)
        encrypted.copy_encrypted_export(spark, outgoing, incoming)
        restored = encrypted.restore_encrypted(spark, incoming, passphrase, target)
    return _verified_totals(Shop(spark, source), restored)


def trial_restores(
    spark: SparkSession, trials: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Try to restore encrypted exports, given as a folder and a passphrase per scenario.

    Each export is validated without the source tables and restored to a temporary folder.
    Returns whether it was accepted, its restored row count, and the rejection reason, if any.
    """

    def try_restore(scenario: str) -> tuple:
        with temporary_folder(spark, "trial") as target:
            try:
                restored = encrypted.restore_encrypted(spark, *trials[scenario], target)
            except exports.InvalidExportError as error:
                return scenario, False, 0, str(error)
            restored_ids = union_with_label(
                {name: restored[name].select("id") for name in restored.tables}
            )
            return scenario, True, restored_ids.count(), None

    return literal_frame(
        spark, map_concurrently(spark, try_restore, trials), _TRIAL_REPORT_SCHEMA
    )


def export_sql_dump(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Write the dataset as a SQL script to the folder ``target``; return its INSERT statements.

    The folder's manifest lists the script's files in order. A database can run them, and
    ``restore_backup`` and ``restore_dump`` read the folder. With ``gzip`` as the ``compression``,
    pipe the INSERT files through ``zcat`` to load them into a database.
    """
    shop = Shop(spark, source)
    folder = target or new_output_folder(spark, "dump")
    reserved_ids = shop.reserved_ids()
    sql_script.write_script(
        spark, shop, folder, reserved_ids=reserved_ids, compression=compression
    )
    return union_with_label(
        {
            name: shop[name].select(
                "id", sql_dump.insert_statement(table).alias("sql_text")
            )
            for name, table in SHOP.items()
        }
    )


def restore_sql_script(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy a dataset via gzipped SQL script files, which truncate timestamps to milliseconds.

    Returns control totals and mismatch counts per restored table. Raises ``IntegrityError`` if
    any row differs from the source at that precision.
    """
    with temporary_folder(spark, "dump") as folder:
        export_sql_dump(spark, source, folder, "gzip")
        restored = sql_script.restore_script(spark, folder, target)

    shop, expected = Shop(spark, source), {}
    for name, table in SHOP.items():
        truncated = {
            c: F.timestamp_millis(F.unix_millis(c))
            for c in table.columns_of_type(INSTANT)
        }
        expected[name] = shop[name].withColumns(truncated)
    return _verified_totals(expected, restored)


def restore_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restore a SQL text dump into six typed tables, quarantining rejected statements.

    ``source`` holds the feed ``dump_statements``, or is a folder that ``export_sql_dump`` wrote.
    Returns counts of restored, malformed and duplicate statements per table, with control totals.
    """
    if exports.is_export(spark, source):
        statements = sql_script.read_inserts(spark, source)
    else:
        statements = read_feed(spark, source, "dump_statements")
    validated = sql_dump.validate_statements(statements)
    rejected = validated.filter(F.col("outcome") != sql_dump.RESTORED).drop("literals")
    dataset = Dataset.replacing(spark, target)
    dataset.replace_all(
        sql_dump.restored_tables(validated) | {"rejected_statements": rejected}
    )
    dataset.commit()

    restored_totals = {
        name: dataset[name].agg(
            F.count("*").alias("restored_rows"), *content_totals(table)
        )
        for name, table in SHOP.items()
    }
    rejected_counts = (
        dataset["rejected_statements"]
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("outcome") == sql_dump.DAMAGED).alias("damaged_rows"),
            F.count_if(F.col("outcome") == sql_dump.REPEATED).alias("repeated_rows"),
        )
    )
    count_columns = ["restored_rows", "damaged_rows", "repeated_rows"]
    return (
        union_with_label(restored_totals)
        .join(rejected_counts, "table_name", "left")
        .fillna(0, count_columns)
        .select("table_name", *count_columns, "text_bytes", "price_sum")
    )


def verify_restore(spark: SparkSession, source: str) -> DataFrame:
    """Compare the backup in the SQL dump with the live tables, and count the differences."""
    validated = sql_dump.validate_statements(
        read_feed(spark, source, "dump_statements")
    )
    return _summarize_differences(
        Shop(spark, source), sql_dump.restored_tables(validated)
    )


def compare_datasets(
    spark: SparkSession, source: str, other: str | None = None
) -> DataFrame:
    """Count the equal, changed, missing and extra rows in the ``other`` dataset, matched on id.

    ``other`` defaults to the source's standby copy. Values must match exactly, and neither
    dataset is modified.
    """
    other_tables = Shop(spark, other) if other else read_standby(spark, source)
    return _summarize_differences(Shop(spark, source), other_tables)


def _summarize_differences(expected: TableProvider, actual: TableProvider) -> DataFrame:
    return union_summaries(
        {name: difference_counts(expected[name], actual[name]) for name in SHOP}
    )


def _verified_totals(expected: TableProvider, restored: Dataset) -> DataFrame:
    """Return a restored dataset's control totals and mismatch counts, raising on any mismatch."""

    def audit_table(name: str) -> DataFrame:
        row_count = 2 * restored.tables[name].written_rows
        return audit_copy(
            expected[name],
            restored[name],
            *_control_total_exprs(SHOP[name]),
            row_count=row_count,
        )

    audit_report = union_summaries({name: audit_table(name) for name in SHOP})
    if not audit_report.filter(
        F.col("missing_rows") + F.col("extra_rows") > 0
    ).isEmpty():
        raise IntegrityError(
            f"the dataset restored at {restored.root} differs from its source"
        )
    return audit_report


def _control_totals(dataset: Dataset) -> DataFrame:
    names = sorted(dataset.tables)
    return union_with_label(
        {
            name: dataset[name].agg(*_control_total_exprs(dataset.rules(name)))
            for name in names
        }
    )


def _control_total_exprs(table: Table) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        id_sum().alias("id_sum"),
        *content_totals(table),
    ]
