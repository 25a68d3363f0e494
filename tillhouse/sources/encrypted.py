"""Exports encrypted with AES-256-GCM using a key derived from a passphrase.

Each task splits its rows into small Arrow blocks and encrypts them. There is no shuffle, so no
plaintext rows are written to disk. Each block is authenticated together with its table name and
block number, and the manifest, which records each table's block count, is signed. Modified,
missing, duplicated or relocated blocks can be detected using only the export and the passphrase.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.workers import Batches, map_batches
from tillhouse.schema import SHOP_TABLES, Table, TableProvider
from tillhouse.session import map_concurrently
from tillhouse.sources import exports
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.exports import InvalidExportError
from tillhouse.sources.files import join_path, writer

FORMAT = "arrow+aes-256-gcm"
ROWS_PER_BLOCK = 1_000

_BLOCK_SCHEMA = "block_no bigint, ciphertext binary"
_SCRYPT_COST = {"n": 2**17, "r": 8, "p": 1, "maxmem": 2**28}


class DerivedKeys:
    """The encryption and signing keys derived from a passphrase and an export's salt."""

    def __init__(self, spark: SparkSession, passphrase: str, salt: str):
        key_material = hashlib.scrypt(
            passphrase.encode(), salt=salt.encode(), dklen=64, **_SCRYPT_COST
        )
        self._signing_key = key_material[32:]
        # Use a scalar subquery: a literal would expose the key in query plans and event logs.
        self._cipher_key = literal_frame(
            spark, [(key_material[:32],)], "key binary"
        ).scalar()

    def signature(self, manifest: dict) -> str:
        signed_fields = {
            name: value for name, value in manifest.items() if name != "signature"
        }
        payload = json.dumps(signed_fields, sort_keys=True).encode()
        return hmac.new(self._signing_key, payload, "sha256").hexdigest()

    def encrypt(self, plaintext: Column, table_name: str) -> Column:
        return F.aes_encrypt(
            plaintext, self._cipher_key, F.lit("GCM"), aad=_block_aad(table_name)
        )

    def decrypt(self, table_name: str) -> Column:
        """Decrypt the ``ciphertext`` column, returning null for blocks that fail authentication."""
        aad = _block_aad(table_name)
        return F.try_aes_decrypt("ciphertext", self._cipher_key, F.lit("GCM"), aad=aad)


def write_encrypted(
    spark: SparkSession,
    tables: TableProvider,
    folder: str,
    passphrase: str,
    table_defs: Sequence[Table] = SHOP_TABLES,
    reserved_ids: dict[str, int] | None = None,
) -> None:
    """Write an encrypted export to ``folder``. Only schemas and counts remain in plaintext."""
    if not passphrase:
        raise ValueError("the passphrase must not be empty")
    salt = secrets.token_hex(16)
    keys = DerivedKeys(spark, passphrase, salt)

    def write_table(table: Table) -> dict:
        observation = Observation()
        path = exports.new_table_folder(table)
        row_count = zero_if_null(F.sum("rows")).alias("row_count")
        df = tables[table.name].select(table.columns)
        serialized_df = map_batches(
            df, _serialize_blocks, "rows bigint, content binary"
        )
        blocks_df = (
            serialized_df.observe(observation, row_count, F.count("*").alias("blocks"))
            .withColumn("block_no", F.monotonically_increasing_id())
            .select(
                "block_no",
                keys.encrypt(F.col("content"), table.name).alias("ciphertext"),
            )
        )
        write_blocks(blocks_df, join_path(folder, path))
        return {"table": table.to_json(), "folder": path, **observation.get}

    manifest = {
        "format": FORMAT,
        "salt": salt,
        "tables": map_concurrently(spark, write_table, table_defs),
        "reserved_ids": reserved_ids or {},
    }
    exports.publish_manifest(
        spark, folder, manifest | {"signature": keys.signature(manifest)}
    )


def copy_encrypted_export(
    spark: SparkSession, source_folder: str, target_folder: str
) -> None:
    """Copy an encrypted export in parallel, writing the manifest last. No passphrase is needed."""
    manifest = exports.read_manifest(spark, source_folder)

    def copy_table(entry: dict) -> None:
        blocks_df = read_blocks(spark, source_folder, entry)
        write_blocks(blocks_df, join_path(target_folder, entry["folder"]))

    map_concurrently(spark, copy_table, manifest["tables"])
    exports.publish_manifest(spark, target_folder, manifest)


def restore_encrypted(
    spark: SparkSession, folder: str, passphrase: str, target: str | None = None
) -> Dataset:
    """Decrypt an export into a new dataset.

    The whole export is authenticated before the first row is written, so an authentication
    failure leaves nothing at ``target``.
    """
    manifest = exports.read_manifest(spark, folder)
    if manifest["format"] != FORMAT:
        raise InvalidExportError(f"the export is in the format {manifest['format']}")
    keys = DerivedKeys(spark, passphrase, str(manifest.get("salt")))
    stored_signature = str(manifest.get("signature")).encode()
    if not hmac.compare_digest(keys.signature(manifest).encode(), stored_signature):
        raise InvalidExportError("the passphrase is wrong or the manifest was altered")
    map_concurrently(
        spark,
        lambda entry: _authenticate(spark, folder, entry, keys),
        manifest["tables"],
    )

    def restore_table(dataset: Dataset, table: Table, entry: dict) -> None:
        decrypted_df = read_blocks(spark, folder, entry).select(
            keys.decrypt(table.name)
        )
        df = map_batches(
            decrypted_df.toDF("content"), _deserialize_blocks, table.schema.toNullable()
        )
        dataset.replace(table.name, df, table)
        if dataset.tables[table.name].written_rows != entry["row_count"]:
            raise InvalidExportError(
                f"{table.name} changed while it was being restored"
            )

    return exports.restore_tables(spark, manifest, target, restore_table)


def read_blocks(spark: SparkSession, folder: str, entry: dict) -> DataFrame:
    """Read the encrypted blocks for one manifest entry."""
    return spark.read.schema(_BLOCK_SCHEMA).parquet(join_path(folder, entry["folder"]))


def write_blocks(blocks_df: DataFrame, path: str) -> None:
    writer(blocks_df).option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )


def _block_aad(table_name: str) -> Column:
    return F.concat(F.lit(f"{table_name}/"), F.col("block_no").cast("string"))


def _serialize_blocks(batches: Batches) -> Iterator[tuple]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)

    def serialize(block: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
            stream.write_batch(block)
        return sink.getvalue().to_pybytes()

    for batch in batches:
        blocks = [
            batch.slice(offset, ROWS_PER_BLOCK)
            for offset in range(0, len(batch), ROWS_PER_BLOCK)
        ]
        yield list(map(len, blocks)), list(map(serialize, blocks))


def _deserialize_blocks(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for content in batch["content"].drop_null():
            yield from (
                block.columns for block in pa.ipc.open_stream(content.as_buffer())
            )


def _authenticate(
    spark: SparkSession, folder: str, entry: dict, keys: DerivedKeys
) -> None:
    name = entry["table"]["name"]
    expected = entry["blocks"]
    with exports.refusing_unreadable(name):
        blocks_df = read_blocks(spark, folder, entry).withColumn(
            "forged", keys.decrypt(name).isNull()
        )
        invalid_count, distinct_count, total_count = blocks_df.agg(
            F.count_if("forged"), F.count_distinct("block_no"), F.count("*")
        ).first()
    if invalid_count:
        raise InvalidExportError(
            f"{name}: {invalid_count} of {expected} blocks were altered"
        )
    if distinct_count < expected:
        raise InvalidExportError(
            f"{name}: {expected - distinct_count} of {expected} blocks are missing"
        )
    if total_count > expected:
        raise InvalidExportError(
            f"{name}: {total_count - expected} blocks are there more than once"
        )
