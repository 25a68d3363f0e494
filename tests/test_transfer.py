import json
import re
import shutil
import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import corner_shop
from tests.support import (
    assert_rows,
    utc_datetime,
    collect_rows,
    source_rows,
    write_source,
)
from tillhouse.plans import transfer
from tillhouse.schema import COUNT, DAY, ID, INSTANT, MONEY, SHOP, TEXT
from tillhouse.sources import encrypted, exports
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.exports import InvalidExportError
from tillhouse.sources.shop import Shop

# Dummy passphrase for tests only.
PASSPHRASE = "seven herons wade upstream"


def assert_dataset_matches(dataset: Dataset, tables) -> None:
    for name, table in SHOP.items():
        assert_rows(dataset[name], tables[name])
        assert dataset.rules(name) == table


def copy_without_checksums(export_dir: Path, tmp_path: Path) -> Path:
    """Copy an export without its filesystem checksum files, as an attacker would."""
    return Path(
        shutil.copytree(
            export_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
        )
    )


@pytest.fixture(scope="module")
def text_export(spark, awkward, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("text")
    transfer.export_dataset(spark, awkward, str(export_dir), "json")
    return export_dir


@pytest.fixture(scope="module")
def sealed_export(spark, awkward, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("sealed")
    transfer.export_encrypted(spark, awkward, str(export_dir), PASSPHRASE)
    return export_dir


def test_export_returns_manifest_and_round_trips(
    spark, awkward, awkward_rows, text_export, target
):
    manifest = collect_rows(transfer.export_dataset(spark, awkward, target))
    text_entries = exports.read_manifest(spark, str(text_export))["tables"]
    assert manifest == [
        (
            name,
            position,
            ",".join(SHOP[name].columns),
            len(rows),
            max(rows)[0],
            entry["checksum"],
        )
        for position, ((name, rows), entry) in enumerate(
            zip(awkward_rows.items(), text_entries), start=1
        )
    ]
    assert_dataset_matches(exports.restore_export(spark, target), awkward_rows)


def test_text_export_round_trips(spark, text_export, awkward_rows, target):
    transfer.restore_backup(spark, str(text_export), target)
    assert_dataset_matches(Dataset(spark, target), awkward_rows)


@pytest.mark.parametrize(
    "damage",
    [
        lambda text: text[:-9],
        lambda text: text.partition("\n")[2],
        lambda text: text.replace("Unused", "Used"),
    ],
    ids=["cut off", "row lost", "value changed"],
)
def test_rejects_corrupt_text_export(spark, text_export, tmp_path, target, damage):
    export_dir = copy_without_checksums(text_export, tmp_path)
    (file,) = export_dir.glob("categories/*/part-*")
    file.write_text(damage(file.read_text()))
    with pytest.raises(InvalidExportError, match="categories"):
        transfer.restore_backup(spark, str(export_dir), target)
    assert Dataset(spark, target).version == 0


def test_rejects_export_without_manifest(spark, text_export, tmp_path):
    shutil.copytree(
        text_export, tmp_path / "stopped", ignore=shutil.ignore_patterns("_manifests")
    )
    with pytest.raises(InvalidExportError, match="no finished export"):
        transfer.restore_backup(spark, str(tmp_path / "stopped"))


def test_rejects_path_traversal_in_manifest(spark, text_export, tmp_path):
    export_dir = copy_without_checksums(text_export, tmp_path)
    (file,) = export_dir.glob("_manifests/*.json")
    file.write_text(file.read_text().replace('"orders/rows-', '"../orders/rows-'))
    with pytest.raises(InvalidExportError, match="outside"):
        transfer.restore_backup(spark, str(export_dir))


def test_export_preserves_reserved_ids(spark, corner, tmp_path, target):
    dataset = Dataset(spark, target)
    dataset.load(Shop(spark, corner))
    dataset.reserve_ids("customers", 50)
    dataset.commit()
    transfer.import_dataset(spark, target, str(tmp_path / "moved"))
    assert Dataset(spark, str(tmp_path / "moved")).last_id("customers") == 50
    diff_df = transfer.compare_datasets(spark, corner, str(tmp_path / "moved"))
    assert {row[2:] for row in collect_rows(diff_df)} == {(0, 0, 0)}


def test_encrypted_export_leaks_no_plaintext_and_round_trips(
    spark, sealed_export, awkward_rows
):
    stored_bytes = b"".join(
        path.read_bytes() for path in sealed_export.rglob("*") if path.is_file()
    )
    for secret in (PASSPHRASE, "Kai Tamm", "a.example", "cancelled"):
        assert secret.encode() not in stored_bytes
    assert_dataset_matches(
        encrypted.restore_encrypted(spark, str(sealed_export), PASSPHRASE), awkward_rows
    )


def test_encrypted_export_does_not_shuffle_plaintext(spark, small, target, event_log):
    with event_log.recording():
        transfer.export_encrypted(spark, small, target, PASSPHRASE)
    stages = event_log.per_task("Shuffle Write Metrics", "Shuffle Records Written")
    assert event_log.rows_read() > 0 and not any(map(sum, stages.values()))


def test_query_plans_do_not_expose_encryption_key(spark, monkeypatch, capsys):
    monkeypatch.setattr(encrypted.hashlib, "scrypt", lambda *_, **__: b"\xab" * 64)
    keys = encrypted.DerivedKeys(spark, PASSPHRASE, "salt")
    blocks = (
        spark.range(1).toDF("block_no").select(keys.encrypt(F.lit("text"), "orders"))
    )
    blocks.collect()
    blocks.explain("extended")
    blocks.explain("formatted")
    plans = capsys.readouterr().out.lower()
    assert "aesencrypt" in plans and "abababab" not in plans


def flip_a_bit(blocks: list[dict]) -> list[dict]:
    data = blocks[0]["ciphertext"]
    return [
        blocks[0] | {"ciphertext": data[:40] + bytes([data[40] ^ 1]) + data[41:]},
        *blocks[1:],
    ]


@pytest.mark.parametrize(
    ("tamper", "reason"),
    [
        (flip_a_bit, "altered"),
        (lambda blocks: blocks[1:], "missing"),
        (lambda blocks: blocks + blocks[:1], "more than once"),
        (lambda blocks: [blocks[1], *blocks[1:]], "missing"),
        (
            lambda blocks: [
                blocks[1] | {"block_no": blocks[0]["block_no"]},
                *blocks[1:],
            ],
            "altered",
        ),
    ],
    ids=["altered", "dropped", "repeated", "replaced by a copy", "renumbered"],
)
def test_rejects_tampered_export_before_writing(
    spark, sealed_export, tmp_path, target, tamper, reason
):
    export_dir = copy_without_checksums(sealed_export, tmp_path)
    (file,) = export_dir.glob("order_items/*/part-*")
    blocks = pq.read_table(file)
    pq.write_table(
        pa.Table.from_pylist(tamper(blocks.to_pylist()), blocks.schema), file
    )
    with pytest.raises(InvalidExportError, match=reason):
        transfer.restore_backup(spark, str(export_dir), target, PASSPHRASE)
    assert not Path(target).exists()


def test_trial_restores_report_status_per_export(
    spark, sealed_export, awkward_rows, tmp_path
):
    forged_dir = copy_without_checksums(sealed_export, tmp_path)
    (file,) = forged_dir.glob("_manifests/*.json")
    manifest = json.loads(file.read_text())
    file.write_text(json.dumps(manifest | {"tables": manifest["tables"][:-1]}))
    trials = {
        "intact": (str(sealed_export), PASSPHRASE),
        "guessed": (str(sealed_export), PASSPHRASE.upper()),
        "forged": (str(forged_dir), PASSPHRASE),
    }
    row_count = sum(len(awkward_rows[name]) for name in SHOP)
    expected_error = "the passphrase is wrong or the manifest was altered"
    assert collect_rows(transfer.trial_restores(spark, trials)) == [
        ("intact", True, row_count, None),
        ("guessed", False, 0, expected_error),
        ("forged", False, 0, expected_error),
    ]


def test_persistent_encrypted_export_requires_passphrase(spark, corner, target):
    with pytest.raises(ValueError, match="passphrase"):
        transfer.export_encrypted(spark, corner, target)


def test_transfer_cleans_up_on_both_sides(spark, corner, tmp_path, target):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    transfer.encrypted_transfer(spark, corner, target, PASSPHRASE, str(inbox))
    assert not list(inbox.iterdir())
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("outgoing-*"))
    assert Dataset(spark, target)["order_items"].count() == 8


def test_sql_dump_loads_into_sqlite_with_constraints(spark, corner, target):
    transfer.export_sql_dump(spark, corner, target)
    files = exports.read_manifest(spark, target)["files"]
    script = "".join(Path(target, name).read_text() for name in files)
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript("PRAGMA foreign_keys = 1;" + script)
        for name, rows in corner_shop.TABLES.items():
            assert conn.execute(f"SELECT count(*) FROM {name}").fetchone() == (
                len(rows),
            )
        conn.execute("DELETE FROM customers WHERE id = 1")
        assert conn.execute("SELECT count(*) FROM order_items").fetchone() == (3,)
        with pytest.raises(sqlite3.IntegrityError):
            conn.execute("DELETE FROM products WHERE id = 3")


@pytest.mark.parametrize("restore", [transfer.restore_dump, transfer.restore_backup])
def test_sql_dump_round_trips_through_files(spark, small, tmp_path, target, restore):
    tables = {name: source_rows(small, name) for name in SHOP}
    # Simulate SQL injection with a name that appears to end one statement and start another.
    tables["categories"] += [
        (-1, "');\nINSERT INTO categories VALUES(-2,'x');\r\n-- \n"),
        (-3, ""),
    ]
    transfer.export_sql_dump(
        spark, write_source(tmp_path / "source", tables), f"{tmp_path}/dump"
    )
    restore(spark, f"{tmp_path}/dump", target)
    assert_dataset_matches(Dataset(spark, target), tables)


@pytest.mark.parametrize(
    ("pattern", "damage"),
    [
        ("commit-*", Path.unlink),
        ("orders/*/part-*", Path.unlink),
        ("orders/*/part-*", lambda file: file.write_bytes(file.read_bytes()[:-30])),
        (
            "orders/*/part-*",
            lambda file: file.write_text(file.read_text().replace("-31'", "-30'")),
        ),
    ],
    ids=["no commit", "missing", "cut off", "altered"],
)
def test_rejects_corrupt_sql_dump(spark, corner, tmp_path, target, pattern, damage):
    transfer.export_sql_dump(spark, corner, f"{tmp_path}/dump")
    export_dir = copy_without_checksums(tmp_path / "dump", tmp_path)
    damage(next(export_dir.glob(pattern)))
    with pytest.raises(InvalidExportError):
        transfer.restore_backup(spark, str(export_dir), target)
    assert Dataset(spark, target).version == 0


@pytest.mark.parametrize("shop", ["awkward", "empty"])
def test_sql_script_restore_preserves_all_rows(spark, request, shop):
    source = request.getfixturevalue(shop)
    totals_df = transfer.restore_sql_script(spark, source)
    expected = [(name, len(source_rows(source, name)), 0, 0) for name in SHOP]
    assert_rows(
        totals_df.select("table_name", "row_count", "missing_rows", "extra_rows"),
        expected,
    )


LITERALS = {
    ID: (r"-?[0-9]+", int, 2**63),
    COUNT: (r"-?[0-9]+", int, 2**31),
    MONEY: (r"-?[0-9]+(?:\.[0-9]{1,2})?", Decimal, 10**10),
    TEXT: (r"'(?:[^']|'')*'", lambda text: text[1:-1].replace("''", "'"), None),
    DAY: (r"'\d{4}-\d\d-\d\d'", lambda text: date.fromisoformat(text[1:-1]), None),
    INSTANT: (
        r"'.{10}T(?!24).{8}\.\d{3}Z'",
        lambda text: utc_datetime(text[1:-2]),
        None,
    ),
}


def read_dump(source: str, table_name: str) -> tuple[dict, list[tuple]]:
    """Parse the dump sequentially and return a table's rows keyed by id and its rejected lines."""
    prefix = f"INSERT INTO {table_name} VALUES("
    specs = [LITERALS[field.dataType] for field in SHOP[table_name].schema]
    pattern = re.compile(
        re.escape(prefix) + ",".join(f"({spec[0]})" for spec in specs) + r"\);"
    )
    rows, rejected = {}, []
    for line_no, text in sorted(source_rows(source, "dump_statements")):
        if not (text or "").startswith(prefix):
            continue
        try:
            literals = pattern.fullmatch(text).groups()
            row = tuple(
                parse(literal) for (_, parse, _), literal in zip(specs, literals)
            )
        except (AttributeError, ValueError):
            row = None
        if not row or any(
            limit and not -limit <= v < limit for v, (*_, limit) in zip(row, specs)
        ):
            rejected.append((line_no, "damaged"))
        elif rows.setdefault(row[0], row) is not row:
            rejected.append((line_no, "repeated"))
    return rows, rejected


@pytest.mark.parametrize("shop", ["awkward", "small"])
def test_dump_restore_and_verification_match_reference_parser(
    spark, request, target, shop
):
    source = request.getfixturevalue(shop)
    summary_df = transfer.restore_dump(spark, source, target)
    dataset = Dataset(spark, target)
    expected_totals = []
    expected_diffs = []
    expected_rejects = []
    for name in SHOP:
        rows, rejected = read_dump(source, name)
        assert_rows(dataset[name], rows.values())
        expected_rejects += rejected

        values = [value for row in rows.values() for value in row]
        malformed = sum(outcome == "damaged" for _, outcome in rejected)
        text_bytes = sum(
            len(value.encode()) for value in values if isinstance(value, str)
        )
        price_sum = sum(value for value in values if isinstance(value, Decimal))
        expected_totals.append(
            (
                name,
                len(rows),
                malformed,
                len(rejected) - malformed,
                text_bytes,
                price_sum,
            )
        )

        source_by_id = {row[0]: row for row in source_rows(source, name)}
        common_ids = source_by_id.keys() & rows.keys()
        equal = sum(source_by_id[key] == rows[key] for key in common_ids)
        missing = len(source_by_id) - len(common_ids)
        extra = len(rows) - len(common_ids)
        expected_diffs.append((name, equal, len(common_ids) - equal, missing, extra))
    assert_rows(summary_df, expected_totals)
    assert_rows(
        dataset["rejected_statements"].select("line_no", "outcome"), expected_rejects
    )
    assert_rows(transfer.verify_restore(spark, source), expected_diffs)
