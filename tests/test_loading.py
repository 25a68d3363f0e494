from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import corner_shop
from tests.support import (
    assert_binomial,
    assert_rows,
    collect_rows,
    source_rows,
    write_source,
)
from tillhouse.plans import loading, transfer
from tillhouse.schema import SHOP, SHOP_TABLES
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import SchemaMismatch


@pytest.fixture
def mistyped(tmp_path) -> str:
    source = write_source(
        tmp_path / "source", corner_shop.TABLES, leave_out=["categories"]
    )
    pq.write_table(
        pa.table({"id": pa.array([1], pa.int32())}), f"{source}/shop_categories.parquet"
    )
    return source


@pytest.fixture
def with_standby(tmp_path) -> str:
    """The corner shop, and a copy of it with faults that were made up for the tests."""
    kai, ott, ana, same_name, lee = corner_shop.TABLES["customers"]
    null_name = (ott[0], None, *ott[2:])
    renamed = (ana[0], "Ana Silva ", *ana[2:])
    dup_emails = [
        (*row[:2], other[2], *row[3:]) for row, other in [(same_name, ana), (lee, kai)]
    ]
    standby = {
        "standby_customers": [kai] * 3
        + [ott, null_name, null_name, ana, renamed, *dup_emails],
        "standby_products": corner_shop.TABLES["products"][1:],
        "standby_orders": [*corner_shop.TABLES["orders"], (8, 1, None, None)],
        "standby_order_items": corner_shop.TABLES["order_items"],
    }
    return write_source(tmp_path / "source", corner_shop.TABLES | standby)


def test_checked_load_quarantines_each_violation_type(spark, with_standby, target):
    expected = [
        ("categories", 3, 6, 0, 0, 0, 0, 0),
        ("order_statuses", 5, 15, 0, 0, 0, 0, 0),
        ("customers", 3, 7, 2, 2, 2, 1, 0),
        ("products", 3, 9, 0, 0, 0, 0, 0),
        ("orders", 4, 12, 1, 0, 0, 0, 3),
        ("order_items", 3, 12, 0, 0, 0, 0, 5),
    ]
    assert_rows(loading.checked_load(spark, with_standby, target), expected)
    dataset = Dataset(spark, target)
    assert dataset.notes["ready"]
    assert list(dataset.notes["seconds"]) == ["load", "organise", "total"]
    assert sum(len(table.sorted_copies) for table in dataset.tables.values()) == 6


def test_standby_copy_is_compared_by_id(spark, with_standby):
    comparison_df = transfer.compare_datasets(spark, with_standby)
    mismatched_df = comparison_df.filter("missing_rows + extra_rows > 0")
    expected = [
        ("customers", 3, 2, 0, 5),
        ("products", 3, 0, 1, 0),
        ("orders", 7, 0, 0, 1),
    ]
    assert_rows(mismatched_df, expected)


def test_bulk_load_records_null_and_uniqueness_violations(
    spark, with_standby, tmp_path, target
):
    source = write_source(
        tmp_path, {"customers": source_rows(with_standby, "standby_customers")}
    )
    loading.bulk_load(spark, source, target)
    assert Dataset(spark, target).notes["broken_rules"] == {
        "customers.null_value": 2,
        "customers.id_repeated": 5,
        "customers.email_repeated": 7,
    }


def test_created_tables_are_empty_with_schema_and_constraints(spark, mistyped, target):
    report_df = loading.create_tables(spark, mistyped, target)
    metadata = {row[:2]: row[2:] for row in collect_rows(report_df)}
    mismatches = [
        column
        for column, (*_, matches_schema) in metadata.items()
        if not matches_schema
    ]
    assert len(metadata) == 23 and mismatches == [
        ("categories", "id"),
        ("categories", "name"),
    ]
    assert metadata["orders", "customer_id"][:5] == (
        2,
        "bigint",
        False,
        "customers",
        "cascade",
    )
    assert metadata["customers", "country"] == (
        5,
        "string",
        False,
        None,
        None,
        "Estonia",
        True,
    )
    assert sum(row[2] for row in metadata.values()) == 9
    assert Counter(row[4] for row in metadata.values()) == {
        None: 18,
        "restrict": 3,
        "cascade": 2,
    }

    dataset = Dataset(spark, target)
    for table in SHOP_TABLES:
        assert dataset.rules(table.name) == table
        assert (
            dataset[table.name].isEmpty() and dataset[table.name].schema == table.schema
        )


def test_bulk_load_stores_every_row_and_reports_orphans(
    spark, awkward, awkward_rows, target
):
    ids = {name: {row[0] for row in awkward_rows[name]} for name in SHOP}
    report = collect_rows(loading.bulk_load(spark, awkward, target))
    dataset = Dataset(spark, target)
    for table, (*actual, seconds) in zip(SHOP_TABLES, report, strict=True):
        rows = awkward_rows[table.name]
        keys = [
            (table.columns.index(key.column), ids[key.parent])
            for key in table.foreign_keys
        ]
        orphan_count = sum(
            any(row[i] not in parent_ids for i, parent_ids in keys) for row in rows
        )
        assert actual == [
            table.name,
            len(rows),
            sum(ids[table.name]),
            orphan_count,
            False,
        ]
        assert seconds > 0
        assert_rows(dataset[table.name], rows)
    assert dataset.notes["ready"] is False


def test_bulk_load_is_idempotent_after_interruption(
    spark, corner, target, stopped_at_commit
):
    with stopped_at_commit(1):
        loading.bulk_load(spark, corner, target)
    report_df = loading.bulk_load(spark, corner, target)
    expected = [(name, len(rows), True) for name, rows in corner_shop.TABLES.items()]
    assert_rows(report_df.select("table_name", "row_count", "audit_passed"), expected)


def test_bulk_load_rejects_schema_mismatch(spark, mistyped, target):
    with pytest.raises(SchemaMismatch, match="categories.*id, name"):
        loading.bulk_load(spark, mistyped, target)


def test_loaded_and_quarantined_rows_reconcile_with_source(
    spark, awkward, awkward_rows, target
):
    loading.load_with_quarantine(spark, awkward, target)
    dataset = Dataset(spark, target)
    for name in ("products", "orders", "order_items"):
        quarantined = collect_rows(dataset[f"quarantined_{name}"])
        assert quarantined and all(violated_keys for *_, violated_keys in quarantined)
        assert_rows(
            dataset[name], set(awkward_rows[name]) - {row[:-2] for row in quarantined}
        )


def test_sample_contains_exactly_the_rows_related_to_sampled_customers(
    spark, medium, target
):
    sampled_keys = collect_rows(loading.sample_dataset(spark, medium, target))
    rows = {name: source_rows(medium, name) for name in SHOP}
    customer_ids = {key for name, key in sampled_keys if name == "customers"}
    assert_binomial(len(customer_ids), len(rows["customers"]), 0.1)

    rows["customers"] = [row for row in rows["customers"] if row[0] in customer_ids]
    rows["orders"] = [row for row in rows["orders"] if row[1] in customer_ids]
    order_ids = {row[0] for row in rows["orders"]}
    rows["order_items"] = [row for row in rows["order_items"] if row[1] in order_ids]
    product_ids = {row[2] for row in rows["order_items"]}
    rows["products"] = [row for row in rows["products"] if row[0] in product_ids]
    assert sorted(sampled_keys) == sorted(
        (name, row[0]) for name in SHOP for row in rows[name]
    )
    for name in SHOP:
        assert_rows(Dataset(spark, target)[name], rows[name])
