"""Create, load, cluster, sample and query stored datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tillhouse.functions.money import id_sum, zero_if_null
from tillhouse.operators import screening
from tillhouse.operators.constraints import (
    IntegrityError,
    broken_rules,
    mark_matches,
    count_orphans,
    matched_condition_names,
    require_no_orphans,
    count_table_rows,
)
from tillhouse.operators.frames import (
    any_of,
    literal_frame,
    union_with_label,
    union_all,
)
from tillhouse.operators.joins import join_parents
from tillhouse.schema import SHOP, SHOP_TABLES, Table, group_by_dependency_level
from tillhouse.session import Stopwatch, map_concurrently, run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layout import ACCESS_PATHS, organise
from tillhouse.sources.maintenance import open_for_update
from tillhouse.sources.shop import Shop, read_standby

_COLUMN_REPORT_SCHEMA = """
    table_name string, column_name string, column_no int, data_type string, is_unique boolean,
    parent_table string, on_delete string, default_value string, source_fits boolean
"""


def create_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the six empty tables with their schemas and constraints, skipping existing tables.

    Returns each stored column's metadata and whether the source has it with the same type.
    """
    dataset = Dataset(spark, target)
    missing = (table for table in SHOP_TABLES if table.name not in dataset)
    dataset.replace_all(
        {table.name: literal_frame(spark, [], table.schema) for table in missing}
    )
    dataset.commit()

    stored = Dataset(spark, dataset.root)
    source_types = Shop(spark, source).stored_types()
    column_metadata = []
    for table in map(stored.rules, SHOP):
        references = {
            key.column: (key.parent, key.on_delete) for key in table.foreign_keys
        }
        column_metadata += [
            (
                table.name,
                column.name,
                position,
                column.dataType.simpleString(),
                column.name in ("id", *table.unique),
                *references.get(column.name, (None, None)),
                table.defaults.get(column.name),
                source_types[table.name].get(column.name) == column.dataType,
            )
            for position, column in enumerate(table.schema, start=1)
        ]
    return literal_frame(spark, column_metadata, _COLUMN_REPORT_SCHEMA)


def scan_table(
    spark: SparkSession,
    source: str,
    table: str = "order_items",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read all or selected columns of a table using its declared schema."""
    return Shop(spark, source)[table].select(*columns)


def find_rows(
    spark: SparkSession, source: str, table: str, column: str, value: str
) -> DataFrame:
    """Look up rows where ``column`` equals ``value``, using a sorted copy if available."""
    lookup_value = F.lit(value).cast(SHOP[table].schema[column].dataType)
    return (
        Shop(spark, source)
        .sorted_by(table, column)
        .filter(F.col(column) == lookup_value)
    )


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Register the six tables as views of the same name and run a Spark SQL query."""
    Shop(spark, source).create_views()
    return spark.sql(statement)


def bulk_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load the six source tables as a new dataset, parents first, then audit the foreign keys.

    All rows are written regardless of the audit result, but ``notes["ready"]`` is true only if
    there are no orphans. Not-null, primary key and unique violations are counted in
    ``notes["broken_rules"]``.
    Returns the row count, control total, orphan count and load time per table.
    """
    shop = Shop(spark, source)
    dataset = Dataset.replacing(spark, target)
    shop.require_declared_schemas()
    dataset.load(shop)
    orphan_counts, violations = run_concurrently(
        spark, lambda: count_orphans(dataset), lambda: broken_rules(dataset)
    )
    dataset.notes.update(ready=not any(orphan_counts.values()), broken_rules=violations)
    dataset.commit()
    return union_with_label(
        {
            name: dataset[name].agg(
                F.count("*").alias("row_count"),
                id_sum().alias("id_sum"),
                F.lit(orphan_counts[name]).cast("long").alias("orphan_rows"),
                F.lit(dataset.notes["ready"]).alias("audit_passed"),
                F.lit(dataset.tables[name].seconds).alias("seconds"),
            )
            for name in SHOP
        }
    )


def load_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all source rows that satisfy referential integrity and quarantine the rest.

    A row in ``quarantined_<table>`` has the ``reason`` ``orphan`` if a parent is missing from the
    source, or ``dependent`` if a parent was itself quarantined. Other constraint violations are
    only recorded in ``notes["broken_rules"]``; use :func:`checked_load` to reject them.
    Returns the loaded and quarantined row counts per table.
    """
    shop = Shop(spark, source)
    dataset = Dataset.replacing(spark, target)
    row_counts = count_table_rows(shop)

    def load_table(table: Table) -> None:
        df = shop[table.name]
        quarantine_table = _quarantine_table_name(table.name)
        if table.foreign_keys:
            dataset.replace(
                quarantine_table, _find_rejected_rows(table, shop, dataset, row_counts)
            )
            quarantined_ids = dataset[quarantine_table].select("id")
            row_count = (
                row_counts[table.name] + dataset.tables[quarantine_table].written_rows
            )
            df = join_parents(
                df, quarantined_ids, "id", "left_anti", row_count=row_count
            )
        dataset.replace(table.name, df)

    for level_tables in group_by_dependency_level():
        map_concurrently(spark, load_table, level_tables)
    dataset.notes.update(ready=True, broken_rules=_audit_constraints(dataset))
    dataset.commit()
    counts = {
        name: _load_counts(dataset, name, ["orphan", "dependent"]) for name in SHOP
    }
    return union_with_label(counts).drop("id_sum")


def checked_load(
    spark: SparkSession, source: str, target: str | None = None, copy: str = "standby"
) -> DataFrame:
    """Load the source's ``standby`` or ``shop`` copy, enforcing all declared constraints.

    Rows with nulls, duplicate rows, conflicting ids, later occurrences of a unique value and
    orphans go to ``quarantined_<table>`` with a ``reason``. Valid rows are clustered for lookups
    and audited before they overwrite ``target``. The duration of each phase is logged and stored
    in ``notes["seconds"]``. Returns the loaded and quarantined row counts per table.
    """
    stopwatch = Stopwatch()
    dataset = Dataset.replacing(spark, target)
    raw_tables = {"standby": read_standby, "shop": Shop}[copy](spark, source)
    valid_tables: dict[str, DataFrame] = {}

    def load_table(table: Table) -> None:
        flagged_df = screening.with_reject_reason(
            raw_tables[table.name], table, valid_tables
        )
        valid_tables[table.name] = flagged_df.filter(F.isnull("reason")).drop("reason")
        dataset.replace(
            _quarantine_table_name(table.name), flagged_df.filter(F.isnotnull("reason"))
        )
        if table.name not in ACCESS_PATHS:
            dataset.replace(table.name, valid_tables[table.name])

    for level_tables in group_by_dependency_level():
        map_concurrently(spark, load_table, level_tables)
    stopwatch.finished("load")
    organise(valid_tables, dataset)
    stopwatch.finished("organise")
    if violations := _audit_constraints(dataset):
        raise IntegrityError(f"rows break rules: {violations}")
    dataset.notes.update(ready=True, seconds=stopwatch.report())
    dataset.commit()
    return union_with_label(
        {name: _load_counts(dataset, name, screening.REJECT_REASONS) for name in SHOP}
    )


def sample_dataset(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a random sample of customers and their related records.

    The sample includes their orders and lines, the referenced products and both lookup tables,
    so sampling introduces no new orphans. Returns the id of every sampled row.
    """
    shop = Shop(spark, source)
    sample = Dataset.replacing(spark, target)

    def sample_by_customer(df: DataFrame, id_column: str) -> DataFrame:
        return df.filter(RandomDraws(seed, "customers", id_column)("sample") < share)

    def filter_by_parent(df: DataFrame, column: str, parent: str) -> DataFrame:
        parent_ids = sample[parent].select(F.col("id").alias(column))
        return join_parents(df, parent_ids, column, "left_semi")

    lookups = {name: shop[name] for name in ("categories", "order_statuses")}
    sample.replace_all(
        lookups | {"customers": sample_by_customer(shop["customers"], "id")}
    )
    # The same sampling filter drops most orders at scan time; the join drops unknown customers.
    orders = sample_by_customer(shop["orders"], "customer_id")
    sample.replace("orders", filter_by_parent(orders, "customer_id", "customers"))
    sample.replace(
        "order_items", filter_by_parent(shop["order_items"], "order_id", "orders")
    )
    sold_product_ids = (
        sample["order_items"].select(F.col("product_id").alias("id")).distinct()
    )
    sample.replace(
        "products", shop["products"].join(sold_product_ids, "id", "left_semi")
    )
    sample.commit()
    return union_with_label({name: sample[name].select("id") for name in SHOP})


def cluster_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster products, orders and lines so that foreign key and date lookups scan less data.

    Returns row, key and file counts for each access path.
    """
    shop, dataset = open_for_update(spark, source, target)
    organise(shop, dataset)
    dataset.commit()

    def compute_stats(name: str, column: str) -> DataFrame:
        df = dataset.sorted_by(name, column)
        return (
            df.groupBy(column)
            .count()
            .agg(
                zero_if_null(F.sum("count")).alias("row_count"),
                F.count("*").alias("distinct_keys"),
                zero_if_null(F.max("count")).alias("largest_key_rows"),
                F.lit(len(df.inputFiles())).cast("long").alias("file_count"),
            )
        )

    return union_with_label(
        {
            name: union_with_label(
                {column: compute_stats(name, column) for column in columns},
                "column_name",
            )
            for name, columns in ACCESS_PATHS.items()
        }
    )


def probe_access_paths(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster the tables, then look up the most and least frequent key of each access path.

    Ties resolve to the smallest key for the most frequent and the largest for the least frequent.
    Returns the matching rows per path, with nulls for columns that their table does not have.
    """
    shop, dataset = open_for_update(spark, source, target)
    organise(shop, dataset)
    dataset.commit()
    types = {
        field.name: field.dataType
        for name in ACCESS_PATHS
        for field in SHOP[name].schema
    }

    def probe(path: tuple[str, str]) -> DataFrame:
        name, column = path
        sort_key = F.struct(-F.col("count"), column)
        counts = dataset.sorted_by(name, column).groupBy(column).count()
        extremes = counts.agg(
            *(agg(sort_key)[column].cast("string") for agg in (F.min, F.max))
        )
        values = set(extremes.first())
        df = union_all(
            find_rows(spark, dataset.root, name, column, value) for value in values
        )
        missing = {
            c: F.lit(None).cast(dtype)
            for c, dtype in types.items()
            if c not in df.columns
        }
        labels = F.lit(name).alias("table_name"), F.lit(column).alias("column_name")
        return df.withColumns(missing).select(*labels, *types)

    paths = [
        (name, column) for name, columns in ACCESS_PATHS.items() for column in columns
    ]
    return union_all(map_concurrently(spark, probe, paths))


def _audit_constraints(dataset: Dataset) -> dict[str, int]:
    """Raise if there are orphans; otherwise return violation counts for the other constraints."""
    _, violations = run_concurrently(
        dataset.spark,
        lambda: require_no_orphans(dataset),
        lambda: broken_rules(dataset),
    )
    return violations


def _load_counts(dataset: Dataset, name: str, reasons: Sequence[str]) -> DataFrame:
    """Return a table's loaded row count, ``id_sum`` and quarantined row counts by reason."""
    outcomes = dataset[name].select("id", F.lit(None).cast("string").alias("reason"))
    if _quarantine_table_name(name) in dataset:
        outcomes = outcomes.union(
            dataset[_quarantine_table_name(name)].select(F.lit(None), "reason")
        )
    return outcomes.agg(
        F.count_if(F.isnull("reason")).alias("loaded_rows"),
        id_sum().alias("id_sum"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"{reason}_rows")
            for reason in reasons
        ),
    )


def _quarantine_table_name(name: str) -> str:
    return f"quarantined_{name}"


def _find_rejected_rows(
    table: Table, shop: Shop, dataset: Dataset, sizes: Mapping[str, int]
) -> DataFrame:
    """Return rows with a missing or quarantined parent, adding ``reason`` and ``broken_keys``."""
    df = source_df = shop[table.name]
    missing, quarantined = {}, {}
    for key in table.foreign_keys:
        exists_col = f"_{key.subject}_exists"
        quarantined_col = f"_{key.subject}_held"
        parent_ids = shop[key.parent].select("id")
        row_count = sizes[table.name] + sizes[key.parent]
        df = mark_matches(df, key.column, parent_ids, exists_col, source_df, row_count)
        missing[key.column] = ~F.col(exists_col)
        if _quarantine_table_name(key.parent) in dataset:
            quarantined_ids = dataset[_quarantine_table_name(key.parent)].select("id")
            df = mark_matches(
                df, key.column, quarantined_ids, quarantined_col, source_df, row_count
            )
            quarantined[key.column] = F.col(quarantined_col)
    reason = F.when(any_of(missing.values()), "orphan").otherwise("dependent")
    violated_keys = F.concat(
        matched_condition_names(missing), matched_condition_names(quarantined)
    )
    return df.filter(any_of([*missing.values(), *quarantined.values()])).select(
        *table.columns, reason.alias("reason"), violated_keys.alias("broken_keys")
    )
