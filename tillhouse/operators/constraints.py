"""Table constraints as DataFrame operations: not-null checks, key checks and default values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import any_null, union_all
from tillhouse.operators.joins import join_parents, count_duplicate_keys
from tillhouse.operators.lookups import Lookup
from tillhouse.schema import SHOP_TABLES, ForeignKey, Table, TableProvider
from tillhouse.session import map_concurrently


class IntegrityError(ValueError):
    """Raised when rows violate a table constraint."""


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_rows`` for each column in a single pass."""
    null_counts = (F.count_if(F.isnull(column)).alias(column) for column in columns)
    return (
        df.agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", list(columns), "column_name", "null_rows")
        .select("column_name", "row_count", "null_rows")
    )


def find_duplicate_values(df: DataFrame, column: str, row_count: int = 0) -> DataFrame:
    """Return values that violate a unique constraint, with ``occurrences``. Nulls are ignored."""
    return broken_keys(df.filter(F.col(column).isNotNull()), column, row_count)


def broken_keys(df: DataFrame, column: str = "id", row_count: int = 0) -> DataFrame:
    """Return duplicate or null primary key values, with their ``occurrences``."""
    return count_duplicate_keys(df, column, row_count)


def fill_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill omitted values with the column default, preserving explicit nulls.

    A value counts as omitted if its column is absent or its ``<column>_given`` flag is false.
    """
    for column, default in table.defaults.items():
        flag_col = f"{column}_given"
        if column not in df.columns:
            df = df.withColumn(column, F.lit(default))
        elif flag_col in df.columns:
            df = df.withColumn(
                column, F.when(F.col(flag_col), F.col(column)).otherwise(default)
            )
        df = df.drop(flag_col)
    return df


def count_table_rows(
    tables: TableProvider, table_defs: Sequence[Table] = SHOP_TABLES
) -> dict[str, int]:
    """Return row counts for the given tables and the parent tables they reference."""
    names = {table.name for table in table_defs}
    names |= {fk.parent for table in table_defs for fk in table.foreign_keys}
    spark = tables[table_defs[0].name].sparkSession
    return dict(
        zip(names, map_concurrently(spark, lambda name: tables[name].count(), names))
    )


def find_orphans(
    tables: TableProvider,
    table_defs: Iterable[Table] = SHOP_TABLES,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per child row and foreign key with no matching id in the parent table.

    Pass the result of :func:`count_table_rows` as ``sizes`` to keep per-task memory bounded.
    """

    def find_fk_orphans(table: Table, fk: ForeignKey) -> DataFrame:
        children = tables[table.name].select("id", fk.column).dropna(subset=[fk.column])
        parents = tables[fk.parent].select(F.col("id").alias(fk.column))
        row_count = sizes[table.name] + sizes[fk.parent] if sizes else 0
        return join_parents(
            children, parents, fk.column, "left_anti", row_count=row_count
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col("id").alias("row_id"),
            F.lit(fk.column).alias("column_name"),
            F.lit(fk.parent).alias("parent_table"),
            F.col(fk.column).alias("missing_id"),
        )

    return union_all(
        find_fk_orphans(table, fk) for table in table_defs for fk in table.foreign_keys
    )


def count_orphans(
    tables: TableProvider, table_defs: Sequence[Table] = SHOP_TABLES
) -> dict[str, int]:
    """Count the rows in each table that violate at least one foreign key."""
    orphans = find_orphans(tables, table_defs, count_table_rows(tables, table_defs))
    counts = orphans.groupBy("table_name").agg(F.count_distinct("row_id"))
    return {table.name: 0 for table in table_defs} | dict(counts.collect())


def require_no_orphans(
    tables: TableProvider, table_defs: Sequence[Table] = SHOP_TABLES
) -> dict[str, int]:
    """Return orphan counts per table, raising :class:`IntegrityError` if any is nonzero."""
    counts = count_orphans(tables, table_defs)
    if any(counts.values()):
        raise IntegrityError(f"rows without a parent: {counts}")
    return counts


def broken_rules(
    tables: TableProvider, table_defs: Sequence[Table] = SHOP_TABLES
) -> dict[str, int]:
    """Count the rows violating each not-null or unique constraint; empty if all checks pass.

    Keys are named like ``orders.null_value`` and ``customers.email_repeated``. Duplicate counts
    exclude the first occurrence of each value. Foreign keys are not checked.
    """

    def count_violations(table: Table) -> list:
        df = tables[table.name]
        null_rows = df.filter(any_null(table.required))
        row_count = df.count()
        violations = [
            null_rows.select(F.lit("null_value").alias("rule"), F.lit(1).alias("rows"))
        ]
        for column in ("id", *table.unique):
            rule = F.lit(f"{column}_repeated").alias("rule")
            duplicate_count = (F.col("occurrences") - 1).alias("rows")
            violations.append(
                find_duplicate_values(df, column, row_count).select(
                    rule, duplicate_count
                )
            )
        return union_all(violations).groupBy("rule").sum("rows").collect()

    results = map_concurrently(
        tables[table_defs[0].name].sparkSession, count_violations, table_defs
    )
    return {
        f"{table.name}.{rule}": n
        for table, rows in zip(table_defs, results)
        for rule, n in rows
    }


def mark_matches(
    df: DataFrame,
    column: str,
    keys: DataFrame,
    flag_col: str,
    like: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the value of ``column`` appears in ``keys``.

    ``keys`` must be a single column with no duplicates. When chaining calls, pass the original
    DataFrame as ``like``. ``row_count``, the total for both inputs, sets the partition count.
    """
    flagged_keys = keys.toDF(column).withColumn(flag_col, F.lit(True))
    joined = join_parents(df, flagged_keys, column, "left", like, row_count)
    return joined.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))


def find_existing_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the values of an existing unique column that also appear in ``incoming``.

    Both DataFrames have a single column. As long as ``incoming`` is small, the existing table is
    only scanned, whereas an outer join from ``incoming`` would shuffle all of it.
    """
    incoming_values = incoming.toDF("value").distinct()
    return existing.toDF("value").join(incoming_values, "value", "left_semi")


def matched_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in the order given."""
    empty_array = F.array().cast("array<string>")
    name_arrays = (
        F.when(condition, F.lit([name])).otherwise(empty_array)
        for name, condition in conditions.items()
    )
    return F.concat(empty_array, *name_arrays)


def with_violations(incoming: DataFrame, table: Table, lookup: Lookup) -> DataFrame:
    """Add ``violations``, listing the constraints each row would violate if inserted on its own.

    The order is ``null_value``, then ``unknown_<parent>`` per foreign key, then ``<column>_taken``
    for the id and each unique column.
    """
    flagged = incoming
    conditions = {"null_value": any_null(table.required)}
    for fk in table.foreign_keys:
        flag_col = f"_{fk.column}_known"
        parent_ids = lookup(fk.parent, "id", incoming.select(fk.column)).select("id")
        flagged = mark_matches(flagged, fk.column, parent_ids, flag_col, like=incoming)
        is_orphan = F.col(fk.column).isNotNull() & ~F.col(flag_col)
        conditions[f"unknown_{fk.subject}"] = is_orphan
    for column in ("id", *table.unique):
        flag_col = f"_{column}_stored"
        existing_values = lookup(table.name, column, incoming.select(column)).select(
            column
        )
        flagged = mark_matches(
            flagged, column, existing_values, flag_col, like=incoming
        )
        conditions[f"{column}_taken"] = F.col(flag_col)
    return flagged.select(
        *incoming.columns, matched_condition_names(conditions).alias("violations")
    )
