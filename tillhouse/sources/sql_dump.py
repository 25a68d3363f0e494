"""Write and read SQL text dumps, which have one ``INSERT`` statement per row.

A table's schema determines the format of a valid statement, so parsing needs only one regex per
table and no SQL is interpreted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.times import (
    DATE_PATTERN,
    UTC_TIMESTAMP_PATTERN,
    format_iso_timestamp,
)
from tillhouse.operators.frames import all_of
from tillhouse.operators.joins import join_parents
from tillhouse.schema import COUNT, DAY, ID, INSTANT, MONEY, SHOP_TABLES, TEXT, Table
from tillhouse.sources.workspace import stage

RESTORED = "restored"
DAMAGED = "damaged"
REPEATED = "repeated"

# Literal syntax per type. Possessive quantifiers match strings of any length without backtracking.
_QUOTED = r"'[^']*+(?:''[^']*+)*+'"
_LITERAL_PATTERNS = {
    ID: r"-?\d++",
    COUNT: r"-?\d++",
    MONEY: r"-?\d++(?:\.\d{1,2})?",
    TEXT: _QUOTED,
    DAY: f"'{DATE_PATTERN}'",
    INSTANT: f"'{UTC_TIMESTAMP_PATTERN}'",
}
# All other types are declared and written as text; dates and timestamps still sort correctly.
_NUMBER_TYPES = {ID: "BIGINT", COUNT: "INTEGER", MONEY: "DECIMAL(12,2)"}
_INSERT_PREFIX = r"\AINSERT INTO (\w+) VALUES\("
_NEXT_VALUE = rf"[(,]({_QUOTED}|[^,)]++)"


def create_statement(table: Table) -> str:
    """Build a standard SQL ``CREATE TABLE`` statement, including all constraints."""
    clauses = []
    for field in table.schema:
        column_def = [field.name, _NUMBER_TYPES.get(field.dataType, "TEXT")]
        if field.name in table.defaults:
            column_def.append(
                "DEFAULT '{}'".format(table.defaults[field.name].replace("'", "''"))
            )
        clauses.append(
            " ".join(column_def if field.nullable else [*column_def, "NOT NULL"])
        )
    clauses += ["PRIMARY KEY (id)", *(f"UNIQUE ({column})" for column in table.unique)]
    clauses += [
        f"FOREIGN KEY ({key.column}) REFERENCES {key.parent} (id) ON DELETE {key.on_delete.upper()}"
        for key in table.foreign_keys
    ]
    return f"CREATE TABLE {table.name} ({', '.join(clauses)});"


def insert_statement(table: Table) -> Column:
    """Build the ``INSERT`` statement for each row. Timestamps are truncated to milliseconds."""
    values = F.concat_ws(
        ",", *(_to_sql_literal(field.name, field.dataType) for field in table.schema)
    )
    return F.concat(F.lit(f"INSERT INTO {table.name} VALUES("), values, F.lit(");"))


def validate_statements(
    statements_df: DataFrame, table_defs: Sequence[Table] = SHOP_TABLES
) -> DataFrame:
    """Return the inserts into known tables, with ``table_name``, ``literals`` and ``outcome``.

    A statement is marked ``DAMAGED`` unless it has exactly one valid value per column. Among the
    valid statements for an id, the first is marked ``RESTORED`` and the duplicates ``REPEATED``.
    """
    table_name = F.col("table_name")
    sql_text = F.col("sql_text")
    literals = row_id = F.lit(None)
    for table in table_defs:
        matches_table, values = table_name == table.name, _parse_literals(table)
        is_valid = all_of(value.isNotNull() for value in values)
        literals = F.when(matches_table, _extract_literals(sql_text, table)).otherwise(
            literals
        )
        row_id = F.when(
            matches_table & is_valid, values[table.columns.index("id")]
        ).otherwise(row_id)

    parsed_df = stage(
        statements_df.withColumn(
            "table_name", F.regexp_extract(sql_text, _INSERT_PREFIX, 1)
        )
        .filter(table_name.isin([table.name for table in table_defs]))
        .withColumn("literals", literals)
        .withColumn("id", row_id),
        partition_by="table_name",
    )
    duplicate_ids_df = stage(
        parsed_df.filter(F.col("id").isNotNull())
        .groupBy("table_name", "id")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("statements"))
        .filter(F.col("statements") > 1)
    )
    is_duplicate = F.col("line_no") > F.col("first_line")
    outcome = (
        F.when(F.isnull("id"), DAMAGED).when(is_duplicate, REPEATED).otherwise(RESTORED)
    )
    return join_parents(
        parsed_df, duplicate_ids_df, ["id", "table_name"], "left"
    ).select("line_no", "sql_text", "table_name", "literals", outcome.alias("outcome"))


def restored_tables(
    validated_df: DataFrame, table_defs: Sequence[Table] = SHOP_TABLES
) -> dict[str, DataFrame]:
    """Return a typed DataFrame per table, built from the statements marked ``RESTORED``."""
    restored_df = validated_df.filter(F.col("outcome") == RESTORED)
    return {
        table.name: restored_df.filter(F.col("table_name") == table.name)
        .select(_parse_literals(table))
        .toDF(*table.columns)
        for table in table_defs
    }


def parse_inserts(statements_df: DataFrame, table: Table) -> DataFrame:
    """Parse one table's inserts into typed rows. Malformed statements produce nulls."""
    literals_df = statements_df.select(
        _extract_literals(F.col("sql_text"), table).alias("literals")
    )
    return literals_df.select(_parse_literals(table)).toDF(*table.columns)


def _to_sql_literal(column: str, data_type: DataType) -> Column:
    text = (
        format_iso_timestamp(column)
        if data_type == INSTANT
        else F.col(column).cast("string")
    )
    if data_type not in _NUMBER_TYPES:
        text = F.concat(
            F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'")
        )
    return F.coalesce(text, F.lit("NULL"))


def _extract_literals(sql_text: Column, table: Table) -> Column:
    """Extract a statement's literals, or return null if it does not match the table's pattern."""
    values_pattern = ",".join(
        _LITERAL_PATTERNS[field.dataType] for field in table.schema
    )
    if table.columns_of_type(TEXT):
        literals = F.regexp_extract_all(sql_text, F.lit(_NEXT_VALUE))
    else:
        # Without text columns, values contain no commas or parentheses, so a much cheaper split works.
        literals = F.split(
            F.substring_index(F.substring_index(sql_text, "(", -1), ")", 1), ","
        )
    return F.when(sql_text.rlike(rf"{_INSERT_PREFIX}{values_pattern}\);\z"), literals)


def _parse_literals(table: Table) -> list[Column]:
    return [
        _parse_literal(F.get("literals", i), field.dataType)
        for i, field in enumerate(table.schema)
    ]


def _parse_literal(literal: Column, data_type: DataType) -> Column:
    """Cast a literal to ``data_type``, returning null for out-of-range values or invalid dates."""
    if data_type not in _NUMBER_TYPES:
        unquoted = F.substring(literal, 2, F.length(literal) - 2)
        literal = F.replace(unquoted, F.lit("''"), F.lit("'"))
    return literal.try_cast(data_type)
