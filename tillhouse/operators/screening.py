"""Validate the rows of a raw table and tag those that cannot be loaded with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.constraints import mark_matches, find_duplicate_values
from tillhouse.operators.frames import any_null, any_of
from tillhouse.operators.joins import repartition_for_fan_out, join_parents
from tillhouse.schema import Table, TableProvider
from tillhouse.sources.workspace import stage

# Reject reasons, in the order the checks are applied.
REJECT_REASONS = NULL, COPY, ID_CLASH, TAKEN, ORPHAN = (
    "null",
    "copy",
    "id_clash",
    "taken",
    "orphan",
)

_COPIES_PER_TASK = 100_000


def with_reject_reason(
    df: DataFrame, table: Table, loaded_tables: TableProvider
) -> DataFrame:
    """Return all rows with a reject ``reason`` column, which is null for valid rows.

    Each check applies only to rows that passed the previous checks:

    1. ``null``: a required value is missing.
    2. ``copy``: the row is an exact duplicate. One occurrence passes this check.
    3. ``id_clash``: distinct rows share an id. All are rejected, as the correct one is unknown.
    4. ``taken``: a row with a smaller id has the same value in a unique column.
    5. ``orphan``: a foreign key has no matching parent row in ``loaded_tables``.
    """
    is_incomplete = any_null(table.required)
    deduplicated = stage(df.filter(~is_incomplete).groupBy(table.columns).count())
    duplicate_ids = stage(find_duplicate_values(deduplicated, "id").select("id"))
    flagged = mark_matches(deduplicated, "id", duplicate_ids, "_clashes")

    unique_violations, fk_violations = [], []
    for column in table.unique:
        duplicate_values = stage(
            flagged.filter(~F.col("_clashes"))
            .groupBy(column)
            .agg(F.min("id").alias(f"_{column}_owner"), F.count("*").alias("_claims"))
            .filter(F.col("_claims") > 1)
        )
        flagged = join_parents(
            flagged, duplicate_values.drop("_claims"), column, "left", like=deduplicated
        )
        unique_violations.append(F.col("id") > F.col(f"_{column}_owner"))
    for key in table.foreign_keys:
        parent_ids = loaded_tables[key.parent].select("id")
        match_flag = f"_{key.column}_known"
        flagged = mark_matches(
            flagged, key.column, parent_ids, match_flag, like=deduplicated
        )
        fk_violations.append(~F.col(match_flag))

    reason = F.when(F.col("_clashes"), ID_CLASH).when(any_of(unique_violations), TAKEN)
    return stage(
        flagged.select(
            *table.columns, reason.when(any_of(fk_violations), ORPHAN).alias("reason")
        )
        .union(df.filter(is_incomplete).select(*table.columns, F.lit(NULL)))
        .union(_explode_duplicates(deduplicated).select(*table.columns, F.lit(COPY)))
    )


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``count - 1`` times, splitting large counts across tasks to avoid skew."""
    chunk_starts = F.sequence(F.lit(2), "count", F.lit(_COPIES_PER_TASK))
    chunks = row_counts.filter(F.col("count") > 1).withColumn(
        "_first", F.explode(chunk_starts)
    )
    chunk_end = F.least("count", F.col("_first") + _COPIES_PER_TASK - 1)
    return repartition_for_fan_out(chunks, "id", "_first").select(
        "*", F.explode(F.sequence("_first", chunk_end))
    )
