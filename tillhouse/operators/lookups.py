"""Look up rows in stored tables by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import any_of
from tillhouse.operators.joins import join_parents
from tillhouse.schema import TableProvider

Lookup = Callable[[str, str, DataFrame], DataFrame]
"""Takes a table name, a column name and a one-column DataFrame of keys; returns matching rows."""

_KEY_RANGES = 16


def make_full_scan_lookup(tables: TableProvider) -> Lookup:
    """Create a lookup that scans entire columns, suited to keys spread across the table."""
    return lambda table_name, column, keys: filter_by_keys(
        tables[table_name], column, keys
    )


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value appears in ``keys``."""
    # Primary keys are unique, so skip hot key detection.
    join_fn = type(df).join if column == "id" else join_parents
    return join_fn(df, keys.toDF(column).distinct(), column, "left_semi").select(
        df.columns
    )


def filter_by_keys_with_pruning(
    df: DataFrame, column: str, keys: DataFrame
) -> DataFrame:
    """Like :func:`filter_by_keys` for integer keys, but with file and page pruning.

    The keys are bucketed into a few tight ranges that are pushed down to the scan as a filter. An
    outlier, such as an old key, gets its own range instead of widening the others.
    """
    keys, key_col = keys.toDF(column).dropna(), F.col(column)
    min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
    ranges = [(min_key, max_key)]
    if min_key != max_key:
        bucket = F.floor(
            (key_col.cast("double") - min_key) * (_KEY_RANGES / (max_key - min_key))
        )
        ranges = [
            row[1:]
            for row in keys.groupBy(bucket)
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        ]
    return filter_by_keys(
        df.filter(any_of(key_col.between(*bounds) for bounds in ranges)), column, keys
    )
