"""DataFrame helpers shared across jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.session import map_concurrently


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python values without starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_summaries(
    summaries: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Like :func:`union_with_label`, but collect small summaries eagerly and concurrently.

    Spark replans a query after every stage, so many small queries are faster than one large union.
    """
    first_df = next(iter(summaries.values()))
    collected = map_concurrently(
        first_df.sparkSession, lambda df: df.collect(), summaries.values()
    )
    rows = [
        (name, *row)
        for name, summary_rows in zip(summaries, collected)
        for row in summary_rows
    ]
    schema = StructType(
        [StructField(label_col, StringType()), *first_df.schema.toNullable()]
    )
    return literal_frame(first_df.sparkSession, rows, schema)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.col(column).isNull() for column in columns)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``.

    Partial aggregation reduces a hot key to one row per input task before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*key_cols).agg(latest.alias("winner")).select(*key_cols, "winner.*")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit within each input task, so large groups are not fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum ``date_col``, under the same name."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(F.explode("days").alias(date_col))
