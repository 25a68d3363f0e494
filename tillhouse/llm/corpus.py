"""Helpers for reading a corpus and joining per-document annotations back to its rows.

Operators select only the columns they need, which avoids name collisions with other columns.
Documents are identified by :func:`row_key`, which also handles null and duplicate ids: rows with
the same ``doc_id`` and ``text`` are treated as one document and get the same result.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import session_settings
from tillhouse.sources.files import join_path
from tillhouse.sources.workspace import stage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(source, f"{name}.parquet"))


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def normalised_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Return a non-null key that sorts by ``doc_id`` and distinguishes texts that share an id."""
    return F.struct(doc_id(), F.xxhash64("text").alias("version")).alias("key")


def materialise(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared directory and clean up the shuffle files used to compute it."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def materialise_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialise`, but also return a metric observed during the write (0 if null)."""
    observation = Observation()
    staged_df = materialise(df.observe(observation, metric.alias("measure")))
    return staged_df, observation.get["measure"] or 0


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a DataFrame with one narrow row per document as the build side of a shuffle hash join.

    This lets the document texts stream through the join without being sorted. The DataFrame grows
    with the corpus, so it is not broadcast.
    """
    return df.hint("shuffle_hash")


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join annotations, which must be unique by ``key``, to ``docs`` as a struct column.

    Return the joined DataFrame and the column's name. The struct is null for unmatched documents.
    """
    name = _temp_column_name()
    struct_df = annotations_df.select(
        F.col("key").alias(f"{name}_key"), F.struct("*").alias(name)
    )
    joined_df = docs.join(
        hint_shuffle_hash(struct_df), row_key() == F.col(f"{name}_key"), "left"
    )
    return joined_df.drop(f"{name}_key"), name


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"
