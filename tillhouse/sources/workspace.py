"""Stage intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.files import HadoopFileSystem, unique_path, writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_cleanup_stack = ExitStack()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path in the shared folder for a job with no explicit target."""
    return unique_path(_scope_folder.get() or shared_folder(spark), prefix)


def session_folder(spark: SparkSession) -> str:
    """Return this session's scratch path in the shared folder. It is deleted on process exit."""
    return _session_scratch(spark, shared_folder(spark))


def temporary_folder(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> AbstractContextManager[str]:
    """Return a context manager for a temp folder under ``parent`` (default: the shared folder)."""
    return HadoopFileSystem(spark).temporary_folder(
        parent or shared_folder(spark), prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the ``with`` block when it ends, rather than on process exit.

    Jobs return lazy results that may read staged data, so consume them inside the block.
    """
    with temporary_folder(spark, "scratch") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared folder and reading it back.

    This truncates the lineage, so a result that is reused is computed only once. It also gives
    the planner accurate size statistics for deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    folder = unique_path(_scope_folder.get() or session_folder(spark), "stage")
    writer(df).parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count observed during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, F.count("*").alias("rows")))
    return staged_df, observation.get["rows"]


@cache
def _local_folder() -> str:
    folder = _cleanup_stack.enter_context(
        tempfile.TemporaryDirectory(prefix="tillhouse-")
    )
    return Path(folder).as_uri()


@cache
def _session_scratch(spark: SparkSession, shared: str) -> str:
    return _cleanup_stack.enter_context(temporary_folder(spark, "scratch", shared))


@atexit.register
def _remove_scratch() -> None:
    # If the Spark JVM has already shut down, the folders are no longer accessible.
    with suppress(Py4JError, OSError):
        _cleanup_stack.close()
