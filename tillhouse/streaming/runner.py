"""Read feeds as streams, and apply each micro-batch to a stored dataset exactly once.

These jobs use no watermark because rows can arrive weeks late and none may be dropped. Keyed
state is stored in RocksDB, and all other state in the dataset's own Parquet tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookups import filter_by_keys_with_pruning
from tillhouse.schema import FEEDS
from tillhouse.session import session_settings
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import HadoopFileSystem, unique_path, join_path, writer
from tillhouse.sources.shop import feed_path
from tillhouse.sources.workspace import new_output_folder, scratch_scope

# State grows with the feed, so store it off-heap unless the session config overrides this.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings. These do not affect results."""

    files_per_batch: int = 10_000
    every: str | None = None
    """Trigger interval, such as ``"1 minute"``. If unset, process the available data and stop."""


def read_feed_stream(
    spark: SparkSession, source_dir: str, feed_name: str, batch_config: MicroBatchConfig
) -> DataFrame:
    """Read a feed as a stream from a directory of Parquet files or from a single file."""
    path = feed_path(source_dir, feed_name)
    if HadoopFileSystem(spark).is_file(path):
        # The file source accepts only directories and globs, so use a glob that matches this file.
        path = join_path(source_dir, f"{{{feed_name}}}.parquet")
    reader = spark.readStream.schema(FEEDS[feed_name]).option(
        "maxFilesPerTrigger", batch_config.files_per_batch
    )
    # By default, Spark ignores a file that is a week older than the newest.
    return reader.option("maxFileAge", "36500d").parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew one task. All rows in a micro-batch share that batch's timestamp,
    so a row is new if its minimum and maximum batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def filter_by_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the stored rows whose ``key_column`` value appears in the batch.

    IDs are roughly time-ordered, so the batch's key ranges let the scan prune most older files.
    """
    return filter_by_keys_with_pruning(
        stored_df, key_column, batch_df.select(key_column)
    )


def run_incremental_stream(
    dataset: Dataset,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    batch_config: MicroBatchConfig,
) -> None:
    """Run a streaming query, calling ``process_batch`` to update the dataset for each micro-batch.

    A batch's changes are committed atomically with its batch ID. When Spark replays a batch after
    a restart, it is skipped if it was already committed and processed in full otherwise.
    """
    spark = dataset.spark
    last_batch_key = f"{job_name}_last_batch"

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize the batch so its stateful operators run once, however often it is read.
            # Reading it back also moves it to the job's session, where adaptive execution is on.
            staging_path = new_output_folder(spark, "batch")
            writer(batch_df).parquet(staging_path)
            if batch_id > dataset.notes.get(last_batch_key, -1):
                process_batch(spark.read.schema(batch_df.schema).parquet(staging_path))
                dataset.notes[last_batch_key] = batch_id
                dataset.commit()

    stream_writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", _get_checkpoint_location(dataset, job_name))
        .trigger(
            **(
                {"processingTime": batch_config.every}
                if batch_config.every
                else {"availableNow": True}
            )
        )
    )
    missing_config = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_config):
        query = stream_writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_checkpoint_location(dataset: Dataset, job_name: str) -> str:
    """Return the checkpoint path for the job's offsets and state, assigning one on first use.

    The path is committed with the job's initial tables. Replacing the dataset therefore restarts
    the stream from the beginning instead of resuming past rows that are no longer stored.
    """
    checkpoint_key = f"{job_name}_checkpoint"
    if checkpoint_key not in dataset.notes:
        dataset.notes[checkpoint_key] = unique_path("_checkpoints", job_name)
        dataset.commit()
    return join_path(dataset.root, dataset.notes[checkpoint_key])
