"""Helpers for incrementally updating a dataset initialized from a source folder's tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.checksums import row_hash
from tillhouse.operators.deletes import survivors
from tillhouse.operators.frames import latest_per_key
from tillhouse.operators.joins import is_broadcastable
from tillhouse.schema import SHOP
from tillhouse.session import map_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.shop import Shop
from tillhouse.sources.workspace import scratch_scope, stage, stage_and_count

_CONTENT = "_content"


def open_for_update(
    spark: SparkSession, source: str, target: str | None
) -> tuple[Shop, Dataset]:
    """Return a shop that overlays the ``target`` dataset on ``source``, along with that dataset."""
    dataset = Dataset(spark, target)
    return Shop(spark, source, dataset), dataset


def ensure_table(
    shop: Shop, dataset: Dataset, name: str, sort_columns: Sequence[str] = ()
) -> None:
    """Ensure the dataset contains a table, its reserved ids and a sorted copy per sort column."""
    existing_columns = (
        list(dataset.tables[name].sorted_copies) if name in dataset else []
    )
    if missing_columns := [
        column for column in sort_columns if column not in existing_columns
    ]:
        dataset.store_sorted(name, shop[name], existing_columns + missing_columns)
    elif name not in dataset:
        dataset.replace(name, shop[name])
    dataset.reserve_ids(name, shop.last_id(name))


def remove_rows(
    shop: Shop, dataset: Dataset, ids_to_delete: Mapping[str, DataFrame]
) -> None:
    """Delete rows by id from each table. The ids stay reserved.

    If the ids are small enough to broadcast, they are written as tombstones instead of rewriting
    the table, since later reads can filter them out without a shuffle.
    """

    def delete_from_table(name: str) -> None:
        if name in dataset and is_broadcastable(ids_to_delete[name]):
            dataset.delete(name, ids_to_delete[name].select("id"))
            return
        dataset.rewrite(name, survivors(shop[name], SHOP[name], ids_to_delete))
        dataset.reserve_ids(name, ids_to_delete[name].agg(F.max("id")).first()[0])
        dataset.reserve_ids(name, shop.last_id(name))

    map_concurrently(shop.spark, delete_from_table, ids_to_delete)


def store_merged(
    dataset: Dataset, name: str, merged_df: DataFrame, is_changed: Column
) -> None:
    """Upsert the changed rows of a merge result, or write all rows if the table is new."""
    if name in dataset:
        dataset.upsert(name, merged_df.filter(is_changed), ["id"])
    else:
        dataset.replace(name, merged_df)


def quarantine_rows(dataset: Dataset, name: str, df: DataFrame) -> None:
    """Append rows to a quarantine table, skipping those it already contains."""
    dataset.append(name, df.exceptAll(dataset[name]) if name in dataset else df)


def filter_superseded_changes(
    dataset: Dataset,
    state_table: str,
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest change per key, unless an earlier batch already applied a newer one.

    ``is_news`` is false if the same change was already applied. ``state_table`` tracks the
    high-water mark for each key.
    """
    latest_df = latest_per_key(changes_df, [key], order_by)
    version = F.struct(*order_by)
    dataset.ensure(state_table, changes_df.select(key, *order_by).schema)
    applied_df = dataset[state_table].select(key, version.alias("_applied"))
    latest_df = stage(
        latest_df.join(applied_df, key, "left")
        .withColumn("is_news", F.isnull("_applied") | (version > F.col("_applied")))
        .filter(F.col("is_news") | (version == F.col("_applied")))
        .drop("_applied")
    )
    dataset.upsert(state_table, latest_df.filter("is_news"), [key])
    return latest_df


def apply_idempotently(
    dataset: Dataset,
    results_table: str,
    batch_df: DataFrame,
    apply_changes: Callable[[DataFrame], DataFrame],
    key: str = "row_no",
) -> DataFrame:
    """Update the dataset by calling ``apply_changes`` on the batch's unprocessed rows, then commit.

    ``apply_changes`` returns a result row per ``key``, which is committed together with its
    changes. Rows are identified by key and content hash, so a feed can be replayed or appended to,
    and separate batches can reuse keys. Returns the results for all rows in the batch, including
    previously processed ones.
    """
    hashed_df = batch_df.withColumn(_CONTENT, row_hash(batch_df.columns))
    dedup_keys = [key, _CONTENT]
    with scratch_scope(dataset.spark):
        unprocessed_df, has_unprocessed = hashed_df, True
        if results_table in dataset:
            unprocessed_df = hashed_df.join(
                dataset[results_table], dedup_keys, "left_anti"
            )
            unprocessed_df, has_unprocessed = stage_and_count(unprocessed_df)
        if has_unprocessed:
            results_df = apply_changes(unprocessed_df.select(batch_df.columns))
            dataset.append(
                results_table, results_df.join(unprocessed_df.select(dedup_keys), key)
            )
    dataset.commit()
    return (
        dataset[results_table].join(hashed_df, dedup_keys, "left_semi").drop(_CONTENT)
    )
