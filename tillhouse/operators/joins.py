"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution (AQE) alone is not enough. It does not split a hot key if the other side
is an aggregate or a later step reuses the partitioning, and by default it does not detect skew
when there are more than 2,000 partitions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per shuffle task when the row count is known.
ROWS_PER_TASK = 1_000_000

_SALT, _SLICE = "_salt", "_slice"
# Minimum number of salt buckets for each task's worth of rows in a hot key.
_SALTS_PER_TASK = 4
# Sample fraction for hot key detection, and the minimum sample size in bytes for small inputs.
_SAMPLE_SHARE, _SAMPLE_BYTES = 0.01, 256_000


def join_parents(
    children: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in ``children`` to avoid skew.

    If either side is within Spark's broadcast threshold, this is a plain join. Otherwise the first
    join key is sampled for hot values: their child rows are salted across tasks, and their few
    parent rows are replicated once per salt. Sampling affects only the partitioning, never the
    result.

    If ``children`` is expensive to compute, pass its key's source table as ``like`` to sample
    that instead.

    ``row_count``, the total for both sides, sets the partition count when given. Spark sizes
    partitions by compressed bytes, which can put many millions of narrow rows in one task's memory.
    """
    keys = [on] if isinstance(on, str) else list(on)
    like = children if like is None else like
    if is_broadcastable(parents):
        return children.join(parents, keys, how)
    tasks = _get_partition_count(children, row_count)
    hot_keys = _find_hot_keys(like, keys[0], tasks)
    if not hot_keys:
        return _maybe_repartition(children, tasks, keys).join(
            _maybe_repartition(parents, tasks, keys), keys, how
        )

    key_hash = F.xxhash64(F.col(keys[0]).cast(children.schema[keys[0]].dataType))
    num_salts = _salt_count(hot_keys)
    keys = [*keys, _SALT]
    children, parents = (df.withColumn(_SALT, key_hash) for df in (children, parents))
    # Salt by input partition id, which needs no extra column and is stable across retries.
    children = _maybe_repartition(
        children.withColumn(_SALT, F.spark_partition_id() % num_salts), tasks, keys
    )
    parents = _maybe_repartition(
        parents.withColumn(_SALT, _explode_range(num_salts)), tasks, keys
    )
    return children.join(parents, keys, how).drop(_SALT)


def join_one_to_one(
    left: DataFrame, right: DataFrame, on: str, how: str, row_count: int = 0
) -> DataFrame:
    """Join on a key that is unique on both sides, with a partition count based on ``row_count``."""
    tasks = _get_partition_count(left, row_count)
    return _maybe_repartition(left, tasks, [on]).join(
        _maybe_repartition(right, tasks, [on]), on, how
    )


def count_duplicate_keys(rows: DataFrame, key: str, row_count: int = 0) -> DataFrame:
    """Return the duplicate or null values of ``key``, with their ``occurrences``.

    ``row_count`` sets the partition count when given, as in :func:`join_parents`.
    """
    key_values = rows.select(key)
    occurrences = F.count("*").alias("occurrences")
    is_invalid = (F.col("occurrences") > 1) | F.isnull(key)
    tasks = _get_partition_count(rows, row_count)
    hot_keys = _find_hot_keys(rows, key, tasks) if tasks else {}
    if not hot_keys:
        return (
            _maybe_repartition(key_values, tasks, [key])
            .groupBy(key)
            .agg(occurrences)
            .filter(is_invalid)
        )

    # Only hot keys are salted, so only they produce partial counts that need to be summed.
    num_salts = _salt_count(hot_keys)
    salt = F.when(num_salts > 1, F.spark_partition_id() % num_salts)
    key_values = key_values.withColumn(_SALT, F.xxhash64(key)).withColumn(_SALT, salt)
    partial_counts = (
        _maybe_repartition(key_values, tasks, [key, _SALT])
        .groupBy(key, _SALT)
        .agg(occurrences)
    )
    partial_counts = partial_counts.filter(is_invalid | F.isnotnull(_SALT))
    return (
        partial_counts.groupBy(key)
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(is_invalid)
    )


def join_in_slices(
    left: DataFrame, right: DataFrame, on: str, slice_rows: int
) -> DataFrame:
    """Join many-to-many, splitting each key's left rows into slices of about ``slice_rows``."""
    slice_counts = left.groupBy(on).agg(F.ceil(F.count("*") / slice_rows).alias(_SLICE))
    slice_id = F.pmod(F.xxhash64(*left.columns), F.col(_SLICE))
    left = join_parents(left, slice_counts, on).withColumn(_SLICE, slice_id)
    right = join_parents(right, slice_counts, on).withColumn(
        _SLICE, _explode_range(F.col(_SLICE))
    )
    return (
        repartition_for_fan_out(left, on, _SLICE).join(right, [on, _SLICE]).drop(_SLICE)
    )


def repartition_for_fan_out(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out join.

    Spark would otherwise size the tasks for the small input rather than the large output.
    """
    return rows.repartition(_shuffle_partitions(rows), *key)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def _get_partition_count(rows: DataFrame, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if no repartition is needed."""
    if row_count <= ROWS_PER_TASK:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(row_count / ROWS_PER_TASK), cores)


def _maybe_repartition(
    rows: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows


def _find_hot_keys(
    rows: DataFrame, key: str, tasks: int | None
) -> dict[int, list[int]]:
    if not tasks and is_broadcastable(rows):
        return {}
    return _find_hot_key_hashes(rows, key, tasks or _shuffle_partitions(rows))


def _salt_count(hot_keys: dict[int, list[int]]) -> Column:
    """Return each row's salt bucket count. The salt column must still contain the key hash."""
    # SQL text sends thousands of hashes to Spark in one call, and each IN list becomes a hash set.
    when_clauses = (
        f"WHEN {_SALT} IN ({'L, '.join(map(str, hot_keys[n]))}L) THEN {n}"
        for n in hot_keys
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@lru_cache(maxsize=32)
def _find_hot_key_hashes(rows: DataFrame, key: str, tasks: int) -> dict[int, list[int]]:
    """Return the hashes of key values, including null, that exceed one task's share of the rows.

    Hashes are grouped by salt bucket count and cannot outnumber the tasks. The result is cached
    because iterative algorithms join the same DataFrame in every iteration.
    """
    hashes = rows.select(F.xxhash64(key).alias("hash"))
    fraction = _SAMPLE_BYTES / max(_estimated_bytes(hashes), _SAMPLE_BYTES)
    sample = hashes.sample(max(fraction, _SAMPLE_SHARE), seed=0)
    # The rollup's grand total is the largest count, so it is among the rows collected.
    counts = dict(
        sample.rollup("hash").count().orderBy(F.desc("count")).head(tasks + 1)
    )
    total = counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key_hash, count in counts.items():
        if count * tasks > total:
            min_salts = _SALTS_PER_TASK * count * tasks // total
            hot_keys[min(1 << min_salts.bit_length(), tasks)].append(key_hash)
    return hot_keys
