"""Distributed row numbers, running sums and lag/lead for groups of any size.

A window function processes each group in a single task, so it does not scale to a global ordering
or a hot key. These operators range-partition the rows into evenly sized sorted blocks, process
each block independently, and use per-block aggregates to carry results across block boundaries.

The sorted blocks are materialized before use. Range boundaries are sampled, so two evaluations
of the same sort could otherwise partition the rows differently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.literals import array_literal
from tillhouse.functions.money import zero_if_null
from tillhouse.sources.workspace import stage, stage_and_count

_BLOCK = "_block"
_POSITION = "_position"
_GROUP = "_group"

# Groups of up to this many rows are small enough to process in a single task.
SMALL_GROUP_ROWS = 1_000


@dataclass(frozen=True)
class Scan:
    """Defines how to compute an order-dependent column block by block."""

    summary: Column
    """Aggregates a group's rows within one block."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes each block's carry value from the summaries of the group's other blocks."""
    value: Callable[[Column, WindowSpec], Column]
    """Combines the carry value (null if absent) with a window over the block's own rows."""


def running_sum(value: Column | str) -> Scan:
    """Return a scan that sums ``value`` up to and including the current row."""
    return Scan(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, -1)),
        lambda carry, window: F.sum(value).over(_cumulative_window(window, 0))
        + zero_if_null(carry),
    )


def row_number() -> Scan:
    """Return a scan that numbers each group's rows consecutively from 1."""
    return running_sum(F.lit(1))


def lag_scan(column: str) -> Scan:
    """Return a scan for the previous row's value, or null for a group's first row."""
    return _offset_scan(column, F.max_by(column, _POSITION), F.lag)


def lead_scan(column: str) -> Scan:
    """Return a scan for the next row's value, or null for a group's last row."""
    return _offset_scan(column, F.min_by(column, _POSITION), F.lead)


def max_group_size(df: DataFrame, key: str) -> int:
    """Return the row count of the most frequent key."""
    return df.groupBy(key).count().agg(zero_if_null(F.max("count"))).first()[0]


def with_ordered_scans(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    max_group_rows: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed in ``order_by`` order within each group.

    ``partition_by`` and ``order_by`` together should uniquely identify a row, so that a block
    boundary can fall between any two rows. If ``max_group_rows`` guarantees that all groups are
    small, a regular window is used instead, which needs fewer shuffles.
    """
    if max_group_rows is not None and max_group_rows <= SMALL_GROUP_ROWS:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        scan_columns = {
            name: scan.value(F.lit(None), window) for name, scan in scans.items()
        }
        return df.withColumns(scan_columns)

    group_key = F.struct(*partition_by) if partition_by else F.lit(0)
    blocks = _sort_into_blocks(df, [*partition_by, *order_by]).withColumn(
        _GROUP, group_key
    )

    group_window = Window.partitionBy(_GROUP)
    carry_values = (
        blocks.groupBy(_BLOCK, _GROUP)
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select(
            _BLOCK,
            _GROUP,
            F.count("*").over(group_window).alias("_spanned"),
            *(
                scan.carry(F.col(name), group_window.orderBy(_BLOCK)).alias(name)
                for name, scan in scans.items()
            ),
        )
        .filter(F.col("_spanned") > 1)
    )

    # Only a block's first and last groups can cross a boundary, so it has at most two carry rows.
    block_window = Window.partitionBy(_BLOCK, *partition_by).orderBy(_POSITION)
    return blocks.join(F.broadcast(carry_values), [_BLOCK, _GROUP], "left").select(
        *df.columns,
        *(
            scan.value(F.col(name), block_window).alias(name)
            for name, scan in scans.items()
        ),
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Number all rows ``after + 1``, ``after + 2``, ... without gaps, using one shuffle."""
    return _number_blocks(_sort_into_blocks(df, order_by), output_column, after)


def number_rows_without_shuffle(df: DataFrame, output_column: str) -> DataFrame:
    """Number rows 1, 2, ... in their existing order, without a shuffle.

    ``df`` is evaluated twice, so its partitioning and row order must be deterministic, as they
    are when it is derived from ``spark.range`` without a shuffle.
    """
    return _number_blocks(_with_block_positions(df), output_column, after=0)


def with_quantile_scores(
    df: DataFrame, num_buckets: int, **measures: Column
) -> DataFrame:
    """Score each row from 1 to ``num_buckets`` per measure, by the share of rows strictly below it.

    Ties get the same score. Only distinct values are ranked, and only each bucket's lower bound
    is collected, so the input rows are neither sorted nor joined.
    """
    df, row_count = stage_and_count(df)
    values = df.withColumns(measures).unpivot([], list(measures), "measure", "value")
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("equal"))
    ranked = with_ordered_scans(
        counts, ["value"], ["measure"], up_to=running_sum("equal")
    )
    rows_below = F.col("up_to") - F.col("equal")
    bucket = F.call_function("div", num_buckets * rows_below, F.lit(row_count)) + 1
    lower_bounds = ranked.groupBy("measure", bucket).agg(F.min("value")).collect()

    scores = {name: F.lit(1) for name in measures}
    for name, score, lower_bound in sorted(lower_bounds):
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def _with_block_positions(df: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id()
    return df.withColumns({_BLOCK: F.spark_partition_id(), _POSITION: position})


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return stage(_with_block_positions(df.orderBy(*order_by)))


def _number_blocks(blocks: DataFrame, output_column: str, after: int) -> DataFrame:
    """Convert each block's consecutive positions to global row numbers with a per-block offset."""
    block_stats = sorted(
        blocks.groupBy(_BLOCK).agg(F.min(_POSITION), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for block, start, size in block_stats:
        offsets[block] = preceding_rows + 1 - start
        preceding_rows += size
    offset_list = [offsets.get(block) for block in range(max(offsets, default=0) + 1)]
    offset = F.get(array_literal(offset_list, "array<bigint>"), _BLOCK)
    return blocks.withColumn(output_column, F.col(_POSITION) + offset + after).drop(
        _BLOCK, _POSITION
    )


def _offset_scan(
    column: str, boundary_value: Column, offset_func: Callable[[Column | str], Column]
) -> Scan:
    def compute_value(carry: Column, window: WindowSpec) -> Column:
        is_boundary = offset_func(F.lit(True)).over(window).isNull()
        return F.when(is_boundary, carry).otherwise(offset_func(column).over(window))

    return Scan(
        boundary_value,
        lambda summary, window: offset_func(summary).over(window),
        compute_value,
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
