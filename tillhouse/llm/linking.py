"""Connect similar members of each group without enumerating all similar pairs.

Only edges that merge two separate components are emitted, so a thousand near duplicates cost a
thousand comparisons. A group does not have to fit in a single task:

1. Each group is hash-partitioned into blocks of bounded size, and its smallest node, the *pivot*,
   is replicated to every block. Components are computed independently per block. Members connected
   to the pivot are thereby connected across all blocks.
2. Members not yet connected to the pivot (*unlinked* members) are partitioned into their own
   blocks, called *lanes*. Each lane is paired with every block of the group to form a tile.

This compares every pair that could affect the result. The cost of step 2 is proportional to
unlinked members times total members. When many are unlinked, as when unrelated texts share a
passage, members are pruned first if they share too few features with the rest of the group combined
to match any single member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import groups
from tillhouse.llm.corpus import materialise, materialise_with_metric
from tillhouse.llm.expressions import indices
from tillhouse.operators.joins import repartition_for_fan_out, join_parents
from tillhouse.operators.workers import Batches, map_batches

Comparison = Callable[[int, np.ndarray], np.ndarray]
"""Given a probe index and candidate indices in a tile, returns a mask of the similar candidates."""
ComparisonFactory = Callable[[list[bytes]], Comparison]
"""Builds the comparison function from a tile's payloads."""

_TILE_COLUMNS = ["group", "block", "lane"]
_ROWS_PER_BATCH = 1_000
# Tile runtime is quadratic in the member count, so a byte limit on blocks is not enough.
_BLOCK_MEMBERS = 96
# Up to this many lanes, comparing unlinked members directly is cheaper than counting features.
_FEW_LANES = 64


@dataclass(frozen=True)
class Similarity:
    comparer: ComparisonFactory
    features: Column
    """The distinct features in a member's ``payload``, as an array."""
    least_shared: Column
    """The minimum number of features a member must share with another to be similar."""


def block_fraction(payload_bytes: Column, block_bytes: int) -> Column:
    """Return the fraction of a block a member occupies. Sum over a group for its block count."""
    return F.least(
        F.greatest(payload_bytes / block_bytes, F.lit(1 / _BLOCK_MEMBERS)), F.lit(1)
    )


def spanning_edges(
    members: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return (``node``, ``root``) edges that span the components of each group's similarity graph.

    ``members`` must have ``group``, ``node`` and a binary ``payload``, with the group's ``pivot``
    and number of ``blocks`` repeated on each row.
    """
    is_pivot = F.col("node") == F.col("pivot")
    blocks = F.when(is_pivot, indices(F.col("blocks"))).otherwise(
        F.array(_hash_bucket("blocks"))
    )
    local_tiles = members.withColumn("block", F.explode(blocks)).withColumns(
        {"lane": F.lit(0), "root": F.col("node"), "probes": F.lit(True)}
    )
    is_unlinked = (F.col("blocks") > 1) & (F.col("root") != F.col("pivot"))
    local_roots = _assign_local_roots(
        local_tiles, similarity.comparer, with_members=True
    )
    local_roots, unlinked_count = materialise_with_metric(
        local_roots, F.count_if(is_unlinked)
    )
    edges = local_roots.filter(F.col("node") != F.col("root")).select("node", "root")
    if not unlinked_count:
        return edges

    def add_lane_counts(df: DataFrame) -> tuple[DataFrame, int]:
        lanes = F.ceil(F.sum(block_fraction(F.length("payload"), block_bytes))).cast(
            "int"
        )
        lane_counts = df.filter(is_unlinked).groupBy("group").agg(lanes.alias("lanes"))
        lane_counts, max_count = materialise_with_metric(lane_counts, F.max("lanes"))
        return join_parents(df, lane_counts, "group"), max_count

    candidates, max_lanes = add_lane_counts(local_roots)
    if max_lanes > _FEW_LANES:
        is_hot_key = F.col("lanes") > _FEW_LANES
        filtered = materialise(
            _prune_candidates(candidates.filter(is_hot_key), similarity)
        )
        candidates, _ = add_lane_counts(
            candidates.filter(~is_hot_key).unionByName(filtered).drop("lanes")
        )
    unlinked = candidates.filter(is_unlinked).withColumn(
        "block", F.explode(indices(F.col("blocks")))
    )
    targets = candidates.withColumn("lane", F.explode(indices(F.col("lanes"))))
    tiles = unlinked.withColumns(
        {"lane": _hash_bucket("lanes"), "probes": F.lit(True)}
    ).unionByName(
        targets.withColumns({"block": _hash_bucket("blocks"), "probes": F.lit(False)})
    )
    cross_block_roots = _assign_local_roots(
        tiles, similarity.comparer, with_members=False
    )
    return edges.union(materialise(cross_block_roots.select("node", "root").distinct()))


def _prune_candidates(members: DataFrame, similarity: Similarity) -> DataFrame:
    members = members.withColumn("member", F.xxhash64("node", "payload"))
    unshared_counts = (
        members.select(
            "group", "member", F.explode_outer(similarity.features).alias("feature")
        )
        .groupBy("group", "feature")
        .agg(F.min("member").alias("member"), F.max("member").alias("last"))
        .filter(F.col("member") == F.col("last"))
        .groupBy("group", "member")
        .count()
    )
    shared_count = F.size(similarity.features) - F.coalesce("count", F.lit(0))
    joined = members.join(unshared_counts, ["group", "member"], "left")
    return joined.filter(shared_count >= similarity.least_shared).drop(
        "member", "count"
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def _assign_local_roots(
    tiles: DataFrame, comparer: ComparisonFactory, with_members: bool
) -> DataFrame:
    """Assign each member the smallest ``root`` it is connected to within its tile."""
    projected = tiles.select(
        *_TILE_COLUMNS, "pivot", "blocks", "node", "root", "probes", "payload"
    )
    return map_batches(
        repartition_for_fan_out(projected, *_TILE_COLUMNS).sortWithinPartitions(
            *_TILE_COLUMNS, "node"
        ),
        partial(_connect_tiles, comparer, with_members),
        "group long, pivot long, blocks int, node long, root long, payload binary",
    )


def _connect_tiles(
    comparer: ComparisonFactory, with_members: bool, batches: Batches
) -> Iterator:
    """Yield members whose root changed.

    If ``with_members`` is set, yield all members of multi-block groups too, with their payloads.
    """
    buffer = []
    for tile in groups(batches, _TILE_COLUMNS):
        group_fields = tile[0]["group"], tile[0]["pivot"], tile[0]["blocks"]
        emit_all = with_members and tile[0]["blocks"] > 1
        for member, root in zip(tile, _merge_roots(tile, comparer).tolist()):
            if emit_all or root != member["root"]:
                payload = member["payload"] if emit_all else None
                buffer.append((*group_fields, member["node"], root, payload))
        if emit_all or len(buffer) >= _ROWS_PER_BATCH:
            yield zip(*buffer)
            buffer = []
    if buffer:
        yield zip(*buffer)


def _merge_roots(tile: list[dict], comparer: ComparisonFactory) -> np.ndarray:
    is_similar = comparer([member["payload"] for member in tile])
    roots = np.array([member["root"] for member in tile])
    unvisited = np.ones(len(tile), bool)
    for probe in np.flatnonzero([member["probes"] for member in tile]):
        unvisited[probe] = False
        candidates = np.flatnonzero(unvisited & (roots != roots[probe]))
        if len(candidates) and (matches := is_similar(probe, candidates)).any():
            roots_to_merge = np.append(roots[candidates[matches]], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
