"""Approximate nearest neighbour search using a hierarchical k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and then every row is assigned to a leaf. A query visits
leaves in best-bin-first order. To calibrate the number of visits, a sample of the queries is
searched by brute force, and the number is increased until it reaches the target recall.

Rows are partitioned into *shards* of equal size. Adjacent leaves share a shard and a large leaf
spans several, so a query is sent once to each shard it needs, and no task holds more than one shard
and one block of queries. Distances are Euclidean, in double precision on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tillhouse.functions.literals import array_literal
from tillhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    slice_batches,
)
from tillhouse.llm.corpus import materialise, materialise_with_metric
from tillhouse.llm.expressions import indices
from tillhouse.llm.kmeans import KMeansTree
from tillhouse.operators.frames import literal_frame, top_per_group
from tillhouse.operators.joins import repartition_for_fan_out, join_parents
from tillhouse.operators.workers import Batches, map_batches

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERY_BLOCK_SIZE = 256
# Lower bound on the leaf size, in sampled vectors, used to fit the tree.
_LEAF_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class TreeSearchConfig:
    recall: float = 0.97
    """Target recall. Visits increase until sample recall minus two standard errors reaches it."""
    calibration_queries: int = 256
    sample_size: int = 50_000
    """Maximum number of vectors used to fit the tree. Also bounds the size of the tree."""
    branching: int = 16
    leaf_rows: int = 64
    shard_rows: int = 4_096
    seed: int = DEFAULT_SEED


class VectorIndex:
    """An index of every valid row's ``vec_id`` and ``embedding``; other columns are ignored.

    A row is valid if its id is not null and its vector is non-zero, contains only finite values and
    has the table's most common dimension. Rows are deduplicated by id, keeping the smallest vector.
    """

    def __init__(
        self, embeddings: DataFrame, settings: TreeSearchConfig = TreeSearchConfig()
    ):
        self._settings = settings
        valid_df = _filter_valid_embeddings(embeddings)
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        self._length, row_count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_df = self._one_per_id(valid_df)

        sample = self._matrix(
            _sample_rows(valid_df, row_count, settings.sample_size, settings.seed)
        )
        leaf_size = max(
            settings.leaf_rows * len(sample) / max(row_count, 1), _LEAF_SAMPLE_SIZE
        )
        self.tree = KMeansTree.fit(sample, settings.branching, leaf_size, settings.seed)
        self._shared_tree = embeddings.sparkSession.sparkContext.broadcast(self.tree)

        self.rows = materialise(_assign_leaves(valid_df, self._shared_tree))
        sizes = dict(self.rows.groupBy("leaf").count().collect())
        self._leaf_edges = lengths_to_offsets(
            [sizes.get(leaf, 0) for leaf in self.tree.leaves]
        )

    def search(
        self, queries: DataFrame, k: int = 10, visits: int | None = None
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each valid query.

        ``queries`` has the same columns as the indexed table. The result has ``query_id``, a
        1-based ``rank``, ``vec_id`` and the distance ``score``. A query never matches the row with
        its own id, and gets all other rows if there are fewer than ``k``. Ties go to the smaller
        id. If ``visits`` is omitted, :meth:`calibrate` chooses it. The result is empty if the index
        or the queries are empty.
        """
        visits = visits or self.calibrate(queries, k)
        probes, probe_count = materialise_with_metric(
            self._probes(queries, k, visits), F.count("*")
        )
        if not probe_count:
            return literal_frame(queries.sparkSession, [], _RESULT_SCHEMA)

        num_salts = F.ceil(F.count("*") / _QUERY_BLOCK_SIZE).cast("int")
        salts_per_shard = materialise(
            probes.groupBy("shard").agg(num_salts.alias("lanes"))
        )
        salt = F.pmod(F.xxhash64("vec_id"), F.col("lanes")).cast("int")
        probes = join_parents(probes, salts_per_shard, "shard").withColumn("lane", salt)
        rows = self._in_shards().join(salts_per_shard, "shard")
        rows = rows.withColumn("lane", F.explode(indices(F.col("lanes"))))

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _nearest(query_block, shard.sort_by("leaf"), k)

        blocks, shards = (
            repartition_for_fan_out(df.drop("lanes"), "shard", "lane").groupBy(
                "shard", "lane"
            )
            for df in (probes, rows)
        )
        top_k = _top_k_per_query(
            blocks.cogroup(shards).applyInArrow(search_shard, _CANDIDATE_SCHEMA), k
        )
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")

    def calibrate(self, queries: DataFrame, k: int = 10) -> int:
        """Return the number of leaves to visit to reach the target recall on similar queries."""
        settings = self._settings
        valid_df = self._one_per_id(_filter_valid_embeddings(queries))
        sample = _sample_rows(
            valid_df, valid_df.count(), settings.calibration_queries, settings.seed
        )
        values_per_block = settings.shard_rows * self._length

        def search_brute_force(batches: Batches) -> Iterator:
            for block in slice_batches(batches, "vector", values_per_block):
                yield from (
                    batch.columns for batch in _nearest(sample, block, k).to_batches()
                )

        ground_truth = _top_k_per_query(
            map_batches(self.rows, search_brute_force, _CANDIDATE_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        leaf_ranks = [
            np.argsort(list(self.tree.best_bins(vector)))[true_leaves[query_id]] + 1
            for query_id, vector in zip(
                sample["vec_id"].to_pylist(), self._matrix(sample)
            )
            if query_id in true_leaves
        ]

        visits = 1
        while leaf_ranks and visits < len(self.tree.leaves):
            recalls = np.array([np.mean(ranks <= visits) for ranks in leaf_ranks])
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= settings.recall
            ):
                break
            visits = math.ceil(visits * 1.1)
        return visits

    def _one_per_id(self, valid_df: DataFrame) -> DataFrame:
        same_length_df = valid_df.filter(F.size("vector") == self._length)
        return same_length_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def _matrix(self, rows: pa.Table) -> np.ndarray:
        return _to_matrix(rows).reshape(len(rows), self._length)

    def _in_shards(self) -> DataFrame:
        """Assign each row a ``shard`` by hashing its id to a slot in its leaf's offset range."""
        offsets = array_literal(self._leaf_edges.tolist(), "array<bigint>")
        start = offsets[F.col("leaf")]
        end = offsets[F.col("leaf") + 1]
        slot = start + F.pmod(F.xxhash64("vec_id"), end - start)
        return self.rows.withColumn("shard", F.floor(slot / self._settings.shard_rows))

    def _probes(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query and shard, with the ``leaves`` to visit in that shard."""
        tree = self._shared_tree
        shard_rows = self._settings.shard_rows
        sizes = np.diff(self._leaf_edges)
        first_shard = self._leaf_edges[:-1] // shard_rows
        shard_counts = np.where(
            sizes > 0, (self._leaf_edges[1:] - 1) // shard_rows - first_shard + 1, 0
        )

        def select_leaves(query: np.ndarray) -> list[int]:
            leaves, rows_seen = [], 0
            for leaf in tree.value.best_bins(query):
                leaves.append(leaf)
                rows_seen += sizes[leaf]
                if len(leaves) >= visits and rows_seen > k:
                    break
            return leaves

        def route_queries(batches: Batches) -> Iterator:
            for batch in batches:
                for i, query in enumerate(_to_matrix(batch)):
                    leaves = np.sort(select_leaves(query))
                    shard_ids = concat_ranges(first_shard[leaves], shard_counts[leaves])
                    shards, starts = np.unique(shard_ids, return_index=True)
                    leaves_per_shard = np.split(
                        np.repeat(leaves, shard_counts[leaves]), starts
                    )[1:]
                    yield *batch.take(
                        np.full(len(shards), i)
                    ).columns, shards, leaves_per_shard

        valid_df = self._one_per_id(_filter_valid_embeddings(queries))
        vector_type = valid_df.schema["vector"].dataType.simpleString()
        schema = f"vec_id long, vector {vector_type}, shard long, leaves array<long>"
        # Spark would merge a shuffle by id alone with the previous one and coalesce it to one task.
        return map_batches(
            repartition_for_fan_out(valid_df, "vec_id", "vector"), route_queries, schema
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    # Spark orders NaN above every other number, so the infinity check also rejects NaN.
    max_abs = F.greatest(F.abs(F.array_min("vector")), F.abs(F.array_max("vector")))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    return df.filter(
        F.isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _sample_rows(df: DataFrame, row_count: int, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` of about ``row_count`` rows, independently of partitioning."""
    draw = RandomDraws(seed, "vectors", "vec_id")("sample")
    return (
        df.filter(draw * row_count < size).orderBy(draw, "vec_id").limit(size).toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values, _ = from_list_array(rows["vector"])
    return values.astype(np.float64).reshape(
        len(rows), len(values) // max(len(rows), 1)
    )


def _assign_leaves(df: DataFrame, tree: Broadcast) -> DataFrame:
    def assign(batches: Batches) -> Iterator:
        for batch in slice_batches(batches, "vector"):
            yield *batch.columns, tree.value.assign(_to_matrix(batch))

    return map_batches(df, assign, df.withColumn("leaf", F.lit(0)).schema)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)


def _nearest(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Return the ``k`` nearest rows for each query.

    If ``queries`` has a ``leaves`` column, only those are searched and rows must be sorted by leaf.
    """
    query_ids = np.asarray(queries["vec_id"])
    ids = np.asarray(rows["vec_id"])
    query_vectors = _to_matrix(queries)
    vectors = _to_matrix(rows)
    leaves = np.asarray(rows["leaf"])
    results = [(query_ids[:0], ids[:0], np.empty(0), leaves[:0])]
    if len(queries) and len(rows):
        sq_norms = np.square(vectors).sum(axis=1)
        approx_scores = np.full((len(queries), len(rows)), np.inf)
        for query_idx, span in _group_queries_by_leaf(queries, leaves):
            approx_scores[query_idx, span] = (
                sq_norms[span] - 2 * query_vectors[query_idx] @ vectors[span].T
            )
        approx_scores[query_ids[:, None] == ids] = np.inf

        # Matrix products are fast but have rounding error, so use them only to select candidates.
        kth = min(k, len(rows)) - 1
        tolerance = 1e-10 * (sq_norms.max() + np.square(query_vectors).sum(axis=1))
        bounds = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        for query_id, query, estimates, bound in zip(
            query_ids, query_vectors, approx_scores, bounds
        ):
            candidates = np.flatnonzero((estimates <= bound) & (estimates < np.inf))
            scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            row_idx = candidates[top_k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[row_idx],
                    scores[top_k],
                    leaves[row_idx],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score", "leaf"])


def _group_queries_by_leaf(
    queries: pa.Table, row_leaves: np.ndarray
) -> Iterator[tuple]:
    """For each leaf, yield the indices of the queries that visit it and its slice of the rows."""
    if "leaves" not in queries.column_names:
        yield slice(None), slice(None)
        return
    query_leaves, offsets = from_list_array(queries["leaves"])
    query_idx = np.repeat(np.arange(len(queries)), np.diff(offsets))
    for leaf in np.unique(query_leaves):
        yield query_idx[query_leaves == leaf], slice(
            *np.searchsorted(row_leaves, [leaf, leaf + 1])
        )
