"""PageRank on the product co-purchase graph, with edges weighted by shared order count.

Let ``W`` be the weighted adjacency matrix and ``D`` the degree matrix. The scores are proportional
to ``D x``, where ``(D - damping * W) x = 1``. This system is symmetric positive definite, so the
conjugate gradient method solves it in far fewer iterations than power iteration. The variant by
Chronopoulos and Gear (1989) computes all of an iteration's inner products together, so each
iteration is a single Spark write.

Edges far outnumber products, so they are shuffled only once: ``W`` is split into a square grid of
tiles, each cached as one partition. Each iteration replicates a product's value to the tiles in its
row and aggregates one partial sum from each tile in its column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import join_parents
from tillhouse.session import run_concurrently
from tillhouse.sources.workspace import stage, stage_and_count

_MAX_ITERATIONS = 500
# A task keeps one product band's values and another band's sums in memory; edges are streamed.
_BAND_PRODUCTS, _MIN_BANDS = 2_000_000, 3


def compute_pagerank(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    """Return ``product_id``, ``neighbours`` and PageRank ``score`` for co-purchased products.

    The relative error of each score is at most ``tolerance``.
    """
    pairs = baskets.ordinary_counts(2)
    scores, neighbour_counts = run_concurrently(
        pairs.sparkSession,
        lambda: _solve(
            _build_symmetric_edges(pairs), baskets.large, damping, tolerance
        ),
        lambda: stage(baskets.neighbour_counts(pairs)),
    )
    return scores.join(neighbour_counts, "product_id").select(
        "product_id", "neighbours", "score"
    )


def _build_symmetric_edges(pairs: DataFrame) -> DataFrame:
    """Return a weighted edge in each direction for every pair."""
    first_col, second_col, weight_col = pairs.columns
    directions = F.stack(F.lit(2), first_col, second_col, second_col, first_col).alias(
        "product_id", "to"
    )
    return pairs.select(directions, F.col(weight_col).alias("weight"))


def _hash_band(product_col: str, bands: int) -> Column:
    return F.pmod(F.xxhash64(product_col), F.lit(bands)).cast("int")


@contextmanager
def _persist_tiled_edges(edges: DataFrame, bands: int) -> Iterator[DataFrame]:
    """Partition edges by ``tile`` and persist them on executor disks until the context exits."""
    tiles = edges.withColumn(
        "tile", _hash_band("product_id", bands) * bands + _hash_band("to", bands)
    )
    tiles = tiles.repartitionById(bands**2, "tile").persist(StorageLevel.DISK_ONLY)
    try:
        # Joins can reuse a cache's partitioning only after it has been materialized.
        tiles.count()
        yield tiles
    finally:
        tiles.unpersist()


def _multiply_adjacency(
    vector: DataFrame, tiles: DataFrame, bands: int, large_baskets: DataFrame
) -> DataFrame:
    """Multiply ``W`` by the ``value`` column, returning ``received`` for each product.

    Large baskets have no explicit edges: each product receives the basket sum minus its own value.
    """
    first_tile = _hash_band("product_id", bands) * bands
    replicated = vector.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + bands - 1))
    )
    replicated = replicated.repartitionById(bands**2, "tile").hint("shuffle_hash")
    edge_contribs = tiles.join(replicated, ["tile", "product_id"]).select(
        "to", F.col("weight") * F.col("value")
    )
    basket_values = join_parents(large_baskets, vector, "product_id")
    basket_sums = basket_values.groupBy("order_id").agg(
        F.sum("value").alias("basket_sum")
    )
    basket_contribs = join_parents(
        basket_values, basket_sums, "order_id", like=large_baskets
    ).select("product_id", F.col("basket_sum") - F.col("value"))
    contribs = edge_contribs.union(basket_contribs).toDF("product_id", "part")
    return contribs.groupBy("product_id").agg(F.sum("part").alias("received"))


def _compute_weighted_degrees(edges: DataFrame, large_baskets: DataFrame) -> DataFrame:
    basket_degrees = large_baskets.groupBy("order_id").agg(
        (F.count("*") - 1).alias("others")
    )
    weights = edges.select("to", "weight").union(
        join_parents(large_baskets, basket_degrees, "order_id").select(
            "product_id", "others"
        )
    )
    degrees = (
        weights.toDF("product_id", "part")
        .groupBy("product_id")
        .agg(F.sum("part").alias("d"))
    )
    return degrees.filter(F.col("d") > 0)


def _solve(
    edges: DataFrame, large_baskets: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute scores using at least one tile per core and a bounded product count per tile."""
    degrees, product_count = stage_and_count(
        _compute_weighted_degrees(edges, large_baskets)
    )
    cores = edges.sparkSession.sparkContext.defaultParallelism
    bands = math.ceil(max(_MIN_BANDS, math.sqrt(cores), product_count / _BAND_PRODUCTS))
    with _persist_tiled_edges(edges, bands) as tiles:
        return _run_conjugate_gradient(
            degrees, tiles, bands, large_baskets, damping, tolerance
        )


def _run_conjugate_gradient(
    degrees: DataFrame,
    tiles: DataFrame,
    bands: int,
    large_baskets: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run conjugate gradient iterations to convergence, with one state row per product.

    ``d`` is the product's weighted degree, ``x`` the current solution, ``r`` the residual, ``p``
    the search direction, ``s`` the system matrix times ``p``, and ``w`` that matrix times ``r / d``.
    """
    d, x, r, p, s, w = (F.col(name) for name in "dxrpsw")
    initial_values = {
        "x": F.lit(0.0),
        "r": F.lit(1.0),
        "p": F.lit(0.0),
        "s": F.lit(0.0),
    }
    state = degrees.withColumns(initial_values)
    alpha = prev_norm = None

    for _ in range(_MAX_ITERATIONS):
        vector = state.select("product_id", (r / d).alias("value"))
        neighbour_sums = _multiply_adjacency(vector, tiles, bands, large_baskets).hint(
            "merge"
        )
        observation = Observation()
        state = stage(
            state.join(neighbour_sums, "product_id")
            .withColumn("w", r - damping * F.col("received"))
            .drop("received")
            .observe(
                observation,
                F.count("*").alias("products"),
                F.max(F.abs(r)).alias("error"),
                F.sum(r * r / d).alias("norm"),
                F.sum(w * r / d).alias("curvature"),
            )
        )
        metrics = observation.get
        # The inverse matrix has no negative entries, so the largest residual bounds the relative
        # error of every score.
        if not metrics["products"] or metrics["error"] <= tolerance:
            teleport_prob = (1 - damping) / max(metrics["products"], 1)
            return state.select("product_id", (teleport_prob * d * x).alias("score"))

        norm = metrics["norm"]
        curvature = metrics["curvature"]
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha if alpha else curvature)
        prev_norm = norm
        state = state.withColumns({"p": r / d + beta * p, "s": w + beta * s})
        state = state.withColumns({"x": x + alpha * p, "r": r - alpha * s})
    raise ArithmeticError(f"scores did not reach a tolerance of {tolerance}")
