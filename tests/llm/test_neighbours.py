"""Test k-means tree nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.kmeans import KMeansTree
from tillhouse.llm.neighbours import TreeSearchConfig, VectorIndex
from tillhouse.operators.frames import literal_frame


def table(spark, rows):
    df = literal_frame(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(dict.fromkeys(["vector", "leaf", "score"], F.lit("extra")))


def exact_neighbours(rows: list[tuple], query_ids, k: int = 10) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*rows))
    neighbours = []
    for query in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[ids == query][0]).sum(axis=1))
        nearest = [i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query][
            :k
        ]
        neighbours += [
            (query, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual, ground_truth: list[tuple]) -> float:
    pairs = {(query, neighbour) for query, _, neighbour, _ in collect_rows(actual)}
    return sum(
        (query, neighbour) in pairs for query, _, neighbour, _ in ground_truth
    ) / len(ground_truth)


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.choice(rng.normal(size=(40, 12)), 6_000) + 0.4 * rng.normal(
        size=(6_000, 12)
    )


def test_best_bins_starts_at_assigned_leaf_and_visits_each_leaf_once(clustered):
    tree = KMeansTree.fit(clustered, branching=4, leaf_size=50, seed=0)
    for vector, leaf in zip(clustered[:20], tree.assign(clustered[:20])):
        order = list(tree.best_bins(vector))
        assert order[0] == leaf and sorted(order) == list(tree.leaves)


def test_calibrated_search_meets_held_out_recall_and_prunes_most_leaves(
    spark, clustered
):
    rows = list(enumerate(clustered.tolist()))
    embeddings = table(spark, rows)
    index = VectorIndex(embeddings, TreeSearchConfig(sample_size=2_000, shard_rows=500))
    visits = index.calibrate(embeddings.filter("vec_id < 200"))
    assert 1 < visits < len(index.tree.leaves) / 4
    held_out_df = embeddings.filter("vec_id >= 5700")
    ground_truth = exact_neighbours(rows, range(5_700, 6_000))
    assert recall(index.search(held_out_df, visits=visits), ground_truth) >= 0.95
    single_visit = index.search(held_out_df, visits=1).toArrow()
    assert (
        len(single_visit) == len(ground_truth)
        and recall(single_visit, ground_truth) < 0.9
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_vectors_across_shards_break_ties_by_id(spark, clustered):
    rows = [(n, clustered[0 if n % 3 == 0 else n].tolist()) for n in range(900)]
    index = VectorIndex(table(spark, rows), TreeSearchConfig(shard_rows=50))
    assert_rows(
        index.search(table(spark, rows[::3])), exact_neighbours(rows, range(0, 900, 3))
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0]), (4, [1e30, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    duplicates = [valid_rows[1], (3, [5.0, 5.0]), (None, [1.0, 0.0])]
    embeddings = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), *duplicates]
    )
    assert_rows(
        VectorIndex(embeddings).search(embeddings),
        exact_neighbours(valid_rows, [1, 2, 3, 4]),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_is_empty(spark, rows):
    assert VectorIndex(table(spark, rows)).search(table(spark, [(1, [1.0])])).isEmpty()


def test_recall_on_largest_sample(spark, samples):
    source = str(samples / "sf0.1")
    rows = collect_rows(
        pq.read_table(f"{source}/embeddings.parquet", columns=["vec_id", "embedding"])
    )
    ground_truth = exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    actual = queries.nearest_neighbours(spark, source).toArrow()
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.95
    vectors = dict(rows)
    for query, _, neighbour, score in collect_rows(actual):
        assert score == pytest.approx(
            math.dist(vectors[query], vectors[neighbour]), rel=1e-12
        )
