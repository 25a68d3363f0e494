"""Cluster an unlabelled corpus into coarse topics with k-means on hashed bag-of-words vectors.

Every iteration uses all documents. Feature vectors (profiles) and centroids are integer-valued, so
their sums, and therefore the topics, do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_texts, get_utf8_buffers
from tillhouse.llm.corpus import materialise, normalised_text
from tillhouse.llm.kmeans import nearest_centroids
from tillhouse.llm.words import TokenizedBatch
from tillhouse.operators.workers import Batches, make_batch_udf, map_batches

_DIMENSIONS, _RADIUS = 128, 127
# Shorter words are mostly stop words, which carry little topic information.
_MIN_WORD_BYTES = 4
_SEEDS_PER_TOPIC = 8


class TopicModel:
    """A topic model fitted on the full text of ``docs``, with topics numbered from 0.

    ``rows`` contains the ``carry`` columns, ``n_words`` and ``topic`` for each document. Text that
    is null or contains only short words gets a null topic.
    """

    def __init__(
        self, docs: DataFrame, *carry: Column | str, count: int = 8, iterations: int = 3
    ):
        self._spark = docs.sparkSession
        feature_udf = make_batch_udf(
            self._spark, _extract_features, "n_words long, profile binary"
        )
        features = docs.select(*carry, feature_udf(normalised_text()).alias("measures"))
        features = materialise(features.select("*", "measures.*").drop("measures"))

        profiles = features.select("profile").filter(
            F.col("profile") != bytes(_DIMENSIONS)
        )
        self._centres = _init_centroids(profiles, count)
        for _ in range(iterations):
            self._centres = _update_centroids(profiles, self._centres)

        topic = self._nearest(lambda batch: [batch], F.col("profile"))
        self.rows = materialise(features.withColumn("topic", topic).drop("profile"))

    def of_text(self) -> Column:
        """Predict the topic of the ``text`` column, for training or unseen documents."""
        return self._nearest(
            lambda texts: (profiles for _, profiles in _extract_features(texts)),
            normalised_text(),
        )

    def _nearest(
        self, get_profiles: Callable[[pa.Array], Iterable], input_col: Column
    ) -> Column:
        centroids = self._centres

        def assign_topics(values: pa.Array) -> Iterator:
            for vectors in map(_to_matrix, get_profiles(values)):
                yield [
                    pa.array(
                        nearest_centroids(vectors, centroids), mask=~vectors.any(axis=1)
                    )
                ]

        return make_batch_udf(self._spark, assign_topics, "topic int")(input_col).topic


def _extract_features(batch: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for texts in slice_texts(batch):
        words = TokenizedBatch(pc.ascii_lower(texts))
        is_long_word = words.ends - words.starts >= _MIN_WORD_BYTES
        hashes = words.hashes[is_long_word].view(np.int64)
        flat_indices = words.owners()[is_long_word] * _DIMENSIONS + hashes % _DIMENSIONS
        sums = np.bincount(flat_indices, np.sign(hashes), len(texts) * _DIMENSIONS)
        profiles = _normalise_vectors(sums.reshape(-1, _DIMENSIONS)).astype(np.int8)
        yield words.counts, pa.array([profile.tobytes() for profile in profiles])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(_RADIUS * vectors / np.maximum(norms, 1))


def _to_matrix(profiles: pa.Array) -> np.ndarray:
    return (
        get_utf8_buffers(profiles)[0]
        .view(np.int8)
        .reshape(-1, _DIMENSIONS)
        .astype(np.float64)
    )


def _init_centroids(profiles: DataFrame, n_topics: int) -> np.ndarray:
    """Select initial centroids by farthest-first traversal of a small sample of profiles."""
    sample = profiles.orderBy(F.xxhash64("profile")).head(n_topics * _SEEDS_PER_TOPIC)
    seeds = _to_matrix(
        pa.array([row.profile for row in sample] or [bytes(_DIMENSIONS)])
    )
    selected = [0]
    while len(selected) < n_topics:
        selected.append((seeds @ seeds[selected].T).max(axis=1).argmin())
    return seeds[selected]


def _update_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def sum_by_cluster(batches: Batches) -> Iterator:
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _to_matrix(batch["profile"])
            membership = (
                nearest_centroids(vectors, centroids)
                == np.arange(len(centroids))[:, None]
            )
            sums += (membership @ vectors).astype(np.int64)
        yield np.arange(sums.size), sums.ravel()

    totals = np.zeros(centroids.shape)
    cell_sums = (
        map_batches(profiles, sum_by_cluster, "cell long, amount long")
        .groupBy("cell")
        .sum("amount")
    )
    for flat_index, total in cell_sums.collect():
        totals.flat[flat_index] = total
    return np.where(
        totals.any(axis=1, keepdims=True), _normalise_vectors(totals), centroids
    )
