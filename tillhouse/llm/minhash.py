"""Detect near-duplicate documents with MinHash LSH and verify them on their full shingle sets.

1. Compute each text's signature in one pass: its minimum shingle hash under many universal hashes.
2. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
3. Split signatures into bands. Group documents into *candidate clusters* if they share a band and
   their full signatures are similar enough.
4. Verify edges within each cluster by exact Jaccard similarity on the full sets.
5. Compute connected components with alternating large-star and small-star steps.

The bands and the signature check are sized so that each has a false negative probability below
``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs. False
positives are only possible through a collision of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.functions.draws import DEFAULT_SEED
from tillhouse.llm.arrays import (
    to_binary_array,
    segment_counts,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from tillhouse.llm.binomial import critical_count
from tillhouse.llm.corpus import hint_shuffle_hash, doc_id, materialise, normalised_text
from tillhouse.llm.expressions import indices
from tillhouse.llm.linking import Comparison, Similarity, block_fraction, spanning_edges
from tillhouse.llm.words import TokenizedBatch, mix64
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_parents
from tillhouse.operators.workers import Batches, map_batches

# Number of shingles hashed per chunk, sized to fit in the CPU cache.
_STRIDE = 1 << 15
_MINIMUM_BYTES, _SHINGLE_BYTES = 2, 8


@dataclass(frozen=True)
class MinHash:
    """Match texts whose word shingle sets have Jaccard similarity >= ``similarity_percent``.

    Matching is case-insensitive for ASCII letters. A task holds at most about twice ``block_bytes``
    of a group, or two of its documents if those are larger.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    hashes: int = 256
    miss_chance: float = 1e-5
    block_bytes: int = 1 << 20
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 < self.similarity_percent < 100 or not self.band_rows:
            raise ValueError(
                "the similarity must lie between 0 and 100, and suit the hashes"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_chance``, minimising false candidates."""
        similarity = self.similarity_percent / 100
        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - similarity**rows) ** (self.hashes // rows) <= self.miss_chance
        )
        return max(valid_sizes, default=0)

    @cached_property
    def agreeing_minima(self) -> int:
        """The minimum number of equal MinHash values required to pass the signature check."""
        return (
            critical_count(self.hashes, self.similarity_percent / 100, self.miss_chance)
            + 1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted distinct shingles, and the per-text offsets."""
        shingles, counts = TokenizedBatch(pc.ascii_lower(texts)).shingles(
            self.shingle_words
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(segment_counts(is_first, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return 16 bits of each set's minimum under each hash ``x -> a * x mod 2**64`` (a odd)."""
        multipliers = mix64(np.arange(self.hashes, dtype=np.uint64) + self.seed) | 1
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        minima = np.full((self.hashes, len(offsets) - 1), np.iinfo(np.uint64).max)
        for pos in range(0, len(shingles), _STRIDE):
            chunk, chunk_set_ids = (
                shingles[pos : pos + _STRIDE],
                set_ids[pos : pos + _STRIDE],
            )
            starts, hashed = np.flatnonzero(
                np.diff(chunk_set_ids, prepend=-1)
            ), np.empty_like(chunk)
            chunk_minima = [
                np.minimum.reduceat(np.multiply(chunk, a, out=hashed), starts)
                for a in multipliers
            ]
            minima[:, chunk_set_ids[starts]] = np.minimum(
                minima[:, chunk_set_ids[starts]], chunk_minima
            )
        return mix64(minima).T.astype(np.uint16, order="C")

    def compare_signatures(self, payloads: list[bytes]) -> Comparison:
        minima = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), -1)
        min_matches = self.agreeing_minima
        return (
            lambda probe, candidates: (minima[candidates] == minima[probe]).sum(axis=1)
            >= min_matches
        )

    def compare_sets(self, payloads: list[bytes]) -> Comparison:
        sizes = np.array([len(payload) // _SHINGLE_BYTES for payload in payloads])
        encoded = pa.array(
            np.frombuffer(b"".join(payloads), np.uint64)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(sizes)

        def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
            in_probe = np.zeros(len(encoded.dictionary), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            is_shared = in_probe[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1]
            )
            return 100 * overlap >= self.similarity_percent * (
                sizes[probe] + sizes[candidates] - overlap
            )

        return is_similar


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest ``doc_id`` in the connected component; that document is kept.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no
    words never match. Rows with a null id never match either; they are kept with a null component.
    Rows that share an id are treated as one document, which can match through any of its texts, and
    each produces an output row. Texts are compared in full, empty input produces empty output, and
    other columns are ignored.
    """
    texts = docs.select(doc_id(), normalised_text())
    sketches = materialise(_compute_sketches(texts, minhash))
    eligible = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    representatives = materialise(
        eligible.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    duplicated = materialise(
        representatives.filter(F.col("copies") > 1).select("fingerprint", "node")
    )
    exact_edges = join_parents(
        eligible.select("fingerprint", "doc_id"), duplicated, "fingerprint"
    )

    clusters = connected_components(_find_candidate_edges(representatives, minhash))
    edges = _find_verified_edges(texts, representatives, clusters, minhash)
    components = connected_components(edges.union(exact_edges.select("doc_id", "node")))

    component_id = F.coalesce("component", "doc_id")
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` keeps, preserving all columns."""
    dropped = materialise(
        near_duplicates(docs, minhash).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        hint_shuffle_hash(dropped), docs["doc_id"] == dropped["doc_id"], "left_anti"
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            fingerprints = [
                xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
            ]
            signatures = [
                minima.tobytes() for minima in minhash.signatures(shingles, offsets)
            ]
            yield batch["doc_id"], np.diff(offsets), fingerprints, signatures

    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    return map_batches(texts, sketch_batches, schema)


def _find_candidate_edges(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges connecting documents that share an LSH band and pass the signature check."""
    width = minhash.band_rows * _MINIMUM_BYTES
    starts = range(1, minhash.hashes * _MINIMUM_BYTES - width + 2, width)
    keys = [
        F.xxhash64(F.lit(start), F.substring("signature", start, width))
        for start in starts
    ]
    bands = representatives.select(F.explode(F.array(*keys)).alias("group"), "node")

    buckets = bands.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    fraction = block_fraction(
        F.lit(minhash.hashes * _MINIMUM_BYTES), minhash.block_bytes
    )
    # Near duplicates share many bands, so deduplicate buckets that have identical members.
    buckets = materialise(
        buckets.filter(F.col("size") > 1)
        .groupBy("pivot", "size", "roster")
        .agg(F.min("group").alias("group"))
        .select(
            "group",
            "pivot",
            F.ceil(F.col("size") * fraction).cast("int").alias("blocks"),
        )
    )
    signatures = representatives.select("node", F.col("signature").alias("payload"))
    members = join_parents(bands, buckets, "group").join(signatures, "node")
    features = F.transform(
        _split_payload(_MINIMUM_BYTES), lambda value, i: F.xxhash64(i, value)
    )
    similarity = Similarity(
        minhash.compare_signatures, features, F.lit(minhash.agreeing_minima)
    )
    return spanning_edges(members, similarity, minhash.block_bytes)


def _find_verified_edges(
    texts: DataFrame, representatives: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges connecting documents in each candidate cluster by exact Jaccard similarity."""
    nodes = clusters.toDF("node", "group").join(representatives, "node")
    fraction = block_fraction(F.col("n_shingles") * _SHINGLE_BYTES, minhash.block_bytes)
    sizes = materialise(
        nodes.groupBy("group").agg(F.ceil(F.sum(fraction)).cast("int").alias("blocks"))
    )
    assignments = materialise(
        join_parents(clusters.toDF("doc_id", "group"), sizes, "group")
    )

    def add_shingle_sets(batches: Batches) -> Iterator:
        for batch in slice_batches(batches):
            payloads = to_binary_array(*minhash.shingle_sets(batch["text"]))
            yield batch["group"], batch["group"], batch["blocks"], batch[
                "doc_id"
            ], payloads

    schema = "group long, pivot long, blocks int, node long, payload binary"
    members = map_batches(
        texts.join(hint_shuffle_hash(assignments), "doc_id"), add_shingle_sets, schema
    )
    shingles = _split_payload(_SHINGLE_BYTES)
    min_overlap = F.size(shingles).cast("long") * minhash.similarity_percent / 100
    similarity = Similarity(minhash.compare_sets, shingles, min_overlap)
    return spanning_edges(members, similarity, minhash.block_bytes)


def _split_payload(width: int) -> Column:
    chunk_indices = indices((F.length("payload") / width).cast("int"))
    return F.transform(
        chunk_indices, lambda i: F.substring("payload", i * width + 1, width)
    )
