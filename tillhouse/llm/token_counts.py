"""Exact token counts for documents of any size, computed by aligning overlapping chunks.

Long documents are split into overlapping chunks that are encoded in parallel. Tokens near a chunk
boundary may be wrong, so adjacent chunks are merged at an *anchor*: a token or word that both
produced at the same offsets. The merge is exact:

- In a SentencePiece BPE model, any token is an anchor. A token sequence is the correct encoding of
  its text if every adjacent pair is, because the first BPE merge to cross a token boundary would
  also cross it in that pair alone. Every pair in the result comes from one of the two chunks.
- In a Hugging Face tokenizers model, anchors are pre-tokenizer words away from chunk boundaries.
  The pre-tokenizer is stateless, so two scans that align stay aligned, and words are encoded
  independently.

If adjacent chunks share no anchor, e.g. within a long run of one character, the document is retried
with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import lengths_to_offsets, slice_batches
from tillhouse.llm.corpus import row_key, materialise_with_metric, normalised_text
from tillhouse.llm.encoders import load_tokenizer
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import repartition_for_fan_out
from tillhouse.operators.workers import Batches, map_batches

_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = "key struct<doc_id: long, version: long>, n_bytes long, start long"


class Anchors(NamedTuple):
    """The character span and preceding token count of each anchor in a text."""

    starts: np.ndarray
    ends: np.ndarray
    tokens_before: np.ndarray

    def within(self, low: int, high: int, chunk_start: int) -> list[tuple[int, int]]:
        """Return (bit-packed document span, preceding token count) for each anchor in a range."""
        in_range = (self.starts > low) & (self.ends < high) & (self.ends > self.starts)
        spans = (self.starts[in_range] + chunk_start) << 32 | (
            self.ends[in_range] + chunk_start
        )
        return list(
            dict(zip(spans.tolist(), self.tokens_before[in_range].tolist())).items()
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: Path | str,
    chunk_chars: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Count tokens per row, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks``.

    ``tokenizer`` is a SentencePiece BPE ``.model`` or a Hugging Face tokenizers ``.json`` file.
    Counts cover the full text, with no special tokens added.

    Null text is treated as empty and has no tokens. Each input row produces one output row, even
    if its id is null or duplicated. Empty input produces no rows. Other columns are ignored.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    model = (Path(tokenizer).suffix, Path(tokenizer).read_bytes())
    pending = docs.select(row_key(), normalised_text())
    results = []
    while True:
        fits_chunk = F.length("text") <= chunk_chars + overlap
        schema = "doc_id long, n_bytes long, n_tokens long, n_chunks long"
        unchunked = map_batches(
            pending.filter(fits_chunk), partial(_count_unchunked, model), schema
        )

        pending = pending.filter(~fits_chunk)
        merged = _merge_chunk_counts(
            _encode_chunks(pending, model, chunk_chars, overlap)
        )
        merged, n_unaligned = materialise_with_metric(
            merged, F.count_if(~F.col("aligned"))
        )
        copy_number = F.explode(F.sequence(F.lit(1), "copies"))
        aligned = merged.filter("aligned").withColumn("copy", copy_number)
        results += [
            unchunked,
            aligned.select("key.doc_id", "n_bytes", "n_tokens", "n_chunks"),
        ]
        if not n_unaligned:
            return union_all(results)

        pending = pending.join(merged.filter(~F.col("aligned")), "key", "left_semi")
        overlap *= _GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap)


def _encode_chunks(
    docs: DataFrame, model: tuple, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the anchors in its ``head`` and ``tail`` overlaps."""

    def split_docs(batches: Batches) -> Iterator:
        for batch in slice_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).to_pylist()
            for key, text, length in zip(*batch.to_pydict().values(), n_bytes):
                starts = range(0, len(text) - overlap, stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                yield [key] * len(starts), [length] * len(starts), list(starts), chunks

    def encode(batches: Batches) -> Iterator:
        for batch in slice_batches(batches):
            results = []
            for start, text in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                count, anchors = _load_model(*model).count_with_anchors(text)
                head, tail = (
                    anchors.within(pos, pos + overlap, start) for pos in (0, stride)
                )
                results.append((count, head, tail))
            yield batch["key"], batch["n_bytes"], batch["start"], *zip(*results)

    chunks = repartition_for_fan_out(
        map_batches(docs, split_docs, f"{_CHUNK_SCHEMA}, text string"), "key", "start"
    )
    schema = (
        f"{_CHUNK_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"
    )
    return map_batches(chunks, encode, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, trimming each overlap at a shared anchor."""
    doc_window = Window.partitionBy("key").orderBy("start")
    previous_chunk = F.lag(F.struct("start", "n_tokens", "tail")).over(doc_window)
    # Chunks from duplicate rows are adjacent in the window; count only the first copy.
    is_first_copy = ~F.col("earlier.start").eqNullSafe(F.col("start"))
    is_first_chunk = F.col("start") == 0

    anchor = F.array_min(
        F.array_intersect(F.map_keys("earlier.tail"), F.map_keys("head"))
    )
    n_overlap = (
        F.col("earlier.n_tokens")
        - F.col("earlier.tail")[anchor]
        + F.col("head")[anchor]
    )
    net_tokens = F.col("n_tokens") - F.when(is_first_chunk, 0).otherwise(n_overlap)
    return (
        chunks.withColumn("earlier", previous_chunk)
        .withColumn("added", F.when(is_first_copy, net_tokens).otherwise(0))
        .groupBy("key", "n_bytes")
        .agg(
            F.sum("added").alias("n_tokens"),
            F.bool_and(F.col("added").isNotNull()).alias("aligned"),
            F.count_if(is_first_copy).alias("n_chunks"),
            F.count_if(is_first_chunk).alias("copies"),
        )
    )


def _count_unchunked(model: tuple, batches: Batches) -> Iterator:
    for batch in slice_batches(batches):
        counts = list(map(_load_model(*model).count, batch["text"].to_pylist()))
        n_bytes = pc.binary_length(batch["text"])
        yield batch["key"].field("doc_id"), n_bytes, counts, [1] * len(batch)


class _SentencePieceModel:
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content, num_threads=1)
        self._widths = np.array(
            [self._width(id_) for id_ in range(self._model.vocab_size())]
        )

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def count_with_anchors(self, text: str) -> tuple[int, Anchors]:
        ids = self._model.encode(text)
        offsets = lengths_to_offsets(self._widths[ids])
        prefix_spaces = offsets[-1] - len(text)
        if self._model.normalize(text) != (" " * prefix_spaces + text).replace(
            " ", "▁"
        ):
            # Normalisation changed the text, so exact token offsets are unavailable.
            offsets = offsets[:1]
        offsets -= prefix_spaces
        return len(ids), Anchors(offsets[:-1], offsets[1:], np.arange(len(offsets) - 1))

    def _width(self, id_: int) -> int:
        """Return a token's length in characters. UTF-8 continuation bytes count as 0."""
        piece = self._model.id_to_piece(id_)
        return (
            int(int(piece[1:-1], 16) & 0xC0 != 0x80)
            if self._model.is_byte(id_)
            else len(piece)
        )


class _HuggingFaceModel:
    def __init__(self, content: bytes):
        self._tokenizer = load_tokenizer(content)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # A chunk boundary can split an added token or contraction, affecting this many characters.
        self._margin = (
            max((len(token.content) for token in added_tokens), default=0) + 4
        )

    def count(self, text: str) -> int:
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def count_with_anchors(self, text: str) -> tuple[int, Anchors]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        first_tokens = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        starts = offsets[first_tokens[:-1], 0]
        ends = offsets[first_tokens[1:] - 1, 1]
        is_safe = (starts >= self._margin) & (ends <= len(text) - self._margin)
        return len(encoding), Anchors(
            starts[is_safe], ends[is_safe], first_tokens[:-1][is_safe]
        )


@lru_cache(maxsize=1)
def _load_model(suffix: str, content: bytes) -> _SentencePieceModel | _HuggingFaceModel:
    return (
        _HuggingFaceModel(content)
        if suffix == ".json"
        else _SentencePieceModel(content)
    )
