"""Vectorised 64-bit hashing of words and word shingles for batches of texts.

Words are delimited by ASCII whitespace: space and the control characters tab to carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    get_utf8_buffers,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedBatch:
    """Word offsets and hashes for a batch of texts, in input order."""

    def __init__(self, texts: pa.Array):
        self.content, self.text_edges = get_utf8_buffers(texts)
        in_word = np.pad(
            (self.content != 32) & ((self.content < 9) | (self.content > 13)), 1
        )
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.text_edges] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.edges = np.searchsorted(self.starts, self.text_edges)
        self.counts = np.diff(self.edges)
        self.hashes = hash_spans(self.content, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the shingle count per text.

        A shorter text produces a single shingle of all its words, or none if it has no words.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.edges[:-1], counts)
        word_counts = np.repeat(self.counts, counts)
        padded = np.pad(self.hashes, (0, width))
        combined = padded[starts]
        for offset in range(1, width):
            combined = combined * _GOLDEN + padded[starts + offset] * (
                offset < word_counts
            )
        return mix64(combined), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=(1,)
    )
    values = uint64_view[np.repeat(starts, block_counts) + 8 * block_indices]
    values[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    values = mix64(values + block_indices.view(np.uint64) * _GOLDEN)
    return mix64(segment_sums(values, offsets) + lengths.view(np.uint64))
