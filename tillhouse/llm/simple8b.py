"""Simple-8b integer compression using 64-bit words (Anh and Moffat, 2010).

The top four bits of a word select the layout of its 60 payload bits. Token ids are first replaced
by their frequency rank, which makes most of them small. Rare ids get the escape code 0 and are
stored separately, so that an outlier does not increase the bit width of its neighbours. Each block
of ids starts on a word boundary and can be decoded independently using its offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 512
ESCAPE = 0
# Including the escape code, all codes fit in 12 bits, so a word can hold at least five ids.
RANKED_IDS = 4_095


class PackedIds(NamedTuple):
    """A sequence of token ids encoded with Simple-8b."""

    words: np.ndarray
    ranked: np.ndarray
    """Token ids in descending order of frequency, corresponding to codes 1 and up."""
    escaped: np.ndarray
    """Token ids without a rank code, in order of appearance."""
    word_offsets: np.ndarray
    """Start offset of each block in ``words``, followed by the end offset of the last block."""
    escape_offsets: np.ndarray
    """The corresponding block offsets in ``escaped``."""

    @classmethod
    def of(cls, ids: np.ndarray) -> PackedIds:
        """Encode vocabulary ids. Memory usage grows with the largest id."""
        frequencies = np.bincount(ids)
        ranked = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ][:RANKED_IDS]
        id_to_code = np.full(len(frequencies), ESCAPE, np.uint16)
        id_to_code[ranked] = np.arange(1, len(ranked) + 1)
        codes = id_to_code[ids]

        words, word_starts = pack(codes)
        escape_indices = np.flatnonzero(codes == ESCAPE)
        block_offsets = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
        offsets = (
            np.searchsorted(idx, block_offsets) for idx in (word_starts, escape_indices)
        )
        return cls(words, ranked, ids[escape_indices], *offsets)

    def ids(self, first_block: int = 0, end_block: int = -1) -> np.ndarray:
        """Decode the blocks in ``[first_block, end_block)``, or all blocks by default."""
        codes = unpack(
            self.words[self.word_offsets[first_block] : self.word_offsets[end_block]]
        )
        ids = np.append(0, self.ranked).astype(np.int32)[codes.view(np.int64)]
        escaped = self.escaped[
            self.escape_offsets[first_block] : self.escape_offsets[end_block]
        ]
        ids[codes == ESCAPE] = escaped
        return ids


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values of up to 32 bits. Return the words and the index of each word's first value."""
    best_selectors = _densest_selectors(values)
    # Finding word boundaries is sequential within a block, but vectorised across blocks.
    is_word_start = np.zeros(len(values), bool)
    positions = np.arange(0, len(values), BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions = positions[(positions % BLOCK_IDS != 0) & (positions < len(values))]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices, (slots, shifts) = np.flatnonzero(selectors == selector), _field_layout(
            selector
        )
        fields = values[starts[indices] + slots].astype(np.uint64) << shifts
        words[indices] |= np.bitwise_or.reduce(fields)
    return words, starts


def unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices, (slots, shifts) = np.flatnonzero(selectors == selector), _field_layout(
            selector
        )
        values[starts[indices] + slots] = (
            words[indices] >> shifts & (1 << int(BITS[selector])) - 1
        )
    return values


def _field_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's field indices and bit offsets as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * BITS[selector]).astype(np.uint64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    sentinel_width = 64
    widths = np.frexp(values)[1].astype(np.uint8)
    blocks = np.pad(
        widths, (0, -len(values) % BLOCK_IDS), constant_values=sentinel_width
    )
    padding = ((0, 0), (0, COUNTS[0]))
    max_widths = np.pad(
        blocks.reshape(-1, BLOCK_IDS), padding, constant_values=sentinel_width
    )

    selectors = np.full((len(max_widths), BLOCK_IDS), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-count_delta], max_widths[:, count_delta:]
        )
        selectors -= max_widths[:, :BLOCK_IDS] <= int(BITS[selector])
    return selectors.ravel()
