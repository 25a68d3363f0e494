"""Tokenize texts in batches, encoding each distinct word only once.

Common pre-tokenizers always start a new token at the last space or newline before a word, and at a
comma or full stop after a letter. Texts can therefore be split there into *runs*, and a text's ids
are the concatenated ids of its runs. Most runs recur, so they are served from a bounded cache.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, get_utf8_buffers

CACHED_RUNS, CACHED_RUN_BYTES = 1_000_000, 32

# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Whitespace in varied contexts, used to check that splitting preserves a tokenizer's output.
_PROBE_TEXT = "One of the  two, it's\nfour.\n\nFive.\n\n six\t7 8 \r\né - ( \u0301x\n"
_RUNS_PER_CALL = 4_096


class RunEncoder:
    """A caching text encoder that wraps a function mapping runs to packed 32-bit token ids."""

    def __init__(
        self, tokenizer: Tokenizer, encode_runs: Callable[[list[str]], list[bytes]]
    ):
        self._encode_runs = encode_runs
        self._known: dict[bytes, bytes] = {}
        self._opens_word = np.arange(256) > 32
        self._opens_word[_SPACE_LEAD_BYTES] = False
        # Added tokens are extracted before pre-tokenization, which affects preceding whitespace.
        added = tokenizer.get_added_tokens_decoder().values()
        self._opens_word[[token.content.encode()[0] for token in added]] = False

        self._may_cut = not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added
        )
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._may_cut &= [probe_ids.tobytes()] == encode_runs([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        data, text_offsets = get_utf8_buffers(texts)
        splits = (
            self._cuts(data, text_offsets) if self._may_cut else np.unique(text_offsets)
        )
        runs = to_binary_array(data, splits).dictionary_encode()
        encoded = self._look_up(runs.dictionary.to_numpy(zero_copy_only=False).tolist())
        id_bytes, run_offsets = get_utf8_buffers(
            pa.array(encoded, pa.large_binary()).take(runs.indices)
        )
        return (
            id_bytes.view(np.int32),
            run_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[space_idx] = self._opens_word[data[space_idx + 1]]
        # Don't split at trailing whitespace: the following byte belongs to the next text.
        is_split[text_offsets - 1] = False
        is_split[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
            data[punct_idx - 1] <= ord("z")
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, runs: list[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_RUNS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self._known) - CACHED_RUNS * 3 // 4):
                self._known.popitem()
        encoded = list(map(self._known.get, runs))
        misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for idx, ids in zip(
            misses, self._encode_runs([runs[i].decode() for i in misses])
        ):
            encoded[idx] = ids
            if len(runs[idx]) <= CACHED_RUN_BYTES:
                self._known[runs[idx]] = ids
        return encoded


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer from JSON, disabling truncation, padding and (by default) parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> RunEncoder:
    """Return an encoder backed by the tokenizers library that adds no special tokens.

    Each worker process reuses the encoder, and therefore its cache, across tasks.
    """
    tokenizer = load_tokenizer(definition)

    def encode_runs(runs: list[str]) -> list[bytes]:
        batches = (
            runs[i : i + _RUNS_PER_CALL] for i in range(0, len(runs), _RUNS_PER_CALL)
        )
        return [
            array("i", encoding.ids).tobytes()
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return RunEncoder(tokenizer, encode_runs)
