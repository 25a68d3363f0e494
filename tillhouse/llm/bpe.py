"""Byte-level BPE encoding and decoding using vectorised merge rounds.

The symbols of many words are stored in one flat array. Each round merges the lowest-ranked pair in
every word, looking up ranks by binary search over the sorted keys of all mergeable pairs. Results
match the tokenizers library, which is used only for pre-tokenization.

All three operators produce one output row per input row, without a shuffle. Null ids, duplicate
ids and duplicate rows pass through unchanged, empty input gives empty output, texts are never
truncated, and input columns not listed in ``keep_cols`` are dropped.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    slice_batches,
    get_utf8_buffers,
)
from tillhouse.llm.corpus import normalised_text
from tillhouse.llm.encoders import RunEncoder, load_tokenizer
from tillhouse.operators.workers import Batches, map_batches

_NO_MERGE = np.iinfo(np.int32).max


def encode(
    df: DataFrame, tokenizer: Path | str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each text, returning ``keep_cols`` and ``token_ids``.

    Null and empty texts produce no tokens. Special tokens are not added, but any that appear
    literally in a text are encoded as their ids.
    """
    return _apply_codec(
        df,
        keep_cols,
        normalised_text(),
        tokenizer,
        lambda codec, texts: [to_list_array(*codec.encode(texts))],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, tokenizer: Path | str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning ``keep_cols`` and ``text``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    return _apply_codec(
        df,
        keep_cols,
        F.col("token_ids"),
        tokenizer,
        lambda codec, id_lists: [codec.decode(*from_list_array(id_lists))],
        "text string",
    )


def round_trip(
    df: DataFrame, tokenizer: Path | str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, giving ``token_ids`` and ``decoded``."""

    def encode_and_decode(codec: BytePairCodec, texts: pa.Array) -> list:
        ids, offsets = codec.encode(texts)
        return [to_list_array(ids, offsets), codec.decode(ids, offsets)]

    output_ddl = "token_ids array<int>, decoded string"
    return _apply_codec(
        df, keep_cols, normalised_text(), tokenizer, encode_and_decode, output_ddl
    )


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        # A round merges all occurrences of a word's best pair at once. This matches sequential
        # merging provided no merge can create a lower-ranked pair, which training guarantees.
        ranks = np.arange(len(merges))
        last_merge_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(last_merge_rank, self._merged, ranks)
        if (np.maximum(last_merge_rank[left], last_merge_rank[right]) >= ranks).any():
            raise ValueError("a merge ranks before one that makes its parts")

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies. ``word_ids`` maps symbols to words and must be sorted."""
        symbols = symbols.astype(np.int64)
        ranks = self._rank_after(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            sizes = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._rank_after(symbols, word_ids, stale_idx)

        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _rank_after(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``idx``."""
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = symbols[idx] << 32 | symbols[next_idx]
        pos = np.searchsorted(self._keys, keys)
        is_merge = (
            (self._keys[pos] == keys)
            & (word_ids[idx] == word_ids[next_idx])
            & (idx != next_idx)
        )
        return np.where(is_merge, self._ranks[pos], _NO_MERGE)


class BytePairCodec:
    """A byte-level BPE encoder and decoder, built from the contents of a tokenizer JSON file."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        triples = [[vocab[token] for token in (a, b, a + b)] for a, b in pairs]
        self._merges = MergeTable(np.array(triples, np.int64).reshape(-1, 3))

        byte_map = _byte_alphabet()
        self._id_of_letter = np.zeros(max(byte_map) + 1, np.int32)
        self._id_of_letter[list(byte_map)] = [
            vocab[chr(code_point)] for code_point in byte_map
        ]

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split

        id_to_bytes = {
            id_: token.translate(byte_map).encode("latin-1")
            for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        self._unknown_id = max(id_to_bytes) + 1
        token_bytes = [id_to_bytes.get(id_, b"") for id_ in range(self._unknown_id + 1)]
        self._spellings = pa.array(token_bytes, pa.large_binary())

        tokenizer = load_tokenizer(definition)
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._runs = RunEncoder(tokenizer, self._encode_runs)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._runs.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        ids = np.where(
            (ids >= 0) & (ids < self._unknown_id), ids, self._unknown_id
        ).astype(np.intp)
        data, token_offsets = get_utf8_buffers(self._spellings.take(ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        words, run_offsets, added_ids = [], [0], {}
        for run in runs:
            for part in self._split_at_added(run):
                if part in self._added:
                    # Use a one-character placeholder; its id is overwritten below.
                    added_ids[len(words)] = self._added[part]
                    words.append("?")
                else:
                    words += [
                        word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                    ]
            run_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._id_of_letter[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        symbols[lengths_to_offsets(lengths)[list(added_ids)]] = list(added_ids.values())
        ids, word_ids = self._merges.apply(
            symbols, np.repeat(np.arange(len(words)), lengths)
        )
        encoded = to_binary_array(
            ids.astype(np.int32), np.searchsorted(word_ids, run_offsets)
        )
        return encoded.to_numpy(zero_copy_only=False).tolist()


_load_codec = lru_cache(maxsize=1)(BytePairCodec)


def _apply_codec(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_col: Column,
    tokenizer: Path | str,
    convert: Callable[[BytePairCodec, pa.Array], list],
    output_ddl: str,
) -> DataFrame:
    definition = Path(tokenizer).read_bytes()
    _validate_byte_level_config(json.loads(definition))
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(output_ddl)]
    )
    return map_batches(
        df.select(*keep_cols, input_col.alias("_given")),
        lambda batches: _convert_batches(batches, definition, convert),
        schema,
    )


def _convert_batches(
    batches: Batches, definition: bytes, convert: Callable
) -> Iterator[list]:
    for batch in slice_batches(batches, "_given"):
        *passthrough, inputs = batch.columns
        yield [*passthrough, *convert(_load_codec(definition), inputs)]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    is_chain_start = np.diff(positions, prepend=-2) > 1
    chain_start = np.maximum.accumulate(np.where(is_chain_start, positions, 0))
    return positions[(positions - chain_start) % 2 == 0]


def _byte_alphabet() -> dict[int, int]:
    """Map the code points of the byte-level alphabet to the bytes they represent.

    Printable bytes other than space represent themselves; the rest are numbered from U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
