"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillhouse.llm.arrays import (
    segment_counts,
    concat_ranges,
    segment_sums,
    slice_texts,
)
from tillhouse.llm.corpus import normalised_text
from tillhouse.llm.words import TokenizedBatch, hash_spans
from tillhouse.operators.workers import make_batch_udf

_SYMBOLS = "#*$%&|<>"
# Maps each character-count signal to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": _SYMBOLS,
    "n_punctuation": set(string.punctuation) - set(_SYMBOLS),
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            n
            for n, chars in enumerate(_CHARACTER_CLASSES.values())
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)
_REPEAT_WORDS = 3

SIGNALS = [
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


def text_signals(spark: SparkSession) -> Column:
    """Return a struct of counts for the ``text`` column, all 0 for null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``, ``n_punctuation``, ``n_capitals`` and ``n_digits``: ASCII characters by class.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence.

    Lines and trigrams are compared by 64-bit hash, and only within the same document.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return make_batch_udf(spark, _compute_signals, schema)(normalised_text())


def _compute_signals(batch: pa.Array) -> Iterator[list]:
    for texts in slice_texts(batch):
        words = TokenizedBatch(texts)
        offsets = words.text_edges
        continuation_bytes = segment_counts(words.content & 0xC0 == 0x80, offsets)
        classes = np.frombuffer(
            words.content.tobytes().translate(_CLASS_OF_BYTE), np.uint8
        )
        yield [
            words.counts,
            segment_sums(words.ends - words.starts, words.edges) - continuation_bytes,
            *(
                segment_counts(classes == n, offsets)
                for n in range(len(_CHARACTER_CLASSES))
            ),
            *_count_lines(words),
            _count_repeated_words(words),
        ]


def _count_lines(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(words.content == ord("\n"))
    starts = np.sort(np.concatenate([words.text_edges[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_edges[1:], newlines]))
    first_word = np.searchsorted(words.starts, starts)
    has_word = np.searchsorted(words.starts, ends) > first_word
    doc_idx = words.owners()[first_word[has_word]]

    hashes = hash_spans(words.content, starts[has_word], ends[has_word]) + doc_idx.view(
        np.uint64
    )
    _, first_seen = np.unique(hashes, return_index=True)
    n_lines = np.bincount(doc_idx, minlength=len(words.counts))
    return n_lines, n_lines - np.bincount(doc_idx[first_seen], minlength=len(n_lines))


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    shingles, counts = words.shingles(_REPEAT_WORDS)
    shingles += np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    order = np.argsort(shingles)
    dup_idx = np.flatnonzero(np.diff(shingles[order]) == 0)
    first_words = concat_ranges(words.edges[:-1], counts)[
        order[np.append(dup_idx, dup_idx + 1)]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[first_words + np.arange(_REPEAT_WORDS)[:, None]] = True
    return segment_counts(is_repeated, words.edges)
