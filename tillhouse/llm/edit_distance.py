"""Bounded Levenshtein distance as a column expression.

Implements the banded variant of Myers' bit-parallel algorithm, following Hyyrö (2003). A path
with at most ``k`` edits stays within ``k`` diagonals of the main diagonal, so the ``2k + 1``
relevant cells of each matrix column fit in two integers regardless of text length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, powers_of_two

# Unrelated texts exceed the edit limit within this many extra columns, allowing an early exit.
_INITIAL_COLUMNS = 6
_CHAR_BYTES = 4


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether two texts differ by at most ``max_edits`` (up to 14) code point insertions,
    deletions and substitutions. Neither text may be null."""
    return bounded_distance(left, right, max_edits) <= max_edits


def bounded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most ``max_edits``, or else a value above that limit."""
    if not 0 <= max_edits <= 14:
        raise ValueError("the band must fit in a 32-bit integer")
    pair = F.struct(left.cast("binary").alias("a"), right.cast("binary").alias("b"))
    pair = let(pair, _strip_common_prefix)
    pair = let(pair, _strip_common_suffix)
    pair = let(
        pair,
        lambda texts: _map_pair(texts, lambda x: F.encode(x.cast("string"), "UTF-32")),
    )
    return let(pair, lambda texts: _banded_distance(texts.a, texts.b, max_edits))


def _map_pair(pair: Column, func: Callable[[Column], Column]) -> Column:
    return F.struct(func(pair.a).alias("a"), func(pair.b).alias("b"))


def _strip_common_prefix(pair: Column) -> Column:
    prefix_len = _common_affix_bytes(pair, lambda n, step: n + 1, lambda n: n + 1)
    return let(
        prefix_len, lambda n: _map_pair(pair, lambda text: F.substr(text, n + 1))
    )


def _strip_common_suffix(pair: Column) -> Column:
    suffix_len = _common_affix_bytes(pair, lambda n, step: -n - step, lambda n: -n)
    return let(
        suffix_len,
        lambda n: _map_pair(pair, lambda x: F.substring(x, 1, F.length(x) - n)),
    )


def _common_affix_bytes(
    pair: Column, chunk_start: Callable, boundary_pos: Callable
) -> Column:
    """Binary search for the byte length of the common prefix or suffix, in whole characters."""
    min_len = F.least(F.length(pair.a), F.length(pair.b))

    def extend_match(length: Column, step: Column) -> Column:
        a, b = (
            F.substring(text, chunk_start(length, step), step)
            for text in (pair.a, pair.b)
        )
        return F.when((length + step <= min_len) & (a == b), length + step).otherwise(
            length
        )

    def trim_partial_char(length: Column, _: Column) -> Column:
        splits_char = F.substring(pair.a, boundary_pos(length), 1).between(
            b"\x80", b"\xbf"
        )
        return F.when((length > 0) & splits_char, length - 1).otherwise(length)

    common_len = F.aggregate(powers_of_two(min_len), F.lit(0), extend_match)
    return F.aggregate(
        F.lit(list(range(_CHAR_BYTES - 1))), common_len, trim_partial_char
    )


def _banded_distance(row_text: Column, column_text: Column, limit: int) -> Column:
    """Return the edit distance of two UTF-32 texts if at most ``limit``, or else a larger value.

    Bit ``k`` of the state corresponds to matrix row ``column - limit + k``. ``rises`` and ``falls``
    are the positive and negative vertical delta vectors (VP and VN in the paper). ``score`` tracks
    the diagonal that ends in the last cell, along which the distance never decreases.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    n_columns = F.shiftright(F.length(column_text), 2)
    diagonal = F.shiftright(F.length(row_text), 2) - n_columns

    def char_at(text: Column, position: Column) -> Column:
        return F.substring(
            text, position * _CHAR_BYTES - (_CHAR_BYTES - 1), _CHAR_BYTES
        )

    def build_match_mask(column: Column, char: Column) -> Column:
        bits = (
            F.when((row > 0) & (char_at(row_text, row) == char), 1 << bit).otherwise(0)
            for bit, row in enumerate(
                column + shift for shift in range(-limit, limit + 1)
            )
        )
        return reduce(operator.add, bits)

    def find_zero_diagonal_deltas(state: Column, match_mask: Column) -> Column:
        carry_bits = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(state.falls)
            .bitwiseAND(band_mask)
        )

    def compute_next_state(state: Column, d0: Column) -> Column:
        hp = state.falls.bitwiseOR(F.bitwise_not(d0.bitwiseOR(state.rises)))
        hn = d0.bitwiseAND(state.rises)
        d0_shifted = F.shiftright(d0, 1)
        return _make_state(
            hn.bitwiseOR(F.bitwise_not(d0_shifted.bitwiseOR(hp))).bitwiseAND(band_mask),
            d0_shifted.bitwiseAND(hp),
            state.score + 1 - F.getbit(d0, diagonal + limit),
        )

    def process_column(state: Column, column: Column) -> Column:
        match_mask = let(
            char_at(column_text, column), lambda char: build_match_mask(column, char)
        )
        d0 = let(match_mask, lambda bits: find_zero_diagonal_deltas(state, bits))
        next_state = let(d0, lambda bits: compute_next_state(state, bits))
        return F.when(state.score > limit, state).otherwise(next_state)

    def process_range(state: Column, bounds: Column) -> Column:
        next_state = F.aggregate(
            F.sequence(bounds[0], bounds[1]), state, process_column
        )
        return F.when((state.score > limit) | (bounds[0] > bounds[1]), state).otherwise(
            next_state
        )

    padding_mask = (1 << limit) - 1
    init_state = _make_state(
        F.lit(band_mask - padding_mask), F.lit(padding_mask), F.abs(diagonal)
    )
    split_point = F.least(n_columns, F.lit(limit + _INITIAL_COLUMNS))
    column_ranges = F.array(
        F.array(F.lit(1), split_point), F.array(split_point + 1, n_columns)
    )
    return F.aggregate(column_ranges, init_state, process_range).score


def _make_state(vp: Column, vn: Column, score: Column) -> Column:
    return F.struct(vp.alias("rises"), vn.alias("falls"), score.alias("score"))
