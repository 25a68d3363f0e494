"""Deterministic random values.

Spark's seeded ``rand`` depends on the number of partitions. Each draw here hashes the seed,
a label and the row's key, so it is reproducible across clusters and task retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.literals import array_literal
from tillhouse.functions.money import from_cents

DEFAULT_SEED = 20260614

_FRACTION_BITS = 53


class RandomDraws:
    """Per-row random number generator: ``draws("city")`` is uniform in [0, 1).

    Draws that differ in seed, namespace, label or key are independent of each other.
    """

    def __init__(self, seed: int, namespace: str, *key: Column | str):
        self._prefix = f"{seed}/{namespace}/"
        self._key = key

    def __call__(self, label: str) -> Column:
        digest = hashlib.sha256((self._prefix + label).encode()).digest()
        stream_seed = F.lit(int.from_bytes(digest[:8], signed=True)).cast("long")
        bits = F.shiftrightunsigned(
            F.xxhash64(stream_seed, *self._key), 64 - _FRACTION_BITS
        )
        return bits * 2.0**-_FRACTION_BITS


def uniform_int(draw: Column, low: Column | int, high: Column | int) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def uniform_choice(draw: Column, values: Column | Sequence[str]) -> Column:
    """Sample uniformly from an array column or a list of strings; return null if it is empty."""
    values = values if isinstance(values, Column) else array_literal(values)
    return F.get(values, F.floor(draw * F.size(values)).cast("int"))


def weighted_choice(draw: Column, weights: Sequence[float]) -> Column:
    """Sample a 1-based index into ``weights`` with probability proportional to its weight."""
    total_weight = sum(weights)
    indicators = [
        (draw >= threshold / total_weight).cast("long")
        for threshold in accumulate(weights[:-1])
    ]
    return sum(indicators, F.lit(1).cast("long"))


def mixture(
    draw: Column, probability: float, primary: Column, alternative: Column
) -> Column:
    """Return ``primary`` with the given probability, otherwise ``alternative``.

    Pass structs to switch several values together.
    """
    return F.when(draw < probability, primary).otherwise(alternative)


def skewed_amount(
    first_draw: Column, second_draw: Column, min_amount: float, span: float
) -> Column:
    """Sample a right-skewed price using the product of two draws."""
    return from_cents(
        F.floor(100 * (min_amount + span * first_draw * second_draw) + 0.5)
    )


def uniform_timestamp(draw: Column, start: datetime, end: datetime) -> Column:
    """Sample a timestamp uniformly from ``[start, end)`` with millisecond precision."""
    start_ms, end_ms = (round(bound.timestamp() * 1000) for bound in (start, end))
    return F.timestamp_millis(uniform_int(draw, start_ms, end_ms - 1))
