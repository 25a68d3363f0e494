"""Helpers for operators implemented as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise re-evaluate it for each element when it is used inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 up to but not including ``count``."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def powers_of_two(limit: Column) -> Column:
    """Return the powers of two not exceeding ``limit`` in descending order, always including 1."""
    max_exponent = F.length(F.bin(limit)) - 1
    exponents = F.sequence(max_exponent, F.lit(0))
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers.

    The array is combined with shifted copies of itself, once per power of two. Building the result
    one element at a time would take quadratic time.
    """

    def combine_shifted(acc: Column, shift: Column) -> Column:
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), shift), acc), 1, F.size(acc)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    return let(
        values,
        lambda arr: F.aggregate(powers_of_two(F.size(arr)), arr, combine_shifted),
    )
