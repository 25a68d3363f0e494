"""Exact monetary arithmetic. Decimals make totals independent of summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.schema import MONEY

AMOUNT_TYPE = DecimalType(38, 2)
WHOLE_NUMBER_TYPE = DecimalType(38, 0)
PERCENT_TYPE = DecimalType(5, 2)

# Spark reduces the scale when a result's precision would exceed 38, so leave some headroom.
_OPERAND_TYPE = DecimalType(34, 2)


def line_amount() -> Column:
    """Return an order line's quantity times the price paid, not the current list price."""
    return F.col("quantity") * F.col("unit_price")


def total(amount: Column | str) -> Column:
    """Return the exact sum of ``amount`` over a group, or 0 if there are no rows."""
    return zero_if_null(F.sum(amount)).cast(AMOUNT_TYPE)


def revenue() -> Column:
    """Return the exact revenue of a group of order lines."""
    return total(line_amount())


def id_sum() -> Column:
    """Sum ``id`` over a group as a control total, using decimals to avoid 64-bit overflow."""
    return zero_if_null(F.sum(F.col("id").cast(WHOLE_NUMBER_TYPE)))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round once to two decimal places, ties away from zero; null on division by zero.

    Decimal division implicitly rounds to six places, so double rounding would turn 0.0049999
    into 0.01. Subtracting the remainder first makes the quotient exact at three places.
    """
    numerator = numerator.cast(_OPERAND_TYPE)
    remainder = F.try_mod(numerator, denominator * F.lit(Decimal("0.001")))
    return F.round(F.try_divide(numerator - remainder, denominator), 2).cast(
        AMOUNT_TYPE
    )


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage (0-100) of ``whole``, rounded once to two decimal places."""
    return rounded_ratio(part * 100, whole).cast(PERCENT_TYPE)


def to_money(value: Column) -> Column:
    """Cast a number to the ``MONEY`` type, rounding to two decimal places."""
    return value.cast(MONEY)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a price. This is much cheaper than rounding a double."""
    return to_money(cents.cast("decimal(12,0)") * F.lit(Decimal("0.01")))
