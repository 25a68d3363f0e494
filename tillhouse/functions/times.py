"""Date and timestamp expressions. Shop data uses UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# ISO 8601 patterns. They validate the format only; the cast rejects invalid calendar dates.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
UTC_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}{_TIME_PATTERN}\.\d{{3}}Z"
_ZONED_TIMESTAMP_PATTERN = (
    rf"(?=19|2){DATE_PATTERN}{_TIME_PATTERN}(?:\.\d{{3}})?{_OFFSET_PATTERN}"
)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of its month, which is cheaper to group by than a label."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(date: Column | str) -> Column:
    """Format a date as its year and month, e.g. ``2024-03``."""
    return F.date_format(date, "yyyy-MM")


def quarter_label(date: Column | str) -> Column:
    """Format a date as its calendar quarter, e.g. ``2024-Q1``."""
    return F.concat(year_label(date), F.lit("-Q"), F.quarter(date).cast("string"))


def year_label(date: Column | str) -> Column:
    return F.date_format(date, "yyyy")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    seconds = F.unix_seconds(timestamp)
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """An instant in UTC, cut to milliseconds, like ``2026-06-15T08:30:00.250Z``."""
    millis = F.pmod(F.unix_millis(timestamp), F.lit(86_400_000))

    def zero_pad(value: Column, width: int) -> Column:
        return F.lpad(F.floor(value).cast("string"), width, "0")

    return F.concat(
        to_utc_date(timestamp).cast("string"),
        F.lit("T"),
        zero_pad(millis / 3_600_000, 2),
        F.lit(":"),
        zero_pad(millis % 3_600_000 / 60_000, 2),
        F.lit(":"),
        zero_pad(millis % 60_000 / 1_000, 2),
        F.lit("."),
        zero_pad(millis % 1_000, 3),
        F.lit("Z"),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Read exactly the stored form ``2026-06-15T08:30:00.250Z``; anything else gives null."""
    return _parse_timestamp(text, UTC_TIMESTAMP_PATTERN)


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp in the years 1900 to 2999; otherwise return null.

    Milliseconds are optional, and the zone is ``Z`` or an offset of at most 14 hours.
    """
    return _parse_timestamp(text, _ZONED_TIMESTAMP_PATTERN)


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))
