"""Find e-mail addresses, IP addresses, card numbers and phone numbers, with their offsets.

The patterns use possessive quantifiers and do not retry from inside a run. They match the same text
as their backtracking equivalents, but in linear time and without recursion on very long runs of
digits or letters.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, prefix_scan

TERM_CHARS = r"\p{L}\p{M}\p{N}"

_IPV4_OCTET = r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$")


def _is_card(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, weight_digit), F.lit(0), lambda a, b: a + b
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class Identifier:
    """A pattern for one kind of personal data. Matches are leftmost; invalid ones are dropped."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    canonical: Callable[[Column], Column] = F.lower
    """Normalises a matched value to its canonical form."""
    clue: str = ""
    """A substring of every match, used as a prefilter to skip the regex search on most texts."""

    def find(self, text: Column) -> Column:
        """Return the valid matches, in the format of :func:`find_matches`."""
        matches = find_matches(
            F.when(text.contains(self.clue), text).otherwise(""), self.pattern
        )
        return F.filter(matches, lambda match: self.is_valid(match.value))


IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Identifier("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Identifier("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    Identifier(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, clue="+"
    ),
)


def named_entities(names: Sequence[str]) -> Identifier:
    """Build a ``name`` identifier that matches any of the names as whole words, ignoring case."""
    choices = (
        "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
        or "(?!)"
    )
    return Identifier(
        "name", rf"(?iu)(?<![{TERM_CHARS}])(?:{choices})(?![{TERM_CHARS}])"
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return an array with one struct per match: ``start`` and ``end`` in code points, the
    ``value``, and the text ``before`` and ``after`` it up to the adjacent matches."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_matched(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)
