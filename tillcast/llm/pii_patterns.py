"""Regex patterns and validators for detecting PII.

Quantifiers are possessive and matches are anchored to the start of a character run. This does not change the matches,
but it keeps the search linear and avoids stack overflows on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class Kind(NamedTuple):
    """An entity type. Texts not matching the ``clue`` prefilter are skipped, and ``identity`` normalises a match."""

    name: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), to_luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, digit: acc + digit)
    return F.length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

ENTITY_KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "@",
        _always_valid,
        F.lower,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _is_ip_address,
        F.lower,
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, _extract_digits),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone, _extract_digits),
)


def protected_phrases(phrases: Sequence[str]) -> Kind:
    """Build an entity kind that matches custom phrases, such as diagnoses, as case-insensitive whole words."""
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Kind(
        "protected",
        f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})",
        "",
        _always_valid,
        F.lower,
    )
