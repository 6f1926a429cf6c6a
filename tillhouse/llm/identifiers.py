"""Column expressions that detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import prefix_scan, bind_once


@dataclass(frozen=True)
class IdentifierRule:
    """Detection rule for one identifier type: leftmost, non-overlapping matches of `pattern` that pass `is_valid`.

    Patterns use possessive quantifiers and only match from the start of a run of their characters. This finds
    the same matches as the naive patterns, in linear time and constant stack space on any input. `may_occur`
    is a cheap prefilter that skips the full search for most texts.
    """

    kind: str
    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]

    def values(self, text: Column) -> Column:
        """Return an array of the identifiers in `text`."""
        valid_matches = F.filter(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), self.is_valid
        )
        return F.when(self.may_occur(text), valid_matches).otherwise(F.array())

    def spans(self, text: Column) -> Column:
        """Return the identifiers in `text` with their offsets; see `find_spans`."""
        return F.when(
            self.may_occur(text), find_spans(text, self.pattern, self.is_valid)
        ).otherwise(F.array())


def find_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return `start`, `end` and `value` of the matches that satisfy `predicate`.

    Offsets are zero-based and counted in code points; `end` is exclusive.
    """

    def attach_offsets(matches: Column) -> Column:
        strides = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.zip_with(
            matches, prefix_scan(F.slice(strides, 1, F.size(matches)), add), build_span
        )

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            match.alias("value"),
        )

    spans = bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), attach_offsets)
    return F.filter(spans, lambda span: predicate(span["value"]))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: F.lit(True),
    ),
    IdentifierRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"\.[0-9]"),
        _has_valid_octets,
    ),
    IdentifierRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda text: text.rlike("[0-9]"),
        _passes_luhn,
    ),
    IdentifierRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
