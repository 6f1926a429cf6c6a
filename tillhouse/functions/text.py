"""Column expressions for cleaning, matching and sorting text labels."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numeric import as_column

_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def fill_null_label(text: Column | str, label: str) -> Column:
    """Replace nulls in `text` with `label`."""
    return F.coalesce(text, F.lit(label))


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, returning '' for null. `trim` would only remove spaces."""
    return fill_null_label(F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), "")


def contains_ignore_case(text: Column | str, phrase: str) -> Column:
    """Check whether `text` contains `phrase`, ignoring case; false for null."""
    return F.coalesce(as_column(text).rlike(f"(?iu){re.escape(phrase)}"), F.lit(False))


def categorize_by_keyword(
    text: Column | str, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category in `rules` with a case-insensitive keyword match in `text`, or `default`."""
    matches = [
        F.when(
            as_column(text).rlike("(?i)" + "|".join(map(re.escape, keywords))), category
        )
        for category, keywords in rules.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def label_sort_key(text: Column | str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of `text` in `labels`; unlisted values sort last."""
    position = F.array_position(F.lit(list(labels)), as_column(text))
    return F.when(position > 0, position).otherwise(len(labels) + 1)
