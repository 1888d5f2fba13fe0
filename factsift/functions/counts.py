"""Parsing of the five verdict-history counts.

A count is valid when, after removing surrounding spaces, it is an optional
sign followed by one or more ASCII digits and fits a signed 64-bit integer.
``+7`` and `` 7`` give 7; ``''``, ``7.0``, ``1_0``, ``x``, ``n/a`` and null do
not parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five history-count columns, in feature order.
COUNT_COLUMNS = [
    "barely_true_count",
    "false_count",
    "half_true_count",
    "mostly_true_count",
    "pants_on_fire_count",
]

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_count(text: Column | str) -> Column:
    """The count as bigint, or null when the text is not a valid count."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint")).cast("bigint")


def count_is_valid(text: Column | str) -> Column:
    """True when the text parses as a count (never null)."""
    return parse_count(text).isNotNull()


def all_counts_valid(columns: list[str] = COUNT_COLUMNS) -> Column:
    """True when every count column of the row parses."""
    return reduce(lambda a, b: a & b, [count_is_valid(c) for c in columns])
