"""Strict number parsing as column expressions.

Spark's casts are lenient (they trim white space and accept ``Infinity``),
so each parser checks the text against an explicit pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal 64-bit integer: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spellings of a non-finite value, compared after lower-casing.
NON_FINITE_WORDS = ["nan", "infinity", "+infinity", "-infinity"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: str | Column) -> Column:
    """The text as a bigint, or null when it is not a decimal 64-bit integer
    (a sign and ASCII digits only, within range)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_decimal(text: str | Column) -> Column:
    """True when the text is a decimal number (no surrounding spaces)."""
    return _col(text).rlike(DECIMAL_PATTERN)


def is_non_finite_word(text: str | Column) -> Column:
    """True when the text spells NaN or an infinity, in any case."""
    return F.lower(_col(text)).isin(NON_FINITE_WORDS)


def parse_double(text: str | Column) -> Column:
    """The decimal text as the nearest double, or null when it is not decimal."""
    t = _col(text)
    return F.when(is_decimal(t), t.cast("double"))
