"""Words of English-like text as column expressions: runs of a-z, 0-9 and every
character above U+007F, with A-Z lower-cased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: str | Column) -> Column:
    """The words of a text in order; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, NO_WORD), "")
