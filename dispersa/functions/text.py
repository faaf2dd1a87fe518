"""Column expressions for cutting text into lines and words.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: str | Column) -> Column:
    """Array of the lines of ``text``.

    A break at the very end adds no line, and an empty text is one empty
    line.  A null text gives null.
    """
    t = _col(text)
    body = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.split(body, LINE_BREAK, -1)


def split_words(text: str | Column) -> Column:
    """Array of the words of ``text``, split at U+0020 only.

    Leading and inner empty words are kept and trailing empty words dropped,
    so ``'a  b'`` gives ``a, '', b``, ``' a'`` gives ``'', a`` and ``'a  '``
    gives ``a``.  An empty text is one empty word; a text of spaces only has
    no words.  Tabs and other white space are ordinary word characters.
    """
    t = _col(text)
    stripped = F.rtrim(t)
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def strip_one_cr(text: str | Column) -> Column:
    """Remove one carriage return at the end of ``text``."""
    return F.regexp_replace(_col(text), r"\r\z", "")


def utf16_length(text: str | Column) -> Column:
    """Length of ``text`` in UTF-16 code units (a character above U+FFFF is 2)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / F.lit(2)).cast("long")


def utf16_sort_key(text: str | Column) -> Column:
    """A binary key whose byte order is the UTF-16 code-unit order of ``text``."""
    return F.encode(_col(text), "UTF-16BE")
