"""Text comparison that ignores case and trailing spaces.

Clinical vocabularies and hand-made code lists disagree on case and padding, so codes,
code types, vocabulary and domain names compare on ``upper(rtrim(x))``; leading spaces
still count. Output columns always keep the text as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_text(col: Column) -> Column:
    """The comparison key of a text column: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(col))


def norm_literal(value: str) -> str:
    """The comparison key of a Python string, matching :func:`norm_text`."""
    return value.rstrip(" ").upper()


def text_equals(col: Column, value: str) -> Column:
    """``col`` equals ``value`` ignoring case and trailing spaces; NULL stays NULL."""
    return norm_text(col) == F.lit(norm_literal(value))


def text_in(col: Column, values: list[str]) -> Column:
    """``col`` is one of ``values`` ignoring case and trailing spaces."""
    return norm_text(col).isin([norm_literal(v) for v in values])


def contains_ignore_case(col: Column, keyword: str) -> Column:
    """``col`` contains ``keyword`` as literal text, ignoring case.

    ``%`` and ``_`` in the keyword match only themselves; a NULL column gives NULL.
    """
    return F.lower(col).contains(F.lit(keyword.lower()))
