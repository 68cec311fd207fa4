"""Text cleaning rules of the feed.

Cleaning trims only the space character U+0020 at both ends; tabs and no-break
spaces stay.  Emails and pet types are also lower-cased.  An empty string is a
real value, never turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 at both ends (Spark's ``trim`` removes spaces only)."""
    return F.trim(_col(c))


def clean_key(c: str | Column) -> Column:
    """Trimmed and lower-cased text, as used for email keys and pet types."""
    return F.lower(F.trim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """NULL-safe test for text that is empty or only U+0020 spaces (NULL gives false)."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(False))


def is_padded(c: str | Column) -> Column:
    """NULL-safe test for text with a U+0020 space at either end (NULL gives false)."""
    col = _col(c)
    return F.coalesce(col.startswith(" ") | col.endswith(" "), F.lit(False))


def null_or_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after trimming U+0020."""
    return _col(c).isNull() | (F.trim(_col(c)) == F.lit(""))
