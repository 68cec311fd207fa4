"""Sale date parsing and calendar columns.

A sale date parses only when its text is exactly ``M/d/yyyy``: a one- or
two-digit month, a one- or two-digit day and a four-digit year, with nothing
else (no spaces, no time), naming a real calendar day.  Anything else is NULL,
never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a parseable sale date text.
SALE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text to a date; any other text, or an impossible day, gives NULL."""
    col = _col(c)
    return F.when(col.rlike(SALE_DATE_SHAPE), F.try_to_date(col, "M/d/yyyy"))


def is_bad_date_text(c: str | Column) -> Column:
    """True for non-NULL text that does not parse as a sale date."""
    col = _col(c)
    return col.isNotNull() & parse_sale_date(col).isNull()


def period_label(year: Column, month: Column) -> Column:
    """The ``yyyy-MM`` label of a calendar month, month zero-padded."""
    return F.format_string("%04d-%02d", year, month)


def calendar_columns(date_col: str | Column) -> dict[str, Column]:
    """``year``, ``month`` and ``period`` of a date column."""
    d = _col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "period": F.date_format(d, "yyyy-MM"),
    }
