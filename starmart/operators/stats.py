"""Correlation and least squares over pairs, as single-pass aggregates.

Pairs with a NULL on either side are skipped.  Degenerate inputs (fewer than
two pairs, or a constant variable) give NULL, never an error or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def _varies(c: Column, other: Column) -> Column:
    """Whether ``c`` takes more than one value over the complete pairs; exact, unlike a variance."""
    c = F.when(other.isNotNull(), c)
    return F.min(c) < F.max(c)


def pearson(y, x) -> Column:
    """Pearson correlation of x and y over complete pairs."""
    y, x = _c(y), _c(x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(_varies(x, y) & _varies(y, x), r)


def least_squares(y, x) -> list[Column]:
    """``n``, ``slope``, ``intercept`` and ``r2`` of the ordinary least-squares line y = a + b x."""
    y, x = _c(y), _c(x)
    sxx = F.regr_sxx(y, x)
    sxy = F.regr_sxy(y, x)
    syy = F.regr_syy(y, x)
    slope = F.when(_varies(x, y), F.try_divide(sxy, sxx))
    return [
        F.regr_count(y, x).alias("n"),
        slope.alias("slope"),
        (F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)).alias("intercept"),
        F.when(_varies(x, y) & _varies(y, x), F.try_divide(sxy * sxy, sxx * syy)).alias("r2"),
    ]
