"""Money arithmetic rules.

Amounts are ``decimal(10,2)``.  Revenue is the exact decimal sum, cast to double
only at the end.  A mean is the exact decimal sum over the count of non-NULL
amounts, rounded half up to six places.  Parent totals are rolled up from the
decimal sums and counts of their children, never from rounded doubles, so a
mean is never an average of averages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal sums of decimal(10,2) amounts.
SUM_TYPE = T.DecimalType(20, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(decimal_sum: str | Column) -> Column:
    """Cast an exact decimal total to double."""
    return _col(decimal_sum).cast("double")


def mean_half_up(
    decimal_sum: str | Column, non_null_count: str | Column, sum_type: T.DataType | str = SUM_TYPE
) -> Column:
    """Exact decimal mean, rounded half up to 6 places, as double; NULL when nothing is counted."""
    s = _col(decimal_sum).cast(sum_type)
    n = _col(non_null_count)
    return F.when(n > 0, F.round(s / n.cast("decimal(20,0)"), 6)).cast("double")


def sum_state(amount: str | Column, prefix: str = "") -> list[Column]:
    """Additive state of a money column: exact sum, row count and non-NULL count.

    Every later total, count and mean is derived from these three, so they can
    be pre-aggregated below a join and rolled up again above it.
    """
    a = _col(amount)
    return [
        F.sum(a).cast(SUM_TYPE).alias(f"{prefix}amount_sum"),
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.count(a).alias(f"{prefix}amount_n"),
    ]


def rollup_state(prefix: str = "", out_prefix: str = "") -> list[Column]:
    """Sum previously aggregated money state one level up."""
    return [
        F.sum(f"{prefix}amount_sum").cast(SUM_TYPE).alias(f"{out_prefix}amount_sum"),
        F.sum(f"{prefix}rows").alias(f"{out_prefix}rows"),
        F.sum(f"{prefix}amount_n").alias(f"{out_prefix}amount_n"),
    ]
