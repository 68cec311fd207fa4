"""Change against the previous period that had activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    partition: Sequence[str] = (),
    out: str = "previous_period_revenue",
) -> DataFrame:
    """Add the previous row's ``value`` in ``order`` (within ``partition``); NULL on the first row.

    Periods without activity have no row, so "previous" is the previous period
    that had activity.  Without a partition this is one window over all rows:
    use it only on inputs bounded by the calendar, such as one row per month.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(out, F.lag(value).over(w))


def difference(current: str, previous: str):
    """current - previous on doubles (NULL if either is NULL)."""
    return F.col(current) - F.col(previous)


def pct_change(current: str, previous: str):
    """(current - previous) / previous * 100; NULL when previous is NULL or 0."""
    prev = F.col(previous)
    return F.when(prev != 0, (F.col(current) - prev) / prev * 100)
