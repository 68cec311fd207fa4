"""One surviving row per key.

Which duplicate survives decides answers whenever the rows of a key disagree,
so the choice is a total order: the smallest row by a list of columns, each
ascending with NULLs last.  NULL keys group together.

The survivor is the row numbered 1 in its key.  Spark cuts each key to its first
row map-side before the shuffle, so a hot key (one key holding a third of the rows)
leaves each map task as a single row, and rows travel as plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_struct(columns: Sequence[str | Column], names: Sequence[str] | None = None) -> Column:
    """A struct whose natural ordering is the columns ascending with NULLs last.

    Each column becomes a pair (is NULL, value); ``false`` sorts before ``true``,
    so a NULL loses against any value, and two NULLs tie.
    """
    fields = []
    for i, c in enumerate(columns):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(F.struct(col.isNull().alias("n"), col.alias("v")).alias(f"k{i}"))
    return F.struct(*fields)


def keep_smallest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output: Sequence[str] | None = None,
    rows_as: str | None = None,
) -> DataFrame:
    """Keep, per key, the row that is smallest by ``order`` (ascending, NULLs last).

    ``output`` lists the columns to return, in order (default: the frame's
    columns).  Columns that are neither keys nor in ``order`` are carried
    along from the surviving row.  ``rows_as`` names a column for the number of rows
    that each survivor stands for.
    """
    output = list(output or df.columns)
    order = list(order)
    carried = [c for c in output if c not in keys and c not in order]
    if not rows_as:
        within = [c for c in order if c not in keys] or order
        first = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in within], *carried)
        return df.withColumn("_place", F.row_number().over(first)).where("_place = 1").select(*output)
    # Counting needs every row, so here the survivor is the minimum of an aggregate.
    fields = [order_struct(order).alias("o")]
    if carried:
        fields.append(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(carried)]).alias("r"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"), F.count(F.lit(1)).alias(rows_as))
    cols = []
    for c in output:
        if c in keys:
            cols.append(F.col(c))
        elif c in order:
            cols.append(F.col(f"_best.o.k{order.index(c)}.v").alias(c))
        else:
            cols.append(F.col(f"_best.r.c{carried.index(c)}").alias(c))
    return best.select(*cols, rows_as)


def cut_to_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut a stored dimension to one row per key: the smallest row comparing all
    columns in table order, ascending with NULLs last."""
    return keep_smallest(df, keys, df.columns, df.columns)
