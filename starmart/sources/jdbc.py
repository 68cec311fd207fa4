"""Relational databases over JDBC: parallel range scans, table replace or append, and
appends that bind columns by name.

The caller supplies the JDBC URL, the connection properties and the driver on
the class path; nothing here names a particular database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.sinks import counted


def column_bounds(spark: SparkSession, url: str, table: str, column: str, props: Mapping[str, str]) -> tuple:
    """(min, max) of a column, computed by the database (one row comes back)."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.jdbc(url, f"({q}) bounds", properties=dict(props)).first()
    return row["lo"], row["hi"]


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    props: Mapping[str, str],
    bounds: tuple | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of a numeric, date or timestamp column.

    Spark splits [min, max] into equal strides, one query per stride; the
    first stride also reads rows whose column is NULL, and the outer strides
    are open-ended, so every row is read exactly once.
    """
    lo, hi = bounds if bounds is not None else column_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=dict(props))
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=str(lo),
        upperBound=str(hi),
        numPartitions=num_partitions,
        properties=dict(props),
    )


def write_jdbc(df: DataFrame, url: str, table: str, props: Mapping[str, str], mode: str = "overwrite") -> None:
    """Write ``df`` to ``table``, creating it when absent; ``overwrite`` (default) replaces the rows,
    keeping the table definition, and ``append`` adds rows."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", mode == "overwrite")
        .options(**dict(props))
        .mode(mode)
        .save()
    )


def target_columns(spark: SparkSession, url: str, table: str, props: Mapping[str, str]) -> list[str]:
    """Column names of an existing table, in its declared order (no rows are read)."""
    return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) cols", properties=dict(props)).columns


def append_by_name(df: DataFrame, url: str, table: str, props: Mapping[str, str]) -> int:
    """Append ``df`` to an existing table whose columns may be declared in another order.

    Columns are matched by name (case-insensitively) and reordered to the
    table's order before the insert; returns the rows appended.
    """
    spark = df.sparkSession
    by_lower = {c.lower(): c for c in df.columns}
    ordered = [F.col(by_lower[c.lower()]).alias(c) for c in target_columns(spark, url, table, props)]
    out = df.select(*ordered)
    observed, obs = counted(out, f"jdbc:{table}")
    observed.write.format("jdbc").option("url", url).option("dbtable", table).options(**dict(props)).mode(
        "append"
    ).save()
    return int(obs.get["rows"])
