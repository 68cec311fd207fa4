"""Table sinks: replace-or-append writes that count rows as they write, sorted mart
writes, partitioned fact writes, and a check that stored files are in key order.

Row counts come from ``DataFrame.observe`` metrics collected during the write
itself, so no second pass over the output is needed to audit it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row-count observation to ``df``; read ``obs.get['rows']`` after an action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> int:
    """Write ``df`` to ``path`` (replacing it by default, or appending) and return the rows written."""
    observed, obs = counted(df, f"write:{path}")
    observed.write.mode(mode).format(fmt).save(path)
    return int(obs.get["rows"])


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> int:
    """Store ``df`` range-partitioned and sorted by ``keys``: file i holds the i-th key range,
    rows in key order, so min/max statistics let range and top-k reads skip files.

    The count observation is attached after the shuffle, whose sampling pass
    would otherwise be counted too.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return write_counted(ordered, path, mode)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> int:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it writes.

    Rows are gathered by partition first, and large partitions are split, so the
    number of files follows the data and not the number of tasks.
    """
    observed, obs = counted(df.hint("rebalance", *columns), f"partitioned:{path}")
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )
    return int(obs.get["rows"])


def stored_in_key_order(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """One row, ``sorted``: whether the files under ``path``, read in file-name order and row
    order within each file, give ``keys`` in non-decreasing order (NULLs first).

    Row positions come from the Parquet reader's ``_metadata.row_index``; each
    file is checked in parallel, and only one first/last key pair per file is
    compared across files.
    """
    key = F.struct(*[F.col(k) for k in keys])
    rows = spark.read.parquet(path).select(
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"), key.alias("_k")
    )
    in_file = Window.partitionBy("_file").orderBy("_row")
    per_row = rows.withColumn("_prev", F.lag("_k").over(in_file))
    per_file = per_row.groupBy("_file").agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") > F.col("_k"))).alias("_descents"),
        F.min_by("_k", "_row").alias("_first"),
        F.max_by("_k", "_row").alias("_last"),
    )
    across = Window.orderBy("_file")
    checked = per_file.withColumn("_prev_last", F.lag("_last").over(across)).withColumn(
        "_ok", (F.col("_descents") == 0) & (F.col("_prev_last").isNull() | (F.col("_prev_last") <= F.col("_first")))
    )
    return checked.agg(F.coalesce(F.bool_and("_ok"), F.lit(True)).alias("sorted"))
