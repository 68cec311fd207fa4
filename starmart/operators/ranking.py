"""Rankings: global 1..n numbering, running totals, top-k reads and top-k within groups.

A global ``row_number`` over an unpartitioned window moves every row into one
task.  ``global_rank`` instead numbers rows in two phases: the rows are
range-partitioned and sorted on the full ranking order, each row records its
partition and its position inside it, and that staged result is written once
to the shared scratch folder (range bounds are sampled, so the staged rows must
not be recomputed).  The row counts per partition -- one small row per
partition -- then give cumulative offsets, and rank = offset + position + 1.
Every step is parallel; the only broadcast is the per-partition offset table,
whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_path

_POSITION_BITS = 33  # low bits of monotonically_increasing_id: row index within a partition


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col`` (bigint): the row's 1-based position in ``order`` over the whole frame.

    ``order`` must be a total order (end it with the row's key) so that the
    numbering is deterministic.  The sorted rows are staged eagerly.
    """
    spark = df.sparkSession
    cols = df.columns
    staged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS),
        )
    )
    path = fresh_path(spark, "ranked")
    staged.write.parquet(path)
    back = spark.read.parquet(path)
    sizes = back.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return back.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.col("_pos") + 1).cast("long").alias(rank_col)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, returned in that order.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition, without ranking the whole frame.
    """
    return df.orderBy(*order).limit(k)


def top_k_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Number rows 1.. within each group by ``order`` and keep numbers 1..k.

    The ``row_number() <= k`` filter lets Spark cut each group to k rows per
    map task before the shuffle, so a group holding a third of all rows does not
    reach one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_total(df: DataFrame, order: Sequence[Column], value: str, total_col: str) -> DataFrame:
    """Add ``total_col``: the sum of ``value`` up to and including the row in ``order``, over the whole frame.

    Like ``global_rank``, it sums within range partitions and shifts each by the sum of those
    before it, so no task sees the whole frame.  ``order`` must be a total order.  NULLs count
    as zero; whole numbers and decimals are summed exactly.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, "running")
    placed = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    placed.write.parquet(path)
    back = spark.read.parquet(path)
    zero = F.lit(0)
    sums = back.groupBy("_pid").agg(F.coalesce(F.sum(value), zero).alias("_sum"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(before), zero).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = back.withColumn("_within", F.coalesce(F.sum(value).over(within), zero))
    return summed.join(F.broadcast(offsets), "_pid").select(*df.columns, (F.col("_off") + F.col("_within")).alias(total_col))
