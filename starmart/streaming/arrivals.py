"""Daily store revenue from sales that arrive days after they were made.

A sale counts towards its day if it arrives at most ``open_days`` after it; then the day is
final and its figures never change again.  Sales that come later, and those without a date,
are set aside with a reason, so that nothing is lost: every distinct row is either in a day's
figures or set aside.  Which of the two depends on the dates of the row alone, not on how
rows fall into batches.

Rows that are delivered twice are removed by a keyed state that forgets a row once it is
older than any repeated delivery.  A batch is stored under its number, so a batch that runs
again after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.sources.versions import complete_versions, version_path
from starmart.streaming.feed import KeyedLog, StreamTable

OPEN_DAYS = 7  # a day takes sales that arrive up to so many days after it
REPEATED_WITHIN = "3 days"  # a delivery is repeated within this time, if at all

DAY_KEYS = ["sale_date", "store_email"]


def _day_log(root: str) -> KeyedLog:
    """Additive figures per day and store."""

    def add(rows: DataFrame) -> DataFrame:
        revenue = F.sum("revenue").cast("decimal(38,2)").alias("revenue")
        return rows.groupBy(*DAY_KEYS).agg(revenue, F.sum("sales").alias("sales"), F.max("newest_arrival").alias("newest_arrival"))

    return KeyedLog(f"{root}/days", "sale_date date, store_email string, revenue decimal(38,2), sales bigint, newest_arrival date", add)


def with_standing(rows: DataFrame, open_days: int) -> DataFrame:
    """Add ``standing``: 'in_time', 'late' or 'undated'."""
    late = F.date_diff("arrival_date", "sale_date") > open_days
    return rows.withColumn("standing", F.when(F.col("sale_date").isNull(), "undated").when(late, "late").otherwise("in_time"))


def start_arrivals(
    source: StreamTable, root: str, checkpoint: str, open_days: int = OPEN_DAYS, repeated_within: str = REPEATED_WITHIN, until_idle: bool = True
) -> StreamingQuery:
    """Take up arriving sales under ``root``; each batch holds all that has arrived since the last one.

    With ``until_idle`` the query ends when it has taken everything, as a daily job does;
    otherwise it goes on until it is stopped.  Deliveries must come in the order of
    ``arrival_date``, give or take ``repeated_within``; see ``check_order``.
    """
    log = _day_log(root)

    def store(batch: DataFrame, batch_id: int) -> None:
        path = version_path(f"{root}/rows", batch_id)
        with_standing(batch.drop("arrived_at"), open_days).write.mode("overwrite").partitionBy("standing").parquet(path)
        rows = _rows(batch.sparkSession, root, [batch_id])
        days = rows.where("standing = 'in_time'").groupBy(*DAY_KEYS).agg(
            F.sum("sale_total_price").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("sales"), F.max("arrival_date").alias("newest_arrival")
        )
        log.write(days, batch_id)

    arrived = source.read(None).withColumn("arrived_at", F.col("arrival_date").cast("timestamp")).withWatermark("arrived_at", repeated_within)
    distinct = arrived.dropDuplicatesWithinWatermark([f.name for f in schemas.SALE_ARRIVALS])
    writer = distinct.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    # The state forgets old rows with the next delivery; a batch without rows just for that would double the work.
    conf, extra = source.spark.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(extra)
    conf.set(extra, "false")
    try:
        return (writer.trigger(availableNow=True) if until_idle else writer).start()
    finally:
        conf.set(extra, before)


def check_order(query: StreamingQuery) -> None:
    """Fail if a delivery came so late that the state had already forgotten its time and dropped its rows."""
    dropped = sum(int(s.numRowsDroppedByWatermark) for p in query.recentProgress for s in p.stateOperators)
    if dropped:
        raise ValueError(f"{dropped} rows were delivered out of order and not taken up")


def _rows(spark: SparkSession, root: str, batches: list[int]) -> DataFrame:
    columns = [*(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SALE_ARRIVALS), "standing string"]
    if not batches:
        return spark.createDataFrame([], ", ".join(columns))
    paths = [version_path(f"{root}/rows", n) for n in batches]
    return spark.read.schema(", ".join([*columns, "version int"])).option("basePath", f"{root}/rows").parquet(*paths).drop("version")


def set_aside(spark: SparkSession, root: str) -> DataFrame:
    """The distinct sales that belong to no day's figures, with ``standing`` 'late' or 'undated'."""
    return _rows(spark, root, complete_versions(spark, f"{root}/rows")).where("standing != 'in_time'")


def daily_sales(spark: SparkSession, root: str, open_days: int = OPEN_DAYS) -> DataFrame:
    """Per day and store: revenue and sales that came in time, those set aside, and whether the day is final.

    Undated sales stand under a NULL day, which is never final."""
    days = _day_log(root).read(spark)
    aside = set_aside(spark, root)
    newest = F.greatest(days.agg(F.max("newest_arrival")).scalar(), aside.agg(F.max("arrival_date")).scalar())
    missed = aside.groupBy(*DAY_KEYS).agg(F.sum("sale_total_price").cast("decimal(38,2)").alias("late_revenue"), F.count(F.lit(1)).alias("late_sales"))
    both = days.select(*DAY_KEYS, "revenue", "sales", F.lit(None).cast("decimal(38,2)").alias("late_revenue"), F.lit(0).cast("long").alias("late_sales")).unionByName(
        missed.select(*DAY_KEYS, F.lit(None).cast("decimal(38,2)").alias("revenue"), F.lit(0).cast("long").alias("sales"), "late_revenue", "late_sales")
    )
    return both.groupBy(*DAY_KEYS).agg(
        F.max("revenue").cast("double").alias("total_revenue"),
        F.sum("sales").alias("sales_count"),
        F.max("late_revenue").cast("double").alias("late_revenue"),
        F.sum("late_sales").alias("late_sales"),
    ).withColumn("is_final", F.coalesce(F.date_diff(newest, F.col("sale_date")) > open_days, F.lit(False)))
