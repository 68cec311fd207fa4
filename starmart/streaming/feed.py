"""Structured Streaming jobs over arriving feed, fact and export-file tables.

A table is read as a stream of Parquet files in arrival order; a micro-batch
takes new files up to ``batch_bytes`` together, so that their number follows the
amount of data and not how it is cut into files.  The job can stop and restart
at any point from its checkpoint.  Exactly-once results come from two patterns:

* Spark's file sink, whose commit log makes appended rows visible once;
* ``foreachBatch`` writers that store each micro-batch under its batch id with
  overwrite, so a batch replayed after a failure replaces its own output
  instead of adding to it.  ``KeyedLog`` reduces these to one row per key.

Aggregates keep exact decimal state and are cast to double when read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.money import SUM_TYPE
from starmart.operators.dedup import keep_smallest
from starmart.plans import star as star_plans
from starmart.session import matching_paths, path_exists, staged, table_path
from starmart.sources import csv_feed
from starmart.sources.tables import DECLARED, table_location
from starmart.sources.versions import complete_versions, newest_version, version_path, write_version


BATCH_BYTES = 256 * 1024**2  # compressed: enough to keep a cluster busier with rows than with starting batches


@dataclass(frozen=True)
class StreamTable:
    """A folder whose Parquet files matching ``pattern`` arrive over time, with their schema."""

    spark: SparkSession
    folder: str
    pattern: str
    schema: T.StructType

    def read(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """The stream, in batches of at least one file and otherwise up to ``batch_bytes``, or of all new files if that is None.

        An error if no file has arrived yet, since a misspelt folder would look the same."""
        if not matching_paths(self.spark, f"{self.folder.rstrip('/')}/{self.pattern}"):
            raise FileNotFoundError(f"no {self.pattern} in {self.folder}")
        stream = self.spark.readStream.schema(self.schema).option("pathGlobFilter", self.pattern)
        if batch_bytes:
            stream = stream.option("maxBytesPerTrigger", batch_bytes)
        return stream.parquet(self.folder)


def table_stream(spark: SparkSession, folder: str, name: str) -> StreamTable:
    """The stream of a named table in a folder of tables.

    If ``<folder>/<name>.parquet`` is a folder, as Spark writes it, its part files are the
    stream.  Otherwise it is that file and, as more data arrives, ``<folder>/<name>*.parquet``."""
    location = table_location(folder, name)
    if (f"{name}.parquet", True) in matching_paths(spark, location):
        return StreamTable(spark, location, "*.parquet", DECLARED[name])
    return StreamTable(spark, folder, f"{name}*.parquet", DECLARED[name])


def _run(writer, until_idle: bool = True) -> None:
    """Run a stream until it has processed everything available, then stop it."""
    query = writer.trigger(availableNow=True).start() if until_idle else writer.start()
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Only these two mean that nothing has been written yet; anything else must not pass for an empty table.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------ raw feed ingest


def ingest_feed(source: StreamTable, raw_table: str, checkpoint: str, batch_bytes: int | None = BATCH_BYTES) -> None:
    """Append every arriving feed row, unchanged and typed, to ``raw_table`` exactly once."""
    stream = source.read(batch_bytes)
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", raw_table))


def read_raw(spark: SparkSession, raw_table: str) -> DataFrame:
    """The committed rows of a raw table written by ``ingest_feed``."""
    return spark.read.schema(schemas.RAW_SALES).parquet(raw_table)


# ------------------------------------------------------------ running aggregates


MERGE_EVERY = 20  # tables of one level of a log that are reduced to one of the next


@dataclass(frozen=True)
class KeyedLog:
    """Keyed rows that micro-batches change.

    A batch stores only its own rows, under ``target/changes``.  Every ``MERGE_EVERY``
    batches these are reduced to one row per key and stored as one table, every
    ``MERGE_EVERY`` such tables likewise, and so on.  So a row is rewritten once a level,
    and a read takes few tables however many batches there were.  ``reduce`` makes one row
    per key and must not depend on how often or in what order rows are reduced.
    """

    target: str
    schema: str
    reduce: Callable[[DataFrame], DataFrame]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{self.target}/changes", batch_id)
        span = MERGE_EVERY
        while (batch_id + 1) % span == 0:
            parts = self._tables(batch.sparkSession, batch_id - span + 1, batch_id, span // MERGE_EVERY)
            write_version(self._reduced(batch.sparkSession, parts), f"{self.target}/merged-{span}", batch_id)
            span *= MERGE_EVERY

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch stored."""
        return spark.read.schema(self.schema).parquet(version_path(f"{self.target}/changes", batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        newest = max(complete_versions(spark, f"{self.target}/changes"), default=-1)
        return self._reduced(spark, self._tables(spark, 0, newest, MERGE_EVERY ** 8))

    def _tables(self, spark: SparkSession, first: int, last: int, widest: int) -> list[str]:
        """The fewest tables, of at most ``widest`` batches each, that hold the batches ``first`` to ``last``."""
        found = []
        while last >= first:
            span = widest
            while span > 1 and ((last + 1) % span or not path_exists(spark, f"{version_path(f'{self.target}/merged-{span}', last)}/_SUCCESS")):
                span //= MERGE_EVERY
            found.append(version_path(f"{self.target}/merged-{span}" if span > 1 else f"{self.target}/changes", last))
            last -= span
        return found

    def _reduced(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return self.reduce(spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema))


def sums_log(target: str, keys: dict[str, str], with_units: bool) -> KeyedLog:
    """The log of revenue, count (and units) per key, to which each batch adds; ``keys`` maps key columns to their types."""
    values = {"amount_sum": "decimal(20,2)", "sales_count": "bigint"} | ({"units": "bigint"} if with_units else {})
    schema = ", ".join(f"{name} {kind}" for name, kind in (keys | values).items())
    return KeyedLog(target, schema, lambda log: log.groupBy(*keys).agg(*[F.sum(v).cast(kind).alias(v) for v, kind in values.items()]))


MONTH_KEYS = {"year": "int", "month": "int"}
STORE_DAY_KEYS = {"store_email": "string", "sale_date": "date"}


def run_keyed_sums(stream: DataFrame, keys: list[Column | str], log: KeyedLog, checkpoint: str, with_units: bool) -> None:
    """Keep revenue, count (and units) per key up to date: each micro-batch logs what it adds to the keys it has.

    The log holds all that is needed of earlier batches, so a batch costs what its own rows cost."""
    aggs = [
        F.sum("sale_total_price").cast(SUM_TYPE).alias("amount_sum"),
        F.count(F.lit(1)).alias("sales_count"),
    ]
    if with_units:
        aggs.append(F.sum("sale_quantity").alias("units"))
    _run(
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: log.write(batch.groupBy(*keys).agg(*aggs), batch_id))
    )


def stream_monthly_sales(source: StreamTable, target: str, checkpoint: str, batch_bytes: int | None = BATCH_BYTES) -> None:
    """Monthly revenue, count and units over the sales stream; late rows update their month."""
    d = F.col("sale_date")
    stream = source.read(batch_bytes).where(d.isNotNull())
    run_keyed_sums(
        stream,
        [F.year(d).alias("year"), F.month(d).alias("month")],
        sums_log(target, MONTH_KEYS, with_units=True),
        checkpoint,
        with_units=True,
    )


def read_monthly_sales(spark: SparkSession, target: str) -> DataFrame:
    return sums_log(target, MONTH_KEYS, with_units=True).read(spark).select(
        "year",
        "month",
        F.col("amount_sum").cast("double").alias("total_revenue"),
        "sales_count",
        F.col("units").alias("total_units_sold"),
    )


def stream_daily_store_revenue(source: StreamTable, target: str, checkpoint: str, batch_bytes: int | None = BATCH_BYTES) -> None:
    """Daily revenue and count per stored store email over the sales stream; late rows included."""
    stream = source.read(batch_bytes).where(F.col("sale_date").isNotNull())
    log = sums_log(target, STORE_DAY_KEYS, with_units=False)
    run_keyed_sums(stream, list(STORE_DAY_KEYS), log, checkpoint, with_units=False)


def read_daily_store_revenue(spark: SparkSession, target: str) -> DataFrame:
    return sums_log(target, STORE_DAY_KEYS, with_units=False).read(spark).select(
        "store_email", "sale_date", F.col("amount_sum").cast("double").alias("total_revenue"), "sales_count"
    )


def stream_late_sales_watermark(
    source: StreamTable, target: str, checkpoint: str, delay: str = "30 days", batch_bytes: int | None = BATCH_BYTES
) -> None:
    """Daily store revenue with an event-time watermark: a (store, day) is written once, when the
    watermark passes the day's end, and rows arriving later than ``delay`` behind the newest
    sale are dropped.  State is bounded by the delay instead of growing with history."""
    stream = (
        source.read(batch_bytes)
        .where(F.col("sale_date").isNotNull())
        .withColumn("event_time", F.col("sale_date").cast("timestamp"))
        .withWatermark("event_time", delay)
    )
    # Each day is one event-time instant, so grouping on it lets the watermark evict the day.
    daily = stream.groupBy("store_email", "event_time").agg(
        F.sum("sale_total_price").cast(SUM_TYPE).alias("amount_sum"), F.count(F.lit(1)).alias("sales_count")
    )
    out = daily.select(
        "store_email",
        F.to_date("event_time").alias("sale_date"),
        F.col("amount_sum").cast("double").alias("total_revenue"),
        "sales_count",
    )
    _run(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", target))


PRODUCT_KEYS = ["product_name", "product_brand"]


def totals_log(target: str) -> KeyedLog:
    """The log of units sold per product, of which the newest batch's total stands."""
    schema = "product_name string, product_brand string, total_units_sold bigint, batch bigint"
    newest = [F.max_by("total_units_sold", "batch").alias("total_units_sold"), F.max("batch").alias("batch")]
    return KeyedLog(f"{target}/totals", schema, lambda log: log.groupBy(*PRODUCT_KEYS).agg(*newest))


def stream_top_products(
    source: StreamTable, target: str, checkpoint: str, k: int = 10, batch_bytes: int | None = BATCH_BYTES
) -> None:
    """A live top-k of (product_name, product_brand) by units, rewritten after every micro-batch.

    A batch ranks the products that it changed together with the last top-k.  No other product
    can have come up unless one of the last top-k lost units, as by a return; then all are ranked."""
    units = source.read(batch_bytes).groupBy(*PRODUCT_KEYS).agg(F.sum("sale_quantity").alias("total_units_sold"))
    totals = totals_log(target)
    order = [
        F.col("total_units_sold").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("product_brand").asc_nulls_last(),
    ]

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals.write(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        ranked = totals.changes(spark, batch_id)
        if batch_id:
            last = spark.read.parquet(version_path(target, batch_id - 1)).drop("rank").withColumn("batch", F.lit(-1).cast("long"))
            ranked = ranked.unionByName(last).groupBy(*PRODUCT_KEYS).agg(
                F.max_by("total_units_sold", "batch").alias("total_units_sold"),
                F.max(F.when(F.col("batch") < 0, F.col("total_units_sold"))).alias("before"),
            )
            if not ranked.where("total_units_sold < before").isEmpty():
                ranked = totals.read(spark)
        top = ranked.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        write_version(top.select("rank", *PRODUCT_KEYS, "total_units_sold"), target, batch_id)

    # Totals of all products may outgrow the executors' memory; this store keeps them on disk and saves only what changed.
    conf, store = source.spark.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(store)
    conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = units.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(availableNow=True).start()
    finally:
        conf.set(store, before)
    query.awaitTermination()


def read_top_products(spark: SparkSession, target: str) -> DataFrame:
    """The top-k snapshot of the newest micro-batch."""
    return newest_version(spark, target)


# ------------------------------------------------------------ dimension upsert


def customer_log(target: str) -> KeyedLog:
    """The log of customers by cleaned email; per email the row stands that wins the survivor
    order (lowest id, then cleaned columns)."""
    order = ["_id", *star_plans.CUSTOMER_COLUMNS]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.DIM_CUSTOMER)
    return KeyedLog(target, f"_id int, {columns}", lambda rows: keep_smallest(rows, ["email"], order, order))


def stream_dim_customer_upsert(source: StreamTable, target: str, checkpoint: str, batch_bytes: int | None = BATCH_BYTES) -> None:
    """Maintain the customer dimension from the streaming feed: each micro-batch adds its own
    winners, one row per email, and leaves the rest of the dimension untouched."""
    log = customer_log(target)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(log.reduce(star_plans.cleaned_dimension_rows(batch, "dim_customer")), batch_id)

    _run(source.read(batch_bytes).writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))


def read_dim_customer(spark: SparkSession, target: str) -> DataFrame:
    """The streamed customer dimension as of the newest micro-batch."""
    return customer_log(target).read(spark).select(*star_plans.CUSTOMER_COLUMNS)


# ------------------------------------------------------------ export files


def incremental_file_load(
    source: StreamTable, root: str, checkpoint: str, batch_bytes: int | None = BATCH_BYTES
) -> None:
    """Load arriving export files into ``root/raw`` once per file name.

    Per micro-batch: the first arrival of each name in table order is kept,
    names already recorded in ``root/ledger`` by earlier batches are skipped,
    the rest are parsed as in ``csv_feed``; accepted rows are written to
    ``raw/batch=<id>``, rejected files to ``quarantine/batch=<id>``, and every
    processed name to ``ledger/batch=<id>`` with its status and rows loaded.
    """
    raw, ledger, quarantine = (table_path(root, n) for n in ("raw", "ledger", "quarantine"))

    def load(batch: DataFrame, batch_id: int) -> None:
        seen = _read_or_empty(batch.sparkSession, ledger, "file_name string, batch int")
        if "batch" in seen.columns:
            seen = seen.where(F.col("batch") < batch_id).select("file_name")
        else:
            seen = seen.select("file_name")
        order = F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        first = (
            batch.select("file_name", "body", order.alias("_pos"))
            .groupBy("file_name")
            .agg(F.min_by("body", "_pos").alias("body"))
            .join(seen, "file_name", "left_anti")
        )
        parsed = staged(csv_feed.parse_files(first), "parsed-files")
        csv_feed.accepted_rows(parsed).write.mode("overwrite").parquet(f"{raw}/batch={batch_id}")
        csv_feed.write_quarantine(parsed, f"{quarantine}/batch={batch_id}")
        parsed.select(
            "file_name",
            "status",
            F.when(F.col("status") == "loaded", F.col("n_records")).otherwise(0).cast("long").alias("rows_loaded"),
        ).write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")

    stream = source.read(batch_bytes).select("file_name", "body", "_metadata")
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load))


def read_file_ledger(spark: SparkSession, root: str) -> DataFrame:
    ledger = _read_or_empty(spark, table_path(root, "ledger"), "file_name string, status string, rows_loaded bigint")
    return ledger.select("file_name", "status", "rows_loaded")


def read_loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, table_path(root, "raw"), "file_name string").drop("batch")

