"""Publishing pipelines: feed to star tables, star to sorted marts, refreshes and merges.

Targets are folders of Parquet tables, one sub-folder per table.  Every
publish replaces its targets, so a rerun leaves exactly what one run leaves;
``append`` is available where a caller asks for it.  Rows are counted during
the writes.
"""

from __future__ import annotations

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import checks, marts, star as star_plans
from starmart.session import path_exists, run_concurrently, staged, table_path
from starmart.sources.parts import ROWS_PER_PART, merge_into_parts, read_parts
from starmart.sources.sinks import stored_in_key_order, write_counted, write_partitioned, write_sorted
from starmart.sources.tables import Star
from starmart.sources.versions import complete_versions, version_path

BATCHES = "batch_id string, number int"


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def write_star(raw: DataFrame, target: str, mode: str = "overwrite") -> list[tuple[str, int, int]]:
    """Build the star from a raw feed frame and write its six tables under ``target``.

    The tables use nearly separate columns of the feed, so each is built from its own
    pruned scan.  Returns (table_name, rows_read, rows_written) per table, both counted
    during the writes.  A dimension's rows carry the number of feed rows they stand for
    through the shuffle, so map tasks that run again after a lost executor count once.
    """

    if mode == "overwrite":
        _forget_batches(raw.sparkSession, target)

    def publish(name: str):
        def run() -> tuple[str, int, int]:
            path = table_path(target, name)
            if name == "fact_sales":  # one row per feed row
                written = write_counted(star_plans.sales_fact(raw), path, mode)
                return name, written, written
            table = star_plans.survivors(star_plans.cleaned_dimension_rows(raw, name), name, rows_as="_rows")
            seen = Observation(f"read:{name}")
            table = table.observe(seen, F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).drop("_rows")
            written = write_counted(table, path, mode)
            return name, int(seen.get["rows"]), written

        return run

    done = run_concurrently({name: publish(name) for name in schemas.STAR_TABLES})
    return [done[name] for name in schemas.STAR_TABLES]


def star_build(raw: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Write the star under ``target``; one row per table: table_name, row_count."""
    audit = write_star(raw, target, mode)
    return _summary(raw.sparkSession, [(n, w) for n, _, w in audit], "table_name string, row_count bigint")


def load_audit(raw: DataFrame, target: str) -> DataFrame:
    """Write the star and report, per table, feed rows read and rows written."""
    audit = write_star(raw, target)
    return _summary(raw.sparkSession, audit, "table_name string, rows_read bigint, rows_written bigint")


def read_star_from(spark: SparkSession, root: str, cut: bool = True) -> Star:
    """Read a star written by ``write_star``, with the feed batches applied to it since."""
    layers = [root, *(_batch_path(root, b) for b in applied_batches(spark, root))]

    def read(name: str) -> DataFrame:
        paths = [table_path(layer, name) for layer in layers]
        if name == "fact_sales":
            return spark.read.schema(schemas.FACT_SALES).parquet(*paths)
        return read_parts(spark, paths, schemas.STAR_SCHEMAS[name])

    star = Star(**{n: read(n) for n in schemas.STAR_TABLES})
    return star.cut() if cut else star


def write_marts(star: Star, target: str) -> list[tuple[str, int]]:
    """Build the six marts and store each sorted by its sort key under ``target``.

    The fact is scanned once: every mart's starting state comes from one
    grouping-sets aggregation, staged for the run together with the cut
    dimensions (both much smaller than the fact).  Returns (table_name, rows written).
    """
    shared = share_scans(star)
    builders = marts.MART_BUILDERS.items()
    written = run_concurrently(
        {name: (lambda name=name, build=build: publish_mart(build(shared), name, target)) for name, build in builders}
    )
    return [(name, written[name]) for name in schemas.MARTS]


def share_scans(star: Star) -> Star:
    """The star with its cut dimensions and fact states staged, for several reports at once."""
    memo = dict(star.memo)
    writes = {n: (lambda n=n: staged(star.table(n), n)) for n in schemas.DIM_KEYS}
    if "fact_states" not in memo:
        writes["states"] = lambda: marts.share_fact_states(replace(star, memo=memo))
    done = run_concurrently(writes)
    return replace(star, memo=memo, **{n: done[n] for n in schemas.DIM_KEYS})


def publish_mart(mart: DataFrame, name: str, target: str) -> int:
    """Store one mart under ``target``, sorted by its sort key; returns the rows written."""
    return write_sorted(mart, table_path(target, name), schemas.MART_SORT_KEYS[name])


def report_build(star: Star, target: str) -> DataFrame:
    """Publish the six marts sorted under ``target``; one row per mart: table_name, row_count."""
    written = write_marts(star, target)
    return _summary(star.fact_sales.sparkSession, written, "table_name string, row_count bigint")


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.mart_schema(name)).parquet(table_path(root, name))


def mart_refresh(star: Star, target: str, runs: int = 2) -> DataFrame:
    """Publish the marts ``runs`` times to the same target, then report what is stored:
    table_name, row_count and the sum of the mart's revenue column."""
    for _ in range(runs):
        write_marts(star, target)
    spark = star.fact_sales.sparkSession
    parts = [
        read_mart(spark, target, name).agg(
            F.count(F.lit(1)).alias("row_count"), checks.exact_money_sum(schemas.MART_REVENUE_COLUMN[name]).alias("revenue_total")
        ).select(F.lit(name).alias("table_name"), "row_count", "revenue_total")
        for name in schemas.MARTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_sorted_write(star: Star, target: str) -> DataFrame:
    """Publish the marts sorted and verify the stored order of each:
    table_name, row_count, sort_key and sorted."""
    spark = star.fact_sales.sparkSession
    written = dict(write_marts(star, target))
    parts = []
    for name in schemas.MARTS:
        keys = schemas.MART_SORT_KEYS[name]
        parts.append(
            stored_in_key_order(spark, table_path(target, name), keys).select(
                F.lit(name).alias("table_name"),
                F.lit(written[name]).cast("long").alias("row_count"),
                F.lit(", ".join(keys)).alias("sort_key"),
                "sorted",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_partitioned_write(fact: DataFrame, target: str) -> DataFrame:
    """Write the fact partitioned by sale year and month (NULL dates in one NULL partition),
    replacing only the partitions written; one row per stored partition with its rows."""
    d = F.col("sale_date")
    write_partitioned(
        fact.withColumn("year", F.year(d)).withColumn("month", F.month(d)), target, ["year", "month"]
    )
    stored = fact.sparkSession.read.parquet(target)
    return stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def dim_customer_merge(target: str, feed: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Merge the customer dimension built from a feed batch into the versioned table at
    ``target``; merging the same batch again changes nothing.

    A version holds only the parts that its batch touched, and counts once it is complete,
    so a stopped run leaves the dimension as it was."""
    spark = feed.sparkSession
    numbers = complete_versions(spark, target)
    layers, new = [version_path(target, n) for n in numbers], version_path(target, numbers[-1] + 1)
    merge_into_parts(layers, new, star_plans.customer_dimension(feed), ["email"], schemas.DIM_CUSTOMER, rows_per_part)
    return read_parts(spark, [*layers, new], schemas.DIM_CUSTOMER)


def dimension_batch_preview(star: Star, feed: DataFrame) -> DataFrame:
    """What a feed batch would add to or change in the dimensions of a star cut to its keys.

    One row per member that the star lacks or holds with other values: ``table_name``,
    ``member_key``, ``member_brand`` (products only), ``change`` and ``changed_columns``.
    Members with a NULL in the key are left out.  Nothing is written."""
    parts = []
    for name, keys in schemas.DIM_KEYS.items():
        columns = star.table(name).columns
        new = star_plans.build_dimension(feed, name).dropna(subset=keys)
        old = star.table(name).select(F.struct(*columns).alias("old"), *keys)
        both = new.join(old, keys, "left")
        differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns])
        changed = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differs))
        seen = both.select(
            F.lit(name).alias("table_name"),
            F.col(keys[0]).alias("member_key"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("member_brand"),
            F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
            changed.alias("changed_columns"),
        )
        parts.append(seen.where("change = 'added' or size(changed_columns) > 0"))
    return functools.reduce(DataFrame.unionByName, parts)


def batch_fingerprint(feed: DataFrame) -> str:
    """An order-independent identity of a batch's rows: their count and the sum of their hashes.

    A row's digest tells a NULL from its neighbours' values, so moving a value to another
    column gives another batch."""
    h = F.xxhash64(checks.row_digest(feed)).cast("decimal(38,0)")
    seen = feed.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hashes")).first()
    return f"{seen['rows']}_{int(seen['hashes']) % 2**64:016x}"


def copy_star(star: Star, target: str) -> None:
    """Store a star's tables under ``target`` (the starting point of incremental refreshes)."""
    _forget_batches(star.fact_sales.sparkSession, target)
    for name, df in star.tables().items():
        df.write.mode("overwrite").parquet(table_path(target, name))


def _batch_path(root: str, batch_id: str) -> str:
    return table_path(table_path(root, "batches"), batch_id)


def applied_batches(spark: SparkSession, root: str) -> list[str]:
    """Ids of the feed batches applied to the star under ``root``, in order."""
    ledger = table_path(root, "_batches")
    if not path_exists(spark, ledger):
        return []
    rows = spark.read.schema(BATCHES).parquet(ledger).collect()
    return [r.batch_id for r in sorted(rows, key=lambda r: r.number)]


def _forget_batches(spark: SparkSession, root: str) -> None:
    """A new star under ``root`` starts without the batches that were applied to the old one."""
    if applied_batches(spark, root):
        spark.createDataFrame([], BATCHES).write.mode("overwrite").parquet(table_path(root, "_batches"))


def apply_feed_batch(root: str, feed: DataFrame, batch_id: str | None = None, rows_per_part: int = ROWS_PER_PART) -> bool:
    """Apply a raw feed batch to the star stored under ``root``: add its facts, upsert the
    five dimensions by key.  Returns whether the batch was applied.

    The batch has a folder of its own for its facts, the parts of the dimensions that it
    touches, and the fact states: sums of all facts by the keys of the marts.  New states are
    those of the batch before plus the batch's own, so only the first batch reads old facts.

    The star takes the folder up when the batch is recorded under ``root/_batches``, in one
    small write at the end: a run that stops before it leaves the star as it was, and its
    rerun replaces the folder.  A recorded batch is not applied again.
    """
    spark = feed.sparkSession
    batch_id = batch_id or batch_fingerprint(feed)
    applied = applied_batches(spark, root)
    if batch_id in applied:
        return False
    layers, target = [root, *(_batch_path(root, b) for b in applied)], _batch_path(root, batch_id)

    def upsert(name: str) -> None:
        before = [table_path(layer, name) for layer in layers]
        rows = star_plans.build_dimension(feed, name)
        merge_into_parts(before, table_path(target, name), rows, schemas.DIM_KEYS[name], schemas.STAR_SCHEMAS[name], rows_per_part)

    def add_facts() -> None:
        path = table_path(target, "fact_sales")
        star_plans.sales_fact(feed).write.mode("overwrite").parquet(path)
        own = marts.all_fact_states(spark.read.schema(schemas.FACT_SALES).parquet(path))
        marts.added_states(_states_before(spark, root, applied), own).write.mode("overwrite").parquet(table_path(target, "fact_states"))

    writes = {name: (lambda name=name: upsert(name)) for name in schemas.DIM_KEYS}
    run_concurrently({**writes, "fact_sales": add_facts})
    record = spark.createDataFrame([(batch_id, len(applied))], BATCHES)
    record.coalesce(1).write.mode("append").parquet(table_path(root, "_batches"))
    return True


def _states_before(spark: SparkSession, root: str, applied: list[str]) -> DataFrame:
    """The fact states after the given batches: stored with the last of them, or summed up if there is none."""
    if applied:
        return spark.read.parquet(table_path(_batch_path(root, applied[-1]), "fact_states"))
    return marts.all_fact_states(spark.read.schema(schemas.FACT_SALES).parquet(table_path(root, "fact_sales")))


def mart_incremental_refresh(root: str, feed: DataFrame, batch_id: str | None = None, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Apply a feed batch to the star under ``root`` and republish the marts under
    ``root/marts``; one row per star table and mart with its stored row count.

    The marts come from the stored fact states, so the work follows the size of the batch
    and the number of customers, products and stores, not the number of sales."""
    spark = feed.sparkSession
    apply_feed_batch(root, feed, batch_id, rows_per_part)
    star = read_star_from(spark, root, cut=True)
    star.memo["fact_states"] = _states_before(spark, root, applied_batches(spark, root))
    written = write_marts(star, table_path(root, "marts"))
    stored = read_star_from(spark, root, cut=False)
    counts = {n: stored.table(n).agg(F.count(F.lit(1)).alias("row_count")) for n in schemas.DIM_KEYS}
    counts["fact_sales"] = marts.fact_state(star, "store").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))
    out = _summary(spark, written, "table_name string, row_count bigint")
    for name, count in counts.items():
        out = out.unionByName(count.select(F.lit(name).alias("table_name"), "row_count"))
    return out


FLOW_STAGES = ("raw", "star", "marts")


def _done_stages(spark: SparkSession, root: str, run_id: str) -> set[str]:
    """The stages finished for this input.  Marks of another input are dropped first: once this
    run writes a table, they no longer say what is stored."""
    path, schema = table_path(root, "_stages"), "stage string, run_id string"
    marks = spark.read.schema(schema).parquet(path).collect() if path_exists(spark, path) else []
    if any(m.run_id != run_id for m in marks):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        return set()
    return {m.stage for m in marks}


def _mark_done(spark: SparkSession, root: str, stage: str, run_id: str) -> None:
    mark = spark.createDataFrame([(stage, run_id)], "stage string, run_id string")
    mark.coalesce(1).write.mode("append").parquet(table_path(root, "_stages"))


def feed_to_marts(files: DataFrame, root: str, stop_after: str | None = None) -> DataFrame:
    """Export files to ``root/raw_sales``, the star under ``root`` and the marts under ``root/marts``.

    Rejected files go to ``root/quarantine`` with their reasons.  Each stage
    replaces its tables and then records itself as done for this input (a
    fingerprint of the files), so a rerun after a stop resumes at the first
    unfinished stage and a full rerun changes nothing.  ``stop_after`` ends
    the run after the named stage.  Returns table_name and row_count for the
    thirteen stored tables.
    """
    from starmart.sources import csv_feed

    spark = files.sparkSession
    run_id = batch_fingerprint(files)
    raw_path = table_path(root, "raw_sales")
    done = _done_stages(spark, root, run_id)
    for stage in FLOW_STAGES:
        if stage not in done:
            if stage == "raw":
                parsed = staged(csv_feed.parse_files(files), "parsed-files")
                csv_feed.write_quarantine(parsed, table_path(root, "quarantine"))
                rows = csv_feed.accepted_rows(parsed).select(*schemas.RAW_NAMES)
                rows.write.mode("overwrite").parquet(raw_path)
            elif stage == "star":
                write_star(spark.read.schema(schemas.RAW_SALES).parquet(raw_path), root)
            else:
                write_marts(read_star_from(spark, root, cut=True), table_path(root, "marts"))
            _mark_done(spark, root, stage, run_id)
        if stage == stop_after:
            break
    return stored_table_counts(spark, root)


def stored_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the raw table, the star and the marts stored under ``root`` (those present)."""
    locations = [("raw_sales", table_path(root, "raw_sales"))]
    locations += [(n, table_path(root, n)) for n in schemas.STAR_TABLES]
    locations += [(n, table_path(table_path(root, "marts"), n)) for n in schemas.MARTS]
    parts = []
    for name, path in locations:
        if not path_exists(spark, path):
            continue
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
