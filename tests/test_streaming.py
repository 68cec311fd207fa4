"""Streaming jobs: tables arrive as several files, the job stops and restarts from its
checkpoint part-way, and the final result equals the batch computation."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from starmart import jobs
from starmart.plans import marts, star as star_plans
from starmart.sources import csv_feed
from starmart.sources.tables import read_star, read_table
from starmart.streaming import feed as streams
from tests.compare import assert_same_rows
from tests.conftest import tables


def split_table(src: str, folder: str, name: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in table order; returns their paths (not yet placed)."""
    t = pq.read_table(src)
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        staged = os.path.join(folder, f".staged-{name}-{i:03d}")
        pq.write_table(t.slice(lo, hi - lo), staged)
        paths.append(staged)
    return paths


def arrive(staged: str, folder: str, name: str, i: int) -> None:
    os.rename(staged, os.path.join(folder, f"{name}-{i:03d}.parquet"))


def run_in_two_sessions(spark, scratch, name, parts, start):
    """Deliver the first half of the files, run, deliver the rest, run again from the checkpoint; each file is a batch."""
    folder = os.path.join(scratch, "incoming")
    staged = split_table(os.path.join(tables("sf0.01"), f"{name}.parquet"), folder, name, parts)
    source = streams.table_stream(spark, folder, name)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    half = parts // 2
    for i in range(half):
        arrive(staged[i], folder, name, i)
    start(source, out, cp, batch_bytes=1)
    for i in range(half, parts):
        arrive(staged[i], folder, name, i)
    start(source, out, cp, batch_bytes=1)
    start(source, out, cp, batch_bytes=1)
    return out


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, tables("sf0.01"))


STREAMS = {
    "feed_stream_ingest": "sales_feed",
    "stream_monthly_sales": "fact_sales",
    "stream_daily_store_revenue": "fact_sales",
    "stream_late_sales_watermark": "fact_sales",
    "stream_dim_customer_upsert": "sales_feed",
    "stream_top_products": "fact_sales",
    "feed_incremental_load": "feed_files",
}


@pytest.mark.parametrize("job", sorted(STREAMS))
def test_table_folders_stream_like_files(spark, scratch_dir, job):
    table = STREAMS[job]
    spark.read.parquet(f"{tables('sf0.001')}/{table}.parquet").coalesce(1).write.parquet(f"{scratch_dir}/{table}.parquet")
    from_folder, from_file = getattr(jobs, job)(spark, scratch_dir), getattr(jobs, job)(spark, tables("sf0.001"))
    assert from_folder.count() > 0
    assert_same_rows(from_folder.collect(), from_file.collect())


def test_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        jobs.stream_monthly_sales(spark, scratch_dir)


@pytest.mark.parametrize("start, table", [
    (streams.stream_daily_store_revenue, "fact_sales"),
    (streams.stream_top_products, "fact_sales"),
    (streams.stream_monthly_sales, "fact_sales"),
    (streams.stream_late_sales_watermark, "fact_sales"),
    (streams.ingest_feed, "sales_feed"),
    (streams.stream_dim_customer_upsert, "sales_feed"),
])
def test_small_files_share_a_batch(spark, scratch_dir, start, table):
    folder, cp = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "cp")
    for i, staged in enumerate(split_table(os.path.join(tables("sf0.001"), f"{table}.parquet"), folder, table, 5)):
        arrive(staged, folder, table, i)
    start(streams.table_stream(spark, folder, table), os.path.join(scratch_dir, "out"), cp)
    assert [n for n in os.listdir(os.path.join(cp, "sources", "0")) if not n.startswith(".")] == ["0"]


def test_logs_are_merged_level_by_level(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    log = streams.sums_log(scratch_dir, {"store_email": "string"}, with_units=False)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:  # a stop may make a batch run again
        log.write(spark.sql(f"SELECT 's' AS store_email, {batch_id}.5BD AS amount_sum, 1L AS sales_count"), batch_id)
    assert [(r.store_email, float(r.amount_sum), r.sales_count) for r in log.read(spark).collect()] == [("s", 40.5, 9)]
    read = {os.path.relpath(os.path.dirname(f.removeprefix("file://")), scratch_dir) for f in log.read(spark).inputFiles()}
    assert read == {"merged-8/version=7", "changes/version=8"}


def test_top_products_after_returns(spark, scratch_dir):
    folder, out, cp = (os.path.join(scratch_dir, n) for n in ("incoming", "out", "cp"))
    schema = "product_name string, product_brand string, sale_quantity int"
    batches = [[("a", None, 10), ("b", "x", 9), ("c", "x", 8), ("d", "x", None)], [("d", "x", 9)], [("a", None, -5)], [("c", "x", 3), ("a", None, 1)]]
    tops = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        streams.stream_top_products(streams.StreamTable(spark, folder, "*.parquet", T.StructType.fromDDL(schema)), out, cp, k=2)
        tops.append([(r.product_name, r.total_units_sold) for r in streams.read_top_products(spark, out).orderBy("rank").collect()])
    assert tops == [[("a", 10), ("b", 9)], [("a", 10), ("b", 9)], [("b", 9), ("d", 9)], [("c", 11), ("b", 9)]]


def test_monthly_sales_stream_equals_batch(spark, scratch_dir, star):
    out = run_in_two_sessions(spark, scratch_dir, "fact_sales", 4, streams.stream_monthly_sales)
    got = streams.read_monthly_sales(spark, out).collect()
    want = marts.monthly_sales(star).select("year", "month", "total_revenue", "sales_count", "total_units_sold")
    assert_same_rows(got, want.collect())


def test_daily_store_stream_equals_batch(spark, scratch_dir):
    out = run_in_two_sessions(spark, scratch_dir, "fact_sales", 3, streams.stream_daily_store_revenue)
    got = streams.read_daily_store_revenue(spark, out).collect()
    fact = read_table(spark, tables("sf0.01"), "fact_sales").where("sale_date IS NOT NULL")
    want = fact.groupBy("store_email", "sale_date").agg(
        {"sale_total_price": "sum", "*": "count"}
    ).selectExpr("store_email", "sale_date", "CAST(`sum(sale_total_price)` AS DOUBLE)", "`count(1)`")
    assert_same_rows(got, want.collect())


def test_raw_ingest_exactly_once(spark, scratch_dir):
    out = run_in_two_sessions(spark, scratch_dir, "sales_feed", 4, streams.ingest_feed)
    got = streams.read_raw(spark, out)
    want = read_table(spark, tables("sf0.01"), "sales_feed")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dim_customer_upsert_equals_batch(spark, scratch_dir):
    out = run_in_two_sessions(spark, scratch_dir, "sales_feed", 4, streams.stream_dim_customer_upsert)
    got = streams.read_dim_customer(spark, out).collect()
    want = star_plans.customer_dimension(read_table(spark, tables("sf0.01"), "sales_feed")).collect()
    assert_same_rows(got, want)


def test_top_products_stream_equals_batch(spark, scratch_dir):
    out = run_in_two_sessions(spark, scratch_dir, "fact_sales", 4, streams.stream_top_products)
    got = streams.read_top_products(spark, out).orderBy("rank").collect()
    fact = read_table(spark, tables("sf0.01"), "fact_sales")
    want = (
        fact.groupBy("product_name", "product_brand")
        .agg({"sale_quantity": "sum"})
        .withColumnRenamed("sum(sale_quantity)", "u")
        .orderBy(marts.desc("u"), marts.asc("product_name"), marts.asc("product_brand"))
        .limit(10)
        .collect()
    )
    assert [r.rank for r in got] == list(range(1, 11))
    assert [(r.product_name, r.product_brand, r.total_units_sold) for r in got] == [tuple(w) for w in want]


def test_watermark_drops_only_late_days(spark, scratch_dir):
    days = [["2021-01-01"] * 3, ["2021-03-01"], ["2021-01-01", "2021-03-01"], ["2021-06-01"]]
    schema = "store_email string, sale_date date, sale_total_price decimal(12,2)"
    folder = os.path.join(scratch_dir, "incoming")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for batch in days:
        rows = spark.createDataFrame([("s", d) for d in batch], "store_email string, d string")
        rows.selectExpr("store_email", "date(d) AS sale_date", "2.5BD AS sale_total_price").coalesce(1).write.mode("append").parquet(folder)
        source = streams.StreamTable(spark, folder, "*.parquet", T.StructType.fromDDL(schema))
        streams.stream_late_sales_watermark(source, out, cp, delay="30 days")
    got = {str(r.sale_date): (r.sales_count, r.total_revenue) for r in spark.read.parquet(out).collect()}
    # The second sale of 1 March is in time; the fourth of 1 January is not, and 1 June is still open.
    assert got == {"2021-01-01": (3, 7.5), "2021-03-01": (2, 5.0)}


def test_incremental_file_load_skips_known_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    t = pq.read_table(os.path.join(tables("sf0.01"), "feed_files.parquet"))
    first = t.slice(0, 1)
    names = t.column("file_name").to_pylist()
    # The second delivery repeats the first file name with another body; it must be skipped.
    import pyarrow as pa
    again = pa.table({"file_name": [names[0]], "body": [t.column("body")[1].as_py()]})
    for i, part in enumerate([first, again, t.slice(1, 1)]):
        pq.write_table(part, os.path.join(folder, f"feed_files-{i:03d}.parquet"))
        streams.incremental_file_load(streams.table_stream(spark, folder, "feed_files"), f"{scratch_dir}/root", f"{scratch_dir}/cp")
    ledger = {r.file_name: (r.status, r.rows_loaded) for r in streams.read_file_ledger(spark, f"{scratch_dir}/root").collect()}
    assert ledger == {names[0]: ("loaded", 300), names[1]: ("loaded", 300)}
    loaded = streams.read_loaded_rows(spark, f"{scratch_dir}/root")
    expected = csv_feed.csv_ingest(spark.read.parquet(os.path.join(tables("sf0.01"), "feed_files.parquet")))
    assert loaded.select(*expected.columns).exceptAll(expected).count() == 0
    assert loaded.count() == expected.count()

