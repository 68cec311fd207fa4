"""Publishing pipelines: reruns change nothing, counts are taken during writes, sorted and
partitioned layouts hold, merges are idempotent and resumes match a clean run."""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import checks, marts, pipelines, star as star_plans
from starmart.session import table_path
from starmart.sources.tables import read_star, read_table
from starmart.sources.parts import merge_rows, newest_parts
from starmart.sources.versions import write_version
from tests.compare import assert_same_rows
from tests.conftest import tables


@pytest.fixture(scope="module")
def feed(spark):
    return read_table(spark, tables("sf0.01"), "sales_feed")


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, tables("sf0.01"))


def test_star_build_rerun_changes_nothing(spark, feed, scratch_dir):
    first = {r.table_name: r.row_count for r in pipelines.star_build(feed, scratch_dir).collect()}
    again = {r.table_name: r.row_count for r in pipelines.star_build(feed, scratch_dir).collect()}
    assert first == again
    stored = pipelines.read_star_from(spark, scratch_dir, cut=False)
    assert {n: stored.table(n).count() for n in schemas.STAR_TABLES} == first
    assert first["fact_sales"] == feed.count()
    for name, keys in schemas.DIM_KEYS.items():
        assert stored.table(name).select(*keys).distinct().count() == first[name]


def test_load_audit_counts(feed, scratch_dir):
    audit = {r.table_name: (r.rows_read, r.rows_written) for r in pipelines.load_audit(feed, scratch_dir).collect()}
    n = feed.count()
    assert all(read == n for read, _ in audit.values())
    assert audit["dim_customer"][1] == star_plans.customer_dimension(feed).count()


def test_report_build_and_refresh(spark, star, scratch_dir):
    once = {r.table_name: r.row_count for r in pipelines.report_build(star, scratch_dir).collect()}
    refreshed = {r.table_name: (r.row_count, r.revenue_total) for r in pipelines.mart_refresh(star, scratch_dir).collect()}
    assert {k: v[0] for k, v in refreshed.items()} == once
    fact_total = star.fact_sales.agg(F.sum("sale_total_price")).first()[0]
    assert abs(refreshed["report_products"][1] - float(fact_total)) < 1e-6
    for name in schemas.MARTS:
        stored = pipelines.read_mart(spark, scratch_dir, name)
        assert stored.columns == [c for c, _ in schemas.MART_CONTRACTS[name]]


def test_sorted_write_is_sorted(star, scratch_dir):
    result = {r.table_name: r.sorted for r in pipelines.mart_sorted_write(star, scratch_dir).collect()}
    assert result == {m: True for m in schemas.MARTS}


def test_sorted_check_detects_disorder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "shuffled")
    spark.createDataFrame([(3,), (1,), (2,)], "k int").coalesce(1).write.parquet(path)
    from starmart.sources.sinks import stored_in_key_order
    assert stored_in_key_order(spark, path, ["k"]).first().sorted is False


def test_partitioned_write_replaces_only_touched_months(spark, star, scratch_dir):
    fact = star.fact_sales
    first = {(r.year, r.month): r.row_count for r in pipelines.fact_partitioned_write(fact, scratch_dir).collect()}
    assert sum(first.values()) == fact.count()
    assert (None, None) in first
    batch = fact.where("sale_date >= '2021-03-01' AND sale_date < '2021-04-01'").limit(5)
    again = {(r.year, r.month): r.row_count for r in pipelines.fact_partitioned_write(batch, scratch_dir).collect()}
    assert again[(2021, 3)] == 5
    assert {k: v for k, v in again.items() if k != (2021, 3)} == {k: v for k, v in first.items() if k != (2021, 3)}


def test_dim_customer_merge_idempotent(spark, feed, scratch_dir):
    target = os.path.join(scratch_dir, "dim_customer")
    write_version(read_table(spark, tables("sf0.01"), "dim_customer"), target, 0)
    once = {r.email: r for r in pipelines.dim_customer_merge(target, feed).collect()}
    twice = {r.email: r for r in pipelines.dim_customer_merge(target, feed).collect()}
    assert once == twice
    batch = {r.email: r for r in star_plans.customer_dimension(feed).collect() if r.email is not None}
    got = once
    assert None not in got
    for email, row in batch.items():
        assert got[email] == row


def stored_files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_merge_of_one_customer_leaves_other_parts_alone(spark, feed, scratch_dir):
    target = os.path.join(scratch_dir, "dim_customer")
    write_version(read_table(spark, tables("sf0.01"), "dim_customer"), target, 0)
    before = {r.email: r for r in pipelines.dim_customer_merge(target, feed, rows_per_part=100).collect()}
    files = stored_files(target)
    one = feed.where("customer_email is not null").limit(1).withColumn("customer_first_name", F.lit("Renamed"))
    after = {r.email: r for r in pipelines.dim_customer_merge(target, one).collect()}
    assert files.items() <= stored_files(target).items()
    assert len(newest_parts(spark, [f"{target}/version=1"])) > 10
    assert len(newest_parts(spark, [f"{target}/version=2"])) == 1
    changed = [e for e in after if after[e] != before.get(e)]
    assert len(after) == len(before) and [after[e].first_name for e in changed] == ["Renamed"]


def test_merged_row_comes_whole_from_the_batch(spark):
    schema = "k string, a string, b int"
    existing = spark.createDataFrame([("old", "x", 1), ("both", "x", 1), ("twice", "y", 2), ("twice", "x", 3), (None, "x", 1)], schema)
    batch = spark.createDataFrame([("both", None, None), ("new", "z", 5), ("new", "z", 4), (None, "y", 2)], schema)
    got = {tuple(r) for r in merge_rows(existing, batch, ["k"]).collect()}
    assert got == {("old", "x", 1), ("both", None, None), ("twice", "x", 3), ("new", "z", 4)}
    assert merge_rows(existing, batch.limit(0), ["k"]).count() == 3 and merge_rows(existing.limit(0), batch, ["k"]).count() == 2


def test_incremental_refresh_equals_rebuild_and_reapply_is_noop(spark, feed, scratch_dir):
    stored_star = read_star(spark, tables("sf0.01"), cut=False)
    pipelines.copy_star(stored_star, scratch_dir)
    halves = feed.where("id % 2 = 0"), feed.where("id % 2 = 1 or id is null")
    pipelines.mart_incremental_refresh(scratch_dir, halves[0], rows_per_part=500)
    merged = star_plans.sales_fact(feed).unionByName(stored_star.fact_sales)
    # The second batch must do without the facts stored before it.
    stored_star.fact_sales.limit(0).write.mode("overwrite").parquet(os.path.join(scratch_dir, "fact_sales"))
    first = {r.table_name: r.row_count for r in pipelines.mart_incremental_refresh(scratch_dir, halves[1]).collect()}
    again = {r.table_name: r.row_count for r in pipelines.mart_incremental_refresh(scratch_dir, halves[1]).collect()}
    assert first == again
    assert first["fact_sales"] == merged.count()
    rebuilt = dataclasses.replace(pipelines.read_star_from(spark, scratch_dir), fact_sales=merged, memo={})
    for name, build in marts.MART_BUILDERS.items():
        stored = pipelines.read_mart(spark, os.path.join(scratch_dir, "marts"), name).collect()
        assert_same_rows(stored, [tuple(r) for r in build(rebuilt).collect()])
        assert len(stored) == first[name]


def test_new_star_starts_without_old_batches(spark, scratch_dir):
    feed = read_table(spark, tables("sf0.001"), "sales_feed")
    pipelines.star_build(feed, scratch_dir)
    assert pipelines.apply_feed_batch(scratch_dir, feed, "b1")
    pipelines.star_build(feed, scratch_dir)
    assert pipelines.read_star_from(spark, scratch_dir, cut=False).fact_sales.count() == feed.count()


def test_feed_to_marts_resume_matches_clean_run(spark, scratch_dir):
    files = read_table(spark, tables("sf0.01"), "feed_files")
    clean_root, resumed_root = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "resumed")
    clean = sorted(pipelines.feed_to_marts(files, clean_root).collect())
    pipelines.feed_to_marts(files, resumed_root, stop_after="raw")
    resumed = sorted(pipelines.feed_to_marts(files, resumed_root).collect())
    rerun = sorted(pipelines.feed_to_marts(files, clean_root).collect())
    assert clean == resumed == rerun
    assert len(clean) == 13


def test_reconciliation_and_contract(star):
    built = marts.build_marts(star)
    recon = checks.mart_revenue_reconciliation(star, built).collect()
    assert len(recon) == 6 and all(abs(r.difference) < 1e-6 for r in recon)
    contract = checks.mart_contract(built).collect()
    assert len(contract) == sum(len(c) for c in schemas.MART_CONTRACTS.values())
    for r in contract:
        declared = dict(schemas.MART_CONTRACTS[r.table_name])[r.column_name]
        assert r.data_type == declared.simpleString()
    with pytest.raises(checks.ContractViolation):
        checks.mart_contract(built, strict=True)


def test_table_path_joins(scratch_dir):
    assert table_path("s3://bucket/root/", "x") == "s3://bucket/root/x"
    assert table_path(scratch_dir, "x") == os.path.join(scratch_dir, "x")


def test_batches_that_differ_in_where_a_null_stands_are_different(spark):
    schema = "a string, b string"
    one = pipelines.batch_fingerprint(spark.createDataFrame([("x", None)], schema))
    assert one != pipelines.batch_fingerprint(spark.createDataFrame([(None, "x")], schema))
    assert one == pipelines.batch_fingerprint(spark.createDataFrame([("x", None)], schema))


def test_batch_stopped_before_its_record_is_applied_once(spark, scratch_dir, monkeypatch):
    star = read_star(spark, tables("sf0.001"), cut=False)
    feed = read_table(spark, tables("sf0.001"), "sales_feed")
    pipelines.copy_star(star, scratch_dir)
    before = star.fact_sales.count()
    append = pipelines.table_path
    with monkeypatch.context() as m:
        # The run stops when it is about to record the batch.
        def stop(root, name):
            if name == "_batches" and pipelines.path_exists(spark, append(append(root, "batches"), "b1")):
                raise InterruptedError
            return append(root, name)

        m.setattr(pipelines, "table_path", stop)
        with pytest.raises(InterruptedError):
            pipelines.apply_feed_batch(scratch_dir, feed, "b1")
    assert pipelines.read_star_from(spark, scratch_dir, cut=False).fact_sales.count() == before
    assert pipelines.apply_feed_batch(scratch_dir, feed, "b1")
    assert not pipelines.apply_feed_batch(scratch_dir, feed, "b1")
    assert pipelines.read_star_from(spark, scratch_dir, cut=False).fact_sales.count() == before + feed.count()


def test_flow_over_one_root_follows_its_latest_input(spark, scratch_dir):
    files = read_table(spark, tables("sf0.001"), "feed_files")
    first, second = files.orderBy("file_name").limit(1), files.orderBy(F.desc("file_name")).limit(2)
    counts = [
        {r.table_name: r.row_count for r in pipelines.feed_to_marts(batch, scratch_dir).collect()}
        for batch in (first, second, first)
    ]
    assert counts[0] == counts[2] != counts[1]
