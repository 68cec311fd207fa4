"""Product versions, running shares, rank correlation, buyer summaries and the clustered
layout against plain Python, with one product or customer that holds a third of all rows."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.operators.ranking import running_total
from starmart.plans import buyers, pipelines, products, star as star_plans
from starmart.sources import clustered
from starmart.sources.tables import read_star, read_table
from tests.conftest import tables

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(n)


def test_running_total_over_many_partitions(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice([None, -2, 0, 7, 2**40])) for n in range(500)]
    df = spark.createDataFrame(rows, "n int, v long").repartition(7)
    total, expected = 0, []
    for n, v in rows:
        total += v or 0
        expected.append((n, v, total))
    assert sorted(map(tuple, running_total(df, [F.col("n")], "v", "t").collect())) == expected


def test_sale_takes_the_version_of_its_day(spark):
    rng = random.Random(2)
    spans = {("hot", "A"): [0, 10, 11, 40], ("cold", None): [20], (None, "B"): [5, 6]}
    history = []
    for (name, brand), starts in spans.items():
        ends = [s - 1 for s in starts[1:]] + [None]
        if name == "hot":
            ends[1], ends[3] = 10, 50  # no version on day 51 and later
        history += [(name, brand, f"c{s}", None, None, day(s), None if e is None else day(e)) for s, e in zip(starts, ends)]
    keys = [*spans, ("unknown", "A")]
    sales = [(rng.choice([keys[0], *keys]), rng.choice([None, *range(60)])) for _ in range(600)]
    fact = spark.createDataFrame(
        [(None if d is None else day(d), name, brand, n) for n, ((name, brand), d) in enumerate(sales)],
        "sale_date date, product_name string, product_brand string, n int",
    )
    versions = spark.createDataFrame(
        history, "product_name string, brand string, category string, price decimal(10,2), rating decimal(3,1), valid_from date, valid_to date"
    )
    got = {r.n: r.category for r in products.sales_with_product_version(fact, versions).collect()}
    for n, ((name, brand), d) in enumerate(sales):
        valid = [h[2] for h in history if h[:2] == (name, brand) and d is not None and h[5] <= day(d) and (h[6] is None or day(d) <= h[6])]
        assert [got[n]] == (valid or [None])


def test_abc_classes_without_revenue(spark):
    schema = "product_name string, product_brand string, sale_total_price decimal(10,2)"
    rows = products.product_abc_classes(spark.createDataFrame([("a", None, None), ("b", "x", Decimal(-1))], schema)).collect()
    assert [(r.product_name, r.running_share, r.abc_class) for r in sorted(rows, key=lambda r: r.revenue_rank)] == [("b", None, "C"), ("a", None, "C")]
    assert products.product_abc_classes(spark.createDataFrame([], schema)).count() == 0


def test_rank_correlation_sees_only_the_order(spark):
    star = read_star(spark, tables("odd"))
    stretched = star.dim_product.withColumn("price", F.col("price") * F.col("price") + 3)
    before, after = (products.product_sales_drivers(s).orderBy("attribute").collect() for s in (star, dataclasses.replace(star, dim_product=stretched)))
    assert [r.attribute for r in before] == ["price", "rating", "reviews", "weight"]
    for a, b in zip(before, after):
        assert a.product_count == b.product_count and a.rank_correlation == pytest.approx(b.rank_correlation)


def test_buyers_of_any_period_from_daily_summaries(spark):
    star = read_star(spark, tables("sf0.01"))
    sales = [(r.sale_date, r.customer_email) for r in star.fact_sales.select("sale_date", "customer_email").dropna().collect()]
    country = {r.email: r.country for r in star.dim_customer.collect()}

    def exact(first, last):
        found: dict = {}
        for d, email in sales:
            if first <= d <= last:
                found.setdefault(country.get(email), set()).add(email)
        return {c: len(emails) for c, emails in found.items()}

    def near(estimate, count):
        return abs(estimate - count) <= max(1, 0.05 * count)

    summaries = buyers.daily_buyers(star).cache()
    for first, last in (("2019-01-01", "2024-12-31"), ("2020-02-03", "2021-07-09")):
        got = {r.country: r.approx_customers for r in buyers.buyers_between(summaries, first, last).collect()}
        expected = exact(dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        assert got.keys() == expected.keys() and all(near(got[c], n) for c, n in expected.items())
    rolling = {(r.country, r.day): r.approx_customers for r in buyers.rolling_active_customers(summaries).collect()}
    newest = max(d for d, _ in sales)
    for d in (newest, newest - dt.timedelta(200), newest - dt.timedelta(1000)):
        expected = exact(d - dt.timedelta(29), d)
        assert {c for c, at in rolling if at == d} == expected.keys()
        assert all(near(rolling[c, d], n) for c, n in expected.items())
    assert max(d for _, d in rolling) == newest


def test_clustered_fact_reads_few_files_for_each_filter(spark, scratch_dir):
    rng = random.Random(3)
    # A sixth of the sales without a store, a sixth of one product; later products have later dates.
    rows = [(day(n // 4), None if n % 6 == 0 else f"shop{rng.randrange(90):02}", "hot" if n % 6 == 1 else f"p{n // 40 + rng.randrange(30):03}", n) for n in range(4000)]
    fact = spark.createDataFrame(rows + rows[:9], "sale_date date, store_email string, product_name string, n int")
    columns = ["sale_date", "store_email", "product_name"]
    clustered.write_clustered(fact, f"{scratch_dir}/fact", columns)
    stored = spark.read.parquet(f"{scratch_dir}/fact")
    assert sorted(r.n for r in stored.collect()) == sorted(r[3] for r in rows + rows[:9])

    files: dict = {}
    for r in stored.select("*", "_metadata.file_name").collect():
        files.setdefault(r.file_name, []).append(r)
    for result in clustered.files_read(spark, f"{scratch_dir}/fact", columns).collect():
        c = result.filter_column
        ranges = [(min(v), max(v)) for v in ([r[c] for r in f if r[c] is not None] for f in files.values()) if v]
        values = {r[columns.index(c)] for r in rows} - {None}
        needed = sum(low <= v <= high for v in values for low, high in ranges) / len(values)
        assert (result.row_count, result.file_count) == (4009, 64)
        assert result.avg_files_read == pytest.approx(needed) and needed <= 32


def test_clustered_write_of_few_and_no_rows(spark, scratch_dir):
    for n, expected in ((0, None), (3, 3.0)):
        fact = spark.createDataFrame([(DAY, "s", "p")] * n, "sale_date date, store_email string, product_name string")
        clustered.write_clustered(fact, f"{scratch_dir}/{n}", ["sale_date", "store_email", "product_name"])
        found = clustered.files_read(spark, f"{scratch_dir}/{n}", ["sale_date", "store_email", "product_name"]).collect()
        assert {(r.row_count, r.file_count, r.avg_files_read) for r in found} == {(n, n, expected)}


def test_preview_of_a_batch(spark):
    star = read_star(spark, tables("odd"))
    feed = read_table(spark, tables("odd"), "sales_feed")
    got = {(r.table_name, r.member_key, r.member_brand): (r.change, r.changed_columns) for r in jobs.dimension_batch_preview(spark, tables("odd")).collect()}
    expected = {}
    for name, keys in schemas.DIM_KEYS.items():
        old = {tuple(r[k] for k in keys): r for r in star.table(name).collect()}
        for r in star_plans.build_dimension(feed, name).collect():
            key = tuple(r[k] for k in keys)
            if None in key:
                continue
            changed = [c for c in star.table(name).columns if key in old and old[key][c] != r[c]]
            if key not in old or changed:
                expected[(name, *key, None)[:3]] = ("changed" if key in old else "added", changed)
    assert got == expected and {c for c, _ in got.values()} == {"added", "changed"}
    assert pipelines.dimension_batch_preview(star, feed.limit(0)).count() == 0
