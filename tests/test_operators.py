"""Operator properties: survivor choice, global ranking and period change, against brute force."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from starmart import session
from starmart.operators.dedup import keep_smallest
from starmart.operators.period import pct_change, with_previous
from starmart.operators.ranking import global_rank, top_k, top_k_within


def py_key(v):
    return (v is None, v if v is not None else 0)


def test_keep_smallest_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]), rnd.choice(["x", "y", None, ""])) for _ in range(400)]
    df = spark.createDataFrame(data, "k string, i int, s string").repartition(7)
    got = {r.k: (r.i, r.s) for r in keep_smallest(df, ["k"], ["i", "s"]).collect()}
    want = {}
    for k, i, s in data:
        cur = want.get(k)
        if cur is None or (py_key(i), py_key(s)) < (py_key(cur[0]), py_key(cur[1])):
            want[k] = (i, s)
    assert got == want


def test_keep_smallest_ignores_row_order(spark):
    data = [("k", 1, "b"), ("k", 1, "a"), ("k", None, "a"), ("j", 2, None), ("j", 2, "z")]
    a = keep_smallest(spark.createDataFrame(data, "k string, i int, s string"), ["k"], ["i", "s"]).collect()
    b = keep_smallest(spark.createDataFrame(data[::-1], "k string, i int, s string").repartition(3), ["k"], ["i", "s"]).collect()
    assert sorted(a) == sorted(b) == sorted([("k", 1, "a"), ("j", 2, "z")])


def test_keep_smallest_with_carried_columns_and_few_rows(spark):
    df = spark.createDataFrame([("k", 1, "b"), ("k", 1, None), ("k", 1, None), (None, None, "z"), (None, 2, "y"), (None, 2, "x")], "k string, i int, s string")
    # Rows tied in the order are told apart by the other columns, NULLs first.
    assert set(keep_smallest(df, ["k"], ["i"]).collect()) == {("k", 1, None), (None, 2, "x")}
    counted = keep_smallest(df, ["k"], ["i"], rows_as="n").collect()
    assert set(counted) == {("k", 1, None, 3), (None, 2, "x", 3)}
    assert keep_smallest(df.limit(0), ["k"], ["i"]).count() == 0
    assert sorted(r.k or "" for r in keep_smallest(df.select("k"), ["k"], ["k"]).collect()) == ["", "k"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.text("ab", max_size=2)), min_size=0, max_size=60))
def test_global_rank_equals_window(spark, rows):
    data = [(i, m, s) for i, (m, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, m int, s string").repartition(5)
    order = [F.col("m").desc_nulls_last(), F.col("s").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.rk for r in global_rank(df, order, "rk").collect()}
    want = sorted(data, key=lambda r: ((r[1] is None), -(r[1] or 0), r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_top_k_and_within(spark):
    data = [(g, v) for g in ("a", "b", None) for v in (3, 1, None, 2)]
    df = spark.createDataFrame(data, "g string, v int")
    assert [r.v for r in top_k(df, [F.col("v").desc_nulls_last()], 4).collect()] == [3, 3, 3, 2]
    got = top_k_within(df, ["g"], [F.col("v").desc_nulls_last()], 2, "rk").collect()
    assert sorted((r.g or "", r.rk, r.v) for r in got) == sorted(
        (g or "", rk, v) for g in ("a", "b", None) for rk, v in ((1, 3), (2, 2))
    )


def test_previous_and_pct_change(spark):
    df = spark.createDataFrame([("x", 1, 10.0), ("x", 2, 0.0), ("x", 4, 5.0), ("y", 1, 7.0)], "g string, t int, v double")
    out = with_previous(df, "v", ["t"], ["g"], out="p").withColumn("c", pct_change("v", "p"))
    got = {(r.g, r.t): (r.p, r.c) for r in out.collect()}
    assert got == {("x", 1): (None, None), ("x", 2): (10.0, -100.0), ("x", 4): (0.0, None), ("y", 1): (None, None)}


def test_constant_ratings_have_no_correlation_or_slope(spark):
    from starmart.operators.stats import least_squares, pearson

    # 3.3 has no exact binary form, so sums over three partitions leave a tiny variance.
    df = spark.range(0, 300, 1, 3).selectExpr("cast(3.3 as double) AS rating", "cast(id % 7 as double) AS units")
    row = df.agg(pearson("units", "rating").alias("r"), *least_squares("units", "rating")).first()
    assert row.n == 300
    assert [row.r, row.slope, row.intercept, row.r2] == [None] * 4
    turned = df.agg(pearson("rating", "units").alias("r"), *least_squares("rating", "units")).first()
    assert turned.r is None and turned.r2 is None and turned.slope is not None


def test_sorted_write_uses_ranges(spark, scratch_dir):
    from starmart.sources import sinks

    df = spark.range(0, 5000).selectExpr("id % 997 AS k", "id").repartition(6)
    # Keep the range partitions apart: adaptive execution would merge such small ones.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_sorted(df, f"{scratch_dir}/ranged", ["k", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sinks.stored_in_key_order(spark, f"{scratch_dir}/ranged", ["k", "id"]).first().sorted
    files = spark.read.parquet(f"{scratch_dir}/ranged").select(F.col("_metadata.file_name")).distinct().count()
    assert files > 1


def test_components_settle_a_long_chain_in_few_rounds(spark):
    from starmart.operators.components import connected_components

    rnd = random.Random(11)
    names = [f"n{v:04d}" for v in rnd.sample(range(10000), 400)]
    # One path of 400 nodes (neighbours share a key), plus a separate pair and a lone node.
    links = [(names[i], f"k{i}") for i in range(399)] + [(names[i + 1], f"k{i}") for i in range(399)]
    links += [("p1", "kp"), ("p0", "kp")]
    nodes = spark.createDataFrame([(n,) for n in names + ["p0", "p1", "z"]], "node string")
    edges = spark.createDataFrame(links, "node string, key string")
    # Label propagation alone would need about 400 rounds for this chain.
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    want = {n: min(names) for n in names}
    want.update({"p0": "p0", "p1": "p0", "z": "z"})
    assert got == want


def test_components_match_union_find_on_random_graphs(spark):
    from starmart.operators.components import connected_components

    rnd = random.Random(5)
    names = [f"e{i:03d}" for i in range(120)]
    # Sparse random memberships, one hub key shared by a fifth of the nodes, and unlinked nodes.
    links = [(rnd.choice(names), f"k{rnd.randrange(90)}") for _ in range(110)]
    links += [(n, "hub") for n in names[::5]]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for n, k in links:
        a, b = find(n), find(first.setdefault(k, n))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame(links, "node string, key string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == want


def test_only_staged_tables_are_removed(spark):
    session.remove_staged(spark)
    other = session.fresh_path(spark, "other")
    spark.range(3).write.parquet(other)
    held = session.staged(spark.range(5), "held")
    assert held.count() == 5
    (file,) = {f.rsplit("/", 1)[0] for f in held.inputFiles()}
    assert session.path_exists(spark, file)
    assert session.remove_staged(spark) == 1
    assert not session.path_exists(spark, file) and spark.read.parquet(other).count() == 3
    assert session.remove_staged(spark) == 0


def test_a_cluster_needs_a_shared_scratch_folder():
    def root(**settings):
        return session.scratch_root(SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key.split(".")[-2], default))))

    assert root(checkpoint="hdfs://n/scratch/", master="yarn") == "hdfs://n/scratch"
    assert root(warehouse="s3a://b/w") == "s3a://b/w/_scratch"
    assert root(warehouse="file:/w") == "file:/w/_scratch"
    for local in ("file:/w", "file:///w", "/w"):
        with pytest.raises(ValueError, match="share"):
            root(warehouse=local, spark="yarn")
