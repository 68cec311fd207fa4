"""Estimates within their stated bounds, identity clusters against union-find, k-means
assignments against the nearest centre, and the forecast against numpy least squares."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import approx, identity, marts, models
from starmart.sources.tables import Star, read_star, read_table
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(spark, request):
    return read_star(spark, tables(request.param))


def test_distinct_estimate_within_five_percent(star):
    exact = {r.country: r.country_unique_customers for r in marts.customer_country_sales(star).collect()}
    est = {r.country: r.approx_unique_customers for r in approx.approx_country_customers(star).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)


def test_quantiles_within_rank_error(star):
    from starmart.plans.enrich import sales_with_store
    groups = {}
    for r in sales_with_store(star).select("country", "sale_total_price").collect():
        if r.sale_total_price is not None:
            groups.setdefault(r.country, []).append(float(r.sale_total_price))
    for r in approx.approx_check_quantiles(star).collect():
        values = sorted(groups.get(r.store_country, []))
        if not values:
            assert r.p50 is None and r.p90 is None
            continue
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "returned value is one of the group's amounts"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters(star):
    fact = star.fact_sales
    per = {(r.product_name, r.product_brand): r.u for r in
           fact.groupBy("product_name", "product_brand").agg(F.sum("sale_quantity").alias("u")).collect()}
    total = sum(v for v in per.values() if v is not None)
    got = {(r.product_name, r.product_brand): r.est_units for r in approx.approx_top_products(star).collect()}
    for key, units in per.items():
        if units is not None and units >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        assert per[key] >= 0.005 * total
        assert abs(est - per[key]) <= 0.001 * total


def test_heavy_hitters_in_any_order(spark):
    # Each task meets thousands of rare products before, between and after the frequent ones.
    rare = [(f"p{k}", None, 1) for k in range(9000)]
    often = [("top", "b", 3), (None, None, 2), ("top", None, 1)] * 100
    returned = [("returned", "b", 500), ("returned", "b", -490), ("rare", "b", None)]
    for rows in (often + rare + returned, rare + often + returned, rare[:4500] + returned + often + rare[4500:]):
        fact = spark.createDataFrame(rows, "product_name string, product_brand string, sale_quantity int").coalesce(1)
        star = Star(fact, *[None] * 5)
        got = {(r.product_name, r.product_brand): r.est_units for r in approx.approx_top_products(star).collect()}
        assert got == {("top", "b"): 300, (None, None): 200, ("top", None): 100}
    frequent = fact.selectExpr("product_name", "product_brand", "cast(sale_quantity as long) as units").where("units > 0")
    assert frequent.mapInArrow(approx._frequent_products(50), frequent.schema).count() <= 50
    cancelled = fact.union(fact.selectExpr("product_name", "product_brand", "-sale_quantity").where("product_name like 'p%'"))
    assert approx.approx_top_products(Star(cancelled, *[None] * 5)).count() == 4
    assert approx.approx_top_products(Star(fact.limit(0), *[None] * 5)).count() == 0


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for email, first, last, postal in rows:
        if email is None:
            continue
        e = email.strip(" ").lower()
        if not e:
            continue
        parent.setdefault(e, e)
        f = first.strip(" ").lower() if first is not None else ""
        l = last.strip(" ").lower() if last is not None else ""
        p = postal.strip(" ") if postal is not None else ""
        if f and l and p:
            other = by_key.setdefault((f, l, p), e)
            a, b = find(e), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    clusters = {}
    for e in parent:
        clusters.setdefault(find(e), []).append(e)
    return {e: (min(members), len(members)) for members in clusters.values() for e in members}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_resolution_matches_union_find(spark, scale):
    feed = read_table(spark, tables(scale), "sales_feed")
    got = {r.email: (r.cluster_email, r.cluster_size) for r in identity.customer_identity_resolution(feed).collect()}
    rows = feed.select("customer_email", "customer_first_name", "customer_last_name", "customer_postal_code").collect()
    # Python lower() and Spark lower() agree on the letters in these tables.
    assert got == union_find_clusters([tuple(r) for r in rows])


def test_identity_chain_is_transitive(spark):
    # Made-up customers: a-b share one person key, b-c another, so a, b, c form one cluster.
    from starmart import schemas
    base = {n: None for n in schemas.RAW_NAMES}
    rows = []
    for email, first, last, postal in [("a@t", "Jo", "Li", "1"), ("b@t", "jo ", "LI", "1"), ("b@t", "Al", "Xu", "2"),
                                       ("c@t", "al", "xu", "2"), ("d@t", "Jo", "Li", "")]:
        r = dict(base, customer_email=email, customer_first_name=first, customer_last_name=last,
                 customer_postal_code=postal)
        rows.append(tuple(r[n] for n in schemas.RAW_NAMES))
    feed = spark.createDataFrame(rows, schemas.RAW_SALES)
    got = {r.email: (r.cluster_email, r.cluster_size) for r in identity.customer_identity_resolution(feed).collect()}
    assert got == {"a@t": ("a@t", 3), "b@t": ("a@t", 3), "c@t": ("a@t", 3), "d@t": ("d@t", 1)}


def test_segments_assign_nearest_centre(spark):
    star = read_star(spark, tables("sf0.01"))
    seg = models.customer_segments(star, k=4).collect()
    assert len({r.email for r in seg}) == len(seg)
    assert {r.segment for r in seg} == {0, 1, 2, 3}
    feats = np.array([[r.recency_days, r.frequency, r.monetary] for r in seg])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in seg])
    centres = np.array([z[labels == c].mean(axis=0) for c in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.97
    monetary_by_segment = [feats[labels == c, 2].mean() for c in range(4)]
    assert monetary_by_segment[0] == max(monetary_by_segment)


def test_forecast_matches_numpy_trend(spark):
    star = read_star(spark, tables("sf0.01"))
    hist = {}
    for r in models.monthly_category_revenue(star).collect():
        hist.setdefault(r.category, {})[r.year * 12 + r.month - 1] = r.revenue
    got = models.monthly_revenue_forecast(star, horizon=2).collect()
    assert len(got) == 2 * len(hist)
    for r in got:
        series = hist[r.category]
        t = np.arange(min(series), max(series) + 1)
        y = np.array([series.get(i, 0.0) for i in t])
        slope, intercept = np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y[0])
        when = r.year * 12 + r.month - 1
        assert when > max(series)
        assert r.forecast_revenue == pytest.approx(intercept + slope * when, rel=1e-6, abs=1e-6)
