"""Recommendations against all pairs of products, with customers who bought a third of all of them."""

from __future__ import annotations

import random

import pytest

from starmart.plans.recommendations import product_recommendations


def all_pairs(rows, k):
    buyers: dict = {}
    for name, brand, email in rows:
        if None not in (name, brand, email):
            buyers.setdefault((name, brand), set()).add(email)
    out = []
    for p, own in buyers.items():
        scored = [(-len(own & b) / len(own | b), q, len(own & b)) for q, b in buyers.items() if q != p and own & b]
        out += [(*p, n + 1, *q, common, -s) for n, (s, q, common) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("heavy_buyer", [0, 3, 1000])
def test_matches_all_pairs(spark, heavy_buyer):
    rng = random.Random(heavy_buyer)
    products = [(f"product {rng.randrange(40)}", brand) for brand in ("A", "b", "É") for _ in range(60)]
    rows = [(*rng.choice(products[:90]), f"c{rng.randrange(60)}") for _ in range(260)]
    for n, reseller in enumerate(("r1", "r2", "r3")):  # each bought a third of all products, many of them as the only buyer
        rows += [(*p, reseller) for p in products[n * 20 : n * 20 + 60]]
    rows += rows[:50] + [(None, "A", "c1"), ("product 1", None, "c1"), ("product 1", "A", None)]
    fact = spark.createDataFrame(rows, "product_name string, product_brand string, customer_email string")
    got = product_recommendations(fact, heavy_buyer=heavy_buyer)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 5)


def test_empty_fact(spark):
    fact = spark.createDataFrame([], "product_name string, product_brand string, customer_email string")
    assert product_recommendations(fact).count() == 0
