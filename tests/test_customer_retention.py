"""The retention rule by hand, and repurchase scores against counting sale days and a flat score."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import repurchase, retention
from starmart.session import fresh_path
from starmart.sources.sinks import write_counted
from starmart.sources.tables import read_table
from tests.conftest import tables


def sales(spark, rows):
    fact = spark.createDataFrame(rows, "customer_email string, sale_date date")
    fields = [F.col(f.name) if f.name in fact.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAR_SCHEMAS["fact_sales"]]
    return fact.select(*fields)


def test_inactive_customers_leave_both_tables(spark):
    # Made-up customers; the newest sale is on a leap day.
    rows = [("new@t", date(2024, 2, 29)), ("old@t", date(2021, 2, 28)), ("kept@t", date(2021, 3, 1)), ("kept@t", date(2019, 1, 1)),
            ("undated@t", None), (None, date(2024, 1, 1)), ("New@t", date(2020, 1, 1)), ("old@t", date(2021, 2, 28))]
    customers = spark.createDataFrame([(e, n) for n, e in enumerate(["new@t", "old@t", "kept@t", "kept@t", "undated@t", "never@t", None])],
                                      "email string, age int")
    target = fresh_path(spark, "retained")
    fact = retention.apply_retention(sales(spark, rows), customers, target)
    stay = {"new@t", "kept@t"}
    got = [(r.customer_email, r.sale_date) for r in fact.collect()]
    assert sorted(got, key=str) == sorted(((e if e in stay else None, d) for e, d in rows), key=str)
    left = spark.read.parquet(f"{target}/dim_customer")
    assert sorted(r.age for r in left.collect()) == [0, 2, 3]
    again = retention.apply_retention(fact, left, fresh_path(spark, "retained"))
    assert again.exceptAll(fact).count() == fact.exceptAll(again).count() == 0
    assert retention.apply_retention(fact.limit(0), left, fresh_path(spark, "retained")).count() == 0


def better(scores, bought):
    """The share of pairs of a buyer and a non-buyer in which the buyer scores higher; ties count half."""
    yes, no = scores[bought], np.sort(scores[~bought])
    return (np.searchsorted(no, yes) + np.searchsorted(no, yes, "right")).sum() / 2 / len(yes) / len(no)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repurchase_scores_rank_and_are_calibrated(spark, scale):
    fact = read_table(spark, tables(scale), "fact_sales")
    got = {r.customer_email: r for r in repurchase.repurchase_scores(fact).collect()}
    days = {}
    for r in fact.select("customer_email", "sale_date").dropna().distinct().collect():
        days.setdefault(r.customer_email, []).append(r.sale_date)
    cutoff = max(map(max, days.values())) - timedelta(90)
    before = cutoff - timedelta(90)
    assert got.keys() == {e for e, d in days.items() if min(d) <= cutoff}
    emails = sorted(got)
    bought = np.array([max(days[e]) > cutoff for e in emails])
    assert [got[e].bought_again for e in emails] == bought.tolist()
    scores = np.array([got[e].score for e in emails])
    assert ((scores >= 0) & (scores <= 1)).all()
    if min(bought.sum(), (~bought).sum()) >= 400:
        assert better(scores, bought) >= better(np.array([sum(d <= cutoff for d in days[e]) for e in emails]), bought) - 0.05
        flat = np.mean([any(before < d <= cutoff for d in ds) for ds in days.values() if min(ds) <= before])
        assert ((scores - bought) ** 2).mean() < ((flat - bought) ** 2).mean()


def test_repurchase_scores_ignore_what_comes_later(spark):
    start, rng = date(2023, 1, 1), np.random.default_rng(3)
    rows = [(f"c{c}@t", start + timedelta(int(d))) for c in range(60) for d in rng.integers(0, 500, 1 + c % 7)]
    newest = [("c0@t", start + timedelta(500))]
    early = [r for r in rows if r[1] <= start + timedelta(410)]
    one, two = (dict(repurchase.repurchase_scores(sales(spark, r + newest)).select("customer_email", "score").collect()) for r in (rows, early))
    assert one == pytest.approx(two)
    few = repurchase.repurchase_scores(sales(spark, [("a@t", start), ("b@t", start + timedelta(95)), (None, start), ("a@t", None)])).collect()
    assert [tuple(r) for r in few] == [("a@t", 0.5, False)]
    assert repurchase.repurchase_scores(sales(spark, [])).count() == 0


def test_repurchase_scores_after_an_observed_write(spark):
    write_counted(spark.range(3), fresh_path(spark, "counted"))
    start = date(2023, 1, 1)
    rows = [(f"c{c}@t", start + timedelta(days)) for c in range(8) for days in range(0, 300, 20 + 40 * (c % 4))]
    scores = repurchase.repurchase_scores(sales(spark, rows)).collect()
    assert len(scores) == 8 and len({r.score for r in scores}) > 1
