"""Seven hand-made feed rows with worked answers for every mart (made-up data for the test)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart import schemas
from starmart.plans import marts, reads
from starmart.plans.star import star_from_feed

COLS = ["id", "customer_email", "customer_country", "product_name", "product_brand", "product_category",
        "product_price", "product_rating", "product_reviews", "sale_date", "sale_quantity", "sale_total_price",
        "store_email", "store_city", "store_country", "supplier_email", "supplier_country"]

ROWS = [
    (1, " A@X.test ", "DE", "Leash", "Acme", "Gear", "10.00", "4.0", 10, "11/5/2021", 1, "10.00", "s1@x.test", "Paris", "FR", "p1@x.test", "US"),
    (2, "a@x.test", "FR", " Leash ", "Acme", "Toy", "99.00", "1.0", 99, "11/20/2021", 2, "10.00", "S1@X.TEST", "Paris", "FR", "p1@x.test", "US"),
    (3, "a@x.test", "DE", "Bowl", "Acme", "Gear", "4.00", "2.0", 30, "12/1/2021", 3, "0.00", "s2@x.test", "Paris", "US", "p1@x.test", "US"),
    (4, "b@x.test", "DE", "Ball", "Zed", None, "6.00", "5.0", 7, "02/03/2022", 4, "20.00", "s3@x.test", None, "US", "p2@x.test", "US"),
    (5, None, "DE", "Leash", None, "Gear", "8.00", "3.0", 1, "n/a", 1, "7.00", None, "Rome", "IT", None, "IT"),
    (6, "c@x.test", None, "Kibble", "Zed", "Food", "20.00", "4.0", 30, "3/1/2022", 5, "30.00", "s4@x.test", "Paris", "FR", "p2@x.test", "US"),
    (7, "c@x.test", None, "Kibble", "Zed", "Food", "20.00", "4.0", 30, "3/9/2022", 1, None, "s4@x.test", "Paris", "FR", "p3@x.test", None),
]


@pytest.fixture(scope="module")
def star(spark):
    full = []
    for r in ROWS:
        d = dict(zip(COLS, r))
        out = []
        for name, t in schemas.RAW_COLUMNS:
            v = d.get(name)
            if v is not None and t.typeName() == "decimal":
                v = Decimal(v)
            out.append(v)
        full.append(tuple(out))
    raw = spark.createDataFrame(full, schemas.RAW_SALES)
    return star_from_feed(raw).cut()


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_star_counts(star):
    counts = {n: star.table(n).count() for n in schemas.STAR_TABLES}
    assert counts == {"fact_sales": 7, "dim_customer": 4, "dim_seller": 1, "dim_supplier": 4, "dim_store": 5,
                      "dim_product": 5}


def test_report_products(star):
    got = rows(marts.report_products(star).orderBy("product_sales_rank"),
               ["product_name", "brand", "category", "total_units_sold", "total_revenue", "sales_count", "avg_rating",
                "category_total_revenue", "product_sales_rank"])
    assert got == [
        ("Kibble", "Zed", "Food", 6, 30.0, 2, 4.0, 30.0, 1),
        ("Ball", "Zed", None, 4, 20.0, 1, None, None, 2),
        ("Bowl", "Acme", "Gear", 3, 0.0, 1, 2.0, 20.0, 3),
        ("Leash", "Acme", "Gear", 3, 20.0, 2, 4.0, 20.0, 4),
        ("Leash", None, None, 1, 7.0, 1, None, None, 5),
    ]


def test_report_customers(star):
    got = rows(marts.report_customers(star).orderBy("customer_spending_rank"),
               ["email", "country", "total_spent", "orders_count", "avg_check", "country_unique_customers",
                "country_total_revenue", "country_avg_order_value", "customer_spending_rank"])
    assert got == [
        ("c@x.test", None, 30.0, 2, 30.0, None, None, None, 1),
        ("a@x.test", "DE", 20.0, 3, 6.666667, 2, 40.0, 10.0, 2),
        ("b@x.test", "DE", 20.0, 1, 20.0, 2, 40.0, 10.0, 3),
        (None, None, 7.0, 1, 7.0, None, None, None, 4),
    ]


def test_report_time(star):
    got = rows(marts.report_time(star).orderBy("year", "month"),
               ["period", "total_revenue", "sales_count", "avg_order_value", "year_total_revenue",
                "previous_period_revenue", "revenue_diff_vs_previous_period", "revenue_pct_diff_vs_previous_period"])
    assert got == [
        ("2021-11", 20.0, 2, 10.0, 20.0, None, None, None),
        ("2021-12", 0.0, 1, 0.0, 20.0, 20.0, -20.0, -100.0),
        ("2022-02", 20.0, 1, 20.0, 50.0, 0.0, 20.0, None),
        ("2022-03", 30.0, 2, 30.0, 50.0, 20.0, 10.0, 50.0),
    ]


def test_report_stores(star):
    got = rows(marts.report_stores(star).orderBy("store_revenue_rank"),
               ["email", "city", "country", "total_revenue", "location_total_revenue", "location_sales_count",
                "location_avg_check", "store_revenue_rank"])
    assert got == [
        ("s4@x.test", "Paris", "FR", 30.0, 50.0, 4, 16.666667, 1),
        ("s1@x.test", "Paris", "FR", 20.0, 50.0, 4, 16.666667, 2),
        ("s3@x.test", None, "US", 20.0, None, None, None, 3),
        (None, None, None, 7.0, None, None, None, 4),
        ("s2@x.test", "Paris", "US", 0.0, 0.0, 1, 0.0, 5),
    ]


def test_report_suppliers(star):
    got = rows(marts.report_suppliers(star).orderBy("supplier_revenue_rank"),
               ["email", "country", "total_revenue", "sales_count", "avg_product_price", "country_total_revenue",
                "country_sales_count", "supplier_revenue_rank"])
    assert got == [
        ("p2@x.test", "US", 50.0, 2, 13.0, 70.0, 5, 1),
        ("p1@x.test", "US", 20.0, 3, 8.0, 70.0, 5, 2),
        (None, None, 7.0, 1, None, None, None, 3),
        ("p3@x.test", None, None, 1, 20.0, None, None, 4),
    ]


def test_report_quality(star):
    got = rows(marts.report_quality(star).orderBy("rating_rank_desc"),
               ["product_name", "brand", "avg_rating", "reviews_count", "rating_rank_desc", "rating_rank_asc",
                "reviews_rank"])
    assert got == [
        ("Kibble", "Zed", 4.0, 30, 1, 4, 2),
        ("Leash", "Acme", 4.0, 10, 2, 5, 3),
        ("Bowl", "Acme", 2.0, 30, 3, 3, 1),
        ("Ball", "Zed", None, None, 4, 1, 4),
        ("Leash", None, None, None, 5, 2, 5),
    ]
    corr = {r.rating_sales_correlation for r in marts.report_quality(star).collect()}
    assert len(corr) == 1 and abs(corr.pop() - 0.5) < 1e-12


def test_top_reads_in_rank_order(star):
    assert [r.product_name for r in reads.top_product_units(star).collect()] == ["Kibble", "Ball", "Bowl", "Leash", "Leash"]
    assert [r.total_spent for r in reads.top_customers(star).collect()] == [30.0, 20.0, 20.0, 7.0]
    assert [r.period for r in reads.monthly_trend(star).collect()] == ["2021-11", "2021-12", "2022-02", "2022-03"]


def test_degenerate_correlation_is_null(spark, star):
    one = star.fact_sales.where("product_name = 'Kibble'")
    from dataclasses import replace
    assert marts.rating_sales_correlation(replace(star, fact_sales=one)).first()[0] is None
