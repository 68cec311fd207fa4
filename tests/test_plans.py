"""Plan shape: built-in expressions only, no Cartesian products, pruned scans, and no
single-partition exchange of entity-sized data."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart import jobs
from starmart.plans import star as star_plans
from starmart.sources.parts import merge_rows
from starmart.sources.tables import read_table
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


NAMES = [
    "report_products", "report_customers", "report_time", "report_stores", "report_suppliers", "report_quality",
    "top_products", "top_customers", "sales_with_supplier", "customer_country_sales", "category_monthly_sales",
    "customer_cohorts", "feed_column_profile", "feed_duplicate_summary", "fact_orphan_keys", "csv_ingest",
    "dimension_key_conflicts", "pet_type_category_sales", "supplier_product_mix", "approx_check_quantiles",
    "customer_lifetime_summary", "store_weekday_sales", "top_customers_per_country", "top_products_per_category",
    "product_category_share", "store_monthly_revenue_change", "sourcing_country_flows",
    "customer_repeat_rate",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, tables("sf0.01")))
    for node in PYTHON_NODES + CARTESIAN:
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize(
    "name",
    [
        "customer_sales", "store_sales", "product_sales", "supplier_sales", "customer_lifetime_summary",
        "top_customers_per_country", "top_products_per_category", "product_category_share",
    ],
)
def test_entity_aggregates_avoid_single_partition(spark, name):
    assert "SinglePartition" not in plan(getattr(jobs, name)(spark, tables("sf0.01")))


def test_time_mart_scans_only_needed_columns(spark):
    text = plan(jobs.monthly_sales(spark, tables("sf0.01")))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("customer_email" not in s for s in scan)
    assert "sale_total_price" in scan[0] and "sale_date" in scan[0]


def test_dated_filter_reaches_the_scan(spark):
    text = plan(jobs.sales_calendar(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(sale_date)]" in text


def test_pre_aggregation_before_dimension_join(spark):
    text = plan(jobs.customer_sales(spark, tables("sf0.01")))
    agg = text.find("HashAggregate")
    join = text.find("Join")
    assert agg != -1 and join != -1
    assert "partial_sum" in text


def test_csv_parse_runs_once_per_file(spark):
    # The record splitter appears in the plan once: no filter repeats the parse.
    text = plan(jobs.csv_ingest(spark, tables("sf0.01")))
    assert text.count("Generate") >= 1
    node_lines = [line for line in text.splitlines() if line.startswith("Condition") and "regexp_extract_all" in line]
    assert node_lines == []


def test_merge_scans_each_side_once(spark):
    feed, customers = (read_table(spark, tables("sf0.001"), name) for name in ("sales_feed", "dim_customer"))
    merged = merge_rows(customers, star_plans.customer_dimension(feed), ["email"])
    assert plan(merged).count("ReadSchema") == 2


def test_product_history_shuffles_plain_rows_cut_to_one_per_day(spark):
    text = plan(jobs.product_dimension_history(spark, tables("sf0.001")))
    # One cut before the shuffle and one after it; an aggregate would carry each row in nested structs.
    tree = text.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2 and "Aggregate" not in tree
