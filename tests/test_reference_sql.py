"""Every job that has a reference SQL file must return the same rows as DuckDB does over
the same tables, at two scales and on the table copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from tests.compare import SQL_DIR, assert_same_rows, duck_rows, reference_sql
from tests.conftest import tables

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
ORDERED = {"stream_top_products", "monthly_trend", "top_products", "top_customers", "top_stores", "top_suppliers",
           "top_rated_products", "top_product_units"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, name, scale):
    tdir = tables(scale)
    df = getattr(jobs, name)(spark, tdir)
    cols, expected = duck_rows(tdir, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED, columns=cols)
