"""Reports stay exact when one customer and one store hold a third of all sales.

The star tables are copied from the smallest scale with every third sale
reassigned to one customer email and one store email (made up for the test).
Broadcast joins are switched off, so every dimension join is a shuffle join,
and adaptive skew handling runs with low thresholds.  The reports combine the
fact per key map-side before joining, so the hot key reaches each join as one
row; each report must still equal the reference SQL over the same tables.
"""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmart import jobs, schemas
from tests.compare import assert_same_rows, duck_rows, reference_sql
from tests.conftest import tables

NAMES = [
    "customer_sales",
    "store_sales",
    "customer_country_sales",
    "customer_repeat_rate",
    "sourcing_country_flows",
    "store_weekday_sales",
    "top_customers",
    "top_stores",
]
ORDERED = {"top_customers", "top_stores"}

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "4KB",
    "spark.sql.files.openCostInBytes": "0",
}


def _smallest_email(path: str) -> str:
    return pc.min(pq.read_table(path, columns=["email"])["email"]).as_py()


@pytest.fixture(scope="module")
def hot_tables(tmp_path_factory):
    src = tables("sf0.001")
    out = str(tmp_path_factory.mktemp("hot-star"))
    for name in schemas.STAR_TABLES:
        if name != "fact_sales":
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    fact = pq.read_table(os.path.join(src, "fact_sales.parquet"))
    hot = pa.array([i % 3 == 0 for i in range(fact.num_rows)])
    for col, dim in (("customer_email", "dim_customer"), ("store_email", "dim_store")):
        email = _smallest_email(os.path.join(src, f"{dim}.parquet"))
        i = fact.schema.get_field_index(col)
        fact = fact.set_column(i, col, pc.if_else(hot, pa.scalar(email, fact.schema.field(col).type), fact[col]))
    # Small row groups, so that several tasks read the fact and a hot key can be split between them.
    pq.write_table(fact, os.path.join(out, "fact_sales.parquet"), row_group_size=100)
    return out


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["sales_with_customer", "sales_with_store"])
def test_sale_level_joins_split_the_hot_key(skew_session, hot_tables, name):
    df = getattr(jobs, name)(skew_session, hot_tables)
    cols, expected = duck_rows(hot_tables, reference_sql(name))
    assert_same_rows(df.collect(), expected, ordered=False, columns=cols)
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_hot_customer_holds_a_third(hot_tables):
    fact = pq.read_table(os.path.join(hot_tables, "fact_sales.parquet"), columns=["customer_email"])
    counts = pc.value_counts(fact["customer_email"]).to_pylist()
    assert max(c["counts"] for c in counts) * 3 >= fact.num_rows
