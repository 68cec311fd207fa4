"""Cheap estimates: distinct buyers per country, amount quantiles per store country, and
heavy-hitter products.

Quantiles come from mergeable summaries that Spark builds map-side, so the shuffle
carries one small summary per group and task instead of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.enrich import sales_with_store
from starmart.sources.tables import Star

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_country_customers(star: Star) -> DataFrame:
    """Distinct non-NULL fact customer emails per matched customer country.

    Finding an email's country takes a join, and the sales are combined to one row per
    email before it.  So a plain count is exact and costs no more than a sketch."""
    buyers = star.fact_sales.where(F.col("customer_email").isNotNull()).select("customer_email").distinct()
    customers = star.dim_customer.select("email", "country")
    return (
        buyers.join(customers, buyers["customer_email"] == customers["email"], "left")
        .groupBy("country")
        .agg(F.count("customer_email").cast("double").alias("approx_unique_customers"))
    )


def approx_check_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of sale amounts per matched store country."""
    sales = sales_with_store(star)
    q = F.percentile_approx("sale_total_price", [0.5, 0.9], accuracy)
    return sales.groupBy(F.col("country").alias("store_country")).agg(q.alias("q")).select(
        "store_country", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def _frequent_products(size: int):
    """Sum up the units of a task's rows in a table of at most ``size`` products.

    When more come in, the units of the largest one that has no place are taken off all, and
    products without units left go.  Each step takes that amount off ``size`` + 1 products, so
    no product loses more than the task's units / (``size`` + 1), in whatever order rows come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            merged = pa.concat_tables([held, rows] if held else [rows]).group_by(["product_name", "product_brand"]).aggregate([("units", "sum")])
            held = merged.rename_columns({"units_sum": "units"}).select(rows.column_names).cast(rows.schema)
            if held.num_rows > size:
                units = held["units"].to_numpy()
                left = units - np.partition(units, -size - 1)[-size - 1]
                held = held.set_column(2, "units", pa.array(left)).filter(pa.array(left > 0)).cast(rows.schema)
        if held:
            yield from held.combine_chunks().to_batches()

    return run


def approx_top_products(star: Star, share: float = 0.01) -> DataFrame:
    """Products (stored name and brand) whose units are at least ``share`` of all units.

    One pass keeps a summary of 10 / ``share`` products per task, however many products there
    are.  Every product over the share is in the merged summary with at least nine tenths of
    the units that it needs; at most 2 / ``share`` others get that far.  A second pass counts these
    few exactly, so the reported units are exact.  Returned goods (negative quantities) count
    in the second pass.  Where they cancel most sales, the summary tells nothing and all
    products are summed.  Without any quantity, there are no products to report.
    """
    fact = star.fact_sales.select("product_name", "product_brand", F.col("sale_quantity").cast("long").alias("units"))
    size = math.ceil(10 / share)
    total, sold = fact.agg(F.coalesce(F.sum("units"), F.lit(0)), F.coalesce(F.sum(F.greatest("units", F.lit(0))), F.lit(0))).first()
    least = share * total - sold / (size + 1)
    if least >= share * total / 2 > 0:
        summary = fact.where("units > 0").mapInArrow(_frequent_products(size), fact.schema)
        frequent = summary.groupBy(F.col("product_name").alias("name"), F.col("product_brand").alias("brand")).agg(F.sum("units").alias("seen"))
        # At most sold / least products, so under the size of one summary.
        frequent = F.broadcast(frequent.where(F.col("seen") >= least).select("name", "brand"))
        fact = fact.join(frequent, F.col("product_name").eqNullSafe(F.col("name")) & F.col("product_brand").eqNullSafe(F.col("brand")), "left_semi")
    return (
        fact.groupBy("product_name", "product_brand")
        .agg(F.sum("units").cast("double").alias("est_units"))
        .where(F.col("est_units") >= total * share)
    )
