"""Distinct buyers over any period, from stored daily summaries.

A buyer who comes on several days counts once in a period, so daily counts cannot be added
up.  Each country and day therefore stores a HyperLogLog sketch of its buyers: a summary
of at most 16 KB, of which any number can be combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import Star

SKETCH_BITS = 14  # a standard error of 0.8 %


def daily_buyers(star: Star) -> DataFrame:
    """One row per customer country and sale date: ``country``, ``day`` and ``buyers``, a sketch of the distinct emails.

    Sales without a date or a customer are left out; unmatched customers have the country NULL."""
    bought = star.fact_sales.select("customer_email", "sale_date").dropna().distinct()
    homes = star.dim_customer.select("email", "country")
    return (
        bought.join(homes, bought["customer_email"] == homes["email"], "left")
        .groupBy("country", F.col("sale_date").alias("day"))
        .agg(F.hll_sketch_agg("customer_email", SKETCH_BITS).alias("buyers"))
    )


def buyers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct buyers per country from ``first`` to ``last``, both included."""
    within = summaries.where(F.col("day").between(first, last))
    return within.groupBy("country").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_customers"))


def rolling_active_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per country and day, the estimated distinct buyers of the ``days`` days that end on it.

    Days without a buyer in that time have no row; the last day is that of the newest summary.
    The window holds one sketch per day, whatever the number of sales."""
    newest = summaries.agg(F.max("day")).scalar()
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    calendar = summaries.select("country", reached.alias("day")).where(F.col("day") <= newest).distinct()
    own = summaries.select(F.col("country").alias("_country"), F.col("day").alias("_day"), "buyers")
    placed = calendar.join(own, calendar["country"].eqNullSafe(own["_country"]) & (calendar["day"] == own["_day"]), "left")
    recent = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return placed.select("country", "day", F.hll_sketch_estimate(F.hll_union_agg("buyers").over(recent)).cast("double").alias("approx_customers"))
