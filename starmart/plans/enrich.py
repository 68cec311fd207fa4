"""Row-level enrichment: each sale with attributes of the dimension rows it references.

These joins keep one row per fact row.  The dimension side is cut to one row
per key, so a left join never multiplies sales; a NULL key never matches.  The
join strategy is left to Spark: a dimension small enough by its statistics is
broadcast, a large one is joined by shuffle, and adaptive execution splits a
hot key (such as the web shop's email) on the fact side.  It only does so when
both sides come straight from a shuffle for the join, so the cut dimension is
staged first instead of being joined right after the aggregation that cut it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import staged
from starmart.sources.tables import Star

FACT_COLUMNS = [
    "sale_date",
    "customer_email",
    "seller_email",
    "product_name",
    "product_brand",
    "store_email",
    "supplier_email",
    "sale_quantity",
    "sale_total_price",
]


def _join_email(fact: DataFrame, key: str, dim: DataFrame, cols: list[str], tag: str) -> DataFrame:
    d = staged(dim.select(*[F.col(c).alias(f"_{tag}_{c}") for c in cols]), "dimension")
    j = fact.join(d, fact[key] == d[f"_{tag}_email"], "left")
    return j.select(*fact.columns, *[F.col(f"_{tag}_{c}").alias(c) for c in cols])


def _join_product(fact: DataFrame, dim: DataFrame, cols: list[str]) -> DataFrame:
    d = dim.select(
        F.col("product_name").alias("_p_product_name"),
        F.col("brand").alias("_p_key_brand"),
        *[F.col(c).alias(f"_p_{c}") for c in cols],
    )
    d = staged(d, "dimension")
    j = fact.join(
        d,
        (fact["product_name"] == d["_p_product_name"]) & (fact["product_brand"] == d["_p_key_brand"]),
        "left",
    )
    return j.select(*fact.columns, *[F.col(f"_p_{c}").alias(c) for c in cols])


def sales_with_product(star: Star) -> DataFrame:
    """Each sale with the matched product's brand, category, price, rating and reviews."""
    fact = star.fact_sales.select(*FACT_COLUMNS)
    return _join_product(fact, star.dim_product, ["brand", "category", "price", "rating", "reviews"])


def sales_with_customer(star: Star) -> DataFrame:
    """Each sale with the matched customer's email, first_name, last_name and country."""
    fact = star.fact_sales.select(*FACT_COLUMNS)
    return _join_email(
        fact, "customer_email", star.dim_customer, ["email", "first_name", "last_name", "country"], "c"
    )


def sales_with_store(star: Star) -> DataFrame:
    """Each sale with the matched store's email, store_name, city and country."""
    fact = star.fact_sales.select(*FACT_COLUMNS)
    return _join_email(fact, "store_email", star.dim_store, ["email", "store_name", "city", "country"], "s")


def sales_with_supplier(star: Star) -> DataFrame:
    """Each sale with the matched product's price, then the matched supplier's email, name, country."""
    fact = star.fact_sales.select(*FACT_COLUMNS)
    priced = _join_product(fact, star.dim_product, ["price"])
    return _join_email(
        priced, "supplier_email", star.dim_supplier, ["email", "supplier_name", "country"], "u"
    )
