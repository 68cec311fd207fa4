"""Top-k and trend reads over the marts.

A top-k read orders the mart's detail rows by the rank's own order (measure,
then key) and keeps k rows.  Spark plans this as a per-partition top-k and a
merge, so the full ranking is never computed just to read its head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.ranking import top_k
from starmart.plans import marts
from starmart.plans.marts import asc, desc
from starmart.sources.tables import Star

def product_order():
    """The product rank order: units descending, then name, brand, category."""
    return [desc("total_units_sold"), asc("product_name"), asc("brand"), asc("category")]


def _product_detail(star: Star) -> DataFrame:
    return marts.product_sales(star)


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The k best-selling products by units, with revenue, in rank order."""
    return top_k(_product_detail(star), product_order(), k).select(
        "product_name", "brand", "total_units_sold", "total_revenue"
    )


def top_product_units(star: Star, k: int = 5) -> DataFrame:
    """The k best-selling products by units: names and units only."""
    return top_k(_product_detail(star), product_order(), k).select("product_name", "total_units_sold")


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The k customers who spent the most (the unmatched group takes part like any row)."""
    order = [desc("total_spent"), asc("email"), asc("first_name"), asc("last_name"), asc("country")]
    return top_k(marts.customer_sales(star), order, k).select(
        "first_name", "last_name", "country", "total_spent", "orders_count", "avg_check"
    )


def top_stores(star: Star, k: int = 5) -> DataFrame:
    """The k stores with the highest revenue, with location and average check."""
    order = [desc("total_revenue"), asc("email"), asc("store_name"), asc("city"), asc("country")]
    return top_k(marts.store_sales(star), order, k).select(
        "store_name", "city", "country", "total_revenue", "avg_check"
    )


def top_suppliers(star: Star, k: int = 5) -> DataFrame:
    """The k suppliers with the highest revenue, with country and average product price."""
    order = [desc("total_revenue"), asc("email"), asc("supplier_name"), asc("country")]
    return top_k(marts.supplier_sales(star), order, k).select(
        "supplier_name", "country", "total_revenue", "avg_product_price"
    )


def top_rated_products(star: Star, k: int = 10) -> DataFrame:
    """The k best-rated products with reviews, units and the global rating-sales correlation."""
    rated = marts.rated_product_sales(star)
    corr = marts.rating_sales_correlation(star).scalar()
    order = [desc("avg_rating"), asc("product_name"), asc("brand"), asc("category")]
    return top_k(rated, order, k).select(
        "product_name",
        "brand",
        "avg_rating",
        "reviews_count",
        "total_units_sold",
        corr.alias("rating_sales_correlation"),
    )


def monthly_trend(star: Star) -> DataFrame:
    """Every month with sales in time order: revenue, count and percent change."""
    return (
        marts.report_time(star)
        .orderBy("year", "month")
        .select("period", "total_revenue", "sales_count", "revenue_pct_diff_vs_previous_period")
    )


__all__ = [

    "monthly_trend",
    "top_customers",
    "top_product_units",
    "top_products",
    "top_rated_products",
    "top_stores",
    "top_suppliers",
]
