"""Data retention: take the personal data of long inactive customers out of the star, and keep every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import staged, table_path


def active_customers(fact_sales: DataFrame, years: int = 3) -> DataFrame:
    """The distinct customer emails with a sale in the last ``years`` years, counted back from the newest sale."""
    oldest = F.add_months(fact_sales.agg(F.max("sale_date")).scalar(), -12 * years)
    return fact_sales.where(F.col("sale_date") > oldest).select("customer_email").dropna().distinct()


def apply_retention(fact_sales: DataFrame, dim_customer: DataFrame, target: str, years: int = 3) -> DataFrame:
    """Write both tables to the new folder ``target`` without the customers inactive for ``years`` years.

    Their sales stay, with a NULL ``customer_email``; their rows in ``dim_customer`` go, as do
    rows without an email.  Undated sales keep nobody.  Applied to its own result, the rule
    changes nothing.  Returns the written fact.

    The tables that were read still hold the expired emails: delete them once readers use ``target``.
    """
    # Stored, so that its size decides how it is joined and a very frequent customer can be split.
    active = staged(active_customers(fact_sales, years), "active-customers")
    known = active.select(F.col("customer_email").alias("_active"))
    kept = fact_sales.join(known, fact_sales["customer_email"] == known["_active"], "left")
    columns = [F.col("_active").alias(c) if c == "customer_email" else F.col(c) for c in fact_sales.columns]
    kept.select(*columns).write.parquet(table_path(target, "fact_sales"))
    customers = dim_customer.join(active, dim_customer["email"] == active["customer_email"], "left_semi")
    customers.write.parquet(table_path(target, "dim_customer"))
    return fact_sales.sparkSession.read.schema(fact_sales.schema).parquet(table_path(target, "fact_sales"))
