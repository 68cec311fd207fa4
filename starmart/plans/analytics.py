"""Further sales reports over the star: per-group top-k, cross-dimension totals,
cohorts, activity, per-group period change and rating bands.

They follow the marts' rules (dimensions cut to one row per key, NULL keys
never match, unmatched sales grouped under NULL, exact decimal sums as double)
and the same plan shape: the fact is aggregated by the dimension keys it needs
before any join, so joins see one row per distinct key combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import as_double, mean_half_up, rollup_state, sum_state
from starmart.operators.period import difference, pct_change, with_previous
from starmart.operators.ranking import global_rank, top_k_within
from starmart.operators.stats import least_squares
from starmart.plans import marts
from starmart.plans.marts import _attach, _with_product, asc, desc
from starmart.sources.tables import Star


def _dated(fact: DataFrame) -> DataFrame:
    d = F.col("sale_date")
    return fact.where(d.isNotNull()).withColumn("year", F.year(d)).withColumn("month", F.month(d))


def seller_sales(star: Star) -> DataFrame:
    """Per matched seller: revenue, sale count, average check and a revenue rank."""
    state = star.fact_sales.groupBy("seller_email").agg(*sum_state("sale_total_price"))
    state = _attach(state, "seller_email", star.dim_seller, ["email", "first_name", "last_name", "country"])
    g = state.groupBy("email", "first_name", "last_name", "country").agg(*rollup_state())
    detail = g.select(
        "email",
        "first_name",
        "last_name",
        "country",
        as_double("amount_sum").alias("total_revenue"),
        F.col("rows").cast("long").alias("sales_count"),
        mean_half_up("amount_sum", "amount_n").alias("avg_check"),
    )
    return global_rank(detail, [desc("total_revenue"), asc("email")], "seller_revenue_rank")


def category_monthly_sales(star: Star) -> DataFrame:
    """Monthly revenue per matched product category, with change against the category's
    previous month with sales.  The window runs per category over at most one row per month."""
    state = (
        _dated(star.fact_sales)
        .groupBy("product_name", "product_brand", "year", "month")
        .agg(F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price"))
    )
    state = _with_product(state, star.dim_product, ["category"])
    g = state.groupBy("category", "year", "month").agg(F.sum("units").alias("units"), *rollup_state())
    g = g.select(
        "category",
        "year",
        "month",
        as_double("amount_sum").alias("total_revenue"),
        F.col("rows").cast("long").alias("sales_count"),
        F.col("units").cast("long").alias("total_units_sold"),
    )
    g = with_previous(g, "total_revenue", ["year", "month"], ["category"])
    return g.withColumn(
        "revenue_pct_diff_vs_previous_period", pct_change("total_revenue", "previous_period_revenue")
    )


def store_country_category_sales(star: Star) -> DataFrame:
    """Revenue, sale count and units by matched store country and matched product category."""
    state = star.fact_sales.groupBy("store_email", "product_name", "product_brand").agg(
        F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price")
    )
    state = _with_product(state, star.dim_product, ["category"])
    state = _attach(state, "store_email", star.dim_store, ["email", "country"])
    g = state.groupBy(F.col("country").alias("store_country"), "category").agg(
        F.sum("units").alias("units"), *rollup_state()
    )
    return g.select(
        "store_country",
        "category",
        as_double("amount_sum").alias("total_revenue"),
        F.col("rows").cast("long").alias("sales_count"),
        F.col("units").cast("long").alias("total_units_sold"),
    )


def pet_type_category_sales(star: Star) -> DataFrame:
    """Revenue, units, sale count and distinct buyers by customer pet type and product pet category."""
    state = star.fact_sales.groupBy("customer_email", "product_name", "product_brand").agg(
        F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price")
    )
    state = _with_product(state, star.dim_product, ["pet_category"])
    state = _attach(state, "customer_email", star.dim_customer, ["email", "pet_type"])
    g = state.groupBy("pet_type", "pet_category").agg(
        F.sum("units").alias("units"), *rollup_state(), F.count_distinct("customer_email").alias("buyers")
    )
    return g.select(
        "pet_type",
        "pet_category",
        as_double("amount_sum").alias("total_revenue"),
        F.col("units").cast("long").alias("total_units_sold"),
        F.col("rows").cast("long").alias("sales_count"),
        F.col("buyers").cast("long").alias("buyers"),
    )


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """The k best-selling product groups by units within each category (NULL is a category)."""
    ps = marts.product_sales(star)
    ranked = top_k_within(
        ps, ["category"], [desc("total_units_sold"), asc("product_name"), asc("brand")], k, "category_rank"
    )
    return ranked.select("category", "category_rank", "product_name", "brand", "total_units_sold", "total_revenue")


def top_customers_per_country(star: Star, k: int = 5) -> DataFrame:
    """The k biggest-spending customer groups within each country (NULL is a country)."""
    cs = marts.customer_sales(star)
    ranked = top_k_within(cs, ["country"], [desc("total_spent"), asc("email")], k, "country_rank")
    return ranked.select("country", "country_rank", "email", "first_name", "last_name", "total_spent", "orders_count")


def yearly_top_products(star: Star, k: int = 5) -> DataFrame:
    """The k best-selling product groups by units within each calendar year."""
    state = (
        _dated(star.fact_sales)
        .groupBy("year", "product_name", "product_brand")
        .agg(F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price"))
    )
    state = _with_product(state, star.dim_product, [])
    g = state.groupBy("year", "product_name", "brand").agg(F.sum("units").alias("units"), *rollup_state())
    g = g.select(
        "year",
        "product_name",
        "brand",
        F.col("units").cast("long").alias("total_units_sold"),
        as_double("amount_sum").alias("total_revenue"),
    )
    ranked = top_k_within(g, ["year"], [desc("total_units_sold"), asc("product_name"), asc("brand")], k, "year_rank")
    return ranked.select("year", "year_rank", "product_name", "brand", "total_units_sold", "total_revenue")


def _customer_months(fact: DataFrame) -> DataFrame:
    """Per (customer email, year, month) with dated sales: exact revenue, and the customer's
    first month with a dated sale.  The window is per customer over at most one row per month."""
    per_month = (
        _dated(fact)
        .groupBy("customer_email", "year", "month")
        .agg(F.sum("sale_total_price").alias("amount_sum"))
        .withColumn("ym", F.col("year") * 12 + F.col("month") - 1)
    )
    first = F.min("ym").over(Window.partitionBy("customer_email"))
    return per_month.withColumn("first_ym", first)


def customer_cohorts(star: Star) -> DataFrame:
    """Per first-purchase month (cohort) and months since it: active customers and their revenue."""
    cm = _customer_months(star.fact_sales.where(F.col("customer_email").isNotNull()))
    g = cm.groupBy("first_ym", (F.col("ym") - F.col("first_ym")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount_sum").alias("revenue")
    )
    cohort = F.format_string(
        "%04d-%02d", F.floor(F.col("first_ym") / 12).cast("int"), (F.col("first_ym") % 12 + 1).cast("int")
    )
    return g.select(
        cohort.alias("cohort"),
        F.col("months_since").cast("int"),
        F.col("active_customers").cast("long"),
        as_double("revenue").alias("revenue"),
    )


def monthly_active_customers(star: Star) -> DataFrame:
    """Per month with dated sales: distinct buying customers and how many bought for the first time."""
    cm = _customer_months(star.fact_sales)
    known = F.col("customer_email").isNotNull()
    g = cm.groupBy("year", "month").agg(
        F.count("customer_email").alias("active_customers"),
        F.count_if(known & (F.col("ym") == F.col("first_ym"))).alias("new_customers"),
    )
    return g.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("active_customers").cast("long"),
        F.col("new_customers").cast("long"),
    )


def product_category_share(star: Star) -> DataFrame:
    """Each product group's share of its category's revenue (NULL for a NULL category or zero total)."""
    ps = marts.product_sales(star)
    cs = marts.category_sales(star).select(
        F.col("category").alias("_c_category"), "category_total_revenue"
    )
    j = ps.join(cs, ps["category"] == cs["_c_category"], "left")
    share = F.when(F.col("category_total_revenue") != 0, F.col("total_revenue") / F.col("category_total_revenue"))
    return j.select(
        "product_name", "brand", "category", "total_revenue", "category_total_revenue", share.alias("revenue_share")
    )


def supplier_product_mix(star: Star) -> DataFrame:
    """Per matched supplier: distinct products and categories sold, units and revenue."""
    state = star.fact_sales.groupBy("supplier_email", "product_name", "product_brand").agg(
        F.sum("sale_quantity").alias("units"), F.sum("sale_total_price").alias("amount_sum")
    )
    state = _with_product(state, star.dim_product, ["category"]).drop("brand")
    state = _attach(state, "supplier_email", star.dim_supplier, ["email", "supplier_name"])
    product = F.when(F.col("product_name").isNotNull(), F.struct("product_name", "product_brand"))
    g = state.groupBy("email", "supplier_name").agg(
        F.count_distinct(product).alias("distinct_products"),
        F.count_distinct("category").alias("distinct_categories"),
        F.sum("units").alias("units"),
        F.sum("amount_sum").alias("amount_sum"),
    )
    return g.select(
        "email",
        "supplier_name",
        F.col("distinct_products").cast("long"),
        F.col("distinct_categories").cast("long"),
        F.col("units").cast("long").alias("total_units_sold"),
        as_double("amount_sum").alias("total_revenue"),
    )


def store_monthly_revenue_change(star: Star) -> DataFrame:
    """Monthly revenue per matched store with change against that store's previous month with sales."""
    state = (
        _dated(star.fact_sales)
        .groupBy("store_email", "year", "month")
        .agg(F.sum("sale_total_price").alias("amount_sum"))
    )
    state = _attach(state.withColumnRenamed("store_email", "_fact_store"), "_fact_store", star.dim_store, ["email"])
    g = state.groupBy(F.col("email").alias("store_email"), "year", "month").agg(
        F.sum("amount_sum").alias("amount_sum")
    )
    g = g.select(
        "store_email", F.col("year").cast("int"), F.col("month").cast("int"), as_double("amount_sum").alias("total_revenue")
    )
    g = with_previous(g, "total_revenue", ["year", "month"], ["store_email"])
    return g.withColumn(
        "revenue_diff_vs_previous_period", difference("total_revenue", "previous_period_revenue")
    )


def rating_band_sales(star: Star) -> DataFrame:
    """Units, revenue and sale count by whole-star rating band of the matched product."""
    state = marts.product_key_state(star)
    state = _with_product(state, star.dim_product, ["rating"])
    g = state.groupBy(F.floor("rating").cast("int").alias("band")).agg(
        F.count("brand").alias("products"),
        F.sum("rows").alias("rows"),
        F.sum("units").alias("units"),
        F.sum("amount_sum").alias("amount_sum"),
    )
    return g.select(
        "band",
        F.col("products").cast("long"),
        F.col("rows").cast("long").alias("sales_count"),
        F.col("units").cast("long").alias("total_units_sold"),
        as_double("amount_sum").alias("total_revenue"),
    )


def units_rating_regression(star: Star) -> DataFrame:
    """Least-squares line of units sold on rating across product groups: n, slope, intercept, r2."""
    rated = marts.rated_product_sales(star)
    return rated.agg(*least_squares(F.col("total_units_sold").cast("double"), F.col("avg_rating")))


def customer_lifetime_summary(star: Star) -> DataFrame:
    """Per matched customer with dated sales: first and last sale date, distinct active
    months, orders, total spent and average check (mean of non-NULL amounts, half up to 6
    places).  Unmatched and NULL emails form the all-NULL group, like the customer mart."""
    per_month = _dated(star.fact_sales).groupBy("customer_email", "year", "month").agg(
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"), *sum_state("sale_total_price")
    )
    state = _attach(per_month, "customer_email", star.dim_customer, ["email", "first_name", "last_name", "country"])
    g = state.groupBy("email", "first_name", "last_name", "country").agg(
        F.min("first_sale").alias("first_sale_date"),
        F.max("last_sale").alias("last_sale_date"),
        F.count_distinct(F.struct("year", "month")).alias("active_months"),
        *rollup_state(),
    )
    return g.select(
        "email",
        "first_name",
        "last_name",
        "country",
        "first_sale_date",
        "last_sale_date",
        F.col("active_months").cast("long"),
        F.col("rows").cast("long").alias("orders_count"),
        as_double("amount_sum").alias("total_spent"),
        mean_half_up("amount_sum", "amount_n").alias("avg_check"),
    )


def store_weekday_sales(star: Star) -> DataFrame:
    """Revenue, sale count and units by matched store country and ISO weekday (1 = Monday)
    of the sale date; dated rows only."""
    d = F.col("sale_date")
    state = (
        star.fact_sales.where(d.isNotNull())
        .groupBy("store_email", ((F.dayofweek(d) + 5) % 7 + 1).alias("weekday"))
        .agg(F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price"))
    )
    state = _attach(state, "store_email", star.dim_store, ["email", "country"])
    g = state.groupBy(F.col("country").alias("store_country"), "weekday").agg(
        F.sum("units").alias("units"), *rollup_state()
    )
    return g.select(
        "store_country",
        F.col("weekday").cast("int"),
        as_double("amount_sum").alias("total_revenue"),
        F.col("rows").cast("long").alias("sales_count"),
        F.col("units").cast("long").alias("total_units_sold"),
    )


def customer_repeat_rate(star: Star) -> DataFrame:
    """Per matched customer country: customers with sales, repeat customers (two or more
    sales), the repeat share, and the sales made by all and by repeat customers.

    A customer is a non-NULL fact customer email.  Sales are first counted per email
    (combined map-side, so a hot email leaves each task as one row), then the one
    row per email meets the customer dimension; an unmatched email counts under a
    NULL country.
    """
    per = (
        star.fact_sales.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = _attach(per, "customer_email", star.dim_customer, ["email", "country"])
    repeat = F.col("n") >= 2
    g = per.groupBy(F.col("country").alias("customer_country")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(repeat).alias("repeat_customers"),
        F.sum("n").alias("sales_count"),
        F.sum(F.when(repeat, F.col("n")).otherwise(0)).alias("repeat_sales_count"),
    )
    return g.select(
        "customer_country",
        F.col("customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        (F.col("repeat_customers").cast("double") / F.col("customers")).alias("repeat_customer_share"),
        F.col("sales_count").cast("long"),
        F.col("repeat_sales_count").cast("long"),
    )


def sourcing_country_flows(star: Star) -> DataFrame:
    """Revenue, sale count and units by matched supplier country and matched store country.

    Shows where the goods sold in each store country are sourced from.  The fact
    is combined per (supplier email, store email) pair before either dimension is
    joined, so each join sees one row per pair and a hot store or supplier is
    summed map-side; an unmatched email gives a NULL country.
    """
    state = star.fact_sales.groupBy("supplier_email", "store_email").agg(
        F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price")
    )
    state = _attach(state, "supplier_email", star.dim_supplier, ["email", "country"]).select(
        F.col("country").alias("supplier_country"), "store_email", "units", "amount_sum", "rows", "amount_n"
    )
    state = _attach(state, "store_email", star.dim_store, ["email", "country"])
    g = state.groupBy("supplier_country", F.col("country").alias("store_country")).agg(
        F.sum("units").alias("units"), *rollup_state()
    )
    return g.select(
        "supplier_country",
        "store_country",
        as_double("amount_sum").alias("total_revenue"),
        F.col("rows").cast("long").alias("sales_count"),
        F.col("units").cast("long").alias("total_units_sold"),
    )
