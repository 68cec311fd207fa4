"""Star schema to the six report marts and their building blocks.

Rules that decide the answers:

* Dimensions arrive cut to one row per key (``Star.cut``); facts match them by
  equality, so a NULL key never matches, and unmatched sales fall into one
  group whose dimension attributes are all NULL.
* Revenue is the exact decimal sum of ``sale_total_price`` as double (NULL when
  every amount is NULL); counts are fact rows, NULL amounts included; a mean is
  the decimal sum over the non-NULL amounts, rounded half up to 6 places.
* Parent totals (category, country, city and country, year) join on equal keys,
  so a NULL parent key gets NULL totals.

Plan shape: the fact is first aggregated by the join key of the dimension it
needs (per email, per product), so the join sees one row per key instead of one
per sale and a hot key is combined map-side.  Entity aggregates are then rolled
up from that additive state, and parent totals are rolled up from the entity
aggregates' decimal sums, never from rounded doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import period_label
from starmart.functions.money import as_double, mean_half_up, rollup_state, sum_state
from starmart.operators.period import difference, pct_change, with_previous
from starmart.operators.ranking import global_rank
from starmart.operators.stats import pearson
from starmart.session import run_concurrently, staged
from starmart.sources.tables import Star


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


# Fact states the reports start from: grouping keys of each.
STATE_KEYS = {
    "product": ["product_name", "product_brand"],
    "customer": ["customer_email"],
    "store": ["store_email"],
    "supplier_product": ["supplier_email", "product_name", "product_brand"],
    "month": ["year", "month"],
}
_STATE_COLUMNS = ["product_name", "product_brand", "customer_email", "store_email", "supplier_email", "year", "month"]


def _state_gid(name: str) -> int:
    """grouping_id() of a state: bit set for every state column not grouped (leftmost highest)."""
    n = len(_STATE_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_STATE_COLUMNS) if c not in STATE_KEYS[name])


def _with_calendar(fact: DataFrame) -> DataFrame:
    d = F.col("sale_date")
    return fact.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def all_fact_states(fact: DataFrame) -> DataFrame:
    """Every report's starting state in one scan of the fact: ``GROUPING SETS`` over the
    product key, each email, supplier by product and calendar month, with units and money
    state, tagged by ``_gid``.  Partial aggregation runs map-side for all sets at once."""
    sets = [STATE_KEYS[n] for n in STATE_KEYS]
    return (
        _with_calendar(fact)
        .groupingSets(sets, *_STATE_COLUMNS)
        .agg(F.grouping_id().alias("_gid"), F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price"))
    )


def added_states(one: DataFrame, other: DataFrame) -> DataFrame:
    """The states of two sets of facts together, from the states of each."""
    return one.unionByName(other).groupBy(*_STATE_COLUMNS, "_gid").agg(F.sum("units").alias("units"), *rollup_state())


def share_fact_states(star: Star) -> DataFrame:
    """Compute all fact states once, staged in the scratch folder, for the reports built from ``star``."""
    star.memo["fact_states"] = staged(all_fact_states(star.fact_sales), "fact-states")
    return star.memo["fact_states"]


def fact_state(star: Star, name: str) -> DataFrame:
    """Units and money state of the fact grouped by ``STATE_KEYS[name]`` (months: dated rows only)."""
    keys = STATE_KEYS[name]
    values = ["units", "amount_sum", "rows", "amount_n"]
    shared = star.memo.get("fact_states")
    if shared is not None:
        out = shared.where(F.col("_gid") == _state_gid(name)).select(*keys, *values)
    else:
        source = _with_calendar(star.fact_sales) if name == "month" else star.fact_sales
        out = source.groupBy(*keys).agg(F.sum("sale_quantity").alias("units"), *sum_state("sale_total_price"))
    if name == "month":
        out = out.where(F.col("year").isNotNull())
    return out


def conform(df: DataFrame, mart: str) -> DataFrame:
    """Select a mart's declared columns in declared order, cast to declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schemas.MART_CONTRACTS[mart]])


# ---------------------------------------------------------------- products


def product_key_state(star: Star) -> DataFrame:
    """Fact state per stored product key (product_name, product_brand)."""
    return fact_state(star, "product")


def _with_product(state: DataFrame, dim_product: DataFrame, cols: list[str]) -> DataFrame:
    prod = dim_product.select(
        F.col("product_name").alias("_p_name"),
        F.col("brand").alias("_p_brand"),
        *[F.col(c).alias(f"_p_{c}") for c in cols],
    )
    joined = state.join(
        prod,
        (state["product_name"] == prod["_p_name"]) & (state["product_brand"] == prod["_p_brand"]),
        "left",
    )
    return joined.select(
        *state.columns,
        F.col("_p_brand").alias("brand"),
        *[F.col(f"_p_{c}").alias(c) for c in cols],
    )


def product_groups_state(star: Star) -> DataFrame:
    """Additive state per product group (fact name, matched brand, matched category)."""
    state = _with_product(product_key_state(star), star.dim_product, ["category"])
    return state.groupBy("product_name", "brand", "category").agg(
        F.sum("units").alias("units"), *rollup_state()
    )


def product_sales(star: Star) -> DataFrame:
    """Units, revenue and sale count per (fact product_name, matched brand, matched category)."""
    g = product_groups_state(star)
    return g.select(
        "product_name",
        "brand",
        "category",
        F.col("units").cast("long").alias("total_units_sold"),
        as_double("amount_sum").alias("total_revenue"),
        F.col("rows").cast("long").alias("sales_count"),
    )


def product_ratings(star: Star) -> DataFrame:
    """Each product's stored rating and review count (no aggregation)."""
    return star.dim_product.select(
        "product_name",
        "brand",
        "category",
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("long").alias("reviews_count"),
    )


def rated_product_sales(star: Star) -> DataFrame:
    """product_sales rows with rating and reviews joined on equal name, brand and category."""
    sales = product_sales(star)
    r = product_ratings(star)
    r = r.select(*[F.col(c).alias(f"_r_{c}") for c in r.columns])
    joined = sales.join(
        r,
        (sales["product_name"] == r["_r_product_name"])
        & (sales["brand"] == r["_r_brand"])
        & (sales["category"] == r["_r_category"]),
        "left",
    )
    return joined.select(
        *sales.columns, F.col("_r_avg_rating").alias("avg_rating"), F.col("_r_reviews_count").alias("reviews_count")
    )


def category_state(star: Star) -> DataFrame:
    return product_groups_state(star).groupBy("category").agg(
        F.sum("units").alias("units"), *rollup_state()
    )


def category_sales(star: Star) -> DataFrame:
    """Revenue, units and sale count per matched product category (NULL: unmatched or uncategorised)."""
    c = category_state(star)
    return c.select(
        "category",
        as_double("amount_sum").alias("category_total_revenue"),
        F.col("units").cast("long").alias("category_total_units_sold"),
        F.col("rows").cast("long").alias("category_sales_count"),
    )


def rating_sales_correlation(star: Star) -> DataFrame:
    """One row: Pearson correlation of avg_rating and total_units_sold across product groups."""
    return rated_product_sales(star).agg(
        pearson("total_units_sold", "avg_rating").alias("rating_sales_correlation")
    )


def report_products(star: Star) -> DataFrame:
    """The product mart, ranked by units sold (ties by name, brand, category)."""
    rated = rated_product_sales(star)
    cats = category_sales(star)
    cats = cats.select(F.col("category").alias("_c_category"), *[c for c in cats.columns if c != "category"])
    detail = rated.join(cats, rated["category"] == cats["_c_category"], "left").drop("_c_category")
    ranked = global_rank(
        detail,
        [desc("total_units_sold"), asc("product_name"), asc("brand"), asc("category")],
        "product_sales_rank",
    )
    return conform(ranked, "report_products")


def _rank_from_lowest(ranked: DataFrame) -> DataFrame:
    """Add ``rating_rank_asc`` (NULL ratings first) without another sort.

    Products of one rating stand in the same order in both ranks, so the ranks differ
    by how many products are rated higher and lower.  Ratings have one decimal,
    so there are few distinct ones."""
    ratings = ranked.groupBy("avg_rating").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    higher = F.sum("n").over(Window.orderBy(desc("avg_rating")).rowsBetween(*earlier))
    lower = F.sum("n").over(Window.orderBy(F.col("avg_rating").asc_nulls_first()).rowsBetween(*earlier))
    shift = ratings.select(F.col("avg_rating").alias("_r"), (F.coalesce(lower, F.lit(0)) - F.coalesce(higher, F.lit(0))).alias("_shift"))
    return (
        ranked.join(F.broadcast(shift), ranked["avg_rating"].eqNullSafe(shift["_r"]))
        .withColumn("rating_rank_asc", F.col("rating_rank_desc") + F.col("_shift"))
        .drop("_r", "_shift")
    )


def report_quality(star: Star) -> DataFrame:
    """The quality mart: sales, rating, the global correlation and three ranks."""
    rated = staged(rated_product_sales(star), "rated-products")
    corr = rated.agg(pearson("total_units_sold", "avg_rating")).scalar()
    detail = rated.withColumn("rating_sales_correlation", corr)
    tie = [asc("product_name"), asc("brand"), asc("category")]
    detail = global_rank(detail, [desc("avg_rating"), *tie], "rating_rank_desc")
    detail = _rank_from_lowest(detail)
    detail = global_rank(detail, [desc("reviews_count"), *tie], "reviews_rank")
    return conform(detail, "report_quality")


# ---------------------------------------------------------------- customers


def _key_state(star: Star, name: str) -> DataFrame:
    return fact_state(star, name).drop("units")


def _attach(state: DataFrame, key: str, dim: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join a dimension (cut to key ``email``) onto per-key state."""
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in cols])
    joined = state.join(d, state[key] == d["_d_email"], "left")
    return joined.select(*state.columns, *[F.col(f"_d_{c}").alias(c) for c in cols])


def customer_state(star: Star) -> DataFrame:
    """Per fact customer email: money state and the matched customer's attributes."""
    state = _key_state(star, "customer")
    return _attach(state, "customer_email", star.dim_customer, ["email", "first_name", "last_name", "country"])


def _money_outputs(prefix: str, total: str, count: str, mean: str | None) -> list[Column]:
    cols = [
        as_double(f"{prefix}amount_sum").alias(total),
        F.col(f"{prefix}rows").cast("long").alias(count),
    ]
    if mean:
        cols.append(mean_half_up(f"{prefix}amount_sum", f"{prefix}amount_n").alias(mean))
    return cols


def customer_sales(star: Star) -> DataFrame:
    """Per matched customer (email, first_name, last_name, country): spent, orders, average check."""
    g = customer_state(star).groupBy("email", "first_name", "last_name", "country").agg(*rollup_state())
    return g.select(
        "email", "first_name", "last_name", "country", *_money_outputs("", "total_spent", "orders_count", "avg_check")
    )


def customer_country_sales(star: Star) -> DataFrame:
    """Per matched customer country: distinct buying fact emails, revenue, average order value."""
    g = customer_state(star).groupBy("country").agg(
        F.count("customer_email").alias("buyers"), *rollup_state()
    )
    return g.select(
        "country",
        F.col("buyers").cast("long").alias("country_unique_customers"),
        as_double("amount_sum").alias("country_total_revenue"),
        mean_half_up("amount_sum", "amount_n").alias("country_avg_order_value"),
    )


def report_customers(star: Star) -> DataFrame:
    """The customer mart, ranked by total spent (ties by email, names, country)."""
    detail = customer_sales(star)
    countries = customer_country_sales(star).withColumnRenamed("country", "_c_country")
    detail = detail.join(countries, detail["country"] == countries["_c_country"], "left").drop("_c_country")
    ranked = global_rank(
        detail,
        [desc("total_spent"), asc("email"), asc("first_name"), asc("last_name"), asc("country")],
        "customer_spending_rank",
    )
    return conform(ranked, "report_customers")


# ---------------------------------------------------------------- time


def sales_calendar(fact: DataFrame) -> DataFrame:
    """Dated fact rows with calendar year, month and a 'yyyy-MM' period label."""
    d = F.col("sale_date")
    return fact.where(d.isNotNull()).select(
        *fact.columns,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("period"),
    )


def monthly_state(star: Star) -> DataFrame:
    """Additive state per calendar (year, month) of dated sales."""
    return fact_state(star, "month")


def monthly_sales(star: Star) -> DataFrame:
    """Per month with dated sales: revenue, count, mean, units and ``period_type`` 'month'."""
    m = monthly_state(star)
    return m.select(
        "year",
        "month",
        period_label(F.col("year"), F.col("month")).alias("period"),
        *_money_outputs("", "total_revenue", "sales_count", "avg_order_value"),
        F.col("units").cast("long").alias("total_units_sold"),
        F.lit("month").alias("period_type"),
    )


def _yearly_from(monthly: DataFrame) -> DataFrame:
    y = monthly.groupBy("year").agg(*rollup_state())
    return y.select(
        "year",
        *_money_outputs("", "year_total_revenue", "year_sales_count", "year_avg_order_value"),
    )


def yearly_sales(star: Star) -> DataFrame:
    """Per year with dated sales: revenue, count and the mean over the year's rows."""
    return _yearly_from(monthly_state(star))


def report_time(star: Star) -> DataFrame:
    """The time mart: months with yearly totals and change against the previous month with sales.

    One row per calendar month, so the ordered window runs over a table bounded
    by the calendar, not by the data volume.
    """
    state = monthly_state(star)
    months = state.select(
        "year",
        "month",
        period_label(F.col("year"), F.col("month")).alias("period"),
        *_money_outputs("", "total_revenue", "sales_count", "avg_order_value"),
        F.col("units").cast("long").alias("total_units_sold"),
        F.lit("month").alias("period_type"),
    )
    years = _yearly_from(state).withColumnRenamed("year", "_y_year")
    detail = months.join(F.broadcast(years), months["year"] == years["_y_year"], "left").drop("_y_year")
    detail = with_previous(detail, "total_revenue", ["year", "month"])
    detail = detail.withColumn(
        "revenue_diff_vs_previous_period", difference("total_revenue", "previous_period_revenue")
    ).withColumn(
        "revenue_pct_diff_vs_previous_period", pct_change("total_revenue", "previous_period_revenue")
    )
    return conform(detail, "report_time")


# ---------------------------------------------------------------- stores


def store_state(star: Star) -> DataFrame:
    state = _key_state(star, "store")
    return _attach(state, "store_email", star.dim_store, ["email", "store_name", "city", "country"])


def store_sales(star: Star) -> DataFrame:
    """Per matched store (email, store_name, city, country): revenue, count, average check."""
    g = store_state(star).groupBy("email", "store_name", "city", "country").agg(*rollup_state())
    return g.select(
        "email", "store_name", "city", "country", *_money_outputs("", "total_revenue", "sales_count", "avg_check")
    )


def store_location_sales(star: Star) -> DataFrame:
    """Per matched store (city, country): revenue, count, average check."""
    g = store_state(star).groupBy("city", "country").agg(*rollup_state())
    return g.select(
        "city",
        "country",
        *_money_outputs("", "location_total_revenue", "location_sales_count", "location_avg_check"),
    )


def report_stores(star: Star) -> DataFrame:
    """The store mart, ranked by revenue (ties by email, name, city, country)."""
    detail = store_sales(star)
    loc = store_location_sales(star)
    loc = loc.select(F.col("city").alias("_l_city"), F.col("country").alias("_l_country"), *loc.columns[2:])
    detail = detail.join(
        loc, (detail["city"] == loc["_l_city"]) & (detail["country"] == loc["_l_country"]), "left"
    ).drop("_l_city", "_l_country")
    ranked = global_rank(
        detail,
        [desc("total_revenue"), asc("email"), asc("store_name"), asc("city"), asc("country")],
        "store_revenue_rank",
    )
    return conform(ranked, "report_stores")


# ---------------------------------------------------------------- suppliers

PRICE_SUM_TYPE = "decimal(38,2)"


def supplier_state(star: Star) -> DataFrame:
    """Per fact supplier email: money state, plus the sum and count of the matched
    product's price over sale rows (once per row, not weighted by quantity)."""
    by_product = _key_state(star, "supplier_product")
    priced = _with_product(by_product, star.dim_product, ["price"])
    per_supplier = priced.groupBy("supplier_email").agg(
        *rollup_state(),
        F.sum(F.col("price") * F.col("rows")).cast(PRICE_SUM_TYPE).alias("price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("rows"))).alias("price_n"),
    )
    return _attach(per_supplier, "supplier_email", star.dim_supplier, ["email", "supplier_name", "country"])


def supplier_sales(star: Star) -> DataFrame:
    """Per matched supplier (email, name, country): revenue, count and average catalogue price."""
    g = supplier_state(star).groupBy("email", "supplier_name", "country").agg(
        *rollup_state(),
        F.sum("price_sum").cast(PRICE_SUM_TYPE).alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )
    return g.select(
        "email",
        "supplier_name",
        "country",
        *_money_outputs("", "total_revenue", "sales_count", None),
        mean_half_up("price_sum", "price_n", PRICE_SUM_TYPE).alias("avg_product_price"),
    )


def supplier_country_sales(star: Star) -> DataFrame:
    """Per matched supplier country: revenue and sale count."""
    g = supplier_state(star).groupBy("country").agg(*rollup_state())
    return g.select("country", *_money_outputs("", "country_total_revenue", "country_sales_count", None))


def report_suppliers(star: Star) -> DataFrame:
    """The supplier mart, ranked by revenue (ties by email, name, country)."""
    detail = supplier_sales(star)
    countries = supplier_country_sales(star).withColumnRenamed("country", "_c_country")
    detail = detail.join(countries, detail["country"] == countries["_c_country"], "left").drop("_c_country")
    ranked = global_rank(
        detail,
        [desc("total_revenue"), asc("email"), asc("supplier_name"), asc("country")],
        "supplier_revenue_rank",
    )
    return conform(ranked, "report_suppliers")


MART_BUILDERS = {
    "report_products": report_products,
    "report_customers": report_customers,
    "report_time": report_time,
    "report_stores": report_stores,
    "report_suppliers": report_suppliers,
    "report_quality": report_quality,
}


def build_marts(star: Star) -> dict[str, DataFrame]:
    """All six marts from a star whose dimensions are cut to their keys.

    Ranks are staged while a mart is built, so the marts are built side by side."""
    return run_concurrently({name: (lambda build=build: build(star)) for name, build in MART_BUILDERS.items()})


def revenue_column(mart: str) -> str:
    return schemas.MART_REVENUE_COLUMN[mart]


__all__ = [
    "build_marts",
    "category_sales",
    "customer_country_sales",
    "customer_sales",
    "monthly_sales",
    "product_ratings",
    "product_sales",
    "rated_product_sales",
    "rating_sales_correlation",
    "report_customers",
    "report_products",
    "report_quality",
    "report_stores",
    "report_suppliers",
    "report_time",
    "sales_calendar",
    "store_location_sales",
    "store_sales",
    "supplier_country_sales",
    "supplier_sales",
    "yearly_sales",
]
