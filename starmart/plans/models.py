"""Models over the star: RFM customer segments, a per-category revenue forecast.

Both fit on Spark: segments with Spark ML's distributed k-means, the forecast
with per-category least-squares aggregates, so neither pulls data to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import as_double
from starmart.plans.analytics import _dated
from starmart.plans.marts import _attach, _with_product
from starmart.sources.tables import Star


def rfm_features(star: Star) -> DataFrame:
    """Per matched customer with dated sales: recency (days before the newest sale in the
    data), frequency (sale rows) and monetary value (exact revenue as double)."""
    fact = _dated(star.fact_sales)
    per_email = fact.groupBy("customer_email").agg(
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("sale_total_price").alias("amount_sum"),
    )
    matched = _attach(per_email, "customer_email", star.dim_customer, ["email"]).where(F.col("email").isNotNull())
    newest = fact.agg(F.max("sale_date")).scalar()
    return matched.select(
        "email",
        F.datediff(newest, F.col("last_sale")).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(as_double("amount_sum"), F.lit(0.0)).alias("monetary"),
    )


def customer_segments(star: Star, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Cluster customers on standardised recency, frequency and monetary value with k-means.

    Segments are numbered 0..k-1 by their centre's monetary value, highest
    first, so the labels mean the same thing from run to run.  Columns: email,
    recency_days, frequency, monetary, segment, distance (to the segment centre
    in standardised units).
    """
    feats = rfm_features(star)
    assembled = VectorAssembler(inputCols=["recency_days", "frequency", "monetary"], outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster").fit(
        scaled
    )
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the segment centres did not settle in {max_iter} iterations")
    centres = model.clusterCenters()
    # Order segments by the monetary coordinate of their centre (the third feature).
    order = sorted(range(len(centres)), key=lambda c: -float(centres[c][2]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    centre_map = F.create_map(
        *[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))]
    )
    out = model.transform(scaled).withColumn("_f", vector_to_array("features")).withColumn("_c", centre_map[F.col("cluster")])
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "_c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.select(
        "email",
        "recency_days",
        "frequency",
        "monetary",
        relabel[F.col("cluster")].cast("int").alias("segment"),
        dist.alias("distance"),
    )


def monthly_category_revenue(star: Star) -> DataFrame:
    """Exact revenue per matched product category and calendar month with dated sales."""
    state = _dated(star.fact_sales).groupBy("product_name", "product_brand", "year", "month").agg(
        F.sum("sale_total_price").alias("amount_sum")
    )
    state = _with_product(state, star.dim_product, ["category"])
    return state.groupBy("category", "year", "month").agg(F.sum("amount_sum").alias("amount_sum")).select(
        "category", "year", "month", as_double("amount_sum").alias("revenue")
    )


def monthly_revenue_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Forecast each category's revenue for the ``horizon`` months after its last month with sales.

    The model is a least-squares linear trend in the month index, fitted per
    category with grouped regression aggregates (months without sales count
    as zero revenue, filled from the category's first to its last month).  A
    category with a single month forecasts that month's revenue.  Columns:
    category, year, month, forecast_revenue, history_months.
    """
    monthly = monthly_category_revenue(star).withColumn("t", F.col("year") * 12 + F.col("month") - 1)
    span = monthly.groupBy("category").agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    calendar = span.select("category", F.explode(F.sequence("t0", "t1")).alias("t"))
    # The NULL category (unmatched sales) is a series of its own, so the join is NULL-safe.
    history = monthly.select(F.col("category").alias("_h_category"), F.col("t").alias("_h_t"), "revenue")
    filled = calendar.join(
        history,
        calendar["category"].eqNullSafe(history["_h_category"]) & (calendar["t"] == history["_h_t"]),
        "left",
    ).select("category", "t", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    fit = filled.groupBy("category").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max("t").alias("t1"),
        F.avg("revenue").alias("mean_y"),
        F.avg(F.col("t").cast("double")).alias("mean_t"),
        F.regr_sxy("revenue", F.col("t").cast("double")).alias("sxy"),
        F.regr_sxx("revenue", F.col("t").cast("double")).alias("sxx"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_t"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).withColumn(
        "t", F.col("t1") + F.col("h")
    )
    return ahead.select(
        "category",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        (F.col("intercept") + F.col("slope") * F.col("t")).alias("forecast_revenue"),
        F.col("history_months").cast("long"),
    )


__all__ = ["customer_segments", "monthly_revenue_forecast", "rfm_features"]
