"""Products: their versions over time, how long their stock lasts, and what they bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import parse_sale_date
from starmart.functions.text import trim_spaces
from starmart.functions.money import as_double
from starmart.operators.dedup import keep_smallest
from starmart.operators.ranking import global_rank, running_total
from starmart.operators.stats import pearson
from starmart.plans import marts
from starmart.plans.star import PRODUCT_COLUMNS
from starmart.session import staged
from starmart.sources.tables import Star

RECENT_DAYS = 90


def product_dimension_history(raw: DataFrame) -> DataFrame:
    """One row per version of a product: its columns, ``valid_from`` and ``valid_to``.

    A product's state on a date is the row that the product dimension would keep of that
    date's rows.  A version starts where the state differs from that of the product's
    date before, and ends the day before the next one starts (NULL for the latest).
    """
    cols = list(PRODUCT_COLUMNS)
    dated = raw.select(
        F.col("id").alias("_id"), parse_sale_date("sale_date").alias("valid_from"), *[f().alias(c) for c, f in PRODUCT_COLUMNS.items()]
    ).where(F.col("valid_from").isNotNull())
    keys = schemas.DIM_KEYS["dim_product"]
    states = keep_smallest(dated, [*keys, "valid_from"], ["_id", *cols], [*cols, "valid_from"])
    # After the reduction a product has one row per date at most, however well it sells.
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    state = F.struct(*cols)
    started = states.withColumn("_before", F.lag(state).over(in_time)).where(~F.col("_before").eqNullSafe(state))
    return started.select(*cols, "valid_from", F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"))


def product_stock_cover(raw: DataFrame) -> DataFrame:
    """Per product with dated sales: latest stock, units of the last 90 days and days of stock left."""
    sales = raw.select(
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("product_brand").alias("brand"),
        parse_sale_date("sale_date").alias("day"),
        "id",
        "product_quantity",
        "sale_quantity",
    ).where(F.col("day").isNotNull())
    newest = sales.agg(F.max("day")).scalar()
    latest_first = F.struct(
        (-F.unix_date("day")).alias("age"), F.col("id").isNull().alias("no_id"), "id", F.col("product_quantity").isNull().alias("no_stock"), "product_quantity"
    )
    recent = F.when(F.col("day") > F.date_sub(newest, RECENT_DAYS), F.col("sale_quantity"))
    return (
        sales.groupBy("product_name", "brand")
        .agg(F.min(latest_first).alias("latest"), F.coalesce(F.sum(recent), F.lit(0)).cast("long").alias("recent_units"))
        .select(
            "product_name",
            "brand",
            F.col("latest.product_quantity").alias("stock"),
            "recent_units",
            F.when(F.col("recent_units") > 0, F.col("latest.product_quantity") * F.lit(float(RECENT_DAYS)) / F.col("recent_units")).alias("days_left"),
        )
    )


VERSION_COLUMNS = ["category", "price", "rating", "valid_from"]


def sales_with_product_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the category, price, rating and ``valid_from`` of the product version valid on its day.

    ``history`` has rows as ``product_dimension_history`` gives them.  Names and brands match
    exactly, NULL equal to NULL.  Sales without a date or a valid version get NULLs.

    The version is looked up once for each product and day with sales, by going through
    versions and days in time order.  Sales then join on the product and the day, so a
    best-seller is spread over its days, and adaptive execution can split a busy day.
    """
    keys = ["product_name", "brand"]
    version = F.struct(*VERSION_COLUMNS, "valid_to")
    started = history.select(*keys, F.col("valid_from").alias("day"), version.alias("version"))
    sold = fact.select("product_name", F.col("product_brand").alias("brand"), F.col("sale_date").alias("day")).where("day is not null").distinct()
    in_time = Window.partitionBy(*keys).orderBy("day", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = started.unionByName(sold.withColumn("version", F.lit(None).cast(started.schema["version"].dataType)))
    seen = both.withColumn("current", F.last("version", ignorenulls=True).over(in_time)).where("version is null")
    valid = seen.where("current is not null and (current.valid_to is null or day <= current.valid_to)")
    # Staged, so that adaptive execution can split the sales of a busy day.
    days = staged(valid.select(F.col("product_name").alias("_name"), F.col("brand").alias("_brand"), "day", *[f"current.{c}" for c in VERSION_COLUMNS]), "versions")
    match = fact["product_name"].eqNullSafe(days["_name"]) & fact["product_brand"].eqNullSafe(days["_brand"]) & (fact["sale_date"] == days["day"])
    return fact.join(days, match, "left").select(*fact.columns, *VERSION_COLUMNS)


def product_abc_classes(fact: DataFrame) -> DataFrame:
    """Products by revenue with their running share of it: class A makes the first 80 %, B goes up to 95 %.

    Products are pairs of name and brand as stored; all rows count.  Shares count positive
    revenues only and are compared exactly."""
    keys = ["product_name", "product_brand"]
    revenue = fact.groupBy(*keys).agg(F.sum("sale_total_price").alias("revenue"))
    ranked = global_rank(revenue, [F.desc_nulls_last("revenue"), *[F.asc_nulls_last(c) for c in keys]], "revenue_rank")
    gained = ranked.withColumn("gain", F.when(F.col("revenue") > 0, F.col("revenue")).otherwise(0).cast("decimal(28,2)"))
    summed = running_total(gained, [F.col("revenue_rank")], "gain", "running")
    total = summed.agg(F.max("running")).scalar()
    before = F.col("running") - F.col("gain")
    part = F.when(total <= 0, "C").when(before * 5 < total * 4, "A").when(before * 20 < total * 19, "B").otherwise("C")
    return summed.select(
        *keys,
        as_double("revenue").alias("total_revenue"),
        "revenue_rank",
        F.when(total > 0, as_double("running") / as_double(total)).alias("running_share"),
        part.alias("abc_class"),
    )


DRIVERS = ("price", "weight", "rating", "reviews")


def _mean_places(values: DataFrame) -> DataFrame:
    """The mean place of each distinct ``value`` of an ``attribute`` in ascending order.

    Equal values are counted before they are put in order, so a run of ties is one row."""
    runs = values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("ties"))
    summed = running_total(runs, [F.col("attribute"), F.col("value")], "ties", "upto")
    return summed.select("attribute", "value", (F.col("upto") - (F.col("ties") - 1) / 2).alias("place"))


def product_sales_drivers(star: Star) -> DataFrame:
    """Per product attribute, the rank correlation with units sold and the number of products behind it.

    Products need matched sales with a quantity, and a value of the attribute.  Equal values
    share the mean of their places."""
    units = marts.product_key_state(star).select("product_name", F.col("product_brand").alias("brand"), "units").where("units is not null")
    attributes = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("value")) for c in DRIVERS]))
    known = star.dim_product.select("product_name", "brand", attributes.alias("a")).select("product_name", "brand", "a.*").where("value is not null")
    pairs = staged(known.join(units, ["product_name", "brand"]).select("attribute", "value", "units"), "driver-values")
    # Places run on from one attribute to the next, which a correlation within an attribute does not see.
    by_value = _mean_places(pairs)
    by_units = _mean_places(pairs.select("attribute", F.col("units").alias("value"))).select("attribute", F.col("value").alias("units"), F.col("place").alias("units_place"))
    placed = pairs.join(by_value, ["attribute", "value"]).join(by_units, ["attribute", "units"])
    found = placed.groupBy("attribute").agg(F.count(F.lit(1)).alias("product_count"), pearson("units_place", "place").alias("rank_correlation"))
    every = star.dim_product.sparkSession.createDataFrame([(c,) for c in DRIVERS], "attribute string")
    return every.join(found, "attribute", "left").select("attribute", F.coalesce("product_count", F.lit(0)).alias("product_count"), "rank_correlation")
