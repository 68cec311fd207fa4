"""Products that share buyers: an exact top-k join of products by the similarity of their buyers.

Two products are compared through the customers who bought both.  A customer with few
products gives few pairs, and these are counted one by one.  A customer with very many
products (a reseller, a shop account) would give the square of them, so pairs that only
such heavy buyers join are not listed.  Instead:

* products with the same heavy buyers form a kind, and products of one kind and size (number
  of buyers) are equally similar to any product that shares no light buyer with them;
* so only the first few of them by name can be recommended, and they are found once for each
  kind and size, not for each product.

A product's recommendations are among these few and the products that share a light buyer
with it, which makes the result exact: every buyer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import global_rank, top_k_within
from starmart.session import staged

HEAVY_BUYER = 200  # products above which a customer's pairs are not listed


def _similarity(common, one, other):
    """Customers who bought both, as a part of those who bought either."""
    return F.col(common) / (F.col(one) + F.col(other) - F.col(common))


def product_recommendations(fact: DataFrame, k: int = 5, heavy_buyer: int = HEAVY_BUYER) -> DataFrame:
    """For each product the ``k`` products whose buyers overlap most with its own.

    Products are pairs of name and brand, buyers distinct customer emails; rows without one
    of them are left out.  Ties go to the smaller name, then brand.  ``heavy_buyer`` changes
    the cost, never the result.
    """
    parts = ["product_name", "product_brand"]
    bought = staged(fact.select(*parts, "customer_email").dropna().distinct(), "product-buyers")
    sizes = bought.groupBy(*parts).agg(F.count(F.lit(1)).alias("buyers"))
    # Numbers in the order of names: short keys, and ties need no texts.
    products = global_rank(sizes, [F.col(c) for c in parts], "product")
    heavy = bought.groupBy("customer_email").count().where(F.col("count") > heavy_buyer).select("customer_email", F.lit(True).alias("heavy"))
    sales = staged(
        bought.join(products, parts).join(heavy, "customer_email", "left").select("product", "buyers", "customer_email", F.coalesce("heavy", F.lit(False)).alias("heavy")),
        "numbered-buyers",
    )

    # A kind is named by its first product; two hashes tell the sets of heavy buyers apart.
    marks = [F.bit_xor(F.xxhash64("customer_email")).alias("m1"), F.bit_xor(F.xxhash64("customer_email", F.lit(1))).alias("m2")]
    marked = sales.where("heavy").groupBy("product", "buyers").agg(*marks)
    kinds = marked.groupBy("m1", "m2").agg(F.min("product").alias("kind"))
    kind_of = staged(marked.join(kinds, ["m1", "m2"]).select("product", "buyers", "kind"), "kinds")
    members = sales.where("heavy").join(kind_of.select("kind").distinct(), F.col("product") == F.col("kind")).select("kind", "customer_email")
    shared = staged(
        members.join(members.withColumnRenamed("kind", "other_kind"), "customer_email").groupBy("kind", "other_kind").agg(F.count(F.lit(1)).alias("heavy_common")),
        "kind-overlaps",
    )

    # One more than k of each, because a product is not recommended for itself.
    first = top_k_within(kind_of, ["kind", "buyers"], [F.col("product")], k + 1, "n").select(
        F.col("kind").alias("other_kind"), F.col("buyers").alias("other_buyers"), F.col("product").alias("other")
    )
    groups = kind_of.select("kind", "buyers").distinct().join(shared, "kind").join(first, "other_kind")
    best = [F.desc("similarity"), F.col("other")]
    listed = top_k_within(groups.withColumn("similarity", _similarity("heavy_common", "buyers", "other_buyers")), ["kind", "buyers"], best, k + 1, "n")
    through_heavy = kind_of.join(listed.drop("n", "similarity", "other_kind"), ["kind", "buyers"]).where(F.col("product") != F.col("other"))

    light = sales.where(~F.col("heavy")).select("customer_email", "product")
    pairs = light.join(light.withColumnRenamed("product", "other"), "customer_email").where(F.col("product") < F.col("other"))
    counted = staged(pairs.groupBy("product", "other").agg(F.count(F.lit(1)).alias("common")), "common-buyers")
    both_ways = counted.unionByName(counted.select(F.col("other").alias("product"), F.col("product").alias("other"), "common"))
    about = products.select("product", "buyers").join(kind_of.select("product", "kind"), "product", "left")
    through_light = (
        both_ways.join(about, "product")
        .join(about.select(F.col("product").alias("other"), F.col("buyers").alias("other_buyers"), F.col("kind").alias("other_kind")), "other")
        .join(shared, ["kind", "other_kind"], "left")
        .withColumn("common", F.col("common") + F.coalesce("heavy_common", F.lit(0)))
    )

    columns = ["product", "buyers", "other", "other_buyers", "common"]
    found = through_light.select(*columns).unionByName(through_heavy.withColumnRenamed("heavy_common", "common").select(*columns))
    # A pair found both ways has its full count from the light side.
    whole = found.groupBy("product", "buyers", "other", "other_buyers").agg(F.max("common").alias("common"))
    top = top_k_within(whole.withColumn("similarity", _similarity("common", "buyers", "other_buyers")), ["product"], best, k, "recommendation_rank")
    names = products.select("product", *parts)
    others = products.select(F.col("product").alias("other"), F.col("product_name").alias("recommended_name"), F.col("product_brand").alias("recommended_brand"))
    return top.join(names, "product").join(others, "other").select(
        *parts, "recommendation_rank", "recommended_name", "recommended_brand", F.col("common").alias("common_buyers"), "similarity"
    )
