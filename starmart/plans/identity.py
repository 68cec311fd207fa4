"""Customer identity resolution across the raw feed.

Emails (trimmed, lower-cased customer_email, NULL and empty excluded) are
linked when feed rows carrying them share a person key: lower-cased trimmed
first and last name and trimmed postal code, all three non-empty.  Clusters
are the connected components of these links, so linking is transitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import clean_key, trim_spaces
from starmart.operators.components import connected_components


def identity_links(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, links): the cleaned emails, and (email, person key) pairs."""
    email = clean_key("customer_email")
    first, last, postal = clean_key("customer_first_name"), clean_key("customer_last_name"), trim_spaces(
        "customer_postal_code"
    )
    rows = feed.select(email.alias("node"), first.alias("f"), last.alias("l"), postal.alias("p")).where(
        F.col("node").isNotNull() & (F.col("node") != "")
    )
    nodes = rows.select("node").distinct()
    usable = F.col("f").isNotNull() & (F.col("f") != "") & F.col("l").isNotNull() & (F.col("l") != "")
    usable = usable & F.col("p").isNotNull() & (F.col("p") != "")
    links = rows.where(usable).select("node", F.struct("f", "l", "p").alias("key")).distinct()
    return nodes, links


def customer_identity_resolution(feed: DataFrame) -> DataFrame:
    """One row per email: email, cluster_email (smallest email of its cluster) and cluster_size."""
    nodes, links = identity_links(feed)
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("email"), F.col("component").alias("cluster_email"), F.col("cluster_size").cast("long")
    )
