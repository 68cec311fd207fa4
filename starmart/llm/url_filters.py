"""Filter captured urls by a dated list, as it stood when each page was fetched.

An entry of the list sets a rule, for a host with its subdomains or for a path
prefix, to ``block`` or ``allow`` from a date on.  Entries become validity intervals,
each ending where the rule's next change begins.  Every capture is joined to the
intervals of its own possible rules that hold its fetch date, and the longest
rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import staged


def _host(url: Column) -> Column:
    """The host in lower case, without user, port or a final dot."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), r"\.?(:[0-9]*)?$", ""))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``rule``, ``action``, ``since`` and ``until`` (exclusive, null while it still holds).

    ``entries`` has ``rule``, ``action`` and ``listed_on``.  Entries that repeat an
    action change nothing; of two actions on one date, ``block`` stands.  Entries with
    a null are left out.
    """
    daily = (
        entries.where("rule is not null and action is not null and listed_on is not null")
        .groupBy(F.regexp_replace(F.lower("rule"), "/$", "").alias("rule"), F.col("listed_on").cast("date").alias("since"))
        .agg(F.max(F.col("action") == "block").alias("blocks"))
    )
    in_time = Window.partitionBy("rule").orderBy("since")
    changes = daily.withColumn("before", F.lag("blocks").over(in_time)).where("before is null or before != blocks")
    return changes.select("rule", "blocks", "since", F.lead("since").over(in_time).alias("until"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the entries active when it was fetched.

    ``captures`` has ``url`` and ``fetched_on`` (date); a rule is a host such as
    ``example.org``, which covers its subdomains, or a host with the beginning of a
    path, ``example.org/shop``, which covers that host's whole path segments.

    Returns all columns of ``captures`` (one named like a result is replaced), with
    ``blocked``, ``rule`` (the deciding one, else null) and ``listed_on`` (since when it
    holds).  A capture without a url or a date, or with a url that has no host, is
    not blocked.  Repeated rows are all kept.
    """
    # Staged, so that adaptive execution can split the captures of a busy host.
    rules = staged(validity_intervals(entries), "url-rules")
    shape = rules.agg(
        F.max(F.size(F.split("rule", "/"))).alias("depth"), F.min(F.size(F.split(F.split("rule", "/")[0], r"\."))).alias("labels")
    ).head()
    depth, fewest = shape["depth"] or 1, shape["labels"] or 1
    results = ["blocked", "rule", "listed_on"]
    kept = captures.drop(*results)
    # Captures of one url on one day are judged once, however many there are.
    distinct = kept.select("url", F.col("fetched_on").cast("date").alias("day")).where("url is not null and day is not null").distinct()
    labels, segments = F.split(_host(F.col("url")), r"\."), F.split(F.lower(_path(F.col("url"))), "/")
    parts = distinct.select("url", "day", labels.alias("labels"), F.slice(segments, 1, max(depth - 1, 1)).alias("segments"))
    # No top-level domain of all captures is looked up, unless there is a rule for one.
    last = f"size(labels) - {fewest - 1}"
    hosts = F.expr(f"transform(if({last} < 1, array(), sequence(1, {last})), i -> array_join(slice(labels, i, size(labels)), '.'))")
    paths = F.expr(
        "transform(sequence(1, size(segments)), i -> concat(array_join(labels, '.'), '/', array_join(slice(segments, 1, i), '/')))"
    )
    candidates = parts.select("url", "day", F.explode(F.array_distinct(F.concat(hosts, paths) if depth > 1 else hosts)).alias("rule"))
    active = candidates.join(rules, "rule").where("since <= day and (until is null or day < until)")
    verdicts = active.groupBy("url", "day").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "blocks", "since")).alias("best")
    )
    judged = kept.alias("c").join(
        verdicts.alias("v"), (F.col("c.url") == F.col("v.url")) & (F.col("c.fetched_on").cast("date") == F.col("v.day")), "left"
    )
    return judged.select(
        "c.*",
        F.coalesce("v.best.blocks", F.lit(False)).alias("blocked"),
        F.col("v.best.rule").alias("rule"),
        F.col("v.best.since").alias("listed_on"),
    )
