"""Mix sources to target weights with a Pfair schedule.

A source with weight w (a fraction of all places) gets its documents into windows:
document j may not come before place floor(j / w) and must come before place
ceil((j + 1) / w).  Filling each place with the document whose deadline is
earliest, among those released, meets every window.  So after any number of places
each source is less than one document away from its exact share.

Shares are whole numbers, so the schedule repeats after as many places as they sum
to.  Only that cycle is worked out, once; every document then finds its place
from its number within its source, in parallel.  When a source runs out, the
others go on with their shares of what is left, as a new phase of the schedule.

Sources too small for a share of their own take turns in the places of one component: each
document is due when its source's weight has earned it, and the sources start evenly spread
over the first turn.  So each of them, too, keeps to its weight throughout.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import global_rank

SHARES = 1000  # what the shares of all sources add up to, about
BUCKETS = 1024  # parts in which the documents of one source are numbered
POWER = 0.7  # to which the size of a source is raised
OTHER = -1  # component of the sources without a share of their own


def tempered_shares(docs: DataFrame, power: float = POWER) -> tuple[dict[str | None, int], int]:
    """Shares in proportion to ``count ** power``, so that large sources don't drown small ones.

    Returns the share of each source that deserves at least one of ``SHARES``, which
    at most ``SHARES`` sources can, and the share of all other sources together.
    """
    sizes = docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("size"))
    total = sizes.agg(F.sum("size")).head()[0] or 1.0
    large = sizes.where(F.col("size") * SHARES >= total).collect()
    shares = {r["source"]: max(1, round(r["size"] * SHARES / total)) for r in large}
    return shares, max(1, SHARES - sum(shares.values()))


def cycle(shares: Mapping[int, int]) -> dict[int, list[int]]:
    """The places of each component in one round of the schedule: the earliest deadline goes first."""
    length = sum(shares.values())
    waiting = [(0, c, 0) for c in shares]  # release, component, number
    ready: list[tuple[int, int, int]] = []  # deadline, component, number
    heapq.heapify(waiting)
    places: dict[int, list[int]] = {c: [] for c in shares}
    for place in range(length):
        while waiting and waiting[0][0] <= place:
            _, c, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * length // shares[c]), c, j))
        _, c, j = heapq.heappop(ready)
        places[c].append(place)
        if j + 1 < shares[c]:
            heapq.heappush(waiting, ((j + 1) * length // shares[c], c, j + 1))
    return places


def phases(sizes: Mapping[int, int], shares: Mapping[int, int]) -> list[dict]:
    """The timetable: for each component and phase, the numbers it covers and where they go."""
    done = {c: 0 for c, n in sizes.items() if n}
    start, rows = 0, []
    while done:
        common = gcd(*(shares[c] for c in done))
        share = {c: shares[c] // common for c in done}
        length, places = sum(share.values()), cycle(share)
        ends = {}
        for c in done:
            rounds, last = divmod(sizes[c] - done[c] - 1, share[c])
            ends[c] = rounds * length + places[c][last] + 1
        end = min(ends.values())
        rounds, rest = divmod(end, length)
        for c in list(done):
            taken = rounds * share[c] + sum(p < rest for p in places[c])
            rows.append(
                {"component": c, "first": done[c], "until": done[c] + taken, "start": start, "length": length, "share": share[c], "places": places[c]}
            )
            done[c] += taken
            if done[c] == sizes[c]:
                del done[c]
        start += end
    return rows


def _taking_turns(rows: DataFrame, power: float) -> DataFrame:
    """Number the documents of small sources in the order in which their sources' weights earn them a place."""
    sources = rows.groupBy("name").agg(F.count(F.lit(1)).alias("size"))
    listed = global_rank(sources, [F.xxhash64("name"), F.col("name")], "turn")
    known = listed.select(F.col("name").alias("of"), F.pow("size", F.lit(power)).alias("weight"), "turn")
    total = listed.count()
    in_source = Window.partitionBy("name").orderBy("order", "doc.doc_id")
    due = (F.col("place") - 1 + (F.col("turn") - 0.5) / F.lit(total)) / F.col("weight")
    placed = rows.withColumn("place", F.row_number().over(in_source)).join(known, F.col("name").eqNullSafe(F.col("of")))
    ranked = global_rank(placed.select("doc", "component", due.alias("due"), "turn"), [F.col("due"), F.col("turn")], "number")
    return ranked.select("doc", "component", (F.col("number") - 1).alias("number"))


def _table(docs: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A few rows as a DataFrame."""
    text = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return docs.sparkSession.range(1).select(F.inline(text))


def mix_sources(docs: DataFrame, shares: Mapping[str | None, int], other: int = 1, power: float = POWER) -> DataFrame:
    """Give every document its place in the mix.

    ``docs`` has ``doc_id`` and ``source``.  ``shares`` has a whole number for each
    source with a weight of its own; null is a source like any other.  All
    remaining sources share ``other``, in proportion to their sizes to the ``power``.

    Returns a struct column ``doc`` with all columns of ``docs`` (so that no name can
    clash), ``position`` (from 0, each place once) and the document's window,
    ``released`` and ``deadline``: released <= position < deadline.  Every row is kept
    exactly once.  Within a source the order is pseudo-random by doc_id; rows that
    share a doc_id are interchangeable.
    """
    names = list(shares)
    known = _table(docs, [{"name": s, "known": k} for k, s in enumerate(names)], "name: string, known: int")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("source").cast("string").alias("name"),
        F.xxhash64("doc_id").alias("order"),
    )
    placed = (
        rows.join(F.broadcast(known), rows["name"].eqNullSafe(known["name"]), "left")
        .withColumn("component", F.coalesce("known", F.lit(OTHER)))
        .withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
        .select("doc", rows["name"], "component", "bucket", "order")
    )
    buckets = placed.groupBy("component", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("component").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("component", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    sizes = {r["component"]: r["rows"] for r in buckets.groupBy("component").agg(F.sum("rows").alias("rows")).collect()}
    timetable = _table(
        docs,
        phases(sizes, {OTHER: other, **{k: shares[s] for k, s in enumerate(names)}}),
        "component: int, first: bigint, until: bigint, start: bigint, length: bigint, share: bigint, places: array<int>",
    )
    in_bucket = Window.partitionBy("component", "bucket").orderBy("order", "doc.doc_id")
    numbered = (
        placed.withColumn("number", F.row_number().over(in_bucket))
        .join(offsets, ["component", "bucket"])
        .select("doc", "component", (F.col("offset") + F.col("number") - 1).alias("number"))
    )
    if OTHER in sizes:
        small = _taking_turns(placed.where(F.col("component") == OTHER), power)
        numbered = numbered.where(F.col("component") != OTHER).unionByName(small)
    # One row per component and phase: bounded by the number of shares, whatever the input.
    table = F.broadcast(timetable.withColumnRenamed("component", "of"))
    scheduled = numbered.join(
        table, (F.col("component") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("until"))
    ).withColumn("j", F.col("number") - F.col("first"))
    return scheduled.select(
        "doc",
        F.expr("start + (j div share) * length + places[cast(j % share as int)]").alias("position"),
        F.expr("start + (j * length) div share").alias("released"),
        F.expr("start + ((j + 1) * length + share - 1) div share").alias("deadline"),
    )


def in_mixed_order(docs: DataFrame, shares: Mapping[str | None, int], other: int = 1) -> DataFrame:
    """``docs`` sorted by place in the mix, with the place as ``mix_position``."""
    mixed = mix_sources(docs.drop("mix_position"), shares, other)
    ordered = mixed.repartitionByRange("position").sortWithinPartitions("position")
    return ordered.select("doc.*", F.col("position").alias("mix_position"))
