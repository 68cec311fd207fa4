"""Near-duplicate documents by word shingles: an LSH forest finds groups, full sets confirm links.

Each document becomes its set of distinct word shingles and a signature of
``VALUES`` MinHash values, one byte each.  The forest is ``TREES`` sorted orders
of the signatures, each starting at another value.  In a sorted order the
neighbours of a document are those with the longest common prefix, and how deep
a prefix must go to tell documents apart follows from how crowded the region is:
two values among unrelated texts, many among near copies of one text.  Nearby
neighbours whose signatures agree almost as often as the wanted similarity form
provisional groups.  Inside a provisional group every pair is compared on the
full shingle sets, in blocks of bounded size, so a group with any number of
copies neither meets in one task nor leaves out a link.

Signatures are random: of pairs just at the wanted similarity, about 2 in 10,000 agree too
rarely in their signatures and are missed, unless other copies link them.

Copies with equal shingle sets are folded to one before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import components_of, local_components
from starmart.llm.words import NOT_SPACE, Words, hash_words, mix, runs_of, text_slices
from starmart.session import staged

VALUES = 128  # MinHash values in a signature
TREES = 16  # sorted orders; each starts VALUES / TREES values after the one before
NEIGHBOURS = 4  # places in a sorted order over which documents are compared
SLACK = 0.12  # how far a signature may underestimate: about four standard deviations
BLOCK_SHINGLES = 1_000_000  # shingles compared at once
ROW_COST = 256  # what a document adds to a block besides its shingles

_MULTIPLIERS = (mix(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    counts = words.counts
    runs = runs_of(words.hashes, size)
    out = []
    for first, n in zip(words.first[:-1].tolist(), counts.tolist()):
        if n >= size:
            out.append(np.unique(runs[first : first + n - size + 1]))
        else:
            out.append(runs_of(words.hashes[first : first + n], n) if n else np.zeros(0, np.uint64))
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of VALUES bytes for each non-empty set."""
    full = [s for s in sets if len(s)]
    if not full:
        return np.zeros((0, VALUES), np.uint8)
    values = (np.concatenate(full) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in full])[:-1]])
    out, scratch = np.empty((len(full), VALUES), np.uint8), np.empty_like(values)
    for k, factor in enumerate(_MULTIPLIERS):
        np.multiply(values, factor, out=scratch)
        lowest = np.minimum.reduceat(scratch, starts)
        out[:, k] = mix(lowest.astype(np.uint64)) & np.uint64(255)
    return out


def _sketch(size: int):
    """Map documents to their set size, a key of the whole set and the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(hash_words(batch.column("text"), NOT_SPACE), size)
            sizes = np.array([len(s) for s in sets], np.int64)
            signatures = iter(_signatures(sets))
            keys = [int(s.sum()) - (1 << 63) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(keys, pa.int64()),
                    pa.array([next(signatures).tobytes() if n else None for n in sizes], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return run


def _neighbour_links(least: float):
    """Read one range of a sorted order; link rows that lie close together and agree."""
    wanted = int(np.ceil(least * VALUES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, trees = np.zeros(0, np.int64), np.zeros(0, np.int64)
        signatures = np.zeros((0, VALUES), np.uint8)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
            ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
            trees = np.concatenate([trees, batch.column("tree").to_numpy()])
            signatures = np.concatenate([signatures, rows])
            label = np.arange(len(ids))
            for lag in range(1, NEIGHBOURS + 1):
                close = (trees[lag:] == trees[:-lag]) & (signatures[lag:, 0] == signatures[:-lag, 0])
                at = np.flatnonzero(close)
                at = at[(signatures[at] == signatures[at + lag]).sum(axis=1) >= wanted]
                np.minimum.at(label, at + lag, at)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[label[linked]])], ["node", "key"]
            )
            ids, trees, signatures = ids[-NEIGHBOURS:], trees[-NEIGHBOURS:], signatures[-NEIGHBOURS:]

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    n = len(sets)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    out = np.zeros((n, n), np.float32)
    common = np.flatnonzero(spread > max(1, n // 8))
    place = np.full(len(spread), -1)
    place[common] = np.arange(len(common))
    for low in range(0, len(common), 1024):
        here = (place[column] >= low) & (place[column] < low + 1024)
        table = np.zeros((n, min(1024, len(common) - low)), np.float32)
        table[rows[here], place[column[here]] - low] = 1
        out += table @ table.T
    rare = (spread[column] > 1) & (place[column] < 0)
    rows, column = rows[rare], column[rare]
    by_column = np.argsort(column, kind="stable")
    holders = rows[by_column]
    first = np.searchsorted(column[by_column], np.arange(len(spread) + 1))
    bounds = np.searchsorted(rows, np.arange(n + 1))
    for i in np.flatnonzero(np.diff(bounds)):
        mine = column[bounds[i] : bounds[i + 1]]
        length = first[mine + 1] - first[mine]
        at = np.arange(length.sum()) + np.repeat(first[mine] - (np.cumsum(length) - length), length)
        out[i] += np.bincount(holders[at], minlength=n)
    return out


def _confirmed_links(percent: int):
    """Compare a block of documents on their full sets; link each to the smallest id it reaches there."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
        ids = table.column("doc_id").to_numpy()[order]
        shingles = table.column("shingles").combine_chunks()
        sets = [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in order]
        size = np.array([len(s) for s in sets], np.float64)
        both = _overlaps(sets).astype(np.float64)
        root = local_components(100 * both >= percent * (size[:, None] + size[None, :] - both))
        return pa.table({"node": ids, "key": ids[root]})

    return run


def _with_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(hash_words(batch.column("text"), NOT_SPACE), size)
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([s.tobytes() for s in sets], pa.binary())],
                [*kept, "shingles"],
            )

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Words are runs of characters other than white space, A-Z lower-cased.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest doc_id reachable by links, itself included) and
    ``kept`` (doc_id = component_id).

    A null or empty text has no shingles and is linked with nothing.  A text
    shorter than a shingle counts as one shingle.  Rows that share a doc_id are
    one document: what either links to is linked.  A row without a doc_id is
    linked with nothing, has a null component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(
        texts.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, set_key long, signature binary"),
        "sketches",
    )
    # One row stands for all copies of a set.
    full = sketches.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    copies = staged(full.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id")), "copies")
    firsts = copies.select(F.col("first_id").alias("doc_id"), "set_key", "n_shingles")
    step = VALUES // TREES
    orders = (
        full.join(firsts, ["doc_id", "set_key", "n_shingles"])
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
        .select(
            "doc_id",
            F.col("tree").cast("long").alias("tree"),
            F.concat(
                F.expr(f"substring(signature, tree * {step} + 1)"), F.expr(f"substring(signature, 1, tree * {step})")
            ).alias("signature"),
        )
    )
    neighbours = (
        orders.repartitionByRange("tree", "signature", "doc_id")
        .sortWithinPartitions("tree", "signature", "doc_id")
        .mapInArrow(_neighbour_links(percent / 100 - SLACK), "node long, key long")
    )
    groups = components_of(neighbours).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))

    members = groups.join(firsts, "doc_id")
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum(F.col("n_shingles") + ROW_COST) / BLOCK_SHINGLES).alias("blocks")
    )
    placed = staged(
        members.join(blocks, "group").select(
            "doc_id", "group", "blocks", F.expr("pmod(xxhash64(doc_id), blocks)").alias("block")
        ).distinct(),
        "members",
    )
    pairs = (
        texts.join(placed, "doc_id")
        .mapInArrow(_with_shingles(shingle_words), "doc_id long, group long, blocks long, block long, shingles binary")
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("doc_id", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles")
    )
    confirmed = pairs.groupBy("group", "low", "high").applyInArrow(_confirmed_links(percent), "node long, key long")
    components = components_of(confirmed)

    named = copies.join(components, copies.first_id == components.node, "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(named, ["set_key", "n_shingles"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
