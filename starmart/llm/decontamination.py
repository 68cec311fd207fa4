"""Benchmark passages in training documents, found by winnowing.

Fingerprints are the smallest ``GRAM``-word hashes of every window of as many
words as a passage must have.  Which hash is smallest depends on the window's
own words alone, so a window that occurs in both a document and a benchmark item
has the same fingerprint in both: no shared window is missed.  Windows of a
document whose fingerprint occurs in the benchmark are then compared whole, and
overlapping windows join into longer passages.

The fingerprints of the benchmark are held in memory in each task, ``INDEX_CHARS``
characters of items at a time.  A larger benchmark is searched in several such
blocks, one after the other over the same rows, so its size is not limited and the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import LETTERS_DIGITS, Words, hash_words, run_starts, runs_of, text_slices
from starmart.session import staged

GRAM = 5  # words in a fingerprint; a passage of fewer words is looked up whole
INDEX_CHARS = 64 << 20  # characters of benchmark text searched at once


def _fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest gram hash of the window that begins at each word."""
    gram = min(GRAM, window)
    grams = runs_of(words, gram)
    size = max(len(words) - window + 1, 0)
    out = grams[:size].copy()
    for k in range(1, window - gram + 1):
        np.minimum(out, grams[k : k + size], out=out)
    return out


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that occur in the sorted array ``known``, and where they are in it."""
    if not len(known) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    found = np.flatnonzero(known[at] == values)
    return found, at[found]


@dataclass
class Passages:
    """Windows of some items, all of one length."""

    length: int
    fingerprints: np.ndarray
    windows: np.ndarray  # sorted distinct hashes of whole windows
    first: np.ndarray  # owners[first[i]:first[i + 1]] are the items that hold window i
    owners: np.ndarray


def index_items(item_ids: list[str], texts: pa.Array, window: int) -> list[Passages]:
    """Index items by the length of their windows: ``window`` words, or all words of a shorter item."""
    words = hash_words(texts, LETTERS_DIGITS)
    lengths = np.minimum(words.counts, window)
    names = np.array(item_ids, object)
    out = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        starts = run_starts(words, length)
        item = np.searchsorted(words.first, starts, "right") - 1
        chosen = lengths[item] == length
        starts, item = starts[chosen], item[chosen]
        hashes = runs_of(words.hashes, length)[starts]
        order = np.argsort(hashes, kind="stable")
        windows, first = np.unique(hashes[order], return_index=True)
        fingerprints = np.unique(_fingerprints(words.hashes, length)[starts])
        out.append(Passages(length, fingerprints, windows, np.append(first, len(order)), names[item[order]]))
    return out


def find_passages(words: Words, passages: list[Passages]) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Which words lie in an occurrence of a window, and per hit text the items found in it."""
    edges = np.zeros(len(words.hashes) + 1, np.int32)
    items = []
    for group in passages:
        starts = run_starts(words, group.length)
        prints = _fingerprints(words.hashes, group.length)[starts]
        changes = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else starts
        known, _ = _among(prints[changes], group.fingerprints)
        until = np.append(changes[1:], len(prints))
        runs = until[known] - changes[known]
        likely = starts[np.arange(runs.sum()) + np.repeat(changes[known] - (np.cumsum(runs) - runs), runs)]
        whole = np.full(len(likely), 0, np.uint64)
        if len(likely):
            table = words.hashes[likely[:, None] + np.arange(group.length)]
            whole = runs_of(table.ravel(), group.length)[:: group.length]
        hit, window = _among(whole, group.windows)
        np.add.at(edges, likely[hit], 1)
        np.add.at(edges, likely[hit] + group.length, -1)
        text = np.searchsorted(words.first, likely[hit], "right") - 1
        for pair in np.unique(np.stack([text, window]), axis=1).T:
            items.append((int(pair[0]), group.owners[group.first[pair[1]] : group.first[pair[1] + 1]]))
    return np.cumsum(edges[:-1]) > 0, items


def _search(passages):
    """Add one block of the benchmark's hits to each document's positions and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = hash_words(batch.column("text"), LETTERS_DIGITS)
            hit, found = find_passages(words, passages.value)
            positions = batch.column("hit_words").to_pylist()
            items = [set(x) for x in batch.column("items").to_pylist()]
            for text, owners in found:
                items[text].update(owners)
            for text in {text for text, _ in found}:
                own = np.flatnonzero(hit[words.first[text] : words.first[text + 1]])
                positions[text] = np.union1d(positions[text], own).astype(np.int64)
            kept = {
                "n_words": pa.array(words.counts.astype(np.int64)),
                "hit_words": pa.array(positions, pa.list_(pa.int64())),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([kept.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item.  Words are runs of letters, digits and non-ASCII characters,
    A-Z lower-cased.

    ``docs`` has a ``text`` column; ``benchmark`` has ``item_id`` and ``text``.
    Returns all columns of ``docs`` in a struct column ``doc`` (so that no name
    can clash), with ``n_words``, ``hit_words`` (positions from 0, ascending) and
    ``items`` (ids of the items found, as distinct sorted strings).

    A null or empty text has no words; an item without words or without an id is
    not looked for.  Repeated rows are judged each on its own.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    chars = items.agg(F.sum(F.length("text"))).head()[0] or 0
    blocks = chars // INDEX_CHARS + 1
    out = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc") if len(docs.columns) > 1 else F.lit(None).alias("doc"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit_words"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = pc.cast(table.column("text"), pa.large_string()).combine_chunks()
        passages = spark.sparkContext.broadcast(index_items(table.column("item_id").to_pylist(), texts, window))
        out = out.mapInArrow(_search(passages), out.schema)
        if blocks > 1:
            # Executors hold the index of one block at a time.
            out = staged(out, "benchmark-hits")
            passages.unpersist()
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that hold no passage of the benchmark."""
    clean = benchmark_passages(docs, benchmark, window).where(F.size("hit_words") == 0)
    return clean.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
