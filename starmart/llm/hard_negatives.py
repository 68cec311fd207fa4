"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

The rows are packed into R-tree leaves by sort-tile-recursive order: Spark deals them out by
ranges of the label and the first component, and each task sorts and cuts its rows by one
component after the other.  The bounding box of a leaf bounds the inner product of every row
in it, coordinate by coordinate.  A search takes the leaves by falling upper bound and ends
where no leaf can hold a score that is in a wanted window and reaches the last place.

All anchors meet all rows, in blocks: a task streams one span of the leaves past one block of
anchors and returns a few rows for each of them.  The number of spans grows with the square
root of the table, so neither a span nor the number of rows returned grows as fast as it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.grid_vectors import matrix, on_grid
from starmart.operators.ranking import top_k_within
from starmart.session import staged

LEAF = 64  # rows of a leaf
TILE_VALUES = 1 << 19  # components that one task packs
ANCHORS = 4096  # anchors of a block
LONGEST = float(2**63 - 1024)  # the largest double that a bigint holds


def tile_order(x: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """Cut ``rows`` of the matrix ``x`` into leaves: sort by one axis, cut into slabs, go on with the next axis in each."""
    pages = -(-len(rows) // LEAF)
    if pages <= 1:
        return [rows]
    rows = rows[np.argsort(x[rows, axis], kind="stable")]
    last = axis == x.shape[1] - 1
    slabs = pages if last else int(np.ceil(pages ** (1 / (x.shape[1] - axis))))
    size = -(-pages // slabs) * LEAF
    cut = [rows[at : at + size] for at in range(0, len(rows), size)]
    return cut if last else [leaf for slab in cut for leaf in tile_order(x, slab, axis + 1)]


def _pack(width: int):
    """Number the leaves of one range of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            sides = np.column_stack([table.column("label").to_numpy(), matrix(table.column("x").combine_chunks(), width)])
            leaves = tile_order(sides, np.arange(len(sides)))
            packed = table.take(pa.array(np.concatenate(leaves)))
            numbers = np.repeat(np.arange(len(leaves)), [len(leaf) for leaf in leaves])
            yield from packed.append_column("leaf", pa.array(numbers, pa.int64())).to_batches()

    return run


class Places:
    """The best rows found so far for each window of one anchor: highest score first, then smallest id."""

    def __init__(self, lowest: np.ndarray, highest: np.ndarray, count: int):
        self.lowest, self.highest, self.count = lowest, highest, count
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in lowest]
        self.needed = lowest.copy()  # the score that a row needs to get a place

    def can_enter(self, best: float) -> np.ndarray:
        """For each window, whether a leaf with this upper bound may hold a row for it."""
        return np.minimum(best, self.highest) >= self.needed

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for w in np.flatnonzero(self.can_enter(scores.max(initial=-np.inf))):
            fit = (scores >= self.needed[w]) & (scores <= self.highest[w])
            if fit.any():
                s, i = np.append(self.found[w][0], scores[fit]), np.append(self.found[w][1], ids[fit])
                first = np.lexsort((i, -s))[: self.count]
                self.found[w] = s[first], i[first]
                if len(first) == self.count:
                    self.needed[w] = s[first[-1]]


def search(places: Places, anchor: np.ndarray, leaves: dict, usable: np.ndarray, keep: np.ndarray) -> None:
    """Offer the rows of some leaves to an anchor, the most promising leaves first.

    ``leaves`` holds the boxes (``low``, ``high``), where each leaf begins (``first``), the rows
    ``x`` and their ``ids``; ``usable`` marks leaves and ``keep`` rows with a fitting label."""
    up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
    most = leaves["high"] @ up + leaves["low"] @ down
    least = leaves["low"] @ up + leaves["high"] @ down
    queue = np.flatnonzero(usable & (least <= places.highest.max()))
    queue = queue[np.argsort(-most[queue], kind="stable")]
    at, step = 0, 4
    while at < len(queue) and places.can_enter(most[queue[at]]).any():
        taken = queue[at : at + step]
        rows = np.concatenate([np.arange(leaves["first"][k], leaves["first"][k + 1]) for k in taken])
        rows = rows[keep[rows]]
        places.add(leaves["x"][rows] @ anchor, leaves["ids"][rows])
        at, step = at + step, step * 2


def _search_spans(width: int, same_label: bool, count: int, percent: int):
    """Stream the rows of a span past a block of anchors, which come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: list[tuple] = []
        searched = False
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            if searched and asks.any():
                raise ValueError("anchors must come before the rows that they search")
            x, ids, labels = matrix(batch.column("x"), width), batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            for k in np.flatnonzero(asks):
                if same_label:
                    lowest, highest = np.array([-np.inf]), np.array([np.inf])
                else:
                    highest = np.array(batch.column("scores")[int(k)].as_py(), np.float64)
                    lowest = np.ceil(highest * percent / 100)
                anchors.append((ids[k], labels[k], x[k], Places(lowest, highest, count)))
            rows = np.flatnonzero(~asks)
            searched = len(rows) > 0
            if not searched or not anchors:
                continue
            x, ids, labels = x[rows], ids[rows], labels[rows]
            leaf = batch.column("leaf").to_numpy()[rows]
            first = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
            leaves = {
                "x": x, "ids": ids, "first": np.append(first, len(rows)),
                "low": np.minimum.reduceat(x, first), "high": np.maximum.reduceat(x, first),
            }
            low, high = np.minimum.reduceat(labels, first), np.maximum.reduceat(labels, first)
            for own, label, anchor, places in anchors:
                if same_label:
                    search(places, anchor, leaves, (low <= label) & (label <= high), (labels == label) & (ids != own))
                else:
                    search(places, anchor, leaves, (low != label) | (label != high), labels != label)
        found = [(own, w, i, score) for own, _, _, places in anchors for w, best in enumerate(places.found) for score, i in zip(*best)]
        own, window, ids, scores = (np.array(c) for c in zip(*found)) if found else [np.zeros(0)] * 4
        yield pa.RecordBatch.from_pydict(
            {
                "anchor_id": own.astype(np.int64),
                "place": window.astype(np.int64),
                "vec_id": ids.astype(np.int64),
                "score": np.clip(scores, -LONGEST, LONGEST).astype(np.int64),
            }
        )

    return run


def _meet(anchors: DataFrame, leaves: DataFrame, spans: int, blocks: int, search_spans) -> DataFrame:
    """Bring every block of anchors together with every span of the leaves."""
    span, block = F.pmod(F.col("tile"), F.lit(spans)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asking = anchors.select(
        "vec_id", "label", "x", "scores", F.lit(True).alias("asks"), F.lit(0).alias("tile"), F.lit(0).cast("long").alias("leaf"),
        block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(spans - 1))).alias("span"),
    )
    there = leaves.select(
        "vec_id", "label", "x", F.lit(None).cast("array<long>").alias("scores"), F.lit(False).alias("asks"), "tile", "leaf",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), span.alias("span"),
    )
    dealt = asking.unionByName(there).repartition("block", "span").sortWithinPartitions("block", "span", F.desc("asks"), "tile", "leaf")
    return dealt.groupBy("block", "span").applyInArrow(search_spans, "anchor_id long, place long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Find the rows of another label that are hardest to tell from the positives of each anchor.

    ``vectors`` has ``vec_id`` (bigint), ``embedding`` (array of numbers) and ``label`` (a whole
    number); ``is_anchor`` is a condition on its columns.  Vectors are multiplied by ``scale`` and
    rounded down, and a score is the exact inner product with the anchor (above 2^53, as a double).
    The positives of an anchor are its ``positives`` highest-scoring other rows of the same label.
    For each, the first ``negatives`` rows of another label are taken that score at most as high
    as the positive and at least ``percent`` per cent of it.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  Rows with a null id or label, a null vector or a null or non-finite
    component take no part.  Of rows that share an id, the one with the smallest label and then
    vector counts.  Narrower vectors are filled up with zeros.  Anchors without a positive, and
    positives without a negative, have no rows.
    """
    flagged = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"), is_anchor.alias("asks"))
    rows, width = on_grid(flagged.where("vec_id is not null and label is not null"), scale)
    one_each = rows.groupBy("vec_id").agg(F.min(F.struct("label", "x", F.coalesce("asks", F.lit(False)).alias("asks"))).alias("row"))
    known = staged(one_each.select("vec_id", "row.*"), "grid-vectors")
    tiles = max(1, -(-known.count() * max(width, 1) // TILE_VALUES))
    # The id parts rows of equal label and component, so that no range outgrows its task.
    ranges = known.repartitionByRange(tiles, "label", F.try_element_at("x", F.lit(1)), "vec_id")
    packed = ranges.mapInArrow(_pack(width), "vec_id long, label long, x array<long>, asks boolean, leaf long")
    leaves = staged(packed.withColumn("tile", F.spark_partition_id()), "leaves")
    anchors = known.where("asks")
    spans, blocks = int(np.ceil(tiles**0.5)), max(1, -(-anchors.count() // ANCHORS))

    near = _meet(anchors.withColumn("scores", F.lit(None).cast("array<long>")), leaves, spans, blocks, _search_spans(width, True, positives, percent))
    order = [F.desc("score"), F.col("vec_id")]
    chosen = staged(top_k_within(near, ["anchor_id"], order, positives, "number"), "positives")
    listed = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("number", "score"))).alias("places"))
    asking = anchors.join(listed, F.col("vec_id") == F.col("anchor_id")).withColumn("scores", F.col("places.score"))

    far = _meet(asking, leaves, spans, blocks, _search_spans(width, False, negatives, percent))
    best = top_k_within(far, ["anchor_id", "place"], order, negatives, "rank").select(
        "anchor_id", (F.col("place") + 1).alias("number"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    positive = chosen.select("anchor_id", "number", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return best.join(positive, ["anchor_id", "number"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
