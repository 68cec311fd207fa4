"""Near-duplicate embeddings: an inverted multi-index finds neighbours, exact cosines confirm links.

Unit vectors are cut in two halves, and each half has its own codebook; the
pairs of codewords are the cells of a product grid.  Every vector lies in the
cell of its nearest codewords and also visits cells around it.  To move a half
into another codeword's cell, a neighbour must cross the plane midway between
the two codewords, so the distance to that plane tells how likely the cell is to
hold neighbours.  The cells are visited by growing sum of the squared distances
of both halves (the multi-sequence order).

How far the visits go follows from the data: some vectors are compared with all
others first, and the distance at which a neighbour's cell comes up is known for each
link found.  The visits reach far enough for the wanted share of these links.

Equal vectors are compared once and counted.  Each cell is compared in blocks of
bounded size, as matrix products in double precision.  A task returns one row per
vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import components_of, local_components
from starmart.session import staged

SAMPLE = 20_000  # vectors that the codebooks are fitted to, at most
SAMPLE_VALUES = 5_000_000  # and components of them all together
CELL_VECTORS = 1024  # vectors per cell aimed at; sets the size of the codebooks
CROSSING = 3.0  # standard deviations of a neighbour's displacement, equal in all directions, that visits cover at least
ASKED = 512  # vectors that are compared with all others to learn how far to go
RECALL = 0.99  # part of their links that visits must find
STEPS = 64  # steps of the distance to a cell, relative to that at which every link is found
BLOCK = 2048  # vectors of a cell compared at once


def _fit_codebook(points: np.ndarray, size: int, steps: int = 20) -> np.ndarray:
    """K-means centres of the points, started from evenly spaced ones."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(steps):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        held = np.bincount(nearest, minlength=size)
        for d in range(points.shape[1]):
            sums = np.bincount(nearest, points[:, d], minlength=size)
            centres[held > 0, d] = sums[held > 0] / held[held > 0]
    return np.unique(centres, axis=0)


def _planes(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row, and the squared distances to the planes that separate it from all others."""
    away = (half**2).sum(1)[:, None] - 2 * half @ centres.T + (centres**2).sum(1)
    nearest = away.argmin(1)
    size = (centres**2).sum(1)
    between = np.sqrt(np.maximum(size[:, None] + size - 2 * centres @ centres.T, 1e-30))
    return nearest, ((away - away.min(1)[:, None]) / (2 * between[nearest])) ** 2


def visited_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Row indexes and cells visited; the first ``len(vectors)`` entries are the vectors' own cells."""
    cut = vectors.shape[1] // 2
    planes = [_planes(half, book)[1] for half, book in zip((vectors[:, :cut], vectors[:, cut:]), books)]
    one, two = (p.argsort(axis=1, kind="stable") for p in planes)
    far_one, far_two = (np.take_along_axis(p, order, 1) for p, order in zip(planes, (one, two)))
    rows, cells = [], []
    for a in range(one.shape[1]):
        if not (far_one[:, a] <= reach**2).any():
            break
        for b in range(two.shape[1]):
            at = np.flatnonzero(far_one[:, a] + far_two[:, b] <= reach**2)
            if not len(at):
                break
            rows.append(at)
            cells.append(one[at, a] * len(books[1]) + two[at, b])
    return np.concatenate(rows), np.concatenate(cells)


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Stored vectors as rows, filled up with zeros to ``width``."""
    units = [np.frombuffer(u, np.float64) for u in column.to_pylist()]
    out = np.zeros((len(units), width or max(map(len, units), default=0)))
    for row, unit in zip(out, units):
        row[: len(unit)] = unit
    return out


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one; drop those that have no direction."""
    for batch in batches:
        ids, units = [], []
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            if not values.is_valid or not len(values.values) or values.values.null_count:
                continue
            vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(vector).max()
            if largest > 0 and np.isfinite(largest):
                vector = vector / largest + 0.0
                ids.append(vec_id)
                units.append((vector / np.sqrt(vector @ vector)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``BLOCK`` vectors, fewer if they are very wide."""
    size = max(1, min(BLOCK, (1 << 23) // width))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def needed_reach(one: np.ndarray, other: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each pair of rows, how far the one in the earlier cell must go to visit the cell of the other."""
    cut = one.shape[1] // 2
    cell, far = np.zeros((2, len(one)), np.int64), np.zeros((2, len(one)))
    for part, book in zip((slice(None, cut), slice(cut, None)), books):
        (near_one, planes_one), (near_other, planes_other) = _planes(one[:, part], book), _planes(other[:, part], book)
        row = np.arange(len(one))
        cell = cell * len(book) + np.stack([near_one, near_other])
        far += np.stack([planes_one[row, near_other], planes_other[row, near_one]])
    return np.sqrt(np.where(cell[0] <= cell[1], far[0], far[1]))


def _reach_needed(asked: pa.Table, books: tuple[np.ndarray, np.ndarray], least: float, width: int):
    """Count the links of the asked vectors by the step of the reach that finds them."""
    queries = _matrix(asked.column("unit").combine_chunks(), width)
    query_ids, query_widths = asked.column("vec_id").to_numpy(), np.array([len(u) for u in asked.column("unit").to_pylist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros(STEPS + 1, np.int64)
        for batch in _slices(batches, width):
            units = _matrix(batch.column("unit"), width)
            linked = queries @ units.T >= least
            linked &= query_ids[:, None] != batch.column("vec_id").to_numpy()
            linked &= query_widths[:, None] == np.array([len(u) for u in batch.column("unit").to_pylist()])
            q, v = np.nonzero(linked)
            for at in range(0, len(q), BLOCK):
                # Two unit vectors are at most this far apart, and no plane between them is farther.
                far = needed_reach(queries[q[at : at + BLOCK]], units[v[at : at + BLOCK]], books) / np.sqrt(2 - 2 * least)
                steps += np.bincount(np.minimum(np.ceil(far * STEPS), STEPS).astype(int), minlength=STEPS + 1)
        yield pa.RecordBatch.from_pydict({"step": np.arange(STEPS + 1), "links": steps})

    return run


def _place(books: tuple[np.ndarray, np.ndarray], reach: float, width: int):
    """Give each vector its own cell and the later cells that it visits.  Vectors of different width have different cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, width):
            rows, cells = visited_cells(_matrix(batch.column("unit"), width), books, reach)
            own = np.arange(len(rows)) < batch.num_rows
            home = cells[: batch.num_rows]
            # Of two neighbours in different cells, the one in the earlier cell visits the other.
            keep = own | (cells > home[rows])
            rows, cells = rows[keep], cells[keep]
            widths = np.array([len(u) // 8 for u in batch.column("unit").to_pylist()], np.int64)
            placed = batch.select(["vec_id", "copies", "unit"]).take(pa.array(rows))
            cells = widths[rows] * (len(books[0]) * len(books[1])) + cells
            yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(cells), pa.array(own[keep])], ["vec_id", "copies", "unit", "cell", "own"])

    return run


def _compare(least: float):
    """Count the links of each vector in a block and name the smallest id it reaches there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        held = table.filter(table.column("held"))
        asking = table.filter(table.column("asks"))
        ids, own = asking.column("vec_id").to_numpy(), asking.column("own").to_numpy(zero_copy_only=False)
        there = held.column("vec_id").to_numpy()
        if not len(ids) or not len(there):
            return pa.table({"vec_id": there[:0], "n_links": there[:0], "key": there[:0]})
        linked = _matrix(asking.column("unit").combine_chunks()) @ _matrix(held.column("unit").combine_chunks()).T >= least
        linked &= ids[:, None] != there[None, :]
        nodes = np.union1d(ids, there)
        a, b = np.searchsorted(nodes, ids), np.searchsorted(nodes, there)
        # Every copy of a vector counts as a link.
        asked_copies, held_copies = asking.column("copies").to_numpy(), held.column("copies").to_numpy()
        links = np.bincount(a, linked @ held_copies, len(nodes)) + np.bincount(b, asked_copies[~own] @ linked[~own], len(nodes))
        found = np.flatnonzero(links)
        place = np.full(len(nodes), -1)
        place[found] = np.arange(len(found))
        both = np.zeros((len(found), len(found)), bool)
        rows, columns = np.nonzero(linked)
        both[place[a[rows]], place[b[columns]]] = True
        root = found[local_components(both | both.T)] if len(found) else found
        return pa.table({"vec_id": nodes[found], "n_links": links[found].astype(np.int64), "key": nodes[root]})

    return run


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, computed in double precision.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable by links, itself included) and ``kept`` (vec_id =
    component_id).

    Vectors that are null, zero, or hold a null or non-finite component link
    with nothing; the others are compared with all of their width.  Of rows that share a
    vec_id, the smallest vector counts.  A row without a vec_id is linked with nothing, has
    a null component and is kept.  An empty table gives an empty result.
    """
    all_ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    known = all_ids.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    every = staged(known.mapInArrow(_unit_vectors, "vec_id long, unit binary").withColumn("digest", F.unhex(F.sha2("unit", 256))), "units")
    # Equal vectors stand together under the smallest id.
    folded = every.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    units = staged(folded, "distinct-units")
    size = units.agg(F.count(F.lit(1)).alias("count"), F.max(F.octet_length("unit")).alias("bytes")).head()
    count, width = size["count"], (size["bytes"] or 8) // 8
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(ASKED, min(SAMPLE, SAMPLE_VALUES // width))).select("vec_id", "unit").toArrow()
    # Neighbours lie this far apart along any one direction, as a standard deviation, if they differ equally in all.
    reach = CROSSING * ((2 - 2 * cosine) / width) ** 0.5
    if count and width > 1:
        points, cut = _matrix(sample.column("unit").combine_chunks(), width), width // 2
        codewords = max(1, min(len(points), round((count / CELL_VECTORS) ** 0.5)))
        books = _fit_codebook(points[:, :cut], codewords), _fit_codebook(points[:, cut:], codewords)
        steps = units.mapInArrow(_reach_needed(sample.slice(0, ASKED), books, cosine, width), "step long, links long")
        found = {r["step"]: r["links"] for r in steps.groupBy("step").agg(F.sum("links").alias("links")).collect()}
        links = np.cumsum([found.get(k, 0) for k in range(STEPS + 1)])
        reach = max(reach, np.searchsorted(links, RECALL * links[-1]) / STEPS * (2 - 2 * cosine) ** 0.5)
    else:
        books = np.zeros((1, width // 2)), np.zeros((1, width - width // 2))
    placed = staged(units.mapInArrow(_place(books, reach, width), "vec_id long, copies long, unit binary, cell long, own boolean"), "cells")
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.count_if("own") / BLOCK).alias("held_blocks"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("ask_blocks")
    )
    cells = placed.join(blocks.where("held_blocks > 0"), "cell")
    asking = cells.withColumn("held_block", F.explode(F.expr("sequence(0L, held_blocks - 1)"))).select(
        "cell", "vec_id", "copies", "unit", "own", "held_block",
        F.expr("pmod(xxhash64(vec_id), ask_blocks)").alias("ask_block"), F.lit(True).alias("asks"), F.lit(False).alias("held"),
    )
    held = cells.where("own").withColumn("ask_block", F.explode(F.expr("sequence(0L, ask_blocks - 1)"))).select(
        "cell", "vec_id", "copies", "unit", "own", F.expr("pmod(xxhash64(vec_id), held_blocks)").alias("held_block"),
        "ask_block", F.lit(False).alias("asks"), F.lit(True).alias("held"),
    )
    found = staged(
        asking.unionByName(held)
        .groupBy("cell", "held_block", "ask_block")
        .applyInArrow(_compare(cosine), "vec_id long, n_links long, key long"),
        "found",
    )
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = components_of(found.select(F.col("vec_id").alias("node"), "key")).withColumnRenamed("node", "vec_id")
    groups = units.select("vec_id", "copies", "digest").join(links.join(components, "vec_id"), "vec_id", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    # Staged, so that adaptive execution can split a vector with very many copies.
    placed_ids = every.select("vec_id", "digest").join(staged(groups, "vector-groups"), "digest").drop("digest")
    return (
        all_ids.select("vec_id")
        .join(placed_ids, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
