"""Whitening of embeddings: principal components of unit variance and no correlation.

The covariance is summed in the tasks from whole numbers, so it does not depend on how
the rows are dealt out.  Its eigenvectors come from spectral divide and conquer: the polar
factor of the covariance less a shift has eigenvalue 1 above the shift and -1 below it,
which gives a projector on each side.  Both sides are split again until a subspace holds
one component, or only components of equal variance.  The polar factor is found by the
QR-based, dynamically weighted Halley iteration (QDWH; Nakatsukasa, Bai and Gygi 2010;
Nakatsukasa and Higham 2013).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.grid_vectors import matrix, on_grid
from starmart.session import staged

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix; a singular one gives a factor that is not orthogonal."""
    m = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # a bound below the smallest singular value; even this one takes seven steps at most
    for _ in range(30):
        g = (4 * (1 - low**2) / low**4) ** (1 / 3)
        weight = np.sqrt(1 + g) + np.sqrt(8 - 4 * g + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + g))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(m)]))
        before, x = x, b / c * x + (weight - b / c) / np.sqrt(c) * q[:m] @ q[m:].T
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if np.linalg.norm(x - before) <= (4 * EPS) ** (1 / 3) and 1 - low <= 10 * EPS:
            break
    return x


def split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces of a symmetric matrix above and below a shift.

    The mean eigenvalue always has eigenvalues on both sides.  Where it meets one of them,
    the factor gives no projector and the shift moves a little."""
    m = len(a)
    mean = np.trace(a) / m
    spread = np.linalg.norm(a - mean * np.eye(m)) / m
    for step in (0, 0.05, -0.05, 0.11, -0.11, 0.23, -0.23, 0.31, -0.31):
        half = polar_factor(a - (mean + step * spread) * np.eye(m))
        above = (half + half.T) / 4 + np.eye(m) / 2
        rank = round(np.trace(above))
        if 0 < rank < m and np.abs(above @ above - above).max() < 1e-10:
            break
    basis = above @ np.linalg.qr(above @ rng.normal(size=(m, rank)))[0]
    whole, _ = np.linalg.qr(basis, mode="complete")
    return whole[:, :rank], whole[:, rank:]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Only subspaces that can hold one of them are split.  Components without variance, up to
    rounding, are left out."""
    size = np.linalg.norm(covariance)
    rng = np.random.default_rng(0)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    waiting = [np.eye(len(covariance))]  # bases of subspaces, the one of the largest eigenvalues last
    while waiting and len(values) < count:
        basis = waiting.pop()
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if np.linalg.norm(part - mean * np.eye(len(part))) <= 4 * EPS * size * len(part):
            values += [mean] * len(part)
            vectors += list(basis.T)
        else:
            above, below = split(part, rng)
            waiting += [basis @ below, basis @ above]
    held = [k for k in range(min(count, len(values))) if values[k] > len(covariance) * EPS * size]
    return np.array([values[k] for k in held]), np.array([vectors[k] for k in held]).reshape(len(held), -1).T


def _column_sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_pydict({"i": np.arange(width), "total": x.sum(0)})

    sums = fit.mapInArrow(run, "i long, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return fit.count(), [int(r.total) for r in sums.orderBy("i").collect()]


def _products(fit: DataFrame, width: int, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum of (x - centre) basis, multiplied by itself, over all vectors.  A task sends one sum for each pair of columns."""
    size = basis.shape[1]
    i, j = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (matrix(batch.column("x"), width) - centre) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total[i, j]})

    sums = fit.mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["total"]
    return out


def whitened(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project every embedding on the leading principal components, each scaled to variance one.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of numbers); other columns
    are ignored.  Components are first multiplied by ``scale`` and rounded down.  The fit
    counts every distinct vector once, so copies do not pull the components towards them.
    Returns a row for each vector and component:

    * ``vec_id``, ``component`` (from 1, by falling variance) and ``n`` (vectors in the fit);
    * ``deviation``: the exact squared distance from the mean, times n squared (null if it
      has more than 38 digits);
    * ``whitened``: the coordinate; ``explained``: the component's part of all variance;
    * ``identity_error``: how far the covariance of the coordinates is from the identity.

    Vectors that are null or hold a null or non-finite component have no row.  Narrower
    vectors are filled up with zeros.  Repeated rows each get their rows.  Components without
    variance have no rows, so a table with fewer than two different vectors gives none.
    """
    rows, width = on_grid(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), scale)
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    n, sums = _column_sums(fit, width)
    # Whole numbers near the mean keep the products exact; what is left of the mean is under a half.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.float64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    offset = np.array(rest, np.float64) / max(n, 1)
    covariance = _products(fit, width, centre, np.eye(width)) / max(n, 1) - np.outer(offset, offset)
    variances, axes = leading_components(covariance, components) if n > 1 else (np.zeros(0), np.zeros((width, 0)))
    axes = axes / np.sqrt(variances)
    explained = variances / max(np.trace(covariance), EPS)
    rest_squares = sum(r * r for r in rest)
    error = np.abs(_products(fit, width, centre + offset, axes) / n - np.eye(len(variances))).max() if len(variances) else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = matrix(batch.column("x"), width) - centre
            places = (y - offset) @ axes
            # The sum of (n y - rest)^2, in Python's whole numbers of any size where 64 bits may not hold a part.
            kind = np.int64 if np.abs(y).max(initial=0) * max(np.abs(y).max(initial=0), n) * width < 2**62 else object
            whole = np.array([[int(v) for v in r] for r in y], object) if kind is object else y.astype(kind)
            squares, crossed = (whole * whole).sum(1).tolist(), (whole * np.array(rest, kind)).sum(1).tolist()
            far = [n * n * a - 2 * n * b + rest_squares for a, b in zip(squares, crossed)]
            many = places.shape[1]
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(y)), many))),
                    "component": pa.array(np.tile(np.arange(1, many + 1), len(y)), pa.int32()),
                    "deviation": pa.array([str(d) for d in far for _ in range(many)], pa.string()),
                    "whitened": pa.array(places.ravel(), pa.float64()),
                    "explained": pa.array(np.tile(explained, len(y)), pa.float64()),
                }
            )

    out = rows.mapInArrow(run, "vec_id long, component int, deviation string, whitened double, explained double")
    return out.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"),
        "whitened",
        "explained",
        F.lit(float(error)).alias("identity_error"),
    )
