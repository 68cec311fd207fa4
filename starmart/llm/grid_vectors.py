"""Embeddings on a grid of whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LARGEST = float(2**40)


def on_grid(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Replace ``embedding`` by ``x``: each component times ``scale``, as a double, rounded down to a bigint
    (beyond 2^40, to 2^40).

    Rows whose vector is null or holds a null or non-finite component are left out.
    Returns the rows, their other columns unchanged, and the width of ``x``, which is that
    of the widest vector; narrower ones are filled up with zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & finite)
    width = usable.agg(F.max(F.size("embedding"))).head()[0] or 0
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * scale))))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))
    others = [c for c in vectors.columns if c != "embedding"]
    return usable.select(*others, F.concat(whole, zeros).alias("x")), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of an Arrow list column as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
