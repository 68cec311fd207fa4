"""Shared parts of the similarity joins: groups of any size compared in bounded blocks,
and components from the links found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import stars


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix of links: the smallest row index reachable from each row."""
    label = np.arange(len(linked))
    while True:
        lowest = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def components_of(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``node`` - ``key``.

    Both columns hold node ids; nodes without a link to another are absent."""
    edges = links.where(F.col("node") != F.col("key")).select(
        F.greatest("node", "key").alias("u"), F.least("node", "key").alias("v")
    )
    found = stars(edges.distinct())
    roots = found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
