"""Keyed tables stored in parts, of which a change rewrites only those it touches.

A part holds the rows whose key hash falls to it, in a folder of its own.  A merge writes a
new layer with the parts that hold a key of the batch; all other parts stay where they are.
Readers take every part from the newest layer that has it, so a layer counts only once the
caller lists it, and a merge that stops half-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.dedup import cut_to_key
from starmart.session import matching_paths, staged

ROWS_PER_PART = 1_000_000


def _part(keys: Sequence[str], parts: int) -> Column:
    """The name of a row's part, such as ``7-of-64``."""
    return F.concat(F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))


def newest_parts(spark: SparkSession, layers: Sequence[str]) -> dict[str, str]:
    """Part name -> the folder that holds it now; empty while the table is stored whole."""
    return {name.removeprefix("part="): f"{layer}/{name}" for layer in layers for name, _ in matching_paths(spark, f"{layer}/part=*")}


def read_parts(spark: SparkSession, layers: Sequence[str], schema: T.StructType) -> DataFrame:
    """The table as its layers, oldest first, leave it.  A first layer without parts is a whole table."""
    return spark.read.schema(schema).parquet(*(newest_parts(spark, layers).values() or layers[:1]))


def merge_rows(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: rows of ``batch`` replace ``existing`` rows of the same key; other existing rows stay.

    Both sides are cut to one row per key first and rows with a NULL in the key are left out."""
    row = F.struct(*existing.columns)
    old, new = (
        cut_to_key(df.dropna(subset=list(keys)), keys).select(*keys, row.alias(name)) for df, name in ((existing, "old"), (batch, "new"))
    )
    # One join, so that neither side is computed twice.
    return old.join(new, list(keys), "full").select(F.coalesce("new", "old").alias("row")).select("row.*")


def merge_into_parts(
    layers: Sequence[str], target: str, batch: DataFrame, keys: Sequence[str], schema: T.StructType, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Write the layer ``target``: the parts of the table that hold a key of ``batch``, merged with it.

    The first merge into a table that is stored whole writes all of its parts and settles
    their number."""
    spark = batch.sparkSession
    held = newest_parts(spark, layers)
    if held:
        parts = int(next(iter(held)).split("-of-")[1])
        batch = staged(batch, "batch")
        touched = [r[0] for r in batch.select(_part(keys, parts)).distinct().collect()]
        paths = [held[p] for p in touched if p in held]
        existing = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    else:
        existing = spark.read.schema(schema).parquet(layers[0])
        parts = max(1, -(-existing.count() // rows_per_part))
    merged = merge_rows(existing, batch, keys).withColumn("part", _part(keys, parts))
    merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(target)
