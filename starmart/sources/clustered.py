"""One table for several filters: files that are narrow in every one of a few columns.

Sorting by one column lets reads skip files by that column alone.  Here every column is cut
into levels that hold about as many rows each, and rows are stored level by level in a
winding order: each column runs up and then down again, so two rows that follow one another
are close in all columns.  The table is then cut into files of equal size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ranking import global_rank, running_total

FEWEST_FILES = 64
ROWS_PER_FILE = 5_000_000
FINE = 8  # levels of the last column for each one of the others


def _as_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The values of some columns one below the other, as texts: ``column`` and ``value``, without NULLs."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(pairs.alias("p")).select("p.*").where("value is not null")


def _cuts(df: DataFrame, levels: dict[str, int]) -> dict[str, list[str]]:
    """For each column, the first values of its levels but the lowest: at most one for each level."""
    counts = _as_rows(df, list(levels)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    summed = running_total(counts, [F.col("column"), F.col("value")], "rows", "upto")
    ends = summed.groupBy("column").agg(F.min(F.col("upto") - F.col("rows")).alias("start"), F.max("upto").alias("end"))
    wanted = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.col("column"))
    middle = F.col("upto") - F.col("rows") / 2 - F.col("start")
    level = F.floor(middle * wanted / (F.col("end") - F.col("start")))
    firsts = summed.join(F.broadcast(ends), "column").groupBy("column", level.alias("level")).agg(F.min("value").alias("value"))
    found: dict[str, list[str]] = {c: [] for c in levels}
    for row in firsts.orderBy("column", "level").collect():
        found[row["column"]].append(row["value"])
    return {c: values[1:] for c, values in found.items()}


def _level(value: Column, cuts: list[str], first: int = 0) -> Column:
    """The level of a value, by halving the list of cuts; NULLs go to the highest."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(value < cuts[half], _level(value, cuts[:half], first)).otherwise(_level(value, cuts[half + 1 :], first + half + 1))


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store ``df`` so that a read for one value of any of ``columns`` needs few of its files.

    There are at least 64 files, or one for each row.  Values are compared as texts, so the
    columns hold texts or dates.  Repeated rows stay."""
    rows = df.count()
    files = max(1, min(rows, max(FEWEST_FILES, -(-rows // rows_per_file))))
    coarse = max(2, round(files ** (1 / len(columns))))
    cuts = _cuts(df, {c: coarse * (FINE if c == columns[-1] else 1) for c in columns})
    order, turns = [], F.lit(0)
    for c in columns:
        level, top = _level(F.col(c).cast("string"), cuts[c]), len(cuts[c])
        # The direction turns whenever a column before this one moves on by a level.
        placed = F.when(turns % 2 == 0, level).otherwise(top - level)
        order.append(placed)
        turns = turns * (top + 1) + placed
    names = [f"_level{k}" for k in range(len(columns))]
    levelled = df.select(*df.columns, *[o.alias(n) for o, n in zip(order, names)])
    ranked = global_rank(levelled, [F.col(n) for n in names] + [F.col(c) for c in df.columns], "_row")
    number = F.floor((F.col("_row") - 1) * files / rows).cast("int") if rows else F.lit(0)
    ranked.repartitionById(files, number).sortWithinPartitions("_row").select(*df.columns).write.mode("overwrite").parquet(path)


def files_read(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """How well a stored table skips files: one row for each column.

    ``avg_files_read`` is the number of files whose smallest to largest value includes a
    value, averaged over the column's distinct values.  It is summed up file by file, from the
    places of the file's smallest and largest value among the distinct ones."""
    stored = spark.read.parquet(path)
    text = {c: F.col(c).cast("string") for c in columns}
    ranges = F.array(*[F.struct(F.lit(c).alias("column"), F.min(t).alias("low"), F.max(t).alias("high")) for c, t in text.items()])
    per_file = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), ranges.alias("ranges"))
    files = per_file.select("rows", F.explode("ranges").alias("r")).select("rows", "r.*")
    places = global_rank(_as_rows(stored, columns).distinct(), [F.col("column"), F.col("value")], "place")
    low, high = (places.select("column", F.col("value").alias(end), F.col("place").alias(f"{end}_place")) for end in ("low", "high"))
    spans = files.join(low, ["column", "low"], "left").join(high, ["column", "high"], "left")
    needed = spans.groupBy("column").agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("file_count"), F.sum(F.col("high_place") - F.col("low_place") + 1).alias("needed")
    )
    known = places.groupBy("column").agg(F.count(F.lit(1)).alias("known"))
    every = spark.createDataFrame([(c,) for c in columns], "column string")
    return every.join(needed, "column", "left").join(known, "column", "left").select(
        F.col("column").alias("filter_column"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("file_count", F.lit(0)).alias("file_count"),
        (F.col("needed") / F.col("known")).alias("avg_files_read"),
    )
