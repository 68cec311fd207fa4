"""Reading the pipeline's tables from a folder of Parquet tables.

Each table is read with its declared schema (never inferred), so a column that
changed type upstream fails the read instead of silently changing answers.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.dedup import cut_to_key

DECLARED = {"sales_feed": schemas.RAW_SALES, "feed_files": schemas.FEED_FILES, "sale_arrivals": schemas.SALE_ARRIVALS, **schemas.STAR_SCHEMAS}


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with the declared schema when the table has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_location(tables_dir, name))


@dataclass(frozen=True)
class Star:
    """The star schema: the sales fact and the five dimensions."""

    fact_sales: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_supplier: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    # Shared intermediate results of one run (for example staged fact states).
    memo: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in schemas.STAR_TABLES}

    def cut(self) -> "Star":
        """Dimensions cut to one row per natural key (smallest row, columns in table
        order ascending, NULLs last); the fact is unchanged."""
        return replace(
            self,
            memo={},
            **{n: cut_to_key(self.table(n), schemas.DIM_KEYS[n]) for n in schemas.DIM_KEYS},
        )


def read_star(spark: SparkSession, tables_dir: str, cut: bool = True) -> Star:
    """Read the six star tables from a folder; dimensions are cut to their keys by default."""
    star = Star(**{n: read_table(spark, tables_dir, n) for n in schemas.STAR_TABLES})
    return star.cut() if cut else star
