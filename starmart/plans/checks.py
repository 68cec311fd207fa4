"""Data-quality checks on the raw feed, the star and the marts.

These run before or after the star build and answer: how dirty is the feed,
which natural keys make the survivor choice matter, does every sale reference
an existing dimension row, and do the marts keep the fact's revenue and their
declared contracts.  Each is one or two aggregations with map-side combining;
none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.dates import is_bad_date_text
from starmart.functions.text import is_blank, is_padded, null_or_blank
from starmart.plans import star as star_plans
from starmart.sources.tables import Star


def raw_row_count(feed: DataFrame) -> DataFrame:
    """One row: the number of feed rows, repeated and all-NULL rows included."""
    return feed.agg(F.count(F.lit(1)).alias("row_count"))


def star_row_counts(star: Star) -> DataFrame:
    """One row per stored star table: table_name and row_count."""
    parts = [
        star.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("fact_sales", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_bad_dates(feed: DataFrame) -> DataFrame:
    """Distinct non-NULL sale date texts that do not parse, with the feed rows carrying each."""
    return (
        feed.where(is_bad_date_text("sale_date"))
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


# Columns unpivoted by one scan; each scan reads only its own columns.
PROFILED_TOGETHER = 5

# Values longer than this are compared by their SHA-256 digest in the distinct count.
DIGEST_OVER_CHARS = 64


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """One row per feed column: NULLs, blank and padded text values, distinct values.

    The feed is unpivoted to one cell per (row, column), a few columns at a time, so that
    the work spreads over tasks without a shuffle of the feed.  It is aggregated twice:
    first per distinct (column, value), counting the blank and padded cells
    on the way (combined map-side, so a repeated value travels once per task),
    then per column.  Long values such as free-text descriptions travel as a
    SHA-256 digest, so the shuffle stays small while the count stays exact.
    """
    text = {n for n, t in schemas.RAW_COLUMNS if isinstance(t, T.StringType)}
    cells = []
    for i, n in enumerate(schemas.RAW_NAMES):
        v = F.col(n).cast("string")
        is_text = n in text
        key = v
        if is_text:
            key = F.when(
                F.length(v) > DIGEST_OVER_CHARS, F.concat(F.lit("#"), F.sha2(v, 256))
            ).otherwise(F.concat(F.lit("="), v))
        cells.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(n).alias("column_name"),
                key.alias("value"),
                (is_blank(v) if is_text else F.lit(False)).alias("blank"),
                (is_padded(v) if is_text else F.lit(False)).alias("padded"),
            )
        )
    scans = [
        feed.select(F.explode(F.array(*cells[i : i + PROFILED_TOGETHER])).alias("cell"))
        for i in range(0, len(cells), PROFILED_TOGETHER)
    ]
    pairs = (
        reduce(DataFrame.unionAll, scans)
        .select("cell.*")
        .groupBy("position", "column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("blank").alias("blank_n"),
            F.count_if("padded").alias("padded_n"),
        )
    )
    v = F.col("value")
    per_column = pairs.groupBy("position", "column_name").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum("blank_n").alias("blank_count"),
        F.sum("padded_n").alias("padded_count"),
        F.count(v).alias("distinct_count"),
    )
    return per_column.select(
        "column_name",
        F.col("null_count").cast("long"),
        F.col("blank_count").cast("long"),
        F.col("padded_count").cast("long"),
        F.col("distinct_count").cast("long"),
    )


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's canonical JSON (NULLs written out), a compact exact-match key."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def feed_duplicate_summary(feed: DataFrame) -> DataFrame:
    """One row: total rows, distinct rows (all 50 columns equal, NULL equals NULL), duplicates.

    Rows are compared by a SHA-256 digest of their canonical JSON, so the
    shuffle moves 32 bytes per row instead of the whole row.
    """
    per_row = feed.select(row_digest(feed).alias("d")).groupBy("d").agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows")
    )


# Row-level feed problems, in reporting order.
ROW_PROBLEMS = [
    "bad_date",
    "null_date",
    "blank_customer_email",
    "blank_product_name",
    "null_amount",
    "non_positive_quantity",
]


def row_problem_flags(feed: DataFrame) -> F.Column:
    """Array of the problem names that apply to a feed row (empty when clean)."""
    checks = {
        "bad_date": is_bad_date_text("sale_date"),
        "null_date": F.col("sale_date").isNull(),
        "blank_customer_email": null_or_blank("customer_email"),
        "blank_product_name": null_or_blank("product_name"),
        "null_amount": F.col("sale_total_price").isNull(),
        "non_positive_quantity": F.coalesce(F.col("sale_quantity") <= 0, F.lit(False)),
    }
    flags = F.array(*[F.when(checks[p], F.lit(p)) for p in ROW_PROBLEMS])
    return F.filter(flags, lambda x: x.isNotNull())


def flagged_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with at least one problem, with a ``problems`` array column."""
    return feed.withColumn("problems", row_problem_flags(feed)).where(F.size("problems") > 0)


def problem_counts(flagged: DataFrame) -> DataFrame:
    """Rows per problem from flagged rows; all six problems listed, zero when absent."""
    spark = flagged.sparkSession
    names = spark.createDataFrame([(i, p) for i, p in enumerate(ROW_PROBLEMS)], "position int, problem string")
    counts = flagged.select(F.explode("problems").alias("problem")).groupBy("problem").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return (
        names.join(counts, "problem", "left")
        .select("problem", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    )


def write_quarantine(flagged: DataFrame, target: str) -> DataFrame:
    """Write flagged feed rows with their problems to ``target``; return the stored table."""
    flagged.write.mode("overwrite").parquet(target)
    return flagged.sparkSession.read.parquet(target)


def feed_row_validation(feed: DataFrame, quarantine: str) -> DataFrame:
    """Quarantine the rows with problems and count rows per problem from the quarantine table."""
    stored = write_quarantine(flagged_rows(feed), quarantine)
    return problem_counts(stored)


def dimension_key_conflicts(feed: DataFrame) -> DataFrame:
    """Per dimension: distinct cleaned keys, and keys whose rows give two or more distinct
    cleaned output tuples (where the survivor choice changes answers)."""
    parts = []
    for name, spec in star_plans.DIMENSIONS.items():
        keys = schemas.DIM_KEYS[name]
        cols = list(spec)
        rows = feed.select(*[expr().alias(c) for c, expr in spec.items()])
        per_key = rows.groupBy(*cols).agg(F.lit(1).alias("_one")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("tuples")
        )
        parts.append(
            per_key.agg(
                F.count(F.lit(1)).cast("long").alias("keys"),
                F.count_if(F.col("tuples") > 1).cast("long").alias("conflicting_keys"),
            ).select(F.lit(star_plans.DIMENSION_LABELS[name]).alias("dimension"), "keys", "conflicting_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fact reference -> (fact key columns, dimension table, dimension key columns).
REFERENCES = {
    "customer": (["customer_email"], "dim_customer", ["email"]),
    "seller": (["seller_email"], "dim_seller", ["email"]),
    "store": (["store_email"], "dim_store", ["email"]),
    "supplier": (["supplier_email"], "dim_supplier", ["email"]),
    "product": (["product_name", "product_brand"], "dim_product", ["product_name", "brand"]),
}


def fact_orphan_keys(star: Star) -> DataFrame:
    """Per reference: sales with a NULL key, sales whose key has no dimension row, and such keys.

    The fact is first counted per key, so the join to the dimension's distinct
    keys sees one row per distinct key, not one per sale.
    """
    parts = []
    fact = star.fact_sales
    for ref, (fkeys, dim_name, dkeys) in REFERENCES.items():
        per_key = fact.groupBy(*fkeys).agg(F.count(F.lit(1)).alias("rows"))
        dim = (
            star.table(dim_name)
            .select(*[F.col(d).alias(f"_d{i}") for i, d in enumerate(dkeys)])
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        cond = None
        has_null = F.lit(False)
        for i, k in enumerate(fkeys):
            c = per_key[k] == dim[f"_d{i}"]
            cond = c if cond is None else cond & c
            has_null = has_null | F.col(k).isNull()
        orphan = ~has_null & F.col("_known").isNull()
        stats = per_key.join(dim, cond, "left").agg(
            F.sum(F.when(has_null, F.col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        )
        parts.append(
            stats.select(
                F.lit(ref).alias("reference"),
                F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
                F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
                F.col("orphan_keys").cast("long").alias("orphan_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_money_sum(col: str) -> F.Column:
    """Order-independent sum of a double money column: each value is whole cents, so it is
    summed as decimal(38,2) and cast back to double once."""
    return F.sum(F.col(col).cast("decimal(38,2)")).cast("double")


def mart_revenue_reconciliation(star: Star, built: dict[str, DataFrame]) -> DataFrame:
    """Per mart: its revenue total, the fact's (dated rows for the time mart), and the difference."""
    fact = star.fact_sales
    all_rows = fact.agg(F.sum("sale_total_price").cast("double")).scalar()
    dated = fact.where(F.col("sale_date").isNotNull()).agg(F.sum("sale_total_price").cast("double")).scalar()
    parts = []
    for name, mart in built.items():
        col = schemas.MART_REVENUE_COLUMN[name]
        fact_rev = dated if name == "report_time" else all_rows
        parts.append(
            mart.agg(exact_money_sum(col).alias("mart_revenue")).select(
                F.lit(name).alias("table_name"), "mart_revenue", fact_rev.alias("fact_revenue")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("difference", F.col("mart_revenue") - F.col("fact_revenue"))


class ContractViolation(ValueError):
    """A mart holds NULLs in a column its contract declares non-nullable."""


def mart_contract(built: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """One row per mart column: position, name, declared type and NULL count.

    Each mart is conformed to its declared order and types before counting.
    In strict mode a NULL in a non-nullable column raises ``ContractViolation``.
    """
    parts = []
    for name, mart in built.items():
        contract = schemas.MART_CONTRACTS[name]
        conformed = mart.select(*[F.col(c).cast(t).alias(c) for c, t in contract])
        counts = conformed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in contract])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(c).alias("column_name"),
                        F.lit(t.simpleString()).alias("data_type"),
                        F.col(c).cast("long").alias("null_count"),
                    )
                    for i, (c, t) in enumerate(contract)
                ]
            )
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), stacked.alias("s")).select("table_name", "s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict:
        bad = out.where(
            (~F.col("column_name").isin(*schemas.NULLABLE_MART_COLUMNS)) & (F.col("null_count") > 0)
        ).limit(1).collect()
        if bad:
            r = bad[0]
            raise ContractViolation(f"{r.table_name}.{r.column_name} holds {r.null_count} NULLs")
    return out
