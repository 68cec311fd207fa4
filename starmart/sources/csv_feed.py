"""Raw CSV export files to the typed raw sales table.

The export files arrive as rows of (file_name, body).  Each body is parsed
inside its own row with Spark SQL expressions -- a record splitter that
respects quotes, ``from_csv`` for the fields, and higher-order functions over
the records -- so a file is validated as a whole without a shuffle, and the
records of accepted files are exploded into rows.

Format: a header line (skipped; a leading byte-order mark is ignored), then
records ended by LF or CRLF.  Fields are comma-separated; a double-quoted field
may hold commas, line breaks and doubled quotes.  An unquoted empty field is
NULL, a quoted empty field an empty string; values are never trimmed.  The 50
fields bind by position to the declared raw columns.

A file is rejected, contributing no rows, when any record has a field count
other than 50 or a numeric field that is not a valid value of its column
(optional sign and digits; for decimals at most the declared digits before and
after one point; a quoted empty value is not a number), or when its name was
delivered with two different bodies.  Identical repeated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas

BOM = "﻿"

# One record: quoted chunks or runs of other characters, up to an LF, CRLF or the end.
RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)'
# A quoted chunk, removed before counting the separators of a record.
QUOTED_CHUNK = r'"[^"]*+"'

# Every field read as text first; types are checked before they are applied.
TEXT_SCHEMA = ", ".join(f"`{n}` string" for n in schemas.RAW_NAMES)
# Marks an unquoted empty field.  The parser sees every one in the data doubled, so that no field can equal it.
NULL_MARK = "\u0001"
CSV_OPTIONS = {"escape": '"', "nullValue": NULL_MARK, "mode": "PERMISSIVE"}

INT_PATTERN = r"^[+-]?[0-9]+\z"


def decimal_pattern(precision: int, scale: int) -> str:
    """Valid text of a decimal(precision, scale): sign, up to p-s digits, optional point and up to s digits.

    One side of the point may be empty (``.50``, ``5.``), not both."""
    return rf"^[+-]?(?=\.?[0-9])[0-9]{{0,{precision - scale}}}(\.[0-9]{{0,{scale}}})?\z"


def _field_ok(value: Column, dtype: T.DataType) -> Column:
    """A numeric field is valid when NULL (unquoted empty) or a well-formed value of its type."""
    if isinstance(dtype, T.IntegerType):
        return value.isNull() | (value.rlike(INT_PATTERN) & value.try_cast("int").isNotNull())
    if isinstance(dtype, T.DecimalType):
        return value.isNull() | value.rlike(decimal_pattern(dtype.precision, dtype.scale))
    return F.lit(True)


def field_count(record: Column) -> Column:
    """Number of fields of one record: separators outside quotes, plus one."""
    return F.size(F.split(F.regexp_replace(record, QUOTED_CHUNK, ""), ",", -1))


def record_problem(rec: Column) -> Column:
    """NULL for a valid record struct (``text``, ``n``, ``f``), else the first problem found."""
    wrong_width = rec["n"] != len(schemas.RAW_NAMES)
    bad_numbers = [
        F.when(~_field_ok(rec["f"][n], t), F.lit(f"bad {n}"))
        for n, t in schemas.RAW_COLUMNS
        if isinstance(t, (T.IntegerType, T.DecimalType))
    ]
    return F.when(wrong_width, F.format_string("%d fields", rec["n"])).otherwise(F.coalesce(*bad_numbers))


def deliveries(files: DataFrame) -> DataFrame:
    """One row per file name and distinct body, with ``bodies``, the name's number of distinct bodies."""
    distinct = files.groupBy("file_name", F.sha2("body", 256).alias("_digest")).agg(F.any_value("body").alias("body"))
    names = files.select("file_name", F.sha2("body", 256).alias("_digest")).distinct()
    names = names.groupBy("file_name").agg(F.count(F.lit(1)).alias("bodies"))
    return distinct.join(names, "file_name").select("file_name", "body", "bodies")


def parse_files(files: DataFrame) -> DataFrame:
    """Per file name and distinct body: the parsed records and the file's status.

    Columns: file_name, bodies, records (array of structs: text, n, f, problem),
    n_records, bad_records, status ('loaded' or 'rejected') and reason.
    """
    per_name = deliveries(files)
    body = F.regexp_replace(F.col("body"), f"^{BOM}", "")
    lines = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)
    # The pattern ends with one empty match at the end of the text; drop it.
    lines = F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0)))
    data = F.filter(lines, lambda x, i: i > 0)
    parsed = per_name.withColumn(
        "records",
        F.transform(
            data,
            lambda r: F.struct(
                r.alias("text"), field_count(r).alias("n"), F.from_csv(F.replace(r, F.lit(NULL_MARK), F.lit(2 * NULL_MARK)), TEXT_SCHEMA, CSV_OPTIONS).alias("f")
            ),
        ),
    ).withColumn("records", F.transform("records", lambda rec: rec.withField("problem", record_problem(rec))))
    bad = F.size(F.filter("records", lambda rec: rec["problem"].isNotNull()))
    quotes = F.length(body) - F.length(F.regexp_replace(body, '"', ""))
    reason = (
        F.when(F.col("bodies") > 1, F.lit("name delivered with different bodies"))
        .when(quotes % 2 == 1, F.lit("unbalanced quotes"))
        .when(F.col("bad_records") > 0, F.format_string("%d bad records", F.col("bad_records")))
    )
    return (
        parsed.withColumn("n_records", F.size("records"))
        .withColumn("bad_records", bad)
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")))
    )


def typed_fields(rec: Column) -> list[Column]:
    """The 50 raw columns of a record struct, cast to their declared types."""
    def value(name: str, kind: T.DataType) -> Column:
        text = rec["f"][name]
        return F.replace(text, F.lit(2 * NULL_MARK), F.lit(NULL_MARK)) if isinstance(kind, T.StringType) else text.cast(kind)

    return [value(n, t).alias(n) for n, t in schemas.RAW_COLUMNS]


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Rows of accepted files: file_name, record_number (1-based) and the 50 typed columns.

    The parse of a file is one large expression.  A filter on ``status`` before
    the explode would be pushed below the projection that parses and inline the
    parse into the filter, parsing every file twice; so the records of a
    rejected file are blanked instead, and the outer explode's NULL row is
    dropped by a column the explode itself produces.
    """
    kept = F.when(F.col("status") == "loaded", F.col("records"))
    ok = parsed.select("file_name", F.posexplode_outer(kept).alias("pos", "rec")).where(F.col("pos").isNotNull())
    return ok.select("file_name", (F.col("pos") + 1).cast("long").alias("record_number"), *typed_fields(F.col("rec")))


def csv_ingest(files: DataFrame) -> DataFrame:
    """Typed raw rows of all accepted files (see the module notes for the rules)."""
    return accepted_rows(parse_files(files))


def file_validation(parsed: DataFrame) -> DataFrame:
    """One row per file name: records and bad records over its distinct bodies, and status."""
    return parsed.groupBy("file_name").agg(
        F.sum("n_records").cast("long").alias("records"),
        F.sum("bad_records").cast("long").alias("bad_records"),
        F.any_value("status").alias("status"),  # several bodies are all rejected
    )


def write_quarantine(parsed: DataFrame, target: str) -> None:
    """Store rejected files -- name, body, reason and the problems of their bad records -- at ``target``."""
    rejected = parsed.where(F.col("status") == "rejected").select(
        "file_name",
        "body",
        "reason",
        F.transform(
            F.filter("records", lambda rec: rec["problem"].isNotNull()),
            lambda rec: rec["problem"],
        ).alias("record_problems"),
    )
    rejected.write.mode("overwrite").parquet(target)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a storage folder as rows of file_name and body, ready for ``parse_files``.

    Each file is read whole, because a record may span lines and one bad record
    rejects its file; the number of files gives the parallelism."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("content").cast("string").alias("body"))


def csv_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw rows of all accepted export files in a storage folder: file_name, record_number
    and the 50 columns."""
    return csv_ingest(read_export_files(spark, folder))
