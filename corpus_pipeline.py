"""From raw documents to a clean, mixed training corpus.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame.
``run`` writes what a stage returns as Parquet to the shared scratch folder and
gives it to the next one, so a lost executor costs one stage at most.  All stages
but the last return the columns of the documents; the last adds ``mix_position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, jobs, mixing, near_duplicates, secret_scan, toxicity
from starmart.session import fresh_path, staged
from starmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity models reject."""
    return toxicity.without_toxic(docs, jobs.toxicity_chain(spark, docs, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest id among those without a
    benchmark passage, or among all if every copy holds one.

    So a clean copy does not go with a contaminated one.  Of rows that share an id, all
    stay or all go; rows without an id, and texts without words, stay."""
    groups = staged(near_duplicates.near_duplicates(docs), "copy-groups").where("doc_id is not null")
    several = groups.where(~F.col("kept")).select("component_id").distinct()
    # Lists of ids are staged: their stored size tells whether a join with the texts needs a shuffle of them.
    members = staged(groups.join(several, "component_id", "left_semi").select("doc_id", "component_id").distinct(), "members")
    texts = docs.join(members.select("doc_id"), "doc_id", "left_semi").select("doc_id", "text")
    found = decontamination.benchmark_passages(texts, read_table(spark, tables_dir, "benchmark")).where(F.size("hit_words") > 0)
    contaminated = found.select("doc.doc_id", F.lit(True).alias("hit")).distinct()
    judged = staged(members.join(contaminated, "doc_id", "left").withColumn("hit", F.coalesce("hit", F.lit(False))), "copies")
    stays = judged.groupBy("component_id").agg(F.min(F.struct("hit", "doc_id"))["doc_id"].alias("doc_id"))
    dropped = staged(judged.join(stays, "doc_id", "left_anti").select("doc_id"), "dropped-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the secrets in the texts; every document stays."""
    return secret_scan.without_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source to its weight throughout."""
    return mixing.in_mixed_order(docs, *mixing.tempered_shares(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
