"""Runnable jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, licenses, main_text, mixing, near_duplicates, quality_rules, secret_scan, toxicity, vector_links, warc, whitening
from starmart.session import fresh_path
from starmart.sources.tables import read_table

# The order of the chain: texts of low quality are rarely toxic, which the second model can use.
CATEGORIES = ("junk", "toxic")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that tempers the sizes of the sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    shares, other = mixing.tempered_shares(docs)
    return mixing.mix_sources(docs, shares, other).select("doc.doc_id", "doc.source", "position", "released", "deadline")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, as counts by kind and spans."""
    found = secret_scan.secret_spans(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.col("known_sha256").alias("base_sha256"), "spans", "n_entropy")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return vector_links.vector_links(read_table(spark, tables_dir, "embeddings"), 0.95)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten or more benchmark words."""
    found = decontamination.benchmark_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"), 10
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(read_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices in every document."""
    found = licenses.license_mentions(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "notices",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to a web archive, store its payloads once each, and list the records put together again."""
    path, store = fresh_path(spark, "archive"), fresh_path(spark, "archive-store")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    warc.store_archive(spark, path, store)
    return warc.full_records(spark, store).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def toxicity_chain(spark: SparkSession, docs: DataFrame, tables_dir: str) -> list[toxicity.Link]:
    """The models fitted to the labelled ones of ``docs``."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.fit_toxicity(docs, labels, CATEGORIES)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each category, and whether the text counts as toxic, for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity_chain(spark, docs, tables_dir), CATEGORIES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions, and the quality verdict, for every document."""
    judged = quality_rules.quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.withColumnRenamed("few_or_repeated", "base_failed").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_bytes"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading principal components of every embedding, without correlation and of variance one."""
    found = whitening.whitened(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
