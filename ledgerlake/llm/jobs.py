"""Corpus jobs of ``(spark, root)``: read the tables of a folder and apply one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.collocations import collocations
from ledgerlake.llm.decontamination import benchmark_quotes
from ledgerlake.llm.filter_audit import audit_text_filters
from ledgerlake.llm.license_scan import known_licenses, scan_licenses
from ledgerlake.llm.line_dedup import repeated_lines
from ledgerlake.llm.mixing import labelled_domains, mixing_rates
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.page_text import main_text
from ledgerlake.llm.quality_classifier import classify_quality
from ledgerlake.llm.quality_rules import judge
from ledgerlake.llm.secret_scan import RULES, by_rules, listed, scan_versions
from ledgerlake.llm.sharding import shard
from ledgerlake.llm.web_archives import archive_and_read
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import table_path

# Shares of tokens that a training mixture should have.
MIXTURE = {"clean": 0.95, "toxic": 0.04, "rough": 0.01}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    scored = classify_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-equal texts of every document."""
    return near_duplicates(read(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document quotes, and where."""
    return benchmark_quotes(read(spark, root, "documents"), read(spark, root, "benchmark"))


def shard_plan(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    Shards have equal row counts (law ``rows``), so ``grown_shard``, the place
    under a law that adding a shard barely disturbs, is null.
    """
    text = F.coalesce("text", F.lit(""))
    return shard(read(spark, root, "documents").select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document is or names."""
    return scan_licenses(read(spark, root, "documents"), known_licenses(spark))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a checksum of the basic spans, and all spans.

    Each call starts a ledger of its own, so its result is that of a first scan.
    """
    versions = read(spark, root, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, new_work_dir(spark, "secret-ledger"))
    basic = RULES[:3]
    counts = [F.size(by_rules(F.col("found"), (rule,))).cast("long").alias(f"n_{rule.kind}") for rule in basic]
    return found.select(F.col("path").alias("doc_id"), *counts,
                        F.sha2(listed(by_rules(F.col("found"), basic)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that stand earlier in the corpus, equal or nearly so."""
    return repeated_lines(read(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the learnt quality rules keep it."""
    judged, _ = judge(read(spark, root, "documents"), read(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_exclamations")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take every document for the corpus to meet `MIXTURE`."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mixing_rates(docs, labelled_domains(read(spark, root, "labels")), MIXTURE)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Fixed expressions of every language: words that stand together more often than chance would have it."""
    return collocations(read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What a compressed web archive of all pages holds: size and digest of every payload, and where it is stored."""
    return archive_and_read(read(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the five."""
    return audit_text_filters(read(spark, root, "documents"), read(spark, root, "labels"))
