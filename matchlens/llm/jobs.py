"""Corpus jobs: each applies one operator to a whole table of a folder.

A job takes ``(spark, data_dir)`` and returns a DataFrame keyed by the id of the
table that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import license_scan, merkle, mixing, packing, quality_rules, secret_scan, simhash, site_quality, token_alignment, toxicity, warc
from matchlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed base rules and by rules learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, _table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each document its fingerprint and the group of near copies that it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in every document."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(secret_scan.BASE_KINDS))), 256).alias("base_sha256"),
        joined("found").alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.taken_words(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training windows and say where each piece lies."""
    return packing.packed_pieces(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document before and after an edit and compare it with the edit and with its neighbour."""
    return merkle.edit_comparison(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), F.col("root").alias("fingerprint"),
        F.col("edited_root").alias("edited_fingerprint"), "near_edited", "near_next")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all web pages in indexed archives, equal ones once, and read them back."""
    return warc.archive_round_trip(_table(spark, data_dir, "pages")).drop("url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence notices in every document."""
    return license_scan.license_notices(_table(spark, data_dir, "documents"))


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its text and by how good its source, and its source in its language, is elsewhere."""
    docs = _table(spark, data_dir, "documents")
    weights = site_quality.fit_evidence(docs, _table(spark, data_dir, "labels"))
    return site_quality.judge_with_site(docs, weights, F.col("source"), F.col("lang"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every document, and rate the links by their frequency in the corpus."""
    return token_alignment.aligned_documents(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity by a model that has not seen the labels of a third of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.scored_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
