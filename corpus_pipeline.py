"""Prepare a training corpus: filter, deduplicate, clean, mix and pack the documents of a folder.

Each stage takes ``(spark, docs, data_dir)``. ``run`` writes what a stage returns
to the shared folder and hands it, read back, to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import mixing, packing, quality_rules, secret_scan, simhash
from matchlens.sources.tables import table_path
from matchlens.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality rules, learned from the labelled ones among them, reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_rules.keep_good(docs, quality_rules.learn_from_labels(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the values of secrets inside the texts."""
    return docs.withColumn("text", secret_scan.without_secrets(F.col("text"))).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source the words that its target weight gives it."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training windows."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
