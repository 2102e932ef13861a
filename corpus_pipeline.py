"""Prepares a training corpus: filter, remove copies, redact, mix, encode.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieswatch.llm import bpe, mixing, near_duplicates, personal_data, quality
from serieswatch.llm.jobs import vocabulary_file
from serieswatch.llm.store import saved

QUALITY_THRESHOLD = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.quality_score(spark, model)("text") >= QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Rows without an id or a text are in no class and stay.  Of several rows with one
    id, any one stays, also if their texts differ.
    """
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.where("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a tag in place of personal data and count the characters anew."""
    hide = personal_data.redaction(spark, personal_data.learn_shapes(docs))
    return docs.withColumn("text", hide("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample towards even shares of sources, languages and topics."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("personal data", redact),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
