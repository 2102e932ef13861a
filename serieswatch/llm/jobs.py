"""Jobs on a folder of tables: one call per operator of this package.

Each takes a session and the folder that holds ``documents``, ``labels`` and
``embeddings`` as Parquet.  The vocabulary file comes from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieswatch.llm import alignment, bpe, fill_in_middle, hamming, hnsw, language, mixing, near_duplicates, personal_data, quality
from serieswatch.llm import repeated_passages, token_files, toxicity
from serieswatch.llm.store import fresh_path, saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """Path of the byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def tokenized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what these hold."""
    path = fresh_path(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), vocabulary_file(), path)
    return token_files.read_token_files(spark, path)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of ids and text."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), vocabulary_file())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, _table(spark, data_dir, "labels")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to tempered shares of source, language and topic."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return hnsw.nearest_vectors(_table(spark, data_dir, "embeddings"))


def nearest_binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest sign codes of embeddings for every twentieth one."""
    return hamming.nearest_by_hamming(hamming.sign_codes(_table(spark, data_dir, "embeddings")))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when repeated passages of 400 bytes go."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return arranged.withColumn("restored_sha256", fill_in_middle.restored_sha256()("output", "form")).drop("output")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of their groups."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = alignment.read_vocabularies(vocabulary_file(), pieces)
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents"), known)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.link_documents(aligned, known)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that name one."""
    docs = _table(spark, data_dir, "documents")
    return language.tell_languages(docs, language.fit_languages(docs))
