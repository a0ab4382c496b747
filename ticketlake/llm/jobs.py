"""The operators applied to whole document tables: jobs of (spark, data_dir).

``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import (
    clusters, decontamination, language_model, licences, near_duplicates, passages, personal_data,
    quality, segmentation, suffix_dedup, token_counts, token_files,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _removal_summary(cut: DataFrame, *more: str) -> DataFrame:
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), *more)


def segment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document in its five best segmentations, with their scores."""
    return segmentation.encode_documents(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when 100-byte strings stay only where they first occur."""
    return _removal_summary(suffix_dedup.remove_repeated_strings(_table(spark, data_dir, "documents")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, so they can be kept out of training."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"),
                                         _table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 1,024."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), 3, 85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like trusted ones."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document is for a model learned from the corpus."""
    return language_model.score_documents(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when repeated passages stay only where they first occur."""
    return _removal_summary(
        passages.remove_repeated_passages(_table(spark, data_dir, "documents")), "removed")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files, read them back and list each document in them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embedding table, with how tight each one is."""
    return clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names addresses, cards and telephones, as counts, a digest and a list."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["certain"])
    return personal_data.find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
