"""From raw documents to encoded training text, in five stages over the whole corpus.

Each stage takes what the stage before it kept.  A stage is a function of (spark, docs,
data_dir); ``docs`` has doc_id, text, lang, source and n_chars, and all stages but the last
return those columns.  Rows without a doc_id cannot be followed through the stages and leave
at the first one; rows that repeat one are a single document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.decontamination import find_passages
from ticketlake.llm.graphs import written
from ticketlake.llm.near_duplicates import near_duplicates
from ticketlake.llm.passages import remove_repeated_passages
from ticketlake.llm.quality import judge_quality
from ticketlake.llm.segmentation import encode_documents

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = judge_quality(docs, labels).where("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    first = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    cut = remove_repeated_passages(docs.where("doc_id is not null"), carry=("lang", "source"))
    return (cut.where("n_removed = 0 or text rlike '[^ \\t-\\r]'")
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.join(find_passages(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document that is left."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
