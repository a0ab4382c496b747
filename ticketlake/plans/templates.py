"""Reply-template jobs over a folder of desk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import templates as tp
from ..session import new_run_dir
from ..sources.tables import drop_copies, read_table, write_table


def _templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reply_templates")


def normalize_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.normalize_templates(_templates(spark, data_dir))


def search_templates(spark: SparkSession, data_dir: str, search: str = "betal") -> DataFrame:
    return tp.search_templates(_templates(spark, data_dir), search=search)


def template_autocomplete(spark: SparkSession, data_dir: str, typed: str = "St") -> DataFrame:
    return tp.template_autocomplete(_templates(spark, data_dir), typed)


def backfill_template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.backfill_template_columns(_templates(spark, data_dir))


def conform_template_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    # the extract's own columns, so that a missing one is told from one that holds NULLs
    return tp.conform_and_backfill(spark.read.parquet(f"{data_dir.rstrip('/')}/reply_templates.parquet"))


def resolve_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = (drop_copies(read_table(spark, data_dir, "ticket_actions")
                           .filter(F.col("kind") == "template"))
               .select("seq", F.col("text").alias("key")))
    return tp.resolve_templates(lookups, _templates(spark, data_dir))


def merge_template_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = tp.merge_template_changes(_templates(spark, data_dir),
                                       read_table(spark, data_dir, "template_changes"))
    path = new_run_dir(spark, "reply_templates") + "/table"
    write_table(merged, path)
    return spark.read.parquet(path)


def template_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.template_candidates(read_table(spark, data_dir, "ticket_messages"), _templates(spark, data_dir))
