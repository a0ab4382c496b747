"""Model-request jobs and the urgency classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import classifier, prompts
from ..sources.tables import read_table
from .admission import accepted_requests


def _ai_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.ai_requests(accepted_requests(spark, data_dir),
                               read_table(spark, data_dir, "ticket_categories"))


def first_reply_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.first_reply_prompts(_ai_requests(spark, data_dir))


def priority_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.priority_prompts(_ai_requests(spark, data_dir))


def draft_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.draft_prompts(read_table(spark, data_dir, "tickets"),
                                 read_table(spark, data_dir, "ticket_messages"),
                                 read_table(spark, data_dir, "ai_faq"),
                                 read_table(spark, data_dir, "reply_templates"))


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.summary_prompts(read_table(spark, data_dir, "ticket_messages")) \
        .select("ticket_id", "transcript", "user_text", "max_tokens", "temperature")


def priority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.priority_classifier(read_table(spark, data_dir, "tickets"))


def collect_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model answers beside the prompts they belong to, the unanswered ones included."""
    # a summary is asked for every ticket with messages; its text is not needed here
    return prompts.collect_model_answers(
        _ai_requests(spark, data_dir), read_table(spark, data_dir, "ticket_messages").select("ticket_id").distinct(),
        read_table(spark, data_dir, "model_responses"))
