"""Rate-limit and cooldown jobs over the panel request log and the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import throttling as th
from ..sources.tables import read_table


def rate_limit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = th.rate_limit_verdicts(read_table(spark, data_dir, "http_requests"))
    return out.select("id", "limit_key", "max_count", "count", "allowed", "remaining", "reset_at")


def login_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "http_requests")
    login = requests.filter(th.limited_route(F.col("path")) == "/api/login")
    return th.login_limit_report(th.rate_limit_verdicts(login))


def cooldown_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.cooldown_verdicts(read_table(spark, data_dir, "ticket_requests")) \
        .select("ticket_id", "user_id", "ts", "accepted", "wait_seconds")


def close_cooldown_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.close_cooldown_verdicts(read_table(spark, data_dir, "ticket_actions"))
