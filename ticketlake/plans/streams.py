"""Stream jobs replayed over a folder of desk tables.

Each job streams one table's files with ``availableNow`` into its exactly-once
sink under a fresh run folder and returns the sink's final contents; the same
stream functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import listing
from ..session import new_run_dir
from ..sources.tables import read_table
from ..streaming import ingest as si
from ..streaming import reminders as sr
from ..streaming import state as ss
from ..streaming.sinks import run_available, write_in_time_order
from . import DEFAULT_AS_OF
from .ingest import STAFF_ROLE_IDS


def ticket_events(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The desk's event log, written so that a stream over it reads the events in their order."""
    path = new_run_dir(spark, "ticket_events") + "/events"
    write_in_time_order(listing.ticket_events(read_table(spark, data_dir, "tickets"),
                                              read_table(spark, data_dir, "ticket_messages"), as_of), path)
    return spark.read.parquet(path)


def stream_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_chat_messages")
    run_available(lambda: si.chat_messages_stream(spark, data_dir, out, STAFF_ROLE_IDS))
    return spark.read.parquet(f"{out}/messages")


def stream_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_audit_events")
    run_available(lambda: si.audit_events_stream(spark, data_dir, out))
    return spark.read.parquet(f"{out}/audit")


def stream_reply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_reply_deliveries")
    run_available(lambda: si.reply_deliveries_stream(spark, data_dir, data_dir, out))
    return spark.read.parquet(f"{out}/deliveries")


def stream_panel_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_panel_replies")
    run_available(lambda: ss.panel_replies_stream(spark, data_dir, data_dir, out))
    return spark.read.parquet(f"{out}/verdicts").select(
        "seq", "ticket_id", "verdict", "content", "attachments", "sent_at")


def stream_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_ticket_state")
    run_available(lambda: ss.ticket_state_stream(spark, data_dir, out))
    return ss.current_tickets(spark, read_table(spark, data_dir, "tickets"), out)


def stream_rate_limit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_rate_limit_verdicts")
    run_available(lambda: ss.rate_limit_stream(spark, data_dir, out))
    return spark.read.parquet(f"{out}/verdicts").select(
        "id", "limit_key", "max_count", "count", "allowed", "remaining", "reset_at")


def stream_cooldown_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "stream_cooldown_verdicts")
    run_available(lambda: ss.cooldown_stream(spark, data_dir, out))
    return spark.read.parquet(f"{out}/verdicts").select(
        "ticket_id", "user_id", "ts", "accepted", "wait_seconds")


def stream_reminders(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    out = new_run_dir(spark, "stream_reminders")
    run_available(lambda: sr.reminders_stream(spark, data_dir, out))
    return sr.current_reminders(spark, read_table(spark, data_dir, "tickets"), out, as_of)
