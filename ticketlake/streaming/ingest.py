"""Streams that append ingested rows exactly once: chat messages, audit rows and
reply deliveries.

Each keeps its de-duplication keys in the streaming state store (no watermark,
so a redelivery is recognised however late it comes) and appends through the file
sink, whose commit log makes a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import deliveries
from ..sources import ingest, schemas
from ..sources.tables import read_table
from .sinks import read_stream, run_available


def _append_once(rows: DataFrame, key: str, sink: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None):
    writer = (rows.dropDuplicates([key]).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(sink)


def chat_messages_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         staff_role_ids: list[str], available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Ingest the ``chat_events`` file stream into ``out_dir/messages``."""
    events = read_stream(spark, source_dir, "chat_events", schemas.CHAT_EVENTS,
                         max_files_per_trigger)
    rows = ingest.chat_message_rows(events, staff_role_ids).drop("id")
    return _append_once(rows, "discord_msg_id", f"{out_dir}/messages",
                        f"{out_dir}/_checkpoints/messages", available_now)


def audit_events_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Ingest the ``http_requests`` file stream into ``out_dir/audit``."""
    requests = read_stream(spark, source_dir, "http_requests", schemas.HTTP_REQUESTS,
                           max_files_per_trigger)
    return _append_once(ingest.audit_rows(requests), "request_id", f"{out_dir}/audit",
                        f"{out_dir}/_checkpoints/audit", available_now)


def reply_deliveries_stream(spark: SparkSession, source_dir: str, tables_dir: str,
                            out_dir: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Pending staff replies from the ``ticket_messages`` file stream, joined to the
    static tickets and channels, into ``out_dir/deliveries`` once each."""
    messages = read_stream(spark, source_dir, "ticket_messages", schemas.TICKET_MESSAGES,
                           max_files_per_trigger)
    out = deliveries.reply_deliveries(messages, read_table(spark, tables_dir, "tickets"),
                                      read_table(spark, tables_dir, "ticket_channels"))
    return _append_once(out, "message_id", f"{out_dir}/deliveries",
                        f"{out_dir}/_checkpoints/deliveries", available_now)


def replay(query) -> None:
    run_available(lambda: query)
