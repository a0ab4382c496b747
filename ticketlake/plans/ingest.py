"""Batch ingest jobs: chat events to message rows, panel requests to audit rows.

Each job appends to its table, by default a new one in the shared folder.  Rows that the table
already has are left out, so a repeated run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources import ingest
from ..sources.storage import append_new
from ..sources.tables import read_table

# Role ids of the support team whose members count as staff in chat.
STAFF_ROLE_IDS = ["1187400000000000001", "1187400000000000002", "1187400000000000003"]


def ingest_chat_messages(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    rows = ingest.ingest_chat_messages(read_table(spark, data_dir, "chat_events"), STAFF_ROLE_IDS)
    written = append_new(rows, table or new_run_dir(spark, "ticket_messages"), "discord_msg_id", row_id="id")
    return written.select(*rows.columns)


def ingest_audit_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    rows = ingest.ingest_audit_events(read_table(spark, data_dir, "http_requests"))
    return append_new(rows, table or new_run_dir(spark, "audit_events"), "request_id")
