"""Raw events to stored rows: chat messages and panel audit records.

Both are narrow projections plus one de-duplication on the event's natural key,
done as a min-by aggregate so repeated deliveries collapse map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import first_filled, trim_white
from .tables import drop_copies

# Ticket channels carry 'ID: <ticket uuid>' in their topic.
TOPIC_TICKET_PATTERN = "ID: ([a-f0-9-]{36})"


def chat_message_rows(chat_events: DataFrame, staff_role_ids: list[str]) -> DataFrame:
    """Chat events to message rows, without de-duplication: bots, direct messages
    and channels whose topic names no ticket are dropped."""
    ticket_id = F.regexp_extract(F.coalesce("topic", F.lit("")), TOPIC_TICKET_PATTERN, 1)
    staff_roles = F.array(*[F.lit(r) for r in staff_role_ids]) if staff_role_ids \
        else F.array().cast("array<string>")
    is_staff = F.coalesce(F.arrays_overlap("role_ids", staff_roles), F.lit(False)) | \
        F.coalesce(F.col("can_manage_channels"), F.lit(False))
    attachments = F.when(
        F.size(F.coalesce("attachments", F.array())) > 0,
        F.to_json(F.transform("attachments", lambda a: F.struct(
            a["name"].alias("name"), a["url"].alias("url"),
            F.coalesce(a["content_type"], F.lit("")).alias("type"))),
            {"ignoreNullFields": "false"}))
    return (chat_events
            .filter((F.col("is_bot") == F.lit(False)) & F.col("guild_id").isNotNull())
            .withColumn("_ticket", ticket_id)
            .filter(F.col("_ticket") != "")
            .select(
                "id",
                F.col("_ticket").alias("ticket_id"),
                F.col("msg_id").alias("discord_msg_id"),
                "author_id", "author_tag", "avatar_url",
                is_staff.alias("is_staff"),
                F.coalesce("content", F.lit("")).alias("content"),
                attachments.alias("attachments"),
                F.col("ts").cast("timestamp_ntz").alias("sent_at")))


MESSAGE_COLUMNS = ["ticket_id", "discord_msg_id", "author_id", "author_tag", "avatar_url",
                   "is_staff", "content", "attachments", "sent_at"]


def ingest_chat_messages(chat_events: DataFrame, staff_role_ids: list[str]) -> DataFrame:
    """Stored message rows, one per chat message id; when deliveries of one
    message differ, the lowest delivery id wins.  The row ``id`` is assigned by
    the table on write."""
    rows = chat_message_rows(chat_events, staff_role_ids)
    first = rows.groupBy("discord_msg_id").agg(
        F.min(F.struct("id", *[c for c in MESSAGE_COLUMNS if c != "discord_msg_id"])).alias("r"))
    return first.select(*[F.col(f"r.{c}").alias(c) if c != "discord_msg_id" else F.col(c)
                          for c in MESSAGE_COLUMNS])


AUDIT_COLUMNS = ["request_id", "staff_id", "staff_tag", "action", "ticket_id", "ip",
                 "user_agent", "details", "created_at"]


def audit_rows(requests: DataFrame) -> DataFrame:
    """Panel requests that carry an audit action, as audit-trail rows (no
    de-duplication).  The client address is the first forwarded-for hop, else the
    socket address; the agent is cut to 500 characters."""
    hop = trim_white(F.substring_index(F.col("forwarded_for"), ",", 1))
    ip = F.when(F.col("forwarded_for").isNull() | (hop == ""), F.col("ip")).otherwise(hop)
    return requests.filter(F.col("action").isNotNull()).select(
        F.col("id").alias("request_id"),
        first_filled("chat_id", "account_id").alias("staff_id"),
        first_filled("chat_tag", "username").alias("staff_tag"),
        "action", "ticket_id", ip.alias("ip"),
        F.substring(F.coalesce("user_agent", F.lit("")), 1, 500).alias("user_agent"),
        "details", F.col("ts").cast("timestamp_ntz").alias("created_at"))


def ingest_audit_events(requests: DataFrame) -> DataFrame:
    """Audit rows, one per request id (repeated deliveries are exact copies)."""
    return drop_copies(audit_rows(requests))


# Reference SQL (DuckDB), used to test ``ingest_audit_events``.
_WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
INGEST_AUDIT_EVENTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) * FROM http_requests WHERE action IS NOT NULL),
h AS (SELECT *, regexp_replace(split_part(forwarded_for, ',', 1), '^{_WS}+|{_WS}+$', '', 'g') AS hop
      FROM r)
SELECT id AS request_id, coalesce(nullif(chat_id, ''), nullif(account_id, '')) AS staff_id,
       coalesce(nullif(chat_tag, ''), nullif(username, '')) AS staff_tag, action, ticket_id,
       CASE WHEN forwarded_for IS NULL OR hop = '' THEN ip ELSE hop END AS ip,
       substr(coalesce(user_agent, ''), 1, 500) AS user_agent, details, ts AS created_at
FROM h
"""
