"""Closing notices: one row per closed ticket and recipient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    duration_label, epoch_micros, first_filled, is_closed, null_if_empty,
)
from .conversations import message_counts


def closure_notices(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per CLOSED ticket with a close time: a direct-message notice to the creator
    and an e-mail notice when an address is known, with the ticket summary and the
    open duration ('<m>m <s>s', never hours)."""
    closed = tickets.filter(is_closed() & F.col("closed_at").isNotNull())
    counts = message_counts(messages).withColumnRenamed("ticket_id", "id")
    micros = epoch_micros("closed_at") - epoch_micros("opened_at")
    seconds = F.floor(micros / F.lit(1_000_000.0) + F.lit(0.5)).cast("long")
    duration = F.when(F.col("opened_at").isNull(), F.lit("—")).otherwise(duration_label(seconds))
    recipients = F.filter(F.array(
        F.struct(F.lit("dm").alias("kind"), null_if_empty("created_by_id").alias("recipient")),
        F.struct(F.lit("email").alias("kind"), null_if_empty("email").alias("recipient"))),
        lambda r: r["recipient"].isNotNull())
    staged = closed.join(counts, "id", "left").select(
        "*", F.explode(recipients).alias("_r"))
    return staged.select(
        F.col("id").alias("ticket_id"), F.col("_r.kind").alias("kind"),
        F.col("_r.recipient").alias("recipient"),
        F.substring("id", 1, 8).alias("short_id"),
        first_filled("type", F.lit("—")).alias("type"),
        first_filled("subject", F.lit("—")).alias("subject"),
        first_filled("created_by", F.lit("—")).alias("opener"),
        first_filled("closed_by", F.lit("—")).alias("closer"),
        duration.alias("duration"),
        F.coalesce("total", F.lit(0)).cast("long").alias("message_count"))


# Reference SQL (DuckDB), used to test the operator above.
CLOSURE_NOTICES_SQL = """
WITH t AS (
  SELECT *, CAST(floor((epoch_us(closed_at) - epoch_us(opened_at)) / 1000000.0 + 0.5) AS BIGINT) AS s
  FROM tickets WHERE status IN ('closed', 'Stängd') AND closed_at IS NOT NULL),
n AS (SELECT ticket_id, count(*) AS c FROM ticket_messages GROUP BY 1),
r AS (
  SELECT id, 'dm' AS kind, created_by_id AS recipient FROM t WHERE coalesce(created_by_id, '') <> ''
  UNION ALL
  SELECT id, 'email', email FROM t WHERE coalesce(email, '') <> '')
SELECT t.id AS ticket_id, r.kind, r.recipient, substr(t.id, 1, 8) AS short_id,
       coalesce(nullif(t.type, ''), '—') AS type, coalesce(nullif(t.subject, ''), '—') AS subject,
       coalesce(nullif(t.created_by, ''), '—') AS opener,
       coalesce(nullif(t.closed_by, ''), '—') AS closer,
       CASE WHEN t.opened_at IS NULL THEN '—'
            WHEN floor(t.s / 60) > 0 THEN CAST(floor(t.s / 60) AS BIGINT) || 'm ' || (t.s - 60 * floor(t.s / 60))::BIGINT || 's'
            ELSE t.s || 's' END AS duration,
       coalesce(n.c, 0) AS message_count
FROM r JOIN t ON t.id = r.id LEFT JOIN n ON n.ticket_id = t.id
"""
