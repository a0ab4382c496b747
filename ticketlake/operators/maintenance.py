"""Table maintenance: settling close requests, retention and purging.

Each step maps a snapshot to a new snapshot with a projection or an anti join;
nothing is updated in place.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    STATUS_ARCHIVED, STATUS_CLOSED, first_filled, is_archived, is_closed, ntz_literal,
)


def settle_close_requests(tickets: DataFrame, channels: DataFrame, as_of: datetime) -> DataFrame:
    """Tickets with a pending close request and a channel, closed at ``as_of``.

    Adds ``channel_exists``; when the channel still exists the closer is the
    requester (else 'Admin Panel') with closer id '0', otherwise the closer columns
    keep their values.  Returns every ticket (unsettled ones unchanged) with a
    ``settled`` flag.
    """
    live = channels.select("channel_id").filter(F.col("channel_id").isNotNull()).distinct() \
        .withColumn("channel_exists", F.lit(True))
    staged = tickets.join(live, "channel_id", "left") \
        .withColumn("channel_exists", F.coalesce("channel_exists", F.lit(False)))
    settle = F.coalesce(F.col("pending_close"), F.lit(False)) & F.col("channel_id").isNotNull()
    exists = F.col("channel_exists")
    return staged.select(
        *[c for c in tickets.columns if c not in (
            "pending_close", "status", "closed_at", "closed_by", "closed_by_id")],
        F.when(settle, F.lit(False)).otherwise(F.col("pending_close")).alias("pending_close"),
        F.when(settle, F.lit(STATUS_CLOSED)).otherwise(F.col("status")).alias("status"),
        F.when(settle, ntz_literal(as_of)).otherwise(F.col("closed_at"))
        .alias("closed_at"),
        F.when(settle & exists, first_filled("close_requested_by", F.lit("Admin Panel")))
        .otherwise(F.col("closed_by")).alias("closed_by"),
        F.when(settle & exists, F.lit("0")).otherwise(F.col("closed_by_id")).alias("closed_by_id"),
        "channel_exists", settle.alias("settled"),
    )


def archive_closed(tickets: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """CLOSED tickets closed strictly before ``as_of - days`` become 'Arkiverad'
    (``archived`` = true).  With ``days < 1`` nothing changes.  Idempotent."""
    if days < 1:
        flag = F.lit(False)
    else:
        cutoff = as_of - timedelta(days=days)
        flag = F.coalesce(is_closed() & (F.col("closed_at") < ntz_literal(cutoff)), F.lit(False))
    return tickets.withColumn("archived", flag).withColumn(
        "status", F.when(F.col("archived"), F.lit(STATUS_ARCHIVED)).otherwise(F.col("status")))


def purge_ids(tickets: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Ids of ARCHIVED tickets closed strictly before ``as_of - days``."""
    cutoff = as_of - timedelta(days=days)
    return tickets.filter(is_archived() & (F.col("closed_at") < ntz_literal(cutoff))) \
        .select(F.col("id").alias("ticket_id")).distinct()


def delete_requests(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids of existing tickets whose deletion an admin asked for in the panel."""
    asked = changes.filter("target = 'ticket' and op = 'delete' and role = 'admin'").select("ticket_id").distinct()
    return asked.join(tickets.select(F.col("id").alias("ticket_id")), "ticket_id", "left_semi")


def purge_tickets(tickets: DataFrame, ids: DataFrame, **children: DataFrame) -> dict[str, DataFrame]:
    """Kept rows of each table after deleting the given tickets with their rows in the tables
    ``children`` (by name).  Rows of other or no tickets stay, and audit rows are never touched."""
    return {
        "tickets": tickets.join(ids.withColumnRenamed("ticket_id", "id"), "id", "left_anti").select(*tickets.columns),
        **{name: rows.join(ids, "ticket_id", "left_anti").select(*rows.columns) for name, rows in children.items()},
    }


def double_messages(messages: DataFrame) -> DataFrame:
    """Chat messages stored more than once: id, ticket_id and the id of the row that stays, the lowest.

    Rows without a chat id, such as replies still to be sent, are nobody's copies.
    """
    chat = messages.filter(F.col("discord_msg_id").rlike("^[0-9]+\\z")).select("id", "ticket_id", "discord_msg_id")
    key = ["ticket_id", "discord_msg_id"]
    repeated = chat.groupBy(*key).agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1")
    return chat.join(repeated, key).filter("id <> kept_id").select("id", "ticket_id", "kept_id")


# Reference SQL (DuckDB) with the report instant 2025-07-06 23:59:59, used to test
# the operators above.
ARCHIVE_CLOSED_SQL = """
SELECT id,
       CASE WHEN a THEN 'Arkiverad' ELSE status END AS status, a AS archived
FROM (SELECT id, status,
             coalesce(status IN ('closed', 'Stängd')
                      AND closed_at < TIMESTAMP '2025-06-29 23:59:59', false) AS a
      FROM tickets)
"""

SETTLE_CLOSE_REQUESTS_SQL = """
SELECT t.id, c.channel_id IS NOT NULL AS channel_exists, 'Stängd' AS status,
       CASE WHEN c.channel_id IS NOT NULL THEN coalesce(nullif(t.close_requested_by, ''), 'Admin Panel')
            ELSE t.closed_by END AS closed_by,
       CASE WHEN c.channel_id IS NOT NULL THEN '0' ELSE t.closed_by_id END AS closed_by_id,
       TIMESTAMP '2025-07-06 23:59:59' AS closed_at, false AS pending_close
FROM tickets t LEFT JOIN (SELECT DISTINCT channel_id FROM ticket_channels) c
  ON c.channel_id = t.channel_id
WHERE t.pending_close AND t.channel_id IS NOT NULL
"""

DOUBLE_MESSAGES_SQL = """
SELECT id, ticket_id, kept_id
FROM (SELECT id, ticket_id, min(id) OVER (PARTITION BY ticket_id, discord_msg_id) AS kept_id
      FROM ticket_messages WHERE regexp_full_match(discord_msg_id, '[0-9]+'))
WHERE id <> kept_id
"""
