"""Ticket list views: filter, paging, customers waiting for a staff reply, and the event log."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    STATUS_ALIASES, col, display_number, first_filled, is_open, ntz_literal, wait_label,
    whole_minutes,
)
from ..functions.text import contains_folded
from .conversations import latest_messages

SORT_KEYS = ("opened_at", "closed_at", "ticket_number", "priority", "status", "rating")


def filter_tickets(tickets: DataFrame, status: str | None = None, category: str | None = None,
                   priority: str | None = None, user_id: str | None = None,
                   date_from: date | None = None, date_to: date | None = None,
                   search: str | None = None) -> DataFrame:
    """AND of the given filters.

    A known status (open, closed, archived) matches its English and Swedish labels
    exactly; another value matches itself.  Dates bound ``opened_at`` and
    ``date_to`` includes its whole day.  ``search`` is a literal, case- and
    accent-blind substring of ``user_tag``, ``subject`` or the ticket number.
    """
    cond = F.lit(True)
    if status:
        cond = cond & F.col("status").isin(*STATUS_ALIASES.get(status, (status,)))
    if category:
        cond = cond & (F.col("category") == category)
    if priority:
        cond = cond & (F.col("priority") == priority)
    if user_id:
        cond = cond & (F.col("user_id") == user_id)
    if date_from:
        start = datetime(date_from.year, date_from.month, date_from.day)
        cond = cond & (F.col("opened_at") >= ntz_literal(start))
    if date_to:
        end = datetime(date_to.year, date_to.month, date_to.day) + timedelta(days=1)
        cond = cond & (F.col("opened_at") < ntz_literal(end))
    if search:
        cond = cond & (contains_folded("user_tag", search) | contains_folded("subject", search)
                       | contains_folded(F.col("ticket_number").cast("string"), search))
    return tickets.filter(cond)


def page_tickets(tickets: DataFrame, sort: str = "opened_at", order: str = "DESC",
                 page: int = 1, limit: int = 20) -> DataFrame:
    """One page of tickets under an allow-listed sort, with ``total`` and
    ``total_pages``.  Ties break on ``id``; NULLs sort first ascending and last
    descending; text sorts by code point.

    The page is a global top-(page*limit) (``TakeOrderedAndProject``), and the
    totals come from a separate one-row aggregate, so no unpartitioned window runs
    over the table.
    """
    key = sort if sort in SORT_KEYS else "opened_at"
    direction = str(order).upper()
    direction = direction if direction in ("ASC", "DESC") else "DESC"
    limit = max(int(limit), 1)
    page = max(int(page), 1)
    key_col = F.col(key).asc_nulls_first() if direction == "ASC" else F.col(key).desc_nulls_last()
    first_row = (page - 1) * limit
    top = tickets.orderBy(key_col, F.col("id").asc()).limit(page * limit)
    ranked = top.withColumn(
        "_rn", F.row_number().over(Window.orderBy(key_col, F.col("id").asc())))
    total = tickets.select(F.count(F.lit(1))).scalar()
    return (ranked.filter(F.col("_rn") > first_row)
            .select((F.col("_rn") - first_row).cast("int").alias("position"), "id",
                    "ticket_number", "priority", "opened_at",
                    total.cast("long").alias("total"),
                    F.ceil(total / F.lit(limit)).cast("long").alias("total_pages")))


def waiting_tickets(tickets: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """OPEN tickets with a channel whose newest message (as of ``as_of``) is absent
    or not from staff, with ``last_msg_at`` and the time the customer has
    waited since (last message, else opening)."""
    last = latest_messages(messages, as_of).withColumnRenamed("ticket_id", "id")
    open_tickets = tickets.filter(is_open() & F.col("channel_id").isNotNull())
    return (open_tickets.join(last, "id", "left")
            .filter(F.coalesce(F.col("last_msg_is_staff"), F.lit(False)) == F.lit(False))
            .withColumn("waiting_since", F.coalesce("last_msg_at", "opened_at")))


def _clamp_stale_limit(limit: int) -> int:
    limit = int(limit) if limit else 10
    return min(max(limit, 1), 50)


def stale_tickets(tickets: DataFrame, messages: DataFrame, as_of: datetime,
                  threshold: int = 30, limit: int = 10, enabled: bool = True) -> DataFrame:
    """Customers who have waited longest for a staff reply.

    Answered tickets are removed before ranking, so they never push waiting ones
    out of the list.  ``limit`` is clamped to 1..50 (0 means 10); disabled gives
    no rows.
    """
    k = _clamp_stale_limit(limit)
    waiting = waiting_tickets(tickets, messages, as_of).withColumn(
        "waiting_minutes", whole_minutes("waiting_since", ntz_literal(as_of)).cast("long"))
    waiting = waiting.filter(F.col("waiting_minutes") >= threshold)
    if not enabled:
        waiting = waiting.filter(F.lit(False))
    order = [F.col("waiting_minutes").desc(), F.col("id").asc()]
    top = waiting.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "ticket_number", "waiting_minutes", "last_msg_at", "user_tag", "priority")


def reminders_due(tickets: DataFrame, messages: DataFrame, channels: DataFrame,
                  as_of: datetime, threshold: int = 30, cooldown: int = 30,
                  enabled: bool = True) -> DataFrame:
    """One reminder polling tick: waiting tickets whose channel still exists, that
    have waited at least ``threshold`` minutes and were last reminded at least
    ``cooldown`` minutes ago (or never)."""
    as_of_col = ntz_literal(as_of)
    epoch = ntz_literal(datetime(1970, 1, 1))
    waiting = waiting_tickets(tickets, messages, as_of)
    live = channels.select("channel_id").filter(F.col("channel_id").isNotNull())
    ref = F.coalesce("waiting_since", epoch)
    due = (waiting.join(live, "channel_id", "left_semi")
           .filter(ref <= as_of_col - F.expr(f"INTERVAL {int(threshold)} MINUTES"))
           .filter(F.col("last_reminder_at").isNull() |
                   (F.col("last_reminder_at") <= as_of_col - F.expr(f"INTERVAL {int(cooldown)} MINUTES"))))
    if not enabled:
        due = due.filter(F.lit(False))
    waited = whole_minutes(ref, as_of_col)
    return due.select(
        "id",
        display_number("ticket_number", "id").alias("display"),
        wait_label(waited).alias("wait_label"),
        first_filled("user_tag", "created_by", F.lit("—")).alias("customer"),
        first_filled("priority", F.lit("normal")).alias("priority"),
        as_of_col.cast("timestamp_ntz").alias("new_last_reminder_at"),
    )


def ticket_events(tickets: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Openings, closings and messages as one log, and a tick of the clock a day after ``as_of``.

    Continuous jobs run on it; the tick lets everything that is due by ``as_of`` happen.  Things without
    a time are no events, and a ticket that is open again was not closed.
    """
    def event(rows: DataFrame, name: str, source: Column, ticket: str | Column, time: str | Column,
              is_staff: Column = F.lit(None)) -> DataFrame:
        return rows.select(F.lit(name).alias("event"), source.cast("string").alias("source_id"),
                           col(ticket).cast("string").alias("ticket_id"), is_staff.cast("boolean").alias("is_staff"),
                           col(time).alias("ts")).where("ts is not null")

    reopened = F.coalesce(is_open(), F.lit(False))
    clock = tickets.sparkSession.range(1)
    return reduce(DataFrame.unionByName, [
        event(tickets, "opened", F.col("id"), "id", "opened_at"),
        event(tickets.where(~reopened), "closed", F.col("id"), "id", "closed_at"),
        event(messages, "message", F.col("id"), "ticket_id", "sent_at", F.coalesce("is_staff", F.lit(False))),
        event(clock, "tick", F.lit("clock"), F.lit(None), ntz_literal(as_of + timedelta(days=1)))])


# Reference SQL (DuckDB) with the default parameters of the jobs, used to test the
# operators above.
PAGE_TICKETS_SQL = """
SELECT CAST(rn - 25 AS INTEGER) AS position, id, ticket_number, priority, opened_at, total,
       CAST(ceil(total / 25.0) AS BIGINT) AS total_pages
FROM (SELECT id, ticket_number, priority, opened_at,
             row_number() OVER (ORDER BY priority ASC NULLS FIRST, id ASC) AS rn,
             count(*) OVER () AS total
      FROM tickets)
WHERE rn > 25 AND rn <= 50
"""

_WAITING_SQL = """
WITH m AS (
  SELECT ticket_id, sent_at, is_staff,
         row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC, id DESC) AS rn
  FROM ticket_messages WHERE sent_at <= TIMESTAMP '2025-07-06 23:59:59'),
w AS (
  SELECT t.*, m.sent_at AS last_msg_at, coalesce(m.sent_at, t.opened_at) AS since
  FROM tickets t LEFT JOIN m ON m.ticket_id = t.id AND m.rn = 1
  WHERE t.status IN ('open', 'Öppen') AND t.channel_id IS NOT NULL
    AND coalesce(m.is_staff, false) = false)
"""

STALE_TICKETS_SQL = _WAITING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY waiting_minutes DESC, id) AS INTEGER) AS rank,
       id, ticket_number, waiting_minutes, last_msg_at, user_tag, priority
FROM (SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2025-07-06 23:59:59') - epoch_us(since))
                           / 60000000.0) AS BIGINT) AS waiting_minutes FROM w)
WHERE waiting_minutes >= 30
ORDER BY rank LIMIT 10
"""

REMINDERS_DUE_SQL = _WAITING_SQL + """,
d AS (
  SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2025-07-06 23:59:59')
                        - epoch_us(coalesce(since, TIMESTAMP '1970-01-01 00:00:00')))
                       / 60000000.0) AS BIGINT) AS waited
  FROM w WHERE channel_id IN (SELECT channel_id FROM ticket_channels))
SELECT id,
       CASE WHEN ticket_number IS NULL OR ticket_number = 0 THEN substr(id, 1, 8)
            ELSE '#' || ticket_number END AS display,
       CASE WHEN waited >= 60 THEN (waited // 60) || 'h ' || (waited % 60) || 'm'
            ELSE waited || 'm' END AS wait_label,
       coalesce(nullif(user_tag, ''), nullif(created_by, ''), '—') AS customer,
       coalesce(nullif(priority, ''), 'normal') AS priority,
       TIMESTAMP '2025-07-06 23:59:59' AS new_last_reminder_at
FROM d
WHERE coalesce(since, TIMESTAMP '1970-01-01 00:00:00')
        <= TIMESTAMP '2025-07-06 23:59:59' - INTERVAL 30 MINUTE
  AND (last_reminder_at IS NULL
       OR last_reminder_at <= TIMESTAMP '2025-07-06 23:59:59' - INTERVAL 30 MINUTE)
"""

TICKET_EVENTS_SQL = """
SELECT 'opened' AS event, id AS source_id, id AS ticket_id, CAST(NULL AS BOOLEAN) AS is_staff, opened_at AS ts
FROM tickets WHERE opened_at IS NOT NULL
UNION ALL SELECT 'closed', id, id, NULL, closed_at FROM tickets
WHERE closed_at IS NOT NULL AND coalesce(status, '') NOT IN ('open', 'Öppen')
UNION ALL SELECT 'message', CAST(id AS VARCHAR), ticket_id, coalesce(is_staff, false), sent_at
FROM ticket_messages WHERE sent_at IS NOT NULL
UNION ALL SELECT 'tick', 'clock', NULL, NULL, TIMESTAMP '2025-07-07 23:59:59'
"""
