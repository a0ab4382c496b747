"""Ticket state from the ordered action log: column writes, staff log rows,
panel reply screening and model priority answers.

Actions are applied in (ts, seq) order, each column taking its last write.  That
is a per-ticket ``max_by`` keyed on (ts, seq) for each column, an aggregate with
map-side partial aggregation, followed by one left join to the snapshot: no
per-ticket sort of the whole log and no sequential replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import string_field, strict_json
from ..functions.columns import (
    CLOSED_STATUSES, OPEN_STATUSES, STATUS_CLOSED, first_filled, is_archived, is_closed,
    null_if_empty, trim_white, truncate_to_second,
)
from ..sources.schemas import TICKETS
from ..sources.tables import drop_copies

UPDATE_FIELDS = ("status", "priority", "claimed_by", "claimed_by_tag")
WRITABLE = {
    "status": "string", "priority": "string", "claimed_by": "string", "claimed_by_tag": "string",
    "closed_at": "timestamp_ntz", "pending_close": "boolean", "close_reason": "string",
    "close_requested_by": "string", "closed_by": "string", "closed_by_id": "string",
    "last_reminder_at": "timestamp_ntz",
}


def unique_actions(actions: DataFrame) -> DataFrame:
    """Redelivered actions are exact copies sharing ``seq``; keep one of each."""
    return drop_copies(actions)


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _update_accepted() -> Column:
    any_field = F.lit(False)
    for f in UPDATE_FIELDS:
        any_field = any_field | _filled(f)
    return (F.col("kind") == "update") & any_field


def column_writes(actions: DataFrame) -> DataFrame:
    """One row per action with, for every writable column, a struct ``(v)`` when
    the action writes it (NULL writes included) and NULL when it does not."""
    kind = F.col("kind")
    at = truncate_to_second("ts")
    upd = _update_accepted()

    def w(cond: Column, value: Column, dtype: str) -> Column:
        return F.when(cond, F.struct(value.cast(dtype).alias("v")))

    writes = {
        "status": F.when(upd & _filled("status"), F.col("status"))
        .when(kind == "close", F.lit(STATUS_CLOSED)),
        "priority": F.when(upd & _filled("priority"), F.col("priority"))
        .when(kind == "priority", F.col("priority")),
        "claimed_by": F.when(upd & _filled("claimed_by"), F.col("claimed_by"))
        .when(kind == "claim", F.col("actor_id")),
        "claimed_by_tag": F.when(upd & _filled("claimed_by_tag"), F.col("claimed_by_tag"))
        .when(kind == "claim", F.col("actor_tag")),
    }
    conds = {
        "status": (upd & _filled("status")) | (kind == "close"),
        "priority": (upd & _filled("priority")) | (kind == "priority"),
        "claimed_by": (upd & _filled("claimed_by")) | (kind == "claim"),
        "claimed_by_tag": (upd & _filled("claimed_by_tag")) | (kind == "claim"),
        "closed_at": (upd & F.col("status").isin(*CLOSED_STATUSES)) | (kind == "close"),
        "pending_close": kind.isin("request_close", "close"),
        "close_reason": kind == "request_close",
        "close_requested_by": kind == "request_close",
        "closed_by": kind == "close",
        "closed_by_id": kind == "close",
        "last_reminder_at": kind == "reminded",
    }
    values = {
        **writes,
        "closed_at": at,
        "pending_close": kind == "request_close",
        "close_reason": null_if_empty("text"),
        "close_requested_by": F.col("actor_tag"),
        "closed_by": F.col("actor_tag"),
        "closed_by_id": F.col("actor_id"),
        "last_reminder_at": at,
    }
    return actions.select(
        "ticket_id", "ts", "seq", "actor_id",
        *[w(conds[c], values[c], dtype).alias(c) for c, dtype in WRITABLE.items()])


def last_writes(actions: DataFrame) -> DataFrame:
    """Per ticket, the last write to each column by (ts, seq)."""
    writes = column_writes(actions)
    order = F.struct("ts", "seq")
    return writes.groupBy("ticket_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in WRITABLE])


def overlay_writes(tickets: DataFrame, latest: DataFrame) -> DataFrame:
    """The snapshot with each column replaced by its last write, where there is one.
    ``latest`` holds ``ticket_id`` and one ``struct(v)`` column per written column."""
    latest = latest.select(F.col("ticket_id").alias("id"),
                           *[F.col(c).alias("_w_" + c) for c in WRITABLE])
    joined = tickets.join(latest, "id", "left")
    return joined.select(*[
        (F.when(F.col("_w_" + f.name).isNotNull(), F.col(f"_w_{f.name}.v"))
         .otherwise(F.col(f.name)) if f.name in WRITABLE else F.col(f.name))
        .cast(f.dataType).alias(f.name)
        for f in TICKETS.fields])


def apply_ticket_actions(tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Current tickets: the snapshot with every column's last write applied.
    Actions on unknown tickets are ignored; untouched columns keep their values.
    Redelivered copies need no removal: writing a value twice changes nothing."""
    return overlay_writes(tickets, last_writes(actions.filter(F.col("ticket_id").isNotNull())))


def ticket_field_history(tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Every change of a ticket's status, priority or claim, with the value before and after it.

    Each value is compared with the write before it, the first with the snapshot; writes that
    leave the value as it was are not listed.  So a field's rows form a chain from the snapshot
    to the current value.  Only the three fields' writes are sorted, per ticket and field; a
    redelivered copy follows its original and is a write without effect.
    """
    fields = ("status", "priority", "claimed_by")
    writes = column_writes(actions.filter(F.col("ticket_id").isNotNull()))
    listed = writes.select("ticket_id", "ts", "seq", "actor_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("new")) for f in fields]))).filter("new is not null")
    start = tickets.select(F.col("id").alias("ticket_id"), F.create_map(*[
        x for f in fields for x in (F.lit(f), F.col(f))]).alias("start"))
    order = Window.partitionBy("ticket_id", "field").orderBy("ts", "seq")
    before = F.lag("new").over(order)
    chain = listed.join(start, "ticket_id").withColumn(
        "old_value", F.when(before.isNull(), F.col("start")[F.col("field")]).otherwise(before["v"]))
    return chain.filter(~F.col("old_value").eqNullSafe(F.col("new.v"))).select(
        "seq", "field", "ticket_id", "old_value", F.col("new.v").alias("new_value"), "actor_id",
        truncate_to_second("ts").alias("changed_at"))


def reopened_tickets(actions: DataFrame) -> DataFrame:
    """Tickets reopened after being closed, from the status writes of the action
    log in (ts, seq) order: per ticket, the number of reopenings (an OPEN status
    written right after a CLOSED one), the whole minutes spent closed before each
    (from the first of the closing writes in a row), summed, and the last reopening.

    Status writes are a small slice of the log, so one window per ticket over
    them is cheap even for a ticket with many other actions.
    """
    acts = unique_actions(actions).filter(F.col("ticket_id").isNotNull())
    writes = acts.filter(((F.col("kind") == "update") & _filled("status")) |
                         (F.col("kind") == "close")).select(
        "ticket_id", "ts", "seq",
        F.when(F.col("kind") == "close", F.lit(STATUS_CLOSED)).otherwise(F.col("status"))
        .alias("_status"))
    closed = F.col("_status").isin(*CLOSED_STATUSES)
    w = Window.partitionBy("ticket_id").orderBy("ts", "seq")
    writes = writes.withColumn("_closed", closed) \
        .withColumn("_prev_closed", F.lag("_closed").over(w))
    writes = writes.withColumn("_since", F.last(
        F.when(F.col("_closed") & ~F.coalesce(F.col("_prev_closed"), F.lit(False)), F.col("ts")),
        ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    writes = writes.withColumn("_closed_since", F.lag("_since").over(w))
    reopen = writes.filter(F.col("_status").isin(*OPEN_STATUSES) &
                           (F.col("_prev_closed") == F.lit(True)))
    return reopen.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("reopens"),
        F.sum(F.timestamp_diff("MINUTE", F.col("_closed_since"), F.col("ts"))).alias("_m"),
        F.max("ts").alias("last_reopened_at")).select(
        "ticket_id", F.col("reopens").cast("long").alias("reopens"),
        F.col("_m").cast("long").alias("minutes_closed"), "last_reopened_at")


# Reference SQL (DuckDB), used to test ``reopened_tickets``.
REOPENED_TICKETS_SQL = """
WITH a AS (SELECT DISTINCT * FROM ticket_actions WHERE ticket_id IS NOT NULL),
w AS (
  SELECT ticket_id, ts, seq, CASE WHEN kind = 'close' THEN 'Stängd' ELSE status END AS st
  FROM a WHERE kind = 'close' OR (kind = 'update' AND coalesce(status, '') <> '')),
x AS (
  SELECT *, st IN ('closed', 'Stängd') AS c,
         sum(CASE WHEN st IN ('closed', 'Stängd') THEN 0 ELSE 1 END)
           OVER (PARTITION BY ticket_id ORDER BY ts, seq) AS grp,
         lag(st IN ('closed', 'Stängd')) OVER (PARTITION BY ticket_id ORDER BY ts, seq) AS pc
  FROM w),
y AS (
  SELECT x.*, min(CASE WHEN c THEN ts END) OVER (PARTITION BY ticket_id, grp) AS run_start,
         lag(grp) OVER (PARTITION BY ticket_id ORDER BY ts, seq) AS prev_grp
  FROM x),
r AS (
  SELECT y.ticket_id, y.ts,
         (SELECT min(z.run_start) FROM y z
          WHERE z.ticket_id = y.ticket_id AND z.grp = y.prev_grp) AS since
  FROM y WHERE st IN ('open', 'Öppen') AND pc)
SELECT ticket_id, count(*) AS reopens,
       sum(CAST(trunc((epoch_us(ts) - epoch_us(since)) / 60000000.0) AS BIGINT)) AS minutes_closed,
       max(ts) AS last_reopened_at
FROM r GROUP BY ticket_id
"""


def action_logs(actions: DataFrame) -> DataFrame:
    """Staff log rows and audit actions produced by the action log, one per
    producing action (keyed by its seq)."""
    acts = unique_actions(actions)
    kind = F.col("kind")
    upd = _update_accepted()
    details_json = F.to_json(F.struct(*[F.col(f) for f in UPDATE_FIELDS]))
    note = (kind == "note") & _filled("text")
    action = (F.when(upd, F.lit("update")).when(kind == "request_close", F.lit("close"))
              .when(kind == "claim", F.lit("claim")).when(kind == "priority", F.lit("priority"))
              .when(note, F.lit("note")))
    details = (F.when(upd, details_json)
               .when(kind == "request_close", first_filled("text", F.lit("Closed via panel")))
               .when(kind == "priority", F.col("priority"))
               .when(note, F.col("text")))
    audit = (F.when(upd, F.lit("ticket_update")).when(kind == "request_close", F.lit("ticket_close"))
             .when((kind == "claim") & (F.col("source") == "panel"), F.lit("ticket_claim")))
    staff_id = F.when(kind == "request_close", first_filled("actor_id", F.lit("0"))) \
        .otherwise(F.col("actor_id"))
    return (acts.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("seq", "ticket_id", staff_id.alias("staff_id"),
                    F.col("actor_tag").alias("staff_tag"), "action", details.alias("details"),
                    audit.alias("audit_action"),
                    truncate_to_second("ts").alias("performed_at")))


MAX_REPLY_IMAGES = 5


def screen_panel_replies(actions: DataFrame, tickets: DataFrame) -> DataFrame:
    """First verdict per panel reply: ``empty``, ``not_found``, ``closed``,
    ``too_many_images`` or ``accepted``; accepted replies become pending outbound
    staff messages with image attachments."""
    replies = unique_actions(actions).filter(F.col("kind") == "reply")
    status = tickets.select(F.col("id").alias("ticket_id"), F.col("status").alias("_status"),
                            F.lit(True).alias("_known"))
    staged = replies.join(status, "ticket_id", "left")
    n_urls = F.coalesce(F.size("image_urls"), F.lit(0))
    n_urls = F.when(n_urls < 0, 0).otherwise(n_urls)
    blank = F.coalesce(trim_white("text") == "", F.lit(True))
    verdict = (F.when(blank & (n_urls == 0), F.lit("empty"))
               .when(F.col("_known").isNull(), F.lit("not_found"))
               .when(is_closed("_status") | is_archived("_status"), F.lit("closed"))
               .when(n_urls > MAX_REPLY_IMAGES, F.lit("too_many_images"))
               .otherwise(F.lit("accepted")))
    staged = staged.withColumn("verdict", verdict)
    ok = F.col("verdict") == "accepted"
    attachments = F.when(n_urls > 0, F.to_json(F.transform("image_urls", lambda u: F.struct(
        u.alias("url"),
        first_filled(F.substring_index(u, "/", -1), F.lit("image")).alias("name"),
        F.lit("image/unknown").alias("type"))), {"ignoreNullFields": "false"}))
    return staged.select(
        "seq", "ticket_id", "verdict",
        F.when(ok, first_filled("actor_id", F.lit("0"))).alias("author_id"),
        F.when(ok, F.col("actor_tag")).alias("author_tag"),
        F.when(ok, F.lit(True)).alias("is_staff"),
        F.when(ok, F.lit("pending")).alias("discord_msg_id"),
        F.when(ok, F.coalesce(trim_white("text"), F.lit(""))).alias("content"),
        F.when(ok, attachments).alias("attachments"),
        F.when(ok, truncate_to_second("ts")).alias("sent_at"))


def parse_priority_answer(raw: Column) -> Column:
    """'low' or 'urgent' when the stored model answer (code fences removed) is a
    JSON object whose priority says so; anything else is 'normal'."""
    cleaned = trim_white(F.replace(F.replace(raw, F.lit("```json"), F.lit("")),
                                   F.lit("```"), F.lit("")))
    value = string_field(strict_json(cleaned), "priority")
    return F.when(value.isin("low", "urgent"), value).otherwise(F.lit("normal"))


def apply_priority_responses(actions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Latest stored model urgency answer per ticket, parsed, and the priority it
    leads to: only 'low' or 'urgent' overwrite the current priority."""
    answers = unique_actions(actions).filter(
        (F.col("kind") == "ai_priority") & F.col("ticket_id").isNotNull())
    latest = answers.groupBy("ticket_id").agg(
        F.max_by(F.col("text"), F.struct("ts", "seq")).alias("raw"))
    current = tickets.select(F.col("id").alias("ticket_id"), F.col("priority").alias("_current"))
    joined = latest.join(current, "ticket_id")
    parsed = parse_priority_answer(F.col("raw"))
    new = F.when(F.col("parsed") == "normal", F.col("_current")).otherwise(F.col("parsed"))
    return (joined.withColumn("parsed", parsed).withColumn("new_priority", new)
            .select("ticket_id", "parsed", "new_priority",
                    (~F.col("new_priority").eqNullSafe(F.col("_current"))).alias("changed")))
