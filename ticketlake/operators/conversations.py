"""Per-ticket views of the message log: last message, threads, slices and pages.

The message table is the largest input and one help ticket can hold a large share
of it, so every per-ticket step here either aggregates with map-side partial
aggregation or limits each ticket's rows with a ``row_number`` filter that Spark
pushes below the shuffle (``WindowGroupLimit``): no step sorts a whole hot ticket
in one task unless the output itself must hold the whole thread.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, ntz_from_epoch_micros, ntz_literal, rounded_mean


_SHIFT = "CAST(100000000000000000000 AS DECIMAL(38,0))"   # 10^20
_ID_OFFSET = "CAST(9223372036854775808 AS DECIMAL(38,0))"  # 2^63


def _packed_position(sent_at: str, msg_id: str, is_staff: str):
    """One DECIMAL(38,0) that orders like (sent_at, id) and carries the staff flag.

    ``micros(sent_at) * 10^20 + 3 * (id + 2^63) + code`` with code 0/1/2 for
    NULL/false/true: the second term is below 10^20 for every BIGINT id, so the
    order is exactly (sent_at, id).  A max over it is a hash aggregate with
    map-side partial aggregation (a max over a struct would sort instead).
    """
    us = epoch_micros(sent_at).cast("decimal(38,0)")
    code = F.when(F.col(is_staff).isNull(), 0).when(F.col(is_staff), 2).otherwise(1)
    return (us * F.expr(_SHIFT)
            + (F.col(msg_id).cast("decimal(38,0)") + F.expr(_ID_OFFSET)) * 3 + code)


def _unpacked(packed: str) -> list:
    rest = F.pmod(F.col(packed), F.expr(_SHIFT))
    micros = ((F.col(packed) - rest) / F.expr(_SHIFT)).cast("long")
    code = F.pmod(rest, F.lit(3))
    msg_id = ((rest - code) / 3 - F.expr(_ID_OFFSET)).cast("long")
    staff = F.when(code == 2, F.lit(True)).when(code == 1, F.lit(False))
    return [msg_id.alias("last_msg_id"),
            ntz_from_epoch_micros(micros).alias("last_msg_at"),
            staff.alias("last_msg_is_staff")]


def latest_messages(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Newest message per ticket by (sent_at, id), among messages sent at or before
    ``as_of``: ``ticket_id, last_msg_id, last_msg_at, last_msg_is_staff``.

    One hash aggregate over a packed (sent_at, id, is_staff) key: partial
    aggregation collapses each ticket to one row per map task before the shuffle,
    so a ticket with a large share of all messages costs no more than any other.
    """
    m = messages
    if as_of is not None:
        m = m.filter(F.col("sent_at") <= ntz_literal(as_of))
    newest = m.filter(F.col("sent_at").isNotNull() & F.col("id").isNotNull()) \
        .groupBy("ticket_id").agg(F.max(_packed_position("sent_at", "id", "is_staff")).alias("_p"))
    return newest.select("ticket_id", *_unpacked("_p"))


def last_message(tickets: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Every ticket with the id, time and staff flag of its newest message as of
    ``as_of`` (all NULL when it has none); messages of unknown tickets are ignored."""
    last = latest_messages(messages, as_of)
    return tickets.select("id").join(
        last.withColumnRenamed("ticket_id", "id"), "id", "left")


def first_staff_replies(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per ticket, the first staff message sent at or after the ticket opened, by
    (sent_at, id), and the whole minutes from opening to it: the value a ticket's
    recorded ``first_response_at`` is meant to hold, derived from the message log.

    The opening time travels to the messages with a join on ``ticket_id``; the
    earliest reply is then a min over the packed (sent_at, id) key, a hash
    aggregate with partial aggregation.
    """
    opened = tickets.select(F.col("id").alias("ticket_id"), F.col("opened_at").alias("_opened"))
    staff = (messages.filter((F.col("is_staff") == F.lit(True)) & F.col("sent_at").isNotNull()
                             & F.col("id").isNotNull())
             .join(opened, "ticket_id")
             .filter(F.col("sent_at") >= F.col("_opened")))
    first = staff.groupBy("ticket_id").agg(
        F.min(_packed_position("sent_at", "id", "is_staff")).alias("_p"))
    first = first.select("ticket_id", *_unpacked("_p")).select(
        "ticket_id", F.col("last_msg_id").alias("first_reply_id"),
        F.col("last_msg_at").alias("first_staff_reply_at"))
    return (tickets.select(F.col("id").alias("ticket_id"), "opened_at",
                           F.col("first_response_at").alias("recorded_first_response_at"))
            .join(first, "ticket_id", "left")
            .select("ticket_id", "opened_at", "first_reply_id", "first_staff_reply_at",
                    F.timestamp_diff("MINUTE", F.col("opened_at"), F.col("first_staff_reply_at"))
                    .alias("response_minutes"),
                    "recorded_first_response_at"))


def staff_reply_waits(messages: DataFrame) -> DataFrame:
    """Every staff message that answers a waiting customer (the message before it
    in the ticket, by (sent_at, id), is a customer's), with ``waiting_since``: the
    first message of that unanswered customer run.

    Worked per (ticket, day) so a ticket holding a large share of all messages is
    split over many tasks: within a day a window finds the runs, and a run that
    began on an earlier day is traced over one summary row per (ticket, day).
    """
    m = messages.filter(F.col("sent_at").isNotNull() & F.col("id").isNotNull()).select(
        "ticket_id", "id", "author_id", "sent_at",
        F.coalesce(F.col("is_staff"), F.lit(False)).alias("_staff"),
        F.to_date("sent_at").alias("_day"))
    in_day = Window.partitionBy("ticket_id", "_day").orderBy("sent_at", "id")
    m = m.withColumn("_prev", F.lag("_staff").over(in_day))
    m = m.withColumn("_run", F.last(F.when(~F.col("_staff") & F.col("_prev"), F.col("sent_at")),
                                    ignorenulls=True)
                     .over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    position = _packed_position("sent_at", "id", "_staff")
    days = m.groupBy("ticket_id", "_day").agg(
        F.max_by(F.col("_staff"), position).alias("_last_staff"),
        F.max_by(F.col("_run"), position).alias("_end_run"),
        F.min("sent_at").alias("_first"))
    by_day = Window.partitionBy("ticket_id").orderBy("_day")
    days = days.withColumn("_prev_last_staff", F.lag("_last_staff").over(by_day))
    # Start of the customer run still open at the end of each day, where one is.
    own = (F.when(F.col("_last_staff"), F.lit(None))
           .when(F.col("_end_run").isNotNull(), F.col("_end_run"))
           .when(F.coalesce(F.col("_prev_last_staff"), F.lit(True)), F.col("_first")))
    days = days.withColumn("_open_end", F.when(~F.col("_last_staff"), F.last(own, ignorenulls=True)
                                                .over(by_day.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow))))
    days = days.withColumn("_carry", F.when(F.col("_prev_last_staff") == F.lit(False),
                                            F.lag("_open_end").over(by_day)))
    joined = m.join(days.select("ticket_id", "_day", "_prev_last_staff", "_carry", "_first"),
                    ["ticket_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last_staff"))
    since = F.coalesce(F.col("_run"), F.when(F.col("_prev_last_staff") == F.lit(False),
                                             F.col("_carry")).otherwise(F.col("_first")))
    return (joined.filter(F.col("_staff") & (prev == F.lit(False)))
            .select("ticket_id", F.col("id").alias("message_id"), "author_id", "sent_at",
                    since.alias("waiting_since")))


def staff_response_times(messages: DataFrame) -> DataFrame:
    """Per staff member and day of the reply: replies to waiting customers, their
    mean wait in whole minutes (1 decimal, rounded half away from zero) and the
    longest wait."""
    waits = staff_reply_waits(messages).withColumn(
        "_w", F.timestamp_diff("MINUTE", F.col("waiting_since"), F.col("sent_at")))
    agg = waits.groupBy(F.col("author_id").alias("staff_id"), F.to_date("sent_at").alias("date")) \
        .agg(F.count(F.lit(1)).alias("replies"), F.sum("_w").alias("_s"),
             F.max("_w").alias("max_wait_minutes"))
    return agg.select("staff_id", "date", F.col("replies").cast("long").alias("replies"),
                      rounded_mean(F.col("_s"), F.col("replies"), 1).alias("avg_wait_minutes"),
                      F.col("max_wait_minutes").cast("long").alias("max_wait_minutes"))


def _message_struct():
    return F.struct("sent_at", "id", "author_id", "author_tag", "is_staff",
                    "content", "attachments")


def ticket_detail(tickets: DataFrame, messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Each ticket nested with its messages (oldest first, ties by id) and its staff
    log (newest first, ties by id); empty arrays when there are none.

    The nested output holds a whole thread per row by definition, so the largest
    ticket bounds the size of one row.
    """
    threads = messages.groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(_message_struct())).alias("_m"))
    threads = threads.select(
        F.col("ticket_id").alias("id"),
        F.transform("_m", lambda m: F.struct(
            m["id"].alias("id"), m["sent_at"].alias("sent_at"),
            m["author_id"].alias("author_id"), m["author_tag"].alias("author_tag"),
            m["is_staff"].alias("is_staff"), m["content"].alias("content"),
            m["attachments"].alias("attachments"))).alias("messages"))
    # Newest first (NULL times last), ties by id ascending: sort ascending on
    # (time is NULL, negated epoch micros, id).
    log_key = F.struct(
        F.col("performed_at").isNull().alias("n"),
        (-epoch_micros("performed_at")).alias("k"),
        "id", "performed_at", "staff_id", "staff_tag", "action", "details")
    history = logs.groupBy("ticket_id").agg(F.sort_array(F.collect_list(log_key)).alias("_l"))
    history = history.select(
        F.col("ticket_id").alias("id"),
        F.transform("_l", lambda x: F.struct(
            x["id"].alias("id"), x["performed_at"].alias("performed_at"),
            x["staff_id"].alias("staff_id"), x["staff_tag"].alias("staff_tag"),
            x["action"].alias("action"), x["details"].alias("details"))).alias("logs"))
    empty_m = F.array().cast(
        "array<struct<id:bigint,sent_at:timestamp_ntz,author_id:string,author_tag:string,"
        "is_staff:boolean,content:string,attachments:string>>")
    empty_l = F.array().cast(
        "array<struct<id:bigint,performed_at:timestamp_ntz,staff_id:string,"
        "staff_tag:string,action:string,details:string>>")
    return (tickets.select("id")
            .join(threads, "id", "left")
            .join(history, "id", "left")
            .select("id", F.coalesce("messages", empty_m).alias("messages"),
                    F.coalesce("logs", empty_l).alias("logs")))


def numbered_messages(messages: DataFrame, limit: int, descending: bool = False) -> DataFrame:
    """The first ``limit`` messages of each ticket by sent_at (ties by id ascending),
    numbered from 1 in ``position``.

    The ``row_number() <= limit`` filter is planned as a group limit below the
    shuffle, so at most ``limit`` rows per ticket and map task are exchanged.
    """
    order = F.col("sent_at").desc_nulls_last() if descending else F.col("sent_at").asc_nulls_first()
    w = Window.partitionBy("ticket_id").orderBy(order, F.col("id").asc())
    return messages.withColumn("position", F.row_number().over(w)) \
        .filter(F.col("position") <= limit)


def conversation_slice(messages: DataFrame, first: int = 80, last: int = 20) -> DataFrame:
    """Per ticket, the newest ``last`` of its oldest ``first`` messages; positions
    count from the oldest message."""
    head = numbered_messages(messages, first)
    w = Window.partitionBy("ticket_id")
    return (head.withColumn("_n", F.max("position").over(w))
            .filter(F.col("position") > F.col("_n") - last)
            .select("ticket_id", F.col("id").alias("message_id"),
                    F.col("position").cast("int").alias("position"), "sent_at", *[
                        c for c in messages.columns
                        if c not in ("ticket_id", "id", "sent_at")]))


def message_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("total"))


def page_messages(messages: DataFrame, order: str = "ASC", page: int = 1,
                  limit: int = 200) -> DataFrame:
    """One page of every ticket's messages at once, with per-ticket totals.

    ``limit`` is clamped to 1..500 and ``page`` to at least 1; any order other than
    DESC (case-insensitive) is ascending.
    """
    limit = min(max(int(limit), 1), 500)
    page = max(int(page), 1)
    descending = str(order).upper() == "DESC"
    first_row = (page - 1) * limit + 1
    head = numbered_messages(messages, page * limit, descending)
    counts = message_counts(messages)
    return (head.filter(F.col("position") >= first_row)
            .join(counts, "ticket_id")
            .select("ticket_id", F.col("id").alias("message_id"),
                    (F.col("position") - first_row + 1).cast("int").alias("position"),
                    "sent_at", F.col("total").cast("long").alias("total"),
                    F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages")))


# Reference SQL (DuckDB) with the default parameters, used to test the operators.
LAST_MESSAGE_SQL = """
WITH m AS (
  SELECT ticket_id, id, sent_at, is_staff,
         row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC, id DESC) AS rn
  FROM ticket_messages WHERE sent_at <= TIMESTAMP '2025-07-06 23:59:59')
SELECT t.id, m.id AS last_msg_id, m.sent_at AS last_msg_at, m.is_staff AS last_msg_is_staff
FROM tickets t LEFT JOIN m ON m.ticket_id = t.id AND m.rn = 1
"""

CONVERSATION_SLICE_SQL = """
WITH n AS (
  SELECT ticket_id, id, sent_at,
         row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at ASC NULLS FIRST, id) AS pos,
         count(*) OVER (PARTITION BY ticket_id) AS cnt
  FROM ticket_messages)
SELECT ticket_id, id AS message_id, CAST(pos AS INTEGER) AS position, sent_at
FROM n WHERE pos <= least(cnt, 80) AND pos >= greatest(1, least(cnt, 80) - 19)
"""

FIRST_STAFF_REPLIES_SQL = """
WITH r AS (
  SELECT m.ticket_id, m.id, m.sent_at,
         row_number() OVER (PARTITION BY m.ticket_id ORDER BY m.sent_at, m.id) AS rn
  FROM ticket_messages m JOIN tickets t ON t.id = m.ticket_id
  WHERE m.is_staff AND m.sent_at >= t.opened_at)
SELECT t.id AS ticket_id, t.opened_at, r.id AS first_reply_id, r.sent_at AS first_staff_reply_at,
       CAST(trunc((epoch_us(r.sent_at) - epoch_us(t.opened_at)) / 60000000.0) AS BIGINT)
         AS response_minutes,
       t.first_response_at AS recorded_first_response_at
FROM tickets t LEFT JOIN r ON r.ticket_id = t.id AND r.rn = 1
"""

STAFF_RESPONSE_TIMES_SQL = """
WITH m AS (
  SELECT ticket_id, id, author_id, sent_at, coalesce(is_staff, false) AS staff,
         lag(coalesce(is_staff, false)) OVER (PARTITION BY ticket_id ORDER BY sent_at, id) AS prev
  FROM ticket_messages WHERE sent_at IS NOT NULL AND id IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN staff THEN 1 ELSE 0 END)
              OVER (PARTITION BY ticket_id ORDER BY sent_at, id) AS staff_seen
  FROM m),
r AS (
  SELECT s.*, min(CASE WHEN NOT staff THEN sent_at END)
              OVER (PARTITION BY ticket_id, staff_seen) AS run_start
  FROM s),
w AS (
  SELECT r.author_id, r.sent_at,
         CAST(trunc((epoch_us(r.sent_at) - epoch_us(p.run_start)) / 60000000.0) AS BIGINT) AS wait
  FROM r JOIN r p ON p.ticket_id = r.ticket_id AND p.staff_seen = r.staff_seen - 1
                 AND p.run_start IS NOT NULL
  WHERE r.staff AND r.prev = false
  QUALIFY row_number() OVER (PARTITION BY r.ticket_id, r.id ORDER BY p.sent_at) = 1)
SELECT author_id AS staff_id, CAST(sent_at AS DATE) AS date, count(*) AS replies,
       CASE WHEN count(*) > 0 THEN sign(sum(wait)) * ((2 * abs(sum(wait)) * 10 + count(*))
            // (2 * count(*))) / 10.0 END AS avg_wait_minutes,
       max(wait) AS max_wait_minutes
FROM w GROUP BY 1, 2
"""

PAGE_MESSAGES_SQL = """
WITH n AS (
  SELECT ticket_id, id, sent_at,
         row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC NULLS LAST, id) AS rn,
         count(*) OVER (PARTITION BY ticket_id) AS total
  FROM ticket_messages)
SELECT ticket_id, id AS message_id, CAST(rn AS INTEGER) AS position, sent_at, total,
       CAST(ceil(total / 200.0) AS BIGINT) AS total_pages
FROM n WHERE rn <= 200
"""
