"""Statistics page: KPIs, counts, leaderboards, trends and per-user profiles.

Every aggregate is a single ``groupBy``/``agg`` with map-side partial
aggregation, so the shuffle carries one row per group and map task however the
tickets are spread over groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    epoch_micros, is_closed, is_open, ntz_literal, rounded_mean, whole_hours, whole_minutes,
)


def overview(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Headline KPIs in one pass over the tickets.

    Durations are truncated to whole units before averaging; averages are exact
    means rounded half away from zero (close hours 1 decimal, rating 2, first
    response minutes 0).  Counts are 0 and averages NULL when nothing qualifies.
    """
    day = F.to_date(ntz_literal(as_of))
    close_h = whole_hours("opened_at", "closed_at")
    first_m = whole_minutes("opened_at", "first_response_at")
    agg = tickets.agg(
        F.count(F.lit(1)).alias("total_all_time"),
        F.count_if(is_open()).alias("total_open"),
        F.count_if(is_closed()).alias("total_closed"),
        F.count_if(is_open() & (F.col("priority") == "urgent")).alias("open_urgent"),
        F.count_if(F.to_date("opened_at") == day).alias("opened_today"),
        F.count_if(F.to_date("closed_at") == day).alias("closed_today"),
        F.sum(close_h).alias("_ch_sum"), F.count(close_h).alias("_ch_n"),
        F.sum("rating").alias("_r_sum"), F.count("rating").alias("_r_n"),
        F.sum(first_m).alias("_fr_sum"), F.count(first_m).alias("_fr_n"),
    )
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in (
            "total_all_time", "total_open", "total_closed", "open_urgent",
            "opened_today", "closed_today")],
        rounded_mean(F.col("_ch_sum"), F.col("_ch_n"), 1).alias("avg_close_hours"),
        rounded_mean(F.col("_r_sum"), F.col("_r_n"), 2).alias("avg_rating"),
        rounded_mean(F.col("_fr_sum"), F.col("_fr_n"), 0).alias("avg_first_response_minutes"),
    )


def count_by_category(tickets: DataFrame) -> DataFrame:
    """Tickets per raw category value; NULL is its own group."""
    return tickets.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def count_by_status(tickets: DataFrame) -> DataFrame:
    """Tickets per raw status label; the two languages stay apart."""
    return tickets.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def top_staff(tickets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` staff credited with most CLOSED tickets they had claimed.

    Credit goes to the claimer; archived tickets do not count.  The tag shown is the
    greatest tag seen for that staff id.  Ties break on the staff id.
    """
    per_staff = (tickets.filter(is_closed() & F.col("claimed_by").isNotNull())
                 .groupBy("claimed_by")
                 .agg(F.max("claimed_by_tag").alias("staff_tag"),
                      F.count(F.lit(1)).alias("tickets_closed")))
    order = [F.col("tickets_closed").desc(), F.col("claimed_by").asc()]
    top = per_staff.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("claimed_by").alias("staff_id"), "staff_tag",
        F.col("tickets_closed").cast("long").alias("tickets_closed"))


def daily_opened(tickets: DataFrame, as_of: datetime, days: int = 14) -> DataFrame:
    """Tickets opened per calendar day from midnight ``days`` days before ``as_of``
    (capped at 90 days); days without tickets are absent."""
    days = min(int(days), 90)
    start = datetime(as_of.year, as_of.month, as_of.day) - timedelta(days=days)
    return (tickets.filter(F.col("opened_at") >= ntz_literal(start))
            .groupBy(F.to_date("opened_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("opened")))


def backlog_by_day(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Per calendar day from the first opening to ``as_of``'s date: tickets
    ``opened`` and ``closed`` that day, and the ``backlog`` left open at its end
    by the recorded times (opened by then, not closed by then).

    Per-day counts are two partial aggregates; the calendar (one row per day) is
    generated from the data's first day, and running sums over it give the
    backlog, so no step touches more than one row per ticket.
    """
    end_day = F.to_date(ntz_literal(as_of))
    opened = tickets.filter(F.col("opened_at").isNotNull()) \
        .groupBy(F.to_date("opened_at").alias("date")).agg(F.count(F.lit(1)).alias("opened"))
    closed = tickets.filter(F.col("closed_at").isNotNull()) \
        .groupBy(F.to_date("closed_at").alias("date")).agg(F.count(F.lit(1)).alias("closed"))
    # A ticket leaves the backlog on the later of its opening and closing days.
    left = tickets.filter(F.col("opened_at").isNotNull() & F.col("closed_at").isNotNull()) \
        .groupBy(F.to_date(F.greatest("opened_at", "closed_at")).alias("date")) \
        .agg(F.count(F.lit(1)).alias("_left"))
    calendar = tickets.agg(F.min(F.to_date("opened_at")).alias("_first")) \
        .filter(F.col("_first").isNotNull()) \
        .select(F.explode(F.sequence(F.col("_first"), end_day)).alias("date"))
    days = (calendar.join(opened, "date", "left").join(closed, "date", "left")
            .join(left, "date", "left").fillna(0, ["opened", "closed", "_left"]))
    # The calendar has one row per day, so one ordered window over it is small.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "date", F.col("opened").cast("long").alias("opened"),
        F.col("closed").cast("long").alias("closed"),
        (F.sum("opened").over(running) - F.sum("_left").over(running)).cast("long")
        .alias("backlog"))


def message_load_by_hour(messages: DataFrame) -> DataFrame:
    """Messages per ISO weekday (1 = Monday) and hour of day, split into customer
    and staff messages, with the number of distinct tickets active in the slot:
    the load profile used to plan staffing.  Hash aggregates only."""
    weekday = (F.pmod(F.dayofweek("sent_at") + 5, F.lit(7)) + 1).cast("int")
    staff = F.coalesce(F.col("is_staff"), F.lit(False))
    return (messages.filter(F.col("sent_at").isNotNull())
            .groupBy(weekday.alias("weekday"), F.hour("sent_at").cast("int").alias("hour"))
            .agg(F.count_if(~staff).alias("customer_messages"),
                 F.count_if(staff).alias("staff_messages"),
                 F.count_distinct("ticket_id").alias("tickets"))
            .select("weekday", "hour",
                    *[F.col(c).cast("long").alias(c)
                      for c in ("customer_messages", "staff_messages", "tickets")]))


def staff_performance(tickets: DataFrame) -> DataFrame:
    """Per staff id: tickets claimed, of those CLOSED, average rating (0 counts,
    2 decimals) and the latest close time of any of their tickets."""
    agg = (tickets.filter(F.col("claimed_by").isNotNull())
           .groupBy("claimed_by")
           .agg(F.max("claimed_by_tag").alias("staff_tag"),
                F.count(F.lit(1)).alias("tickets_claimed"),
                F.count_if(is_closed()).alias("tickets_closed"),
                F.sum("rating").alias("_r_sum"), F.count("rating").alias("_r_n"),
                F.max("closed_at").alias("last_action")))
    return agg.select(
        F.col("claimed_by").alias("staff_id"), "staff_tag",
        F.col("tickets_claimed").cast("long").alias("tickets_claimed"),
        F.col("tickets_closed").cast("long").alias("tickets_closed"),
        rounded_mean(F.col("_r_sum"), F.col("_r_n"), 2).alias("avg_rating"),
        "last_action")


def user_profiles(tickets: DataFrame) -> DataFrame:
    """Per customer: ticket ids newest first (NULL open times last, ties by id),
    total and OPEN counts, and the mean of non-zero ratings (1 decimal)."""
    rated = F.when(F.col("rating") != 0, F.col("rating"))
    key = F.struct(
        F.col("opened_at").isNull().alias("n"),
        (-epoch_micros("opened_at")).alias("k"),
        F.col("id").alias("id"))
    agg = (tickets.filter(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.sort_array(F.collect_list(key)).alias("_h"),
                F.count(F.lit(1)).alias("total"),
                F.count_if(is_open()).alias("open"),
                F.sum(rated).alias("_r_sum"), F.count(rated).alias("_r_n")))
    return agg.select(
        "user_id", F.transform("_h", lambda x: x["id"]).alias("ticket_ids"),
        F.col("total").cast("long").alias("total"), F.col("open").cast("long").alias("open"),
        rounded_mean(F.col("_r_sum"), F.col("_r_n"), 1).alias("avg_rating"))


def open_ticket_counts(tickets: DataFrame, max_open: int = 5) -> DataFrame:
    """OPEN tickets per creator (``created_by_id``) and whether the creator is at
    the open-ticket quota."""
    return (tickets.filter(is_open() & F.col("created_by_id").isNotNull())
            .groupBy("created_by_id")
            .agg(F.count(F.lit(1)).alias("open_count"))
            .select("created_by_id", F.col("open_count").cast("long").alias("open_count"),
                    (F.col("open_count") >= max_open).alias("at_quota")))


def _rounded_mean_sql(s: str, n: str, digits: int) -> str:
    p = 10 ** digits
    return (f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) * {p} + {n}) // (2 * {n}))"
            f" / {float(p)} END")


def _whole_sql(unit_us: int, start: str, end: str) -> str:
    return f"trunc((epoch_us({end}) - epoch_us({start})) / {float(unit_us)})::BIGINT"


# Reference SQL (DuckDB) over the tables registered as views, with the report
# instant 2025-07-06 23:59:59 and the default parameters; used to test the
# operators above.
OVERVIEW_SQL = f"""
WITH d AS (
  SELECT *, {_whole_sql(3_600_000_000, 'opened_at', 'closed_at')} AS close_h,
            {_whole_sql(60_000_000, 'opened_at', 'first_response_at')} AS first_m
  FROM tickets),
a AS (
  SELECT count(*) AS total_all_time,
         count(*) FILTER (WHERE status IN ('open', 'Öppen')) AS total_open,
         count(*) FILTER (WHERE status IN ('closed', 'Stängd')) AS total_closed,
         count(*) FILTER (WHERE status IN ('open', 'Öppen') AND priority = 'urgent') AS open_urgent,
         count(*) FILTER (WHERE CAST(opened_at AS DATE) = DATE '2025-07-06') AS opened_today,
         count(*) FILTER (WHERE CAST(closed_at AS DATE) = DATE '2025-07-06') AS closed_today,
         sum(close_h) AS ch_s, count(close_h) AS ch_n,
         sum(rating) AS r_s, count(rating) AS r_n,
         sum(first_m) AS fr_s, count(first_m) AS fr_n
  FROM d)
SELECT total_all_time, total_open, total_closed, open_urgent, opened_today, closed_today,
       {_rounded_mean_sql('ch_s', 'ch_n', 1)} AS avg_close_hours,
       {_rounded_mean_sql('r_s', 'r_n', 2)} AS avg_rating,
       {_rounded_mean_sql('fr_s', 'fr_n', 0)} AS avg_first_response_minutes
FROM a
"""

COUNT_BY_CATEGORY_SQL = "SELECT category, count(*) AS count FROM tickets GROUP BY category"

COUNT_BY_STATUS_SQL = "SELECT status, count(*) AS count FROM tickets GROUP BY status"

TOP_STAFF_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tickets_closed DESC, staff_id) AS INTEGER) AS rank,
       staff_id, staff_tag, tickets_closed
FROM (SELECT claimed_by AS staff_id, max(claimed_by_tag) AS staff_tag, count(*) AS tickets_closed
      FROM tickets WHERE status IN ('closed', 'Stängd') AND claimed_by IS NOT NULL
      GROUP BY claimed_by)
ORDER BY rank LIMIT 5
"""

DAILY_OPENED_SQL = """
SELECT CAST(opened_at AS DATE) AS date, count(*) AS opened
FROM tickets WHERE opened_at >= TIMESTAMP '2025-06-22 00:00:00'
GROUP BY 1
"""

STAFF_PERFORMANCE_SQL = f"""
SELECT claimed_by AS staff_id, max(claimed_by_tag) AS staff_tag, count(*) AS tickets_claimed,
       count(*) FILTER (WHERE status IN ('closed', 'Stängd')) AS tickets_closed,
       {_rounded_mean_sql('sum(rating)', 'count(rating)', 2)} AS avg_rating,
       max(closed_at) AS last_action
FROM tickets WHERE claimed_by IS NOT NULL GROUP BY claimed_by
"""

USER_PROFILES_SQL = f"""
SELECT user_id, list(id ORDER BY opened_at DESC NULLS LAST, id ASC) AS ticket_ids,
       count(*) AS total, count(*) FILTER (WHERE status IN ('open', 'Öppen')) AS open,
       {_rounded_mean_sql('sum(nullif(rating, 0))', 'count(nullif(rating, 0))', 1)} AS avg_rating
FROM tickets WHERE user_id IS NOT NULL GROUP BY user_id
"""

BACKLOG_BY_DAY_SQL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series((SELECT min(CAST(opened_at AS DATE)) FROM tickets),
                       DATE '2025-07-06', INTERVAL 1 DAY) AS g(d))
SELECT cal.date,
       (SELECT count(*) FROM tickets WHERE CAST(opened_at AS DATE) = cal.date) AS opened,
       (SELECT count(*) FROM tickets WHERE CAST(closed_at AS DATE) = cal.date) AS closed,
       (SELECT count(*) FROM tickets
        WHERE CAST(opened_at AS DATE) <= cal.date
          AND (closed_at IS NULL OR CAST(closed_at AS DATE) > cal.date)) AS backlog
FROM cal
"""

MESSAGE_LOAD_BY_HOUR_SQL = """
SELECT CAST(isodow(sent_at) AS INTEGER) AS weekday, CAST(hour(sent_at) AS INTEGER) AS hour,
       count(*) FILTER (WHERE NOT coalesce(is_staff, false)) AS customer_messages,
       count(*) FILTER (WHERE coalesce(is_staff, false)) AS staff_messages,
       count(DISTINCT ticket_id) AS tickets
FROM ticket_messages WHERE sent_at IS NOT NULL
GROUP BY 1, 2
"""

OPEN_TICKET_COUNTS_SQL = """
SELECT created_by_id, count(*) AS open_count, count(*) >= 5 AS at_quota
FROM tickets WHERE status IN ('open', 'Öppen') AND created_by_id IS NOT NULL
GROUP BY created_by_id
"""
