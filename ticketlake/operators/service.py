"""How well tickets get solved: customers who come back, and the time until a ticket closes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_micros, is_archived, is_closed, is_open, ntz_literal, whole_minutes
from .actions import parse_priority_answer, unique_actions


def repeat_contacts(tickets: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per category, solved tickets and how many of them the customer followed with another within ``days``.

    Closings too recent for the whole period to be known are left out.  Customers' openings are dealt
    by period, so that a closing meets those of two periods only, however many tickets a customer has.
    """
    period = int(timedelta(days=days) / timedelta(microseconds=1))
    solved = tickets.where((is_closed() | is_archived()) & F.col("user_id").isNotNull()
                           & (F.col("closed_at") <= ntz_literal(as_of - timedelta(days=days))))
    closing = epoch_micros("closed_at")
    asking = solved.select(F.col("id").alias("solved_id"), F.col("user_id").alias("customer"), closing.alias("closing"),
                           F.explode(F.array(F.floor(closing / period), F.floor(closing / period) + 1)).alias("closed_in"))
    opening = epoch_micros("opened_at")
    opened = tickets.select("id", "user_id", opening.alias("opening"), F.floor(opening / period).alias("opened_in"))
    followed = asking.join(opened, (F.col("customer") == F.col("user_id")) & (F.col("closed_in") == F.col("opened_in"))
                           & (F.col("solved_id") != F.col("id")) & (F.col("opening") > F.col("closing"))
                           & (F.col("opening") <= F.col("closing") + period), "left_semi").select(
        F.col("solved_id").alias("id"), F.lit(1).alias("followed")).distinct()
    return solved.join(followed, "id", "left").groupBy("category").agg(
        F.count("*").alias("solved"), F.count("followed").alias("followed")).withColumn(
        "share", F.col("followed") / F.col("solved"))


def priority_answer_review(actions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per category, how often staff left the model's last urgency answer alone and what they chose instead.

    ``decided`` is the priority that staff set last after the answer, as stored; NULL if they set none.
    One aggregate a ticket finds both: if staff's last choice came before the answer, none came after.
    """
    at = F.struct("ts", "seq")
    answer = F.col("kind") == "ai_priority"
    choice = F.col("kind").isin("priority", "update") & (F.coalesce("priority", F.lit("")) != "")
    last = unique_actions(actions).where(F.col("ticket_id").isNotNull() & (answer | choice)).groupBy("ticket_id").agg(
        F.max(F.when(answer, at)).alias("answered_at"), F.max_by("text", F.when(answer, at)).alias("raw"),
        F.max(F.when(choice, at)).alias("chosen_at"), F.max_by("priority", F.when(choice, at)).alias("chosen"))
    reviewed = last.where("answered_at is not null").join(
        tickets.select(F.col("id").alias("ticket_id"), "category"), "ticket_id")
    return reviewed.groupBy(
        "category", parse_priority_answer(F.col("raw")).alias("answered"),
        F.when(F.col("chosen_at") > F.col("answered_at"), F.col("chosen")).alias("decided")).agg(
        F.count("*").alias("tickets"))


def ticket_forecast(tickets: DataFrame, today: date, days: int = 14, weeks: int = 4) -> DataFrame:
    """Expected new tickets per day and category for the ``days`` after ``today``, and a test on the last ones.

    A category's mean a day over the ``weeks`` before is weighted by how busy the weekday is for the
    whole desk, as single categories have too few tickets to tell. The last ``days`` up to ``today``
    are forecast from what came before them only, beside what came (``actual``).
    """
    def lit(day: date):
        return F.lit(day.isoformat()).cast("date")

    start, span = today - timedelta(days=days - 1), 7 * weeks
    counts = tickets.where("opened_at is not null").groupBy(
        "category", F.to_date("opened_at").alias("day")).agg(F.count("*").alias("n"))
    rows = None
    for first in (start, today + timedelta(days=1)):
        before = counts.where((F.col("day") >= lit(first - timedelta(days=span))) & (F.col("day") < lit(first)))
        means = before.groupBy("category").agg((F.sum("n") / span).alias("mean"))
        weekdays = before.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("on_weekday"))
        total = F.sum("on_weekday").over(Window.partitionBy())  # of seven rows
        busy = weekdays.select("weekday", (7 * F.col("on_weekday") / total).alias("factor"))
        ahead = tickets.select("category").distinct().withColumn(
            "day", F.explode(F.sequence(lit(first), lit(first + timedelta(days=days - 1)))))
        part = (ahead.withColumn("weekday", F.weekday("day")).join(busy, "weekday", "left").alias("a")
                .join(means.alias("m"), F.col("a.category").eqNullSafe(F.col("m.category")), "left")
                .select("day", "a.category", F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("expected")))
        rows = part if rows is None else rows.unionByName(part)
    came = counts.where((F.col("day") >= lit(start)) & (F.col("day") <= lit(today)))
    return rows.alias("r").join(came.alias("c"), F.col("r.category").eqNullSafe(F.col("c.category"))
                                & (F.col("r.day") == F.col("c.day")), "left").select(
        "r.day", "r.category", "expected",
        F.when(F.col("r.day") <= lit(today), F.coalesce("n", F.lit(0))).cast("bigint").alias("actual"))


def time_to_close(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Per category, the minutes after which half and nine tenths of the tickets are closed.

    Tickets still open count as such up to ``as_of`` (Kaplan-Meier estimate); leaving them out would
    make slow categories look quick.  Tickets are first counted by length, so the running product is
    over distinct lengths, not over tickets.
    """
    solved = is_closed() | is_archived()
    end = F.when(solved, F.col("closed_at")).when(is_open(), ntz_literal(as_of))
    lengths = (tickets.where(end >= F.col("opened_at"))
               .groupBy("category", whole_minutes("opened_at", end).alias("minutes"))
               .agg(F.count("*").alias("n"), F.count_if(solved).alias("closed")))
    longest_first = Window.partitionBy("category").orderBy(F.desc("minutes"))
    stays = 1 - F.col("closed") / F.sum("n").over(longest_first)
    # a factor of zero closes everything; it stands as a very small one
    falls = F.sum(F.log(F.greatest("stays", F.lit(1e-300)))).over(Window.partitionBy("category").orderBy("minutes"))
    curve = lengths.withColumn("stays", stays).withColumn("open", F.exp(falls))
    return curve.groupBy("category").agg(
        F.sum("n").alias("tickets"), F.sum("closed").alias("closed"),
        F.min(F.when(F.col("open") <= 0.5 + 1e-9, F.col("minutes"))).alias("median_minutes"),
        F.min(F.when(F.col("open") <= 0.1 + 1e-9, F.col("minutes"))).alias("p90_minutes"))


# Reference SQL (DuckDB) with the report instant 2025-07-06 23:59:59, used to test the operators above.
REPEAT_CONTACTS_SQL = """
SELECT category, count(*) AS solved, count(*) FILTER (f) AS followed, count(*) FILTER (f) / count(*) AS share
FROM (SELECT category, EXISTS (
        SELECT 1 FROM tickets o WHERE o.user_id = t.user_id AND o.id <> t.id
          AND o.opened_at > t.closed_at AND o.opened_at <= t.closed_at + INTERVAL 7 DAY) AS f
      FROM tickets t
      WHERE status IN ('closed', 'Stängd', 'archived', 'Arkiverad') AND user_id IS NOT NULL
        AND closed_at <= TIMESTAMP '2025-06-29 23:59:59')
GROUP BY category
"""

TIME_TO_CLOSE_SQL = """
WITH t AS (
  SELECT category, status NOT IN ('open', 'Öppen') AS done, opened_at,
         CASE WHEN status IN ('open', 'Öppen') THEN TIMESTAMP '2025-07-06 23:59:59' ELSE closed_at END AS ended
  FROM tickets WHERE status IN ('open', 'Öppen', 'closed', 'Stängd', 'archived', 'Arkiverad')),
l AS (SELECT category, done, (epoch_us(ended) - epoch_us(opened_at)) // 60000000 AS u FROM t WHERE ended >= opened_at),
d AS (
  SELECT a.category, a.u, 1 - count(*) FILTER (b.u = a.u AND b.done) / count(*) AS factor
  FROM (SELECT DISTINCT category, u FROM l WHERE done) a
  JOIN l b ON b.category IS NOT DISTINCT FROM a.category AND b.u >= a.u GROUP BY a.category, a.u),
s AS (
  SELECT a.category, a.u, product(b.factor) AS s
  FROM d a JOIN d b ON b.category IS NOT DISTINCT FROM a.category AND b.u <= a.u GROUP BY a.category, a.u)
SELECT category, count(*) AS tickets, count(*) FILTER (done) AS closed,
       (SELECT min(s.u) FROM s WHERE s.category IS NOT DISTINCT FROM l.category AND s.s <= 0.5 + 1e-9) AS median_minutes,
       (SELECT min(s.u) FROM s WHERE s.category IS NOT DISTINCT FROM l.category AND s.s <= 0.1 + 1e-9) AS p90_minutes
FROM l GROUP BY category
"""
