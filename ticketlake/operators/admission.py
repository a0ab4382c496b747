"""Ticket admission: bans, screening, numbering and creation of new tickets.

Requests are screened against small lookups (categories), the ban list derived
from the action log, and the requesters' open-ticket counts; all are joins on a
key plus per-user ranking, so the work partitions by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import STATUS_OPEN, first_filled, is_open, null_if_empty, truncate_to_second
from ..sources.schemas import TICKETS
from ..sources.tables import drop_copies

DEFAULT_BAN_REASON = "Ingen anledning"


def current_bans(actions: DataFrame) -> DataFrame:
    """Ban list after all ban and unban commands in (ts, seq) order.

    A user is banned when some ban follows their last unban; because a repeated
    ban is rejected, the first ban after the last unban is the one that counts.
    Two partial aggregates and one join on the user id.
    """
    events = (drop_copies(actions)
              .filter(F.col("kind").isin("ban", "unban") & F.col("target_user_id").isNotNull())
              .select(F.col("target_user_id").alias("user_id"), "kind", "seq", "ts", "text",
                      "actor_id"))
    last_unban = events.filter(F.col("kind") == "unban").groupBy("user_id").agg(
        F.max(F.struct("ts", "seq")).alias("_unban"))
    bans = events.filter(F.col("kind") == "ban").join(last_unban, "user_id", "left") \
        .filter(F.col("_unban").isNull() | (F.struct("ts", "seq") > F.col("_unban")))
    first_ban = bans.groupBy("user_id").agg(F.min(F.struct("ts", "seq", "text", "actor_id"))
                                            .alias("_b"))
    return first_ban.select(
        "user_id",
        first_filled(F.col("_b.text"), F.lit(DEFAULT_BAN_REASON)).alias("reason"),
        F.col("_b.actor_id").alias("banned_by"),
        truncate_to_second(F.col("_b.ts")).alias("banned_at"))


def screen_requests(requests: DataFrame, categories: DataFrame, bans: DataFrame,
                    tickets: DataFrame, max_open: int = 5) -> DataFrame:
    """First verdict that applies to each request: ``unknown_category`` (no
    enabled category of exactly that name), ``unmapped_category`` (no chat
    category), ``banned`` (with the reason), ``over_quota`` or ``accepted``.

    Quota: requests that pass the earlier checks are ranked per user by
    (ts, ticket_id); one is accepted while open tickets + rank <= ``max_open``.
    Requests are unique by ``ticket_id``.
    """
    cats = (categories.filter(F.col("enabled") == F.lit(True))
            .groupBy(F.col("name").alias("type"))
            .agg(F.max(F.coalesce(null_if_empty("discord_category_id").isNotNull(),
                                  F.lit(False))).alias("_mapped")))
    open_counts = (tickets.filter(is_open() & F.col("created_by_id").isNotNull())
                   .groupBy(F.col("created_by_id").alias("user_id"))
                   .agg(F.count(F.lit(1)).alias("_open")))
    ban_view = bans.select("user_id", F.col("reason").alias("_ban_reason"),
                           F.lit(True).alias("_banned"))
    staged = (requests.join(cats, "type", "left")
              .join(ban_view, "user_id", "left")
              .join(open_counts, "user_id", "left"))
    early = (F.when(F.col("_mapped").isNull(), F.lit("unknown_category"))
             .when(~F.col("_mapped"), F.lit("unmapped_category"))
             .when(F.col("_banned").isNotNull(), F.lit("banned")))
    staged = staged.withColumn("_early", early)
    # Only a user's first ``max_open`` passing requests can be accepted, so the
    # ranking is a per-user top-k that Spark limits before the shuffle.
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("ts", "ticket_id"))
    top = (staged.filter(F.col("_early").isNull()).withColumn("_rank", rank)
           .filter(F.col("_rank") <= max_open)
           .filter(F.coalesce("_open", F.lit(0)) + F.col("_rank") <= max_open)
           .select("ticket_id", F.lit(True).alias("_accepted")))
    verdict = F.coalesce(
        F.col("_early"),
        F.when(F.col("_accepted"), F.lit("accepted")).otherwise(F.lit("over_quota")))
    return (staged.join(top, "ticket_id", "left")
            .withColumn("verdict", verdict)
            .withColumn("ban_reason", F.when(F.col("verdict") == "banned", F.col("_ban_reason")))
            .drop("_early", "_accepted", "_open", "_banned", "_ban_reason", "_mapped"))


def number_tickets(new_tickets: DataFrame, tickets: DataFrame) -> DataFrame:
    """Consecutive display numbers after the highest existing ``ticket_number``, in
    (ts to the second, ticket_id) order.

    No global window over rows: each calendar day is numbered in its own window
    partition, and the day offsets are a running sum over the per-day counts (one
    row per day).
    """
    start = tickets.select(F.coalesce(F.max("ticket_number"), F.lit(0)) + 1).scalar()
    staged = new_tickets.withColumn("_t", truncate_to_second("ts")) \
        .withColumn("_day", F.to_date("_t"))
    per_day = staged.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_day").rowsBetween(
            Window.unboundedPreceding, -1))).select("_day", F.coalesce("_offset", F.lit(0))
                                                   .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_day").orderBy("_t", "ticket_id"))
    return (staged.withColumn("_within", within).join(offsets, "_day")
            .withColumn("ticket_number", (start + F.col("_offset") + F.col("_within") - 1)
                        .cast("long"))
            .drop("_t", "_day", "_within", "_offset"))


def channel_slug(username: Column) -> Column:
    """Lower-cased user name with å/ä mapped to a and ö to o, keeping [a-z0-9-]."""
    return F.regexp_replace(F.translate(F.lower(username), "åäö", "aao"), "[^a-z0-9-]", "")


def create_tickets(numbered: DataFrame) -> DataFrame:
    """New ticket rows for accepted, numbered requests, with the chat channel name
    and topic to create."""
    return numbered.select(
        F.col("ticket_id").alias("id"), "ticket_number", "type",
        F.lower("type").alias("category"), F.lit(STATUS_OPEN).alias("status"),
        F.lit("normal").alias("priority"), "subject", "email", "description", "channel_id",
        "guild_id", F.col("user_tag").alias("created_by"),
        F.col("user_id").alias("created_by_id"), "user_id", "user_tag",
        F.lit(False).alias("pending_close"),
        truncate_to_second("ts").alias("opened_at"),
        F.concat(F.lit("ticket-"), channel_slug(F.col("username")), F.lit("-"),
                 F.substring("ticket_id", 1, 4)).alias("channel_name"),
        F.concat(F.lit("ID: "), F.col("ticket_id"), F.lit(" | Typ: "), F.coalesce("type", F.lit("")),
                 F.lit(" | Ämne: "), F.coalesce("subject", F.lit(""))).alias("topic"))


def as_ticket_rows(created: DataFrame) -> DataFrame:
    """Created tickets in the 28-column table layout; unset columns are NULL."""
    present = set(created.columns)
    return created.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in TICKETS.fields])


# Reference SQL (DuckDB), used to test the operators above.
_BANS_CTE = """
WITH e AS (
  SELECT DISTINCT ON (seq) seq, ts, kind, text, actor_id, target_user_id
  FROM ticket_actions WHERE kind IN ('ban', 'unban') AND target_user_id IS NOT NULL),
u AS (
  SELECT target_user_id, ts, seq,
         row_number() OVER (PARTITION BY target_user_id ORDER BY ts DESC, seq DESC) AS rn
  FROM e WHERE kind = 'unban'),
b AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.target_user_id ORDER BY e.ts, e.seq) AS rn
  FROM e LEFT JOIN u ON u.target_user_id = e.target_user_id AND u.rn = 1
  WHERE e.kind = 'ban' AND (u.ts IS NULL OR e.ts > u.ts OR (e.ts = u.ts AND e.seq > u.seq)))
"""

CURRENT_BANS_SQL = _BANS_CTE + """
SELECT target_user_id AS user_id, coalesce(nullif(text, ''), 'Ingen anledning') AS reason,
       actor_id AS banned_by, date_trunc('second', ts) AS banned_at
FROM b WHERE rn = 1
"""

SCREEN_TICKET_REQUESTS_SQL = _BANS_CTE + """,
bans AS (
  SELECT target_user_id AS user_id, coalesce(nullif(text, ''), 'Ingen anledning') AS reason
  FROM b WHERE rn = 1),
r AS (SELECT DISTINCT ON (ticket_id) * FROM ticket_requests),
c AS (SELECT name, coalesce(discord_category_id, '') <> '' AS mapped
      FROM ticket_categories WHERE enabled),
o AS (SELECT created_by_id, count(*) AS n FROM tickets
      WHERE status IN ('open', 'Öppen') AND created_by_id IS NOT NULL GROUP BY 1),
s AS (
  SELECT r.ticket_id, r.user_id, r.ts, bans.reason AS ban_reason, coalesce(o.n, 0) AS open_n,
         CASE WHEN c.name IS NULL THEN 'unknown_category'
              WHEN NOT c.mapped THEN 'unmapped_category'
              WHEN bans.user_id IS NOT NULL THEN 'banned' END AS early
  FROM r LEFT JOIN c ON c.name = r.type LEFT JOIN bans ON bans.user_id = r.user_id
         LEFT JOIN o ON o.created_by_id = r.user_id),
k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, early IS NULL ORDER BY ts, ticket_id) AS rk
  FROM s)
SELECT ticket_id, user_id, ts,
       coalesce(early, CASE WHEN open_n + rk <= 5 THEN 'accepted' ELSE 'over_quota' END) AS verdict,
       CASE WHEN early = 'banned' THEN ban_reason END AS ban_reason
FROM k
"""
