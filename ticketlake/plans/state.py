"""Ticket state jobs: loads with quarantine, action replay, close settlement,
retention, purging, reply delivery and closing notices.  Jobs that maintain a
table write a new snapshot under the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal
from ..operators import actions as act
from ..operators import anonymise, deliveries, maintenance, notices, stats
from ..operators import transcripts as tr
from ..session import new_run_dir
from ..sources.schemas import TICKETS
from ..sources.storage import step
from ..sources.tables import (
    conform_tickets, read_table, validate_ticket_messages, validate_tickets, write_table,
)
from . import DEFAULT_AS_OF
from .transcripts import write_documents

TICKET_COLUMNS = [f.name for f in TICKETS.fields]


def _load_checked(spark: SparkSession, checked, out_dir: str, name: str) -> DataFrame:
    """Write the rows set aside and the validated snapshot of one load.  The
    validation runs once: its tagged result is a step table both are cut from."""
    tagged = step(spark, f"{out_dir}/{name}_checked", lambda: checked.tagged)
    write_table(tagged.filter(F.col("reason").isNotNull()), f"{out_dir}/{name}_quarantine")
    return step(spark, f"{out_dir}/{name}", lambda: tagged.filter(F.col("reason").isNull())
                .drop("reason"))


def load_validated_tickets(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Typed, validated tickets snapshot written to ``out_dir/tickets`` with its
    quarantine in ``out_dir/tickets_quarantine``."""
    checked = validate_tickets(read_table(spark, data_dir, "tickets"))
    return _load_checked(spark, checked, out_dir, "tickets")


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_validated_tickets(spark, data_dir, new_run_dir(spark, "load_tickets"))


def load_ticket_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validate_ticket_messages(read_table(spark, data_dir, "ticket_messages"),
                                       read_table(spark, data_dir, "tickets"))
    return _load_checked(spark, checked, new_run_dir(spark, "load_ticket_messages"),
                         "ticket_messages")


def conform_ticket_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = spark.read.parquet(f"{data_dir.rstrip('/')}/tickets.parquet")
    return conform_tickets(extract)


def apply_ticket_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = act.apply_ticket_actions(read_table(spark, data_dir, "tickets"),
                                   read_table(spark, data_dir, "ticket_actions"))
    return step(spark, new_run_dir(spark, "ticket_state") + "/tickets", lambda: out)


def reopened_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.reopened_tickets(read_table(spark, data_dir, "ticket_actions"))


def action_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.action_logs(read_table(spark, data_dir, "ticket_actions"))


def screen_panel_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.screen_panel_replies(read_table(spark, data_dir, "ticket_actions"),
                                    read_table(spark, data_dir, "tickets"))


def apply_priority_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.apply_priority_responses(read_table(spark, data_dir, "ticket_actions"),
                                        read_table(spark, data_dir, "tickets"))


def archive_closed(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Writes the new tickets snapshot and the ids archived by this run; returns
    every ticket's status with whether this run archived it."""
    out_dir = new_run_dir(spark, "archive")
    flagged = maintenance.archive_closed(read_table(spark, data_dir, "tickets"), as_of, days)
    archived = step(spark, f"{out_dir}/archived_ids",
                    lambda: flagged.filter("archived").select("id"))
    snapshot = step(spark, f"{out_dir}/tickets", lambda: flagged.select(*TICKET_COLUMNS))
    return snapshot.join(archived.withColumn("archived", F.lit(True)), "id", "left") \
        .select("id", "status", F.coalesce("archived", F.lit(False)).alias("archived"))


def _delete_tickets(spark: SparkSession, data_dir: str, job: str, children: list[str],
                    choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """New snapshots of the tickets and their child tables without the tickets that ``choose``
    names, and how many rows each table lost and kept."""
    tables = {name: read_table(spark, data_dir, name) for name in ("tickets", *children)}
    out_dir = new_run_dir(spark, job)
    ids = step(spark, f"{out_dir}/deleted_ids", lambda: choose(tables["tickets"]))
    kept = maintenance.purge_tickets(ids=ids, **tables)
    counts = []
    for name, rows in kept.items():
        snapshot = step(spark, f"{out_dir}/{name}", lambda rows=rows: rows)
        before = tables[name].agg(F.count("*")).scalar()
        counts.append(snapshot.agg(F.count("*").alias("kept")).select(
            F.lit(name).alias("table_name"), (before - F.col("kept")).alias("deleted"), "kept"))
    return reduce(DataFrame.unionByName, counts)


def purge_tickets(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  days: int = 90) -> DataFrame:
    """Delete tickets archived long ago, with their messages and logs."""
    return _delete_tickets(spark, data_dir, "purge", ["ticket_messages", "ticket_logs"],
                           lambda tickets: maintenance.purge_ids(tickets, as_of, days))


def delete_requested_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the tickets that admins asked to delete, with their messages, logs and ratings."""
    changes = read_table(spark, data_dir, "panel_changes")
    return _delete_tickets(spark, data_dir, "deletions", ["ticket_messages", "ticket_logs", "ticket_ratings"],
                           lambda tickets: maintenance.delete_requests(tickets, changes))


def remove_double_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the message log without messages stored twice, and return the rows left out."""
    messages, out_dir = read_table(spark, data_dir, "ticket_messages"), new_run_dir(spark, "double_messages")
    removed = step(spark, f"{out_dir}/removed", lambda: maintenance.double_messages(messages))
    step(spark, f"{out_dir}/ticket_messages", lambda: messages.join(removed, "id", "left_anti").select(*messages.columns))
    return removed


def ticket_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.ticket_field_history(read_table(spark, data_dir, "tickets"),
                                    read_table(spark, data_dir, "ticket_actions"))


def settled_snapshot(tickets: DataFrame, channels: DataFrame, as_of: datetime) -> DataFrame:
    return maintenance.settle_close_requests(tickets, channels, as_of)


SETTLED_COLUMNS = ["id", "channel_exists", "status", "closed_by", "closed_by_id", "closed_at",
                   "pending_close"]


def settle(spark: SparkSession, tickets: DataFrame, channels: DataFrame, out_dir: str,
           as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Write the settled tickets snapshot and the rows closed by this run; return
    both (read back from their tables)."""
    flagged = settled_snapshot(tickets, channels, as_of)
    closed = step(spark, f"{out_dir}/settled", lambda: flagged.filter("settled")
                  .select(*SETTLED_COLUMNS))
    snapshot = step(spark, f"{out_dir}/tickets", lambda: flagged.select(*TICKET_COLUMNS))
    return snapshot, closed


def settle_close_requests(spark: SparkSession, data_dir: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    _, closed = settle(spark, read_table(spark, data_dir, "tickets"),
                       read_table(spark, data_dir, "ticket_channels"),
                       new_run_dir(spark, "settle"), as_of)
    return closed


def reply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.reply_deliveries(read_table(spark, data_dir, "ticket_messages"),
                                       read_table(spark, data_dir, "tickets"),
                                       read_table(spark, data_dir, "ticket_channels"))


def closure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return notices.closure_notices(read_table(spark, data_dir, "tickets"),
                                   read_table(spark, data_dir, "ticket_messages"))


def nightly_snapshot(spark: SparkSession, data_dir: str, out_dir: str,
                     as_of: datetime = DEFAULT_AS_OF, archive_days: int = 7) -> DataFrame:
    """Load with quarantine, apply all actions, settle close requests, archive old
    closed tickets.  Each step's output is a table under ``out_dir``; rerunning
    with the same ``out_dir`` after a stop resumes after the last finished step."""
    loaded = load_validated_tickets(spark, data_dir, f"{out_dir}/1_loaded")
    applied = step(spark, f"{out_dir}/2_applied", lambda: act.apply_ticket_actions(
        loaded, read_table(spark, data_dir, "ticket_actions")))
    settled = step(spark, f"{out_dir}/3_settled", lambda: settled_snapshot(
        applied, read_table(spark, data_dir, "ticket_channels"), as_of).select(*TICKET_COLUMNS))
    return step(spark, f"{out_dir}/4_archived", lambda: maintenance.archive_closed(
        settled, as_of, archive_days).select(*TICKET_COLUMNS))


def daily_ticket_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_snapshot(spark, data_dir, new_run_dir(spark, "daily_snapshot"))


def closing(spark: SparkSession, data_dir: str, out_dir: str,
            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Settle pending close requests, then write the settled snapshot, the closing
    notices and the transcripts (txt and json) of the tickets closed in this run."""
    snapshot, closed = settle(spark, read_table(spark, data_dir, "tickets"),
                              read_table(spark, data_dir, "ticket_channels"), out_dir, as_of)
    closed_now = snapshot.join(closed.select("id"), "id", "left_semi")
    messages = read_table(spark, data_dir, "ticket_messages")
    thread = messages.join(closed.select(F.col("id").alias("ticket_id")), "ticket_id",
                           "left_semi")
    write_documents(tr.transcript_documents(closed_now, thread), f"{out_dir}/transcripts")
    return step(spark, f"{out_dir}/notices",
                lambda: notices.closure_notices(closed_now, thread))


def closing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing(spark, data_dir, new_run_dir(spark, "closing"))


def refresh_dashboard(tickets: DataFrame, out_dir: str, as_of: datetime, k: int = 5) -> DataFrame:
    """Statistics page from one consistent read: writes category counts, status
    counts and the staff leaderboard stamped with ``as_of``; returns the KPI row."""
    used = tickets.select("status", "priority", "category", "claimed_by", "claimed_by_tag",
                          "rating", "opened_at", "closed_at", "first_response_at") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    stamp = ntz_literal(as_of).alias("as_of")
    write_table(stats.count_by_category(used).select("*", stamp), f"{out_dir}/count_by_category")
    write_table(stats.count_by_status(used).select("*", stamp), f"{out_dir}/count_by_status")
    write_table(stats.top_staff(used, k).select("*", stamp), f"{out_dir}/top_staff")
    kpis = step(tickets.sparkSession, f"{out_dir}/overview",
                lambda: stats.overview(used, as_of).select("*", stamp))
    used.unpersist()
    return kpis.drop("as_of")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_dashboard(read_table(spark, data_dir, "tickets"),
                             new_run_dir(spark, "dashboard"), DEFAULT_AS_OF)


def anonymised_copy(spark: SparkSession, data_dir: str, secret: str = "desk:") -> DataFrame:
    """Writes the desk's four tables without personal data; returns the messages with their customers.

    One secret gives a person one pseudonym in all tables and runs. Keep it to yourself: who knows
    it can find a person's pseudonym.
    """
    out_dir = new_run_dir(spark, "anonymised")
    copies = {name: step(spark, f"{out_dir}/{name}", lambda name=name: anonymise.anonymised(
        read_table(spark, data_dir, name), name, secret)) for name in anonymise.PEOPLE}
    return anonymise.messages_with_customers(copies["ticket_messages"], copies["tickets"])
