"""Continuous stale-ticket reminders over the message stream.

A customer message opens a wait that the ticket's next message ends.  During a wait reminders
fall due at fixed distances from its start, so a message changes only the wait that it falls
into, however late it arrives.  Each micro-batch appends its messages to a history and logs the
waits that they open or shorten.  An end only ever moves forward in time as more messages
arrive, so the earliest logged end of a wait is the right one, whatever the order of arrival.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import epoch_micros, is_open, ntz_from_epoch_micros, ntz_literal
from ..sources import schemas
from .sinks import read_log, read_stream, write_batch

_MINUTE = 60_000_000
MESSAGE_SCHEMA = T.StructType([schemas.TICKET_MESSAGES[c] for c in
                                       ("ticket_id", "id", "is_staff", "sent_at")])
WAIT_SCHEMA = "ticket_id string, id bigint, since timestamp_ntz, until timestamp_ntz"


def customer_waits(messages: DataFrame) -> DataFrame:
    """Waits opened by customer messages: ticket_id, id, since, until (null: still open).

    ``messages`` has ``batch_id`` too; the wait's ``batch_id`` is the later one of the two
    messages that bound it.  The next message is looked up within a ticket's day, and over the
    days' first messages, so that a very busy ticket is never sorted whole.
    """
    place = F.struct("sent_at", "id", "batch_id")
    dated = messages.withColumn("day", F.to_date("sent_at"))
    within = Window.partitionBy("ticket_id", "day").orderBy("sent_at", "id")
    days = dated.groupBy("ticket_id", "day").agg(F.min(place).alias("first")).select(
        "ticket_id", "day", F.lead("first").over(Window.partitionBy("ticket_id").orderBy("day")).alias("later"))
    return (dated.withColumn("next", F.lead(place).over(within)).where("not is_staff")
            .join(days, ["ticket_id", "day"]).withColumn("next", F.coalesce("next", "later"))
            .select("ticket_id", "id", F.col("sent_at").alias("since"), F.col("next.sent_at").alias("until"),
                    F.greatest("batch_id", "next.batch_id").alias("batch_id")))


def reminder_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets that can be reminded about: opened, with a channel; closed ones
    carry the close time that ends their reminders."""
    return tickets.filter(F.col("opened_at").isNotNull() & F.col("channel_id").isNotNull()) \
        .select(F.col("id").alias("ticket_id"), "opened_at",
                F.when(~F.coalesce(is_open(), F.lit(False)), F.col("closed_at")).alias("close_at")).distinct()


def reminders_stream(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Log the waits of the ``ticket_messages`` stream under ``out_dir`` (see :func:`current_reminders`)."""
    messages = read_stream(spark, source_dir, "ticket_messages", schemas.TICKET_MESSAGES,
                           max_files_per_trigger)
    messages = messages.where("ticket_id is not null and sent_at is not null").select(
        "ticket_id", "id", F.coalesce("is_staff", F.lit(False)).alias("is_staff"), "sent_at")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/messages", batch_id)
        history = read_log(spark, f"{out_dir}/messages", MESSAGE_SCHEMA).where(F.col("batch_id") <= batch_id)
        touched = history.where(F.col("batch_id") == batch_id).select("ticket_id").distinct()
        known = (history.join(touched, "ticket_id", "left_semi")
                 .groupBy(*MESSAGE_SCHEMA.fieldNames()).agg(F.min("batch_id").alias("batch_id")))
        write_batch(customer_waits(known).where(F.col("batch_id") == batch_id).drop("batch_id"),
                    f"{out_dir}/waits", batch_id)

    writer = messages.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/reminders")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_reminders(spark: SparkSession, tickets: DataFrame, out_dir: str, as_of: datetime,
                      threshold: int = 30, cooldown: int = 30) -> DataFrame:
    """Every reminder due up to ``as_of`` by the messages streamed so far.

    The first one of a wait is due after ``threshold`` minutes, the next ones every ``cooldown``
    minutes, until a message or the ticket's close.  A ticket without messages waits from its
    opening.  ``cooldown`` may not exceed ``threshold``: it would reach into the next wait.
    """
    if cooldown > threshold:
        raise ValueError("a cooldown longer than the threshold reaches into the next wait")
    waits = (spark.read.schema(WAIT_SCHEMA).parquet(f"{out_dir}/waits")
             .groupBy("ticket_id", "id", "since").agg(F.min("until").alias("until")))
    first = read_log(spark, f"{out_dir}/messages", MESSAGE_SCHEMA).groupBy("ticket_id").agg(
        F.min("sent_at").alias("until"))
    live = reminder_tickets(tickets)
    waits = waits.join(live, "ticket_id").select("ticket_id", "since", "until", "close_at").unionByName(
        live.join(first, "ticket_id", "left").select(
            "ticket_id", F.col("opened_at").alias("since"), "until", "close_at"))
    end = F.least("until", "close_at", ntz_literal(as_of + timedelta(microseconds=1)))
    start, pause = threshold * _MINUTE, cooldown * _MINUTE
    due = waits.select("ticket_id", epoch_micros("since").alias("since"), epoch_micros(end).alias("end")) \
        .where(F.col("since") + start < F.col("end")) \
        .select("ticket_id", "since", F.explode(F.sequence(
            F.col("since") + start, F.col("end") - 1, F.lit(pause).cast("bigint"))).alias("at"))
    return due.select("ticket_id", ntz_from_epoch_micros("at").alias("reminder_at"),
                      F.floor((F.col("at") - F.col("since")) / _MINUTE).cast("bigint").alias("wait_minutes"))
