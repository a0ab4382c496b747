"""Stateful streams: ticket state from the action stream, panel reply screening,
and rate-limit and cooldown verdicts placed by event time.

Verdict streams are exact whatever the arrival order: each micro-batch appends its
new events to a history table and refolds only the tail of every key it touched,
starting from the state recorded with that key's last earlier verdict.  History
is clustered and verdicts are partitioned by event time, so a batch reads only recent
rows.  The verdict table holds each event once: a batch rewrites the days it touches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import epoch_micros, ntz_literal
from ..operators import actions as act
from ..operators import throttling as th
from ..sources import schemas
from ..sources.storage import step
from ..sources.tables import read_table
from .sinks import (
    batch_folder, latest_per_key, read_log, read_parts, read_stream, upsert_parts, write_batch,
)

MESSAGE_COLUMNS = ["seq", "ticket_id", "author_id", "author_tag", "is_staff", "discord_msg_id",
                   "content", "attachments", "sent_at"]


def _start(df: DataFrame, checkpoint: str, on_batch, available_now: bool,
           output_mode: str = "append", processing_time: str | None = None):
    writer = df.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


# ---- panel replies -------------------------------------------------------------

def panel_replies_stream(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Screen replies from the ``ticket_actions`` stream against the static
    tickets: verdicts go to ``out_dir/verdicts`` and accepted replies, as pending
    outbound messages, to ``out_dir/outbox``; each seq once."""
    actions = read_stream(spark, source_dir, "ticket_actions", schemas.TICKET_ACTIONS,
                          max_files_per_trigger)
    replies = actions.filter(F.col("kind") == "reply").dropDuplicates(["seq"])
    tickets = read_table(spark, tables_dir, "tickets")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        screened = act.screen_panel_replies(batch, tickets).cache()
        write_batch(screened, f"{out_dir}/verdicts", batch_id)
        write_batch(screened.filter(F.col("verdict") == "accepted").select(*MESSAGE_COLUMNS),
                    f"{out_dir}/outbox", batch_id)
        screened.unpersist()

    return _start(replies, f"{out_dir}/_checkpoints/replies", on_batch, available_now)


# ---- ticket state ----------------------------------------------------------------

def ticket_state_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Per-ticket last writes from the ``ticket_actions`` stream, kept in the
    streaming state store and emitted as upserts (update mode) to
    ``out_dir/upserts``.  Last-write-wins by (ts, seq) is order-independent, so the
    result does not depend on arrival order or batching."""
    actions = read_stream(spark, source_dir, "ticket_actions", schemas.TICKET_ACTIONS,
                          max_files_per_trigger)
    acts = actions.dropDuplicates(["seq"]).filter(F.col("ticket_id").isNotNull())
    writes = act.column_writes(acts)
    order = F.struct("ts", "seq")
    latest = writes.groupBy("ticket_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in act.WRITABLE])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/upserts", batch_id)

    return _start(latest, f"{out_dir}/_checkpoints/state", on_batch, available_now, "update")


def current_tickets(spark: SparkSession, tickets: DataFrame, out_dir: str) -> DataFrame:
    """The maintained tickets table: the snapshot with the latest upserts applied."""
    log = spark.read.parquet(f"{out_dir}/upserts")
    return act.overlay_writes(tickets, latest_per_key(log, ["ticket_id"]).drop("batch_id"))


# ---- verdicts by event time ------------------------------------------------------

def _write_by_time(df: DataFrame, path: str, batch_id: int) -> None:
    """A batch's rows clustered by event time, so readers skip files and row
    groups by their ``ts`` statistics."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_batch(df.repartitionByRange(parts, "ts").sortWithinPartitions("ts"), path, batch_id)


def _refold(spark: SparkSession, new: DataFrame, batch_id: int, out_dir: str,
            event_schema: T.StructType, key: str, order: str, fold, init_cols: dict,
            verdict_schema: T.StructType, span_ms: int) -> None:
    """Append ``new`` events to the history, refold the touched keys' tails and put the
    verdicts into their table.

    ``fold(events)`` folds events that carry the key's starting state in
    ``init_cols`` (column name -> verdict column holding that state).  History and
    verdicts are stored clustered by event time, and each batch reads only rows
    from ``span_ms`` before its earliest event: repeats share their original's
    time, a key's tail starts at its earliest new event, and a state older than
    one span resets anyway.
    """
    hist_path, verdict_path = f"{out_dir}/history", f"{out_dir}/verdicts"
    new = new.dropDuplicates([order]).cache()
    earliest = new.agg(F.min("ts")).first()[0]
    if earliest is None:
        new.unpersist()
        return
    since = ntz_literal(earliest - timedelta(milliseconds=span_ms))
    history = read_log(spark, hist_path, event_schema).filter(F.col("ts") >= since)
    seen = history.filter(F.col("batch_id") < batch_id).select(order)
    fresh = new.join(seen, order, "left_anti")
    _write_by_time(fresh.select(*event_schema.fieldNames()), hist_path, batch_id)
    new.unpersist()
    position = F.struct(epoch_micros("ts").alias("t"), F.col(order).alias("o"))

    def refolded() -> DataFrame:
        history = read_log(spark, hist_path, event_schema).filter(
            (F.col("ts") >= since) & (F.col("batch_id") <= batch_id))
        starts = history.filter(F.col("batch_id") == batch_id).groupBy(key).agg(F.min(position).alias("_start"))
        previous = read_parts(spark, verdict_path, verdict_schema, "day").filter(
            (F.col("day") >= F.to_date(since)) & (F.col("ts") >= since))
        prior = (previous.join(starts, key)
                 .filter(position < F.col("_start"))
                 .groupBy(key).agg(F.max_by(F.struct(*[F.col(v).alias(c) for c, v in init_cols.items()]),
                                            position).alias("_init")))
        tail = (history.drop("batch_id").join(starts, key)
                .filter(position >= F.col("_start"))
                .drop("_start")
                .join(prior, key, "left")
                .select("*", *[F.col(f"_init.{c}").alias(c) for c in init_cols]).drop("_init"))
        # written first, as the days it touches are looked up before the rows are used
        return step(spark, batch_folder(f"{out_dir}/refolded", batch_id), lambda: fold(tail).select(
            *verdict_schema.fieldNames(), F.to_date("ts").alias("day")))

    upsert_parts(refolded, verdict_path, verdict_schema, order, "day", batch_id)


RATE_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("route", T.StringType()), T.StructField("limit_key", T.StringType()),
    T.StructField("max_count", T.IntegerType()), T.StructField("ts", T.TimestampNTZType())])
RATE_VERDICT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("limit_key", T.StringType()),
    T.StructField("max_count", T.IntegerType()), T.StructField("count", T.LongType()),
    T.StructField("allowed", T.BooleanType()), T.StructField("remaining", T.LongType()),
    T.StructField("reset_at", T.TimestampNTZType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("_reset_us", T.LongType())])


def rate_limit_stream(spark: SparkSession, source_dir: str, out_dir: str,
                      window_ms: int = th.RATE_WINDOW_MS, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Rate-limit verdicts over the ``http_requests`` stream, placed by event time."""
    requests = read_stream(spark, source_dir, "http_requests", schemas.HTTP_REQUESTS,
                           max_files_per_trigger)
    limited = th.limited_requests(requests).select(*RATE_EVENT_SCHEMA.fieldNames())

    def fold(events: DataFrame) -> DataFrame:
        counted = th.fixed_window_counts(events, F.col("limit_key"), window_ms, "id", resume=True)
        return th.verdict_columns(counted)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _refold(spark, batch, batch_id, out_dir, RATE_EVENT_SCHEMA, "limit_key", "id", fold,
                {"_init_reset_us": "_reset_us", "_init_count": "count"}, RATE_VERDICT_SCHEMA,
                window_ms)

    return _start(limited, f"{out_dir}/_checkpoints/rate_limit", on_batch, available_now)


COOLDOWN_EVENT_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType())])
COOLDOWN_VERDICT_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("wait_seconds", T.LongType()), T.StructField("_last_us", T.LongType())])


def cooldown_stream(spark: SparkSession, source_dir: str, out_dir: str,
                    cooldown_ms: int = 15_000, available_now: bool = True,
                    max_files_per_trigger: int | None = None):
    """Ticket-creation cooldown verdicts over the ``ticket_requests`` stream."""
    requests = read_stream(spark, source_dir, "ticket_requests", schemas.TICKET_REQUESTS,
                           max_files_per_trigger).select(*COOLDOWN_EVENT_SCHEMA.fieldNames())

    def fold(events: DataFrame) -> DataFrame:
        return th.cooldown_flags(events, F.col("user_id"), cooldown_ms, "ticket_id", resume=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _refold(spark, batch, batch_id, out_dir, COOLDOWN_EVENT_SCHEMA, "user_id", "ticket_id",
                fold, {"_init_last_us": "_last_us"}, COOLDOWN_VERDICT_SCHEMA, cooldown_ms)

    return _start(requests, f"{out_dir}/_checkpoints/cooldown", on_batch, available_now)
