"""Streams replayed in several batches with a restart equal their batch jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq

from helpers import rows_of
from ticketlake.operators import listing
from ticketlake.plans import DEFAULT_AS_OF, ingest, state, throttling
from ticketlake.plans.ingest import STAFF_ROLE_IDS
from ticketlake.sources.tables import read_table
from ticketlake.streaming import ingest as si
from ticketlake.streaming import state as ss
from ticketlake.streaming.sinks import run_available, upsert_parts, write_in_time_order

PARTS = 4


def _split(src_dir: str, table: str, dest: str) -> list[str]:
    """The table's rows in file order, cut into PARTS files (not yet visible)."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = max(1, -(-t.num_rows // PARTS))
    staged = os.path.join(dest, "_staged")
    os.makedirs(staged, exist_ok=True)
    paths = []
    for i in range(PARTS):
        p = os.path.join(staged, f"part-{i:05d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _replay(spark, data_dir, table, start):
    """Stream the table's parts one file per batch, stopping after the first two
    parts and restarting from the checkpoint for the rest."""
    root = tempfile.mkdtemp(prefix="stream-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    target = os.path.join(src, f"{table}.parquet")
    os.makedirs(target)
    parts = _split(data_dir, table, root)
    for i, p in enumerate(parts):
        os.link(p, os.path.join(target, os.path.basename(p)))
        if i in (1, PARTS - 1):
            run_available(lambda: start(src, out))
    return out


def test_chat_messages_stream(spark, table_dir):
    out = _replay(spark, table_dir, "chat_events",
                  lambda s, o: si.chat_messages_stream(spark, s, o, STAFF_ROLE_IDS, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/messages")
    assert rows_of(got.select(sorted(got.columns))) == rows_of(
        ingest.ingest_chat_messages(spark, table_dir).select(sorted(got.columns)))


def test_audit_stream(spark, table_dir):
    out = _replay(spark, table_dir, "http_requests",
                  lambda s, o: si.audit_events_stream(spark, s, o, max_files_per_trigger=1))
    assert rows_of(spark.read.parquet(f"{out}/audit")) == rows_of(ingest.ingest_audit_events(spark, table_dir))


def test_deliveries_stream(spark, table_dir):
    out = _replay(spark, table_dir, "ticket_messages",
                  lambda s, o: si.reply_deliveries_stream(spark, s, table_dir, o, max_files_per_trigger=1))
    assert rows_of(spark.read.parquet(f"{out}/deliveries")) == rows_of(state.reply_deliveries(spark, table_dir))


def test_panel_replies_stream(spark, table_dir):
    out = _replay(spark, table_dir, "ticket_actions",
                  lambda s, o: ss.panel_replies_stream(spark, s, table_dir, o, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/verdicts").drop("batch_id")
    want = state.screen_panel_replies(spark, table_dir)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    outbox = spark.read.parquet(f"{out}/outbox")
    assert outbox.count() == want.filter("verdict = 'accepted'").count()
    assert outbox.select("seq").distinct().count() == outbox.count()


def test_ticket_state_stream(spark, table_dir):
    out = _replay(spark, table_dir, "ticket_actions",
                  lambda s, o: ss.ticket_state_stream(spark, s, o, max_files_per_trigger=1))
    got = ss.current_tickets(spark, read_table(spark, table_dir, "tickets"), out)
    assert rows_of(got) == rows_of(state.apply_ticket_actions(spark, table_dir))


def test_rate_limit_stream(spark, table_dir):
    out = _replay(spark, table_dir, "http_requests",
                  lambda s, o: ss.rate_limit_stream(spark, s, o, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/verdicts").select(
        "id", "limit_key", "max_count", "count", "allowed", "remaining", "reset_at")
    assert rows_of(got) == rows_of(throttling.rate_limit_verdicts(spark, table_dir))


def test_cooldown_stream(spark, table_dir):
    out = _replay(spark, table_dir, "ticket_requests",
                  lambda s, o: ss.cooldown_stream(spark, s, o, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/verdicts").select(
        "ticket_id", "user_id", "ts", "accepted", "wait_seconds")
    assert rows_of(got) == rows_of(throttling.cooldown_verdicts(spark, table_dir))


def test_a_repeated_batch_leaves_each_key_once(spark, tmp_path):
    """A stop between writing a batch and publishing it, and the repeat after it."""
    path, schema = str(tmp_path / "table"), "id long, v string"
    kept = spark.createDataFrame([], schema).schema

    def batch(number, rows):
        upsert_parts(lambda: spark.createDataFrame([(*r, date(2025, 1, r[0])) for r in rows], schema + ", day date"),
                     path, kept, "id", "day", number)

    batch(0, [(1, "a"), (2, "a"), (3, "a")])
    batch(1, [(2, "b"), (4, "b")])
    untouched = sorted((tmp_path / "table" / "day=2025-01-01").iterdir())
    batch(1, [(2, "b"), (4, "b")])
    assert rows_of(spark.read.parquet(path).select("id", "v")) == [(1, "a"), (2, "b"), (3, "a"), (4, "b")]
    assert sorted((tmp_path / "table" / "day=2025-01-01").iterdir()) == untouched


def test_a_stream_over_the_event_log_sees_ascending_times(spark, small_dir, tmp_path):
    events = listing.ticket_events(read_table(spark, small_dir, "tickets"), read_table(spark, small_dir, "ticket_messages"), DEFAULT_AS_OF)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_in_time_order(events, str(tmp_path / "events"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    seen = []

    def note(batch, _):
        seen.append(batch.selectExpr("min(ts)", "max(ts)", "max_by(event, ts)").first())

    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "events"))
    run_available(lambda: stream.writeStream.foreachBatch(note).trigger(availableNow=True)
                  .option("checkpointLocation", str(tmp_path / "state")).start())
    assert len(seen) > 3 and seen[-1][2] == "tick"
    assert all(a[1] <= b[0] for a, b in zip(seen, seen[1:]))
