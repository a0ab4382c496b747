"""Multi-step runs: resuming after a stop gives the same snapshot, and the
composed runs equal their parts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from ticketlake.operators import actions, maintenance
from ticketlake.plans import DEFAULT_AS_OF, state
from ticketlake.sources.storage import is_committed, step
from ticketlake.sources.tables import read_table, validate_tickets


def test_nightly_snapshot_resumes_after_stop(spark, table_dir):
    full = tempfile.mkdtemp(prefix="nightly-")
    first = rows_of(state.nightly_snapshot(spark, table_dir, full))
    stopped = tempfile.mkdtemp(prefix="nightly-")
    # A run that stopped after its first step left only that step's table.
    step(spark, f"{stopped}/1_loaded",
         lambda: validate_tickets(read_table(spark, table_dir, "tickets")).rows)
    assert is_committed(spark, f"{stopped}/1_loaded")
    assert not is_committed(spark, f"{stopped}/2_applied")
    assert rows_of(state.nightly_snapshot(spark, table_dir, stopped)) == first


def test_nightly_snapshot_equals_composed_steps(spark, table_dir):
    tickets = validate_tickets(read_table(spark, table_dir, "tickets")).rows
    applied = actions.apply_ticket_actions(tickets, read_table(spark, table_dir, "ticket_actions"))
    settled = maintenance.settle_close_requests(
        applied, read_table(spark, table_dir, "ticket_channels"), DEFAULT_AS_OF).select(*tickets.columns)
    archived = maintenance.archive_closed(settled, DEFAULT_AS_OF, 7).select(*tickets.columns)
    out = state.nightly_snapshot(spark, table_dir, tempfile.mkdtemp(prefix="nightly-"))
    assert rows_of(out) == rows_of(archived)


def test_closing_run_covers_settled_tickets(spark, table_dir):
    out_dir = tempfile.mkdtemp(prefix="closing-")
    notices = state.closing(spark, table_dir, out_dir)
    settled = spark.read.parquet(f"{out_dir}/settled")
    ids = {r.id for r in settled.collect()}
    assert spark.read.parquet(f"{out_dir}/tickets").columns == read_table(
        spark, table_dir, "tickets").columns
    assert {r.ticket_id for r in notices.collect()} <= ids
    docs = spark.read.parquet(f"{out_dir}/transcripts")
    assert {r.ticket_id for r in docs.collect()} == ids
    assert docs.groupBy("ticket_id").count().filter(F.col("count") != 2).count() == 0


def test_dashboard_tables_are_stamped(spark, small_dir):
    out_dir = tempfile.mkdtemp(prefix="dash-")
    kpis = state.refresh_dashboard(read_table(spark, small_dir, "tickets"), out_dir, DEFAULT_AS_OF)
    assert kpis.count() == 1
    for name in ("count_by_category", "count_by_status", "top_staff"):
        t = spark.read.parquet(f"{out_dir}/{name}")
        assert t.filter(F.col("as_of") != F.lit(DEFAULT_AS_OF)).count() == 0
