"""Ingest jobs append to their tables once."""

from __future__ import annotations

import os

import pytest

from ticketlake.plans import ingest


@pytest.mark.parametrize("job, key", [(ingest.ingest_chat_messages, "discord_msg_id"),
                                      (ingest.ingest_audit_events, "request_id")])
def test_rerun_adds_nothing(spark, data_root, tmp_path, job, key):
    source, table = os.path.join(data_root, "sf0.001"), str(tmp_path / "table")
    first = job(spark, source, table).count()
    again = job(spark, source, table)
    assert first == again.count() == again.select(key).distinct().count() > 0


def test_new_rows_get_new_numbers(spark, tmp_path):
    from ticketlake.sources.storage import append_new

    path = str(tmp_path / "table")
    append_new(spark.range(5).selectExpr("id AS k"), path, "k", "id")
    table = append_new(spark.range(3, 9).selectExpr("id AS k"), path, "k", "id")
    assert sorted(r.k for r in table.collect()) == list(range(9))
    assert table.select("id").distinct().count() == 9
