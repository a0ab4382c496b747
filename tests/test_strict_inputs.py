"""Malformed JSON, old extracts and foreign scripts give the defined results."""

from __future__ import annotations

from pyspark.sql import functions as F
from ticketlake.operators.actions import parse_priority_answer
from ticketlake.plans import state, templates


def test_only_whole_json_objects_set_a_priority(spark):
    # invented model answers
    answers = {'{"priority":"urgent"}': "urgent", '```json\n{"priority": "low"}\n```': "low",
               "{'priority': 'urgent'}": "normal", '{"priority":"urgent"} because {x}': "normal",
               '["urgent"]': "normal", '{"priority":["low"]}': "normal", "": "normal"}
    rows = spark.createDataFrame([(a,) for a in answers], "raw string")
    found = rows.select("raw", parse_priority_answer(F.col("raw")).alias("p")).collect()
    assert {r.raw: r.p for r in found} == answers


def test_missing_template_columns_take_their_defaults(spark, small_dir, tmp_path):
    old = spark.read.parquet(f"{small_dir}/reply_templates.parquet").drop("category", "sort_order", "enabled")
    old.write.parquet(str(tmp_path / "reply_templates.parquet"))
    rows = templates.conform_template_schema(spark, str(tmp_path)).collect()
    assert rows and {(r.category, r.sort_order, r.enabled) for r in rows} == {("General", 0, True)}


def test_purge_reports_empty_tables(spark, small_dir, tmp_path):
    for name in ("tickets", "ticket_messages", "ticket_logs"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.where("false" if name == "ticket_logs" else "true").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r.table_name: (r.deleted, r.kept) for r in state.purge_tickets(spark, str(tmp_path)).collect()}
    assert set(rows) == {"tickets", "ticket_messages", "ticket_logs"} and rows["ticket_logs"] == (0, 0)
