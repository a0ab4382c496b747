"""Field history, deletions, template candidates, model answers and similar tickets against direct versions.

Messages, answers and descriptions written here are made up for the tests.
"""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import models
import pytest
import regex
from helpers import assert_same, duck, rows_of, sql_rows

from ticketlake.operators import maintenance, templates as template_ops
from ticketlake.operators.prompts import collect_model_answers
from ticketlake.plans import prompts, reporting, state, templates
from ticketlake.sources import schemas
from ticketlake.sources.tables import read_table


def test_field_history_equals_a_replay(spark, table_dir):
    current = {t.id: {f: models.val(getattr(t, f)) for f in ("status", "priority", "claimed_by")}
               for t in models.table(table_dir, "tickets").itertuples()}
    want = []
    for a in models.table(table_dir, "ticket_actions").drop_duplicates("seq").sort_values(["ts", "seq"]).itertuples():
        if a.ticket_id not in current:
            continue
        new = {"update": {f: getattr(a, f) for f in ("status", "priority", "claimed_by") if models.filled(getattr(a, f))},
               "close": {"status": "Stängd"}, "claim": {"claimed_by": a.actor_id}, "priority": {"priority": a.priority}}
        for field, value in new.get(a.kind, {}).items():
            value, row = models.val(value), current[a.ticket_id]
            if value != row[field]:
                want.append((a.seq, field, a.ticket_id, row[field], value, models.val(a.actor_id),
                             a.ts.floor("s").to_pydatetime()))
                row[field] = value
    assert_same(rows_of(state.ticket_field_history(spark, table_dir)), sorted(want, key=repr))
    final = state.apply_ticket_actions(spark, table_dir).collect()
    assert {r.id: {f: r[f] for f in current[r.id]} for r in final} == current


def test_requested_tickets_go_with_all_their_rows(spark, table_dir):
    changes = models.table(table_dir, "panel_changes")
    tickets = models.table(table_dir, "tickets")
    asked = changes[(changes.target == "ticket") & (changes.op == "delete") & (changes.role == "admin")]
    gone = set(asked.ticket_id) & set(tickets.id)
    want = {}
    for name in ("tickets", "ticket_messages", "ticket_logs", "ticket_ratings"):
        column = models.table(table_dir, name)["id" if name == "tickets" else "ticket_id"]
        want[name] = (int(column.isin(gone).sum()), int((~column.isin(gone)).sum()))
    found = {r.table_name: (r.deleted, r.kept) for r in state.delete_requested_tickets(spark, table_dir).collect()}
    assert found == want and gone
    left = maintenance.purge_tickets(read_table(spark, table_dir, "tickets"), spark.createDataFrame([(i,) for i in gone], "ticket_id string"))
    assert maintenance.delete_requests(left["tickets"], read_table(spark, table_dir, "panel_changes")).count() == 0


def test_template_candidates(spark, table_dir):
    assert_same(rows_of(templates.template_candidates(spark, table_dir)),
                sql_rows(duck(table_dir), template_ops.TEMPLATE_CANDIDATES_SQL))


def test_template_candidates_ignore_case_and_spacing(spark):
    at = datetime(2025, 5, 1)
    messages = [(f"t{i}", f"s{i % 2}", True, text, at + timedelta(hours=i)) for i, text in enumerate(
        ["Try  again", "try AGAIN ", "\ttry again\n", "Held", "held", " HELD", "tré", "tré", None, "", "  "])]
    messages += [("t0", "s9", True, "try again", None), ("t5", "s8", False, "try again", at)]
    frame = spark.createDataFrame([dict(zip(("ticket_id", "author_id", "is_staff", "content", "sent_at"), m)) for m in messages],
                                  schemas.TICKET_MESSAGES)
    held = spark.createDataFrame([{"id": 1, "content": "held ", "enabled": False}], schemas.REPLY_TEMPLATES)
    found = template_ops.template_candidates(frame, held).collect()
    assert [tuple(r) for r in found] == [("try again", 3, 3, at + timedelta(hours=2))]


def test_model_answers_stand_beside_every_prompt(spark, table_dir):
    given = defaultdict(list)
    for r in models.table(table_dir, "model_responses").itertuples():
        given[r.ticket_id, r.kind].append((r.created_at, r.id, models.strip_ws(models.val(r.content) or "")))
    want = {}
    for kind, job in (("first_reply", prompts.first_reply_prompts), ("summary", prompts.summary_prompts)):
        for (ticket,) in job(spark, table_dir).select("ticket_id").collect():
            best = max((g for g in given[ticket, kind] if g[2]), default=(None, None, None))
            want[ticket, kind] = (best[1], best[2], len(given[ticket, kind]))
    found = prompts.collect_model_answers(spark, table_dir).collect()
    assert len(found) == len(want)
    assert {(r.ticket_id, r.kind): (r.response_id, r.answer, r.attempts) for r in found} == want


def test_an_empty_response_never_replaces_an_answer(spark):
    at = datetime(2025, 5, 1)
    responses = spark.createDataFrame(
        [(1, "a", "summary", " one\n two ", "length", at), (2, "a", "summary", " \n", "stop", at + timedelta(1)),
         (3, "a", "first_reply", "x", "stop", at), (4, "b", "summary", None, "error", at)], schemas.MODEL_RESPONSES)
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "ticket_id string")
    found = collect_model_answers(ids.where("false"), ids, responses).orderBy("ticket_id").collect()
    assert [tuple(r) for r in found] == [("a", "summary", 1, "one\n two", 2), ("b", "summary", None, None, 1), ("c", "summary", None, None, 0)]


def most_similar(tickets):
    """All pairs compared, for each open ticket in order of preference."""
    words = {t.id: frozenset(regex.findall(r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFC", models.val(t.description) or "").lower()))
             for t in tickets}
    solved = [t for t in tickets if t.status in ("closed", "Stängd", "archived", "Arkiverad") and words[t.id]]
    due = {}
    for t in tickets:
        if t.status in ("open", "Öppen") and words[t.id]:
            pairs = [(len(words[t.id] & words[s.id]) / len(words[t.id] | words[s.id]), s) for s in solved]
            due[t.id] = [(s.id, share) for share, s in sorted(
                (p for p in pairs if p[0] >= 0.5),
                key=lambda p: (-p[0], -(p[1].closed_at.timestamp() if models.val(p[1].closed_at) else 0), p[1].id))]
    return due


def check_similar(found, due):
    by_ticket = defaultdict(list)
    for r in found:
        by_ticket[r.ticket_id].append((r.solved_ticket_id, r.similarity))
    rows = {(t, *s) for t, all_of in due.items() for s in all_of[:3]}
    for ticket, pairs in by_ticket.items():
        assert len(pairs) <= 3 and set(pairs) <= set(due[ticket])
    hits = {(t, *s) for t, pairs in by_ticket.items() for s in pairs}
    assert len(hits & rows) >= 0.95 * len(rows)
    return len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_tickets_of_the_desk(spark, data_root, folder):
    found = reporting.similar_solved_tickets(spark, f"{data_root}/{folder}").collect()
    check_similar(found, most_similar(list(models.table(f"{data_root}/{folder}", "tickets").itertuples())))


def exchanged_rows(frame):
    """How many rows each shuffle of the frame's last run wrote."""
    plans, found = [frame._jdf.queryExecution().executedPlan()], []
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        else:
            if name == "Exchange":
                found.append(plan.metrics().apply("shuffleRecordsWritten").value())
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found
