"""Throttling folds, action replay, template changes and admission against
sequential Python models."""

from __future__ import annotations

import json

import pandas as pd

import models
from ticketlake.operators.throttling import RATE_LIMITED_ROUTES
from ticketlake.plans import admission, state, templates, throttling


def test_rate_limit_matches_model(spark, table_dir):
    routes = [(p.replace("\\z", "$"), m) for p, m in RATE_LIMITED_ROUTES]
    want = models.rate_limit(models.table(table_dir, "http_requests"), routes)
    got = throttling.rate_limit_verdicts(spark, table_dir).collect()
    assert len(got) == len(want)
    for r in got:
        key, limit, count, allowed, remaining, reset = want[r.id]
        assert (r.limit_key, r.max_count, r["count"], r.allowed, r.remaining) == \
            (key, limit, count, allowed, remaining)
        assert models.micros(r.reset_at) == reset


def test_rate_limit_edge_case(spark):
    from ticketlake.operators.throttling import fixed_window_counts
    from pyspark.sql import functions as F
    rows = [(1, "k", 0), (2, "k", 1), (3, "k", 60_000), (4, "k", 60_001)]
    df = spark.createDataFrame(rows, "id long, key string, ms long").withColumn(
        "ts", F.timestamp_millis("ms").cast("timestamp_ntz"))
    out = {r.id: r["count"] for r in fixed_window_counts(df, F.col("key"), 60_000, "id").collect()}
    assert [out[i] <= 2 for i in (1, 2, 3, 4)] == [True, True, False, True]


def test_cooldown_matches_model(spark, table_dir):
    reqs = models.table(table_dir, "ticket_requests").drop_duplicates("ticket_id")
    events = [(r.user_id, models.micros(r.ts), r.ticket_id, r.ticket_id) for r in reqs.itertuples()]
    want = models.cooldown(events, 15_000)
    got = throttling.cooldown_verdicts(spark, table_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.accepted, r.wait_seconds) == want[r.ticket_id]


def test_cooldown_edge_case(spark):
    from pyspark.sql import functions as F
    from ticketlake.operators.throttling import cooldown_flags
    rows = [("a", 0), ("b", 10_000), ("c", 15_000), ("d", 29_000)]
    df = spark.createDataFrame(rows, "id string, ms long").withColumn(
        "ts", F.timestamp_millis("ms").cast("timestamp_ntz")).withColumn("u", F.lit("x"))
    out = {r.id: (r.accepted, r.wait_seconds)
           for r in cooldown_flags(df, F.col("u"), 15_000, "id").collect()}
    assert out == {"a": (True, 0), "b": (False, 5), "c": (True, 0), "d": (False, 1)}


def test_close_cooldown_matches_model(spark, table_dir):
    acts = models.table(table_dir, "ticket_actions").drop_duplicates("seq")
    acts = acts[(acts.kind == "close") & (acts.source == "bot")]
    events = [(models.val(r.actor_id), models.micros(r.ts), r.seq, r.seq) for r in acts.itertuples()]
    want = models.cooldown(events, 5_000)
    got = throttling.close_cooldown_verdicts(spark, table_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.accepted, r.wait_seconds) == want[r.seq]


def _replay_actions(tickets: pd.DataFrame, actions: pd.DataFrame) -> dict:
    rows = {t.id: {c: models.val(getattr(t, c)) for c in tickets.columns} for t in tickets.itertuples()}
    acts = actions.drop_duplicates("seq").sort_values(["ts", "seq"])
    for a in acts.itertuples():
        t = rows.get(a.ticket_id)
        if t is None:
            continue
        at = pd.Timestamp(a.ts).floor("s")
        if a.kind == "update":
            fields = [f for f in ("status", "priority", "claimed_by", "claimed_by_tag")
                      if models.filled(getattr(a, f))]
            if not fields:
                continue
            for f in fields:
                t[f] = getattr(a, f)
            if a.status in ("closed", "Stängd"):
                t["closed_at"] = at
        elif a.kind == "request_close":
            t["pending_close"] = True
            t["close_reason"] = a.text if models.filled(a.text) else None
            t["close_requested_by"] = models.val(a.actor_tag)
        elif a.kind == "close":
            t.update(status="Stängd", closed_by=models.val(a.actor_tag),
                     closed_by_id=models.val(a.actor_id), closed_at=at, pending_close=False)
        elif a.kind == "claim":
            t.update(claimed_by=models.val(a.actor_id), claimed_by_tag=models.val(a.actor_tag))
        elif a.kind == "priority":
            t["priority"] = models.val(a.priority)
        elif a.kind == "reminded":
            t["last_reminder_at"] = at
    return rows


def test_apply_ticket_actions_matches_replay(spark, table_dir):
    tickets = models.table(table_dir, "tickets").drop_duplicates("id")
    want = _replay_actions(tickets, models.table(table_dir, "ticket_actions"))
    got = state.apply_ticket_actions(spark, table_dir).collect()
    assert len(got) == len(models.table(table_dir, "tickets"))
    for r in got:
        exp = want[r.id]
        for c, v in r.asDict().items():
            e = exp[c]
            if isinstance(e, pd.Timestamp):
                e = e.to_pydatetime()
            if c == "ticket_number" and e is not None:
                e = int(e)
            if c == "rating" and e is not None:
                e = int(e)
            assert v == e, (r.id, c, v, e)


def test_action_logs_match_model(spark, table_dir):
    acts = models.table(table_dir, "ticket_actions").drop_duplicates("seq")
    want = {}
    for a in acts.itertuples():
        staff_id, tag = models.val(a.actor_id), models.val(a.actor_tag)
        if a.kind == "update":
            body = {f: getattr(a, f) for f in ("status", "priority", "claimed_by", "claimed_by_tag")
                    if not models.isnull(getattr(a, f))}
            if any(models.filled(v) for v in body.values()):
                want[a.seq] = (staff_id, tag, "update", body, "ticket_update")
        elif a.kind == "request_close":
            want[a.seq] = (models.first_filled(a.actor_id, "0"), tag, "close",
                           models.first_filled(a.text, "Closed via panel"), "ticket_close")
        elif a.kind == "claim":
            want[a.seq] = (staff_id, tag, "claim", None,
                           "ticket_claim" if a.source == "panel" else None)
        elif a.kind == "priority":
            want[a.seq] = (staff_id, tag, "priority", models.val(a.priority), None)
        elif a.kind == "note" and models.filled(a.text):
            want[a.seq] = (staff_id, tag, "note", a.text, None)
    got = state.action_logs(spark, table_dir).collect()
    assert len(got) == len(want)
    for r in got:
        details = json.loads(r.details) if r.action == "update" else r.details
        assert (r.staff_id, r.staff_tag, r.action, details, r.audit_action) == want[r.seq]


def _merge_model(tmpl: pd.DataFrame, changes: pd.DataFrame) -> dict:
    rows = {t.id: {c: models.val(getattr(t, c)) for c in tmpl.columns} for t in tmpl.itertuples()}

    def sort_order(v):
        import re
        m = re.match(r"^[\s\xa0]*([+-]?\d+)", v or "")
        return int(m.group(1)) if m else 0

    def shortcut(v):
        import re
        s = re.sub(r"[^a-z0-9_-]", "", models.strip_ws((v or "").lower()))
        return s or None

    for c in changes.drop_duplicates("seq").sort_values("seq").itertuples():
        fields = set(c.set_fields)
        label = models.strip_ws(c.label) if "label" in fields and not models.isnull(c.label) else None
        text = models.strip_ws(c.text) if "text" in fields and not models.isnull(c.text) else None
        vals = {}
        if "category" in fields:
            cat = models.strip_ws(c.category) if not models.isnull(c.category) else ""
            vals["category"] = cat or "General"
        if "shortcut" in fields:
            vals["shortcut"] = shortcut(models.val(c.shortcut))
        if "sort_order" in fields:
            vals["sort_order"] = sort_order(models.val(c.sort_order))
        if "enabled" in fields:
            vals["enabled"] = bool(c.enabled) if not models.isnull(c.enabled) else False
        present = c.id in rows
        ts = pd.Timestamp(c.ts).to_pydatetime()
        if c.op in ("insert", "insert_if_absent") or (c.op == "upsert" and not present):
            if present or not label or not text:
                continue
            rows[c.id] = dict(id=c.id, label=label, text=text, title=label, content=text,
                              category=vals.get("category", "General"),
                              shortcut=vals.get("shortcut"), sort_order=vals.get("sort_order", 0),
                              enabled=vals.get("enabled", True), created_by_id=c.actor_id,
                              created_by_tag=None, created_at=ts, updated_at=ts)
        elif c.op in ("update", "upsert"):
            if not present or not fields:
                continue
            if ("label" in fields and not label) or ("text" in fields and not text):
                continue
            r = rows[c.id]
            if "label" in fields:
                r["label"] = r["title"] = label
            if "text" in fields:
                r["text"] = r["content"] = text
            r.update(vals)
            r["updated_at"] = ts
        elif c.op == "delete":
            rows.pop(c.id, None)
    return rows


def test_merge_template_changes_matches_model(spark, table_dir):
    want = _merge_model(models.table(table_dir, "reply_templates"),
                        models.table(table_dir, "template_changes"))
    got = {r.id: r.asDict() for r in templates.merge_template_changes(spark, table_dir).collect()}
    assert set(got) == set(want)
    for k, exp in want.items():
        for c, e in exp.items():
            if isinstance(e, pd.Timestamp):
                e = e.to_pydatetime()
            assert got[k][c] == e, (k, c, got[k][c], e)


def test_number_tickets_are_consecutive_after_max(spark, table_dir):
    got = admission.number_tickets(spark, table_dir).collect()
    accepted = [r.ticket_id for r in admission.screen_ticket_requests(spark, table_dir).collect()
                if r.verdict == "accepted"]
    tickets = models.table(table_dir, "tickets")
    start = int(tickets.ticket_number.max()) + 1 if tickets.ticket_number.notna().any() else 1
    reqs = models.table(table_dir, "ticket_requests").drop_duplicates("ticket_id").set_index("ticket_id")
    order = sorted(accepted, key=lambda t: (pd.Timestamp(reqs.loc[t].ts).floor("s"), t))
    assert {r.ticket_id: r.ticket_number for r in got} == {t: start + i for i, t in enumerate(order)}


def test_admission_snapshot_appends_accepted(spark, small_dir):
    from ticketlake.plans.admission import admit
    from ticketlake.operators.admission import current_bans
    from ticketlake.sources.tables import read_table
    import tempfile
    out = tempfile.mkdtemp(prefix="admit-")
    verdicts = admit(read_table(spark, small_dir, "ticket_requests"),
                     read_table(spark, small_dir, "ticket_categories"),
                     current_bans(read_table(spark, small_dir, "ticket_actions")),
                     read_table(spark, small_dir, "tickets"), out).collect()
    accepted = {r.ticket_id for r in verdicts if r.verdict == "accepted"}
    snap = spark.read.parquet(out + "/tickets")
    assert snap.count() == len(models.table(small_dir, "tickets")) + len(accepted)
    assert {r.id for r in snap.collect()} >= accepted
    assert len({r.ticket_id for r in verdicts}) == len(verdicts)
