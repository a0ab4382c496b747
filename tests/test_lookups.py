"""Templates, ingest, replies, deliveries, loads and listing against models and laws."""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

import models
from ticketlake.operators import templates as tops
from ticketlake.plans import admission, ingest, prompts, reporting, state, templates
from ticketlake.sources.tables import read_table


def _resolved(t):
    label = models.first_filled(t.label, t.title, t.shortcut) or f"Template #{t.id}"
    text = models.first_filled(t.text, t.content) or ""
    return label, text


def test_normalize_templates_model_and_idempotence(spark, table_dir):
    tmpl = models.table(table_dir, "reply_templates")
    got = {r.id: r for r in templates.normalize_templates(spark, table_dir).collect()}
    for t in tmpl.itertuples():
        label, text = _resolved(t)
        r = got[t.id]
        assert (r.label, r.text) == (label, text)
        assert r.title == (t.title if models.filled(t.title) else label)
        assert r.content == (t.content if models.filled(t.content) else text)
    once = tops.normalize_templates(read_table(spark, table_dir, "reply_templates"))
    assert sorted(map(tuple, tops.normalize_templates(once).collect())) == sorted(map(tuple, once.collect()))


def test_search_templates_model(spark, table_dir):
    tmpl = models.table(table_dir, "reply_templates")
    hits = []
    for t in tmpl.itertuples():
        if any(models.filled(getattr(t, c)) and models.fold("betal") in models.fold(getattr(t, c))
               for c in ("label", "title", "text", "content", "shortcut")):
            label, text = _resolved(t)
            so = None if models.isnull(t.sort_order) else int(t.sort_order)
            cat = models.val(t.category)
            hits.append(((so is not None, so or 0), (cat is not None, cat or ""), label, t.id, text))
    hits.sort()
    got = templates.search_templates(spark, table_dir).orderBy("position").collect()
    assert [r.id for r in got] == [h[3] for h in hits]
    assert [r.position for r in got] == list(range(1, len(hits) + 1))


def test_autocomplete_model(spark, table_dir):
    tmpl = models.table(table_dir, "reply_templates")
    rows = []
    for t in tmpl.itertuples():
        if t.enabled is not True:
            continue
        label = models.first_filled(t.label, t.title)
        if label is None:
            label = models.val(t.shortcut)
        if label is None:
            label = f"Template #{t.id}"
        if "st" in label.lower():
            so = None if models.isnull(t.sort_order) else int(t.sort_order)
            rows.append(((so is not None, so or 0), label, t.id))
    rows.sort()
    got = templates.template_autocomplete(spark, table_dir).orderBy("position").collect()
    assert [(r.id, r.label) for r in got] == [(x[2], x[1]) for x in rows[:25]]


def test_backfill_law_and_model(spark, table_dir):
    tmpl = models.table(table_dir, "reply_templates")
    got = {r.id: r for r in templates.backfill_template_columns(spark, table_dir).collect()}
    for t in tmpl.itertuples():
        label, title, text, content = (models.val(t.label), models.val(t.title),
                                       models.val(t.text), models.val(t.content))
        if not models.filled(label) and title is not None:
            label = title
        if not models.filled(title) and label is not None:
            title = label
        if not models.filled(text) and content is not None:
            text = content
        if not models.filled(content) and text is not None:
            content = text
        r = got[t.id]
        assert (r.label, r.title, r.text, r.content) == (label, title, text, content)
    once = tops.backfill_template_columns(read_table(spark, table_dir, "reply_templates"))
    assert sorted(map(tuple, tops.backfill_template_columns(once).collect())) == \
        sorted(map(tuple, once.collect()))


def test_conform_template_schema_equals_backfill(spark, table_dir):
    a = sorted(map(tuple, templates.conform_template_schema(spark, table_dir).collect()))
    b = sorted(map(tuple, templates.backfill_template_columns(spark, table_dir).collect()))
    assert a == b


def test_resolve_templates_model(spark, table_dir):
    tmpl = models.table(table_dir, "reply_templates").sort_values("id")
    acts = models.table(table_dir, "ticket_actions").drop_duplicates("seq")
    got = {r.seq: r for r in templates.resolve_templates(spark, table_dir).collect()}
    for a in acts[acts.kind == "template"].itertuples():
        match = None
        if not models.isnull(a.text):
            for t in tmpl.itertuples():
                if t.enabled is True and any(
                        not models.isnull(getattr(t, c)) and models.fold(getattr(t, c)) == models.fold(a.text)
                        for c in ("label", "title", "shortcut")):
                    match = t
                    break
        r = got[a.seq]
        assert r.template_id == (None if match is None else match.id)
        assert r.text == (None if match is None else _resolved(match)[1])


def test_ingest_chat_messages_model(spark, table_dir):
    ev = models.table(table_dir, "chat_events").sort_values("id")
    staff = set(ingest.STAFF_ROLE_IDS)
    import re
    want = {}
    for e in ev.itertuples():
        m = re.search(r"ID: ([a-f0-9-]{36})", e.topic or "")
        if e.is_bot or models.isnull(e.guild_id) or not m or e.msg_id in want:
            continue
        roles = e.role_ids if e.role_ids is not None else []
        atts = e.attachments
        att = None
        if atts is not None and len(atts):
            att = [{"name": a["name"], "url": a["url"], "type": a["content_type"] or ""} for a in atts]
        want[e.msg_id] = (m.group(1), e.author_id, bool(staff & set(roles)) or e.can_manage_channels is True,
                          e.content if not models.isnull(e.content) else "", att)
    got = ingest.ingest_chat_messages(spark, table_dir).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.discord_msg_id]
        att = None if r.attachments is None else json.loads(r.attachments)
        assert (r.ticket_id, r.author_id, r.is_staff, r.content, att) == w


def test_screen_panel_replies_model(spark, table_dir):
    tickets = models.table(table_dir, "tickets").set_index("id")
    acts = models.table(table_dir, "ticket_actions").drop_duplicates("seq")
    got = {r.seq: r for r in state.screen_panel_replies(spark, table_dir).collect()}
    replies = acts[acts.kind == "reply"]
    assert len(got) == len(replies)
    for a in replies.itertuples():
        urls = list(a.image_urls) if a.image_urls is not None else []
        text = "" if models.isnull(a.text) else a.text
        if models.strip_ws(text) == "" and not urls:
            v = "empty"
        elif a.ticket_id not in tickets.index:
            v = "not_found"
        elif tickets.loc[a.ticket_id].status in ("closed", "Stängd", "archived", "Arkiverad"):
            v = "closed"
        elif len(urls) > 5:
            v = "too_many_images"
        else:
            v = "accepted"
        r = got[a.seq]
        assert r.verdict == v, a.seq
        if v == "accepted":
            assert r.content == models.strip_ws(text)
            assert r.author_id == (models.first_filled(a.actor_id) or "0")
            want_att = None if not urls else [
                {"url": u, "name": u.rsplit("/", 1)[-1] or "image", "type": "image/unknown"} for u in urls]
            assert (None if r.attachments is None else json.loads(r.attachments)) == want_att
            assert r.sent_at == pd.Timestamp(a.ts).floor("s").to_pydatetime()


def test_apply_priority_responses_model(spark, table_dir):
    tickets = models.table(table_dir, "tickets").set_index("id")
    acts = models.table(table_dir, "ticket_actions").drop_duplicates("seq")
    acts = acts[(acts.kind == "ai_priority") & acts.ticket_id.notna()].sort_values(["ts", "seq"])
    latest = acts.groupby("ticket_id").tail(1)
    want = {}
    for a in latest.itertuples():
        if a.ticket_id not in tickets.index:
            continue
        raw = "" if models.isnull(a.text) else a.text
        try:
            obj = json.loads(models.strip_ws(raw.replace("```json", "").replace("```", "")))
            p = obj.get("priority") if isinstance(obj, dict) else None
            parsed = p if p in ("low", "urgent") else "normal"
        except ValueError:
            parsed = "normal"
        cur = models.val(tickets.loc[a.ticket_id].priority)
        new = cur if parsed == "normal" else parsed
        want[a.ticket_id] = (parsed, new, new != cur)
    got = {r.ticket_id: (r.parsed, r.new_priority, r.changed)
           for r in state.apply_priority_responses(spark, table_dir).collect()}
    assert got == want


def test_reply_deliveries_model(spark, table_dir):
    tickets = models.table(table_dir, "tickets").drop_duplicates("id").set_index("id")
    live = set(models.table(table_dir, "ticket_channels").channel_id)
    msgs = models.table(table_dir, "ticket_messages")
    got = {r.message_id: r for r in state.reply_deliveries(spark, table_dir).collect()}
    want_ids = set()
    for m in msgs[msgs.discord_msg_id == "pending"].itertuples():
        if m.ticket_id not in tickets.index:
            continue
        want_ids.add(m.id)
        t = tickets.loc[m.ticket_id]
        out = "no_channel" if models.isnull(t.channel_id) else ("gone" if t.channel_id not in live else "ready")
        r = got[m.id]
        assert r.outcome == out
        if out != "ready":
            assert r.body is None and r.files is None
            continue
        atts = models.parse_array(m.attachments) or []
        objs = [a for a in atts if isinstance(a, dict)]

        def img(a):
            n, ty = a.get("name"), a.get("type")
            return (isinstance(n, str) and n.lower().endswith((".png", ".jpg", ".jpeg", ".gif", ".webp"))) or \
                (isinstance(ty, str) and ty.startswith("image/"))
        content = "" if models.isnull(m.content) else m.content
        body = content if models.strip_ws(content) else ("*Attachment(s)*" if atts else None)
        assert r.body == body
        images = [a for a in objs if img(a)]
        assert r.image_url == (images[0].get("url") if images else None)
        assert [(f.name, f.url) for f in r.files] == [(a.get("name") or "file", a.get("url"))
                                                     for a in objs if not img(a)]
    assert set(got) == want_ids


def test_load_tickets_law(spark, table_dir):
    out = state.load_tickets(spark, table_dir)
    src = models.table(table_dir, "tickets")
    ids = src.id.dropna()
    once = ids[~ids.duplicated(keep=False)]
    once = once[once.str.strip() != ""]
    got = [r.id for r in out.select("id").collect()]
    assert sorted(got) == sorted(once)
    assert out.columns == list(src.columns)


def test_load_ticket_messages_law(spark, table_dir):
    out = state.load_ticket_messages(spark, table_dir)
    msgs = models.table(table_dir, "ticket_messages")
    known = set(models.table(table_dir, "tickets").id.dropna())
    dup = msgs.id.duplicated(keep=False)
    keep = msgs[~dup & msgs.ticket_id.isin(known)]
    assert sorted(r.id for r in out.select("id").collect()) == sorted(keep.id)


def test_conform_ticket_schema_from_old_extract(spark, tmp_path, small_dir):
    old = read_table(spark, small_dir, "tickets").drop("pending_close", "priority", "email",
                                                       "user_tag").withColumn("extra", F.lit(1))
    old.write.parquet(str(tmp_path / "tickets.parquet"))
    out = state.conform_ticket_schema(spark, str(tmp_path))
    assert [f.name for f in out.schema.fields] == [f.name for f in read_table(spark, small_dir, "tickets").schema.fields]
    rows = out.collect()
    assert all(r.pending_close is False and r.priority == "normal" and r.email is None for r in rows)
    same = state.conform_ticket_schema(spark, small_dir)
    assert sorted(map(tuple, same.collect()), key=repr) == \
        sorted(map(tuple, read_table(spark, small_dir, "tickets").collect()), key=repr)


def test_filter_tickets_model(spark, table_dir):
    tickets = models.table(table_dir, "tickets")
    lo, hi = datetime(2025, 5, 1), datetime(2025, 7, 1)
    want = set()
    for t in tickets.itertuples():
        if t.status not in ("closed", "Stängd") or models.isnull(t.opened_at):
            continue
        if not (lo <= t.opened_at < hi):
            continue
        hay = [t.user_tag, t.subject, None if models.isnull(t.ticket_number) else str(int(t.ticket_number))]
        if any(h is not None and not models.isnull(h) and models.fold("NERE") in models.fold(h) for h in hay):
            want.add(t.id)
    assert {r.id for r in reporting.filter_tickets(spark, table_dir).collect()} == want


def test_ticket_detail_keeps_every_child(spark, table_dir):
    got = {r.id: r for r in reporting.ticket_detail(spark, table_dir).collect()}
    msgs = models.table(table_dir, "ticket_messages")
    logs = models.table(table_dir, "ticket_logs")
    tickets = models.table(table_dir, "tickets")
    assert len(got) == len(tickets)
    mc = msgs.groupby("ticket_id").size().to_dict()
    lc = logs.groupby("ticket_id").size().to_dict()
    for tid, r in got.items():
        assert len(r.messages) == mc.get(tid, 0)
        assert len(r.logs) == lc.get(tid, 0)
        keys = [(m.sent_at is not None, m.sent_at or datetime.min, m.id) for m in r.messages]
        assert keys == sorted(keys)
        lk = [(l.performed_at is None, -(l.performed_at.timestamp()) if l.performed_at else 0, l.id)
              for l in r.logs]
        assert lk == sorted(lk)


def test_archive_is_idempotent_and_purge_twice_deletes_nothing(spark, table_dir):
    from ticketlake.operators import maintenance
    from ticketlake.plans import DEFAULT_AS_OF
    t = read_table(spark, table_dir, "tickets")
    once = maintenance.archive_closed(t, DEFAULT_AS_OF, 7).drop("archived")
    twice = maintenance.archive_closed(once, DEFAULT_AS_OF, 7)
    assert twice.filter("archived").count() == 0
    counts = {r.table_name: (r.deleted, r.kept) for r in state.purge_tickets(spark, table_dir).collect()}
    assert counts["tickets"][0] + counts["tickets"][1] == len(models.table(table_dir, "tickets"))
    kept = maintenance.purge_tickets(t, maintenance.purge_ids(t, DEFAULT_AS_OF))["tickets"]
    assert maintenance.purge_ids(kept, DEFAULT_AS_OF).count() == 0


def test_new_ticket_prompts_carry_the_request(spark, table_dir):
    categories = models.table(table_dir, "ticket_categories")
    helped = {c.name for c in categories.itertuples() if c.ai_enabled is not False}
    asked = models.table(table_dir, "ticket_requests").drop_duplicates("ticket_id").set_index("ticket_id")
    accepted = {r.ticket_id for r in admission.screen_ticket_requests(spark, table_dir).where("verdict = 'accepted'").collect()}
    due = {i for i in accepted if asked.loc[i].type in helped}
    for job, parts, size, heat in ((prompts.first_reply_prompts, ("type", "subject", "description"), 300, 0.6),
                                   (prompts.priority_prompts, ("subject", "description"), 80, 0.1)):
        found = {r.ticket_id: r for r in job(spark, table_dir).collect()}
        assert due and found.keys() == due
        for i, r in found.items():
            lines = "\n".join(models.val(asked.loc[i][p]) or "" for p in parts)
            assert f"\n{lines}\n" in r.user_text and (r.max_tokens, r.temperature) == (size, heat)
            assert ("JSON" in r.system_text) == (job is prompts.priority_prompts)


def test_prompts_have_fixed_parts(spark, table_dir):
    for r in prompts.summary_prompts(spark, table_dir).collect():
        assert r.transcript in r.user_text and r.max_tokens == 300 and r.temperature == 0.4
    for r in prompts.draft_prompts(spark, table_dir).collect():
        for part in (r.transcript, r.faq, r.templates):
            assert part in r.user_text
        assert r.max_tokens == 350 and r.temperature == 0.45
