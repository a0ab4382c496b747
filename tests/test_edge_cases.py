"""Boundary cases on small frames built here (all ids, names and texts are made up
for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from ticketlake.operators import actions, admission, conversations, listing, maintenance
from ticketlake.operators import notices, stats
from ticketlake.sources import schemas

AS_OF = datetime(2025, 7, 6, 23, 59, 59)


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tickets(spark, *rows):
    base = {"status": "open", "channel_id": "c1", "priority": "normal", "opened_at": AS_OF}
    return _frame(spark, schemas.TICKETS, [{**base, **r} for r in rows])


def messages(spark, *rows):
    return _frame(spark, schemas.TICKET_MESSAGES, list(rows))


def test_stale_threshold_is_inclusive(spark):
    t = tickets(spark, {"id": "a", "opened_at": AS_OF - timedelta(minutes=30)},
                {"id": "b", "opened_at": AS_OF - timedelta(minutes=29, seconds=59)})
    out = listing.stale_tickets(t, messages(spark), AS_OF).collect()
    assert [(r.id, r.waiting_minutes) for r in out] == [("a", 30)]


def test_answered_tickets_never_push_waiting_ones_out(spark):
    rows = [{"id": f"t{i:03d}", "opened_at": AS_OF - timedelta(days=10)} for i in range(200)]
    rows.append({"id": "waiting", "opened_at": AS_OF - timedelta(hours=1)})
    msgs = [{"id": i, "ticket_id": f"t{i:03d}", "is_staff": True,
             "sent_at": AS_OF - timedelta(days=9)} for i in range(200)]
    out = listing.stale_tickets(tickets(spark, *rows), messages(spark, *msgs), AS_OF).collect()
    assert [r.id for r in out] == ["waiting"]


def test_last_message_tie_goes_to_higher_id(spark):
    at = AS_OF - timedelta(hours=2)
    m = messages(spark, {"id": 7, "ticket_id": "a", "is_staff": True, "sent_at": at},
                 {"id": 9, "ticket_id": "a", "is_staff": False, "sent_at": at})
    r = conversations.last_message(tickets(spark, {"id": "a"}), m, AS_OF).first()
    assert (r.last_msg_id, r.last_msg_is_staff) == (9, False)


def test_reminder_due_again_exactly_at_cooldown(spark):
    t = tickets(spark, {"id": "a", "opened_at": AS_OF - timedelta(hours=5),
                        "last_reminder_at": AS_OF - timedelta(minutes=30)},
                {"id": "b", "opened_at": AS_OF - timedelta(hours=5),
                 "last_reminder_at": AS_OF - timedelta(minutes=29)})
    ch = _frame(spark, schemas.TICKET_CHANNELS, [{"channel_id": "c1", "guild_id": "g", "name": "x"}])
    out = listing.reminders_due(t, messages(spark), ch, AS_OF).collect()
    assert [(r.id, r.wait_label) for r in out] == [("a", "5h 0m")]


def test_close_hours_truncate_before_averaging(spark):
    o = datetime(2025, 7, 1)
    t = tickets(spark, {"id": "a", "opened_at": o, "closed_at": o + timedelta(minutes=59)},
                {"id": "b", "opened_at": o, "closed_at": o + timedelta(minutes=119)})
    assert stats.overview(t, AS_OF).first().avg_close_hours == 0.5


def test_zero_rating_counts_for_staff_but_not_profiles(spark):
    t = tickets(spark, {"id": "a", "claimed_by": "s", "user_id": "u", "rating": 0},
                {"id": "b", "claimed_by": "s", "user_id": "u", "rating": 4},
                {"id": "c", "claimed_by": "s", "user_id": "u"})
    assert stats.staff_performance(t).first().avg_rating == 2.0
    assert stats.user_profiles(t).first().avg_rating == 4.0


def test_rounding_is_half_away_from_zero(spark):
    t = tickets(spark, *[{"id": f"x{i}", "rating": r} for i, r in enumerate([1, 1, 1, 2, 2, 2, 2, 2])])
    # mean 1.625 -> 1.63 (a double mean would round 1.625 to 1.62 in some engines)
    assert stats.overview(t, AS_OF).first().avg_rating == 1.63


def test_status_filter_matches_both_languages_and_whole_end_day(spark):
    t = tickets(spark, {"id": "a", "status": "open", "opened_at": datetime(2025, 6, 30, 23, 59, 59)},
                {"id": "b", "status": "Öppen", "opened_at": datetime(2025, 6, 1)},
                {"id": "c", "status": "Open", "opened_at": datetime(2025, 6, 1)},
                {"id": "d", "status": "open", "opened_at": datetime(2025, 7, 1)})
    out = listing.filter_tickets(t, status="open", date_from=date(2025, 5, 1), date_to=date(2025, 6, 30))
    assert sorted(r.id for r in out.collect()) == ["a", "b"]


def test_quota_accepts_first_then_rejects(spark):
    t = tickets(spark, *[{"id": f"o{i}", "created_by_id": "u1"} for i in range(4)])
    cats = _frame(spark, schemas.TICKET_CATEGORIES,
                  [{"id": 1, "name": "Support", "enabled": True, "discord_category_id": "k"}])
    reqs = _frame(spark, schemas.TICKET_REQUESTS, [
        {"ticket_id": "r1", "user_id": "u1", "type": "Support", "ts": AS_OF},
        {"ticket_id": "r2", "user_id": "u1", "type": "Support", "ts": AS_OF + timedelta(seconds=1)}])
    bans = _frame(spark, schemas.BANNED_USERS, [])
    out = {r.ticket_id: r.verdict for r in admission.screen_requests(reqs, cats, bans, t).collect()}
    assert out == {"r1": "accepted", "r2": "over_quota"}


def test_reply_image_limit(spark):
    t = tickets(spark, {"id": "a"})
    urls5 = [f"https://cdn.example.test/i{i}.png" for i in range(5)]
    acts = _frame(spark, schemas.TICKET_ACTIONS, [
        {"seq": 1, "ticket_id": "a", "kind": "reply", "source": "panel", "text": "  ",
         "image_urls": urls5, "ts": AS_OF},
        {"seq": 2, "ticket_id": "a", "kind": "reply", "source": "panel", "text": "",
         "image_urls": urls5 + ["https://cdn.example.test/x/"], "ts": AS_OF}])
    out = {r.seq: r for r in actions.screen_panel_replies(acts, t).collect()}
    assert out[1].verdict == "accepted" and out[2].verdict == "too_many_images"


def test_reopen_keeps_closed_at(spark):
    t = tickets(spark, {"id": "a"})
    acts = _frame(spark, schemas.TICKET_ACTIONS, [
        {"seq": 1, "ticket_id": "a", "kind": "update", "source": "panel", "status": "closed",
         "ts": datetime(2025, 7, 1, 10, 0, 0, 500000)},
        {"seq": 2, "ticket_id": "a", "kind": "update", "source": "panel", "status": "open",
         "ts": datetime(2025, 7, 2)}])
    r = actions.apply_ticket_actions(t, acts).first()
    assert (r.status, r.closed_at) == ("open", datetime(2025, 7, 1, 10, 0, 0))


def test_archive_cutoff_is_strict(spark):
    t = tickets(spark, {"id": "a", "status": "Stängd", "closed_at": AS_OF - timedelta(days=7)},
                {"id": "b", "status": "closed", "closed_at": AS_OF - timedelta(days=7, seconds=1)})
    out = {r.id: r.archived for r in maintenance.archive_closed(t, AS_OF, 7).collect()}
    assert out == {"a": False, "b": True}


def test_first_ban_after_last_unban_counts(spark):
    rows = [("ban", "A"), ("ban", "B"), ("unban", None), ("ban", "C"), ("ban", "D")]
    acts = _frame(spark, schemas.TICKET_ACTIONS, [
        {"seq": i, "kind": k, "source": "bot", "text": x, "target_user_id": "u",
         "ts": AS_OF + timedelta(seconds=i)} for i, (k, x) in enumerate(rows)])
    assert admission.current_bans(acts).first().reason == "C"


def test_slice_of_a_hundred_messages(spark):
    m = messages(spark, *[{"id": i, "ticket_id": "a", "sent_at": AS_OF + timedelta(minutes=i)}
                          for i in range(1, 101)])
    out = sorted(r.position for r in conversations.conversation_slice(m, 80, 20).collect())
    assert out == list(range(61, 81))


def test_duration_label_never_shows_hours(spark):
    o = datetime(2025, 7, 1)
    t = tickets(spark, {"id": "a", "status": "closed", "created_by_id": "u", "opened_at": o,
                        "closed_at": o + timedelta(seconds=3725)})
    assert notices.closure_notices(t, messages(spark)).first().duration == "62m 5s"


def test_model_priority_answers(spark):
    t = tickets(spark, {"id": "a", "priority": "normal"}, {"id": "b", "priority": "low"})
    acts = _frame(spark, schemas.TICKET_ACTIONS, [
        {"seq": 1, "ticket_id": "a", "kind": "ai_priority", "source": "model",
         "text": '```json\n{"priority":"urgent","reason":"x"}\n```', "ts": AS_OF},
        {"seq": 2, "ticket_id": "b", "kind": "ai_priority", "source": "model",
         "text": "It seems urgent to me.", "ts": AS_OF}])
    out = {r.ticket_id: (r.parsed, r.new_priority, r.changed)
           for r in actions.apply_priority_responses(acts, t).collect()}
    assert out == {"a": ("urgent", "urgent", True), "b": ("normal", "low", False)}


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from helpers import rows_of
    from ticketlake.plans import reporting, state, throttling

    jobs = [reporting.stale_tickets, reporting.overview, reporting.last_message,
            reporting.daily_opened, state.closure_notices, throttling.rate_limit_verdicts,
            state.settle_close_requests]
    before = [rows_of(j(spark, small_dir)) for j in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [rows_of(j(spark, small_dir)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_chat_ingest_lowest_delivery_wins_and_filters(spark):
    from ticketlake.sources.ingest import ingest_chat_messages

    topic = "ID: 0000000a-0000-4000-8000-000000000001 | user"
    base = {"guild_id": "g", "channel_id": "c", "topic": topic, "author_id": "u",
            "is_bot": False, "ts": AS_OF}
    rows = [
        {**base, "id": 5, "msg_id": "m1", "content": "second delivery"},
        {**base, "id": 3, "msg_id": "m1", "content": "first delivery", "role_ids": ["r1"]},
        {**base, "id": 6, "msg_id": "m2", "is_bot": True},
        {**base, "id": 7, "msg_id": "m3", "guild_id": None},
        {**base, "id": 8, "msg_id": "m4", "topic": "ID: 0000000A-0000-4000-8000-000000000001"},
        {**base, "id": 9, "msg_id": "m5", "content": None, "can_manage_channels": True,
         "attachments": [("a.png", "https://cdn.example.test/a.png", None)]},
    ]
    out = {r.discord_msg_id: r for r in ingest_chat_messages(
        _frame(spark, schemas.CHAT_EVENTS, rows), ["r1"]).collect()}
    assert set(out) == {"m1", "m5"}
    assert (out["m1"].content, out["m1"].is_staff) == ("first delivery", True)
    assert out["m1"].ticket_id == "0000000a-0000-4000-8000-000000000001"
    assert (out["m5"].content, out["m5"].is_staff) == ("", True)
    assert out["m5"].attachments == '[{"name":"a.png","url":"https://cdn.example.test/a.png","type":""}]'


def test_reopen_counts_time_from_first_close(spark):
    acts = _frame(spark, schemas.TICKET_ACTIONS, [
        {"seq": 1, "ticket_id": "a", "kind": "close", "source": "bot", "ts": datetime(2025, 7, 1, 10)},
        {"seq": 2, "ticket_id": "a", "kind": "update", "source": "panel", "status": "closed",
         "ts": datetime(2025, 7, 1, 11)},
        {"seq": 3, "ticket_id": "a", "kind": "update", "source": "panel", "status": "Öppen",
         "ts": datetime(2025, 7, 1, 12, 30)},
        {"seq": 4, "ticket_id": "a", "kind": "update", "source": "panel", "status": "open",
         "ts": datetime(2025, 7, 1, 13)},
        {"seq": 5, "ticket_id": "b", "kind": "update", "source": "panel", "status": "open",
         "ts": datetime(2025, 7, 1, 13)}])
    out = actions.reopened_tickets(acts).collect()
    assert [(r.ticket_id, r.reopens, r.minutes_closed) for r in out] == [("a", 1, 150)]
