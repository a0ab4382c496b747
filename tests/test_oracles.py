"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, rows_of, sql_rows
from ticketlake.operators import (
    actions, admission, conversations, listing, maintenance, notices, service, stats,
)
from ticketlake.plans import admission as admission_jobs
from ticketlake.plans import ingest as ingest_jobs
from ticketlake.plans import reporting, state, streams
from ticketlake.sources import ingest

CASES = {
    "overview": (reporting.overview, stats.OVERVIEW_SQL),
    "count_by_category": (reporting.count_by_category, stats.COUNT_BY_CATEGORY_SQL),
    "count_by_status": (reporting.count_by_status, stats.COUNT_BY_STATUS_SQL),
    "top_staff": (reporting.top_staff, stats.TOP_STAFF_SQL),
    "daily_opened": (reporting.daily_opened, stats.DAILY_OPENED_SQL),
    "staff_performance": (reporting.staff_performance, stats.STAFF_PERFORMANCE_SQL),
    "user_profiles": (reporting.user_profiles, stats.USER_PROFILES_SQL),
    "open_ticket_counts": (reporting.open_ticket_counts, stats.OPEN_TICKET_COUNTS_SQL),
    "backlog_by_day": (reporting.backlog_by_day, stats.BACKLOG_BY_DAY_SQL),
    "message_load_by_hour": (reporting.message_load_by_hour, stats.MESSAGE_LOAD_BY_HOUR_SQL),
    "last_message": (reporting.last_message, conversations.LAST_MESSAGE_SQL),
    "first_staff_replies": (reporting.first_staff_replies, conversations.FIRST_STAFF_REPLIES_SQL),
    "staff_response_times": (reporting.staff_response_times,
                             conversations.STAFF_RESPONSE_TIMES_SQL),
    "conversation_slice": (reporting.conversation_slice, conversations.CONVERSATION_SLICE_SQL),
    "page_messages": (reporting.page_messages, conversations.PAGE_MESSAGES_SQL),
    "page_tickets": (reporting.page_tickets, listing.PAGE_TICKETS_SQL),
    "stale_tickets": (reporting.stale_tickets, listing.STALE_TICKETS_SQL),
    "reminders_due": (reporting.reminders_due, listing.REMINDERS_DUE_SQL),
    "current_bans": (admission_jobs.current_bans, admission.CURRENT_BANS_SQL),
    "screen_ticket_requests": (admission_jobs.screen_ticket_requests,
                               admission.SCREEN_TICKET_REQUESTS_SQL),
    "archive_closed": (state.archive_closed, maintenance.ARCHIVE_CLOSED_SQL),
    "reopened_tickets": (state.reopened_tickets, actions.REOPENED_TICKETS_SQL),
    "settle_close_requests": (state.settle_close_requests, maintenance.SETTLE_CLOSE_REQUESTS_SQL),
    "closure_notices": (state.closure_notices, notices.CLOSURE_NOTICES_SQL),
    "ticket_events": (streams.ticket_events, listing.TICKET_EVENTS_SQL),
    "repeat_contacts": (reporting.repeat_contacts, service.REPEAT_CONTACTS_SQL),
    "time_to_close": (reporting.time_to_close, service.TIME_TO_CLOSE_SQL),
    "remove_double_messages": (state.remove_double_messages, maintenance.DOUBLE_MESSAGES_SQL),
    "ingest_audit_events": (ingest_jobs.ingest_audit_events, ingest.INGEST_AUDIT_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, table_dir, name):
    job, sql = CASES[name]
    actual = rows_of(job(spark, table_dir))
    expected = sql_rows(duck(table_dir), sql)
    assert_same(actual, expected)
