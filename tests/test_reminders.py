"""The reminder stream equals a sequential replay of the reminder rules."""

from __future__ import annotations

import os
from datetime import timedelta

import pandas as pd
import pytest

from test_streams import _replay
from ticketlake.plans import DEFAULT_AS_OF
from ticketlake.plans.streams import stream_reminders
from ticketlake.sources.tables import read_table
from ticketlake.streaming.reminders import current_reminders, reminders_stream

MIN = timedelta(minutes=30)


def _model(data_dir: str) -> set:
    tickets = pd.read_parquet(os.path.join(data_dir, "tickets.parquet"))
    msgs = pd.read_parquet(os.path.join(data_dir, "ticket_messages.parquet"))
    msgs = msgs[msgs.sent_at.notna()].sort_values(["sent_at", "id"])
    by_ticket = {k: list(g.itertuples()) for k, g in msgs.groupby("ticket_id")}
    as_of = pd.Timestamp(DEFAULT_AS_OF)
    out = set()
    for t in tickets.itertuples():
        if pd.isna(t.opened_at) or t.channel_id is None:
            continue
        close = None if t.status in ("open", "Öppen") or pd.isna(t.closed_at) else t.closed_at
        queue = by_ticket.get(t.id, [])
        i, ref, staff, last_rem, has_msg = 0, t.opened_at, False, None, False
        while True:
            due = None
            if not (has_msg and staff):
                due = ref + MIN if last_rem is None else max(ref + MIN, last_rem + MIN)
                if due > as_of or (close is not None and due >= close):
                    due = None
            nxt = queue[i] if i < len(queue) else None
            if due is not None and (nxt is None or due < nxt.sent_at):
                out.add((t.id, due.to_pydatetime(), int((due - ref) / timedelta(minutes=1))))
                last_rem = due
            elif nxt is not None:
                ref, staff, has_msg = nxt.sent_at, nxt.is_staff is True, True
                i += 1
            else:
                break
    return out


def _check(reminders, data_dir: str) -> None:
    got = [tuple(r) for r in reminders.select("ticket_id", "reminder_at", "wait_minutes").collect()]
    assert len(got) == len(set(got))
    assert set(got) == _model(data_dir)


def test_one_batch(spark, table_dir):
    _check(stream_reminders(spark, table_dir), table_dir)


def test_four_batches_with_restart(spark, table_dir):
    """Also for a shuffled log, where most messages arrive late."""
    out = _replay(spark, table_dir, "ticket_messages",
                  lambda s, o: reminders_stream(spark, s, o, max_files_per_trigger=1))
    _check(current_reminders(spark, read_table(spark, table_dir, "tickets"), out, DEFAULT_AS_OF), table_dir)


def test_cooldown_within_threshold(spark):
    with pytest.raises(ValueError):
        current_reminders(spark, None, "", DEFAULT_AS_OF, threshold=30, cooldown=60)
