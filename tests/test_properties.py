"""Property tests: random event logs and texts against the sequential models.

Each example packs many independent random cases into one DataFrame (one key per
case), so a handful of Spark jobs covers thousands of sequences.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import models
from ticketlake.operators.throttling import cooldown_flags, fixed_window_counts

T0 = datetime(2025, 3, 1)
# Offsets in ms: clustered small steps plus occasional long gaps, with repeats.
offsets = st.lists(st.one_of(st.integers(0, 3_000), st.integers(0, 130_000),
                             st.sampled_from([0, 60_000, 60_001, 15_000])),
                   min_size=1, max_size=40)
cases = st.lists(offsets, min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _events(spark, batch):
    rows, eid = [], 0
    for k, steps in enumerate(batch):
        t = 0
        for step in steps:
            t += step
            eid += 1
            rows.append((eid, f"k{k}", T0 + timedelta(milliseconds=t)))
    return spark.createDataFrame(rows, "id long, key string, ts timestamp_ntz"), rows


@SETTINGS
@given(batch=cases)
def test_fixed_windows_match_model(spark, batch):
    df, rows = _events(spark, batch)
    got = {r.id: r["count"] for r in fixed_window_counts(df, F.col("key"), 60_000, "id").collect()}
    state, want = {}, {}
    for eid, key, ts in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        t = models.micros(ts)
        reset, count = state.get(key, (None, 0))
        if reset is None or t > reset:
            reset, count = t + 60_000_000, 1
        else:
            count += 1
        state[key] = (reset, count)
        want[eid] = count
    assert got == want


@SETTINGS
@given(batch=cases)
def test_cooldowns_match_model(spark, batch):
    df, rows = _events(spark, batch)
    got = {r.id: (r.accepted, r.wait_seconds)
           for r in cooldown_flags(df, F.col("key"), 15_000, "id").collect()}
    want = models.cooldown([(k, models.micros(ts), eid, eid) for eid, k, ts in rows], 15_000)
    assert got == want


# Made-up text pieces: fake addresses, digit runs, token-like runs and separators.
pieces = st.sampled_from([
    "a", "Z", "å", "ö", "_", "-", ".", "@", " ", " ", "\t", "\n", "0", "1", "7",
    "070", "123", "45", "-123", "eyJ", "x.y", "mail.test", "Kalle@Example.se", "é",
    "abcdefghij", "ABCDEFGHIJ0123456789", "٣", "+46"])
texts = st.lists(st.lists(pieces, max_size=30).map("".join), min_size=1, max_size=200)
