"""The ticket forecast against plain weekday means, and what it may know."""

from __future__ import annotations

import os
from datetime import date, timedelta

import models
import pytest
from pyspark.sql import functions as F

from ticketlake.operators import service
from ticketlake.plans import reporting
from ticketlake.sources.tables import read_table

TODAY = date(2025, 7, 6)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_weekday_means(spark, data_root, size):
    folder = os.path.join(data_root, size)
    tickets = models.table(folder, "tickets")
    opened = {}
    for t in tickets.dropna(subset=["opened_at"]).itertuples():
        key = models.val(t.category), t.opened_at.date()
        opened[key] = opened.get(key, 0) + 1
    found = reporting.ticket_forecast(spark, folder).collect()
    categories = {models.val(c) for c in tickets.category}
    days = [TODAY + timedelta(days=d) for d in range(-13, 15)]
    assert {(r.day, r.category) for r in found} == {(d, c) for d in days for c in categories}
    assert len(found) == len(days) * len(categories) and all(r.expected >= 0 for r in found)
    ours = plain = total = 0
    for r in found:
        assert r.actual == (opened.get((r.category, r.day), 0) if r.day <= TODAY else None)
        if r.day <= TODAY:
            back = (r.day - days[0]).days // 7
            mean = sum(opened.get((r.category, r.day - timedelta(weeks=back + w)), 0) for w in range(1, 5)) / 4
            ours, plain, total = ours + (r.expected - r.actual) ** 2, plain + (mean - r.actual) ** 2, total + r.actual
    assert total < 50 or ours <= 1.05 * plain


def test_test_days_know_only_what_came_before(spark, small_dir):
    tickets = read_table(spark, small_dir, "tickets")
    start = F.lit("2025-06-23").cast("timestamp_ntz")
    changed = tickets.withColumn("opened_at", F.when(F.col("opened_at") >= start, start).otherwise(F.col("opened_at")))
    before, after = ({(r.day, r.category): r.expected for r in service.ticket_forecast(t, TODAY).collect()
                      if r.day <= TODAY} for t in (tickets, changed))
    assert before == pytest.approx(after)
