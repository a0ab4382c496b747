"""Keyed throttling of event logs: fixed-start rate-limit windows and cooldowns.

Each verdict depends on earlier verdicts of the same key (a window starts at the
first request after the previous window ended; a cooldown runs from the last
*accepted* event), so neither calendar windows nor ``lag`` express them.  They are
ordered folds per key: events are hash-partitioned, sorted within each partition
by (key, time, tie-breaker), and folded by ``mapInPandas`` that streams the
partition batch by batch while carrying the running state, so memory stays
bounded by one Arrow batch however many events a key has.

A hot key is split before folding.  When the gap to a key's previous event is
longer than the window (or at least the cooldown), the state is reset whatever
came before, so the key's history falls into independent segments.  Segment
starts are found without sorting a key's whole history in one task: events are
bucketed by window length, the predecessor of an event is either in its own
bucket or the last event of the previous bucket, and a segment that crosses
buckets is traced over one row per non-empty bucket.  The fold then runs per
(key, segment), so a client sending a third of all requests in bursts spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import epoch_micros, ntz_from_epoch_micros
from ..sources.tables import drop_copies

# Limited panel routes and their requests per window.  <id> is one path segment.
RATE_LIMITED_ROUTES = (
    ("^/api/login$", 20),
    ("^/api/tickets/[^/]+/transcript", 120),
    ("^/api/tickets/[^/]+/ai-reply$", 20),
    ("^/api/tickets/[^/]+/reply$", 60),
)
RATE_WINDOW_MS = 60_000


def _micros(c: str | Column) -> Column:
    return epoch_micros(c)


def _key_text(key: Column) -> Column:
    """NULL-safe text form of a key, so NULL is a key of its own."""
    return F.when(key.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), key.cast("string")))


def _sorted_by_key(df: DataFrame, order: list[str]) -> DataFrame:
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartition(int(n), "_k").sortWithinPartitions("_k", *order)


def _segmented(staged: DataFrame, span_us: int, order: str, reset_at_span: bool) -> DataFrame:
    """Replace ``_k`` by (key, segment) so folds of one key can run in parallel.

    An event starts a segment when it is the key's first or its predecessor is
    more than ``span_us`` earlier (``reset_at_span``: at least ``span_us``).
    """
    pos = F.struct(F.col("_t").alias("t"), F.col(order).alias("o"))
    df = staged.withColumn("_b", F.floor(F.col("_t") / F.lit(span_us)).cast("long"))
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", order)
    df = df.withColumn("_prev", F.lag("_t").over(in_bucket))
    bucket_max = df.groupBy("_k", "_b").agg(F.max("_t").alias("_prev_bucket_max")) \
        .withColumn("_b", F.col("_b") + 1)
    df = df.join(bucket_max, ["_k", "_b"], "left") \
        .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_max")).drop("_prev_bucket_max")
    gap = F.col("_t") - F.col("_prev")
    starts = F.col("_prev").isNull() | (gap >= span_us if reset_at_span else gap > span_us)
    df = df.withColumn("_start", F.when(starts, pos))
    df = df.withColumn("_seg", F.last("_start", ignorenulls=True).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Segments that began in an earlier bucket: carry the last start forward over
    # one row per non-empty bucket.
    per_bucket = df.groupBy("_k", "_b").agg(F.max("_start").alias("_bucket_start"))
    carried = per_bucket.withColumn("_carry", F.last("_bucket_start", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))) \
        .select("_k", "_b", "_carry")
    df = df.join(carried, ["_k", "_b"], "left") \
        .withColumn("_seg", F.coalesce("_seg", "_carry"))
    seg_text = F.concat_ws(":", F.col("_seg.t").cast("string"), F.col("_seg.o").cast("string"))
    return df.withColumn("_k", F.concat_ws("|", "_k", seg_text)) \
        .drop("_b", "_prev", "_start", "_seg", "_carry")


def fixed_window_counts(events: DataFrame, key: Column, window_ms: int,
                        order: str, resume: bool = False) -> DataFrame:
    """Adds ``count`` and ``reset_at`` under fixed-start windows per key.

    A key's window opens at its first event and lasts ``window_ms``; the first
    event strictly after ``reset_at`` opens the next one.  Every event counts.
    Events are taken in (ts, ``order``) order.  With ``resume``, each key's fold
    starts from the state in columns ``_init_reset_us``/``_init_count`` (NULL for a
    fresh key) instead of from nothing, so a stream can refold only a key's tail.
    """
    window_us = int(window_ms) * 1000
    staged = events.withColumn("_k", _key_text(key)).withColumn("_t", _micros("ts"))
    if not resume:
        staged = _segmented(staged, window_us, order, reset_at_span=False)
    staged = _sorted_by_key(staged, ["_t", order])
    schema = T.StructType(staged.schema.fields + [T.StructField("count", T.LongType()),
                                                   T.StructField("_reset_us", T.LongType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key, reset, count = None, 0, 0
        for pdf in batches:
            keys = pdf["_k"].to_numpy(dtype=object)
            times = pdf["_t"].to_numpy(dtype=np.int64)
            counts = np.empty(len(pdf), dtype=np.int64)
            resets = np.empty(len(pdf), dtype=np.int64)
            init_r = pdf["_init_reset_us"].to_numpy() if resume else None
            init_c = pdf["_init_count"].to_numpy() if resume else None
            for i in range(len(pdf)):
                if keys[i] != cur_key:
                    cur_key = keys[i]
                    if resume and not pd.isna(init_r[i]):
                        reset, count = int(init_r[i]), int(init_c[i])
                    else:
                        reset, count = None, 0
                if reset is None or times[i] > reset:
                    reset, count = times[i] + window_us, 1
                else:
                    count += 1
                counts[i] = count
                resets[i] = reset
            yield pdf.assign(count=counts, _reset_us=resets)

    out = staged.mapInPandas(fold, schema)
    return out.withColumn("reset_at", ntz_from_epoch_micros("_reset_us")) \
        .drop("_k", "_t")


def cooldown_flags(events: DataFrame, key: Column, cooldown_ms: int, order: str,
                   resume: bool = False) -> DataFrame:
    """Adds ``accepted`` and ``wait_seconds`` under a per-key cooldown.

    An event is accepted when it is the key's first or comes at least
    ``cooldown_ms`` after the key's last accepted event; rejected events do not
    move that point and report the whole seconds left, rounded up.  With
    ``resume``, each key starts from ``_init_last_us`` (its last accepted time, NULL
    for a fresh key).
    """
    cooldown_us = int(cooldown_ms) * 1000
    staged = events.withColumn("_k", _key_text(key)).withColumn("_t", _micros("ts"))
    if not resume:
        staged = _segmented(staged, cooldown_us, order, reset_at_span=True)
    staged = _sorted_by_key(staged, ["_t", order])
    schema = T.StructType(staged.schema.fields + [T.StructField("accepted", T.BooleanType()),
                                                   T.StructField("wait_seconds", T.LongType()),
                                                   T.StructField("_last_us", T.LongType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key, last = None, None
        for pdf in batches:
            keys = pdf["_k"].to_numpy(dtype=object)
            times = pdf["_t"].to_numpy(dtype=np.int64)
            init = pdf["_init_last_us"].to_numpy() if resume else None
            accepted = np.empty(len(pdf), dtype=bool)
            wait = np.zeros(len(pdf), dtype=np.int64)
            lasts = np.empty(len(pdf), dtype=np.int64)
            for i in range(len(pdf)):
                if keys[i] != cur_key:
                    cur_key = keys[i]
                    last = int(init[i]) if resume and not pd.isna(init[i]) else None
                if last is None or times[i] - last >= cooldown_us:
                    last = times[i]
                    accepted[i] = True
                else:
                    accepted[i] = False
                    left = cooldown_us - (times[i] - last)
                    wait[i] = -((-left) // 1_000_000)
                lasts[i] = last
            yield pdf.assign(accepted=accepted, wait_seconds=wait, _last_us=lasts)

    return staged.mapInPandas(fold, schema).drop("_k", "_t")


def limited_route(path: Column) -> Column:
    return F.regexp_replace(path, "\\?.*\\z", "")


def route_limit(route: Column) -> Column:
    expr = None
    for pattern, limit in RATE_LIMITED_ROUTES:
        expr = (F.when(route.rlike(pattern), F.lit(limit)) if expr is None
                else expr.when(route.rlike(pattern), F.lit(limit)))
    return expr


def limited_requests(requests: DataFrame) -> DataFrame:
    """Requests to rate-limited routes with ``route``, ``max_count`` and ``limit_key``
    (client address and route)."""
    return (requests.withColumn("route", limited_route(F.col("path")))
            .withColumn("max_count", route_limit(F.col("route")))
            .filter(F.col("max_count").isNotNull())
            .withColumn("limit_key", F.concat(F.col("ip"), F.lit(":"), F.col("route"))))


def verdict_columns(counted: DataFrame) -> DataFrame:
    return counted.select(
        "id", "limit_key", F.col("max_count").cast("int").alias("max_count"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") <= F.col("max_count")).alias("allowed"),
        F.greatest(F.col("max_count") - F.col("count"), F.lit(0)).cast("long").alias("remaining"),
        "reset_at", "ip", "route", "ts", "_reset_us")


def rate_limit_verdicts(requests: DataFrame, window_ms: int = RATE_WINDOW_MS) -> DataFrame:
    """Verdict per request to a rate-limited panel route, keyed by client address
    and route: ``count`` within the key's current window, ``allowed``,
    ``remaining`` (at least 0) and ``reset_at``."""
    reqs = limited_requests(drop_copies(requests.select("id", "ip", "path", "ts")))
    return verdict_columns(fixed_window_counts(reqs, F.col("limit_key"), window_ms, "id"))


def login_limit_report(verdicts: DataFrame) -> DataFrame:
    """Per client address, how hard it hit the login limiter."""
    login = verdicts.filter(F.col("route") == "/api/login")
    return login.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("allowed")).alias("rejected"),
        F.count_distinct("reset_at").alias("windows"),
        F.max("count").alias("peak"),
        F.min(F.when(~F.col("allowed"), F.col("ts"))).alias("first_rejected_at"),
    ).select("ip", *[F.col(c).cast("long").alias(c) for c in ("requests", "rejected", "windows", "peak")],
             "first_rejected_at")


def cooldown_verdicts(requests: DataFrame, cooldown_ms: int = 15_000) -> DataFrame:
    """Ticket-creation debounce: one verdict per request (double submits once),
    per user, under the cooldown."""
    reqs = drop_copies(requests)
    flagged = cooldown_flags(reqs, F.col("user_id"), cooldown_ms, "ticket_id")
    return flagged.select("ticket_id", "user_id", "ts", "accepted", "wait_seconds", "_last_us")


def close_cooldown_verdicts(actions: DataFrame, cooldown_ms: int = 5_000) -> DataFrame:
    """Chat close-command debounce per staff member (NULL actor is its own key)."""
    closes = drop_copies(actions).filter(
        (F.col("kind") == "close") & (F.col("source") == "bot"))
    flagged = cooldown_flags(closes, F.col("actor_id"), cooldown_ms, "seq")
    return flagged.select("seq", "actor_id", "ts", "accepted", "wait_seconds")
