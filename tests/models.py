"""Plain-Python sequential models of the desk's rules, used as test oracles.

Each model reads the tables with pandas and replays the rule row by row in the
obvious order; the Spark operators must produce the same result.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata

import pandas as pd

WS = "\t\n\x0b\x0c\r \x85\xa0                　"
SEP = "[-. \\t\\r\\n\\f\\v\\xa0]"
PASSES = (
    (re.compile(r"\b[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\b", re.A | re.I), "[redacted-email]"),
    (re.compile(rf"\b\d{{3,4}}{SEP}?\d{{2,3}}{SEP}?\d{{2,3}}{SEP}?\d{{2,3}}\b", re.A),
     "[redacted-number]"),
    (re.compile(r"\beyJ[a-zA-Z0-9_-]{10,}\.[a-zA-Z0-9_-]{10,}\.[a-zA-Z0-9_-]{10,}\b", re.A),
     "[redacted-jwt]"),
    (re.compile(r"\b[a-zA-Z0-9_-]{40,}\b", re.A), "[redacted-token]"),
)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def val(v):
    return None if isnull(v) else v


def redact(s) -> str:
    s = "" if isnull(s) else s
    for pattern, repl in PASSES:
        s = pattern.sub(repl, s)
    return s


def strip_ws(s: str) -> str:
    return s.strip(WS)


def fold(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s)
                   if not unicodedata.combining(c)).casefold()


def filled(v) -> bool:
    return not isnull(v) and v != ""


def first_filled(*vals):
    for v in vals:
        if filled(v):
            return v
    return None


def parse_array(text):
    if isnull(text):
        return None
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, list) else None


def micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def rate_limit(requests: pd.DataFrame, routes, window_ms: int = 60_000) -> dict:
    reqs = requests.drop_duplicates("id").copy()
    reqs["route"] = reqs["path"].str.split("?").str[0]
    out = {}
    rows = []
    for r in reqs.itertuples():
        limit = None
        for pattern, m in routes:
            if re.search(pattern, r.route):
                limit = m
                break
        if limit is not None:
            rows.append((r.ip + ":" + r.route, micros(r.ts), r.id, limit))
    rows.sort()
    state = {}
    for key, t, rid, limit in rows:
        reset, count = state.get(key, (None, 0))
        if reset is None or t > reset:
            reset, count = t + window_ms * 1000, 1
        else:
            count += 1
        state[key] = (reset, count)
        out[rid] = (key, limit, count, count <= limit, max(0, limit - count), reset)
    return out


def cooldown(events: list[tuple], cooldown_ms: int) -> dict:
    """events: (key, ts_micros, tiebreak, row_key)."""
    out, last = {}, {}
    for key, t, _, rk in sorted(events, key=lambda e: (("N", "") if e[0] is None else ("V", e[0]), e[1], e[2])):
        prev = last.get(key)
        if prev is None or t - prev >= cooldown_ms * 1000:
            last[key] = t
            out[rk] = (True, 0)
        else:
            left = cooldown_ms * 1000 - (t - prev)
            out[rk] = (False, -(-left // 1_000_000))
    return out
