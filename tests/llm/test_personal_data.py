"""Spans of personal data.  All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from conftest import prose
from pyspark.sql import functions as F

from ticketlake.llm import personal_data
from ticketlake.llm.personal_data import KINDS, certain_spans, find_personal_data, passes_luhn

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def direct_spans(text):
    """The patterns as they are written, without care for their running time."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    spans = [(0, *m.span()) for m in re.finditer(EMAIL, text)]
    spans += [(1, *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                                                    for i, d in enumerate(digits(m)[::-1])) % 10 == 0]
    return spans + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_certain_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", ".", "é", " ", "1", "23", "255", "256", "+", "(", ") ", "-", "4111 1111 1111 1111",
             "1.2.3.4", "x@y.z", "+46 70 123 45 67"]
    found = 0
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert certain_spans(text) == direct_spans(text), text
        found += len(certain_spans(text))
    assert found > 2000
    assert certain_spans("a" * 300_000 + "1" * 300_000) == []


def test_proposals_are_learned_from_certain_spans(spark):
    rng = random.Random(8)

    def number(size):
        return "".join(rng.choices("0123456789", k=size))

    def card():
        head = "4" + number(14)
        return next(head + c for c in "0123456789" if passes_luhn(head + c))

    table = []
    for i in range(400):
        phone = f"+1 ({number(3)}) {number(3)}-{number(4)}"
        octets = ".".join(str(rng.randint(100, 255)) for _ in range(4))
        parts = [f"call {phone} now", f"user{i}@mail.example.com", f"host {octets} down", f"card {card()} lost",
                 f"on 2024-0{rng.randint(1, 9)}-{rng.randint(10, 28)} we met"]
        rng.shuffle(parts)
        table.append((i, " ".join(f"{prose(i, 5)} {p}" for p in parts)))
    texts = {1000: "please call (555) 123-4567 soon", 1001: "write to jörg@bücher.example.com today", 1002: None,
             1003: "", 1004: "met on 2024-05-17 there", 1005: prose(3, 900)}
    docs = spark.createDataFrame([*((i, t, "x", 1) for i, t in [*table, *texts.items(), table[0]]), (None, table[1][1], None, 2)],
                                 "doc_id bigint, text string, kind string, row int").repartition(3)
    rows = find_personal_data(docs).collect()
    assert len(rows) == docs.count()
    all_texts = dict(table) | texts
    for r in rows:
        text = all_texts[r.doc_id] if r.doc_id is not None else table[1][1]
        assert [(KINDS.index(s.kind), s.start, s.stop) for s in r.spans if s.certain] == direct_spans(text or "")
        assert r.spans == sorted(r.spans, key=lambda s: (KINDS.index(s.kind), s.start))
    added = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.spans if not s.certain] for r in rows if r.doc_id in texts}
    assert added[1000] == ["(555) 123-4567"] and not any(added[i] for i in (1002, 1003, 1004, 1005))
    assert find_personal_data(docs.where("false")).count() == 0
    assert all(not r.spans for r in find_personal_data(docs.where("doc_id > 1001")).collect())


def test_trees_learn_from_every_labelled_proposal(spark, monkeypatch):
    trained_on = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            trained_on.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    table = spark.range(60_000).selectExpr(
        "id AS row", "array(struct(3 AS kind, 0 AS start, 9 AS stop, int(id % 2) AS label, array(double(id % 2)) AS features)) AS proposed")
    personal_data._accepted(table)
    half = table.where(F.pmod(F.xxhash64(F.lit(0), "row"), F.lit(2)) != 0).count()
    assert trained_on == [half]
