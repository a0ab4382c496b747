"""Linked accounts, answer reviews, the word index and anonymised copies against direct versions.

Accounts, addresses and messages written here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import unicodedata
from collections import Counter, defaultdict

import models
import regex
from helpers import assert_same, norm, rows_of

from ticketlake.functions.graphs import linked_groups
from ticketlake.operators import accounts, anonymise, word_index
from ticketlake.plans import admission, reporting, state
from ticketlake.sources.tables import read_table


def _groups(links):
    """Smallest member reachable from each member, by repeated search."""
    by_member, by_value = defaultdict(set), defaultdict(set)
    for member, value in links:
        by_member[member].add(value)
        by_value[value].add(member)
    found = {}
    for start in sorted(by_member):
        waiting = [start] if start not in found else []
        while waiting:
            member = waiting.pop()
            if member not in found:
                found[member] = start
                waiting += [m for v in by_member[member] for m in by_value[v]]
    return found


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    names = [f"u{i:03}" for i in rng.sample(range(1000), 400)]
    links = [(names[i + d], f"chain{i}") for i in range(60) for d in (0, 1)]
    links += [(names[i], "star") for i in range(100, 160)]
    links += [(rng.choice(names[200:]), f"v{rng.randrange(150)}") for _ in range(200)]
    found = linked_groups(spark.createDataFrame(links + links[:50], "m string, v string"), "m", "v").collect()
    assert sorted(map(tuple, found)) == sorted(_groups(links).items())


def test_linked_accounts(spark, table_dir):
    links = [(r.user_id, r.email.strip().lower()) for name in ("tickets", "ticket_requests")
             for r in models.table(table_dir, name).itertuples()
             if models.filled(r.user_id) and models.filled(r.email) and r.email.strip()]
    groups = _groups(links)
    sizes = Counter(groups.values())
    banned = {r.user_id for r in admission.current_bans(spark, table_dir).collect()}
    want = [(u, g, sizes[g], u in banned, any(o in banned for o, h in groups.items() if h == g and o != u))
            for u, g in groups.items() if sizes[g] > 1]
    assert_same(rows_of(reporting.linked_accounts(spark, table_dir)), sorted(want, key=repr))


def test_accounts_linked_to_a_banned_one(spark):
    rows = [("a", " X@y.z "), ("b", "x@Y.z"), ("b", "b@y.z"), ("c", "b@y.z"), ("d", ""), ("e", None), ("", "x@y.z")]
    table = spark.createDataFrame(rows, "user_id string, email string")
    found = accounts.linked_accounts(table, table, spark.createDataFrame([("c",)], "user_id string"))
    assert rows_of(found) == [("a", "a", 3, False, True), ("b", "a", 3, False, True), ("c", "a", 3, True, False)]


def test_answer_review(spark, table_dir):
    category = {t.id: models.val(t.category) for t in models.table(table_dir, "tickets").itertuples()}
    decided = {}
    for a in models.table(table_dir, "ticket_actions").drop_duplicates("seq").sort_values(["ts", "seq"]).itertuples():
        if a.kind == "ai_priority":
            decided[a.ticket_id] = None
        elif a.kind in ("priority", "update") and models.filled(a.priority) and a.ticket_id in decided:
            decided[a.ticket_id] = a.priority
    answered = {r.ticket_id: r.parsed for r in state.apply_priority_responses(spark, table_dir).collect()}
    want = Counter((category[t], parsed, decided[t]) for t, parsed in answered.items())
    assert_same(rows_of(reporting.priority_answer_review(spark, table_dir)),
                sorted(((*k, n) for k, n in want.items()), key=repr))


def test_word_index(spark, table_dir):
    known = set(models.table(table_dir, "tickets").id)
    want = defaultdict(list)
    for m in models.table(table_dir, "ticket_messages").itertuples():
        if m.ticket_id in known and models.val(m.content) is not None:
            text = regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", m.content.lower()))
            for word in set(regex.findall(r"[\p{L}\p{Nd}]+", text)):
                want[word, m.ticket_id].append(models.val(m.sent_at))
    want = [(*k, len(v), max((t.to_pydatetime() for t in v if t is not None), default=None)) for k, v in want.items()]
    assert_same(rows_of(reporting.conversation_index(spark, table_dir)), sorted(want, key=repr))
    assert word_index.plain_text("Återställa 각") == "aterstalla " + unicodedata.normalize("NFD", "각")


def test_anonymised_copy(spark, table_dir):
    def hidden(person):
        return person and "p-" + hashlib.sha256(f"desk:{person}".encode()).hexdigest()[:16]

    customer = {t.id: hidden(models.val(t.user_id)) for t in models.table(table_dir, "tickets").itertuples()}
    want = []
    for m in models.table(table_dir, "ticket_messages").itertuples():
        text = re.sub("[0-9]+", lambda d: hidden(d[0]) if 15 <= len(d[0]) <= 20 else d[0],
                      models.redact(models.val(m.content)))
        sent = models.val(m.sent_at)
        want.append((m.id, models.val(m.ticket_id), hidden(models.val(m.author_id)), customer.get(m.ticket_id),
                     models.val(m.is_staff), text, sent and norm(sent.to_pydatetime())))
    assert_same(rows_of(state.anonymised_copy(spark, table_dir)), sorted(want, key=repr))


def test_chat_ids_in_text_get_the_pseudonym_of_their_person(spark):
    row = spark.createDataFrame([("<@123456789012345678> 12345678901234567890123 ok", "123456789012345678")], "t string, p string")
    text, person, none = row.select(anonymise.mask_text("t", "s"), anonymise.pseudonym("p", "s"),
                                    anonymise.mask_text(row.t.substr(1, 0), "s")).first()
    assert text == f"<@{person}> 12345678901234567890123 ok" and none == ""


def test_names_in_log_details_are_left_out(spark):
    details = '{"status":"open","claimed_by_tag":"kim \\"k\\" mod","claimed_by":"123456789012345678"}'
    log = spark.createDataFrame([("1", "kim", details)], "staff_id string, staff_tag string, details string")
    row = anonymise.anonymised(log, "ticket_logs", "s").first().asDict()
    assert "staff_tag" not in row and "kim" not in row["details"] and "123456789012345678" not in row["details"]
    assert '"claimed_by_tag":null,"claimed_by":"p-' in row["details"]


def test_word_index_has_more_parts_for_more_text(spark, small_dir, monkeypatch):
    tickets, messages = (read_table(spark, small_dir, t) for t in ("tickets", "ticket_messages"))
    whole = word_index.conversation_index(tickets, messages)
    monkeypatch.setattr(word_index, "TASK_TEXT", 2_000)
    parts = word_index.conversation_index(tickets, messages)
    assert parts.rdd.getNumPartitions() > 20
    assert_same(rows_of(parts), rows_of(whole))
