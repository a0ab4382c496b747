"""Removal of repeats and benchmark passages against brute-force versions."""

from __future__ import annotations

import re

import numpy as np
from conftest import PASSAGE, prose

from ticketlake.llm import decontamination, near_duplicates, passages, suffix_dedup


def test_long_strings_stay_only_where_they_first_occur(docs, rows, no_docs, monkeypatch):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    for hot in (1, 20_000):
        monkeypatch.setattr(suffix_dedup, "HOT", hot)
        found = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(docs).collect()}
        assert {i: bytes(found[i].text) for i in expected} == expected
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_windows_are_sorted():
    data = np.frombuffer(bytes(np.random.default_rng(0).integers(97, 99, 900).astype(np.uint8)) * 2 + bytes(8), np.uint8)
    at = np.arange(len(data) - 108)[::-1].copy()
    order, fresh = suffix_dedup.sort_windows(data, at)
    windows = [data[a:a + 100].tobytes() for a in at[order]]
    assert windows == sorted(windows)
    assert fresh.tolist() == [True] + [a != b for a, b in zip(windows, windows[1:])]


def test_groups_match_all_pairs(docs, rows, no_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {i: (found[i].n_shingles, found[i].component_id, found[i].kept) for i in sets} == \
        {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group[1] == group[2] == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_repeated_passage_goes_from_the_later_document(docs, no_docs):
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert found[3].n_removed == 0 and found[6].n_removed == 0
    assert found[4].n_removed > 0.6 * len(PASSAGE)
    assert found[2].text.strip() == "" and found[None].text == "no id"
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passage_goes_whole_from_running_text(spark):
    def plain(seed, words):
        return re.sub("[.,\\n]", "", prose(seed, words))

    cut = plain(901, 12) + ". " + plain(902, 15) + ". " + plain(903, 12)
    whole = plain(904, 25)
    table = [(i, f"{plain(910 + i, 30)} {passage} {plain(920 + i, 30)}")
             for i, passage in enumerate([cut, cut.upper(), whole, whole, plain(905, 19), plain(905, 19)])]
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert found == {i: text if i not in (1, 3) else f"{plain(910 + i, 30)}  {plain(920 + i, 30)}" for i, text in table}


def test_passages_are_found_within_the_edit_budget(spark, docs, no_docs):
    changed = PASSAGE[:40] + "#" + PASSAGE[41:200] + PASSAGE[202:]
    benchmark = spark.createDataFrame(
        [(1, PASSAGE), (2, changed), (3, PASSAGE[::-1]), (4, None), (5, "short"), (None, "y" * 80)],
        "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(3, 1): 0, (4, 1): 0, (3, 2): 3, (4, 2): 3}
    short = spark.createDataFrame([(1, "Two Words"), (2, "wo words"), (3, "one"), (4, "12 345"), (5, "e"), (6, "")], "item_id int, text string")
    texts = docs.where("doc_id between 7 and 14")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(texts, short).collect()} == {(10, 3), (11, 1), (14, 4)}
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.where("false")).count() == 0


def test_a_repeated_row_is_the_same_document(docs, rows):
    """Rows delivered twice lose nothing to themselves and change nothing for the others."""
    twice = docs.unionByName(docs.where("doc_id in (0, 3, 5, 13)"))
    for remove in (suffix_dedup.remove_repeated_strings, passages.remove_repeated_passages):
        once = {r.doc_id: r.text for r in remove(docs).collect()}
        again = remove(twice).collect()
        assert len(again) == len(once) + 4 and all(r.text == once[r.doc_id] for r in again)
    once = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    again = near_duplicates.near_duplicates(twice).collect()
    assert len(again) == len(once) + 4 and all(r == once[r.doc_id] for r in again)


def test_large_groups_of_short_texts_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 7)
    base = prose(77, 60).split(" ")
    table = [(i, " ".join(base[:i] + [f"word{i}"] + base[i + 1:])) for i in range(60)]
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, 3, 85).collect()} == {0}


def test_banded_alignment_equals_the_full_matrix():
    rng = np.random.default_rng(1)
    for _ in range(300):
        passage = rng.integers(0, 3, rng.integers(1, 12)).astype(np.uint8)
        region = rng.integers(0, 3, rng.integers(0, 20)).astype(np.uint8)
        row = [0] * (len(region) + 1)
        for done, symbol in enumerate(passage, 1):
            fresh = [done]
            for at, other in enumerate(region):
                fresh.append(min(row[at] + (symbol != other), row[at + 1] + 1, fresh[at] + 1))
            row = fresh
        found = decontamination.align(passage, region, 2, 40)
        assert (found and found[0]) == (min(row) if min(row) <= 2 else None)


def test_little_is_shuffled_to_find_repeated_strings(spark):
    """Every run of windows is dealt out twice by its key, so runs are few and their rows short."""
    letters = np.random.default_rng(4).integers(97, 123, 400_000, np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(i, letters[i * 4000:(i + 1) * 4000]) for i in range(100)], "doc_id bigint, text string")
    runs = suffix_dedup._corpus_anchors(docs).toPandas()
    assert len(runs) < 0.03 * len(letters) and len(runs.columns) == 3
    assert runs.key.between(0, 2 ** 40 - 1).all() and (runs.place % 256).sum() == 100 * (4000 - 99)
