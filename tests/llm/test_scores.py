"""Quality counts, the byte model and the licence scan against direct versions."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from conftest import prose

from ticketlake.llm import language_model, licences, quality


def test_quality_counts_and_verdicts(spark, docs, rows, no_docs):
    labels = spark.createDataFrame([(0, 1, 0), (5, 1, 0), (6, 0, 0), (None, 1, None)],
                                   "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)
    assert found[0].kept
    assert quality.judge_quality(no_docs, labels.where("false")).count() == 0


def test_byte_model_equals_a_sequential_one(docs, rows, no_docs):
    rows = [*rows, (None, "no id")]
    learned = [t or "" for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 10]
    follow: dict[bytes, Counter] = {}
    for text in learned:
        data = bytes(5) + text.encode()
        for at in range(5, len(data)):
            for size in range(6):
                follow.setdefault(data[at - size:at], Counter())[data[at]] += 1

    def cost(context, symbol):
        total, excluded = 0.0, set()
        for size in (5, 4, 3, 2, 1, 0):
            seen = follow.get(context[5 - size:], Counter())
            fresh = [s for s in seen if s not in excluded]
            weight = sum(seen[s] for s in fresh) + len(fresh)
            if symbol in seen:
                return total + math.log10(seen[symbol] / weight)
            if fresh:
                total += math.log10(len(fresh) / weight)
            excluded |= set(seen)
        return total - math.log10(256 - len(excluded))

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    seen = Counter(t for text in learned for t in split(text))
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    for i, text in rows:
        data = bytes(5) + (text or "").encode()
        assert found[i].score == pytest.approx(sum(cost(data[k - 5:k], data[k]) for k in range(5, len(data))))
        tokens = split(text)
        assert found[i].held_out == (i is not None and zlib.crc32(str(i).encode()) % 10 == 0)
        assert (found[i].n_tokens, found[i].n_known) == (len(tokens), sum(t in seen for t in tokens))
        assert found[i].train_tokens == seen.total()
        assert found[i].base_score == pytest.approx(sum(
            math.log10((seen[t] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))) for t in tokens))
    assert language_model.score_documents(no_docs).count() == 0


def test_byte_model_beats_word_counts_where_words_follow_each_other(spark):
    rng, letters, table = random.Random(7), "bcdfghjklmnpqrstvwxz", []
    for i in range(60):
        at, words = i % 20, []
        for _ in range(200):
            words.append(letters[at] + "an")
            at = (at * 3 + rng.choice([1, 8])) % 20
        table.append((i, " ".join(words)))
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    held_out = [r for r in language_model.score_documents(docs).collect() if r.held_out]
    assert held_out and sum(r.score for r in held_out) > sum(r.base_score for r in held_out) / 2


def test_licences_are_told_apart(spark, no_docs):
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
               "All rights reserved.", "Licensed under CC BY-NC 4.0."]
    table = [(i, f"{prose(50 + i, 80)}\n{notices[i % 4]}\n{prose(90 + i, 40)}" if i < 20 else prose(50 + i, 100))
             for i in range(60)] + [(99, None), (100, "")]
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    found = {r.doc_id: r.family for r in licences.find_licences(docs).collect() if r.family != "unknown"}
    assert found == {i: ["mit", "apache", "reserved", "cc-by-nc"][i % 4] for i in range(20)}
    assert licences.find_licences(docs.where("doc_id > 98")).count() == 0


def test_quality_is_learned_from_every_labelled_document(spark):
    labels = spark.range(12_000).selectExpr("id AS doc_id", "1 AS quality", "int(id % 4 = 0) AS toxic")
    labelled = quality.labelled_documents(labels)
    assert (labelled.count(), labelled.where("good").count()) == (12_000, 9_000)
