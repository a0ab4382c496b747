"""Spelling variants against a comparison of all pairs of words.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from ticketlake.llm import spelling


def expected(texts):
    count = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}

    def single_edits(w):
        letters = {c for x in words for c in x}
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
                | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {w}

    near = {w: single_edits(w) & words.keys() for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def test_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    stems = ["".join(rng.choices("aeinrst", k=rng.randint(5, 9))) for _ in range(60)] + ["Ärende", "åäöåäö", "x" * 3000]
    words = []
    for stem in stems:
        words += [stem] * rng.randint(3, 40)
        for _ in range(4):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "e", "é", stem[at] * 2]) + stem[at + 1:]] * rng.randint(1, 9)
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "1234 -- ", texts[0], "It's ÄRENDE,ärende÷ärende×"]
    docs = spark.createDataFrame([(t, "x", 0) for t in texts], "text string, word string, n int").repartition(4)
    for block, leaf in ((40_000, 24), (20, 1)):
        monkeypatch.setattr(spelling, "BLOCK", block)
        monkeypatch.setattr(spelling, "LEAF", leaf)
        found = sorted(map(tuple, spelling.spelling_variants(docs).collect()))
        assert found == expected(texts)
        assert sum(r[1] is not None for r in found) > 50
    assert spelling.spelling_variants(docs.where("false")).count() == 0
    assert spelling.spelling_variants(docs.where("text is null")).count() == 0


def test_one_edit():
    near = [("abc", "abd"), ("abc", "ab"), ("abc", "abcc"), ("abc", "xabc"), ("aab", "ab")]
    far = [("abc", "abc"), ("abc", "acb"), ("abc", "a"), ("abcd", "abxy"), ("abc", "bcd")]
    assert all(spelling.one_edit(a, b) and spelling.one_edit(b, a) for a, b in near)
    assert not any(spelling.one_edit(a, b) or spelling.one_edit(b, a) for a, b in far)
