"""Words that are spelling variants of more frequent ones.

Two words are near if one letter inserted, deleted or replaced turns one into the other.  Such an
edit moves few letter counts: at most one group of letters gains one and at most one loses one.
Words are therefore arranged in a trie by how often they use each of :data:`GROUPS`, one group a
level.  A word is looked up depth first with a surplus of one letter and a deficit of one letter
to spend on the way; only the words of the leaves it reaches are compared letter by letter.

Spark deals out the trie by its first :data:`TOP` levels.  A branch that holds many words is cut
into blocks of bounded size, and so are the words that look for neighbours in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import blocks
from .graphs import written

WORD = re.compile("[a-zÀ-ÿ]+")
#: Letters counted together at each level of the trie; all others are dealt to the levels by code.
GROUPS = ("eno", "art", "ish", "d", "l", "u", "c", "m", "g", "f", "p", "b", "w", "y", "v", "k")
#: Levels that Spark deals by, and the most words of a branch that meet as many others in a task.
TOP, BLOCK = 3, 40_000
#: Words under a trie node from which on they are compared without further levels.
LEAF = 24
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_GROUP = np.array([next((g for g, letters in enumerate(GROUPS) if chr(c) in letters),
                        TOP + c % (len(GROUPS) - TOP)) for c in range(256)])


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """word and n of every word with so many letters that occurs so often in all texts."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in seen.items() if len(w) >= letters]
            seen.clear()
            words, counts = zip(*long) if long else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())],
                                              ["word", "n"])

        for block in blocks(batches):
            for text in block.rows.column("text").to_pylist():
                if text:
                    seen.update(WORD.findall(lower_ascii(text)))
            if len(seen) > 200_000:
                yield rows()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


class Words:
    """Words as arrays: letter counts by group, first and last eight letters, and lengths."""

    def __init__(self, words: list[str]):
        raw = [w.encode("latin-1") for w in words]
        self.size = np.array([len(w) for w in raw], np.int64)
        flat = np.frombuffer(b"".join(raw), np.uint8)
        owner = np.repeat(np.arange(len(raw)), self.size)
        self.counts = np.bincount(owner * len(GROUPS) + _GROUP[flat],
                                  minlength=len(raw) * len(GROUPS)).reshape(-1, len(GROUPS))
        self.head = np.frombuffer(b"".join(w[:8].ljust(8, b"\0") for w in raw), "<u8")
        self.tail = np.frombuffer(b"".join(w[-8:].rjust(8, b"\0") for w in raw), ">u8").astype(np.uint64)


def near_pairs(stored: list[str], asking: list[str]) -> Iterator[tuple[int, int]]:
    """(index in ``asking``, index in ``stored``) of all pairs that are one edit apart."""
    trie, queries = Words(stored), Words(asking)
    order = np.lexsort(trie.counts.T[::-1])
    counts, head, tail = trie.counts[order], trie.head[order], trie.tail[order]
    # one edit leaves half of a word untouched, at its start or at its end
    half = np.minimum(queries.size // 2, 8)
    mask = ~np.uint64(0) >> (np.uint64(64) - 8 * half.astype(np.uint64))
    found = []

    def compare(low: int, high: int, who: np.ndarray) -> None:
        same = (((queries.head[who, None] ^ head[low:high]) & mask[who, None]) == 0) \
            | (((queries.tail[who, None] ^ tail[low:high]) & mask[who, None]) == 0)
        a, b = np.nonzero(same)
        found.append((who[a], order[low + b]))

    def visit(level: int, low: int, high: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if level == len(GROUPS) or high - low <= LEAF:
            for at in range(low, high, 1024):
                for part in range(0, len(who), 4096):
                    compare(at, min(at + 1024, high), who[part:part + 4096])
            return
        own, column = queries.counts[who, level], counts[low:high, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
        for a, b in zip(cuts, cuts[1:]):
            more = column[a] - own
            go = (more == 0) | ((more == 1) & surplus) | ((more == -1) & deficit)
            if go.any():
                visit(level + 1, low + a, low + b, who[go], (surplus & (more <= 0))[go], (deficit & (more >= 0))[go])

    if len(stored) and len(asking):
        all_budgets = np.ones(len(asking), bool)
        visit(0, 0, len(stored), np.arange(len(asking)), all_budgets, all_budgets)
    for who, where in found:
        for a, b in zip(who.tolist(), where.tolist()):
            if one_edit(asking[a], stored[b]):
                yield a, b


def _neighbours(words: DataFrame) -> DataFrame:
    """word, n_near and the most frequent near word (best.word, best.n) of each word that has one."""
    def count_of(letters: str):
        return F.length("word") - F.length(F.translate("word", letters, ""))

    top = [f"l{k}" for k in range(TOP)]
    placed = words.select("word", "n", *[count_of(GROUPS[k]).alias(top[k]) for k in range(TOP)])
    steps = [[0] * TOP]
    for up in range(-1, TOP):
        for down in range(-1, TOP):
            if up != down:
                steps.append([(k == up) - (k == down) for k in range(TOP)])
    moves = F.array(*[F.struct(*[(F.col(c) + F.lit(d)).alias(c) for c, d in zip(top, step)]) for step in steps])

    def reached(rows: DataFrame, *keep) -> DataFrame:
        return rows.select(*keep, F.inline(moves))

    # how many words each branch holds, and how many look into it: a short table
    held = placed.groupBy(*top).count()
    size = (held.select(*top, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
            .join(reached(held, "count").groupBy(*top).agg(F.ceil(F.sum("count") / BLOCK).cast("int").alias("turns")), top))
    stored = (placed.join(size, top).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))))
    asking = (reached(placed, F.col("word").alias("asked")).join(size, top)
              .withColumn("turn", F.pmod(F.xxhash64("asked"), F.col("turns")).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names, n = left.column("word").to_pylist(), left.column("n").to_pylist()
        queries = right.column("asked").to_pylist()
        near: dict[int, list] = {}
        for a, b in near_pairs(names, queries):
            entry = near.setdefault(a, [0, 0, ""])
            entry[0] += 1
            if (-n[b], names[b]) < (-entry[1], entry[2]):
                entry[1:] = n[b], names[b]
        columns = zip(*[(queries[a], *entry) for a, entry in near.items()]) if near else ((),) * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                        ["word", "n_near", "near_n", "near"])

    key = [*top, "part", "turn"]
    met = (stored.select(*key, "word", "n").groupBy(*key)
           .cogroup(asking.select(*key, "asked").groupBy(*key))
           .applyInArrow(meet, "word string, n_near bigint, near_n bigint, near string"))
    return met.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of each chain of ``forms`` (word, form), whose paths halve at each turn."""
    links = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not links.where("moved").head(1):
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs`` (text) with the more frequent word it is a variant of.

    Words are runs of Latin letters, A-Z in lower case, with five letters or more that occur three
    times or more.  ``form`` is the near word of the largest count (of equals, the first in
    code-point order) if it occurs at least twice as often, else null; ``root`` is where following
    the forms ends, the word itself if it has none.  Returns word, form, root, n (occurrences),
    n_near (number of near words) and form_n, one row per word.  Null and empty texts have no
    words, repeated rows count each time, and an empty table gives no rows.
    """
    words = written(count_words(docs), "words")
    near = _neighbours(words)
    named = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= 2 * F.col("n"), F.struct(F.col("best.word"), (-F.col("best.less")).alias("n"))).alias("form")),
        "spellings")
    forms = named.where("form is not null").select("word", F.col("form.word").alias("form"))
    return named.join(_roots(forms), "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", F.col("form.n").alias("form_n"))
