"""Benchmark passages in documents, found with the q-gram lemma and banded alignment.

If a document holds a passage of length n with at most e edits, the two share at least
n + 1 - q - q*e of their q-grams, all near one diagonal (position in the document minus
position in the passage).  So the q-grams that documents share with passages are counted in
overlapping bands of diagonals; only bands that reach the bound go on to an alignment, which
decides.  No passage within the edit budget is missed.

The passages are a query set compared with all documents: they are taken in blocks of at most
:data:`BLOCK_BYTES`, each of which makes one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import LOWER, blocks, ragged

#: Passage text that one pass over the documents compares them with.
BLOCK_BYTES = 4 << 20
Q = 8
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = np.uint64(44)


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def align(passage: np.ndarray, region: np.ndarray, budget: int, band: int) -> tuple[int, int] | None:
    """Fewest edits that turn the passage into a part of the region, and where that part ends.

    Only alignments near the first ``band`` diagonals are tried: each row of the matrix holds them alone.
    What lies around the region equals no symbol, so edits there cost as much as leaving symbols out.
    """
    band += budget
    padded = np.full(max(len(passage) + band, budget + len(region)), -1, np.int16)
    padded[budget:budget + len(region)] = region
    steps, row = np.arange(band), np.zeros(band + 1, np.int64)
    row[-1] = len(passage) + 1  # beyond the band
    for at, symbol in enumerate(passage.tolist()):
        fresh = np.minimum(row[:-1] + (padded[at:at + band] != symbol), row[1:] + 1)
        row[:-1] = np.minimum.accumulate(fresh - steps) + steps
        if at % 32 == 31 and row.min() > budget:
            return None
    best = int(row.argmin())
    return (int(row[best]), min(max(len(passage) + best - budget, 0), len(region))) if row[best] <= budget else None


_IN_WORD = np.array([chr(c).isalnum() or c > 127 for c in range(256)])


def whole_words(passage: bytes, text: bytes, at: int = 0, stop: int | None = None) -> int:
    """Where ``passage`` starts in ``text[at:stop]`` without cutting a word of the text, or -1."""
    at = text.find(passage, at, stop)
    while at >= 0:
        end = at + len(passage)
        if not (at and _IN_WORD[text[at - 1]] and _IN_WORD[text[at]]) and \
                not (end < len(text) and _IN_WORD[text[end]] and _IN_WORD[text[end - 1]]):
            return at
        at = text.find(passage, at + 1, stop)
    return -1


class Passages:
    """The q-grams of a block of passages, with what each passage allows."""

    def __init__(self, items: list[tuple[int, bytes]], edits: float, short: int):
        self.ids = [i for i, _ in items]
        self.texts = [LOWER[np.frombuffer(t, np.uint8)] for _, t in items]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.short = sizes < short
        self.budget = np.where(self.short, 0, sizes * edits).astype(np.int64)
        self.least = np.maximum(1, sizes + 1 - Q - Q * self.budget)
        self.width = int(self.budget.max(initial=0)) + 1
        found = [grams(t) for t in self.texts]
        counts = np.array([len(g) for g in found], np.int64)
        keys = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(items)), counts)[order]
        self.place = ragged(np.zeros(len(items), np.int64), counts)[order]
        self.keys, self.first, self.size = np.unique(keys[order], return_index=True,
                                                     return_counts=True)
        self.slots = np.zeros(1 << int(64 - _SLOT_BITS), bool)
        self.slots[self.keys * _SPREAD >> _SLOT_BITS] = True

    def bands(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, passage and first diagonal of every band that holds enough shared q-grams."""
        none = np.zeros(0, np.int64)
        if not len(self.keys):
            return none, none, none
        codes = grams(data)
        at = np.flatnonzero(self.slots[codes * _SPREAD >> _SLOT_BITS])
        spot = np.minimum(np.searchsorted(self.keys, codes[at]), len(self.keys) - 1)
        right = self.keys[spot] == codes[at]
        at, spot = at[right], spot[right]
        text = np.searchsorted(ends, at, "right") - 1
        inside = at + Q <= ends[text + 1]
        at, spot, text = at[inside], spot[inside], text[inside]
        if not len(at):
            return none, none, none
        hits = ragged(self.first[spot], self.size[spot])
        item = self.item[hits]
        diagonal = np.repeat(at, self.size[spot]) - self.place[hits]
        # a band covers two strips of diagonals, so each hit lies in two bands
        strip = diagonal // self.width + 1
        low = int(strip.min())
        span = int(strip.max()) - low + 2
        pair = (np.repeat(text, self.size[spot]) * len(self.ids) + item) * span + strip - low
        keys, counts = np.unique(np.concatenate([pair, pair + 1]), return_counts=True)
        item = keys // span % len(self.ids)
        keep = counts >= self.least[item]
        keys, item = keys[keep], item[keep]
        return keys // span // len(self.ids), item, (keys % span + low - 2) * self.width

    def find(self, data: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, passage) to the fewest edits of a match and where it ends in the text."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, diagonal in zip(*(x.tolist() for x in self.bands(data, ends))):
            passage, budget = self.texts[item], int(self.budget[item])
            if self.short[item] or best.get((text, item), (1,))[0] == 0:
                if self.short[item]:
                    best.setdefault((text, item), (-1, -1))  # looked for below
                continue
            start = max(int(ends[text]), diagonal - budget)
            last = diagonal + 2 * self.width + budget
            region = data[start:min(int(ends[text + 1]), last + len(passage))]
            exact = region.tobytes().find(passage.tobytes())
            found = (0, exact + len(passage)) if exact >= 0 else align(passage, region, budget, last - start)
            if found:
                match = found[0], start + found[1] - int(ends[text])
                best[text, item] = min(match, best.get((text, item), match))
        # short passages must be there as they are; those without a q-gram are looked for in every text
        tiny = [i for i, t in enumerate(self.texts) if len(t) < Q]
        asked = [pair for pair, match in best.items() if match[0] < 0]
        for text, item in [*asked, *((t, i) for t in range(len(ends) - 1) for i in tiny)]:
            whole, passage = data[ends[text]:ends[text + 1]].tobytes(), self.texts[item].tobytes()
            at = whole_words(passage, whole)
            best[text, item] = (0, at + len(passage)) if at >= 0 else (-1, -1)
        return {pair: match for pair, match in best.items() if match[0] >= 0}


def find_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05,
                  short: int = 50) -> DataFrame:
    """Which documents hold which benchmark passages, up to ``edits`` edits per byte.

    ``benchmark`` has item_id and text.  Returns doc_id, item_id, edits (fewest over all
    places) and stop (byte offset where that match ends), one row per document and passage;
    letters A-Z match their lower case.  Passages of fewer than ``short`` bytes count only where they
    stand unchanged and cut no word.  Null and empty texts hold nothing and match nothing; repeated
    rows of ``docs`` give repeated rows, repeated passages do not.  Other columns are ignored.
    """
    items = (benchmark.where(F.octet_length("text") > 0)
             .select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
             .distinct())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // BLOCK_BYTES + 1
    found = []
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        passages = Passages([(r.item_id, bytes(r.text)) for r in some.collect()], edits, short)

        def search(batches, passages=passages) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                if not passages.ids:
                    return
                matches = passages.find(LOWER[block.data], block.ends)
                ids = block.rows.column("doc_id").take(pa.array([t for t, _ in matches], pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([passages.ids[i] for _, i in matches], pa.int64()),
                    pa.array([e for e, _ in matches.values()], pa.int64()),
                    pa.array([s for _, s in matches.values()], pa.int64()),
                ], ["doc_id", "item_id", "edits", "stop"])

        found.append(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            search, "doc_id bigint, item_id bigint, edits bigint, stop bigint"))
    return reduce(DataFrame.unionByName, found)
