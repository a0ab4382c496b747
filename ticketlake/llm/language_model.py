"""Prediction by partial matching over bytes, learned from the corpus and applied to it.

A byte is predicted from the :data:`CONTEXT` bytes before it.  If they never led to the byte, the
model escapes to ever fewer bytes before it, to none, and last to all bytes alike; an
escape costs the share of distinct followers (method C), and symbols that the longer context
already offered are excluded below it.  Since a context's followers also follow its suffix, the
probability of a byte depends on the gram that it ends alone.

The trie is dealt out by the two bytes before the predicted one, so all contexts of two bytes or
more that can answer for a gram lie in one part.  Shorter contexts need 65,536 counts, which
every task gets.  Texts are scored in blocks of about :data:`BLOCK_BYTES`.  A block sends each part
its distinct grams twice: with their counts, to learn from, and as a question.  Counts sort first,
so a task learns a part and then answers its questions one after the other: it holds the part's
distinct grams, never all questions.  Words, for the baseline, are counted the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import LOWER, Block, blocks, distinct_numbers, span_hashes, word_bounds
from .graphs import written

BLOCK_BYTES = 8 << 20
#: Bytes of the longest context.
CONTEXT = 5
#: A gram's key is its part (10 bits), its context from the nearest byte to the farthest, and its
#: last byte.  A word's key has the highest bit set; the ten bits below give its part.
_GRAM = np.uint64((1 << 48) - 1)
_WORD = np.uint64(1 << 63)
_BYTE, _TWO, _LAST = np.uint64(8), np.uint64(16), np.uint64(255)
WORD_PARTS = 1 << 10


def text_grams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Key of the gram that ends at each byte; a text is preceded by zero bytes."""
    wide = data.astype(np.uint64)
    grams, sizes = wide.copy(), np.diff(ends)
    for back in range(1, CONTEXT + 1):
        shift = np.uint64(48 - 8 * back)
        grams[back:] |= wide[:-back] << shift
        for first in range(back):  # bytes that belong to the text before
            grams[ends[:-1][sizes > first] + first] &= ~(_LAST << shift)
    np.right_shift(grams, np.uint64(32), out=wide)
    wide *= np.uint64(40503)
    wide &= np.uint64(0xFFFF)
    wide >>= np.uint64(6)
    wide <<= np.uint64(48)
    grams |= wide
    return grams


def text_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word, ASCII case ignored, and each text's first word."""
    data = LOWER[data]
    starts, stops = word_bounds(data, ends)
    return span_hashes(data, starts, stops) | _WORD, np.searchsorted(starts, ends)


class Indexed(NamedTuple):
    """Texts whose grams and words are given by their places among a block's distinct keys."""

    texts: Block
    grams: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def indexed(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, list[Indexed]]:
    """The distinct keys of a block's texts in ascending order, and the texts with their places."""
    found, runs = [np.zeros(0, np.uint64)], []
    for texts in blocks(batches, 2 << 20):
        words, bounds = text_words(texts.data, texts.ends)
        for keys in (text_grams(texts.data, texts.ends), words):
            keys, code = distinct_numbers(keys)
            found.append(keys)
            runs.append((texts, code, bounds))
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    places = np.split(place.astype(np.int32), np.cumsum([len(f) for f in found[1:]]))
    codes = [p[code] for p, (_, code, _) in zip(places, runs)]
    return keys, [Indexed(texts, codes[i], codes[i + 1], bounds)
                  for i, (texts, _, bounds) in enumerate(runs) if i % 2 == 0]


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, all second ones, ...; sorted keys then compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _by_part(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Part of ascending keys and where its keys are."""
    parts = np.where(keys >= _WORD, keys >> np.uint64(53), keys >> np.uint64(48)).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(keys)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        yield int(parts[a]), slice(a, b)


def _same_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Rows sorted by block, one block at a time."""
    now, waiting = None, []
    for batch in batches:
        ids = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if waiting and ids[a] != now:
                    yield now, waiting
                    waiting = []
                now = int(ids[a])
                waiting.append(batch.slice(a, b - a))
    if waiting:
        yield now, waiting


def _asked(texts: DataFrame) -> DataFrame:
    """part, block, keys, n: each block's keys as questions, and with their counts for no block."""
    def ask(batches) -> Iterator[pa.RecordBatch]:
        for block, rows in _same_block(batches):
            keys, runs = indexed(rows)
            n = np.zeros(len(keys), np.int64)
            for run in runs:
                learn = ~run.texts.rows.column("held_out").to_numpy(zero_copy_only=False)
                for code, ends in ((run.grams, run.texts.ends), (run.words, run.bounds)):
                    n += np.bincount(code[np.repeat(learn, np.diff(ends))], minlength=len(keys))
            known = keys[n > 0]
            counts = n[n > 0]
            out = [(part, None, _packed(known[at]), _packed(counts[at])) for part, at in _by_part(known)]
            out += [(part, block, _packed(keys[at]), None) for part, at in _by_part(keys)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    ["part", "block", "keys", "n"])

    return texts.mapInArrow(ask, "part int, block bigint, keys binary, n binary")


def _found(keys: np.ndarray, asked: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Each array's values for the asked keys, 0 for those that ``keys`` lacks."""
    if not len(keys):
        return [np.zeros(len(asked), v.dtype) for v in values]
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return [np.where(keys[at] == asked, v[at], 0) for v in values]


class Level:
    """Contexts of one length: grams seen with their counts, and three sums for each context."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, lower: Level | None):
        self.grams, self.n = grams, n
        self.contexts, first = np.unique(grams >> _BYTE, return_index=True)
        below = _found(lower.grams, (grams >> _TWO) << _BYTE | grams & _LAST, lower.n)[0] if lower else 0 * n
        # all followers, distinct ones, and what these count in the next shorter context
        self.sums = [np.add.reduceat(v, first) if len(v) else v for v in (n, np.ones_like(n), below)]


def _shortened(grams: np.ndarray, size: int) -> np.ndarray:
    """The grams with only the nearest ``size`` bytes of context."""
    return (grams & _GRAM) >> np.uint64(48 - 8 * size) << _BYTE | grams & _LAST


def short_levels(pairs: np.ndarray) -> list[Level]:
    """Levels of no and of one byte of context, from the counts of all pairs of bytes."""
    levels = []
    for n in (pairs.reshape(256, 256).sum(0), pairs):
        seen = np.flatnonzero(n)
        levels.append(Level(seen.astype(np.uint64), n[seen], levels[-1] if levels else None))
    return levels


class Part:
    """All that training texts tell about the grams of one part."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, short: list[Level]):
        self.keys, self.levels = keys, list(short)
        for size in range(2, CONTEXT + 1):
            grams, code = np.unique(_shortened(keys, size), return_inverse=True)
            self.levels.append(Level(grams, np.bincount(code, n, len(grams)).astype(np.int64), self.levels[-1]))
        self.known = self.costs(keys)

    def costs(self, asked: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the others."""
        grams = [_shortened(asked, size) for size in range(CONTEXT + 1)]
        sums = [_found(level.contexts, g >> _BYTE, *level.sums) for level, g in zip(self.levels, grams)]
        sums.append([0, 0, 0])
        cost = -np.log10(256.0 - sums[0][1])
        for level, gram, (n, kinds, _), (_, excluded, weight) in zip(self.levels, grams, sums, sums[1:]):
            fresh = kinds - excluded
            total = np.maximum(n - weight + fresh, 1)
            seen = _found(level.grams, gram, level.n)[0]
            escaped = cost + np.where(fresh > 0, np.log10(np.maximum(fresh, 1) / total), 0.0)
            cost = np.where(seen > 0, np.log10(np.maximum(seen, 1) / total), escaped)
        return cost

    def answer(self, asked: np.ndarray) -> np.ndarray:
        cost = _found(self.keys, asked, self.known)[0]
        new = np.flatnonzero(cost == 0)
        cost[new] = self.costs(asked[new])
        return cost.astype(np.float32)


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, code = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
    return keys, np.bincount(code, np.concatenate([n for _, n in counts]), len(keys)).astype(np.int64)


def _answers(asked: DataFrame, pairs: np.ndarray) -> DataFrame:
    """part, block, answer: log probabilities of grams, counts of words, in the order of the keys.

    For no block, each part of the words gives the sum of its counts and the number of its words.
    """
    def answer(batches) -> Iterator[pa.RecordBatch]:
        short, now, learned, size, held, part_model = short_levels(pairs), None, [], 0, 0, None
        for batch in batches:
            out = []
            for part, block, keys, n in zip(*(batch.column(c).to_pylist() for c in ("part", "block", "keys", "n"))):
                if part != now:
                    now, learned, size, held, part_model = part, [], 0, 0, None
                keys = _unpacked(keys, np.uint64)
                if block is None:
                    learned.append((keys, _unpacked(n, np.int64)))
                    size += len(keys)
                    if size > 2 * held + (1 << 20):  # what is held stays near the number of distinct keys
                        learned = [_summed(learned)]
                        size = held = len(learned[0][0])
                    continue
                if part_model is None:
                    known = _summed([*learned, (np.zeros(0, np.uint64), np.zeros(0, np.int64))])
                    learned = []
                    if part < WORD_PARTS:
                        part_model = Part(*known, short)
                    else:
                        part_model = known
                        out.append((part, None, _packed(np.array([known[1].sum(), len(known[0])]))))
                values = (part_model.answer(keys) if part < WORD_PARTS
                          else _found(part_model[0], keys, part_model[1])[0])
                out.append((part, block, _packed(values)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary()))],
                    ["part", "block", "answer"])

    return (asked.repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first())
            .mapInArrow(answer, "part int, block bigint, answer binary"))


def _byte_pairs(texts: DataFrame) -> np.ndarray:
    """How often each of the 65,536 pairs of bytes occurs in the training texts."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << 16, np.int64)
        for texts in blocks(batches, 4 << 20):
            before = np.roll(texts.data, 1)
            before[texts.ends[:-1][np.diff(texts.ends) > 0]] = 0
            n += np.bincount(before.astype(np.int64) << 8 | texts.data, minlength=1 << 16)
        pair = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n[pair])], ["pair", "n"])

    pairs = np.zeros(1 << 16, np.int64)
    counts = texts.where("not held_out").select("text").mapInArrow(count, "pair bigint, n bigint")
    for pair, n in counts.groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    return pairs


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the byte model and a word-count baseline.

    Both learn from the documents whose crc32(doc_id as text) is no multiple of ten.  Returns
    doc_id, held_out, n_tokens (words and one end), n_known (tokens met in training),
    train_tokens, base_score (add-0.1 estimate over words) and score (the byte model), one row
    per input row.  A null text is empty; a null id is scored, and learned from, like any
    other.  Other columns are ignored.
    """
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select(
        doc_id.alias("doc_id"), "text",
        F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False)).alias("held_out"))
    size, ends = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    pairs = _byte_pairs(texts)
    # sorted here, so that both steps below read one shuffle of the texts
    texts = (texts.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, text), {1 + size // BLOCK_BYTES})"))
             .repartition("block").sortWithinPartitions("block"))
    answers = _answers(_asked(texts), pairs)

    names = ["doc_id", "held_out", "n_words", "n_known", "weight", "score"]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))))

    def per(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(x))[cuts])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        parts = sorted(zip(answers.column("part").to_pylist(), answers.column("answer").to_pylist()))
        values = [_unpacked(a, np.float32 if part < WORD_PARTS else np.int64) for part, a in parts]
        if not rows.num_rows:  # the sums over all words, as a row without held_out
            words, kinds = np.sum(values, 0).tolist()
            return pa.Table.from_pylist([{"n_words": words, "n_known": kinds}], schema)
        values = np.concatenate([np.zeros(0), *values])
        out = []
        for texts, grams, words, bounds in indexed(rows.combine_chunks().to_batches())[1]:
            n = values[words]
            out.append(pa.table([texts.rows.column("doc_id"), texts.rows.column("held_out"), np.diff(bounds),
                                 per(n > 0, bounds), per(np.log10(n + 0.1), bounds).astype(float),
                                 per(values[grams], texts.ends).astype(float)], schema=schema))
        return pa.concat_tables(out)

    scored = written(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, weight double, score double"),
        "scores")
    words, kinds = scored.where("held_out is null").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_words", "n_known"))).first()
    known_end = int(ends > 0)
    scale = math.log10(words + ends + 0.1 * (kinds + known_end + 1))
    n_tokens = F.col("n_words") + 1
    return scored.where("held_out is not null").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (F.col("n_known") + known_end).alias("n_known"),
        F.lit(words + ends).cast("bigint").alias("train_tokens"),
        (F.col("weight") + math.log10(ends + 0.1) - n_tokens * scale).alias("base_score"), "score")
