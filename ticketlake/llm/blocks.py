"""Arrow batches of texts as flat byte arrays, for operators that work on whole texts.

Spark hands a task its rows as Arrow batches of bounded size.  :func:`blocks` cuts them
into runs of whole texts of about ``limit`` bytes (one longer text is a run of its own), so
the numpy work arrays of a task stay small whatever the length of its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The word separators: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Block(NamedTuple):
    """Some rows with their texts' bytes laid end to end; text i is data[ends[i]:ends[i+1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    ends: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], limit: int = 1 << 19,
           column: str = "text") -> Iterator[Block]:
    """The batches' rows in runs of about ``limit`` bytes of text; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset:][:len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield Block(batch.slice(first, last - first), data[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
            first = last


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts; a word never crosses two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    before, after = inside[:-1], inside[1:]
    return (np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut)))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 8 << 20:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte string data[start:stop], in one pass."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts]
               + (stops - starts).astype(np.uint64) * _MULTIPLIER)


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Code of each piece data[cuts[i]:cuts[i+1]] and the distinct pieces the codes stand for."""
    pieces = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int32)), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def distinct_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, in order of appearance, and the index of each value among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def space_led_cuts(data: np.ndarray, ends: np.ndarray, spaces: np.ndarray = IS_SPACE) -> np.ndarray:
    """Cut all texts before each run of blanks: pieces are a run of blanks with the word after it."""
    blank = spaces[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = blank[1:] & ~blank[:-1]
    cut[ends] = True
    return np.flatnonzero(cut)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every run, one run after the other."""
    if not len(sizes) or not sizes.sum():
        return np.zeros(0, np.int64)
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
