"""Token counts from a tokenizer compiled to a finite-state transducer.

Byte-level byte-pair tokenizers never merge across a change from a word to white space, but
one blank before a word joins it.  That makes counting a two-state machine over words: state
1 means that a blank is pending, state 0 that none is.  Its input symbols are the distinct
"word plus the white space after it"; each transition carries the number of tokens that it
emits, which the tokenizer itself gives once per distinct symbol.

A text is a sequence of symbols, each a map from state to (next state, tokens).  Maps compose
associatively, so all texts of a block are counted by composing neighbours pairwise, level by
level, instead of walking them one symbol at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import IS_SPACE, blocks, distinct_pieces
from .word_ids import WordIds, shared_word_ids


_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _wide_space(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after and before white space outside ASCII: where it ends, where it starts."""
    lead = np.flatnonzero(_WIDE_LEAD[data[:-1]])
    second = data[lead + 1].astype(np.int64)
    third = data[np.minimum(lead + 2, len(data) - 1)].astype(np.int64)
    code = np.where(data[lead] == 0xC2, second,
                    (data[lead].astype(np.int64) & 15) << 12 | (second & 63) << 6 | third & 63)
    wide = np.isin(code, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                          0x205F, 0x3000])
    lead = lead[wide]
    return lead + np.where(data[lead] == 0xC2, 2, 3), lead


def symbol_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cut the texts before each word that follows ASCII white space.

    A run of white space that touches white space outside ASCII is no cut: the symbol goes on
    through it, because the tokenizer treats the whole run as one.
    """
    if not len(data):
        return np.zeros(1, np.int64)
    blank = np.zeros(len(data) + 2, bool)
    blank[1:-1] = IS_SPACE[data]
    stops = np.flatnonzero(blank[1:-1] & ~blank[2:]) + 1
    after, before = _wide_space(data)
    if len(after):
        starts = np.flatnonzero(blank[1:-1] & ~blank[:-2])
        stops = stops[~np.isin(starts, after) & ~np.isin(stops, before)]
    cut = np.zeros(len(data) + 1, bool)
    cut[stops] = cut[ends] = True
    return np.flatnonzero(cut)


def compile_symbols(words_of: WordIds, symbols: list[str]) -> np.ndarray:
    """Per symbol: tokens from state 0 and from state 1, next state, both counts at a text's end."""
    words = [x.rstrip(" \t\n\v\f\r") for x in symbols]
    gaps = [x[len(w):] for w, x in zip(words, symbols)]
    plain, led = words_of.count(words)
    led[[i for i, w in enumerate(words) if not w]] = 1  # a pending blank that nothing follows

    def count(text: str) -> int:
        return len(words_of.tokenizer.encode(text).ids) if text else 0

    at: dict[str, tuple[int, int, int]] = {}
    for gap in set(gaps):
        # before another word the last blank joins it, any other last character stands alone
        pending = gap.endswith(" ")
        inner = count(gap[:-1]) + (0 if pending else count(gap[-1:]))
        at[gap] = (inner, int(pending), count(gap))
    inner, state, final = np.array([at[g] for g in gaps], np.int64).reshape(-1, 3).T
    return np.stack([plain + inner, led + inner, state, plain + final, led + final], axis=1)


def compose(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The maps of ``left`` followed by ``right``; columns: tokens and next state by state."""
    out = np.empty_like(left)
    rows = np.arange(len(left))
    for state in (0, 1):
        middle = left[:, 2 + state]
        out[:, state] = left[:, state] + right[rows, middle]
        out[:, 2 + state] = right[rows, 2 + middle]
    return out


def run_texts(maps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each text from state 0, by pairwise composition of its symbols' maps."""
    idle = np.array([[0, 0, 0, 1]])
    while len(sizes) and sizes.max() > 1:
        half = (sizes + 1) // 2
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), half)
        left = (ends - sizes)[owner] + 2 * (np.arange(half.sum()) - (np.cumsum(half) - half)[owner])
        right = np.where(left + 1 < ends[owner], left + 1, len(maps))
        maps = compose(maps[left], np.concatenate([maps, idle])[right])
        sizes = half
    out = np.zeros(len(sizes), np.int64)
    out[sizes > 0] = maps[:, 0]
    return out


def count_block(words_of: WordIds, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens of each text of a block."""
    cuts = symbol_cuts(data, ends)
    codes, distinct = distinct_pieces(data, cuts)
    table = compile_symbols(words_of, [x.decode("utf-8") for x in distinct.to_pylist()])
    maps = table[codes][:, [0, 1, 2, 2]]
    bounds = np.searchsorted(cuts, ends)
    sizes = np.diff(bounds)
    last = bounds[1:][sizes > 0] - 1
    maps[last, :2] = table[codes[last], 3:5]
    return run_texts(maps, sizes)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Token count of every whole text, as the tokenizer file's own library gives it.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), one
    row per input row.  A null text counts as empty; other columns are ignored.  Special
    tokens written inside a text count as one token each, and the text on either side of one
    is counted by itself.
    """
    tokenizer_json = open(tokenizer_path, encoding="utf-8").read()

    def count(batches) -> Iterator[pa.RecordBatch]:
        words_of = shared_word_ids(tokenizer_json)
        for block in blocks(batches, 8 << 20):
            data, ends, owner = block.data, block.ends, None
            texts = pc.fill_null(block.rows.column("text"), "")
            marked = np.zeros(len(texts), bool)
            for mark in words_of.special:
                marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
            total = np.zeros(len(texts), np.int64)
            if marked.any():
                pieces, owner = [], []
                for row, text in enumerate(texts.to_pylist()):
                    parts = [text]
                    if marked[row]:
                        for mark in words_of.special:
                            parts = [y for x in parts for y in x.split(mark)]
                        total[row] += len(parts) - 1
                    pieces += [x.encode() for x in parts]
                    owner += [row] * len(parts)
                data = np.frombuffer(b"".join(pieces), np.uint8)
                ends = np.append(0, np.cumsum([len(x) for x in pieces]))
            found = count_block(words_of, data, ends)
            np.add.at(total, np.arange(len(texts)) if owner is None else owner, found)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(block.ends)), pa.array(total),
                 pa.array(total > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
