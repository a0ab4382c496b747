"""Exact removal of long byte strings that occur earlier in the corpus.

Every :data:`LENGTH`-byte window names as its anchor the gram with the smallest hash inside it.
Equal windows have equal anchors, so windows whose anchor occurs once in the corpus are unique
and are set aside before any text moves.  For the rest, the pieces of text around each anchor
meet in one task, which sorts their suffixes to the window length:

* shallow: multikey sorting by machine words, which parts nearly all suffixes;
* deep: what still shares that prefix goes into blind tries.  A trie node keeps only the place
  and byte where its members leave one of them, found for all groups at once.

Equal windows are then neighbours.  The earliest (smallest document id, then position) stays
and the bytes that any other covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import blocks, ragged, span_hashes
from .graphs import written
from .spans import cut_documents, merge_spans

LENGTH, GRAM = 100, 24
#: Beyond so many occurrences an anchor's windows are dealt out by their own content.
HOT = 20_000
#: Bytes of pieces that a task sorts at once.
SORTED = 2 << 20
_WORDS = LENGTH // 8 + 1


def _words(data: np.ndarray, at: np.ndarray, first: int, count: int) -> np.ndarray:
    """Machine words ``first`` to ``first + count`` of each window, so that numbers sort like bytes."""
    view = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    words = view[at[:, None] + 8 * np.arange(first, first + count)].astype(np.uint64)
    if first + count == _WORDS:
        words[:, -1] >>= np.uint64(64 - 8 * (LENGTH % 8))
    return words


_BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def _sorted_by(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``keys``, the first counting most, and where a new combination begins."""
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for key in keys:
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    return order, fresh


def sort_windows(data: np.ndarray, at: np.ndarray, shallow: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the windows of ``data`` that start at ``at``, and where a new one begins.

    ``data`` has eight bytes or more after the last window.
    """
    head = _words(data, at, 0, shallow)
    order, fresh = _sorted_by(*(head[:, k] for k in range(shallow)))
    left = np.arange(len(at))
    while True:
        # the places that groups of two or more, not known to be equal, hold in the order
        group = np.cumsum(fresh)[left]
        size = np.bincount(group, minlength=1)[group]
        left, group = left[size > 1], group[size > 1]
        if not len(left):
            return order, fresh
        root = np.maximum.accumulate(np.where(np.append(True, np.diff(group) != 0), np.arange(len(left)), 0))
        tails = _words(data, at[order[left]], shallow, _WORDS - shallow)
        differs = tails != tails[root]
        word, rows = differs.argmax(1), np.arange(len(left))
        leaves, own, roots = differs[rows, word], tails[rows, word], tails[root, word]
        low = np.searchsorted(_BYTE_STEPS, own ^ roots, "right")
        place = np.where(leaves, 8 * word + 7 - low, 0)
        byte = np.where(leaves, own >> (8 * low).astype(np.uint64) & np.uint64(255), 0)
        side = np.where(leaves, np.where(own > roots, 1, -1), 0)
        # below the root string, members that leave it early come first; above it, last
        ranked, parts = _sorted_by(root, side, -side * place, byte)
        order[left] = order[left[ranked]]
        fresh[left] |= parts
        left = left[leaves[ranked]]


def anchors(data: np.ndarray, ends: np.ndarray, length: int = LENGTH,
            gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: first start, number, anchor's hash."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, at, at + gram)
    low = (hashes & ~np.uint64((1 << 28) - 1)) | at.astype(np.uint64)
    wide, span = length - gram + 1, 1
    while span < wide:
        step = min(span, wide - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    anchor = (low & np.uint64((1 << 28) - 1)).astype(np.int64)
    inside = np.zeros(len(anchor), bool)
    sizes = np.maximum(np.diff(ends) - length + 1, 0)
    inside[ragged(ends[:-1], sizes)] = True
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(anchor)]
    fresh = np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0))
    first = np.flatnonzero(fresh & inside)
    run = np.cumsum(fresh)
    count = np.bincount(run[inside], minlength=run[-1] + 1)[run[first]]
    return first, count, hashes[anchor[first]]


def _corpus_anchors(docs: DataFrame) -> DataFrame:
    """doc_id, place and key of every run of windows with one anchor.

    ``place`` is 256 * start + number of windows, and the key is 40 bits of the anchor's hash: each run
    is shuffled, so every byte counts.  Different anchors with one key only cost a needless comparison.
    """
    def find(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, count, key = anchors(block.data, block.ends)
            text = np.searchsorted(block.ends, first, "right") - 1
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id").take(pa.array(text)),
                pa.array(256 * (first - block.ends[text]) + count),
                pa.array((key >> np.uint64(24)).view(np.int64))], ["doc_id", "place", "key"])

    return docs.where("doc_id is not null").mapInArrow(
        find, "doc_id bigint, place bigint, key bigint")


def _pieces(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The text of each run of windows; windows of hot anchors, whose place is negative, go one by one,
    keyed by content."""
    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(),
                                          batch.column("text").to_pylist(), batch.column("runs")):
                if not runs.is_valid:
                    continue
                place, key = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                hot, (start, count) = place < 0, np.divmod(np.abs(place), 256)
                if hot.any():
                    single = ragged(start[hot], count[hot])
                    content = span_hashes(np.frombuffer(text, np.uint8), single, single + LENGTH)
                    start = np.append(start[~hot], single)
                    key = np.append(key[~hot], content.view(np.int64))
                    count = np.append(count[~hot], np.ones(len(single), np.int64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), pa.array(np.full(len(key), doc_id, np.int64)),
                    pa.array(start.astype(np.int32)),
                    pa.array([text[a:a + n + LENGTH - 1] for a, n in zip(start.tolist(), count.tolist())],
                             pa.binary())], ["key", "doc_id", "start", "piece"])

    grouped = runs.groupBy("doc_id").agg(F.collect_list(F.struct("place", "key")).alias("runs"))
    # a left join, as when the documents are cut: both then read one shuffle of the texts
    return docs.join(grouped, "doc_id", "left").mapInArrow(cut, "key bigint, doc_id bigint, start int, piece binary")


def _later_copies(pieces: pa.Table) -> pa.RecordBatch:
    """Spans covered by windows that an earlier piece of the same table has too."""
    pieces = pieces.combine_chunks()
    doc_id, start = pieces.column("doc_id").to_numpy(), pieces.column("start").to_numpy().astype(np.int64)
    texts = pieces.column("piece").combine_chunks()
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]).astype(np.int64)
    # of equal pieces the earliest stands for all; the others are copies from end to end
    coded = texts.dictionary_encode().indices.to_numpy()
    order, moved = _sorted_by(coded, doc_id, start)
    fresh = np.append(True, np.diff(coded[order]) != 0)
    # rows that repeat a document have its pieces again at the same place: no copies of themselves
    own, copies = order[fresh], order[~fresh & moved]
    data = np.frombuffer(b"".join(texts.take(pa.array(own)).to_pylist()) + bytes(8), np.uint8)
    ends = np.cumsum(sizes[own])
    counts = sizes[own] - LENGTH + 1
    at = ragged(ends - sizes[own], counts)
    piece = np.repeat(own, counts)
    place = start[piece] + at - np.repeat(ends - sizes[own], counts)
    # windows by age, so that the first of each group of equals is the earliest
    age = np.lexsort((place, doc_id[piece]))
    order, fresh = sort_windows(data, at[age])
    group = np.cumsum(fresh) - 1
    earliest = np.full(group[-1] + 1, len(order))
    np.minimum.at(earliest, group, order)
    repeats = age[order[order != earliest[group]]]
    docs = np.append(doc_id[copies], doc_id[piece[repeats]])
    starts = np.append(start[copies], place[repeats])
    stops = np.append(start[copies] + sizes[copies], place[repeats] + LENGTH)
    out = []
    order = np.argsort(docs, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(docs[order]) != 0)) if len(docs) else []
    for rows in np.split(order, cuts[1:]) if len(docs) else []:
        a, b = merge_spans(starts[rows], stops[rows])
        out.append((np.full(len(a), docs[rows[0]]), a, b))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "stop"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Byte spans (doc_id, start, stop) covered by windows that start earlier elsewhere."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    runs = _corpus_anchors(docs)
    # a table of its own, so that Spark can split the join where one anchor occurs very often
    often = written(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", (F.col("n") > HOT).alias("hot")), "anchors")
    pieces = _pieces(docs, runs.join(often, "key").select(
        "doc_id", F.when(F.col("hot"), -F.col("place")).otherwise(F.col("place")).alias("place"), "key"))

    def sort(batches) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.column("piece").nbytes
            if size < SORTED:
                continue
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if whole:
                yield _later_copies(table.slice(0, whole))
                waiting = table.slice(whole).combine_chunks().to_batches()
                size = sum(b.column("piece").nbytes for b in waiting)
        if waiting:
            yield _later_copies(pa.Table.from_batches(waiting))

    return (pieces.repartition("key").sortWithinPartitions("key")
            .mapInArrow(sort, "doc_id bigint, start bigint, stop bigint"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one.  Strings are
    judged on the input and may overlap.  Returns doc_id, text (the remaining bytes, binary),
    n_bytes (before), n_removed and removed (maximal removed runs with original offsets), one
    row per input row.  A null text is empty; rows without an id stay whole and repeat nothing; a row
    that repeats another one is the same document and keeps and loses the same bytes.
    Other columns are ignored.
    """
    return cut_documents(docs, repeated_strings(docs))
