"""Removal of passages that repeat across a corpus, wherever in a text they were pasted.

Words are compared with case and spacing normalised.  Two kinds of repeats count, each kept
only where it occurs first (smallest document id, then position):

* windows of ``min_words`` words, which find every repeated passage from its first word to its
  last, whatever stands around it;
* units, which are sentences or what a line break leaves of one.  They also join repeats that
  come from different places.

A run of repeats is removed if it holds ``min_words`` words, so an ordinary short sentence that
happens to occur twice stays.

Each window names as its anchor the short gram with the smallest hash inside it.  Equal windows
have equal anchors.  The words under neighbouring windows with one anchor are a piece; equal
pieces are compared as a whole, and single windows only between different pieces with the same
anchor, which lie where a repeated passage begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import LOWER, blocks, ragged, span_hashes, word_bounds
from .graphs import written
from .spans import cut_documents
from .suffix_dedup import anchors

_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))


def unit_bounds(data: np.ndarray, ends: np.ndarray, starts: np.ndarray,
                stops: np.ndarray) -> np.ndarray:
    """Index of the first word of each unit, and the number of words at the end."""
    if not len(starts):
        return np.zeros(1, np.int64)
    lines = np.append(0, np.cumsum(data == 10))[starts]
    last = _SENTENCE_ENDS[data[stops - 1]]
    text = np.searchsorted(ends, starts, "right")
    fresh = last[:-1] | (np.diff(lines) > 0) | (np.diff(text) > 0)
    return np.concatenate([[0], np.flatnonzero(fresh) + 1, [len(starts)]])


def corpus_marks(docs: DataFrame, min_words: int) -> DataFrame:
    """Every unit and every piece of every document.

    Columns: doc_id, word (number of the first), words, start and stop (bytes), digest, and key:
    a piece's anchor.  A unit's key is its digest again, and its column ``digest`` is null.
    """
    def cut(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data = LOWER[block.data]
            starts, stops = word_bounds(data, block.ends)
            if not len(starts):
                continue
            first = unit_bounds(data, block.ends, starts, stops)
            hashes, bounds = span_hashes(data, starts, stops), np.searchsorted(starts, block.ends)
            # a gram of two fifths of the window: few occur twice by chance, few are anchors
            run, windows, anchor = anchors(hashes, bounds, min_words, max(1, 2 * min_words // 5))
            word = np.append(first[:-1], run)
            end = np.append(first[1:], run + windows + min_words - 1)
            text = np.searchsorted(block.ends, starts[word], "right") - 1
            digest = span_hashes(hashes, word, end)
            unit = np.arange(len(word)) < len(first) - 1
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id").take(pa.array(text)),
                pa.array((word - bounds[text]).astype(np.int32)), pa.array((end - word).astype(np.int32)),
                pa.array((starts[word] - block.ends[text]).astype(np.int32)),
                pa.array((stops[end - 1] - block.ends[text]).astype(np.int32)),
                pa.array(digest.view(np.int64), mask=unit),
                pa.array(np.append(digest[unit], anchor).view(np.int64)),
            ], ["doc_id", "word", "words", "start", "stop", "digest", "key"])

    return docs.mapInArrow(cut, "doc_id bigint, word int, words int, start int, stop int, "
                                "digest bigint, key bigint")


def _windows(docs: DataFrame, pieces: DataFrame, min_words: int) -> DataFrame:
    """The windows of the given pieces, with the columns of units."""
    def cut(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data = LOWER[block.data]
            starts, stops = word_bounds(data, block.ends)
            hashes, bounds = span_hashes(data, starts, stops), np.searchsorted(starts, block.ends)
            pieces = block.rows.column("pieces")
            text = np.repeat(np.arange(len(pieces)), pc.list_value_length(pieces).to_numpy())
            word, words = (pieces.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
            count = words - min_words + 1
            at, text = ragged(bounds[text] + word, count), np.repeat(text, count)
            inside = at + min_words <= bounds[text + 1]  # another row of the same id may be longer
            at, text = at[inside], text[inside]
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id").take(pa.array(text)),
                pa.array((at - bounds[text]).astype(np.int32)),
                pa.array(np.full(len(at), min_words, np.int32)),
                pa.array((starts[at] - block.ends[text]).astype(np.int32)),
                pa.array((stops[at + min_words - 1] - block.ends[text]).astype(np.int32)),
                pa.array(span_hashes(hashes, at, at + min_words).view(np.int64)),
            ], ["doc_id", "word", "words", "start", "stop", "digest"])

    grouped = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("word", "words")).alias("pieces"))
    return docs.join(grouped, "doc_id").mapInArrow(
        cut, "doc_id bigint, word int, words int, start int, stop int, digest bigint")


def _later(marks: DataFrame, first: DataFrame) -> DataFrame:
    """The marks that lie behind the first one with their digest."""
    columns = ("doc_id", "word", "words", "start", "stop")
    return (marks.join(first.select("digest", "first"), "digest")
            .where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")).select(*columns))


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Byte spans (doc_id, start, stop) of runs of repeats with ``min_words`` words or more."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    marks = corpus_marks(docs, min_words).withColumn("unit", F.col("digest").isNull())
    place, n = F.struct("doc_id", "start"), F.count("*").alias("n")
    # tables of their own, so that Spark can split the joins where one key has very many marks
    often = written(marks.groupBy("key", "unit").agg(n, F.min(F.when(F.col("unit"), place)).alias("first"))
                    .where("n > 1").drop("n"), "repeated-marks")
    known = written(marks.join(often, ["key", "unit"]).where(~F.col("unit") | (place > F.col("first")))
                    .drop("first"), "known-marks")
    units, pieces = known.where("unit"), known.where("not unit")
    first = written(pieces.groupBy("digest").agg(
        n, F.min(F.struct("doc_id", "start", "word", "words", "key")).alias("first")), "pieces")
    mixed = first.groupBy("first.key").agg(n).where("n > 1").select("key")
    windows = written(_windows(docs, first.select("first.*").join(mixed, "key"), min_words), "windows")
    first_windows = written(windows.groupBy("digest").agg(n, F.min(place).alias("first")).where("n > 1"),
                            "repeated-windows")
    repeats = (units.select("doc_id", "word", "words", "start", "stop")
               .unionByName(_later(pieces, first.where("n > 1"))).unionByName(_later(windows, first_windows))
               .groupBy("doc_id").agg(F.sort_array(F.collect_list(
                   F.struct("word", "words", "start", "stop"))).alias("repeats")))

    def runs(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, repeats in zip(batch.column("doc_id").to_pylist(), batch.column("repeats")):
                word, words, start, stop = (repeats.values.field(i).to_numpy() for i in range(4))
                reach, stop = np.maximum.accumulate(word + words), np.maximum.accumulate(stop)
                fresh = np.append(0, np.flatnonzero(word[1:] > reach[:-1]) + 1)
                ends = np.append(fresh[1:], len(word)) - 1
                long = reach[ends] - word[fresh] >= min_words
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(long.sum(), doc_id, np.int64)),
                    pa.array(start[fresh][long].astype(np.int64)),
                    pa.array(stop[ends][long].astype(np.int64))], ["doc_id", "start", "stop"])

    return repeats.mapInArrow(runs, "doc_id bigint, start bigint, stop bigint")


def remove_repeated_passages(docs: DataFrame, min_words: int = 20,
                             carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents without the passages that an earlier document, or the same one, already has.

    Returns one row per input row: doc_id, text (what stays), n_bytes (before), n_removed and
    removed (the removed runs' byte offsets in the original text).  A null or empty text stays
    empty.  Rows without an id are returned whole and repeat nothing; repeated rows count as
    one document.  Other columns are ignored unless ``carry`` names them.
    """
    cut = cut_documents(docs, repeated_passages(docs, min_words), carry)
    return cut.withColumn("text", F.col("text").cast("string"))
