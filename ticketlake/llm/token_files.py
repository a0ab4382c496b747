"""Token ids of documents in compact files, packed as Simple-8b words.

A 64-bit word holds a 4-bit selector and 60 bits of payload that the selector splits into
equal slots, so small ids share a word.  An id too wide for any shared slot escapes to a
word of its own.  Every run of :data:`RUN` ids starts a new word and has its word offset
stored, so runs are packed, unpacked and skipped independently of each other; all runs of
a file part are coded side by side with numpy.

The files are Parquet parts written in ascending document order: a row holds some whole
documents (ids and token counts) with their packed words and run offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .blocks import Block, blocks, distinct_pieces, ragged, space_led_cuts
from .word_ids import PieceIds, shared_piece_ids

#: Ids per independently coded run.
RUN = 240
#: (slots per word, bits per slot) by selector; the last is the escape.
LAYOUT = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10),
          (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]

#: Bits that each small id needs.
_BITS = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.int8)

FILE_SCHEMA = ("part int, piece int, doc_ids array<bigint>, sizes array<bigint>, "
               "words binary, offsets binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of non-negative ids below 2**60, and the first word of each run."""
    ids = np.asarray(ids, np.uint64)
    runs = -(-len(ids) // RUN)
    padded = np.zeros((runs, RUN + 60), np.uint64)
    padded[:, :RUN].flat[:len(ids)] = ids
    left = np.full(runs, RUN)
    if len(ids) % RUN:
        left[-1] = len(ids) % RUN
    if not len(ids) or ids.max() < len(_BITS):
        bits = _BITS[padded]
    else:
        bits = np.frexp(padded.astype(np.float64))[1].astype(np.int8)
    # the selector at each position: the densest whose slots all hold the ids that follow
    choice = np.full((runs, RUN), len(LAYOUT) - 1, np.int8)
    widest, span = bits.copy(), 1
    for selector in range(len(LAYOUT) - 2, -1, -1):
        slots, width = LAYOUT[selector]
        while span < slots:
            step = min(span, slots - span)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            span += step
        choice[widest[:, :RUN] <= width] = selector
    slots_of = np.array([slots for slots, _ in LAYOUT])
    at, made = np.zeros(runs, np.int64), []
    open_runs = np.arange(runs)
    while len(open_runs):
        selector = choice[open_runs, at[open_runs]]
        words = selector.astype(np.uint64) << np.uint64(60)
        for kind in np.unique(selector):
            slots, width = LAYOUT[kind]
            rows = np.flatnonzero(selector == kind)
            here = padded[open_runs[rows, None], at[open_runs[rows], None] + np.arange(slots)]
            words[rows] |= np.bitwise_or.reduce(
                here << (np.arange(slots) * width).astype(np.uint64), axis=1)
        made.append((open_runs, words))
        at[open_runs] += slots_of[selector]
        open_runs = open_runs[at[open_runs] < left[open_runs]]
    if not made:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    order = np.argsort(np.concatenate([r for r, _ in made]), kind="stable")
    words = np.concatenate([w for _, w in made])[order]
    per_run = np.bincount(np.concatenate([r for r, _ in made]), minlength=runs)
    return words, (np.cumsum(per_run) - per_run).astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that :func:`pack` coded, all words at once."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    slots = np.array([slots for slots, _ in LAYOUT])[selector]
    run = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    before = np.cumsum(slots) - slots
    first = run * RUN + before - before[offsets][run]
    out = np.zeros(len(offsets) * RUN + 60, np.uint64)
    for kind in np.unique(selector)[::-1]:
        count, width = LAYOUT[kind]
        rows = np.flatnonzero(selector == kind)
        here = words[rows, None] >> (np.arange(count) * width).astype(np.uint64)
        here &= np.uint64((1 << width) - 1)
        place = first[rows, None] + np.arange(count)
        inside = place < (run[rows, None] + 1) * RUN
        out[place[inside]] = here[inside]
    return out[:size]


def encode_block(words: PieceIds, block: Block, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block end to end, and how many each text has.

    The tokenizer drops white space, so a text's ids are those of its words in order.  Each
    distinct word is encoded once per block.
    """
    cuts = space_led_cuts(block.data, block.ends)
    codes, distinct = distinct_pieces(block.data, cuts)
    ids, starts, sizes = words.encode(distinct, np.bincount(codes, minlength=len(distinct)))
    count = sizes[codes]
    total = np.append(0, np.cumsum(count))
    per_text = np.diff(total[np.searchsorted(cuts, block.ends)])
    flat = ids[ragged(starts[codes], count)]
    if end_id is not None:
        flat = np.insert(flat, np.cumsum(per_text), end_id)
        per_text = per_text + 1
    return flat, per_text


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str,
                      end_id: int | None = 1) -> None:
    """Encode every whole text and write the ids under ``path`` in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, a null text is empty, and
    rows that repeat an id are written one after the other.  A null id sorts first.
    """
    tokenizer_json = open(tokenizer_path, encoding="utf-8").read()

    def encode(batches) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words_of = shared_piece_ids(tokenizer_json)
        part = TaskContext.get().partitionId()
        for piece, block in enumerate(blocks(batches, 4 << 20)):
            ids, sizes = encode_block(words_of, block, end_id)
            words, offsets = pack(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([piece], pa.int32()),
                pa.array([block.rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int64())),
                pa.array([words.tobytes()], pa.binary()), pa.array([offsets.tobytes()], pa.binary()),
            ], ["part", "piece", "doc_ids", "sizes", "words", "offsets"])

    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA).write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its ids, and where they start in the whole sequence.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers), and part, piece.
    """
    def digest(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = unpack(np.frombuffer(row["words"], np.uint64),
                             np.frombuffer(row["offsets"], np.int32), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                    pa.array(sums, pa.int64()), pa.array(np.full(n, row["part"], np.int32)),
                    pa.array(np.full(n, row["piece"], np.int32)),
                ], ["doc_id", "within", "n_tokens", "ids_crc32", "part", "piece"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    docs = files.mapInArrow(
        digest, "doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint, part int, piece int")
    # one small row per written piece of some megabytes: first within a part, then over the parts
    pieces = files.select("part", "piece", F.expr(
        "aggregate(sizes, 0L, (total, size) -> total + size)").alias("total"))
    parts = pieces.groupBy("part").agg(F.sum("total").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    starts = pieces.join(parts, "part").select(
        "part", "piece", (F.col("part_start") + F.sum("total").over(
            Window.partitionBy("part").orderBy("piece")) - F.col("total")).alias("piece_start"))
    return docs.join(starts, ["part", "piece"]).select(
        "doc_id", (F.col("piece_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
