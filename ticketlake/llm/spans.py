"""Byte spans to remove from documents, and the texts without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_spans(starts: np.ndarray, stops: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of spans that overlap, touch or lie at most ``gap`` apart."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.append(True, starts[1:] > stops[:-1] + gap)
    return starts[fresh], stops[np.append(np.flatnonzero(fresh)[1:], len(starts)) - 1]


def without_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """The bytes outside the given disjoint spans, in order."""
    edges = [0, *np.stack([starts, stops], 1).ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def cut_documents(docs: DataFrame, spans: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the bytes that ``spans`` cover taken out.

    ``spans`` has doc_id, start and stop (byte offsets, may overlap).  Returns doc_id, text as
    the remaining bytes (binary), n_bytes, n_removed and removed: the maximal removed runs with
    their offsets in the original text, then the columns of ``docs`` named in ``carry``.
    """
    per_document = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                text, runs = text or b"", []
                if spans.is_valid:
                    flat = spans.values
                    starts, stops = merge_spans(flat.field("start").to_numpy(),
                                                flat.field("stop").to_numpy())
                    runs = [{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist())]
                    kept = without_spans(text, starts, stops)
                else:
                    kept = text
                out.append((kept, len(text), len(text) - len(kept), runs))
            kept, size, removed, runs = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                *map(batch.column, carry),
            ], ["doc_id", "text", "n_bytes", "n_removed", "removed", *carry])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"), *carry)
    kinds = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[2:])
    return texts.join(per_document, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, text binary, n_bytes bigint, n_removed bigint, "
             "removed array<struct<start:bigint,stop:bigint>>" + kinds)
