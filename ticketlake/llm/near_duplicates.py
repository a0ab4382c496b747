"""Near-duplicate documents by SetSketch registers, banding and exact verification.

Each document becomes the set of hashes of its word shingles.  Of that set a SetSketch keeps
:data:`REGISTERS` registers: minima of exponential variates on an exponential scale, truncated
to 16 bits.  Registers of a union are the larger of both, and two sets agree in a register with
about their Jaccard similarity as probability.

Documents with equal sets are one class from the start.  Classes that agree in a whole band
of registers are candidates; a joint likelihood over the registers estimates their similarity
and drops those far below the threshold; the full sets of the rest are compared.

Large groups never meet pairwise: in a band each class is compared with the smallest class,
its hub, and what that links becomes one component.  Where a hub's classes still lie in
different components, their common shingles are counted in bounded parts of the group, so no
link is lost and only links are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import LOWER, blocks, mix, span_hashes, word_bounds
from .graphs import connected_components, written

#: Registers per sketch and per band: a pair at similarity 0.8 misses all bands once in 300,000.
REGISTERS, ROWS = 96, 4
#: Base and rate of the register scale.
BASE, RATE = 1.001, 20.0
#: Estimates this far below the threshold rule a pair out: over five standard deviations.
MARGIN = 0.25

#: Shingles and members of a group's part that is compared within one task.
PART_SHINGLES, PART_MEMBERS = 1_000_000, 2_000

_SALTS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SALTS[:REGISTERS] | np.uint64(1), _SALTS[REGISTERS:]


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    data = LOWER[data]
    starts, stops = word_bounds(data, ends)
    words = span_hashes(data, starts, stops)
    bounds = np.searchsorted(starts, ends)
    at = np.arange(max(0, len(words) - size + 1))
    runs = span_hashes(words, at, at + size)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= size:
            yield np.unique(runs[first:last - size + 1])
        elif last > first:
            yield span_hashes(words[first:last], np.array([0]), np.array([last - first]))
        else:
            yield np.zeros(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for first in range(0, len(hashes), 2048):
        some = hashes[first:first + 2048, None] * _FACTORS + _SHIFTS
        low = np.minimum(low, some.min(axis=0))
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 20_000, 0, 65_535).astype("<u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray,
                      size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets from their registers and sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - more - less
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None]
    j = np.minimum(grid, np.minimum(u / (1 - u), (1 - u) / u) * (1 - 1e-9))

    def step(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    up, down = step(np.clip(u - (1 - u) * j, 1e-9, 1)), step(np.clip(1 - u - u * j, 1e-9, 1))
    fit = more * np.log(up) + less * np.log(down) + same * np.log(np.maximum(1 - up - down, 1e-9))
    return j[np.arange(len(j)), fit.argmax(1)]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the set and its registers (null for an empty set)."""
    def make(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            count, one, two, registers = [], [], [], []
            for hashes in shingle_sets(block.data, block.ends, size):
                count.append(len(hashes))
                one.append(int(hashes.sum(dtype=np.uint64)))
                two.append(int(mix(hashes).sum(dtype=np.uint64)))
                registers.append(sketch(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"), pa.array(count, pa.int64()),
                pa.array(np.array(one, np.uint64).view(np.int64)),
                pa.array(np.array(two, np.uint64).view(np.int64)),
                pa.array(registers, pa.binary())],
                ["doc_id", "n_shingles", "digest", "digest2", "registers"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        make, "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, registers binary")


def _plausible(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose registers do not rule the threshold out."""
    def estimate(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2")
                               .reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
                sizes = [batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b")]
                keep = likely_similarity(left, right, *sizes) >= threshold - MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"),
                                          F.col("registers").alias(f"registers_{side}")), side)
    return pairs.mapInArrow(estimate, "a bigint, b bigint")


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose full shingle sets reach ``percent`` similarity."""
    def shingles(text: bytes) -> np.ndarray:
        return next(shingle_sets(np.frombuffer(text, np.uint8), np.array([0, len(text)]), size))

    def verify(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, known = [], None, None
            for a, left, right in zip(batch.column("a").to_pylist(), batch.column("text_a").to_pylist(),
                                      batch.column("text_b").to_pylist()):
                if a != last:
                    last, known = a, shingles(left)
                other = shingles(right)
                shared = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(known) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("binary").alias("text"))
    for side in "ba":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(verify, "a bigint, b bigint")


def _links(texts: list[bytes], size: int, percent: int) -> np.ndarray:
    """Index pairs of texts whose shingle sets reach ``percent`` similarity."""
    ends = np.append(0, np.cumsum([len(t) for t in texts]))
    sets = list(shingle_sets(np.frombuffer(b"".join(texts), np.uint8), ends, size))
    sizes = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, often = np.repeat(np.arange(len(sets)), sizes), count > 1
    row, code = row[often[code]], (np.cumsum(often) - 1)[code[often[code]]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(often.sum()), width):
        low, high = np.searchsorted(code, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[low:high], code[low:high] - first] = 1
        shared += has @ has.T
    return np.argwhere(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))


def links_within_groups(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the members (id, size, component) of each hub ``a`` in different components.

    A group is dealt into parts of about :data:`PART_SHINGLES` shingles and at most about
    :data:`PART_MEMBERS` members, whose pairs a task counts in one matrix, and each pair of parts
    is counted by itself, so no task holds more than two parts and only links come out.
    """
    groups = (members.groupBy("a").agg(F.min("component").alias("one"), F.max("component").alias("two"),
                                       F.sum("size").alias("total"), F.count("*").alias("members"))
              .where("one < two")
              .select("a", F.ceil(F.greatest(F.col("total") / PART_SHINGLES, F.col("members") / PART_MEMBERS))
                      .cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), "parts")
    dealt = (members.join(groups, "a")
             .select("a", "id", "component", part.alias("part"),
                     F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
             .select("a", "id", "component", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("binary").alias("text"))

    def count(group: pa.Table) -> pa.Table:
        ids, component = (group.column(c).to_numpy() for c in ("id", "component"))
        pairs = _links(group.column("text").to_pylist(), size, percent)
        pairs = pairs[component[pairs[:, 0]] != component[pairs[:, 1]]]
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return (dealt.join(texts, "id").groupBy("a", "i", "j")
            .applyInArrow(count, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by near-equal sets of ``size``-word shingles.

    Two documents are linked if the intersection of their sets is at least ``percent``
    percent of the union.  Returns doc_id, n_shingles, component_id (smallest id reachable)
    and kept (the document is its component's smallest), one row per input row.  Texts without
    words, null texts and rows without an id are linked with nothing.  Repeated rows share a
    component and are each returned.  Other columns are ignored.
    """
    table = written(sketches(docs, size), "sketches")
    classes = written(
        table.where("registers is not null and doc_id is not null").groupBy("digest", "digest2")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"),
             F.first("registers").alias("registers")), "classes")
    bands = classes.select("id", F.explode(F.expr(
        f"transform(sequence(0, {REGISTERS // ROWS - 1}), "
        f"i -> xxhash64(i, substring(registers, i * {2 * ROWS} + 1, {2 * ROWS})))")).alias("band"))
    hubs = (bands.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last"))
            .where("a < last").select("band", "a"))
    shared = written(bands.join(hubs, "band").select("band", "a", F.col("id").alias("b")), "bands")
    near = shared.where("a < b").select("a", "b").distinct()
    links = written(similar_pairs(_plausible(near, classes, percent / 100), docs, size, percent), "links")
    components = connected_components(links)

    # a link between classes whose common hub joined only one of them, or neither
    members = (shared.select("a", F.col("b").alias("id")).distinct().join(components, "id", "left")
               .join(classes.select("id", "size"), "id")
               .select("a", "id", "size", F.coalesce("component", "id").alias("component")))
    more = written(links_within_groups(members, docs, size, percent), "links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    class_of = classes.select("digest", "digest2", "id").join(components, "id", "left").select(
        "digest", "digest2", F.coalesce("component", "id").alias("component"))
    linked = F.col("registers").isNotNull() & F.col("doc_id").isNotNull()
    return (table.join(class_of, ["digest", "digest2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(linked, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
