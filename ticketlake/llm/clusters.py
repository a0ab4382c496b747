"""k-means over whole embedding tables in exact integer arithmetic.

Most centroids are ruled out without touching a full vector.  A rotation onto the table's
principal components packs most of a vector's length into its first coordinates; only those and
the norm of the rest are compared at first.  The squared distance of the leading coordinates plus
the squared difference of the two remaining norms never exceeds the true squared distance, so a
centroid whose bound is above a distance already known cannot win.  What is left is decided on
the integer vectors, and the result is the same as without the filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graphs import written

#: Components of a vector, and how many of its rotated coordinates the filter looks at.
SIZE, LEADING = 64, 12
#: Components become floor(SCALE * x).
SCALE = 64
#: Larger integers could overflow a squared distance.
_LARGEST = 1 << 27


def integer_vectors(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer vectors of the rows that have SIZE finite components."""
    lists = batch.column("embedding")
    full = pc.fill_null(pc.equal(pc.list_value_length(lists), SIZE), False)
    ids, values = batch.column("vec_id").filter(full), lists.filter(full).flatten()
    cells = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, SIZE)
    finite = np.isfinite(cells).all(1)
    cells = np.floor(SCALE * cells[finite])
    if len(cells) and np.abs(cells).max() >= _LARGEST:
        raise ValueError(f"embedding components must lie below {_LARGEST // SCALE} in size")
    return ids.filter(pa.array(finite)), cells.astype(np.int64)


def principal_rotation(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes of the table, those along which its vectors reach furthest first."""
    def products(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SIZE, SIZE))
        for batch in batches:
            cells = integer_vectors(batch)[1].astype(float)
            total += cells.T @ cells
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE * SIZE)), pa.array(total.ravel())],
                                             ["cell", "total"])

    sums = vectors.mapInArrow(products, "cell bigint, total double").groupBy("cell").agg(F.sum("total"))
    matrix = np.zeros(SIZE * SIZE)
    for cell, total in sums.collect():  # SIZE x SIZE numbers, whatever the table's length
        matrix[cell] = total
    return np.linalg.eigh(matrix.reshape(SIZE, SIZE))[1][:, ::-1]


def project(cells: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading rotated coordinates of integer vectors, and the norm of what they leave out."""
    lead = cells @ axes[:, :LEADING]
    return lead, np.sqrt(np.maximum((cells.astype(float) ** 2).sum(1) - (lead ** 2).sum(1), 0))


def nearest(cells: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller of equals) and its squared distance."""
    def exact(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        apart = cells[rows] - centroids[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    c_lead, c_rest = project(centroids, axes)
    bound = (rest[:, None] - c_rest) ** 2
    for k in range(lead.shape[1]):
        bound += (lead[:, k, None] - c_lead[:, k]) ** 2
    every = np.arange(len(cells))
    reached = exact(every, bound.argmin(1))
    # room for the rounding of the float coordinates, so that no centroid is lost to it
    scale = (cells.astype(float) ** 2).sum(1) + (centroids.astype(float) ** 2).sum(1).max()
    rows, numbers = np.nonzero(bound <= (reached + 1e-4 * scale + 1)[:, None])
    distance = exact(rows, numbers)
    order = np.lexsort((numbers, distance, rows))
    first = order[np.searchsorted(rows, every)]
    return numbers[first], distance[first]


def _stored(batches, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    def packed(values: np.ndarray, kind: str) -> pa.Array:
        flat = np.ascontiguousarray(values, kind)
        width = flat.itemsize * flat.shape[1]
        return pa.Array.from_buffers(pa.binary(width), len(flat), [None, pa.py_buffer(flat)]).cast(pa.binary())

    for batch in batches:
        ids, cells = integer_vectors(batch)
        if len(ids):
            lead, rest = project(cells, axes)
            yield pa.RecordBatch.from_arrays(
                [ids, packed(cells, "<i4"), packed(lead, "<f4"), pa.array(rest)], ["vec_id", "cells", "lead", "rest"])


def _assigned(batches, centroids: np.ndarray, axes: np.ndarray):
    """Per batch: its ids and integer vectors with their cluster and distance."""
    def unpacked(column: pa.Array, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)

    for batch in batches:
        if batch.num_rows:
            cells = unpacked(batch.column("cells"), "<i4").astype(np.int64)
            lead = unpacked(batch.column("lead"), "<f4").astype(float)
            rest = batch.column("rest").to_numpy()
            yield batch.column("vec_id"), cells, *nearest(cells, lead, rest, centroids, axes)


def _moved(table: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the exact floored mean of its vectors; empty ones stay."""
    k = len(centroids)

    def sums(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, SIZE + 1), np.int64)
        for _, cells, cluster, _ in _assigned(batches, centroids, axes):
            np.add.at(total, cluster, np.column_stack([cells, np.ones(len(cells), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "total"])

    total = np.zeros(k * (SIZE + 1), np.int64)
    for cell, value in table.mapInArrow(sums, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    total = total.reshape(k, SIZE + 1)
    return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3) -> DataFrame:
    """Cluster of every usable row of ``vectors`` (vec_id, embedding).

    Usable rows have SIZE components, none null or non-finite; the others are left out.  The first
    centroids are the k vectors whose ids have the smallest SHA-256 (of ``1:<vec_id>``), or all of
    them if there are fewer; rows without an id are assigned but start no cluster.  Rows that
    repeat an id count each for themselves.  After ``rounds`` moves every vector is assigned once
    more.  Returns vec_id, cluster, distance (squared, in units of 1/SCALE), cluster_inertia,
    inertia (distances summed over the cluster and the table) and centroid_sha256 (of the final
    centroid's components joined by commas).  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    axes = principal_rotation(vectors)
    table = written(vectors.mapInArrow(lambda batches: _stored(batches, axes),
                                       "vec_id bigint, cells binary, lead binary, rest double"), "vectors")
    starts = (table.where("vec_id is not null").select(F.sha2(F.concat(F.lit("1:"), "vec_id"), 256).alias("h"), "cells")
              .orderBy("h", "cells").limit(k).collect())
    centroids = np.array([np.frombuffer(row.cells, "<i4") for row in starts] or np.zeros((1, SIZE)), np.int64)
    for _ in range(rounds):
        centroids = _moved(table, centroids, axes)

    def assign(batches) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = written(table.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # k rows
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), name) for i, name in enumerate(names)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
