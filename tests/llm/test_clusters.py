"""Clusters of embeddings against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from ticketlake.llm import clusters


def plain_clusters(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    known = sorted((r for r in kept if r[0] is not None),
                   key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in known[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        members = {}
        for (_, v), (_, j) in zip(kept, assign()):
            members.setdefault(j, []).append(v)
        for j, vs in members.items():
            centroids[j] = [sum(c) // len(vs) for c in zip(*vs)]
    last = assign()
    inertia = {j: sum(d for d, i in last if i == j) for j in range(len(centroids))}
    return sorted(((i, j, d, inertia[j], sum(inertia.values()),
                    hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
                   for (i, _), (d, j) in zip(kept, last)), key=repr)


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(rng.integers(4) / 3, 0.3, 64)]) for i in range(400)]
    rows += [(500, rows[0][1]), (501, [0.0] * 64), (502, None), (503, [0.5] * 63), (504, [None] + [0.5] * 63),
             (505, [math.nan] + [0.5] * 63), (506, [math.inf] + [0.5] * 63), (None, [0.25] * 64), (7, rows[7][1]),
             (507, []), (508, [900.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows],
                                  "vec_id bigint, embedding array<float>, cluster string, cells int").repartition(5)
    assert sorted(map(tuple, clusters.cluster_vectors(table).collect()), key=repr) == plain_clusters(rows)
    few = table.where("vec_id < 5")
    assert sorted(map(tuple, clusters.cluster_vectors(few).collect()), key=repr) == plain_clusters(rows[:5])
    assert clusters.cluster_vectors(table.where("false")).count() == 0
    assert clusters.cluster_vectors(table.where("vec_id = 502")).count() == 0


def test_the_filter_rules_most_centroids_out_and_never_the_nearest():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 60, (16, 8)) @ rng.normal(0, 1, (8, 64))
    cells = np.floor(centres[rng.integers(16, size=3000)] + rng.normal(0, 5, (3000, 64))).astype(np.int64)
    axes = np.linalg.eigh((cells.T @ cells).astype(float))[1][:, ::-1]
    lead, rest = clusters.project(cells, axes)
    centroids = cells[:16]
    every = ((cells[:, None] - centroids) ** 2).sum(2)
    cluster, distance = clusters.nearest(cells, lead, rest, centroids, axes)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    c_lead, c_rest = clusters.project(centroids, axes)
    bound = ((lead[:, None] - c_lead) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2
    assert (bound <= every * (1 + 1e-9) + 1e-3).all() and (bound > every.min(1)[:, None]).mean() > 0.6
