"""Centroid clustering against a plain comparison of every vector with every centroid."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np

from featurelake.llm.centroids import candidates, cluster_vectors, hilbert_position


def plain_clusters(rows, size, k, rounds, scale):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    start = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))[:k]
    centroids = [point for _, point in start]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, point in kept:
            members.setdefault(nearest(point)[1], []).append(point)
        centroids = [[sum(axis) // len(members[j]) for axis in zip(*members[j], strict=True)] if j in members else c for j, c in enumerate(centroids)]
    out = [(i, *nearest(point)) for i, point in kept]
    inertia = {j: sum(d for _, d, own in out if own == j) for j in range(k)}
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), centroids[j]) for i, d, j in out), key=repr)


def found(vectors, **options):
    return sorted((tuple(row) for row in cluster_vectors(vectors, **options).collect()), key=repr)


def test_clusters_equal_plain_comparison(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(700)]  # one vector that many rows share
    rows += [rows[3], rows[3], (None, rows[4][1]), (None, rows[5][1]), (5000, None), (5001, []), (5002, [1.0]), (5003, [math.nan] * 12),
             (5004, [math.inf] + [0.0] * 11), (5005, [None] + [0.0] * 11), (5006, [0.0] * 12), (5007, [3e38] * 12), (5008, [-0.0] * 12)]
    table = spark.createDataFrame([(i, v, 0, "c") for i, v in rows], "vec_id long, embedding array<float>, label int, cluster string")
    assert found(table, size=12, clusters=7) == plain_clusters(rows, 12, 7, 3, 64)


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(i, [1.0, -2.5]) for i in range(40)] + [(77, [4.0, 4.0])]
    assert found(spark.createDataFrame(rows, schema), size=2, clusters=64, rounds=2) == plain_clusters(rows, 2, 64, 2, 64)
    assert found(spark.createDataFrame([(1, None)], schema)) == []


def test_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        position = hilbert_position(cells, bits)
        assert sorted(position) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(8)
    fewer = 0
    for _ in range(300):
        points = rng.integers(-20, 20, (30, 3)) // rng.integers(1, 9) + rng.integers(-30, 30, 3)
        centroids = rng.integers(-40, 40, (12, 3))
        possible = candidates(points.min(axis=0), points.max(axis=0), centroids)
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert set(distance.argmin(axis=1)) <= set(possible)
        fewer += len(possible) < 12
    assert fewer > 200
