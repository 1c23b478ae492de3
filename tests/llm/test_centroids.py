"""Exact k-means against a version that measures every distance."""

import math
import random
from hashlib import sha256

import numpy as np

from postlake.llm import centroids


def plain_clusters(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    # A missing id sorts last.
    order = sorted(kept, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest()))
    centres = [v for _, v in order[:k]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(assign(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c
                   for j, c in enumerate(centres)]
    return sorted(((i, assign(v)[1], assign(v)[0], centres[assign(v)[1]]) for i, v in kept), key=str)


def vectors(n):
    r = random.Random(4)
    spots = [[r.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    return [(i, [x + r.gauss(0, 0.3) for x in r.choice(spots)]) for i in range(n)]


def check(spark, rows):
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = centroids.cluster_vectors(table).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_clusters(rows)


def test_clusters_equal_plain_version(spark):
    rows = vectors(300)
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [float("nan")] + [0.0] * 63),
           (905, [float("inf")] + [0.0] * 63), (906, [0.0] * 64), (907, [0.0] * 64), (None, [0.5] * 64), (5, rows[5][1])]
    check(spark, rows + odd)


def test_few_or_equal_vectors(spark):
    check(spark, vectors(5))
    check(spark, [(i, [0.25] * 64) for i in range(40)])
    assert centroids.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    assert centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")).collect() == []


def test_bounds_never_exceed_distances_and_spare_most():
    r = np.random.default_rng(1)
    spots = r.integers(-9000, 9000, (16, 64))
    x = spots[r.integers(0, 16, 3000)] + r.integers(-200, 200, (3000, 64))
    pivots = centroids.choose_pivots(spots)
    cached = np.sqrt(np.stack([centroids.squares(x, p) for p in pivots], axis=1).astype(float))
    exact = np.stack([centroids.squares(x, c) for c in spots], axis=1)
    bound = centroids.lower_bounds(cached, pivots, spots)
    assert (bound <= exact).all()
    assert (bound > exact.min(axis=1, keepdims=True)).mean() > 0.5
    on_pivots = centroids.lower_bounds(np.sqrt(np.stack([centroids.squares(spots, p) for p in pivots], axis=1).astype(float)),
                                       pivots, spots)
    assert (np.diag(on_pivots) == 0).all()
