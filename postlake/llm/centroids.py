"""Exact k-means over integer vectors, with distances spared by pivots.

Ptolemy's inequality ties four points together: for a vector x, a centroid c
and two pivots p and q, ``|x-c| * |p-q| >= | |x-p| * |c-q| - |x-q| * |c-p| |``.
Distances from vectors to the pivots never change, so they are computed once
and stored.  In each round they bound the distance to every centroid from below,
and only centroids that the bound can't rule out are measured exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import Staged, ship_package

#: Largest component: squared distances of up to 256 components then fit 63 bits.
LARGEST = 1 << 26


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of the integer rows of ``x`` to one integer vector."""
    d = x - y
    return np.einsum("ij,ij->i", d, d)


def choose_pivots(start: np.ndarray, count: int = 4) -> np.ndarray:
    """Pivots far from one another, among the first centroids."""
    chosen = start[:1]
    while len(chosen) < min(count, len(start)):
        chosen = np.vstack([chosen, start[np.min([squares(start, p) for p in chosen], axis=0).argmax()]])
    return chosen


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers that no squared distance (row: vector, column: centroid) is below.

    A distance of doubles is off by a few parts in 10^16, and so is each product
    here.  Taking off 10^-12 of both products covers that many times over."""
    bound = np.zeros((len(to_pivots), len(centroids)))
    from_centroids = np.sqrt(np.stack([squares(centroids, p) for p in pivots], axis=1).astype(np.float64))
    for i, j in combinations(range(len(pivots)), 2):
        apart = np.sqrt(float(squares(pivots[i:i + 1], pivots[j])[0]))
        if apart:
            a = np.outer(to_pivots[:, i], from_centroids[:, j])
            b = np.outer(to_pivots[:, j], from_centroids[:, i])
            np.maximum(bound, (np.abs(a - b) - (a + b) * 1e-12) / apart, out=bound)
    return bound * bound * (1 - 1e-12)


def nearest(x: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row (the first of equals) and its squared distance."""
    bound = lower_bounds(to_pivots, pivots, centroids)
    cluster = bound.argmin(axis=1)
    d = x - centroids[cluster]
    best = np.einsum("ij,ij->i", d, d)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= best) & (cluster != c))
        found = squares(x[rows], centroids[c])
        better = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        rows, found = rows[better], found[better]
        best[rows], cluster[rows] = found, c
    return cluster, best


def _rows(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` updates.

    Components become integers, ``floor(scale * x)``, so that all sums are exact
    and the result is the same on any cluster.  The ``k`` vectors whose ids have
    the smallest seeded hashes are the first centroids.  A round assigns all
    vectors and moves every non-empty centroid to the floor of their mean.

    Left out are vectors that are NULL, of another length than ``size``, or have
    a NULL or non-finite component, or one whose integer exceeds 2^26, as squared
    distances would not fit a bigint.  Repeated ids keep a row each.  A vector
    with a NULL id is clustered, but starts a centroid only if ids run out.  Fewer than
    ``k`` vectors give as many centroids.

    Returns the id column, ``cluster``, ``distance`` (squared) and ``centroid``
    (array of bigint)."""
    spark = vectors.sparkSession
    ship_package(spark)
    staged = Staged(spark, "centroids")
    values = F.col(vector_col).cast("array<double>")

    @F.arrow_udf("binary")
    def integers(column: pa.Array) -> pa.Array:
        whole = np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size) * scale)
        return pa.array([row.astype("<i4").tobytes() if (np.abs(row) <= LARGEST).all() else None for row in whole],
                        pa.binary())

    sound = (F.size(values) == size) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).alias("id"), integers(values).alias("x")).where("x IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    start = whole.orderBy(order.asc_nulls_last(), "x").limit(k).collect()
    if not start:
        return whole.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                            F.array().cast("array<bigint>").alias("centroid"))
    centroids = np.frombuffer(b"".join(r["x"] for r in start), dtype="<i4").reshape(-1, size).astype(np.int64)
    pivots = choose_pivots(centroids)

    @F.arrow_udf("binary")
    def to_pivots(column: pa.Array) -> pa.Array:
        x = _rows(column, "<i4", size).astype(np.int64)
        found = np.sqrt(np.stack([squares(x, p) for p in pivots], axis=1).astype(np.float64))
        return pa.array([row.tobytes() for row in found], pa.binary())

    rows = staged.put(whole.withColumn("to_pivots", to_pivots("x")))

    def assign(x: pa.Array, cached: pa.Array, centres: np.ndarray):
        return nearest(_rows(x, "<i4", size).astype(np.int64), _rows(cached, np.float64, len(pivots)), pivots, centres)

    def sums(centres: np.ndarray):
        def run(batches):
            count, total = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
            for b in batches:
                if len(b):
                    cluster, _ = assign(b.column(0), b.column(1), centres)
                    count += np.bincount(cluster, minlength=len(centres))
                    np.add.at(total, cluster, _rows(b.column(0), "<i4", size))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres))), pa.array(count),
                                              pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])
        return run

    for _ in range(rounds):
        parts = rows.select("x", "to_pivots").mapInArrow(sums(centroids), "cluster bigint, n bigint, total array<bigint>")
        exact = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]
        moved = centroids.copy()
        for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).collect():
            if r["n"]:
                moved[r["cluster"]] = [int(t) // r["n"] for t in r["total"]]
        centroids = moved

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def final(x: pa.Array, cached: pa.Array) -> pa.Array:
        cluster, distance = assign(x, cached, centroids)
        return pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    centroid = F.get(F.array(*[F.array(*map(F.lit, c)) for c in centroids.tolist()]), F.col("r.cluster"))
    return rows.select(F.col("id").alias(id_col), final("x", "to_pivots").alias("r")).select(
        id_col, "r.*", centroid.cast("array<bigint>").alias("centroid"))
