"""Near-duplicate vectors by spherical k-means cells and blocked cosines.

Every vector has a home cell.  It is compared with the vectors at home there and
with those of every cell whose border lies within the angle of a link, so that
neighbours on two sides of a border always meet.  The vectors of a cell are packed into
blocks of bounded size, each stored once and read again wherever it is compared, so
storage grows with the vectors and not with the comparisons.  A pair of blocks
reports link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from postlake.operators.graph import connected_components, join_weighted
from postlake.session import Staged, ship_package


_ROWS = 256     # rows of a block that are compared with another block at a time


def as_bytes(vector: list | None, kind: type) -> bytes | None:
    """The components as numbers of ``kind``; None if the vector has no direction."""
    if not vector or None in vector:
        return None
    v = np.array(vector, dtype=kind)
    return v.tobytes() if np.isfinite(v).all() and v.any() else None


def units(data: bytes, rows: int, kind: type) -> np.ndarray:
    """Vectors that follow each other in ``data`` at length one, as doubles."""
    x = np.frombuffer(data, dtype=kind).reshape(rows, -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)       # keeps the norm from over- or underflowing
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Unit centres of ``k`` cells over the unit rows of ``x``."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(rounds):
        cell = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-12, sums / np.maximum(norm, 1e-12), centres)
    return centres


def cells_in_reach(x: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit row of ``x``, and for each cell whether a vector at
    home there can have a cosine of ``min_cosine`` or more with the row.

    Cells h and c meet in the plane through the origin across h - c.  From a row at
    home in h, the sine of the angle to that plane is its product with h - c over
    the length of h - c.  A link reaches across if its own angle is no smaller."""
    near = x @ centres.T
    home = near.argmax(axis=1)
    square = (centres * centres).sum(axis=1)
    apart = np.sqrt(np.maximum(square[:, None] + square - 2 * centres @ centres.T, 0))
    reach = np.sqrt(max(0.0, 1 - max(0.0, min_cosine) ** 2))
    gap = near[np.arange(len(x)), home][:, None] - near
    return home, gap <= reach * apart[home] + 1e-7      # more than rounding can add


def linked(x: np.ndarray, y: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i, j of unit rows x[i] and y[j] with a cosine of ``min_cosine`` or more.

    Single precision finds candidates, with more room than its rounding takes;
    double precision decides."""
    least = np.float32(min_cosine - 1.2e-7 * (x.shape[1] + 16))
    rough, other = x.astype(np.float32), np.ascontiguousarray(y.T, dtype=np.float32)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(x), _ROWS):
        i, j = np.divmod(np.flatnonzero(rough[at:at + _ROWS] @ other >= least), len(y))
        i += at
        for k in range(0, len(i), 1 << 14):
            a, b = i[k:k + (1 << 14)], j[k:k + (1 << 14)]
            sure = np.einsum("ij,ij->i", x[a], y[b]) >= min_cosine
            left.append(a[sure])
            right.append(b[sure])
    return np.concatenate(left), np.concatenate(right)


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest that it reaches through the links (left, right)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, sample: int = 20_000,
                 cell_size: int = 2000, block: int = 2048, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Link counts and groups of all vectors with a cosine of ``min_cosine`` or more.

    Cell centres are fitted on ``sample`` distinct vectors at most (those with the
    smallest hashes); every vector is then filed and compared.  No link is missed,
    whatever the centres.  They only decide how many comparisons are spared: many among
    vectors in tight groups, few among vectors spread evenly, where the work
    grows with the square of their number.

    Vectors that are NULL, zero, or hold NULL or non-finite components link with
    nothing.  Vectors of different lengths never link; each length has cells of its
    own.  Rows with equal vectors link with each other.
    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id``
    (smallest id reachable) and ``kept`` (whether the row's id is that id)."""
    spark = vectors.sparkSession
    ship_package(spark)
    staged = Staged(spark, "vectors")

    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind = np.float32 if single else np.float64

    @F.arrow_udf("binary")
    def stored(column: pa.Array) -> pa.Array:
        return pa.array([as_bytes(v, kind) for v in column.to_pylist()], pa.binary())

    @F.arrow_udf("binary")
    def direction(column: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hashlib.md5(units(v, 1, kind)).digest()
                         for v in column.to_pylist()], pa.binary())

    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), stored(vector_col).alias("vector"))
            .withColumn("key", direction("vector")))
    nodes = staged.put(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()))
    totals = {r["n"]: r["count"] for r in nodes.groupBy(F.octet_length("vector").alias("n")).count().collect()}
    fit: dict[int, list[bytes]] = {n: [] for n in sorted(totals)}      # a row for each length
    for r in nodes.select("vector").orderBy(F.xxhash64("key"), "key").limit(sample).collect():
        fit[len(r["vector"])].append(r["vector"])
    centres_of, n_cells = {}, 0
    for n, found in fit.items():
        k = min(-(-totals[n] // cell_size), max(1, len(found) // 20))
        x = units(b"".join(found), len(found), kind) if found else np.zeros((1, n // np.dtype(kind).itemsize))
        centres_of[n] = n_cells, spherical_kmeans(x, k)
        n_cells += k
    centres = spark.sparkContext.broadcast(centres_of)

    @F.arrow_udf("int")
    def home(column: pa.Array) -> pa.Array:
        found, out = column.to_pylist(), np.zeros(len(column), np.int32)
        for n in set(map(len, found)):
            at = [i for i, v in enumerate(found) if len(v) == n]
            first, own = centres.value[n]
            out[at] = first + (units(b"".join([found[i] for i in at]), len(at), kind) @ own.T).argmax(axis=1)
        return pa.array(out)

    def packed(table: pa.Table) -> pa.Table:
        """A block as one row, with the cells that a link of its vectors can lead to."""
        found, cell = table.column("vector").to_pylist(), table.column("cell")[0].as_py()
        data = b"".join(found)
        first, own = centres.value[len(found[0])]
        reach = cells_in_reach(units(data, len(found), kind), own, min_cosine)[1].any(axis=0)
        reach[cell - first] = True
        return pa.table({
            "cell": pa.array([cell], pa.int32()), "part": pa.array([table.column("part")[0].as_py()], pa.int32()),
            "reach": pa.array([np.flatnonzero(reach) + first], pa.list_(pa.int32())),
            "vectors": pa.array([data], pa.binary())} | {
            c: pa.array([table.column(c).to_numpy().tobytes()], pa.binary()) for c in ("nodes", "copies")})

    filed = nodes.select(F.col("node").alias("nodes"), "vector", "copies", home("vector").alias("cell"))
    # One row per cell: into how many blocks its vectors are dealt.
    parts = F.broadcast(filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")))
    blocks = staged.put(
        filed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("nodes"), F.col("parts")).cast("int"))
        .groupBy("cell", "part").applyInArrow(
            packed, "cell int, part int, reach array<int>, vectors binary, nodes binary, copies binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            a, b = pair["a"], pair["b"]
            (node, copies), (others, more) = ([np.frombuffer(s[c], np.int64) for c in ("nodes", "copies")] for s in (a, b))
            i, j = linked(units(a["vectors"], len(node), kind), units(b["vectors"], len(others), kind), min_cosine)
            if (a["cell"], a["part"]) == (b["cell"], b["part"]):
                i, j = i[i < j], j[i < j]
            else:
                j = j + len(node)
                node, copies = np.append(node, others), np.append(copies, more)
            links = (np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))).astype(np.int64)
            some, label = np.flatnonzero(links), node[_forest(len(node), i, j)]
            yield pa.record_batch({"node": node[some], "links": links[some], "label": label[some]})

    a, b = (blocks.select(F.struct("*").alias(side)) for side in ("a", "b"))
    meet = ((F.struct("a.cell", "a.part") <= F.struct("b.cell", "b.part"))
            & F.array_contains("a.reach", F.col("b.cell")) & F.array_contains("b.reach", F.col("a.cell")))
    # Pairs are made where they are compared: this join writes nothing to disk.
    found = staged.put(a.join(b.hint("shuffle_replicate_nl"), meet).mapInArrow(compare, "node bigint, links bigint, label bigint"))
    groups = connected_components(nodes.select("node"), found.select(F.col("node").alias("src"), F.col("label").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = staged.put(nodes.join(groups, "node").join(counts, "node", "left")
                       .select("key", "component", "first",
                               (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = known.groupBy("component").agg(F.min("first").alias("component_id"))
    by_vector = join_weighted(known.drop("first"), names, "component").select(
        "key", F.struct("n_links", "component_id").alias("r"))
    alone = F.struct(F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (join_weighted(rows.select("vec_id", "key"), by_vector, "key", "left")
            .select("vec_id", F.coalesce("r", alone).alias("r")).select("vec_id", "r.*")
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
