"""Iterative graph computations on DataFrames: PageRank and connected
components.

Both iterate joins and aggregations until convergence.  Edges are hash
partitioned by source once and kept, so each round only shuffles the small
per-node vectors; each round's result is checkpointed to the session's
reliable checkpoint folder, which cuts the lineage (a lost executor
recomputes one round, not all of them).  Only one number per round - the
change - comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import Staged, ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism,
               int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             src: str = "src", dst: str = "dst") -> DataFrame:
    """PageRank of every node on a directed edge list (duplicates and
    self-loops are removed).  Rank of a node without out-edges is spread
    evenly over all nodes.  Iterates until the L1 change is below ``tol``.

    Returns node, page_rank, in_degree, out_degree."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(edges)
    e = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
         .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .distinct())
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    e = e.join(out_deg, "src").repartition(n_parts, "src").checkpoint()
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct().join(out_deg.withColumnRenamed("src", "node"), "node", "left")
             .repartition(n_parts, "node").checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, page_rank double, in_degree bigint, out_degree bigint")
    ranks = nodes.select("node", "out_degree", F.lit(1.0 / n).alias("rank"))
    dangling = nodes.where(F.col("out_degree").isNull()).count() / n
    while True:
        contrib = (e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") / F.col("out_degree")).alias("c")))
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "out_degree", "rank",
                       (F.lit((1 - damping) / n) + F.lit(damping)
                        * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("new_rank")))
        new = new.checkpoint()
        # One pass gives both the change and the next round's dangling mass.
        stats = new.agg(F.sum(F.abs(F.col("new_rank") - F.col("rank"))),
                        F.sum(F.when(F.col("out_degree").isNull(), F.col("new_rank")))).first()
        delta, dangling = stats[0] or 0.0, stats[1] or 0.0
        ranks = new.select("node", "out_degree", F.col("new_rank").alias("rank"))
        if delta < tol:
            break
    return (ranks.join(in_deg.withColumnRenamed("dst", "node"), "node", "left")
            .select("node", F.col("rank").alias("page_rank"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))


#: Copies of the small side in ``join_spread``.
SALTS = 32


def join_spread(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table`` (one row per key) on ``key`` where one key
    may hold most of ``rows``.  The key's rows are spread over ``SALTS`` join
    keys by a hash of the whole row, and ``table`` is repeated for each."""
    salts = F.explode(F.array(*map(F.lit, range(SALTS))))
    return (rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(SALTS)))
            .join(table.withColumn("_salt", salts), [key, "_salt"], how).drop("_salt"))


def join_weighted(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", most: int = 200_000) -> DataFrame:
    """Join ``rows`` with ``table`` (one row per key) on ``key`` where one key
    may hold most of ``rows``.

    Keys with more than ``most`` rows are spread over several join keys, and only
    these rows of ``table`` are repeated.  There is at most one such key for every
    ``most`` rows, so the list of them is small.  ``rows`` is read twice."""
    heavy = F.broadcast(rows.groupBy(F.col(key).alias("_heavy")).count().where(F.col("count") > most)
                        .select("_heavy", F.ceil(F.col("count") / most).cast("int").alias("_parts")))
    parts, mix = F.coalesce("_parts", F.lit(1)), F.hash(*rows.columns)
    left = (rows.join(heavy, F.col(key) == F.col("_heavy"), "left")
            .withColumn("_salt", F.pmod(mix, F.when(F.col(key).isNull(), F.lit(1024)).otherwise(parts)))
            .drop("_heavy", "_parts"))
    right = (table.join(heavy, F.col(key) == F.col("_heavy"), "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_heavy", "_parts"))
    return left.join(right, [key, "_salt"], how).drop("_salt")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Min-label propagation over undirected edges, with each node also
    jumping to its label's label (pointer jumping) so long chains collapse
    quickly.  Labels only decrease, so the loop ends exactly when no label
    changes.  Nodes without edges never enter the loop.  The jump spreads
    equal labels over several join keys, because in a giant component nearly
    every node carries the same label.  Each round's labels replace the previous round's files.

    ``nodes``: column node; ``edges``: columns src, dst (NULL ends and
    self-loops are ignored).  Returns node, component."""
    staged = Staged(nodes.sparkSession, "components")
    a, b = F.col("src"), F.col("dst")
    links = edges.where(a.isNotNull() & b.isNotNull() & (a != b))
    und = staged.put(links.select(a.alias("a"), b.alias("b"))
                     .union(links.select(b.alias("a"), a.alias("b"))).distinct())
    labels = staged.put(und.groupBy(F.col("a").alias("node"))
                        .agg(F.min("b").alias("m"))
                        .select("node", F.least("node", "m").alias("label")))
    while True:
        via_edges = (und.join(labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
                     .groupBy(F.col("a").alias("node")).agg(F.min("lb").alias("m")))
        step = (labels.join(via_edges, "node")
                .select("node", F.col("label").alias("old"), F.least("label", "m").alias("label")))
        jump = (labels.join(labels.select(F.col("label").alias("node")).distinct(), "node", "left_semi")
                .select(F.col("node").alias("label"), F.col("label").alias("ll")))
        new = staged.put(join_spread(step, jump, "label", "left")
                         .select("node", F.least("label", F.coalesce("ll", "label")).alias("label"),
                                 "old"))
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        staged.drop(labels)
        labels = new
        if not changed:
            staged.drop(und)
            return (nodes.select("node").distinct().join(labels, "node", "left")
                    .select("node", F.coalesce("label", "node").alias("component")))
