"""Streaming deduplication: each post id is emitted once, from its first
delivery, however often or late it is delivered again.

The stream's state holds the ids seen so far and nothing else.  There is no
watermark: a repeat days later is still recognised, and after a restart the
state is restored and nothing is emitted twice.  No clock is involved, so a
restart on a machine whose clock is behind changes nothing.

Within one micro-batch the delivery with the smallest line_id wins.  Since the
source is read in line_id order, that is the first delivery overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.timeparse import render_utc
from postlake.session import ship_package
from postlake.sources.lines import to_int, valid_posts

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of streams in RocksDB and not in executor memory, unless
    the application was started with a state store of its own choice."""
    if not spark.sparkContext.getConf().contains(_PROVIDER):
        spark.conf.set(_PROVIDER, _ROCKSDB)


def _earliest(batches):
    """Of the rows of one partition, the one with the smallest line_id per id."""
    import numpy as np
    import pyarrow as pa

    def reduce(tables):
        rows = pa.concat_tables(tables).sort_by("line_id")
        at = pa.table({"id": rows["tweet_id"], "at": np.arange(len(rows))})
        return rows.take(at.group_by("id").aggregate([("at", "min")])["at_min"])

    kept, waiting, n_waiting = [], [], 0
    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]))
        n_waiting += len(batch)
        # Reducing only once the new rows outnumber the kept ones keeps the work linear.
        if n_waiting > sum(map(len, kept)):
            kept, waiting, n_waiting = [reduce(kept + waiting)], [], 0
    if kept or waiting:
        yield from reduce(kept + waiting).to_batches()


def first_deliveries(lines: DataFrame, require_time: bool = False) -> DataFrame:
    """The first valid delivery of every post id, as a stream (or batch).

    Valid lines are JSON objects with a non-empty id (and, with
    ``require_time``, a parseable created_at)."""
    v = valid_posts(lines, require_time=require_time).select(
        F.col("_post.id").alias("tweet_id"), "line_id", "received_at",
        F.col("_post.author_id").alias("user_id"),
        render_utc(F.col("created_ts")).alias("created_at"), "created_ts",
        F.col("_post.text").alias("text"), F.col("_post.lang").alias("lang"),
        to_int(F.col("_post.public_metrics.like_count")).alias("likes"))
    if not v.isStreaming:
        # line_id leads the struct, so the minimum is the earliest delivery.
        first = F.min(F.struct(*[c for c in v.columns if c != "tweet_id"])).alias("_f")
        return v.groupBy("tweet_id").agg(first).select("tweet_id", "_f.*")
    keep_state_on_disk(v.sparkSession)
    ship_package(v.sparkSession)
    return v.repartition("tweet_id").mapInArrow(_earliest, v.schema).dropDuplicates(["tweet_id"])


def write_first_deliveries(first: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the first deliveries to Parquet under ``path``."""
    return (first.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
