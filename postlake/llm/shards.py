"""Cutting a dataset into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import Staged


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Give every row a shard, so that shards are runs of the rows in the order of
    their ids and their byte sizes differ by less than one row.

    A row's size is the UTF-8 length of its text (NULL: none) plus one.  Sizes are
    sorted by id (NULL first; rows with equal ids by checksum and size), so neither files nor
    the number of cores decide where a row goes.  The totals of the sorted
    partitions (one row for each) give every partition its start in the global
    byte order, and a running sum inside the partition does the rest: a row
    belongs to the shard in whose equal stretch of bytes its middle lies.  Only
    sizes are shuffled, never texts.

    Returns the id column, ``size``, ``text_crc32`` (NULL text: that of no
    bytes), ``shard`` and ``slot`` (place in the shard, from 0)."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sizes = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = Staged(docs.sparkSession, "shards").put(
        sizes.orderBy(id_col, "text_crc32", "size").withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(part).agg(F.sum("size").alias("_bytes"))
    starts = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_start"),
                           F.sum("_bytes").over(Window.partitionBy()).alias("_all"))
    inside = Window.partitionBy("_part").orderBy("_place")
    end = F.col("_start") + F.sum("size").over(inside)
    placed = (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")  # a row per input partition
              .withColumn("_end", end)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  (F.col("_end") - F.col("size") / 2) * shards / F.col("_all"))).cast("int")))
    # A shard's rows are a run, so slots count on from the partition's first row of the shard.
    own = placed.groupBy("_part", "shard").agg(F.count(F.lit(1)).alias("_n"))
    first = own.select("_part", "shard", F.coalesce(F.sum("_n").over(
        Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_first"))
    number = F.row_number().over(Window.partitionBy("_part", "shard").orderBy("_place"))
    return (placed.join(F.broadcast(first), ["_part", "shard"])
            .select(id_col, "size", "text_crc32", "shard",
                    (F.col("_first") + number - 1).cast("long").alias("slot")))
