"""Ordered scans per key that do not put a whole key into one task.

Gaps-and-islands logic (profile versions, activity sessions) needs, for
every row, the previous row of the same key in time order, and a running
count of flagged rows.  A plain window partitioned by the key sorts all rows
of a key in one task, so one account with a third of all posts would stall
the job.  Here rows are split into chunks - the key plus a time bucket that
is monotone in the order - and windows run per chunk.  What crosses chunk
boundaries is carried by a per-chunk summary with one row per (key, chunk):
the last row of the previous chunk and the running total before the chunk.
That summary grows with the number of time buckets, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, key: str, order: list[str], chunk: Column,
                 value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in
    ``order`` (NULL for the first row).  ``chunk`` must not decrease along
    ``order`` within a key; the result carries ``_chunk``.

    A chunk's last row is picked from the same sorted chunks, so that Spark can
    shuffle the rows once for both."""
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    last = (d.withColumn("_more", F.lead(F.lit(True)).over(w)).where(F.col("_more").isNull())
            .select(key, "_chunk", F.col(value).alias("_last")))
    d = d.withColumn(out, F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    wc = Window.partitionBy(key).orderBy("_chunk")
    carried = last.select(key, "_chunk", F.lag("_last").over(wc).alias("_carried"))
    return (d.join(carried, [key, "_chunk"], "left")
            .withColumn(out, F.when(F.col("_rn") == 1, F.col("_carried")).otherwise(F.col(out)))
            .drop("_rn", "_carried"))


def running_sum(df: DataFrame, key: str, order: list[str], flag: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``flag`` over the rows of ``key`` up to and
    including this one in ``order``.  ``df`` must carry ``_chunk``."""
    w = Window.partitionBy(key, "_chunk").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn("_local", F.sum(flag).over(w))
    per_chunk = df.groupBy(key, "_chunk").agg(F.sum(flag).alias("_n"))
    wc = Window.partitionBy(key).orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(key, "_chunk", F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_off"))
    return (d.join(offsets, [key, "_chunk"])
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_local", "_off"))
