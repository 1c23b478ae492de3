"""A Parquet table with one partition per micro-batch.

A batch writes its own partition and reads nothing, so it costs what its own rows
cost.  If it is replayed after a failure, it overwrites that partition and counts
once.  Readers merge the rows of all batches with an ordinary aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.session import path_exists


class BatchTable:
    """The table under ``path``, which must belong to one stream checkpoint.

    ``merge`` turns the rows of several batches into fewer rows of the same columns.
    Merging merged rows again must give the same result as merging all rows
    at once, as it does for sums, minima and distinct rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """All rows, merged."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(self.path).drop("batch"))

    def compact(self, path: str) -> BatchTable:
        """Write the merged rows to a new table under ``path``, for a stream that has
        run for long.  The stream goes on with the new table once it is stopped and
        started again; its later batches have higher numbers."""
        smaller = BatchTable(self.spark, path, self.schema, self.merge)
        smaller.add(self.read(), -1)
        return smaller
