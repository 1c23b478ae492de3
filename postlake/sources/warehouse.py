"""Storage steps: namespaces, typed external tables over hour-partitioned
Parquet, partition registration, hour-partition overwrites and publishing
report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schemas import HOUR_PARTS


def rebalanced(df: DataFrame, parts: list[str]) -> DataFrame:
    """``df`` rebalanced by ``parts`` before a partitioned write: rows of one
    partition value meet in few tasks (few, large files), and adaptive
    execution splits a value that holds too many rows.  The hint takes
    columns; plain names would leave it unresolved and ignored."""
    return df.hint("rebalance", *[F.col(c) for c in parts])


def create_namespace(spark: SparkSession, db: str) -> None:
    """Create database ``db`` if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                   partition_by: list[str] | None = None) -> None:
    """Declare a typed Parquet table over ``path`` (harmless to repeat)."""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet"
              f"{part} LOCATION '{path}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition directories present under the table's path."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str] = HOUR_PARTS) -> None:
    """Append Parquet partitioned by hour.

    Rows are first rebalanced by the partition columns so each hour gets
    few, large files instead of one small file per task and hour; adaptive
    execution splits an hour that holds too many rows across tasks.
    """
    (rebalanced(df, partition_by).write.mode("append")
     .partitionBy(*partition_by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str] = HOUR_PARTS,
                         clustered: bool = False) -> None:
    """Replace only the hour partitions present in ``df``; other stored
    hours are untouched (dynamic partition overwrite by path).

    ``clustered`` says that ``df`` is read from files that each hold rows of one
    partition.  It then gives about as many files without being shuffled."""
    ((df if clustered else rebalanced(df, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _partition_folder(path: str, values: dict) -> str:
    return "/".join([path.rstrip("/"), *(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}"
                                         for c, v in values.items())])


def replace_partitions(df: DataFrame, path: str, touched: Column, partition_by: list[str] = HOUR_PARTS,
                       clustered: bool = False, emptied: list[Row] | None = None) -> None:
    """Put ``df`` in the place of all stored partitions that fulfil ``touched``, a
    condition on the partition columns; no other partition is written.

    ``df`` must not read from ``path``.  Partitions that ``df`` has no rows for are
    overwritten by an empty file, so nothing of their old rows stays behind.
    A caller that knows these partitions passes them as ``emptied``; otherwise they are
    found by reading both.  ``clustered`` is that of :func:`overwrite_partitions`."""
    spark = df.sparkSession
    if emptied is None:
        stored = spark.read.schema(df.schema).parquet(path).where(touched).select(*partition_by)
        emptied = stored.distinct().subtract(df.select(*partition_by).distinct()).collect()     # partition values only
    overwrite_partitions(df, path, partition_by, clustered)
    nothing = spark.createDataFrame([], df.drop(*partition_by).schema)
    for row in emptied:
        nothing.write.mode("overwrite").parquet(_partition_folder(path, row.asDict()))


def overwrite_all(df: DataFrame, path: str, partition_by: list[str] | None = HOUR_PARTS) -> None:
    """Replace the whole stored table (every partition)."""
    w = rebalanced(df, partition_by) if partition_by else df
    w = w.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read hour-partitioned Parquet back with its fixed schema."""
    return spark.read.schema(schema).parquet(path)


def publish(df: DataFrame, table: str) -> None:
    """Replace managed table ``table`` as a whole."""
    df.write.format("parquet").mode("overwrite").saveAsTable(table)
