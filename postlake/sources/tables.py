"""Locating the input tables of a dataset directory.

A dataset directory holds one Parquet table per name, either as a single
file ``<name>.parquet`` or as a directory ``<name>`` / ``<name>.parquet``
(possibly partitioned).  Column types are those stored in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.session import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str:
    for cand in (f"{name}.parquet", name):
        path = f"{root.rstrip('/')}/{cand}"
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"no table {name!r} under {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset at ``root``."""
    return spark.read.parquet(table_path(spark, root, name))
