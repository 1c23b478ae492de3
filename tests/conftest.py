"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1 (and
the small ``odd`` copy with NULLs and repeated keys)."""

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.master("local[8]").appName("postlake-tests")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        root = tempfile.mkdtemp(prefix="postlake-test-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    yield spark


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
