"""What counts as a JSON post line, and the end of a time range."""

from pyspark.sql import functions as F

from postlake.operators.posts import time_range_filter


def test_range_end_with_a_fraction(spark):
    df = spark.createDataFrame([("2025-03-05 00:00:00.25",), ("2025-03-05 00:00:00.5",), ("2025-03-04 23:59:59",)],
                               "created_at string")
    df = df.select("created_at", *[F.lit(None).cast("int").alias(c) for c in ("year", "month", "day", "hour")])
    for prune in (False, True):
        got = time_range_filter(df, "2025-03-05 00:00:00", "2025-03-05 00:00:00.500000", prune).collect()
        assert [r.created_at for r in got] == ["2025-03-05 00:00:00.25"]
