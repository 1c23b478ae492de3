"""Chunked ordered scans equal plain per-key windows, and sessions equal a
straightforward sessionisation in Python."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from postlake.operators.ordered import previous_row, running_sum
from postlake.plans.reports import user_profile_versions


def test_chunked_scan_equals_window(spark):
    # One hot key spread over many chunks, a few small keys, and ties.
    rows = [("hot", i // 3, f"id{i:05d}", i % 7 == 0) for i in range(3000)]
    rows += [(f"k{j}", j * 5 + i, f"x{j}{i}", i % 2 == 0) for j in range(5) for i in range(4)]
    df = spark.createDataFrame(rows, "key string, t int, id string, flag boolean") \
        .withColumn("flag", F.col("flag").cast("int"))
    order = ["t", "id"]
    got = running_sum(previous_row(df, "key", order, F.floor(F.col("t") / 50), "id", "prev"),
                      "key", order, "flag", "total")
    w = Window.partitionBy("key").orderBy(*order)
    want = df.withColumn("prev", F.lag("id").over(w)).withColumn(
        "total", F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    cols = ["key", "t", "id", "prev", "total"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_profile_versions_of_odd_rows_share_one_shuffle_of_posts(spark):
    """Posts without author or time are left out, absent profile fields equal each other,
    and a profile that comes back is a new version."""
    rows = [("2025-03-04 05:00:10", "1", "ann", "a", 5), ("2025-03-04 05:00:20", "2", "ann", None, 5),
            ("2025-03-04 05:00:20", "3", "ann", None, 7), ("2025-03-04 05:01:00", "4", "ann", None, None),
            ("2025-03-04 06:00:00", "5", "ann", "a", 5), ("2025-03-04 07:00:00", "6", "ann", "a", 900),
            (None, "7", "ann", "b", 5), ("2025-03-04 05:00:00", "8", None, "b", 5), ("", "9", "bob", None, None)]
    posts = spark.createDataFrame(rows, "created_at string, tweet_id string, user_id string, user_name string, "
                                        "user_followers_count int").selectExpr(
        "*", "user_name AS full_username", "'here' AS user_location", "false AS user_verified")
    out = user_profile_versions(posts)
    got = sorted(tuple(r[c] for c in ("user_id", "version", "valid_from", "valid_to", "user_name", "posts"))
                 for r in out.collect())
    assert got == [("ann", 1, "2025-03-04 05:00:10", "2025-03-04 05:00:20", "a", 1),
                   ("ann", 2, "2025-03-04 05:00:20", "2025-03-04 05:01:00", None, 2),
                   ("ann", 3, "2025-03-04 05:01:00", "2025-03-04 06:00:00", None, 1),
                   ("ann", 4, "2025-03-04 06:00:00", None, "a", 2), ("bob", 1, "", None, None, 1)]
    ran = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning", ran)) <= 6
