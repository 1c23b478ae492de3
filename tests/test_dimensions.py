"""Dimension tables: stored by hour, one row per landing row."""

import pytest
from pyspark.sql import functions as F

from postlake.plans import jobs
from tests.compare import duck, rows_of


def test_time_dimension_numbers_rows_in_creation_order(spark, odd_dir):
    df = jobs.time_dimension(spark, odd_dir)
    got = rows_of(df.select("tweet_id", "created_at", "year", "month", "day", "hour"))
    _, want = duck(odd_dir, "SELECT tweet_id, created_at, year, month, day, hour FROM landing_posts")
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)
    # time_id is exactly 1..N and follows (created_at, tweet_id), NULLs first.
    ids = rows_of(df.select("time_id", "created_at", "tweet_id").orderBy("time_id"))
    assert [r[0] for r in ids] == list(range(1, len(ids) + 1))
    order = [((r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or "")) for r in ids]
    assert order == sorted(order)


def test_global_row_number_spans_partitions(spark):
    from postlake.operators.dimensions import global_row_number
    df = spark.range(0, 5000, 1, 7).select((F.col("id") % 97).alias("k"), "id")
    out = global_row_number(df.repartition(5), [F.col("k"), F.col("id")], "n")
    rows = out.orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 5001))
    assert [(r.k, r.id) for r in rows] == sorted((r.k, r.id) for r in rows)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_time_dimension_keeps_every_row_of_a_larger_table(spark, data_root, coalesce):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, coalesce)
    try:
        land = jobs.landing(spark, f"{data_root}/sf0.1")
        r = jobs.time_dimension(spark, f"{data_root}/sf0.1").agg(
            F.count("*").alias("n"), F.countDistinct("time_id").alias("ids"), F.min("time_id").alias("lo"),
            F.max("time_id").alias("hi"), F.countDistinct("tweet_id", "created_at").alias("posts")).first()
        n = land.count()
        assert (r.n, r.ids, r.lo, r.hi) == (n, n, 1, n)
        assert r.posts == land.agg(F.countDistinct("tweet_id", "created_at")).first()[0]
    finally:
        spark.conf.unset(key)


def test_overwrite_keeps_other_hours(spark, odd_dir):
    from postlake.operators.dimensions import text_dimension
    from postlake.session import new_work_dir
    from postlake.sources import warehouse as wh
    land = jobs.landing(spark, odd_dir)
    path = new_work_dir(spark, "test-overwrite")
    wh.overwrite_partitions(text_dimension(land.where("day < 10")), path)
    wh.overwrite_partitions(text_dimension(land.where("day >= 10 OR day IS NULL")), path)
    wh.overwrite_partitions(text_dimension(land.where("day = 9")), path)
    back = wh.read_partitioned(spark, path, jobs.TEXT_DIM)
    assert back.count() == land.count()
