"""Physical plans have the shape the engine relies on at scale."""

import io
from contextlib import redirect_stdout

from postlake.operators.bands import influence_bands, sentiment_bands
from postlake.plans import facts, jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_time_range_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.posts_in_time_range(spark, sf_small).select("tweet_id"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan
    assert "ReadSchema: struct<created_at:string,tweet_id:string>" in plan


def test_scoring_stays_in_the_jvm(spark, sf_small):
    plan = _plan(jobs.hourly_activity(spark, sf_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan


def test_band_joins_broadcast_the_bands_only(spark, sf_small):
    scored = facts.scored_posts(jobs.landing(spark, sf_small), *jobs._lex(spark, sf_small))
    plan = _plan(facts.sentiment_by_influence(scored))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan


def test_time_ids_do_not_use_a_single_partition(spark, sf_small):
    from postlake.operators.dimensions import time_dimension

    # The only window runs over the per-partition counts (one row per partition).
    plan = _plan(time_dimension(jobs.landing(spark, sf_small)))
    assert "row_number()" not in plan and plan.count("Window ") == 1


def test_planning_a_scored_report_starts_no_shuffle(spark, sf_small):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "building a report")
    jobs.hourly_activity_corrected(spark, sf_small)
    stages = [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("planning")]
    spark.sparkContext._jsc.clearJobGroup()
    assert set(stages) <= {1}


def test_dedupe_aggregates_partially_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.dedupe_landing(spark, sf_small))
    head = plan.split("== Physical Plan ==")[1].split("\n\n")[0]
    assert head.count("Aggregate") >= 2 and "Exchange" in head


def test_band_join_takes_any_number_of_bands(spark):
    from postlake.operators.bands import sentiment_band_join
    fine = spark.range(5000).selectExpr(
        "CAST(id AS STRING) AS sentiment_category", "CAST(id / 5000 AS FLOAT) AS sentiment_score_Min",
        "CAST((id + 0.5) / 5000 AS FLOAT) AS sentiment_score_Max")
    posts = spark.createDataFrame([(0.20005,)], "sentiment_score float")
    assert [r.sentiment_category for r in sentiment_band_join(posts, fine).collect()] == ["1000"]


def test_partitioned_writes_rebalance_by_partition_columns(spark):
    from postlake.sources.warehouse import rebalanced
    df = spark.range(10).selectExpr("id", "id % 3 AS hour")
    assert "REBALANCE_PARTITIONS_BY_COL" in _plan(rebalanced(df, ["hour"]))


def test_as_written_reports_group_the_posts_once(spark):
    """A post delivered in two hours counts in both, and one without an id only in the totals."""
    rows = [("1", "ann", 5, 9, 0.2), ("1", "ann", 6, 1, 0.2), ("2", "ann", 5, None, None), (None, "ann", 5, 3, 0.7),
            (None, "bob", 5, 3, 0.7), ("3", None, None, 4, 0.1)]
    scored = spark.createDataFrame(rows, "tweet_id string, user_id string, hour int, likes int, sentiment_score float") \
        .selectExpr("*", "2025 AS year", "3 AS month", "4 AS day", "500 AS user_followers_count")
    hourly = facts.hourly_activity(scored)
    found = sorted(hourly.select("hour", "tweet_count", "total_likes", "unique_users_count").collect(), key=str)
    assert [tuple(r) for r in found] == [(5, 2, 10, 1), (6, 1, 10, 1), (None, 1, 4, 0)]
    assert hourly._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 3

    counts = facts.banded_counts(scored, scored, "as_written", sentiment_bands(spark), influence_bands(spark))
    for given in (None, counts):
        by_tier = facts.sentiment_by_influence(scored, counts=given).collect()
        assert [(r.sentiment_category, r.tweet_count) for r in by_tier] == [("Neutral", 8), ("Positive", 5)]
        by_user = facts.user_sentiment(scored, counts=given).collect()
        assert [(r.user_id, r.sentiment_category, r.tweet_count) for r in by_user] == [("ann", "Neutral", 8)]
