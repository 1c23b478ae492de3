"""A refreshed warehouse against a full build over the same deliveries."""

import pytest
from pyspark.sql import functions as F

from postlake.plans import ingest_jobs, jobs
from postlake.plans.refresh import changed_posts, refresh_warehouse
from postlake.schemas import FUNCTION_WORDS, LANDING, LEXICON
from postlake.session import Staged, new_work_dir
from postlake.sources.tables import read_table
from tests.compare import rows_of


def tables(spark, data_dir):
    return read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "function_words")


def contents(spark, db):
    return {t.name: sorted(rows_of(spark.table(f"{db}.{t.name}")), key=str) for t in spark.catalog.listTables(db)}


def two_days(spark, data_dir):
    return jobs.landing(spark, data_dir).where("day IN (4, 5) OR day IS NULL")


def build(spark, landing, words, db):
    root = new_work_dir(spark, db)
    ingest_jobs.build_warehouse_tables(spark, landing, *words, root, db, "corrected")
    return root


@pytest.mark.parametrize("which,split", [("odd_dir", "coalesce(impression_count % 10, 0) = 0"),
                                         ("sf_small", "day = 5 AND hour < 4 OR day IS NULL")])
def test_refresh_equals_full_build(spark, request, which, split):
    data_dir = request.getfixturevalue(which)
    words, landing, new = tables(spark, data_dir), two_days(spark, data_dir), F.coalesce(F.expr(split), F.lit(False))
    root = build(spark, landing.where(~new), words, "wh_refreshed")
    assert refresh_warehouse(spark, landing.where(new), *words, root, "wh_refreshed") > 0
    build(spark, landing, words, "wh_full")
    got, want = contents(spark, "wh_refreshed"), contents(spark, "wh_full")
    assert len(want) == 15 and got.keys() == want.keys()
    for name in want:
        assert got[name] == want[name], name
    assert refresh_warehouse(spark, landing.where(new), *words, root, "wh_refreshed") == 0


def test_untouched_posts_keep_scores_and_files(spark, sf_small):
    words, landing = tables(spark, sf_small), two_days(spark, sf_small)
    root = build(spark, landing, words, "wh_kept")
    posts = spark.read.parquet(f"{root}/state/posts")
    one = posts.where("sentiment_score > 0 AND year IS NOT NULL AND impression_count IS NOT NULL").orderBy("tweet_id").first()
    before, files = dict(posts.select("tweet_id", "sentiment_score").collect()), set(posts.inputFiles())
    # The same post with more impressions, now created in an hour that held no post.
    again = landing.where(F.col("tweet_id") == one.tweet_id).limit(1).withColumns(
        {"impression_count": F.lit(2_000_000_000), "year": F.lit(2031)})
    # Without any words every score made now would be zero.
    assert refresh_warehouse(spark, again, words[0].limit(0), words[1], root, "wh_kept") == 1
    posts = spark.read.parquet(f"{root}/state/posts")
    after = dict(posts.select("tweet_id", "sentiment_score").collect())
    assert after.pop(one.tweet_id) == 0 and before.pop(one.tweet_id) > 0
    assert after == before
    assert len(files - set(posts.inputFiles())) <= 2


def test_emptied_hours_hold_nothing(spark):
    root = build_dir = new_work_dir(spark, "emptied") + "/t"
    from postlake.functions.timeparse import within_hours
    from postlake.sources import warehouse as wh

    rows = [("a", 2025, 1, 1, 1), ("b", 2025, 1, 1, 2), ("c", None, None, None, None)]
    df = spark.createDataFrame(rows, "x string, year int, month int, day int, hour int")
    wh.overwrite_all(df, build_dir)
    wh.replace_partitions(df.where("x = 'z'"), root, within_hours(df.where("x <> 'b'")))
    assert [r.x for r in spark.read.schema(df.schema).parquet(root).collect()] == ["b"]


def test_build_writes_texts_once(spark, monkeypatch):
    """Texts are most of a post.  A corrected build stores them with the scored posts and in
    the text dimension; no intermediate result holds them."""
    rows = [("2025-03-04 05:00:00", text, 1, 0, seen, post, user, 5000, user, user, "here", False, None, "en", None, None,
             2025, 3, 4, 5) for post, user, seen, text in
            [("1", "ann", 1, "good"), ("1", "ann", 2, "not good"), ("2", "ann", 1, "very good #tag"), ("3", "bob", 1, "plain")]]
    lexicon = spark.createDataFrame([("good", "polarity", 0.5), ("very", "intensifier", 1.5), ("not", "negator", -1.0)], LEXICON)
    words = lexicon, spark.createDataFrame([("the", "en")], FUNCTION_WORDS)
    staged, put = [], Staged.put
    monkeypatch.setattr(Staged, "put", lambda self, df: staged.append(df.columns) or put(self, df))
    build(spark, spark.createDataFrame(rows, LANDING), words, "wh_once")
    assert staged and not [columns for columns in staged if "text" in columns]
    found = spark.table("wh_once.user_sentiment_category_processed").select("user_id", "sentiment_category", "tweet_count")
    assert sorted(map(tuple, found.collect())) == [("ann", "Negative", 1), ("ann", "Positive", 1), ("bob", "Neutral", 1)]


def test_stored_texts_are_not_moved_to_find_the_posts_delivered_again(spark, monkeypatch):
    """One stored post comes again among many new ones.  The new ones are too many for a
    broadcast; still, no join may sort and shuffle the whole stored posts."""
    def posts(first, last, seen):
        return spark.range(first, last).selectExpr(
            "'2025-03-04 05:00:00' AS created_at", "sha2(string(id), 256) AS text", "1 AS likes", "0 AS retweet_count",
            f"{seen} AS impression_count", "md5(string(id)) AS tweet_id", "string(id % 7) AS user_id",
            *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in LANDING.fields[7:-4]],
            "2025 AS year", "3 AS month", "4 AS day", "5 AS hour").select(LANDING.fieldNames())

    path = new_work_dir(spark, "stored-posts")
    posts(0, 3000, 1).withColumn("sentiment_score", F.lit(0.5).cast("float")).write.mode("overwrite").parquet(path)
    plans, put = [], Staged.put
    monkeypatch.setattr(Staged, "put", lambda self, df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or put(self, df))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "4k", "spark.sql.maxMetadataStringLength": "1000"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        now, before = changed_posts(spark.read.parquet(path), posts(2999, 6000, 2), Staged(spark, "changes"))
        assert now.count() == 3001 and [r.impression_count for r in before.collect()] == [1]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    of_texts = [p for p in plans if path in p and "text#" in p]
    assert of_texts and not [p for p in of_texts if "SortMergeJoin" in p]
