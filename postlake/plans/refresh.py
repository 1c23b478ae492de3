"""Keeping the corrected warehouse up to date with new deliveries.

A build stores the scored posts by hour and a row for each author beside the
published tables.  New deliveries are held against these posts.  Those that change a
post, or bring a new one, name the hours and authors whose results may differ, and
only these are computed again.  Scores of all other posts are read, never made anew.

Posts are stored last.  If a run breaks off before that, the next one finds the same
changes and repeats the work, so no published table can stay behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.timeparse import within_hours
from postlake.operators import dimensions as dims
from postlake.operators.bands import CORRECTED
from postlake.operators.posts import PROFILE_COLUMNS, author_rows, dedupe_landing
from postlake.operators.sentiment import score_sentiment
from postlake.plans import facts
from postlake.schemas import HOUR_PARTS
from postlake.session import Staged
from postlake.sources import warehouse as wh


def store_state(scored: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store what later refreshes start from, and return it as stored: the scored,
    deduplicated posts by hour and the authors."""
    spark = scored.sparkSession
    wh.overwrite_all(scored, f"{root}/state/posts")
    posts = wh.read_partitioned(spark, f"{root}/state/posts", scored.schema).select(*scored.columns)
    authors = author_rows(posts)
    wh.overwrite_all(authors, f"{root}/state/authors", partition_by=None)
    return posts, spark.read.schema(authors.schema).parquet(f"{root}/state/authors")


def changed_posts(stored: DataFrame, deliveries: DataFrame, staged: Staged) -> tuple[DataFrame, DataFrame]:
    """Posts that ``deliveries`` bring or change, as they are now and (if stored
    before) as they were.  A delivery that loses to the stored one changes nothing.

    Ids alone tell which stored posts are delivered again.  These are few as a rule, and
    Spark then picks them out without moving the texts of all stored posts."""
    columns = [c for c in stored.columns if c != "sentiment_score"]
    fresh = staged.put(dedupe_landing(deliveries).select(*columns))
    again = staged.put(stored.select("tweet_id").join(fresh.select("tweet_id"), "tweet_id", "left_semi"))
    known = staged.put(stored.join(again, "tweet_id", "left_semi").select(*stored.columns))
    best = dedupe_landing(known.select(*columns).union(fresh)).select(*columns)
    now = staged.put(best.join(known.select("tweet_id", F.struct(*columns).alias("was")), "tweet_id", "left")
                     .where(~F.struct(*columns).eqNullSafe(F.col("was"))).select(*columns))
    return now, staged.put(known.join(now.select("tweet_id"), "tweet_id", "left_semi").select(*stored.columns))


def refresh_warehouse(spark: SparkSession, deliveries: DataFrame, lexicon: DataFrame, function_words: DataFrame,
                      root: str, db: str) -> int:
    """Bring the corrected warehouse under ``root`` and in ``db`` up to date, and
    return the number of posts that changed.

    Every table is then what a full build over all deliveries so far gives.  New
    deliveries may repeat, correct or predate earlier ones.  Delivering the same rows again
    changes nothing.  The time dimension numbers all posts in order, so its numbers are
    assigned anew, from ids and times alone."""
    staged = Staged(spark, "refresh")
    stored = spark.read.parquet(f"{root}/state/posts")
    now, before = changed_posts(stored, deliveries, staged)
    n_changed = now.count()
    if not n_changed:
        return 0
    now = staged.put(score_sentiment(now, lexicon, function_words).select(*stored.columns))
    hours = within_hours(now.select(*HOUR_PARTS).union(before.select(*HOUR_PARTS)))
    touched = staged.put(now.select("user_id").union(before.select("user_id")).where("user_id IS NOT NULL").distinct())
    # Of the changed posts only those in ``before`` are stored, so new ones need not be looked up.
    others = stored.where(hours).join(before.select("tweet_id"), "tweet_id", "left_anti").select(*stored.columns)
    by_hour = staged.new_path()
    wh.overwrite_all(others.union(now), by_hour)
    in_hours = wh.read_partitioned(spark, by_hour, stored.schema).select(*stored.columns)
    posts = stored.where(~hours).select(*stored.columns).union(in_hours)
    of_authors = staged.put(posts.join(touched, "user_id", "left_semi").select(
        "tweet_id", "created_at", "user_id", *PROFILE_COLUMNS, "sentiment_score", *HOUR_PARTS))
    latest = staged.put(author_rows(of_authors))

    def published(name: str) -> DataFrame:
        return spark.table(f"`{db}`.`{name}`")

    def publish(name: str, table: DataFrame) -> None:
        wh.publish(table, f"`{db}`.`{name}`")

    def update(name: str, new: DataFrame, by_author: bool = False) -> DataFrame:
        """Publish a table that is made in part from its own old rows."""
        table = staged.put(corrected(published(name), new, by_author))
        publish(name, table)
        return table

    def corrected(old: DataFrame, new: DataFrame, by_author: bool = False) -> DataFrame:
        """Old results of untouched hours or authors, and new ones of the others."""
        kept = old.join(touched, "user_id", "left_anti") if by_author else old.where(~hours)
        return kept.select(*new.columns).union(new)

    sentiments, tiers = published("sentiment_dimension"), published("influential_categories_raw")
    authors = staged.put(corrected(spark.read.parquet(f"{root}/state/authors"), latest, by_author=True))

    spread = update("hashtag_spread_fact_processed", facts.hashtag_spread(in_hours, CORRECTED, deduplicated=True))
    publish("hashtag_count_df_processed", facts.hashtag_totals(spread))
    update("tweet_count_fact_processed", facts.hourly_activity(in_hours, CORRECTED))
    publish("sentiment_analysis_fact_processed", facts.sentiment_distribution(posts, CORRECTED, sentiments))
    by_user = update("user_sentiment_category_processed",
                     facts.user_sentiment(of_authors, CORRECTED, sentiments, tiers, authors=latest), by_author=True)
    publish("tweet_count_by_category_processed", facts.tier_totals(by_user))
    publish("influential_users_fact_processed", facts.author_tiers(authors, CORRECTED, tiers))
    publish("top_10_inf_fact_processed", facts.top_authors(authors.withColumnRenamed("posts", "tweet_count")))
    publish("geographic_location_fact_processed", facts.author_locations(authors))

    wh.overwrite_all(dims.time_dimension(posts), f"{root}/dims/time_dim_raw")
    wh.overwrite_all(authors.drop("posts"), f"{root}/dims/users_raw")
    # The posts and both tables by hour have the same hours, and only a post that left can empty one.
    emptied = before.select(*HOUR_PARTS).distinct().subtract(in_hours.select(*HOUR_PARTS).distinct()).collect()

    def replace(table: DataFrame, path: str) -> None:
        wh.replace_partitions(table, f"{root}/{path}", hours, clustered=True, emptied=emptied)

    replace(dims.text_dimension(in_hours), "dims/tweet_text_raw")
    replace(dims.geo_dimension(in_hours), "dims/geographic_location_raw")
    for name in ("time_dim_raw", "users_raw", "tweet_text_raw", "geographic_location_raw"):
        wh.recover_partitions(spark, f"{db}.{name}")
    wh.overwrite_all(authors, f"{root}/state/authors", partition_by=None)
    replace(in_hours, "state/posts")
    return n_changed
