"""Reports on accounts: whom hashtags spread from, which posting looks
automated, and where authors are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import clean_text, collapse_whitespace, hashtags, link_hosts, mentions
from postlake.functions.timeparse import created_at_ntz
from postlake.operators.ordered import previous_row
from postlake.operators.posts import latest_profiles


def hashtag_spreaders(posts: DataFrame) -> DataFrame:
    """Accounts that others mention when they take up a hashtag which the account
    had used before: handle, adoptions, hashtags.

    An account takes up a tag with its first post that carries it.  Take-ups that
    mention one account in the same moment are counted before they meet that
    account's own take-up, so a busy pair of account and tag sends at most one row
    for each moment."""
    used = (posts.where("user_name IS NOT NULL AND created_at IS NOT NULL").withColumn("mentioned", mentions("text"))
            .select(F.lower("user_name").alias("account"), F.explode(hashtags("text")).alias("tag"),
                    F.struct("created_at", "tweet_id", "mentioned").alias("post")))
    first = used.groupBy("account", "tag").agg(F.min("post").alias("post"))
    credited = (first.select("account", "tag", F.explode("post.mentioned").alias("handle"),
                             F.col("post.created_at").alias("at")).where("account <> handle")
                .groupBy("handle", "tag", "at").agg(F.count(F.lit(1)).alias("n")))
    own = first.select(F.col("account").alias("handle"), "tag", F.col("post.created_at").alias("since"))
    return (credited.join(own, ["handle", "tag"]).where("since < at").groupBy("handle")
            .agg(F.sum("n").alias("adoptions"), F.count_distinct("tag").alias("hashtags")))


def automation_signals(posts: DataFrame) -> DataFrame:
    """How machine-like each author posts: posts, hours_of_day, repeated_posts,
    link_posts, mean_gap_seconds and gap_stddev_seconds.

    Equal texts of an author are counted as one row each, and gaps are found in
    minute chunks and reduced to moments where they are found, so no
    author's posts have to fit one task."""
    timed = posts.where("user_id IS NOT NULL AND created_at IS NOT NULL").select(
        "user_id", "tweet_id", "text", "created_at", created_at_ntz("created_at").alias("at"))
    normal = F.lower(clean_text("text", corrected=True))
    texts = timed.groupBy("user_id", F.when(normal != "", F.sha2(normal, 256)).alias("form")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_or(F.expr("shiftleft(1, hour(at))")).alias("hours"),
        F.count(F.when(F.size(link_hosts("text")) > 0, F.lit(1))).alias("links"))
    again = F.when(F.col("form").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    counts = texts.groupBy("user_id").agg(
        F.sum("n").alias("posts"), F.bit_count(F.bit_or("hours")).alias("hours_of_day"),
        F.sum(again).alias("repeated_posts"), F.sum("links").alias("link_posts"))
    minute = F.substring("created_at", 1, 16)
    pairs = previous_row(timed.select("user_id", "created_at", "tweet_id", "at"), "user_id",
                         ["created_at", "tweet_id"], minute, "at", "before")
    gap = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("at")) / 1e6
    gaps = pairs.groupBy("user_id").agg(F.avg(gap).alias("mean_gap_seconds"),
                                        F.stddev_pop(gap).alias("gap_stddev_seconds"))
    return counts.join(gaps, "user_id").select(
        "user_id", "posts", F.col("hours_of_day").cast("int"), "repeated_posts", "link_posts",
        "mean_gap_seconds", "gap_stddev_seconds")


def _place_name(text) -> F.Column:
    return F.trim(collapse_whitespace(F.lower(text)))


def place_names(posts: DataFrame) -> DataFrame:
    """Names that stand for one country only, learned from the places attached
    to posts: place, country_code."""
    names = F.array("country_name", "city", F.substring_index("city", ",", 1))
    return (posts.where("country_code IS NOT NULL").select("country_code", F.explode(names).alias("place"))
            .distinct().select("country_code", _place_name(F.col("place")).alias("place")).where("place <> ''")
            .groupBy("place").agg(F.min("country_code").alias("country_code"), F.max("country_code").alias("_last"))
            .where(F.col("country_code") == F.col("_last")).drop("_last"))


def author_countries(posts: DataFrame) -> DataFrame:
    """The country of each author: user_id, posts, country_code, basis.

    Most posts with a place decide ('place').  Authors without any are placed by the
    location in their latest profile, if it is a known place name ('profile')."""
    per_country = posts.where("user_id IS NOT NULL").groupBy("user_id", "country_code").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.when(F.col("country_code").isNotNull(), F.struct(-F.col("n"), "country_code")))
    authors = per_country.groupBy("user_id").agg(F.sum("n").alias("posts"), most["country_code"].alias("placed"))
    profiles = latest_profiles(posts).select("user_id", _place_name(F.col("user_location")).alias("place"))
    named = profiles.join(place_names(posts).withColumnRenamed("country_code", "named"), "place").select("user_id", "named")
    return authors.join(named, "user_id", "left").select(
        "user_id", "posts", F.coalesce("placed", "named").alias("country_code"),
        F.when(F.col("placed").isNotNull(), "place").when(F.col("named").isNotNull(), "profile").alias("basis"))
