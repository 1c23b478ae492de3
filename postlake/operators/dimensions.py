"""Dimension tables modelled from landing rows, and post enrichment.

Each dimension is a projection of landing that keeps one row per landing
row; storing them by hour is done by :mod:`postlake.sources.warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import clean_text, first_hashtag, hashtags
from postlake.operators.bands import AS_WRITTEN, check_mode
from postlake.operators.posts import dedupe_landing
from postlake.operators.sentiment import score_sentiment
from postlake.schemas import HOUR_PARTS
from postlake.session import Staged


def text_dimension(landing: DataFrame) -> DataFrame:
    """user_id, tweet_id, likes, text, lang and the hour parts."""
    return landing.select("user_id", "tweet_id", "likes", "text", "lang", *HOUR_PARTS)


def user_dimension(landing: DataFrame) -> DataFrame:
    """The author profile of every landing row (one row per landing row)."""
    return landing.select("user_id", F.col("full_username").alias("Full_UserName"),
                          "user_name", "user_location", "user_followers_count",
                          "user_verified", *HOUR_PARTS)


def geo_dimension(landing: DataFrame) -> DataFrame:
    """The place attached to each landing row."""
    return landing.select("tweet_id", "country_code", "country_name", "city", *HOUR_PARTS)


def global_row_number(df: DataFrame, order: list, out: str = "row_no") -> DataFrame:
    """Number all rows 1..N in ``order`` without funnelling them into one task.

    A global sort range-partitions the rows; within each sorted partition
    ``monotonically_increasing_id`` is the partition id in the upper bits
    and the row's position in the lower 33 bits.  The sorted rows are stored
    once, because a second run of the sort may cut the ranges elsewhere.  The
    stored rows give each partition's count and so its offset (one row per
    partition, so its size is bounded by the partition count).  Rows equal in
    every key take consecutive numbers in any order.  So the stretch of input
    that a row comes from is the last sort key, and many equal rows, such as
    those that could not be parsed, are sorted by many tasks.
    """
    stretch = F.shiftright(F.monotonically_increasing_id(), 14)
    rows = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    placed = Staged(df.sparkSession, "numbered").put(
        df.withColumn("_stretch", stretch).orderBy(*order, "_stretch")
        .select(rows, F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    local = F.col("place") - F.shiftleft("part", 33)
    return (placed.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("row.*", (F.col("offset") + local + 1).alias(out)))


def time_dimension(landing: DataFrame) -> DataFrame:
    """tweet_id, time_id, created_at and the hour parts; time_id numbers all
    rows 1..N by created_at then tweet_id (text order, NULLs first)."""
    base = landing.select("tweet_id", "created_at", *HOUR_PARTS)
    numbered = global_row_number(
        base, [F.col("created_at").asc_nulls_first(), F.col("tweet_id").asc_nulls_first()],
        out="_time_id")
    return numbered.select("tweet_id", F.col("_time_id").cast("int").alias("time_id"),
                           "created_at", *HOUR_PARTS)


def enrich_posts(landing: DataFrame, lexicon: DataFrame, function_words: DataFrame,
                 mode: str = AS_WRITTEN) -> DataFrame:
    """Text dimension with sentiment_score, hashtags and cleaned text.

    As written: every landing row, the first ASCII hashtag with case kept,
    links and mentions stripped the simple way.  Corrected: deduplicated
    posts, every distinct lower-cased tag joined by ',' in order of first
    appearance, and cleaning that spares e-mail addresses and trims.  The
    score is always computed on the original text.
    """
    check_mode(mode)
    corrected = mode != AS_WRITTEN
    base = dedupe_landing(landing) if corrected else landing
    scored = score_sentiment(text_dimension(base), lexicon, function_words)
    tags = F.array_join(hashtags("text"), ",") if corrected else first_hashtag("text")
    return scored.select("user_id", "tweet_id", "likes",
                         clean_text("text", corrected).alias("text"), "lang",
                         "sentiment_score", tags.alias("hashtags"), *HOUR_PARTS)
