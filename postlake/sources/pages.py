"""Archived search-response pages: flattening, JSON-line export, landing
backfill, conversation sizes and refetch detection.

A page row holds its posts in ``data`` and the authors and places it
references in ``includes``.  Authors and places are looked up inside the
same row with higher-order array functions, so flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.timeparse import hour_parts, parse_iso_utc, render_utc
from postlake.schemas import SEARCH_PAGE
from postlake.session import first_data_file


def _is_json(name: str | None) -> bool:
    return bool(name) and name.removesuffix(".gz").endswith((".json", ".jsonl"))


def read_pages(spark, path: str, streaming: bool = False, files_per_trigger: int = 4) -> DataFrame:
    """Read pages (Parquet or JSON lines) with the fixed nested schema.  ``path`` is
    a file or folder on any storage; its data files tell the format."""
    fmt = "json" if _is_json(path) or _is_json(first_data_file(spark, path)) else "parquet"
    if streaming:
        from postlake.streaming.ingest import stream_path
        return (spark.readStream.schema(SEARCH_PAGE).option("maxFilesPerTrigger", files_per_trigger)
                .format(fmt).load(stream_path(spark, path)))
    return spark.read.schema(SEARCH_PAGE).format(fmt).load(path)


def read_responses(spark, folder: str) -> DataFrame:
    """Read a folder of archived search responses, one JSON object to a file,
    on one line or many.  Fields that a response lacks are NULL."""
    return (spark.read.schema(SEARCH_PAGE).option("multiLine", True).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json*").json(folder))


def _first_match(arr: str, key: str, value) -> F.Column:
    return F.try_element_at(F.filter(F.col(arr), lambda x: x[key] == value), F.lit(1))


def posts_with_authors(pages: DataFrame) -> DataFrame:
    """One row per post element with its page_id, the first author of the
    page whose id is the post's author_id (posts without one are dropped),
    and the first matching place (or NULL)."""
    ex = pages.select("page_id", F.col("includes.users").alias("_users"),
                      F.col("includes.places").alias("_places"),
                      F.explode("data").alias("post"))
    ex = ex.withColumn("user", _first_match("_users", "id", F.col("post.author_id"))) \
        .withColumn("place", _first_match("_places", "id", F.col("post.geo.place_id")))
    return ex.where(F.col("user").isNotNull()).drop("_users", "_places")


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    """Flat rows: page_id, post fields, author fields, place fields."""
    p = posts_with_authors(pages)
    return p.select(
        "page_id", F.col("post.id").alias("tweet_id"), F.col("post.author_id").alias("author_id"),
        F.col("post.created_at").alias("created_at"), F.col("post.text").alias("text"),
        F.col("post.lang").alias("lang"), F.col("post.conversation_id").alias("conversation_id"),
        F.col("post.public_metrics.like_count").alias("like_count"),
        F.col("post.public_metrics.retweet_count").alias("retweet_count"),
        F.col("post.public_metrics.impression_count").alias("impression_count"),
        F.col("user.username").alias("username"), F.col("user.name").alias("name"),
        F.col("user.location").alias("location"), F.col("user.verified").alias("verified"),
        F.col("user.public_metrics.followers_count").alias("followers_count"),
        F.col("place.country_code").alias("country_code"), F.col("place.country").alias("country"),
        F.col("place.full_name").alias("place_full_name"))


def post_json_lines(pages: DataFrame) -> DataFrame:
    """page_id, tweet_id and value: each post as one JSON object with its
    author embedded as ``user`` and its place (when matched) as ``place``."""
    p = posts_with_authors(pages)
    obj = F.struct(*[F.col(f"post.{c}").alias(c) for c in
                     ["id", "author_id", "created_at", "text", "lang", "conversation_id",
                      "source", "geo", "public_metrics"]],
                   F.col("user"), F.col("place"))
    return p.select("page_id", F.col("post.id").alias("tweet_id"), F.to_json(obj).alias("value"))


def pages_to_landing(pages: DataFrame) -> DataFrame:
    """Flattened page posts in the landing layout, times converted to UTC."""
    f = flatten_search_pages(pages)
    ts = parse_iso_utc(F.col("created_at"))
    return f.withColumn("_ts", ts).select(
        render_utc(F.col("_ts")).alias("created_at"), "text",
        F.col("like_count").alias("likes"), "retweet_count", "impression_count",
        "tweet_id", F.col("author_id").alias("user_id"),
        F.col("followers_count").alias("user_followers_count"),
        F.col("username").alias("user_name"), F.col("name").alias("Full_UserName"),
        F.col("location").alias("user_location"), F.col("verified").alias("user_verified"),
        "country_code", "lang", F.col("country").alias("country_name"),
        F.col("place_full_name").alias("city"), *hour_parts(F.col("_ts")))


def conversation_activity(pages: DataFrame) -> DataFrame:
    """Per conversation: distinct posts (each from the first page holding
    it), distinct authors, and whether the opening post was seen."""
    ex = pages.select("page_id", F.explode("data").alias("post")) \
        .where(F.col("post.id").isNotNull())
    first = ex.groupBy(F.col("post.id").alias("id")).agg(
        F.min(F.struct("page_id", F.col("post.conversation_id").alias("conversation_id"),
                       F.col("post.author_id").alias("author_id"))).alias("_p"))
    posts = first.select("id", "_p.conversation_id", "_p.author_id") \
        .where(F.col("conversation_id").isNotNull())
    return posts.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("authors"),
        F.max(F.col("id") == F.col("conversation_id")).alias("has_root"))


def page_refetch_report(pages: DataFrame) -> DataFrame:
    """Groups of pages with identical content (same ordered post ids and the
    same next_token): first and last page_id, fetches, posts per page."""
    keyed = pages.where(F.col("data").isNotNull()).select(
        "page_id", F.transform("data", lambda d: d["id"]).alias("_ids"),
        F.col("meta.next_token").alias("_tok"), F.size("data").alias("posts"))
    return keyed.groupBy("_ids", "_tok").agg(
        F.min("page_id").alias("first_page_id"), F.max("page_id").alias("last_page_id"),
        F.count(F.lit(1)).alias("fetches"), F.first("posts").alias("posts")) \
        .select("first_page_id", "last_page_id", "fetches", F.col("posts").cast("int"))
