"""Runnable jobs over a dataset directory.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (see :mod:`postlake.sources.tables`) and returns the
resulting DataFrame.  Jobs that store tables write under a fresh folder of
the session's checkpoint root and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.operators import dimensions as dims
from postlake.operators.bands import AS_WRITTEN, CORRECTED
from postlake.operators.posts import dedupe_landing as _dedupe
from postlake.operators.posts import latest_profiles, time_range_filter, topic_filter
from postlake.operators.sentiment import apply_custom_scorer as _custom
from postlake.operators.sentiment import detect_language as _detect
from postlake.operators.sentiment import register_sentiment_sql
from postlake.operators.sentiment import score_sentiment as _score
from postlake.plans import accounts, facts, reports, surges
from postlake.schemas import HOUR_PARTS
from postlake.session import new_work_dir
from postlake.sources import warehouse as wh
from postlake.sources.tables import read_table
from postlake.functions.text import clean_text, hashtags


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_posts")


def _lex(spark, data_dir):
    return read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "function_words")


def _scored(spark, data_dir, mode):
    lex, fw = _lex(spark, data_dir)
    return facts.scored_posts(landing(spark, data_dir), lex, fw, mode)


# ------------------------------------------------------------ base operators


def dedupe_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: its freshest delivery."""
    return _dedupe(landing(spark, data_dir))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """tweet_id, lang, sentiment_score of every landing row; the scorer is
    also registered as the SQL function ``score_sentiment(text, lang)``."""
    lex, fw = _lex(spark, data_dir)
    register_sentiment_sql(spark, lex, fw)
    return _score(landing(spark, data_dir), lex, fw).select("tweet_id", "lang", "sentiment_score")


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """tweet_id, lang as given, detected_lang from function words."""
    fw = read_table(spark, data_dir, "function_words")
    return _detect(landing(spark, data_dir), fw).select("tweet_id", "lang", "detected_lang")


def _length_score(text: str) -> float:
    """Example scorer: Unicode code points / 100."""
    return len(text) / 100.0


def apply_custom_scorer(spark: SparkSession, data_dir: str, fn=_length_score) -> DataFrame:
    """tweet_id, text, score = fn(text) through an Arrow-batched pandas UDF."""
    return _custom(landing(spark, data_dir).select("tweet_id", "text"), fn)


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """tweet_id, text_as_written, text_corrected."""
    return landing(spark, data_dir).select(
        "tweet_id", clean_text("text", False).alias("text_as_written"),
        clean_text("text", True).alias("text_corrected"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """tweet_id, hashtag: every distinct tag of each deduplicated post."""
    posts = _dedupe(landing(spark, data_dir))
    return posts.select("tweet_id", F.explode(hashtags("text")).alias("hashtag"))


DEFAULT_CLAUSES = [["ceasefire"], ["peace", "talks"], ["border", "convoy"]]
DEFAULT_TAGS = ["humanitarianaid", "diplomacy"]


def topic_filter_posts(spark: SparkSession, data_dir: str, clauses=None, tags=None) -> DataFrame:
    """Landing rows on the topic given by keyword clauses and hashtags."""
    return topic_filter(landing(spark, data_dir),
                        DEFAULT_CLAUSES if clauses is None else clauses,
                        DEFAULT_TAGS if tags is None else tags)


def posts_in_time_range(spark: SparkSession, data_dir: str,
                        start: str = "2025-03-05 00:00:00",
                        end: str = "2025-03-06 00:00:00") -> DataFrame:
    """Landing rows created in [start, end) UTC."""
    return time_range_filter(landing(spark, data_dir), start, end)


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    lex, fw = _lex(spark, data_dir)
    return dims.enrich_posts(landing(spark, data_dir), lex, fw, AS_WRITTEN)


def enrich_posts_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    lex, fw = _lex(spark, data_dir)
    return dims.enrich_posts(landing(spark, data_dir), lex, fw, CORRECTED)


# ------------------------------------------------------------ dimensions


TEXT_DIM = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("tweet_id", T.StringType()),
    T.StructField("likes", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType())] + [T.StructField(c, T.IntegerType()) for c in HOUR_PARTS])
TIME_DIM = T.StructType([
    T.StructField("tweet_id", T.StringType()), T.StructField("time_id", T.IntegerType()),
    T.StructField("created_at", T.StringType())] + [T.StructField(c, T.IntegerType()) for c in HOUR_PARTS])
USER_DIM = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("Full_UserName", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("user_location", T.StringType()),
    T.StructField("user_followers_count", T.IntegerType()),
    T.StructField("user_verified", T.BooleanType())] + [T.StructField(c, T.IntegerType()) for c in HOUR_PARTS])
GEO_DIM = T.StructType([
    T.StructField("tweet_id", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()), T.StructField("city", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in HOUR_PARTS])


def _stored(spark, df, label, schema, full=False):
    path = new_work_dir(spark, label)
    (wh.overwrite_all if full else wh.overwrite_partitions)(df, path)
    return wh.read_partitioned(spark, path, schema)


def text_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text dimension stored by hour, read back."""
    return _stored(spark, dims.text_dimension(landing(spark, data_dir)), "text_dim", TEXT_DIM)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension (time_id 1..N), fully rebuilt by hour, read back."""
    return _stored(spark, dims.time_dimension(landing(spark, data_dir)), "time_dim",
                   TIME_DIM, full=True)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension, one row per landing row, stored by hour, read back."""
    return _stored(spark, dims.user_dimension(landing(spark, data_dir)), "user_dim", USER_DIM)


def user_dimension_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile per user, stored with a full overwrite, read back."""
    df = latest_profiles(_dedupe(landing(spark, data_dir)))
    return _stored(spark, df, "user_dim_latest", USER_DIM, full=True)


def geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography dimension stored by hour, read back."""
    return _stored(spark, dims.geo_dimension(landing(spark, data_dir)), "geo_dim", GEO_DIM)


# ------------------------------------------------------------ the nine reports


def hashtag_spread(spark, data_dir):
    return facts.hashtag_spread(landing(spark, data_dir), AS_WRITTEN)


def hashtag_spread_corrected(spark, data_dir):
    return facts.hashtag_spread(landing(spark, data_dir), CORRECTED)


def sentiment_distribution(spark, data_dir):
    return facts.sentiment_distribution(_scored(spark, data_dir, AS_WRITTEN), AS_WRITTEN)


def sentiment_distribution_corrected(spark, data_dir):
    return facts.sentiment_distribution(_scored(spark, data_dir, CORRECTED), CORRECTED)


def user_influence(spark, data_dir):
    return facts.user_influence(landing(spark, data_dir), AS_WRITTEN)


def user_influence_corrected(spark, data_dir):
    return facts.user_influence(landing(spark, data_dir), CORRECTED)


def top_influencers(spark, data_dir):
    return facts.top_influencers(landing(spark, data_dir), AS_WRITTEN)


def top_influencers_corrected(spark, data_dir):
    return facts.top_influencers(landing(spark, data_dir), CORRECTED)


def location_volume(spark, data_dir):
    return facts.location_volume(landing(spark, data_dir), AS_WRITTEN)


def location_volume_corrected(spark, data_dir):
    return facts.location_volume(landing(spark, data_dir), CORRECTED)


def hourly_activity(spark, data_dir):
    return facts.hourly_activity(_scored(spark, data_dir, AS_WRITTEN), AS_WRITTEN,
                        landing=landing(spark, data_dir))


def hourly_activity_corrected(spark, data_dir):
    return facts.hourly_activity(_scored(spark, data_dir, CORRECTED), CORRECTED)


def hashtag_counts(spark, data_dir):
    return facts.hashtag_counts(landing(spark, data_dir), AS_WRITTEN)


def hashtag_counts_corrected(spark, data_dir):
    return facts.hashtag_counts(landing(spark, data_dir), CORRECTED)


def sentiment_by_influence(spark, data_dir):
    return facts.sentiment_by_influence(_scored(spark, data_dir, AS_WRITTEN), AS_WRITTEN,
                        landing=landing(spark, data_dir))


def sentiment_by_influence_corrected(spark, data_dir):
    return facts.sentiment_by_influence(_scored(spark, data_dir, CORRECTED), CORRECTED)


def user_sentiment(spark, data_dir):
    return facts.user_sentiment(_scored(spark, data_dir, AS_WRITTEN), AS_WRITTEN,
                        landing=landing(spark, data_dir))


def user_sentiment_corrected(spark, data_dir):
    return facts.user_sentiment(_scored(spark, data_dir, CORRECTED), CORRECTED)


# ------------------------------------------------------------ analytics reports


def _posts(spark, data_dir):
    return _dedupe(landing(spark, data_dir))


def country_post_volume(spark, data_dir):
    return reports.country_post_volume(_posts(spark, data_dir))


def sentiment_by_country(spark, data_dir):
    return reports.sentiment_by_country(_scored(spark, data_dir, CORRECTED))


def hashtag_sentiment(spark, data_dir):
    return reports.hashtag_sentiment(_scored(spark, data_dir, CORRECTED))


def hashtag_sentiment_daily(spark, data_dir):
    return reports.hashtag_sentiment_daily(_scored(spark, data_dir, CORRECTED))


def verified_vs_unverified_activity(spark, data_dir):
    return reports.verified_vs_unverified_activity(_scored(spark, data_dir, CORRECTED))


def hashtag_first_use(spark, data_dir):
    return reports.hashtag_first_use(_posts(spark, data_dir))


def hashtag_hourly_growth(spark, data_dir):
    return reports.hashtag_hourly_growth(_posts(spark, data_dir))


def top_hashtags_per_day(spark, data_dir):
    return reports.top_hashtags_per_day(_posts(spark, data_dir))


def hashtag_user_reach_daily(spark, data_dir):
    return reports.hashtag_user_reach_daily(_posts(spark, data_dir))


def engagement_by_tier(spark, data_dir):
    return reports.engagement_by_tier(_posts(spark, data_dir))


def user_daily_activity(spark, data_dir):
    return reports.user_daily_activity(_posts(spark, data_dir))


def user_profile_versions(spark, data_dir):
    return reports.user_profile_versions(_posts(spark, data_dir))


def language_volume_daily(spark, data_dir):
    return reports.language_volume_daily(_posts(spark, data_dir))


def rolling_24h_volume(spark, data_dir):
    return reports.rolling_24h_volume(_posts(spark, data_dir))


def landing_quality_report(spark, data_dir):
    return reports.landing_quality_report(landing(spark, data_dir))


def most_mentioned_accounts(spark, data_dir):
    return reports.most_mentioned_accounts(_posts(spark, data_dir), landing(spark, data_dir))


def shared_link_hosts(spark, data_dir):
    return reports.shared_link_hosts(_posts(spark, data_dir))


def duplicate_text_groups(spark, data_dir):
    return reports.duplicate_text_groups(_posts(spark, data_dir))


def approx_unique_users_per_hour(spark, data_dir):
    return reports.approx_unique_users_per_hour(landing(spark, data_dir))


def approx_distinct_hashtags_per_day(spark, data_dir):
    return reports.approx_distinct_hashtags_per_day(_posts(spark, data_dir))


def approx_top_hashtags(spark, data_dir):
    return reports.approx_top_hashtags(_posts(spark, data_dir))


def follower_quantiles_by_tier(spark, data_dir):
    return reports.follower_quantiles_by_tier(_posts(spark, data_dir))


def sample_posts_per_hour(spark, data_dir, fraction: float = 0.01, seed: int = 7):
    return reports.sample_posts_per_hour(_posts(spark, data_dir), fraction, seed)


# ------------------------------------------------------------ graphs and models


def mention_pagerank(spark, data_dir):
    """PageRank over the mention network (author handle -> mentioned handle)."""
    from postlake.functions.text import mentions
    from postlake.operators.graph import pagerank

    posts = _posts(spark, data_dir).where(F.col("user_name").isNotNull())
    edges = posts.select(F.lower("user_name").alias("src"),
                         F.explode(mentions("text")).alias("dst"))
    return pagerank(edges).select(F.col("node").alias("handle"), "page_rank",
                                  "in_degree", "out_degree")


def hashtag_cooccurrence_components(spark, data_dir):
    """Communities of hashtags: connected components of the graph linking
    tags used in the same post (each post links its tags to its smallest
    tag, which keeps connectivity without emitting every pair)."""
    from postlake.operators.graph import connected_components, join_spread

    tags = _posts(spark, data_dir).select(hashtags("text").alias("tags")) \
        .where(F.size("tags") > 0)
    nodes = tags.select(F.explode("tags").alias("node")).distinct()
    edges = (tags.where(F.size("tags") > 1)
             .select(F.array_min("tags").alias("src"), F.explode("tags").alias("dst"))
             .where(F.col("src") != F.col("dst")))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_spread(comp, sizes, "component").select(F.col("node").alias("hashtag"), "component",
                                                "component_size")


def language_identification_model(spark, data_dir):
    """Language classifier trained on posts with a known language; predicts
    every post with a letter (filling missing and 'und' languages)."""
    from postlake.plans.models import language_identification

    return language_identification(_posts(spark, data_dir))[0]


def predict_post_likes(spark, data_dir):
    """Likes predicted for posts from 2025-03-10 on, learned from earlier posts."""
    from postlake.plans.models import predict_likes

    return predict_likes(_posts(spark, data_dir))


def post_topic_clusters(spark, data_dir, k: int = 8):
    """Topics of the discussion: k-means clusters of post words."""
    from postlake.operators.sentiment import FunctionWords
    from postlake.plans.models import topic_clusters

    fw = FunctionWords.from_df(read_table(spark, data_dir, "function_words"))
    stops = sorted(set().union(*fw.words.values())) if fw.words else []
    return topic_clusters(_posts(spark, data_dir), stops, k=k)


# ------------------------------------------------------------ surges and accounts


def event_hours(spark, data_dir, deviations: float = 3.0):
    """Hours in which posting surged, the hashtag behind each, and the change of tone."""
    return surges.event_hours(_posts(spark, data_dir), *_lex(spark, data_dir), deviations)


def hashtag_spreaders(spark, data_dir):
    """Accounts that others mention when they take up a hashtag the account used first."""
    return accounts.hashtag_spreaders(_posts(spark, data_dir))


def automation_signals(spark, data_dir):
    """Regularity, hours, repeated texts and links of each author's posting."""
    return accounts.automation_signals(_posts(spark, data_dir))


def author_countries(spark, data_dir):
    """Country of each author, from places on posts or the profile location."""
    return accounts.author_countries(_posts(spark, data_dir))
