"""The nine published reports, each in two modes.

``as_written`` reproduces the legacy warehouse logic, including its
many-to-many joins on non-unique ids (d deliveries of a post give d*d
pairs, a user with n rows gives n*n).  Those pair counts are computed
without building the pairs: each side is first aggregated to
``(key, group, n)`` with map-side partial aggregation, the small results
are joined on the key and ``n_left * n_right`` is summed.  A post or user
holding a third of all rows therefore never fans out or lands in one task.

``corrected`` counts every post once: deliveries are deduplicated, each user
has one latest profile, every distinct hashtag counts, and the bands are
half-open with an open-ended top tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import first_hashtag, hashtags
from postlake.operators.bands import (AS_WRITTEN, CORRECTED, check_mode, influence_band_join,
                                      influence_bands, sentiment_band_join, sentiment_bands)
from postlake.operators.posts import author_rows, dedupe_landing, latest_profiles
from postlake.operators.sentiment import score_sentiment
from postlake.schemas import HOUR_PARTS

P = HOUR_PARTS


def _hour_order():
    return [F.col(c).asc_nulls_first() for c in P]


def _spark(df: DataFrame):
    return df.sparkSession


def _posts(landing: DataFrame, deduplicated: bool) -> DataFrame:
    """Deduplicated posts: ``landing`` itself when the caller already
    deduplicated it (and materialised it once for several reports)."""
    return landing if deduplicated else dedupe_landing(landing)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL (hour parts of
    unparseable rows are NULL and form a group of their own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, "full")
    return out.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                      *[c for c in left.columns if c not in keys],
                      *[c for c in right.columns if c not in keys])


# ------------------------------------------------------------------ F1


def hashtag_spread(landing: DataFrame, mode: str = AS_WRITTEN,
                   deduplicated: bool = False) -> DataFrame:
    """Posts per hashtag per hour: hashtags, year, month, day, hour,
    tweet_count, sorted by hour (NULLs first)."""
    check_mode(mode)
    if mode == AS_WRITTEN:
        keyed = landing.where(F.col("tweet_id").isNotNull())
        a = keyed.groupBy("tweet_id", first_hashtag("text").alias("hashtags")) \
            .agg(F.count(F.lit(1)).alias("na"))
        b = keyed.groupBy("tweet_id", *P).agg(F.count(F.lit(1)).alias("nb"))
        out = (a.join(b, "tweet_id").groupBy("hashtags", *P)
               .agg(F.sum(F.col("na") * F.col("nb")).alias("tweet_count")))
    else:
        tags = _posts(landing, deduplicated).select(F.explode(hashtags("text")).alias("hashtags"), *P)
        out = tags.groupBy("hashtags", *P).agg(F.count(F.lit(1)).alias("tweet_count"))
    return out.select("hashtags", *P, "tweet_count").orderBy(*_hour_order())


# ------------------------------------------------------------------ F2


def sentiment_distribution(scored: DataFrame, mode: str = AS_WRITTEN,
                           bands: DataFrame | None = None) -> DataFrame:
    """Posts per sentiment band: sentiment_category, tweet_count.

    ``scored`` is landing with ``sentiment_score`` (as written: every
    delivery; corrected: deduplicated posts)."""
    check_mode(mode)
    bands = bands if bands is not None else sentiment_bands(_spark(scored))
    # No filter on the score here: Catalyst would push it below the scoring
    # projection and evaluate the scorer twice; the band join drops NULLs.
    per_score = scored.groupBy("sentiment_score").agg(F.count("tweet_id").alias("n"))
    return (sentiment_band_join(per_score, bands, mode=mode)
            .groupBy("sentiment_category").agg(F.sum("n").alias("tweet_count")))


# ------------------------------------------------------------------ F3


def user_influence(landing: DataFrame, mode: str = AS_WRITTEN,
                   bands: DataFrame | None = None, deduplicated: bool = False) -> DataFrame:
    """Tier of each author row: user_name, influential_category,
    user_followers_count.  As written one row per landing row; corrected one
    per user from the latest profile."""
    check_mode(mode)
    bands = bands if bands is not None else influence_bands(_spark(landing))
    return author_tiers(landing if mode == AS_WRITTEN else latest_profiles(_posts(landing, deduplicated)), mode, bands)


def author_tiers(authors: DataFrame, mode: str, bands: DataFrame) -> DataFrame:
    """The tier of each profile in ``authors`` that has a follower count."""
    users = authors.select("user_name", "user_followers_count") \
        .where(F.col("user_followers_count").isNotNull())
    return influence_band_join(users, bands, mode=mode) \
        .select("user_name", "influential_category", "user_followers_count")


# ------------------------------------------------------------------ F4


def top_influencers(landing: DataFrame, mode: str = AS_WRITTEN, k: int = 10,
                    min_followers: int = 10000, deduplicated: bool = False) -> DataFrame:
    """Top ``k`` author profiles with at least ``min_followers``, ranked by
    posts: user_id, Full_UserName, user_location, user_followers_count,
    tweet_count (descending)."""
    check_mode(mode)
    if mode == AS_WRITTEN:
        profiles = (landing.where(F.col("user_id").isNotNull()
                                  & (F.col("user_followers_count") >= min_followers))
                    .select("user_id", F.col("full_username").alias("Full_UserName"),
                            "user_location", "user_followers_count").distinct())
        counts = (landing.where(F.col("user_id").isNotNull() & F.col("tweet_id").isNotNull())
                  .groupBy("user_id").agg(F.count_distinct("tweet_id").alias("tweet_count")))
        ranked = profiles.join(counts, "user_id", "left") \
            .withColumn("tweet_count", F.coalesce("tweet_count", F.lit(0)).cast("bigint"))
    else:
        ranked = author_rows(_posts(landing, deduplicated)).withColumnRenamed("posts", "tweet_count")
    return top_authors(ranked, k, min_followers)


def top_authors(authors: DataFrame, k: int = 10, min_followers: int = 10000) -> DataFrame:
    """The ``k`` author profiles with the most posts among those with at least
    ``min_followers``; ``authors`` holds a ``tweet_count`` for each profile."""
    columns = ["user_id", "Full_UserName", "user_location", "user_followers_count"]
    return (authors.where(F.col("user_followers_count") >= min_followers)
            .orderBy(F.col("tweet_count").desc(), *[F.col(c).asc_nulls_first() for c in columns])
            .limit(k).select(*columns, "tweet_count"))


# ------------------------------------------------------------------ F5


def location_volume(landing: DataFrame, mode: str = AS_WRITTEN,
                    deduplicated: bool = False) -> DataFrame:
    """Posts per free-text profile location: user_location, tweet_count
    (descending)."""
    check_mode(mode)
    if mode == AS_WRITTEN:
        u = landing.where(F.col("user_id").isNotNull()) \
            .groupBy("user_id", "user_location").agg(F.count(F.lit(1)).alias("n"))
        t = landing.where(F.col("user_id").isNotNull() & F.col("tweet_id").isNotNull()) \
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
        out = u.join(t, "user_id", "left").groupBy("user_location").agg(
            F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).alias("tweet_count"))
        return out.select("user_location", F.col("tweet_count").cast("bigint")) \
            .orderBy(F.col("tweet_count").desc())
    return author_locations(author_rows(_posts(landing, deduplicated)))


def author_locations(authors: DataFrame) -> DataFrame:
    """Posts per profile location, from one row per author with the number of ``posts``."""
    return authors.groupBy("user_location").agg(F.sum("posts").alias("tweet_count")) \
        .orderBy(F.col("tweet_count").desc())


# ------------------------------------------------------------------ F6


def hourly_activity(scored: DataFrame, mode: str = AS_WRITTEN,
                    landing: DataFrame | None = None) -> DataFrame:
    """Per hour: tweet_count, total_likes, avg_sentiment_score,
    unique_users_count.

    ``scored`` is landing with ``sentiment_score``; corrected mode
    deduplicates it itself."""
    check_mode(mode)
    if mode == CORRECTED:
        return (scored.groupBy(*P).agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.sum("likes").alias("total_likes"),
            F.avg("sentiment_score").alias("avg_sentiment_score"),
            F.count_distinct("user_id").alias("unique_users_count")))
    keyed = scored.where(F.col("tweet_id").isNotNull())
    # Branches that never read the score can start from landing directly.
    plain = (landing if landing is not None else scored).where(F.col("tweet_id").isNotNull())
    per_hour = keyed.groupBy("tweet_id", *P).agg(
        F.count(F.lit(1)).alias("nb"),
        F.sum("likes").alias("sl"), F.count("likes").alias("cl"),
        F.sum(F.col("sentiment_score").cast("double")).alias("ss"),
        F.count("sentiment_score").alias("cs"))
    # Each hour of a post meets the post's deliveries of all hours; only a few rows share an id here.
    of_post = Window.partitionBy("tweet_id")
    au = plain.where(F.col("user_id").isNotNull()).select("tweet_id", "user_id").distinct()
    nb = F.col("nb")
    measures = per_hour.select(
        *P, "nb", *[F.sum(c).over(of_post).alias(c) for c in ("sl", "cl", "ss", "cs")]).groupBy(*P).agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.sum(nb * F.col("sl")).alias("_likes"),
        F.sum(nb * F.col("cl")).alias("_likes_n"),
        F.sum(nb * F.col("ss")).alias("_ss"),
        F.sum(nb * F.col("cs")).alias("_cs"))
    users = plain.select("tweet_id", *P).distinct().join(au, "tweet_id").select(*P, "user_id").distinct() \
        .groupBy(*P).agg(F.count(F.lit(1)).alias("unique_users_count"))
    out = _null_safe_join(measures, users, P)
    return out.select(
        *P, "tweet_count",
        F.when(F.col("_likes_n") > 0, F.col("_likes")).alias("total_likes"),
        F.when(F.col("_cs") > 0, F.col("_ss") / F.col("_cs")).alias("avg_sentiment_score"),
        F.coalesce("unique_users_count", F.lit(0)).cast("bigint").alias("unique_users_count"))


# ------------------------------------------------------------------ F7


def hashtag_counts(landing: DataFrame, mode: str = AS_WRITTEN,
                   deduplicated: bool = False) -> DataFrame:
    """Posts per lower-cased hashtag: hashtag, count (descending)."""
    check_mode(mode)
    if mode == AS_WRITTEN:
        tags = landing.where(F.col("text").isNotNull()) \
            .select(F.lower(first_hashtag("text")).alias("hashtag"))
    else:
        tags = _posts(landing, deduplicated).select(F.explode(hashtags("text")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")) \
        .orderBy(F.col("count").desc())


def hashtag_totals(spread: DataFrame) -> DataFrame:
    """The corrected hashtag counts, from the corrected spread by hour."""
    return spread.groupBy(F.col("hashtags").alias("hashtag")).agg(F.sum("tweet_count").alias("count")) \
        .orderBy(F.col("count").desc())


# ------------------------------------------------------------------ F8/F9


def banded_counts(scored: DataFrame, users: DataFrame, mode: str,
                  sbands: DataFrame, ibands: DataFrame) -> DataFrame:
    """Per user, sentiment band and tier: (posts per band) x (profile rows per tier), as
    ``all_posts`` and, for posts that have an id, as ``posts``.

    A caller that publishes both reports of bands and tiers stores this once for them."""
    t = scored.where(F.col("user_id").isNotNull())
    t = t.groupBy("user_id", "sentiment_score").agg(
        F.count(F.lit(1)).alias("all_posts"), F.count("tweet_id").alias("posts"))
    t = sentiment_band_join(t, sbands, mode=mode).groupBy("user_id", "sentiment_category") \
        .agg(F.sum("all_posts").alias("all_posts"), F.sum("posts").alias("posts"))
    u = users.where(F.col("user_id").isNotNull() & F.col("user_followers_count").isNotNull()) \
        .groupBy("user_id", "user_followers_count").agg(F.count(F.lit(1)).alias("nu"))
    u = influence_band_join(u, ibands, mode=mode) \
        .groupBy("user_id", "influential_category").agg(F.sum("nu").alias("nu"))
    return t.join(u, "user_id").select("user_id", "sentiment_category", "influential_category",
                                       *[(F.col(n) * F.col("nu")).alias(n) for n in ("all_posts", "posts")])


def sentiment_by_influence(scored: DataFrame, mode: str = AS_WRITTEN,
                           sbands: DataFrame | None = None,
                           ibands: DataFrame | None = None,
                           landing: DataFrame | None = None,
                           counts: DataFrame | None = None) -> DataFrame:
    """Posts per (sentiment band, influencer tier): sentiment_category,
    influential_category, tweet_count, sorted by both labels.

    As written ``scored`` is landing with scores and every pair of rows of
    one user counts; corrected ``scored`` is the scored deduplicated posts
    and each counts once under its author's latest tier.  A caller that has
    :func:`banded_counts` already passes them as ``counts``."""
    check_mode(mode)
    sbands = sbands if sbands is not None else sentiment_bands(_spark(scored))
    ibands = ibands if ibands is not None else influence_bands(_spark(scored))
    if counts is None:
        users_src = landing if landing is not None else scored
        users = users_src if mode == AS_WRITTEN else latest_profiles(scored)
        counts = banded_counts(scored, users, mode, sbands, ibands)
    return counts.groupBy("sentiment_category", "influential_category") \
        .agg(F.sum("all_posts").alias("tweet_count")).orderBy("sentiment_category", "influential_category")


def tier_totals(by_user: DataFrame) -> DataFrame:
    """The corrected posts per sentiment band and tier, from those of each user."""
    return by_user.groupBy("sentiment_category", "influential_category") \
        .agg(F.sum("tweet_count").alias("tweet_count")).orderBy("sentiment_category", "influential_category")


def user_sentiment(scored: DataFrame, mode: str = AS_WRITTEN,
                   sbands: DataFrame | None = None,
                   ibands: DataFrame | None = None,
                   landing: DataFrame | None = None,
                   authors: DataFrame | None = None,
                   counts: DataFrame | None = None) -> DataFrame:
    """Posts per (user, sentiment band, influencer tier): user_id,
    sentiment_category, influential_category, tweet_count.

    A caller that has the latest profiles already passes them as ``authors``
    (corrected mode), and one that has :func:`banded_counts` as ``counts``."""
    check_mode(mode)
    sbands = sbands if sbands is not None else sentiment_bands(_spark(scored))
    ibands = ibands if ibands is not None else influence_bands(_spark(scored))
    if counts is None:
        if mode == AS_WRITTEN:
            users = landing if landing is not None else scored
        else:
            users = authors if authors is not None else latest_profiles(scored)
        counts = banded_counts(scored, users, mode, sbands, ibands)
    return counts.where(F.col("posts") > 0) \
        .select("user_id", "sentiment_category", "influential_category", F.col("posts").alias("tweet_count"))


def scored_posts(landing: DataFrame, lexicon: DataFrame, function_words: DataFrame,
                 mode: str = AS_WRITTEN, deduplicated: bool = False) -> DataFrame:
    """Landing rows (as written) or deduplicated posts (corrected) with
    their sentiment_score."""
    check_mode(mode)
    base = landing if mode == AS_WRITTEN else _posts(landing, deduplicated)
    return score_sentiment(base, lexicon, function_words)
