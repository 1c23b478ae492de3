"""Analytics reports over deduplicated posts: geography, hashtags, users,
languages, activity over time, data quality, mentions, links, approximate
dashboards and sampling.

Every report takes DataFrames and returns a DataFrame; all grouping is done
with partial (map-side) aggregation first, so a hot key - one account or one
hashtag holding a large share of the posts - is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import clean_text, hashtags, link_hosts, mentions
from postlake.operators.bands import CORRECTED, influence_category, sentiment_category
from postlake.operators.ordered import previous_row, running_sum
from postlake.operators.posts import latest_profiles
from postlake.schemas import HOUR_PARTS

DAY = ["year", "month", "day"]


def _parts_present(cols) -> F.Column:
    c = F.lit(True)
    for x in cols:
        c = c & F.col(x).isNotNull()
    return c


def post_tags(posts: DataFrame) -> DataFrame:
    """(tweet_id, hashtag) for every distinct tag of each post, with the
    post's other columns kept."""
    return posts.select("*", F.explode(hashtags("text")).alias("hashtag"))


def hour_index(year="year", month="month", day="day", hour="hour") -> F.Column:
    """Hours since the epoch of the hour parts (NULL when not a valid time)."""
    ts = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), F.col(hour),
                                  F.lit(0), F.lit(0))
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hour_parts_of_index(idx: F.Column) -> list:
    ts = F.timestamp_add("HOUR", idx, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"),
            F.dayofmonth(ts).cast("int").alias("day"), F.hour(ts).cast("int").alias("hour")]


# ------------------------------------------------------------ geography


def country_post_volume(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per (country_code, country_name)."""
    return (posts.where(F.col("country_code").isNotNull())
            .groupBy("country_code", "country_name")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users")))


def _tone() -> list[F.Column]:
    """Posts, scored posts, mean score and posts per band of a group."""
    band = sentiment_category("sentiment_score", CORRECTED)
    return [F.count(F.lit(1)).alias("posts"), F.count("sentiment_score").alias("scored_posts"),
            F.avg("sentiment_score").alias("avg_sentiment_score"),
            *[F.count(F.when(band == name, F.lit(1))).alias(name.lower())
              for name in ("Negative", "Neutral", "Positive")]]


def sentiment_by_country(scored: DataFrame) -> DataFrame:
    """Posts, scored posts, mean score and posts per band, per country."""
    return scored.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(*_tone())


# ------------------------------------------------------------ hashtags


def hashtag_sentiment(scored: DataFrame) -> DataFrame:
    """Posts, scored posts and mean score of the posts carrying each tag."""
    return (post_tags(scored).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.count("sentiment_score").alias("scored_posts"),
        F.avg("sentiment_score").alias("avg_sentiment_score")))


def hashtag_sentiment_daily(scored: DataFrame) -> DataFrame:
    """Tone of the posts carrying each tag per UTC day, to see when it turns."""
    return post_tags(scored.where(_parts_present(DAY))).groupBy("hashtag", *DAY).agg(*_tone())


def verified_vs_unverified_activity(scored: DataFrame) -> DataFrame:
    """Posts, likes and mean score per UTC day of verified authors, of others
    and of those whose verification is unknown (NULL)."""
    return scored.groupBy(*DAY, "user_verified").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("total_likes"),
        F.avg("sentiment_score").alias("avg_sentiment_score"))


def hashtag_first_use(posts: DataFrame) -> DataFrame:
    """Earliest post of each tag (ties to the smallest tweet_id) and the
    tag's total posts."""
    tagged = post_tags(posts)
    first = F.min(F.when(F.col("created_at").isNotNull(),
                         F.struct("created_at", "tweet_id", "user_id")))
    return (tagged.groupBy("hashtag").agg(first.alias("_f"), F.count(F.lit(1)).alias("posts"))
            .where(F.col("_f").isNotNull())
            .select("hashtag", F.col("_f.created_at").alias("first_created_at"),
                    F.col("_f.tweet_id").alias("first_tweet_id"),
                    F.col("_f.user_id").alias("first_user_id"), "posts"))


def hashtag_hourly_growth(posts: DataFrame) -> DataFrame:
    """Posts per tag and hour with the previous clock hour's posts."""
    per_hour = (post_tags(posts.where(_parts_present(HOUR_PARTS)))
                .groupBy("hashtag", *HOUR_PARTS).agg(F.count(F.lit(1)).alias("posts"))
                .withColumn("_h", hour_index()))
    prev = per_hour.select("hashtag", (F.col("_h") + 1).alias("_h"),
                           F.col("posts").alias("prev_posts"))
    return (per_hour.join(prev, ["hashtag", "_h"], "left")
            .select("hashtag", *HOUR_PARTS, "posts",
                    F.coalesce("prev_posts", F.lit(0)).cast("bigint").alias("prev_posts"))
            .withColumn("change", F.col("posts") - F.col("prev_posts")))


def top_hashtags_per_day(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used tags of each UTC day (ties by tag)."""
    per_day = (post_tags(posts.where(_parts_present(DAY)))
               .groupBy(*DAY, "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    # The window runs over the per-day tag counts, not over posts.
    w = Window.partitionBy(*DAY).orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    return (per_day.withColumn("tag_rank", F.row_number().over(w))
            .where(F.col("tag_rank") <= k)
            .select(*DAY, F.col("tag_rank").cast("int"), "hashtag", "posts"))


def hashtag_user_reach_daily(posts: DataFrame) -> DataFrame:
    """Per tag and day: posts, distinct users, and users new to the tag."""
    tagged = post_tags(posts.where(_parts_present(DAY)))
    per_day = tagged.groupBy("hashtag", *DAY).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users"))
    first_day = (tagged.where(F.col("user_id").isNotNull())
                 .groupBy("hashtag", "user_id").agg(F.min(F.struct(*DAY)).alias("_d"))
                 .groupBy("hashtag", "_d").agg(F.count(F.lit(1)).alias("new_users"))
                 .select("hashtag", *[F.col(f"_d.{c}").alias(c) for c in DAY], "new_users"))
    return (per_day.join(first_day, ["hashtag", *DAY], "left")
            .select("hashtag", *DAY, "posts", "users",
                    F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")))


# ------------------------------------------------------------ users


def engagement_by_tier(posts: DataFrame) -> DataFrame:
    """Posts, users, likes and impressions per influencer tier of the
    author's latest profile."""
    tiers = (latest_profiles(posts)
             .select("user_id", influence_category("user_followers_count", CORRECTED)
                     .alias("influential_category"))
             .where(F.col("influential_category").isNotNull()))
    per_user = posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("likes").alias("likes"),
        F.count("likes").alias("likes_n"), F.sum("impression_count").alias("imps"))
    return (per_user.join(tiers, "user_id").groupBy("influential_category").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("users"),
        F.sum("likes").alias("total_likes"), F.sum("imps").alias("total_impressions"),
        (F.sum("likes") / F.sum("likes_n")).alias("avg_likes")))


def user_daily_activity(posts: DataFrame) -> DataFrame:
    """Per author and UTC day: posts, likes, first and last post time."""
    return (posts.where(F.col("user_id").isNotNull() & _parts_present(HOUR_PARTS))
            .groupBy("user_id", *DAY).agg(
                F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes"),
                F.min("created_at").alias("first_created_at"),
                F.max("created_at").alias("last_created_at")))


def user_profile_versions(posts: DataFrame) -> DataFrame:
    """Profile history per author as a slowly changing dimension: a new
    version starts whenever name, display name, location, verification or
    tier differ from the previous post's (NULL equal to NULL).

    Posts are scanned in time order per author in minute chunks (see
    :mod:`postlake.operators.ordered`), so a very active author is spread
    over many tasks.  A version ends where the next one starts: the first post
    of each version also counts as the end of the version before, so one
    aggregation gives both ends."""
    minute = F.substring("created_at", 1, 16)
    base = (posts.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & minute.isNotNull())
            .select("user_id", "created_at", "tweet_id",
                    F.struct("user_name", "full_username", "user_location", "user_verified",
                             influence_category("user_followers_count", CORRECTED)
                             .alias("influential_category")).alias("_attrs")))
    order = ["created_at", "tweet_id"]
    prev = previous_row(base, "user_id", order, minute, "_attrs", "_prev")
    marked = prev.withColumn("_new", (F.col("_prev").isNull()
                                      | ~F.col("_attrs").eqNullSafe(F.col("_prev"))).cast("int"))
    numbered = running_sum(marked, "user_id", order, "_new", "version")
    own, before = F.col("version"), F.col("version") - 1
    bounds = numbered.withColumn("_of", F.explode(
        F.when(F.col("_new") == 1, F.array(own, before)).otherwise(F.array(own))))
    is_own = F.col("_of") == own
    versions = bounds.where(F.col("_of") > 0).groupBy("user_id", "_of").agg(
        F.min(F.when(is_own, F.struct("created_at", "tweet_id", "_attrs"))).alias("_f"),
        F.min(F.when(~is_own, F.col("created_at"))).alias("valid_to"),
        F.count(F.when(is_own, F.lit(1))).alias("posts"))
    return versions.select(
        "user_id", F.col("_of").cast("int").alias("version"),
        F.col("_f.created_at").alias("valid_from"), "valid_to",
        F.col("_f._attrs.user_name").alias("user_name"),
        F.col("_f._attrs.full_username").alias("Full_UserName"),
        F.col("_f._attrs.user_location").alias("user_location"),
        F.col("_f._attrs.user_verified").alias("user_verified"),
        F.col("_f._attrs.influential_category").alias("influential_category"), "posts")


# ------------------------------------------------------------ languages, time


def language_volume_daily(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors per UTC day and language."""
    return posts.groupBy(*DAY, "lang").agg(F.count(F.lit(1)).alias("posts"),
                                           F.count_distinct("user_id").alias("users"))


def rolling_24h_volume(posts: DataFrame) -> DataFrame:
    """Posts per clock hour (empty hours included) and the trailing 24-hour
    total.  Each hour's count is spread to the 24 hours it contributes to,
    then summed - no single-partition window over the timeline."""
    counts = (posts.where(_parts_present(HOUR_PARTS)).withColumn("_h", hour_index())
              .where(F.col("_h").isNotNull())
              .groupBy("_h").agg(F.count(F.lit(1)).alias("posts")))
    bounds = counts.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_h"))
    spread = counts.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)),
                                                 lambda k: F.col("_h") + k)).alias("_h"),
                           "posts").groupBy("_h").agg(F.sum("posts").alias("posts_24h"))
    return (calendar.join(counts, "_h", "left").join(spread, "_h", "left")
            .select(*hour_parts_of_index(F.col("_h")),
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    F.coalesce("posts_24h", F.lit(0)).cast("bigint").alias("posts_24h")))


# ------------------------------------------------------------ quality


def landing_quality_report(landing: DataFrame) -> DataFrame:
    """Per hour partition: rows, missing keys, redeliveries, missing fields."""
    per_post = landing.groupBy(*HOUR_PARTS, "tweet_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("text").isNull(), F.lit(1))).alias("nt"),
        F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("nu"),
        F.count(F.when(F.col("user_followers_count").isNull(), F.lit(1))).alias("nf"),
        F.count(F.when(F.col("created_at").isNull(), F.lit(1))).alias("nc"))
    keyed = F.col("tweet_id").isNotNull()
    return per_post.groupBy(*HOUR_PARTS).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_tweet_id"),
        F.coalesce(F.sum(F.when(keyed, F.col("n") - 1)), F.lit(0)).alias("redelivered"),
        F.sum("nt").alias("null_text"), F.sum("nu").alias("null_user_id"),
        F.sum("nf").alias("null_followers"), F.sum("nc").alias("null_created_at"))


# ------------------------------------------------------------ mentions, links, copies


def most_mentioned_accounts(posts: DataFrame, landing: DataFrame) -> DataFrame:
    """Posts and distinct authors mentioning each handle, and whether the
    handle belongs to a landed author."""
    ment = posts.select("user_id", F.explode(mentions("text")).alias("handle"))
    counts = ment.groupBy("handle").agg(F.count(F.lit(1)).alias("posts"),
                                        F.count_distinct("user_id").alias("authors"))
    known = (landing.where(F.col("user_name").isNotNull())
             .select(F.lower("user_name").alias("handle")).distinct()
             .withColumn("is_known", F.lit(True)))
    return (counts.join(known, "handle", "left")
            .select("handle", "posts", "authors",
                    F.coalesce("is_known", F.lit(False)).alias("is_known")))


def shared_link_hosts(posts: DataFrame) -> DataFrame:
    """Posts and distinct users linking to each web host."""
    return (posts.select("user_id", F.explode(link_hosts("text")).alias("host"))
            .groupBy("host").agg(F.count(F.lit(1)).alias("posts"),
                                 F.count_distinct("user_id").alias("users")))


def duplicate_text_groups(posts: DataFrame, min_users: int = 3) -> DataFrame:
    """Normalised texts posted by at least ``min_users`` distinct accounts."""
    norm = F.lower(clean_text("text", corrected=True))
    return (posts.where(F.col("text").isNotNull()).withColumn("normal_text", norm)
            .where(F.col("normal_text") != "")
            .groupBy("normal_text").agg(F.count(F.lit(1)).alias("posts"),
                                        F.count_distinct("user_id").alias("users"),
                                        F.min("created_at").alias("first_created_at"))
            .where(F.col("users") >= min_users))


# ------------------------------------------------------------ approximate


def approx_unique_users_per_hour(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct authors per hour partition."""
    return landing.groupBy(*HOUR_PARTS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_distinct_hashtags_per_day(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tags used per UTC day."""
    return (post_tags(posts.where(_parts_present(DAY))).groupBy(*DAY)
            .agg(F.approx_count_distinct("hashtag", rsd).alias("approx_tags")))


def approx_top_hashtags(posts: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most used tags with their approximate post counts.

    A heavy-hitters sketch keeps at most ``tracked`` tags per task, whatever
    the number of distinct tags."""
    top = post_tags(posts).agg(F.expr(f"approx_top_k(hashtag, {k}, {tracked})").alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("hashtag"), F.col("count").alias("approx_posts"))
            .orderBy(F.col("approx_posts").desc(), "hashtag"))


def follower_quantiles_by_tier(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Users and approximate p50/p90/p99 of followers per tier (latest
    profile); relative rank error at most 1/accuracy."""
    prof = latest_profiles(posts).withColumn(
        "influential_category", influence_category("user_followers_count", CORRECTED)) \
        .where(F.col("influential_category").isNotNull())
    q = F.percentile_approx("user_followers_count", [0.5, 0.9, 0.99], accuracy)
    return prof.groupBy("influential_category").agg(F.count(F.lit(1)).alias("users"), q.alias("_q")) \
        .select("influential_category", "users", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def sample_posts_per_hour(posts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible stratified sample: in each hour, round(fraction * n)
    posts with the smallest seeded hash of tweet_id, so every post of the
    hour is equally likely and the per-hour size is exact.

    Only posts whose hash falls under twice the fraction are ranked, so the
    per-hour window sees about 2% of the rows, not the whole hour.  An hour with
    too few such posts, as small ones may be, is ranked whole."""
    base = posts.where(_parts_present(HOUR_PARTS))
    u = (F.xxhash64(F.lit(seed), "tweet_id").bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    low = u < F.lit(2 * fraction)
    wanted = F.round(F.count(F.lit(1)) * F.lit(fraction)).cast("long")
    sizes = base.groupBy(*HOUR_PARTS).agg(wanted.alias("_k"), (F.count_if(low) < wanted).alias("_whole"))
    cand = base.join(sizes.where("_k > 0"), HOUR_PARTS).where(low | F.col("_whole")).withColumn("_u", u)
    w = Window.partitionBy(*HOUR_PARTS).orderBy("_u", "tweet_id")
    ranked = cand.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= F.col("_k")).select(*posts.columns)
