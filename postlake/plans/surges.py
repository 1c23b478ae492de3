"""Hours in which the discussion surged, and what drove them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import hashtags
from postlake.operators.sentiment import score_sentiment
from postlake.plans.reports import hour_index, hour_parts_of_index
from postlake.session import Staged


def surge_hours(counts: DataFrame, deviations: float = 3.0, window: int = 24) -> DataFrame:
    """Hours (column ``h``, hours since the epoch) with more ``posts`` than the
    mean of the ``window`` hours before plus so many standard deviations:
    h, posts, expected_posts.

    Hours without a row count as quiet.  Every hour's count goes to the hours
    after it as a sum and a sum of squares, so no task needs the whole
    timeline.  Whole numbers are compared, so a count on the threshold is not above it."""
    first = F.broadcast(counts.agg(F.min("h").alias("first")))      # one row
    later = F.explode(F.sequence(F.col("h") + 1, F.col("h") + window)).alias("h")
    before = counts.select(later, "posts").groupBy("h").agg(
        F.sum("posts").alias("s"), F.sum(F.col("posts") * F.col("posts")).alias("squares"))
    above = window * F.col("posts") - F.coalesce("s", F.lit(0))
    spread = window * F.coalesce("squares", F.lit(0)) - F.coalesce("s", F.lit(0)) * F.coalesce("s", F.lit(0))
    return (counts.join(before, "h", "left").crossJoin(first)
            .where((F.col("h") >= F.col("first") + window) & (above > 0)
                   & (above.cast("double") * above > F.lit(deviations * deviations) * spread))
            .select("h", "posts", (F.coalesce("s", F.lit(0)) / window).alias("expected_posts")))


def event_hours(posts: DataFrame, lexicon: DataFrame, function_words: DataFrame, deviations: float = 3.0,
                window: int = 24) -> DataFrame:
    """One row per hour that surged: its hour parts, posts, expected_posts, the
    hashtag whose use rose most against the hours before (driving_hashtag), and the
    mean sentiment in the hour and before it.

    Only posts in and before surges are searched for hashtags and scored."""
    staged = Staged(posts.sparkSession, "surges")
    timed = staged.put(posts.select(hour_index().alias("h"), "text", "lang").where("h IS NOT NULL"))
    events = staged.put(surge_hours(timed.groupBy("h").agg(F.count(F.lit(1)).alias("posts")), deviations, window))
    # An hour can be looked at from several surges: once as the surge, else as one of the hours before.
    near = events.select(F.col("h").alias("event"), F.explode(F.sequence(F.col("h") - window, "h")).alias("h"))
    current = F.col("h") == F.col("event")
    around = timed.join(near.select("h").distinct(), "h", "left_semi")
    tags = around.select("h", F.explode(hashtags("text")).alias("tag")).groupBy("h", "tag").agg(F.count(F.lit(1)).alias("n"))
    rise = (tags.join(near, "h").groupBy("event", "tag").agg(
        F.sum(F.when(current, window * F.col("n")).otherwise(-F.col("n"))).alias("rise"), F.max(current).alias("used"))
        .where("used").groupBy("event").agg(F.min(F.struct(-F.col("rise"), "tag"))["tag"].alias("driving_hashtag")))
    scores = score_sentiment(around, lexicon, function_words).groupBy("h").agg(
        F.sum(F.col("sentiment_score").cast("double")).alias("s"), F.count("sentiment_score").alias("n"))

    def mean(where):
        return F.sum(F.when(where, F.col("s"))) / F.nullif(F.sum(F.when(where, F.col("n"))), F.lit(0))

    tone = scores.join(near, "h").groupBy("event").agg(
        mean(current).alias("avg_sentiment_score"), mean(~current).alias("prior_sentiment_score"))
    return (events.withColumnRenamed("h", "event").join(rise, "event", "left").join(tone, "event", "left")
            .select(*hour_parts_of_index(F.col("event")), "posts", "expected_posts", "driving_hashtag",
                    "avg_sentiment_score", "prior_sentiment_score"))
