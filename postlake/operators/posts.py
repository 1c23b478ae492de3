"""Post-level operators: deduplication of deliveries, latest author
profiles, and the filters that select posts by topic and time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import word_tokens
from postlake.functions.timeparse import created_at_ntz, hour_key
from postlake.schemas import LANDING_COLUMNS


def _landing_cols(df: DataFrame) -> list[str]:
    """Landing columns present in ``df``, in table order (case-insensitive)."""
    lower = {c.lower(): c for c in df.columns}
    return [lower[c.lower()] for c in LANDING_COLUMNS if c.lower() in lower]


def dedupe_landing(landing: DataFrame) -> DataFrame:
    """One row per non-NULL ``tweet_id``: the freshest delivery.

    The kept row has the greatest impression_count, then likes, then
    created_at, then the remaining columns in table order, NULL lowest.
    ``max`` over a struct of exactly that order picks it; the aggregate is
    computed partially on the map side, so a post delivered millions of
    times never concentrates in one task.
    """
    cols = _landing_cols(landing)
    first = [c for c in ("impression_count", "likes", "created_at") if c in cols]
    order = first + [c for c in cols if c not in first and c != "tweet_id"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (landing.where(F.col("tweet_id").isNotNull())
            .groupBy("tweet_id").agg(best)
            .select(*[F.col("tweet_id") if c == "tweet_id" else F.col(f"_best.{c}").alias(c)
                      for c in cols]))


PROFILE_COLUMNS = ["Full_UserName", "user_name", "user_location",
                   "user_followers_count", "user_verified"]


def latest_profiles(posts: DataFrame, *more: Column) -> DataFrame:
    """One row per non-NULL user_id: the profile of the user's post with the
    greatest created_at (NULL lowest), ties to the greatest tweet_id.

    Columns: user_id, Full_UserName, user_name, user_location,
    user_followers_count, user_verified, year, month, day, hour, and ``more``
    aggregates over the user's posts.
    """
    keep = ["full_username", "user_name", "user_location", "user_followers_count",
            "user_verified", "year", "month", "day", "hour"]
    best = F.max(F.struct("created_at", "tweet_id", *keep)).alias("_p")
    found = posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(best, *more)
    return found.select("user_id", F.col("_p.full_username").alias("Full_UserName"),
                        *[F.col(f"_p.{c}").alias(c) for c in keep[1:]], *found.columns[2:])


def author_rows(posts: DataFrame) -> DataFrame:
    """The latest profile of every author and, as ``posts``, the number of their posts."""
    return latest_profiles(posts, F.count(F.lit(1)).alias("posts"))


def topic_filter(df: DataFrame, clauses, tags=(), text: str = "text") -> DataFrame:
    """Keep rows on a topic: the text's tokens hold every word of some clause,
    or the text holds '#tag' for a listed tag as a whole token.  Case and word
    order do not matter; NULL text never matches."""
    toks = word_tokens(text)
    cond = F.lit(False)
    for clause in clauses:
        words = [w.lower() for w in clause]
        if not words:
            continue
        c = F.lit(True)
        for w in words:
            c = c & F.array_contains(toks, w)
        cond = cond | c
    tag_list = [t.lower().lstrip("#") for t in tags]
    if tag_list:
        found = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"#([\p{L}\p{M}\p{N}_]+)"), 1)
        cond = cond | F.arrays_overlap(found, F.array(*[F.lit(t) for t in tag_list]))
    return df.where(F.col(text).isNotNull() & F.coalesce(cond, F.lit(False)))


def _ts(value) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def time_range_filter(df: DataFrame, start, end, prune_hours: bool = False) -> DataFrame:
    """Keep rows whose UTC ``created_at`` lies in ``[start, end)``.

    ``created_at`` text ('yyyy-MM-dd HH:mm:ss[.f]') sorts in time order, so a
    plain string range on it is pushed to the Parquet scan and skips row
    groups outside the range; the exact test on the parsed time follows.
    With ``prune_hours`` (for tables whose hour partitions were derived from
    ``created_at`` by the writer) a predicate on the partition columns also
    skips every hour directory outside the range; rows without hour parts
    are kept for the exact test.
    """
    s, e = _ts(start), _ts(end)
    # Whole seconds as text; an end with a fraction is rounded up.
    whole_end = e if not e.microsecond else e + timedelta(seconds=1)
    lo_txt, hi_txt = s.strftime("%Y-%m-%d %H:%M:%S"), whole_end.strftime("%Y-%m-%d %H:%M:%S")
    ts = created_at_ntz("created_at")
    lo = F.lit(s.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    hi = F.lit(e.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    cond = ((F.col("created_at") >= lo_txt) & (F.col("created_at") <= hi_txt)
            & (ts >= lo) & (ts < hi))
    if prune_hours:
        k0 = s.year * 1_000_000 + s.month * 10_000 + s.day * 100 + s.hour
        k1 = e.year * 1_000_000 + e.month * 10_000 + e.day * 100 + e.hour
        parts_missing = (F.col("year").isNull() | F.col("month").isNull()
                         | F.col("day").isNull() | F.col("hour").isNull())
        cond = cond & (parts_missing | (F.col("year").between(s.year, e.year)
                                        & hour_key().between(k0, k1)))
    return df.where(cond)
