"""Sentiment bands and influencer tiers, and the range joins against them.

Both band tables are tiny and fixed (3 and 9 rows), so they are broadcast;
the range join then runs as a broadcast nested-loop join with no shuffle of
the large side.  ``mode='as_written'`` uses closed intervals on both ends
(a score of exactly 0.0 or 0.5 falls in two bands, follower counts above
300,000,000 in none); ``mode='corrected'`` makes every band half-open with a
closed top band and leaves the top tier open-ended.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AS_WRITTEN = "as_written"
CORRECTED = "corrected"

# Sentiment bands (label, lower edge, upper edge) as stored in the warehouse.
SENTIMENT_BANDS = [
    ("Positive", 0.5, 1.0),
    ("Neutral", 0.0, 0.5),
    ("Negative", -1.0, 0.0),
]

# Influencer tiers (lower edge, upper edge, label) by follower count.
INFLUENCE_TIERS = [
    (0, 1000, "Nano Influencer"),
    (1001, 10000, "Micro Influencer"),
    (10001, 100000, "Macro Influencer"),
    (100001, 1000000, "Mega Influencer"),
    (1000001, 5000000, "Super Influencer"),
    (5000001, 10000000, "Hyper Influencer"),
    (10000001, 50000000, "Power Influencer"),
    (50000001, 100000000, "Mighty Influencer"),
    (100000001, 300000000, "Giga Influencer"),
]


def check_mode(mode: str) -> str:
    if mode not in (AS_WRITTEN, CORRECTED):
        raise ValueError(f"mode must be {AS_WRITTEN!r} or {CORRECTED!r}, not {mode!r}")
    return mode


def _constant_table(spark: SparkSession, rows: list[tuple], columns: dict[str, str]) -> DataFrame:
    """A table written out in the query, so that Spark knows its size when it
    plans a join."""
    values = ", ".join("(" + ", ".join(map(repr, r)) + ")" for r in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(columns)})").select(
        *[F.col(c).cast(kind) for c, kind in columns.items()])


def sentiment_bands(spark: SparkSession) -> DataFrame:
    """The sentiment band table: sentiment_category, sentiment_score_Min,
    sentiment_score_Max (FLOAT)."""
    return _constant_table(spark, SENTIMENT_BANDS, {
        "sentiment_category": "string", "sentiment_score_Min": "float", "sentiment_score_Max": "float"})


def influence_bands(spark: SparkSession) -> DataFrame:
    """The influencer tier table: followers_count_Min, followers_count_Max
    (INT), influential_category."""
    return _constant_table(spark, INFLUENCE_TIERS, {
        "followers_count_Min": "int", "followers_count_Max": "int", "influential_category": "string"})


def sentiment_band_join(df: DataFrame, bands: DataFrame, score: str = "sentiment_score",
                        mode: str = AS_WRITTEN) -> DataFrame:
    """Range-join each row to the bands its score falls in (NULL: none)."""
    check_mode(mode)
    # NULL scores become NaN, which lies above every band and so matches
    # none.  Written this way the condition is not null-intolerant, so the
    # optimizer infers no `score IS NOT NULL` filter to push below the
    # scoring projection (which would evaluate the scorer twice).
    s = F.coalesce(F.col(score), F.lit(float("nan")).cast("float"))
    lo, hi = F.col("sentiment_score_Min"), F.col("sentiment_score_Max")
    if mode == AS_WRITTEN:
        cond = (s >= lo) & (s <= hi)
    else:
        top = F.col("sentiment_score_Max") == F.lit(1.0)
        cond = (s >= lo) & ((s < hi) | (top & (s <= hi)))
    return df.join(bands.select("sentiment_category", "sentiment_score_Min", "sentiment_score_Max"), cond) \
        .drop("sentiment_score_Min", "sentiment_score_Max")


def influence_band_join(df: DataFrame, bands: DataFrame, followers: str = "user_followers_count",
                        mode: str = AS_WRITTEN) -> DataFrame:
    """Range-join each row to its tier by follower count (NULL: none)."""
    check_mode(mode)
    f, lo, hi = F.col(followers), F.col("followers_count_Min"), F.col("followers_count_Max")
    if mode == AS_WRITTEN:
        cond = (f >= lo) & (f <= hi)
    else:
        top = hi == F.lit(max(t[1] for t in INFLUENCE_TIERS))
        cond = (f >= lo) & ((f <= hi) | top)
    return df.join(bands.select("followers_count_Min", "followers_count_Max", "influential_category"), cond) \
        .drop("followers_count_Min", "followers_count_Max")


def sentiment_category(score, mode: str = CORRECTED) -> Column:
    """The single band label of a score under half-open bands (corrected
    rule), as an expression; NULL for NULL scores."""
    check_mode(mode)
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s < 0.0, "Negative").when(s < 0.5, "Neutral")
            .when(s.isNotNull(), "Positive"))


def influence_category(followers, mode: str = CORRECTED) -> Column:
    """The tier label of a follower count as an expression (NULL, negative
    and - as written - above-top counts have none)."""
    check_mode(mode)
    f = F.col(followers) if isinstance(followers, str) else followers
    expr = None
    for i, (lo, hi, label) in enumerate(INFLUENCE_TIERS):
        last = i == len(INFLUENCE_TIERS) - 1
        cond = (f >= lo) & (f <= hi) if not (last and mode == CORRECTED) else (f >= lo)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
