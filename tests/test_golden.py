"""The nine reports in both modes on six hand-made landing rows whose
results were worked out by hand (redelivery, shared band edges, tier edges,
an out-of-range follower count, URL fragments, non-ASCII tags)."""

import pytest
from pyspark.sql import functions as F

from postlake.operators.posts import topic_filter
from postlake.plans import facts

LANDING = ("created_at string, text string, likes int, retweet_count int, impression_count int, "
           "tweet_id string, user_id string, user_followers_count int, user_name string, "
           "full_username string, user_location string, user_verified boolean, country_code string, "
           "lang string, country_name string, city string, year int, month int, day int, hour int")


def _row(tid, uid, time, lang, likes, followers, location, text):
    h = int(time[:2])
    return (f"2023-05-01 {time}", text, likes, 0, likes * 10, tid, uid, followers, uid, uid,
            location, False, None, lang, None, None, 2023, 5, 1, h)


@pytest.fixture(scope="module")
def inputs(spark):
    # Made-up posts for the test.
    rows = [
        _row("t1", "u1", "10:05:00", "en", 3, 10000, "Kyiv", "good talks #Peace #Talks"),
        _row("t2", "u1", "10:30:00", "en", 1, 10000, "Kyiv", "terrible day #peace"),
        _row("t3", "u2", "10:30:00", "en", 0, 1000, None, "update @u1 http://x.test/a#frag"),
        _row("t4", "u3", "11:00:00", "en", 5, 10001, "Paris", "great news #Peace"),
        _row("t4", "u3", "11:00:00", "en", 5, 10001, "Paris", "great news #Peace"),
        _row("t5", "u4", "11:59:59", "uk", 2, 300000001, "Kyiv", "#Київ"),
    ]
    landing = spark.createDataFrame(rows, LANDING)
    lexicon = spark.createDataFrame(
        [("great", "polarity", 0.75), ("good", "polarity", 0.5), ("bad", "polarity", -0.5),
         ("terrible", "polarity", -1.0), ("very", "intensifier", 1.5), ("not", "negator", -0.5)],
        "word string, kind string, weight float")
    fw = spark.createDataFrame([("the", "en"), ("die", "de")], "word string, lang string")
    return landing, lexicon, fw


def _set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is not None, x) for x in r))


def _tier(c):
    return F.regexp_replace(c, " Influencer", "")


EXPECTED = {
    ("hashtag_spread", "as_written"): [("", 11, 1), ("Peace", 10, 1), ("Peace", 11, 4),
                                       ("frag", 10, 1), ("peace", 10, 1)],
    ("hashtag_spread", "corrected"): [("peace", 10, 2), ("peace", 11, 1), ("talks", 10, 1),
                                      ("київ", 11, 1)],
    ("sentiment_distribution", "as_written"): [("Negative", 2), ("Neutral", 2), ("Positive", 3)],
    ("sentiment_distribution", "corrected"): [("Negative", 1), ("Neutral", 1), ("Positive", 2)],
    ("user_influence", "as_written"): [("u1", "Micro"), ("u1", "Micro"), ("u2", "Nano"),
                                       ("u3", "Macro"), ("u3", "Macro")],
    ("user_influence", "corrected"): [("u1", "Micro"), ("u2", "Nano"), ("u3", "Macro"), ("u4", "Giga")],
    ("top_influencers", "as_written"): [("u1", 2), ("u3", 1), ("u4", 1)],
    ("top_influencers", "corrected"): [("u1", 2), ("u3", 1), ("u4", 1)],
    ("location_volume", "as_written"): [(None, 1), ("Kyiv", 5), ("Paris", 4)],
    ("location_volume", "corrected"): [(None, 1), ("Kyiv", 3), ("Paris", 1)],
    ("hourly_activity", "as_written"): [(10, 3, 4, -0.166667, 2), (11, 2, 22, 0.75, 2)],
    ("hourly_activity", "corrected"): [(10, 3, 4, -0.166667, 2), (11, 2, 7, 0.75, 2)],
    ("hashtag_counts", "as_written"): [("", 1), ("frag", 1), ("peace", 4)],
    ("hashtag_counts", "corrected"): [("peace", 3), ("talks", 1), ("київ", 1)],
    ("sentiment_by_influence", "as_written"): [
        ("Negative", "Micro", 2), ("Negative", "Nano", 1), ("Neutral", "Micro", 2),
        ("Neutral", "Nano", 1), ("Positive", "Macro", 4), ("Positive", "Micro", 2)],
    ("sentiment_by_influence", "corrected"): [
        ("Negative", "Micro", 1), ("Neutral", "Nano", 1), ("Positive", "Macro", 1),
        ("Positive", "Micro", 1)],
    ("user_sentiment", "as_written"): [
        ("u1", "Negative", "Micro", 2), ("u1", "Neutral", "Micro", 2), ("u1", "Positive", "Micro", 2),
        ("u2", "Negative", "Nano", 1), ("u2", "Neutral", "Nano", 1), ("u3", "Positive", "Macro", 4)],
    ("user_sentiment", "corrected"): [
        ("u1", "Negative", "Micro", 1), ("u1", "Positive", "Micro", 1), ("u2", "Neutral", "Nano", 1),
        ("u3", "Positive", "Macro", 1)],
}


@pytest.mark.parametrize("report,mode", sorted(EXPECTED))
def test_golden(inputs, report, mode):
    landing, lex, fw = inputs
    scored = facts.scored_posts(landing, lex, fw, mode)
    if report == "hashtag_spread":
        got = _set(facts.hashtag_spread(landing, mode), ["hashtags", "hour", "tweet_count"])
    elif report == "sentiment_distribution":
        got = _set(facts.sentiment_distribution(scored, mode), ["sentiment_category", "tweet_count"])
    elif report == "user_influence":
        got = _set(facts.user_influence(landing, mode),
                   ["user_name", _tier("influential_category")])
    elif report == "top_influencers":
        got = _set(facts.top_influencers(landing, mode), ["user_id", "tweet_count"])
    elif report == "location_volume":
        got = _set(facts.location_volume(landing, mode), ["user_location", "tweet_count"])
    elif report == "hourly_activity":
        got = [(r[0], r[1], r[2], round(r[3], 6), r[4]) for r in _set(
            facts.hourly_activity(scored, mode), ["hour", "tweet_count", "total_likes",
                                                  "avg_sentiment_score", "unique_users_count"])]
    elif report == "hashtag_counts":
        got = _set(facts.hashtag_counts(landing, mode), ["hashtag", "count"])
    elif report == "sentiment_by_influence":
        got = _set(facts.sentiment_by_influence(scored, mode),
                   ["sentiment_category", _tier("influential_category"), "tweet_count"])
    else:
        got = _set(facts.user_sentiment(scored, mode),
                   ["user_id", "sentiment_category", _tier("influential_category"), "tweet_count"])
    want = EXPECTED[(report, mode)]
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_topic_filter_clauses(spark):
    # Made-up posts for the test.
    df = spark.createDataFrame([("Agreement in #Minsk",), ("Minsk disagreement",), (None,),
                                ("talk of #Diplomacy now",), ("#diplomacyX",)], "text string")
    kept = [r.text for r in topic_filter(df, [["minsk", "agreement"]], ["diplomacy"]).collect()]
    assert sorted(kept) == ["Agreement in #Minsk", "talk of #Diplomacy now"]
