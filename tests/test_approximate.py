"""Approximate reports stay inside their stated error bounds, and the
sample is a reproducible stratified subset."""

import math

from postlake.plans import jobs
from tests.compare import duck

DEDUP_TAGS = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY
      impression_count DESC NULLS LAST, likes DESC NULLS LAST, created_at DESC NULLS LAST) rn
      FROM landing_posts WHERE tweet_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT DISTINCT tweet_id, unnest(regexp_extract_all(lower(regexp_replace(text, 'http\\S+', '', 'g')),
      '#([\\p{L}\\p{M}\\p{N}_]+)', 1)) AS hashtag FROM d WHERE text IS NOT NULL)
"""


def _within(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 2)


def test_approx_unique_users_per_hour(spark, odd_dir):
    got = {tuple(r[:4]): (r[4], r[5]) for r in jobs.approx_unique_users_per_hour(spark, odd_dir).collect()}
    _, rows = duck(odd_dir, "SELECT year, month, day, hour, count(*), count(DISTINCT user_id) "
                            "FROM landing_posts GROUP BY ALL")
    assert len(got) == len(rows)
    for r in rows:
        n, a = got[tuple(r[:4])]
        assert n == r[4] and _within(a, r[5])


def test_approx_distinct_hashtags_per_day(spark, odd_dir):
    got = {tuple(r[:3]): r[3] for r in jobs.approx_distinct_hashtags_per_day(spark, odd_dir).collect()}
    _, rows = duck(odd_dir, DEDUP_TAGS + """SELECT d.year, d.month, d.day, count(DISTINCT hashtag)
        FROM t JOIN d USING (tweet_id) WHERE d.year IS NOT NULL AND d.month IS NOT NULL
        AND d.day IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(rows)
    for r in rows:
        assert _within(got[tuple(r[:3])], r[3])


def test_approx_top_hashtags(spark, odd_dir):
    got = {r.hashtag: r.approx_posts for r in jobs.approx_top_hashtags(spark, odd_dir).collect()}
    _, rows = duck(odd_dir, DEDUP_TAGS + "SELECT hashtag, count(*) c FROM t GROUP BY 1 ORDER BY 2 DESC")
    _, nrow = duck(odd_dir, "SELECT count(DISTINCT tweet_id) FROM landing_posts")
    n = nrow[0][0]
    exact = dict(rows)
    c20 = rows[min(19, len(rows) - 1)][1]
    assert len(got) == min(20, len(rows))
    for tag, c in got.items():
        assert abs(c - exact[tag]) <= 0.001 * n and exact[tag] >= c20 - 0.002 * n
    for tag, c in exact.items():
        if c > c20 + 0.002 * n:
            assert tag in got


def test_follower_quantiles_rank_error(spark, odd_dir):
    from postlake.operators.bands import CORRECTED, influence_category
    from postlake.operators.posts import dedupe_landing, latest_profiles
    prof = latest_profiles(dedupe_landing(jobs.landing(spark, odd_dir))).withColumn(
        "tier", influence_category("user_followers_count", CORRECTED)).where("tier IS NOT NULL")
    values = {}
    for r in prof.select("tier", "user_followers_count").collect():
        values.setdefault(r.tier, []).append(r.user_followers_count)
    for r in jobs.follower_quantiles_by_tier(spark, odd_dir).collect():
        xs = values[r.influential_category]
        assert r.users == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = sum(1 for x in xs if x <= v)
            assert math.floor((q - 0.01) * len(xs)) <= at_most <= math.ceil((q + 0.01) * len(xs)) or \
                sum(1 for x in xs if x < v) <= math.ceil((q + 0.01) * len(xs))


def test_sample_posts_per_hour(spark, odd_dir):
    a = jobs.sample_posts_per_hour(spark, odd_dir)
    b = jobs.sample_posts_per_hour(spark, odd_dir)
    rows = a.collect()
    assert sorted(r.tweet_id for r in rows) == sorted(r.tweet_id for r in b.collect())
    assert len({r.tweet_id for r in rows}) == len(rows)
    _, hours = duck(odd_dir, """SELECT year, month, day, hour, count(*) FROM (
        SELECT DISTINCT ON (tweet_id) * FROM landing_posts WHERE tweet_id IS NOT NULL)
        WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL GROUP BY ALL""")
    per_hour = {}
    for r in rows:
        per_hour[(r.year, r.month, r.day, r.hour)] = per_hour.get((r.year, r.month, r.day, r.hour), 0) + 1
    for h in hours:
        k, n = per_hour.get(tuple(h[:4]), 0), h[4]
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_samples_have_exact_sizes(spark):
    """Hours of every size, some without a low hash among their posts."""
    from postlake.plans.reports import sample_posts_per_hour

    posts = spark.range(2, 60).selectExpr("explode(sequence(1, id)) AS n", "id").selectExpr(
        "concat(id, '-', n) AS tweet_id", "2025 AS year", "3 AS month", "CAST(id DIV 24 + 1 AS INT) AS day",
        "CAST(id % 24 AS INT) AS hour")
    got = sample_posts_per_hour(posts, fraction=0.05).groupBy("day", "hour").count().collect()
    assert {(r.day - 1) * 24 + r.hour: r["count"] for r in got} == {
        n: int(n * 0.05 + 0.5) for n in range(10, 60)}
