"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one self-contained query over the input tables registered
as views under their own names (``landing_posts``, ``lexicon``,
``function_words``, ``post_lines``, ``search_pages``).  They are written
independently of the Spark plans - row by row, with window functions where
the Spark jobs use pre-aggregation - so the test suite can compare both.
Means are rounded by the comparison, not here.
"""

# Deduplicated posts: per tweet_id the row with the greatest
# impression_count, likes, created_at, then the other columns in table order.
_DEDUP = r"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY
      impression_count DESC NULLS LAST, likes DESC NULLS LAST, created_at DESC NULLS LAST,
      text DESC NULLS LAST, retweet_count DESC NULLS LAST, user_id DESC NULLS LAST,
      user_followers_count DESC NULLS LAST, user_name DESC NULLS LAST,
      full_username DESC NULLS LAST, user_location DESC NULLS LAST,
      user_verified DESC NULLS LAST, country_code DESC NULLS LAST, lang DESC NULLS LAST,
      country_name DESC NULLS LAST, city DESC NULLS LAST, year DESC NULLS LAST,
      month DESC NULLS LAST, day DESC NULLS LAST, hour DESC NULLS LAST) AS rn
    FROM landing_posts WHERE tweet_id IS NOT NULL) WHERE rn = 1)"""

# Latest profile per user among deduplicated posts.
_LATEST = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY created_at DESC NULLS LAST, tweet_id DESC) AS rn
    FROM dedup WHERE user_id IS NOT NULL) WHERE rn = 1)"""

# Distinct lower-cased hashtags per deduplicated post, links removed first.
_TAGS = r"""
tags AS (
  SELECT DISTINCT tweet_id, hashtag FROM (
    SELECT tweet_id, unnest(regexp_extract_all(
      lower(regexp_replace(text, 'http\S+', '', 'g')), '#([\p{L}\p{M}\p{N}_]+)', 1)) AS hashtag
    FROM dedup WHERE text IS NOT NULL))"""


def _scored(src: str) -> str:
    """CTEs ending in ``scored``: the rows of ``src`` with sentiment_score."""
    return rf"""
lex AS (SELECT lower(word) AS word, kind, CAST(weight AS DOUBLE) AS w FROM lexicon),
fw AS (SELECT DISTINCT lower(word) AS word, lang FROM function_words),
txt AS (SELECT DISTINCT text, lang FROM {src} WHERE text IS NOT NULL),
ltok AS (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}\p{{N}}_]+')) AS tok
         FROM (SELECT DISTINCT text FROM txt WHERE lang IS NULL)),
lcnt AS (SELECT l.text, f.lang, count(*) AS c FROM ltok l JOIN fw f ON f.word = l.tok
         GROUP BY l.text, f.lang),
det AS (SELECT text, first(lang ORDER BY c DESC, lang ASC) AS lang FROM lcnt GROUP BY text),
txt_en AS (SELECT t.text, t.lang FROM txt t LEFT JOIN det d ON d.text = t.text
           WHERE t.lang = 'en' OR (t.lang IS NULL AND d.lang = 'en')),
stok AS (SELECT text, lang, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '[a-z]+') AS t
         FROM txt_en),
pos AS (SELECT text, lang, t[i] AS w0, CASE WHEN i > 1 THEN t[i - 1] END AS p1,
               CASE WHEN i > 2 THEN t[i - 2] END AS p2
        FROM (SELECT text, lang, t, unnest(range(1, len(t) + 1)) AS i FROM stok)),
hits AS (SELECT p.text, p.lang,
           greatest(-1.0, least(1.0, pl.w * coalesce(it.w, 1.0)
             * coalesce(CASE WHEN it.w IS NOT NULL THEN n2.w ELSE n1.w END, 1.0))) AS h
         FROM pos p JOIN lex pl ON pl.kind = 'polarity' AND pl.word = p.w0
         LEFT JOIN lex it ON it.kind = 'intensifier' AND it.word = p.p1
         LEFT JOIN lex n1 ON n1.kind = 'negator' AND n1.word = p.p1
         LEFT JOIN lex n2 ON n2.kind = 'negator' AND n2.word = p.p2),
sc AS (SELECT e.text, e.lang, CAST(coalesce(avg(h.h), 0.0) AS FLOAT) AS score
       FROM txt_en e LEFT JOIN hits h ON h.text = e.text AND h.lang IS NOT DISTINCT FROM e.lang
       GROUP BY e.text, e.lang),
scored AS (SELECT s.*, sc.score AS sentiment_score FROM {src} s
           LEFT JOIN sc ON sc.text = s.text AND sc.lang IS NOT DISTINCT FROM s.lang)"""


_SBANDS_AS_WRITTEN = """
sb AS (SELECT * FROM (VALUES ('Positive', 0.5, 1.0), ('Neutral', 0.0, 0.5),
       ('Negative', -1.0, 0.0)) v(sentiment_category, lo, hi))"""

_TIERS = """
tiers AS (SELECT * FROM (VALUES (0, 1000, 'Nano Influencer'), (1001, 10000, 'Micro Influencer'),
  (10001, 100000, 'Macro Influencer'), (100001, 1000000, 'Mega Influencer'),
  (1000001, 5000000, 'Super Influencer'), (5000001, 10000000, 'Hyper Influencer'),
  (10000001, 50000000, 'Power Influencer'), (50000001, 100000000, 'Mighty Influencer'),
  (100000001, 300000000, 'Giga Influencer')) v(lo, hi, influential_category))"""

_CAT_CORRECTED = ("CASE WHEN sentiment_score < 0.0 THEN 'Negative' WHEN sentiment_score < 0.5 "
                  "THEN 'Neutral' WHEN sentiment_score IS NOT NULL THEN 'Positive' END")


def _tier_corrected(col: str) -> str:
    return (f"(SELECT influential_category FROM tiers WHERE {col} >= lo AND "
            f"({col} <= hi OR hi = 300000000))")


_LANDING_COLS = ("created_at, text, likes, retweet_count, impression_count, tweet_id, user_id, "
                 "user_followers_count, user_name, full_username, user_location, user_verified, "
                 "country_code, lang, country_name, city, year, month, day, hour")

_CLEAN_AS_WRITTEN = (r"regexp_replace(regexp_replace(regexp_replace(text, 'http\S+', '', 'g'),"
                     r" '@\w+', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')")
_CLEAN_CORRECTED = (r"trim(regexp_replace(regexp_replace(regexp_replace(text, 'http\S+', '', 'g'),"
                    r" '(^|[^\p{L}\p{N}_])@\w+', '\1', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')")

DEDUPE_LANDING_SQL = f"WITH {_DEDUP} SELECT {_LANDING_COLS} FROM dedup"

SCORE_SENTIMENT_SQL = (f"WITH {_scored('landing_posts')} "
                       "SELECT tweet_id, lang, sentiment_score FROM scored")

DETECT_LANGUAGE_SQL = r"""
WITH fw AS (SELECT DISTINCT lower(word) AS word, lang FROM function_words),
ltok AS (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+')) AS tok
         FROM (SELECT DISTINCT text FROM landing_posts WHERE text IS NOT NULL)),
lcnt AS (SELECT l.text, f.lang, count(*) AS c FROM ltok l JOIN fw f ON f.word = l.tok
         GROUP BY l.text, f.lang),
det AS (SELECT text, first(lang ORDER BY c DESC, lang ASC) AS lang FROM lcnt GROUP BY text)
SELECT p.tweet_id, p.lang, coalesce(d.lang, 'und') AS detected_lang
FROM landing_posts p LEFT JOIN det d ON d.text = p.text"""

APPLY_CUSTOM_SCORER_SQL = """
SELECT tweet_id, text, CAST(length(text) / 100.0 AS FLOAT) AS score FROM landing_posts"""

CLEAN_POST_TEXT_SQL = f"""
SELECT tweet_id, {_CLEAN_AS_WRITTEN} AS text_as_written, {_CLEAN_CORRECTED} AS text_corrected
FROM landing_posts"""

EXTRACT_HASHTAGS_SQL = f"WITH {_DEDUP}, {_TAGS} SELECT tweet_id, hashtag FROM tags"

TOPIC_FILTER_POSTS_SQL = rf"""
WITH t AS (SELECT *, regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}\p{{N}}_]+') AS toks,
                  regexp_extract_all(lower(text), '#([\p{{L}}\p{{M}}\p{{N}}_]+)', 1) AS tg
           FROM landing_posts WHERE text IS NOT NULL)
SELECT {_LANDING_COLS} FROM t
WHERE list_contains(toks, 'ceasefire')
   OR (list_contains(toks, 'peace') AND list_contains(toks, 'talks'))
   OR (list_contains(toks, 'border') AND list_contains(toks, 'convoy'))
   OR list_contains(tg, 'humanitarianaid') OR list_contains(tg, 'diplomacy')"""

POSTS_IN_TIME_RANGE_SQL = f"""
SELECT {_LANDING_COLS} FROM landing_posts
WHERE TRY_CAST(created_at AS TIMESTAMP) >= TIMESTAMP '2025-03-05 00:00:00'
  AND TRY_CAST(created_at AS TIMESTAMP) < TIMESTAMP '2025-03-06 00:00:00'"""

ENRICH_POSTS_SQL = f"""
WITH {_scored('landing_posts')}
SELECT user_id, tweet_id, likes, {_CLEAN_AS_WRITTEN} AS text, lang, sentiment_score,
       regexp_extract(text, '#(\\w+)', 1) AS hashtags, year, month, day, hour
FROM scored"""

ENRICH_POSTS_CORRECTED_SQL = rf"""
WITH {_DEDUP}, {_scored('dedup')},
tl AS (SELECT *, regexp_extract_all(lower(regexp_replace(text, 'http\S+', '', 'g')),
                  '#([\p{{L}}\p{{M}}\p{{N}}_]+)', 1) AS tag_list FROM scored)
SELECT user_id, tweet_id, likes, {_CLEAN_CORRECTED} AS text, lang, sentiment_score,
       CASE WHEN text IS NULL THEN NULL ELSE array_to_string(
         list_filter(tag_list, lambda x, i: list_position(tag_list, x) = i), ',') END AS hashtags,
       year, month, day, hour
FROM tl"""

TEXT_DIMENSION_SQL = "SELECT user_id, tweet_id, likes, text, lang, year, month, day, hour FROM landing_posts"

USER_DIMENSION_SQL = """
SELECT user_id, full_username AS Full_UserName, user_name, user_location, user_followers_count,
       user_verified, year, month, day, hour FROM landing_posts"""

USER_DIMENSION_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_LATEST}
SELECT user_id, full_username AS Full_UserName, user_name, user_location, user_followers_count,
       user_verified, year, month, day, hour FROM latest"""

GEO_DIMENSION_SQL = """
SELECT tweet_id, country_code, country_name, city, year, month, day, hour FROM landing_posts"""

HASHTAG_SPREAD_SQL = r"""
SELECT regexp_extract(a.text, '#(\w+)', 1) AS hashtags, b.year, b.month, b.day, b.hour,
       count(*) AS tweet_count
FROM landing_posts a JOIN landing_posts b ON a.tweet_id = b.tweet_id
GROUP BY ALL"""

HASHTAG_SPREAD_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_TAGS}
SELECT t.hashtag AS hashtags, d.year, d.month, d.day, d.hour, count(*) AS tweet_count
FROM tags t JOIN dedup d ON d.tweet_id = t.tweet_id GROUP BY ALL"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH {_scored('landing_posts')}, {_SBANDS_AS_WRITTEN}
SELECT sb.sentiment_category, count(s.tweet_id) AS tweet_count
FROM scored s JOIN sb ON s.sentiment_score >= sb.lo AND s.sentiment_score <= sb.hi
GROUP BY ALL"""

SENTIMENT_DISTRIBUTION_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_scored('dedup')}
SELECT {_CAT_CORRECTED} AS sentiment_category, count(*) AS tweet_count
FROM scored WHERE sentiment_score IS NOT NULL GROUP BY ALL"""

USER_INFLUENCE_SQL = f"""
WITH {_TIERS}
SELECT p.user_name, t.influential_category, p.user_followers_count
FROM landing_posts p JOIN tiers t ON p.user_followers_count >= t.lo AND p.user_followers_count <= t.hi"""

USER_INFLUENCE_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_LATEST}, {_TIERS}
SELECT l.user_name, t.influential_category, l.user_followers_count
FROM latest l JOIN tiers t ON l.user_followers_count >= t.lo
 AND (l.user_followers_count <= t.hi OR t.hi = 300000000)"""

TOP_INFLUENCERS_SQL = """
WITH prof AS (SELECT DISTINCT user_id, full_username AS Full_UserName, user_location,
                     user_followers_count FROM landing_posts
              WHERE user_id IS NOT NULL AND user_followers_count >= 10000),
cnt AS (SELECT user_id, count(DISTINCT tweet_id) AS tweet_count FROM landing_posts
        WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.*, coalesce(c.tweet_count, 0) AS tweet_count FROM prof p LEFT JOIN cnt c USING (user_id)
ORDER BY tweet_count DESC, user_id ASC NULLS FIRST, Full_UserName ASC NULLS FIRST,
         user_location ASC NULLS FIRST, user_followers_count ASC NULLS FIRST
LIMIT 10"""

TOP_INFLUENCERS_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_LATEST},
cnt AS (SELECT user_id, count(*) AS tweet_count FROM dedup GROUP BY user_id)
SELECT l.user_id, l.full_username AS Full_UserName, l.user_location, l.user_followers_count,
       c.tweet_count
FROM latest l JOIN cnt c USING (user_id) WHERE l.user_followers_count >= 10000
ORDER BY tweet_count DESC, user_id ASC LIMIT 10"""

LOCATION_VOLUME_SQL = """
SELECT u.user_location, count(t.tweet_id) AS tweet_count
FROM landing_posts u JOIN landing_posts t ON u.user_id = t.user_id
GROUP BY ALL"""

LOCATION_VOLUME_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_LATEST}
SELECT l.user_location, count(*) AS tweet_count
FROM dedup d JOIN latest l ON l.user_id = d.user_id GROUP BY ALL"""

HOURLY_ACTIVITY_SQL = f"""
WITH {_scored('landing_posts')}
SELECT b.year, b.month, b.day, b.hour, count(DISTINCT a.tweet_id) AS tweet_count,
       CAST(sum(a.likes) AS BIGINT) AS total_likes, avg(a.sentiment_score) AS avg_sentiment_score,
       count(DISTINCT a.user_id) AS unique_users_count
FROM scored a JOIN landing_posts b ON a.tweet_id = b.tweet_id
GROUP BY ALL"""

HOURLY_ACTIVITY_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_scored('dedup')}
SELECT year, month, day, hour, count(*) AS tweet_count, CAST(sum(likes) AS BIGINT) AS total_likes,
       avg(sentiment_score) AS avg_sentiment_score, count(DISTINCT user_id) AS unique_users_count
FROM scored GROUP BY ALL"""

HASHTAG_COUNTS_SQL = r"""
SELECT lower(regexp_extract(text, '#(\w+)', 1)) AS hashtag, count(*) AS count
FROM landing_posts WHERE text IS NOT NULL GROUP BY ALL"""

HASHTAG_COUNTS_CORRECTED_SQL = f"""
WITH {_DEDUP}, {_TAGS}
SELECT hashtag, count(*) AS count FROM tags GROUP BY ALL"""

SENTIMENT_BY_INFLUENCE_SQL = f"""
WITH {_scored('landing_posts')}, {_SBANDS_AS_WRITTEN}, {_TIERS}
SELECT sb.sentiment_category, ti.influential_category, count(*) AS tweet_count
FROM scored t JOIN landing_posts u ON t.user_id = u.user_id
JOIN sb ON t.sentiment_score >= sb.lo AND t.sentiment_score <= sb.hi
JOIN tiers ti ON u.user_followers_count >= ti.lo AND u.user_followers_count <= ti.hi
GROUP BY ALL"""

USER_SENTIMENT_SQL = f"""
WITH {_scored('landing_posts')}, {_SBANDS_AS_WRITTEN}, {_TIERS}
SELECT u.user_id, sb.sentiment_category, ti.influential_category, count(t.tweet_id) AS tweet_count
FROM scored t JOIN landing_posts u ON t.user_id = u.user_id
JOIN sb ON t.sentiment_score >= sb.lo AND t.sentiment_score <= sb.hi
JOIN tiers ti ON u.user_followers_count >= ti.lo AND u.user_followers_count <= ti.hi
GROUP BY ALL HAVING count(t.tweet_id) > 0"""

_CORRECTED_MATCHES = f"""
WITH {_DEDUP}, {_LATEST}, {_scored('dedup')}, {_TIERS},
m AS (SELECT s.user_id, {_CAT_CORRECTED} AS sentiment_category,
             {_tier_corrected('l.user_followers_count')} AS influential_category
      FROM scored s JOIN latest l ON l.user_id = s.user_id
      WHERE s.sentiment_score IS NOT NULL)"""

SENTIMENT_BY_INFLUENCE_CORRECTED_SQL = _CORRECTED_MATCHES + """
SELECT sentiment_category, influential_category, count(*) AS tweet_count
FROM m WHERE influential_category IS NOT NULL GROUP BY ALL"""

USER_SENTIMENT_CORRECTED_SQL = _CORRECTED_MATCHES + """
SELECT user_id, sentiment_category, influential_category, count(*) AS tweet_count
FROM m WHERE influential_category IS NOT NULL GROUP BY ALL"""

# ------------------------------------------------------------ analytics reports

_TIER_OF = """CASE WHEN {c} IS NULL OR {c} < 0 THEN NULL
  WHEN {c} <= 1000 THEN 'Nano Influencer' WHEN {c} <= 10000 THEN 'Micro Influencer'
  WHEN {c} <= 100000 THEN 'Macro Influencer' WHEN {c} <= 1000000 THEN 'Mega Influencer'
  WHEN {c} <= 5000000 THEN 'Super Influencer' WHEN {c} <= 10000000 THEN 'Hyper Influencer'
  WHEN {c} <= 50000000 THEN 'Power Influencer' WHEN {c} <= 100000000 THEN 'Mighty Influencer'
  ELSE 'Giga Influencer' END"""

COUNTRY_POST_VOLUME_SQL = f"""
WITH {_DEDUP}
SELECT country_code, country_name, count(*) AS posts, count(DISTINCT user_id) AS users
FROM dedup WHERE country_code IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_COUNTRY_SQL = f"""
WITH {_DEDUP}, {_scored('dedup')}
SELECT country_code, count(*) AS posts, count(sentiment_score) AS scored_posts,
       avg(sentiment_score) AS avg_sentiment_score,
       count(*) FILTER (WHERE sentiment_score < 0) AS negative,
       count(*) FILTER (WHERE sentiment_score >= 0 AND sentiment_score < 0.5) AS neutral,
       count(*) FILTER (WHERE sentiment_score >= 0.5) AS positive
FROM scored WHERE country_code IS NOT NULL GROUP BY ALL"""

HASHTAG_SENTIMENT_SQL = f"""
WITH {_DEDUP}, {_TAGS}, {_scored('dedup')}
SELECT t.hashtag, count(*) AS posts, count(s.sentiment_score) AS scored_posts,
       avg(s.sentiment_score) AS avg_sentiment_score
FROM tags t JOIN scored s ON s.tweet_id = t.tweet_id GROUP BY ALL"""

HASHTAG_SENTIMENT_DAILY_SQL = f"""
WITH {_DEDUP}, {_TAGS}, {_scored('dedup')}
SELECT t.hashtag, s.year, s.month, s.day, count(*) AS posts, count(s.sentiment_score) AS scored_posts,
       avg(s.sentiment_score) AS avg_sentiment_score,
       count(*) FILTER (WHERE s.sentiment_score < 0) AS negative,
       count(*) FILTER (WHERE s.sentiment_score >= 0 AND s.sentiment_score < 0.5) AS neutral,
       count(*) FILTER (WHERE s.sentiment_score >= 0.5) AS positive
FROM tags t JOIN scored s ON s.tweet_id = t.tweet_id
WHERE s.year IS NOT NULL AND s.month IS NOT NULL AND s.day IS NOT NULL GROUP BY ALL"""

VERIFIED_VS_UNVERIFIED_ACTIVITY_SQL = f"""
WITH {_DEDUP}, {_scored('dedup')}
SELECT year, month, day, user_verified, count(*) AS posts, CAST(sum(likes) AS BIGINT) AS total_likes,
       avg(sentiment_score) AS avg_sentiment_score
FROM scored GROUP BY ALL"""

HASHTAG_FIRST_USE_SQL = f"""
WITH {_DEDUP}, {_TAGS},
j AS (SELECT t.hashtag, d.created_at, d.tweet_id, d.user_id FROM tags t JOIN dedup d USING (tweet_id)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY created_at, tweet_id) rn
      FROM j WHERE created_at IS NOT NULL) WHERE rn = 1)
SELECT f.hashtag, f.created_at AS first_created_at, f.tweet_id AS first_tweet_id,
       f.user_id AS first_user_id, (SELECT count(*) FROM j WHERE j.hashtag = f.hashtag) AS posts
FROM f"""

HASHTAG_HOURLY_GROWTH_SQL = f"""
WITH {_DEDUP}, {_TAGS},
c AS (SELECT t.hashtag, d.year, d.month, d.day, d.hour, count(*) AS posts,
             make_timestamp(d.year, d.month, d.day, d.hour, 0, 0) AS ts
      FROM tags t JOIN dedup d USING (tweet_id)
      WHERE d.year IS NOT NULL AND d.month IS NOT NULL AND d.day IS NOT NULL AND d.hour IS NOT NULL
      GROUP BY t.hashtag, d.year, d.month, d.day, d.hour)
SELECT a.hashtag, a.year, a.month, a.day, a.hour, a.posts, coalesce(b.posts, 0) AS prev_posts,
       a.posts - coalesce(b.posts, 0) AS change
FROM c a LEFT JOIN c b ON b.hashtag = a.hashtag AND b.ts = a.ts - INTERVAL 1 HOUR"""

TOP_HASHTAGS_PER_DAY_SQL = f"""
WITH {_DEDUP}, {_TAGS},
c AS (SELECT d.year, d.month, d.day, t.hashtag, count(*) AS posts
      FROM tags t JOIN dedup d USING (tweet_id)
      WHERE d.year IS NOT NULL AND d.month IS NOT NULL AND d.day IS NOT NULL GROUP BY ALL)
SELECT year, month, day, CAST(tag_rank AS INTEGER) AS tag_rank, hashtag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day ORDER BY posts DESC, hashtag) AS tag_rank
  FROM c) WHERE tag_rank <= 5"""

HASHTAG_USER_REACH_DAILY_SQL = f"""
WITH {_DEDUP}, {_TAGS},
j AS (SELECT t.hashtag, d.user_id, d.year, d.month, d.day FROM tags t JOIN dedup d USING (tweet_id)
      WHERE d.year IS NOT NULL AND d.month IS NOT NULL AND d.day IS NOT NULL),
fu AS (SELECT hashtag, user_id, min(make_date(year, month, day)) AS d0 FROM j
       WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT j.hashtag, j.year, j.month, j.day, count(*) AS posts, count(DISTINCT j.user_id) AS users,
       (SELECT count(*) FROM fu WHERE fu.hashtag = j.hashtag
          AND fu.d0 = make_date(j.year, j.month, j.day)) AS new_users
FROM j GROUP BY j.hashtag, j.year, j.month, j.day"""

ENGAGEMENT_BY_TIER_SQL = f"""
WITH {_DEDUP}, {_LATEST},
t AS (SELECT user_id, {_TIER_OF.format(c='user_followers_count')} AS influential_category FROM latest)
SELECT t.influential_category, count(*) AS posts, count(DISTINCT d.user_id) AS users,
       CAST(sum(d.likes) AS BIGINT) AS total_likes,
       CAST(sum(d.impression_count) AS BIGINT) AS total_impressions, avg(d.likes) AS avg_likes
FROM dedup d JOIN t ON t.user_id = d.user_id WHERE t.influential_category IS NOT NULL GROUP BY ALL"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH {_DEDUP}
SELECT user_id, year, month, day, count(*) AS posts, CAST(sum(likes) AS BIGINT) AS likes,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM dedup WHERE user_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND day IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL"""

USER_PROFILE_VERSIONS_SQL = f"""
WITH {_DEDUP},
b AS (SELECT user_id, created_at, tweet_id, user_name, full_username, user_location, user_verified,
             {_TIER_OF.format(c='user_followers_count')} AS influential_category
      FROM dedup WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(tweet_id) OVER w IS NULL THEN 1
        WHEN (user_name, full_username, user_location, user_verified, influential_category)
             IS NOT DISTINCT FROM
             (lag(user_name) OVER w, lag(full_username) OVER w, lag(user_location) OVER w,
              lag(user_verified) OVER w, lag(influential_category) OVER w) THEN 0 ELSE 1 END AS nv
      FROM b WINDOW w AS (PARTITION BY user_id ORDER BY created_at, tweet_id)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY user_id ORDER BY created_at, tweet_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM m),
g AS (SELECT user_id, version, count(*) AS posts,
             arg_min(struct_pack(created_at, user_name, full_username, user_location, user_verified,
                                 influential_category), struct_pack(created_at, tweet_id)) AS f
      FROM v GROUP BY user_id, version)
SELECT user_id, CAST(version AS INTEGER) AS version, f.created_at AS valid_from,
       lead(f.created_at) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
       f.user_name AS user_name, f.full_username AS Full_UserName, f.user_location AS user_location,
       f.user_verified AS user_verified, f.influential_category AS influential_category, posts
FROM g"""

LANGUAGE_VOLUME_DAILY_SQL = f"""
WITH {_DEDUP}
SELECT year, month, day, lang, count(*) AS posts, count(DISTINCT user_id) AS users
FROM dedup GROUP BY ALL"""

ROLLING_24H_VOLUME_SQL = f"""
WITH {_DEDUP},
c AS (SELECT make_timestamp(year, month, day, hour, 0, 0) AS ts, count(*) AS posts FROM dedup
      WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
      GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(ts) FROM c), (SELECT max(ts) FROM c),
                                      INTERVAL 1 HOUR)) AS ts)
SELECT CAST(year(cal.ts) AS INTEGER) AS year, CAST(month(cal.ts) AS INTEGER) AS month,
       CAST(day(cal.ts) AS INTEGER) AS day, CAST(hour(cal.ts) AS INTEGER) AS hour,
       coalesce(c.posts, 0) AS posts,
       (SELECT coalesce(sum(c2.posts), 0) FROM c c2
        WHERE c2.ts <= cal.ts AND c2.ts > cal.ts - INTERVAL 24 HOUR) AS posts_24h
FROM cal LEFT JOIN c ON c.ts = cal.ts"""

LANDING_QUALITY_REPORT_SQL = """
SELECT year, month, day, hour, count(*) AS row_count,
       count(*) FILTER (WHERE tweet_id IS NULL) AS null_tweet_id,
       count(tweet_id) - count(DISTINCT tweet_id) AS redelivered,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE user_followers_count IS NULL) AS null_followers,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created_at
FROM landing_posts GROUP BY ALL"""

MOST_MENTIONED_ACCOUNTS_SQL = rf"""
WITH {_DEDUP},
m AS (SELECT DISTINCT tweet_id, user_id, lower(h) AS handle FROM (
        SELECT tweet_id, user_id, unnest(regexp_extract_all(text, '(?:^|[^\p{{L}}\p{{N}}_])@(\w+)', 1)) AS h
        FROM dedup WHERE text IS NOT NULL)),
k AS (SELECT DISTINCT lower(user_name) AS handle FROM landing_posts WHERE user_name IS NOT NULL)
SELECT m.handle, count(*) AS posts, count(DISTINCT m.user_id) AS authors,
       bool_or(k.handle IS NOT NULL) AS is_known
FROM m LEFT JOIN k ON k.handle = m.handle GROUP BY m.handle"""

SHARED_LINK_HOSTS_SQL = rf"""
WITH {_DEDUP},
l AS (SELECT DISTINCT tweet_id, user_id, lower(h) AS host FROM (
        SELECT tweet_id, user_id, unnest(regexp_extract_all(text, '(?i)https?://([^\s/?#:]*)\S*', 1)) AS h
        FROM dedup WHERE text IS NOT NULL) WHERE h <> '')
SELECT host, count(*) AS posts, count(DISTINCT user_id) AS users FROM l GROUP BY host"""

DUPLICATE_TEXT_GROUPS_SQL = f"""
WITH {_DEDUP},
n AS (SELECT lower({_CLEAN_CORRECTED}) AS normal_text, user_id, created_at FROM dedup
      WHERE text IS NOT NULL)
SELECT normal_text, count(*) AS posts, count(DISTINCT user_id) AS users,
       min(created_at) AS first_created_at
FROM n WHERE normal_text <> '' GROUP BY normal_text HAVING count(DISTINCT user_id) >= 3"""

# ------------------------------------------------------------ search pages

_PAGE_POSTS = """
ex AS (SELECT page_id, includes, unnest(data) AS p FROM search_pages WHERE data IS NOT NULL),
matched AS (SELECT page_id, p,
              list_filter(includes.users, lambda u: u.id = p.author_id)[1] AS u,
              list_filter(includes.places, lambda l: l.id = p.geo.place_id)[1] AS pl
            FROM ex)"""

FLATTEN_SEARCH_PAGES_SQL = f"""
WITH {_PAGE_POSTS}
SELECT page_id, p.id AS tweet_id, p.author_id AS author_id, p.created_at AS created_at,
       p.text AS text, p.lang AS lang, p.conversation_id AS conversation_id,
       p.public_metrics.like_count AS like_count, p.public_metrics.retweet_count AS retweet_count,
       p.public_metrics.impression_count AS impression_count, u.username AS username,
       u.name AS name, u.location AS location, u.verified AS verified,
       u.public_metrics.followers_count AS followers_count, pl.country_code AS country_code,
       pl.country AS country, pl.full_name AS place_full_name
FROM matched WHERE u IS NOT NULL"""

CONVERSATION_ACTIVITY_SQL = """
WITH ex AS (SELECT page_id, unnest(data) AS p FROM search_pages WHERE data IS NOT NULL),
f AS (SELECT * FROM (SELECT p.id AS id, p.conversation_id AS cid, p.author_id AS aid,
        row_number() OVER (PARTITION BY p.id ORDER BY page_id) AS rn FROM ex WHERE p.id IS NOT NULL)
      WHERE rn = 1)
SELECT cid AS conversation_id, count(*) AS posts, count(DISTINCT aid) AS authors,
       bool_or(id = cid) AS has_root
FROM f WHERE cid IS NOT NULL GROUP BY cid"""

PAGE_REFETCH_REPORT_SQL = """
SELECT min(page_id) AS first_page_id, max(page_id) AS last_page_id, count(*) AS fetches,
       CAST(any_value(len(data)) AS INTEGER) AS posts
FROM search_pages WHERE data IS NOT NULL
GROUP BY list_transform(data, lambda d: d.id), meta.next_token"""

# ------------------------------------------------------------ delivered lines

# Each line parsed: object check, id, author, counters and the UTC creation
# time (ISO-8601 with a zone), rendered as the landing text.
_LINES = r"""
pl AS (
  SELECT line_id, received_at, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM post_lines),
pj AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(value, '$.id') END AS id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.author_id') END AS author_id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.created_at') END AS created_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.public_metrics.like_count') END AS like_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.public_metrics.retweet_count') END AS rt_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.public_metrics.impression_count') END AS imp_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.user.public_metrics.followers_count') END AS fol_raw
  FROM pl),
pt AS (
  SELECT *,
    CASE WHEN regexp_matches(created_raw,
           '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(created_raw AS TIMESTAMPTZ) END AS created_tz
  FROM pj),
px AS (
  SELECT *, timezone('UTC', created_tz) AS created_utc,
    CASE WHEN regexp_matches(like_raw, '^-?[0-9]+$') THEN TRY_CAST(like_raw AS INTEGER) END AS likes,
    CASE WHEN regexp_matches(rt_raw, '^-?[0-9]+$') THEN TRY_CAST(rt_raw AS INTEGER) END AS retweet_count,
    CASE WHEN regexp_matches(imp_raw, '^-?[0-9]+$') THEN TRY_CAST(imp_raw AS INTEGER) END AS impression_count,
    CASE WHEN regexp_matches(fol_raw, '^-?[0-9]+$') THEN TRY_CAST(fol_raw AS INTEGER) END AS user_followers_count
  FROM pt),
lines AS (
  SELECT *,
    CASE WHEN created_utc IS NULL THEN NULL
         WHEN epoch_us(created_utc) % 1000000 = 0 THEN strftime(created_utc, '%Y-%m-%d %H:%M:%S')
         ELSE strftime(created_utc, '%Y-%m-%d %H:%M:%S') || '.' ||
              rtrim(lpad(CAST(epoch_us(created_utc) % 1000000 AS VARCHAR), 6, '0'), '0') END
      AS created_at
  FROM px)"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_LINES}
SELECT CAST(year(created_utc) AS INTEGER) AS year, CAST(month(created_utc) AS INTEGER) AS month,
       CAST(day(created_utc) AS INTEGER) AS day, CAST(hour(created_utc) AS INTEGER) AS hour,
       count(*) AS lines,
       count(*) FILTER (WHERE floor((epoch_us(received_at) - epoch_us(created_tz)) / 1000000) > 3600)
         AS late_lines,
       CAST(max(floor((epoch_us(received_at) - epoch_us(created_tz)) / 1000000)) AS BIGINT)
         AS max_delay_seconds
FROM lines WHERE created_utc IS NOT NULL GROUP BY ALL"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {_LINES}
SELECT line_id, received_at, value,
       CASE WHEN NOT is_obj THEN 'not_json'
            WHEN id IS NULL OR id = '' THEN 'missing_id'
            WHEN author_id IS NULL OR author_id = '' THEN 'missing_author'
            ELSE 'bad_created_at' END AS reason
FROM lines
WHERE NOT is_obj OR id IS NULL OR id = '' OR author_id IS NULL OR author_id = ''
   OR created_utc IS NULL"""

STREAM_DEDUP_POSTS_SQL = f"""
WITH {_LINES},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
      FROM lines WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
SELECT id AS tweet_id, line_id, received_at, author_id AS user_id, created_at FROM f"""

STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {_LINES},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
      FROM lines WHERE id IS NOT NULL AND id <> '' AND created_utc IS NOT NULL) WHERE rn = 1)
SELECT CAST(year(created_utc) AS INTEGER) AS year, CAST(month(created_utc) AS INTEGER) AS month,
       CAST(day(created_utc) AS INTEGER) AS day, CAST(hour(created_utc) AS INTEGER) AS hour,
       count(*) AS posts, count(DISTINCT CASE WHEN author_id <> '' THEN author_id END) AS users,
       CAST(sum(likes) AS BIGINT) AS total_likes
FROM f GROUP BY ALL"""

MERGE_POST_UPDATES_SQL = f"""
WITH {_LINES},
v AS (SELECT * FROM lines WHERE id IS NOT NULL AND id <> ''),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id DESC) AS rn,
                            count(*) OVER (PARTITION BY id) AS deliveries FROM v) WHERE rn = 1)
SELECT id AS tweet_id, line_id, received_at, likes, retweet_count, impression_count,
       user_followers_count, deliveries FROM l"""

_UTC_PARTS = """CAST(year(created_utc) AS INTEGER) AS year, CAST(month(created_utc) AS INTEGER) AS month,
       CAST(day(created_utc) AS INTEGER) AS day, CAST(hour(created_utc) AS INTEGER) AS hour"""

INGEST_POST_STREAM_SQL = f"""
WITH {_LINES}
SELECT value AS raw_tweet, created_at,
       CASE WHEN is_obj THEN json_extract_string(value, '$.text') END AS text,
       likes, retweet_count, impression_count, id AS tweet_id, author_id AS user_id,
       user_followers_count,
       CASE WHEN is_obj THEN json_extract_string(value, '$.user.username') END AS user_name,
       CASE WHEN is_obj THEN json_extract_string(value, '$.user.name') END AS Full_UserName,
       CASE WHEN is_obj THEN json_extract_string(value, '$.user.location') END AS user_location,
       CASE lower(CASE WHEN is_obj THEN json_extract_string(value, '$.user.verified') END)
            WHEN 'true' THEN true WHEN 'false' THEN false END AS user_verified,
       CASE WHEN is_obj THEN json_extract_string(value, '$.place.country_code') END AS country_code,
       CASE WHEN is_obj THEN json_extract_string(value, '$.lang') END AS lang,
       CASE WHEN is_obj THEN json_extract_string(value, '$.place.country') END AS country_name,
       CASE WHEN is_obj THEN json_extract_string(value, '$.place.full_name') END AS city,
       {_UTC_PARTS}
FROM lines"""

STREAM_SEARCH_PAGES_SQL = FLATTEN_SEARCH_PAGES_SQL

LOAD_PAGES_TO_LANDING_SQL = rf"""
WITH {_PAGE_POSTS},
f AS (SELECT p, u, pl,
        CASE WHEN regexp_matches(p.created_at,
               '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$')
             THEN timezone('UTC', TRY_CAST(p.created_at AS TIMESTAMPTZ)) END AS created_utc
      FROM matched WHERE u IS NOT NULL)
SELECT CASE WHEN created_utc IS NULL THEN NULL
            WHEN epoch_us(created_utc) % 1000000 = 0 THEN strftime(created_utc, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(created_utc, '%Y-%m-%d %H:%M:%S') || '.' ||
                 rtrim(lpad(CAST(epoch_us(created_utc) % 1000000 AS VARCHAR), 6, '0'), '0') END
         AS created_at,
       p.text AS text, p.public_metrics.like_count AS likes,
       p.public_metrics.retweet_count AS retweet_count,
       p.public_metrics.impression_count AS impression_count, p.id AS tweet_id,
       p.author_id AS user_id, u.public_metrics.followers_count AS user_followers_count,
       u.username AS user_name, u.name AS Full_UserName, u.location AS user_location,
       u.verified AS user_verified, pl.country_code AS country_code, p.lang AS lang,
       pl.country AS country_name, pl.full_name AS city,
       {_UTC_PARTS}
FROM f"""

STREAM_SENTIMENT_BY_HOUR_SQL = f"""
WITH {_LINES},
f AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(value, '$.text') END AS text,
             CASE WHEN is_obj THEN json_extract_string(value, '$.lang') END AS lang
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
            FROM lines WHERE id IS NOT NULL AND id <> '' AND created_utc IS NOT NULL) WHERE rn = 1),
{_scored('f')}
SELECT {_UTC_PARTS}, count(*) AS scored_posts, avg(sentiment_score) AS avg_sentiment_score,
       count(*) FILTER (WHERE sentiment_score < 0) AS negative,
       count(*) FILTER (WHERE sentiment_score >= 0 AND sentiment_score < 0.5) AS neutral,
       count(*) FILTER (WHERE sentiment_score >= 0.5) AS positive
FROM scored WHERE sentiment_score IS NOT NULL GROUP BY ALL"""

REGISTER_LANDING_TABLE_SQL = f"SELECT {_LANDING_COLS} FROM landing_posts"

OVERWRITE_HOUR_PARTITIONS_SQL = TEXT_DIMENSION_SQL

_FIRST_TIMED = f"""
WITH {_LINES},
f AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(value, '$.text') END AS text
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
            FROM lines WHERE id IS NOT NULL AND id <> '' AND created_utc IS NOT NULL) WHERE rn = 1)"""

STREAM_HASHTAG_WINDOWS_SQL = _FIRST_TIMED + r""",
t AS (SELECT DISTINCT id, created_utc, unnest(regexp_extract_all(
        lower(regexp_replace(text, 'http\S+', '', 'g')), '#([\p{L}\p{M}\p{N}_]+)', 1)) AS hashtag
      FROM f WHERE text IS NOT NULL),
w AS (SELECT id, hashtag, time_bucket(INTERVAL 15 MINUTE, created_utc) - k * INTERVAL 15 MINUTE AS ws
      FROM t, (SELECT unnest(range(0, 4)) AS k))
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 1 HOUR) AS window_end,
       hashtag, count(*) AS posts
FROM w GROUP BY ALL"""

STREAM_USER_SESSIONS_SQL = _FIRST_TIMED + """,
s AS (SELECT author_id, created_utc,
        CASE WHEN lag(created_utc) OVER w IS NULL
               OR created_utc - lag(created_utc) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM f WHERE author_id IS NOT NULL AND author_id <> ''
      WINDOW w AS (PARTITION BY author_id ORDER BY created_utc, id)),
n AS (SELECT *, sum(nw) OVER (PARTITION BY author_id ORDER BY created_utc
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT author_id AS user_id, timezone('UTC', min(created_utc)) AS session_start,
       timezone('UTC', max(created_utc)) AS session_end, count(*) AS posts
FROM n GROUP BY author_id, sid"""

# ------------------------------------------------------------ surges and accounts

EVENT_HOURS_SQL = f"""
WITH {_DEDUP}, {_scored('dedup')}, {_TAGS},
p AS (SELECT tweet_id, sentiment_score, make_timestamp(year, month, day, hour, 0, 0) AS ts FROM scored
      WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL),
cal AS (SELECT unnest(generate_series((SELECT min(ts) FROM p), (SELECT max(ts) FROM p), INTERVAL 1 HOUR)) AS ts),
c AS (SELECT cal.ts, count(p.ts) AS posts FROM cal LEFT JOIN p ON p.ts = cal.ts GROUP BY cal.ts),
w AS (SELECT ts, posts, avg(posts) OVER b AS m, stddev_pop(posts) OVER b AS s, count(*) OVER b AS n FROM c
      WINDOW b AS (ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
e AS (SELECT * FROM w WHERE n = 24 AND posts > m + 3 * s + 1e-9),
tag AS (SELECT e.ts, t.hashtag, sum(CASE WHEN p.ts = e.ts THEN 24 ELSE -1 END) AS rise, bool_or(p.ts = e.ts) AS used
        FROM e JOIN p ON p.ts <= e.ts AND p.ts >= e.ts - INTERVAL 24 HOUR JOIN tags t ON t.tweet_id = p.tweet_id
        GROUP BY ALL)
SELECT CAST(year(e.ts) AS INTEGER) AS year, CAST(month(e.ts) AS INTEGER) AS month, CAST(day(e.ts) AS INTEGER) AS day,
       CAST(hour(e.ts) AS INTEGER) AS hour, e.posts, e.m AS expected_posts,
       (SELECT first(hashtag ORDER BY rise DESC, hashtag) FROM tag WHERE tag.ts = e.ts AND used) AS driving_hashtag,
       (SELECT avg(sentiment_score) FROM p WHERE p.ts = e.ts) AS avg_sentiment_score,
       (SELECT avg(sentiment_score) FROM p WHERE p.ts < e.ts AND p.ts >= e.ts - INTERVAL 24 HOUR) AS prior_sentiment_score
FROM e"""

HASHTAG_SPREADERS_SQL = rf"""
WITH {_DEDUP}, {_TAGS},
first_use AS (SELECT * EXCLUDE (rn) FROM (
  SELECT lower(user_name) AS account, hashtag, created_at, text, row_number() OVER (
    PARTITION BY lower(user_name), hashtag ORDER BY created_at, tweet_id) AS rn
  FROM dedup JOIN tags USING (tweet_id) WHERE user_name IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1),
m AS (SELECT DISTINCT account, hashtag, created_at, lower(h) AS handle FROM (
  SELECT *, unnest(regexp_extract_all(text, '(?:^|[^\p{{L}}\p{{N}}_])@(\w+)', 1)) AS h FROM first_use))
SELECT m.handle, count(*) AS adoptions, count(DISTINCT m.hashtag) AS hashtags
FROM m JOIN first_use o ON o.account = m.handle AND o.hashtag = m.hashtag AND o.created_at < m.created_at
WHERE m.account <> m.handle GROUP BY m.handle"""

AUTOMATION_SIGNALS_SQL = rf"""
WITH {_DEDUP},
p AS (SELECT user_id, tweet_id, CAST(created_at AS TIMESTAMP) AS ts, text, nullif(lower({_CLEAN_CORRECTED}), '') AS form
      FROM dedup WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
q AS (SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts)) / 1e6 AS gap,
             count(*) OVER (PARTITION BY user_id, form) AS copies FROM p)
SELECT user_id, count(*) AS posts, CAST(count(DISTINCT hour(ts)) AS INTEGER) AS hours_of_day,
       count(*) FILTER (WHERE form IS NOT NULL AND copies > 1) AS repeated_posts,
       count(*) FILTER (WHERE regexp_matches(text, '(?i)https?://[^\s/?#:]')) AS link_posts,
       avg(gap) AS mean_gap_seconds, stddev_pop(gap) AS gap_stddev_seconds
FROM q GROUP BY user_id"""

AUTHOR_COUNTRIES_SQL = rf"""
WITH {_DEDUP}, {_LATEST},
n AS (SELECT country_code, unnest([country_name, city, split_part(city, ',', 1)]) AS name FROM dedup
      WHERE country_code IS NOT NULL),
norm AS (SELECT country_code, trim(regexp_replace(lower(name), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS name FROM n),
known AS (SELECT name, min(country_code) AS country_code FROM norm WHERE name <> '' GROUP BY name
          HAVING count(DISTINCT country_code) = 1),
placed AS (SELECT user_id, first(country_code ORDER BY c DESC, country_code) AS country_code FROM (
  SELECT user_id, country_code, count(*) AS c FROM dedup WHERE country_code IS NOT NULL GROUP BY ALL) GROUP BY user_id)
SELECT l.user_id, (SELECT count(*) FROM dedup d WHERE d.user_id = l.user_id) AS posts,
       coalesce(p.country_code, k.country_code) AS country_code,
       CASE WHEN p.country_code IS NOT NULL THEN 'place' WHEN k.country_code IS NOT NULL THEN 'profile' END AS basis
FROM latest l LEFT JOIN placed p ON p.user_id = l.user_id
LEFT JOIN known k ON k.name = trim(regexp_replace(lower(l.user_location), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')"""
