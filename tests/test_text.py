"""Text rules, scorer paths and the JSON-line export round trip."""

from pyspark.sql import functions as F

from postlake.functions.text import clean_text, hashtags, link_hosts, mentions
from postlake.operators.sentiment import register_sentiment_sql, score_sentiment
from postlake.plans import ingest_jobs, jobs


def test_cleaning_examples(spark):
    df = spark.createDataFrame([("hi @a  http://x.test/b ",), ("a@b.com",), (None,),
                                ("x\t\x0b\fy",)], "text string")
    rows = df.select(clean_text("text"), clean_text("text", True)).collect()
    assert [tuple(r) for r in rows] == [("hi ", "hi"), ("a.com", "a@b.com"), (None, None),
                                        ("x y", "x y")]


def test_hashtags_mentions_links(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame(
        [("great #Peace #peace,#Talks http://x.test/a#frag #Київ @Ann a@b.com "
          "HTTPS://News.Example:8080/x?u=http://inner.test/ http:// ",)], "text string")
    r = df.select(hashtags("text").alias("h"), mentions("text").alias("m"),
                  link_hosts("text").alias("l")).first()
    assert r.h == ["peace", "talks", "київ"]
    assert r.m == ["ann"]
    assert r.l == ["x.test", "news.example"]


def _letters(i: int) -> str:
    return "w" + "".join(chr(97 + int(d)) for d in str(i))


def test_large_lexicon_scores_alike_everywhere(spark, tmp_path):
    """6,000 made-up words, scored by a batch job, a stream and the SQL function."""
    n = 6000
    weight = lambda i: (i % 15 - 7) / 8
    lex = spark.createDataFrame([(_letters(i), "polarity", weight(i)) for i in range(n)],
                                "word string, kind string, weight float")
    fw = spark.createDataFrame([("the", "en")] + [(_letters(i) + "x", "de") for i in range(n)],
                               "word string, lang string")
    rows = [(i, f"the {_letters(i)} and {_letters(n - 1 - i)}", None if i % 2 else "en") for i in range(0, n, 97)]
    want = {i: (weight(i) + weight(n - 1 - i)) / 2 for i, _, _ in rows}
    posts = spark.createDataFrame(rows, "id int, text string, lang string")
    name = register_sentiment_sql(spark, lex, fw, name="score_large")
    path = str(tmp_path / "posts")
    posts.write.parquet(path)
    live = score_sentiment(spark.readStream.schema(posts.schema).parquet(path), lex, fw)
    query = live.writeStream.format("memory").queryName("large_scores").trigger(availableNow=True).start()
    query.awaitTermination()
    for got in (score_sentiment(posts, lex, fw), spark.table("large_scores"),
                posts.selectExpr("*", f"{name}(text, lang) AS sentiment_score")):
        scores = {r.id: r.sentiment_score for r in got.collect()}
        assert scores.keys() == want.keys()
        assert all(abs(scores[i] - want[i]) < 1e-6 for i in want)


def test_json_export_round_trip(spark, odd_dir):
    lines = ingest_jobs.export_post_json_lines(spark, odd_dir)
    flat = ingest_jobs.flatten_search_pages(spark, odd_dir)
    user = "struct<id:string,name:string,username:string,location:string,verified:boolean," \
           "public_metrics:struct<followers_count:int>>"
    place = "struct<country_code:string,country:string,full_name:string>"
    schema = ("id string, author_id string, created_at string, text string, lang string, "
              "conversation_id string, public_metrics struct<like_count:int,retweet_count:int,"
              f"impression_count:int>, user {user}, place {place}")
    p = lines.select("page_id", F.from_json("value", schema).alias("j"))
    back = p.select("page_id", F.col("j.id").alias("tweet_id"), F.col("j.author_id").alias("author_id"),
                    "j.created_at", "j.text", "j.lang", "j.conversation_id",
                    F.col("j.public_metrics.like_count").alias("like_count"),
                    F.col("j.public_metrics.retweet_count").alias("retweet_count"),
                    F.col("j.public_metrics.impression_count").alias("impression_count"),
                    F.col("j.user.username").alias("username"), F.col("j.user.name").alias("name"),
                    F.col("j.user.location").alias("location"), F.col("j.user.verified").alias("verified"),
                    F.col("j.user.public_metrics.followers_count").alias("followers_count"),
                    F.col("j.place.country_code").alias("country_code"),
                    F.col("j.place.country").alias("country"),
                    F.col("j.place.full_name").alias("place_full_name"))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, flat.collect()), key=key)
