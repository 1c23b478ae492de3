"""Graph and model jobs checked against brute force and held-out data."""

import math

from pyspark.sql import functions as F

from postlake.operators.graph import connected_components, join_spread, pagerank
from postlake.plans import jobs


def _power_iteration(edges, damping=0.85):
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = {v: sorted({d for s, d in edges if s == v}) for v in nodes}
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if not out[v])
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for v in nodes:
            for d in out[v]:
                new[d] += damping * r[v] / len(out[v])
        r = new
    return r


def test_pagerank_matches_power_iteration(spark):
    raw = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("e", "e"), ("a", "b"),
           ("f", "g")]
    clean = sorted({(s, d) for s, d in raw if s != d})
    want = _power_iteration(clean)
    got = {r.node: r.page_rank for r in
           pagerank(spark.createDataFrame(raw, "src string, dst string")).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8


def test_connected_components_match_union_find(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("q", "p"), ("p", "z"), ("m", "m")]
    nodes = sorted({x for e in edges for x in e} | {"solo"})
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for s, d in edges:
        a, b = find(s), find(d)
        parent[max(a, b)] = min(a, b)
    want = {v: min(u for u in nodes if find(u) == find(v)) for v in nodes}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(v,) for v in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == want


def test_one_giant_component(spark):
    """A chain with a star on one end: every node carries the same label."""
    pairs = [(i, i + 1) for i in range(300)] + [(300, 1000 + i) for i in range(3000)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    got = connected_components(nodes, edges).collect()
    assert len(got) == 3301 and {r.component for r in got} == {0}


def test_join_spread_uses_more_than_the_bare_key(spark):
    rows = spark.range(1000).select(F.expr("id % 1 + 1").alias("k"), "id")
    table = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    out = join_spread(rows, table.hint("merge"), "k")
    assert out.count() == 1000 and set(out.columns) == {"k", "id", "v"}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_salt" in plan.split("hashpartitioning(k", 1)[1][:40]


def test_hashtag_components_are_consistent(spark, odd_dir):
    rows = jobs.hashtag_cooccurrence_components(spark, odd_dir).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.component, set()).add(r.hashtag)
        assert r.component <= r.hashtag
    for r in rows:
        assert r.component_size == len(sizes[r.component])


def test_language_model_held_out_accuracy(spark, data_root):
    from postlake.operators.posts import dedupe_landing
    from postlake.plans.models import LANGS, holdout_fold, language_identification

    d = f"{data_root}/sf0.01"
    posts = dedupe_landing(jobs.landing(spark, d))
    pred, _ = language_identification(posts)
    held = posts.where(F.col("lang").isin(LANGS) & (holdout_fold() == 0)).select("tweet_id", "lang")
    j = held.join(pred, "tweet_id").collect()
    acc = sum(1 for r in j if r.lang == r.predicted_lang) / len(j)
    assert len(j) > 100 and acc >= 0.9


def test_likes_model_beats_tier_median_baseline(spark, data_root):
    from postlake.operators.bands import CORRECTED, influence_category
    from postlake.operators.posts import dedupe_landing

    d = f"{data_root}/sf0.01"
    posts = dedupe_landing(jobs.landing(spark, d)).where(
        "likes IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL "
        "AND hour IS NOT NULL").withColumn("created_at", F.coalesce("created_at", F.format_string(
            "%04d-%02d-%02d %02d:00:00", "year", "month", "day", "hour")))
    posts = posts.withColumn("tier", F.coalesce(influence_category("user_followers_count", CORRECTED),
                                                F.lit("none")))
    train = posts.where("created_at < '2025-03-10 00:00:00'")
    med = {r.tier: r.m for r in train.groupBy("tier").agg(
        F.percentile(F.log1p("likes"), 0.5).alias("m")).collect()}
    test = posts.where("created_at >= '2025-03-10 00:00:00'").select("tweet_id", "likes", "tier")
    pred = {r.tweet_id: r.predicted_likes for r in jobs.predict_post_likes(spark, d).collect()}
    rows = test.collect()
    assert len(pred) == len(rows)
    model_err = sum(abs(math.log1p(pred[r.tweet_id]) - math.log1p(r.likes)) for r in rows) / len(rows)
    base_err = sum(abs(med.get(r.tier, 0.0) - math.log1p(r.likes)) for r in rows) / len(rows)
    assert model_err < base_err


def test_likes_model_learns_from_content(spark):
    """Made-up posts by equal authors, where one hashtag draws most of the likes."""
    from postlake.plans.models import predict_likes

    posts = spark.range(400).selectExpr(
        "CAST(id AS STRING) AS tweet_id", "IF(id % 2 = 0, 'news #big', 'news #small') AS text",
        "CAST(IF(id % 2 = 0, 90, 10) + id % 5 AS INT) AS likes", "IF(id < 300, '2025-03-01', '2025-03-12') AS created_at",
        "CAST(id % 7 AS STRING) AS user_id", "IF(id % 9 = 0, NULL, 500) AS user_followers_count",
        "IF(id % 3 = 0, NULL, false) AS user_verified", "'en' AS lang", "2025 AS year", "3 AS month", "1 AS day", "0 AS hour")
    got = {int(r.tweet_id): r.predicted_likes for r in predict_likes(posts).collect()}
    assert sorted(got) == list(range(300, 400))
    assert all(85 < n < 100 if i % 2 == 0 else 8 < n < 18 for i, n in got.items())
    unlearned = predict_likes(posts.where("created_at > '2025-03-10'")).collect()
    assert len(unlearned) == 100 and {r.predicted_likes for r in unlearned} == {0.0}


def test_every_post_has_a_topic_row(spark):
    from postlake.plans.models import topic_clusters

    texts = ["peace talks today", "peace talks again", "football match tonight", "football match won", "", None, "42"]
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "tweet_id string, text string")
    topic = {r.tweet_id: r.topic for r in topic_clusters(posts, ["today"], k=2).collect()}
    assert len(topic) == len(texts) and topic["4"] is topic["5"] is topic["6"] is None
    assert None not in [topic[str(i)] for i in range(4)]


def test_heavy_keys_join_like_others(spark):
    from pyspark.sql import functions as F

    from postlake.operators.graph import join_weighted

    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 != 9, F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)).alias("k"))
    table = spark.range(0, 50, 3).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    for how in ("inner", "left"):
        got = join_weighted(rows, table, "k", how, most=100)
        assert got.exceptAll(rows.join(table, "k", how)).count() == 0
        assert got.count() == rows.join(table, "k", how).count()


def test_trigrams_lower_each_text_once(spark):
    from postlake.plans.models import char_trigrams

    texts = ["Stra\u00dfe \U0001f600\U0001f680 \u0407\u0436", "a", "", None, "e\u0301 A\nB"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", char_trigrams("text").alias("grams"))
    for text, grams in got.collect():
        t = None if text is None else f" {text.lower()} "
        assert grams == ([None] if t is None else [t[i:i + 3] for i in range(max(1, len(t) - 2))])
    assert got._jdf.queryExecution().analyzed().toString().count("lower(") == 1
