"""Learned models over the posts with Spark MLlib: language identification,
likes prediction and topic clustering.  Training and scoring are
distributed MLlib jobs; features are built with DataFrame expressions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, Normalizer, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import has_letter, hashtags, strip_urls, word_tokens
from postlake.operators.bands import CORRECTED, influence_category
from postlake.session import Staged

LANGS = ["de", "en", "es", "fr", "uk"]


def char_trigrams(text) -> F.Column:
    """Character 3-grams of the lower-cased text padded with spaces."""
    chars = F.split(F.concat(F.lit(" "), F.lower(F.col(text)), F.lit(" ")), "")
    # As the variable of an outer transform, the characters are made once and not for every gram.
    return F.flatten(F.transform(F.array(chars), lambda c: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(c) - 2, F.lit(1))), lambda i: F.array_join(F.slice(c, i, 3), ""))))


def holdout_fold(key: str = "tweet_id", folds: int = 5) -> F.Column:
    """A stable fold number 0..folds-1 from the hash of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds))


def language_identification(posts: DataFrame, holdout: bool = True) -> tuple[DataFrame, object]:
    """Train a multinomial naive Bayes language classifier on word and
    character-trigram features of posts labelled en/de/fr/es/uk (one fifth
    of them, by tweet_id, held out), and predict every post with a letter.

    Returns (tweet_id, predicted_lang) and the fitted model."""
    # Training and prediction read the posts several times.
    posts = Staged(posts.sparkSession, "languages").put(posts.where(has_letter("text")).select("tweet_id", "lang", "text"))
    base = posts.select(
        "tweet_id", "lang", word_tokens("text").alias("words"), char_trigrams("text").alias("grams"))
    labelled = base.where(F.col("lang").isin(LANGS))
    train = labelled.where(holdout_fold() != 0) if holdout else labelled
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="words", outputCol="wf", numFeatures=1 << 16),
        HashingTF(inputCol="grams", outputCol="gf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["wf", "gf"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ])
    model = pipe.fit(train)
    labels = model.stages[0].labels
    scored = model.transform(base.withColumn("lang", F.lit(labels[0])))
    out = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels) \
        .transform(scored)
    return out.select("tweet_id", "predicted_lang"), model


def _like_features(bin_width: float) -> dict[str, F.Column]:
    """What a post's likes may depend on, each as a value with few or many
    levels: first the author's reach, then the content, then the author."""
    f, text = F.col("user_followers_count"), F.coalesce("text", F.lit(""))
    return {
        "tier": F.coalesce(influence_category("user_followers_count", CORRECTED), F.lit("none")),
        "reach": F.when(f.isNull() | (f < 0), -1).otherwise(F.floor(F.log1p(f.cast("double")) / bin_width)),
        "verified": F.col("user_verified"),
        "language": F.col("lang"),
        "hashtag": F.try_element_at(hashtags("text"), F.lit(1)),
        "tags": F.least(F.size(hashtags("text")), F.lit(5)),
        "link": text.rlike("https?://"),
        "mention": text.startswith("@"),
        "length": F.floor(F.length(text) / 40),
        "author": F.col("user_id"),
    }


def predict_likes(posts: DataFrame, split: str = "2025-03-10 00:00:00", bin_width: float = 0.25,
                  prior: float = 5, accuracy: int = 1000) -> DataFrame:
    """Predict the likes of posts created from ``split`` on, learned from the
    posts created before it.

    Likes are heavy-tailed with many zeros, and the error that matters is the
    absolute error of log(1 + likes).  So the model is a sum of medians: each
    feature of author and content in turn adds, for each of its values, the median
    of what the features before it leave unexplained.  The median is
    taken as if ``prior`` more posts with nothing unexplained had been seen, so rare and
    new values add nothing.  A feature costs one aggregation in bounded memory per value.
    Returns tweet_id, predicted_likes (>= 0)."""
    staged = Staged(posts.sparkSession, "likes")
    features = _like_features(bin_width)
    # Posts without a creation time are placed by their hour.
    hour = F.format_string("%04d-%02d-%02d %02d:00:00", "year", "month", "day", "hour")
    rows = staged.put(posts.dropna(subset=["likes", "year", "month", "day", "hour"]).select(
        "tweet_id", (F.coalesce("created_at", hour) < split).alias("known"),
        F.log1p(F.col("likes").cast("double")).alias("y"),
        *(F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in features.items())))
    overall = rows.where("known").agg(F.percentile_approx("y", 0.5, accuracy)).first()[0] or 0.0
    rows = rows.withColumn("guess", F.lit(float(overall)))
    for name in features:
        # Those further posts move the middle by prior / 2 ranks towards zero, from either side.
        found = rows.where("known").groupBy(name).agg(
            F.percentile_approx(F.col("y") - F.col("guess"), [i / 40 for i in range(41)], accuracy).alias("q"),
            F.round(20 * prior / F.count(F.lit(1))).cast("int").alias("shift"))
        effect = staged.put(found.where("shift <= 20").select(name, (
            F.greatest(F.get("q", 20 - F.col("shift")), F.lit(0.0))
            + F.least(F.get("q", 20 + F.col("shift")), F.lit(0.0))).alias("effect")))
        rows = rows.join(effect, name, "left").withColumn(
            "guess", F.col("guess") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return rows.where("NOT known").select(
        "tweet_id", F.greatest(F.expm1("guess"), F.lit(0.0)).alias("predicted_likes"))


def topic_clusters(posts: DataFrame, stop_words: list[str], k: int = 8, top_terms: int = 6,
                   seed: int = 5, rounds: int = 30) -> DataFrame:
    """Cluster posts into ``k`` topics with k-means on L2-normalised TF-IDF
    of their content words (function words and short tokens removed), and
    name each topic by its most frequent words.

    Returns tweet_id, topic, topic_terms; the latter two are NULL for posts
    without a content word."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words \
        else F.array().cast("array<string>")
    words = F.filter(word_tokens(strip_urls("text")),
                     lambda w: (F.length(w) >= 3) & ~F.array_contains(stops, w)
                     & ~w.rlike(r"^\d+$"))
    every = posts.select("tweet_id", words.alias("words"))
    has_words = F.coalesce(F.size("words") > 0, F.lit(False))
    docs = every.where(has_words)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic", maxIter=rounds),
    ])
    docs = Staged(posts.sparkSession, "topics").put(docs)
    model = pipe.fit(docs)
    assigned = model.transform(docs).select("tweet_id", F.col("topic").cast("int"), "words")
    counts = assigned.select("topic", F.explode(F.array_distinct("words")).alias("w")) \
        .groupBy("topic", "w").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("w"))
    terms = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top_terms) \
        .groupBy("topic").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("r", "w"))), lambda s: s["w"]), " ")
            .alias("topic_terms"))
    out = assigned.join(F.broadcast(terms), "topic").select("tweet_id", "topic", "topic_terms")
    return out.unionByName(every.where(~has_words).select("tweet_id"), allowMissingColumns=True)
