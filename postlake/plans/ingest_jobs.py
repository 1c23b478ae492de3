"""Jobs over the raw inputs (delivered JSON lines and fetched search pages)
and the warehouse build.  Each takes ``(spark, data_dir)``; jobs that store
data write under a fresh folder of the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import dimensions as dims
from postlake.operators.bands import AS_WRITTEN, CORRECTED, check_mode, influence_bands, sentiment_bands
from postlake.plans import facts
from postlake.plans import jobs
from postlake.plans.refresh import store_state
from postlake.schemas import HOUR_PARTS, LANDING, POST_LINES
from postlake.session import Staged, new_work_dir
from postlake.sources import lines as L
from postlake.sources import pages as PG
from postlake.sources import warehouse as wh
from postlake.sources.tables import read_table, table_path
from postlake.streaming.ingest import stream_lines
from postlake.streaming.rollups import run_to_completion


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(POST_LINES).parquet(table_path(spark, data_dir, "post_lines"))


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.read_pages(spark, table_path(spark, data_dir, "search_pages"))


# ------------------------------------------------------------ raw lines


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered lines: failing lines (with the first failed check)
    go to a quarantine table, the others on to landing.  Returns the
    quarantine table."""
    root = new_work_dir(spark, "quarantine")
    checked = post_lines(spark, data_dir).withColumn("reason", L.quarantine_reason("value"))
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", "received_at", "value", "reason")
    good = L.flatten_posts(checked.where(F.col("reason").isNull()))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    wh.append_partitioned(good, f"{root}/landing")
    return spark.read.parquet(f"{root}/quarantine")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation hour: lines, late lines and the largest delay."""
    return L.late_arrival_report(post_lines(spark, data_dir))


def merge_post_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered lines into an upserted post table (one row per post
    id, from its delivery with the largest line_id) and return the table."""
    root = new_work_dir(spark, "post_updates")
    table = f"{root}/table"
    src = stream_lines(spark, table_path(spark, data_dir, "post_lines"))
    q = (src.writeStream.foreachBatch(lambda lines, _: L.upsert_posts(L.deliveries(lines), table))
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    run_to_completion(q)
    return L.upserted_posts(spark, table)


# ------------------------------------------------------------ search pages


def flatten_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.flatten_search_pages(search_pages(spark, data_dir))


def export_post_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page post as one JSON line (text files) and return the
    lines with their page_id and tweet_id."""
    out = PG.post_json_lines(search_pages(spark, data_dir))
    root = new_work_dir(spark, "post_json")
    out.write.mode("overwrite").parquet(f"{root}/keyed")
    keyed = spark.read.parquet(f"{root}/keyed")
    keyed.select("value").write.mode("overwrite").text(f"{root}/lines")
    return keyed


def load_pages_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: page posts appended to landing by creation hour."""
    root = new_work_dir(spark, "pages_landing")
    wh.append_partitioned(PG.pages_to_landing(search_pages(spark, data_dir)), root)
    return wh.read_partitioned(spark, root, LANDING)


def conversation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.conversation_activity(search_pages(spark, data_dir))


def page_refetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_refetch_report(search_pages(spark, data_dir))


# ------------------------------------------------------------ warehouse


def register_landing_table(spark: SparkSession, data_dir: str, db: str = "postlake_raw",
                           table: str = "landing_data") -> DataFrame:
    """Land the posts by hour, declare the typed partitioned table over the
    directory, register its partitions and read it back through SQL."""
    root = new_work_dir(spark, "landing")
    wh.append_partitioned(jobs.landing(spark, data_dir), root)
    wh.create_namespace(spark, db)
    name = f"{db}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
    for _ in range(2):  # declaring and registering twice is harmless
        wh.external_table(spark, name, LANDING, root, HOUR_PARTS)
        wh.recover_partitions(spark, name)
    return spark.table(name)


def overwrite_hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the text dimension of days below 10, then rewrite it from the
    rows of day 9 on (and undated rows) replacing only the hours present."""
    land = jobs.landing(spark, data_dir)
    root = new_work_dir(spark, "hour_overwrite")
    wh.overwrite_partitions(dims.text_dimension(land.where(F.col("day") < 10)), root)
    later = land.where((F.col("day") >= 9) | F.col("day").isNull())
    wh.overwrite_partitions(dims.text_dimension(later), root)
    return wh.read_partitioned(spark, root, jobs.TEXT_DIM)


REPORT_TABLES = [
    ("hashtag_spread_fact_processed", "hashtag_spread"),
    ("sentiment_analysis_fact_processed", "sentiment_distribution"),
    ("influential_users_fact_processed", "user_influence"),
    ("top_10_inf_fact_processed", "top_influencers"),
    ("geographic_location_fact_processed", "location_volume"),
    ("tweet_count_fact_processed", "hourly_activity"),
    ("hashtag_count_df_processed", "hashtag_counts"),
    ("tweet_count_by_category_processed", "sentiment_by_influence"),
    ("user_sentiment_category_processed", "user_sentiment"),
]


def build_warehouse_tables(spark: SparkSession, landing: DataFrame, lexicon: DataFrame,
                           function_words: DataFrame, root: str, db: str,
                           mode: str = AS_WRITTEN) -> DataFrame:
    """Landing -> six dimension and band tables -> nine report tables.

    Dimensions are stored by hour (hour-partition overwrite; the time
    dimension and the latest-profile user table are rebuilt whole), band
    tables are replaced, and each report is replaced as a whole managed
    table.  The scored posts are materialised once and shared by every
    report that needs scores.  A corrected build also stores what
    :mod:`postlake.plans.refresh` needs.  Returns (table_name, row_count)."""
    check_mode(mode)
    staged = Staged(spark, "shared-posts")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/{db}.db'")
    written = []

    def store_dim(name, df, full=False, partitioned=True, clustered=False):
        path = f"{root}/dims/{name}"
        if partitioned and full:
            wh.overwrite_all(df, path)
        elif partitioned:
            wh.overwrite_partitions(df, path, clustered=clustered)
        else:
            wh.overwrite_all(df, path, partition_by=None)
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.catalog.createTable(f"{db}.{name}", path=path, source="parquet")
        if partitioned:
            wh.recover_partitions(spark, f"{db}.{name}")
        written.append(name)

    corrected = mode == CORRECTED
    scored = facts.scored_posts(landing, lexicon, function_words, mode)
    # Corrected tables all start from the deduplicated posts and their authors:
    # both are made once, and read as they are stored for later refreshes.
    if corrected:
        posts, authors = store_state(scored, root)
        scored = posts
    else:
        posts, scored = landing, staged.put(scored)
    store_dim("tweet_text_raw", dims.text_dimension(posts), clustered=corrected)
    store_dim("time_dim_raw", dims.time_dimension(posts), full=True)
    store_dim("users_raw", authors.drop("posts") if corrected else dims.user_dimension(posts),
              full=corrected)
    store_dim("geographic_location_raw", dims.geo_dimension(posts), clustered=corrected)
    store_dim("sentiment_dimension", sentiment_bands(spark), partitioned=False)
    store_dim("influential_categories_raw", influence_bands(spark), partitioned=False)

    sb = spark.table(f"`{db}`.sentiment_dimension")
    ib = spark.table(f"`{db}`.influential_categories_raw")
    if corrected:
        spread = staged.put(facts.hashtag_spread(posts, mode, deduplicated=True))
        by_user = staged.put(facts.user_sentiment(scored, mode, sb, ib, authors=authors))
        reports = {
            "hashtag_spread": spread,
            "sentiment_distribution": facts.sentiment_distribution(scored, mode, sb),
            "user_influence": facts.author_tiers(authors, mode, ib),
            "top_influencers": facts.top_authors(authors.withColumnRenamed("posts", "tweet_count")),
            "location_volume": facts.author_locations(authors),
            "hourly_activity": facts.hourly_activity(scored, mode),
            "hashtag_counts": facts.hashtag_totals(spread),
            "sentiment_by_influence": facts.tier_totals(by_user),
            "user_sentiment": by_user,
        }
    else:
        counts = staged.put(facts.banded_counts(scored, landing, mode, sb, ib))
        reports = {
            "hashtag_spread": facts.hashtag_spread(landing, mode),
            "sentiment_distribution": facts.sentiment_distribution(scored, mode, sb),
            "user_influence": facts.user_influence(landing, mode, ib),
            "top_influencers": facts.top_influencers(landing, mode),
            "location_volume": facts.location_volume(landing, mode),
            "hourly_activity": facts.hourly_activity(scored, mode, landing=landing),
            "hashtag_counts": facts.hashtag_counts(landing, mode),
            "sentiment_by_influence": facts.sentiment_by_influence(scored, mode, sb, ib, counts=counts),
            "user_sentiment": facts.user_sentiment(scored, mode, sb, ib, counts=counts),
        }
    for table, report in REPORT_TABLES:
        wh.publish(reports[report], f"`{db}`.`{table}`")
        written.append(table)
    counts = [(t, spark.table(f"`{db}`.`{t}`").count()) for t in written]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, data_dir: str, mode: str = AS_WRITTEN,
                    db: str = "postlake_warehouse") -> DataFrame:
    """Entry job: build and publish the warehouse from landing."""
    root = new_work_dir(spark, "warehouse")
    lex, fw = read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "function_words")
    return build_warehouse_tables(spark, jobs.landing(spark, data_dir), lex, fw, root, db, mode)
