"""Warehouse build: tables, idempotent reruns, partition handling."""

from postlake.plans import ingest_jobs, jobs


def test_build_warehouse_twice_is_stable(spark, sf_small):
    from postlake.session import new_work_dir
    from postlake.sources.tables import read_table

    lex, fw = read_table(spark, sf_small, "lexicon"), read_table(spark, sf_small, "function_words")
    land = jobs.landing(spark, sf_small)
    root = new_work_dir(spark, "wh-test")
    first = dict(ingest_jobs.build_warehouse_tables(spark, land, lex, fw, root, "wh_test").collect())
    snap = {t: sorted(map(tuple, spark.table(f"wh_test.{t}").collect()), key=str) for t in first}
    second = dict(ingest_jobs.build_warehouse_tables(spark, land, lex, fw, root, "wh_test").collect())
    assert first == second and len(first) == 15
    assert first["sentiment_dimension"] == 3 and first["influential_categories_raw"] == 9
    assert first["tweet_text_raw"] == land.count()
    for t in first:
        assert sorted(map(tuple, spark.table(f"wh_test.{t}").collect()), key=str) == snap[t]
    assert first["tweet_count_fact_processed"] == jobs.hourly_activity(spark, sf_small).count()


def test_corrected_warehouse(spark, sf_small):
    from postlake.session import new_work_dir
    from postlake.sources.tables import read_table

    lex, fw = read_table(spark, sf_small, "lexicon"), read_table(spark, sf_small, "function_words")
    root = new_work_dir(spark, "wh-test-c")
    out = dict(ingest_jobs.build_warehouse_tables(spark, jobs.landing(spark, sf_small), lex, fw,
                                                  root, "wh_test_c", "corrected").collect())
    assert out["users_raw"] == jobs.user_dimension_corrected(spark, sf_small).count()
    assert out["hashtag_count_df_processed"] == jobs.hashtag_counts_corrected(spark, sf_small).count()


def test_register_landing_table_keeps_every_row(spark, odd_dir):
    df = ingest_jobs.register_landing_table(spark, odd_dir)
    land = jobs.landing(spark, odd_dir)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, df.collect()), key=key) == sorted(map(tuple, land.collect()), key=key)


def test_published_names_are_stable(spark, sf_small):
    for _ in range(2):
        landed = ingest_jobs.register_landing_table(spark, sf_small).count()
        counts = dict(ingest_jobs.build_warehouse(spark, sf_small).collect())
    assert landed == spark.table("postlake_raw.landing_data").count() == jobs.landing(spark, sf_small).count()
    assert len([d for d in spark.catalog.listDatabases() if d.name.startswith("postlake_warehouse")]) == 1
    assert spark.table("postlake_warehouse.time_dim_raw").count() == counts["time_dim_raw"] == landed


def test_overwrite_hour_partitions_equals_text_dimension(spark, odd_dir):
    from postlake.operators.dimensions import text_dimension

    got = ingest_jobs.overwrite_hour_partitions(spark, odd_dir)
    want = text_dimension(jobs.landing(spark, odd_dir))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
