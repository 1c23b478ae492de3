"""Backfills, erasures and storage of any kind."""

import json
import re
from pathlib import Path

from pyspark.sql import functions as F

from postlake.operators.dimensions import global_row_number
from postlake.plans import ingest_jobs
from postlake.schemas import LANDING
from postlake.session import new_work_dir
from postlake.sources import pages


def ordered(df):
    return sorted(map(tuple, df.collect()), key=str)


def landing_rows(spark, rows):
    """Landing rows from dicts; missing fields are NULL."""
    names = LANDING.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LANDING)


def test_indented_responses_read_like_parquet(spark, sf_small):
    some = ingest_jobs.search_pages(spark, sf_small).orderBy("page_id").limit(3)
    root = new_work_dir(spark, "responses")
    lines = [r.value for r in some.select(F.to_json(F.struct("data", "includes", "meta")).alias("value")).collect()]
    for i, line in enumerate(lines):
        folder = Path(root, "plain", str(i))
        folder.mkdir(parents=True)
        (folder / "response.json").write_text(json.dumps(json.loads(line), indent=2, ensure_ascii=False))
    back = pages.read_responses(spark, f"{root}/plain")
    assert ordered(pages.pages_to_landing(back)) == ordered(pages.pages_to_landing(some))
    some.write.json(f"{root}/folder")       # JSON lines in a folder without a telling name
    assert ordered(pages.read_pages(spark, f"{root}/folder").select("page_id", "data")) == ordered(some.select("page_id", "data"))


def test_many_equal_keys_are_numbered_by_many_tasks(spark):
    rows = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"       # would join partitions this small
    spark.conf.set(merging, "false")
    try:
        numbered = global_row_number(rows, [F.col("k").asc_nulls_first()], "n")
    finally:
        spark.conf.unset(merging)
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 400_000, 400_000)
    assert numbered.where("k IS NULL AND n > 200000 OR k IS NOT NULL AND n <= 200000").count() == 0
    parts = [spark.read.parquet(f).count() for f in sorted(set(numbered.inputFiles()))]
    assert sum(parts) == 400_000 and max(parts) <= 2 * 400_000 / 8
