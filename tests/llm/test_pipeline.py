"""The corpus pipeline on odd and on empty tables."""

import os

import pytest

import corpus_pipeline
from postlake.llm import quality
from postlake.sources.tables import read_table


@pytest.mark.parametrize("rows", [None, 0])
def test_pipeline_runs(spark, odd_dir, tmp_path, rows):
    folder = odd_dir
    if rows is not None:
        folder = str(tmp_path)
        for name in ("documents", "labels"):
            read_table(spark, odd_dir, name).limit(rows).write.parquet(os.path.join(folder, name))
    docs, packed = read_table(spark, folder, "documents"), corpus_pipeline.run(spark, folder).collect()
    assert len(corpus_pipeline.STAGES) == 5
    if rows == 0:
        assert packed == []
        return
    good = docs.where(quality.judge(docs, quality.fit_line_model(docs, read_table(spark, folder, "labels")))["kept"])
    ids = {r.doc_id for r in good.select("doc_id").collect()}
    assert packed and {r.doc_id for r in packed} <= ids
    assert all(0 < r.length <= 2048 and r.offset + r.length <= 2048 for r in packed)
