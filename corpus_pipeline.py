"""From raw documents to packed training windows, stage by stage.

Each stage takes a session, the documents that its predecessor kept and the
dataset folder, and returns a DataFrame.  All stages but the last return the
columns of ``documents``.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor never sets the
work back by more than one stage.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import lines, packing, quality, simhash, substrings
from postlake.llm.bpe import read_ranks
from postlake.llm.queries import tokenizer_file
from postlake.session import Staged
from postlake.sources.tables import read_table


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with ``n_chars`` set to the new text."""
    chars = F.char_length("text")
    return changed.select(*[chars.cast(f.dataType).alias(f.name) if f.name == "n_chars" else F.col(f"`{f.name}`")
                            for f in docs.schema])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are mostly boilerplate lines."""
    model = quality.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.judge(docs, model)["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that the corpus has earlier."""
    return _like(docs, lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out byte strings that an earlier document has.  Where a cut goes
    through a character, the rest of that character goes too."""
    found = substrings.remove_repeats(docs, as_text=True)
    return _like(docs, found.select("row.*", F.col("kept").alias("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into windows of 2048 tokens."""
    return packing.pack_documents(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    staged = Staged(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged.put(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
