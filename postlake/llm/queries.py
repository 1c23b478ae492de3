"""Runnable jobs of the corpus operators: each takes a session and a dataset
folder with ``documents``, ``labels`` and ``embeddings``, and derives checksums
from the operator's own output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm import (bpe, centroids, infilling, katz, lines, packing, quality, secrets, shards, simhash,
                          substrings, vectors)
from postlake.session import Staged
from postlake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    tokens = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = F.col("token_ids")
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), tokens).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(tokens)(ids), 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in windows of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed binary id matrices."""
    return packing.token_matrices(read_table(spark, data_dir, "documents"),
                                  bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    return shards.balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality.judge(docs, model).alias("q")).select("doc_id", "q.*")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document after removing strings of 50 bytes that an
    earlier document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of all documents without lines that the corpus has earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", F.size("dropped_lines").alias("n_dropped"), "dropped_lines", "text")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from four fifths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return katz.score(read_table(spark, data_dir, "documents"), fold == 1)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of all documents rewritten for infilling, and of the texts restored from them."""
    done = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    back = infilling.restore(F.col("form"), F.col("output"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of the cluster and of all."""
    found = Staged(spark, "clusters").put(centroids.cluster_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256")))
    of_cluster = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    inertia = of_cluster.select("cluster", F.col("own").try_cast("long").alias("cluster_inertia"),
                                F.sum("own").over(Window.partitionBy()).try_cast("long").alias("inertia"))
    return found.join(F.broadcast(inertia), "cluster").select(   # one row for each of the 16 clusters
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
