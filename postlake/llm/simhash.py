"""Near-duplicate documents by SimHash and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of one of their 32-bit halves.  So each half is looked up in a table of
halves together with its Hamming ball of radius one, and the few matches are
verified over all 64 bits.  No bucket is compared all against all: equal
fingerprints are one entry, and only near halves meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.graph import connected_components, join_weighted
from postlake.session import Staged, ship_package

_HALF = 0xFFFFFFFF


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included; A-Z counts as
    a-z.  A text with fewer words is one shingle, one without words is 0."""
    words = text.encode().lower().split()  # bytes split at the ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    size = min(shingle, len(words))
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _signer(shingle: int):
    @F.arrow_udf("bigint")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", shingle) for t in texts],
                                 dtype=np.uint64).view(np.int64))

    return sign


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints (column fp) at most ``max_bits`` apart."""
    if max_bits > 3:
        raise ValueError("halves looked up one bit around find at most three differing bits")
    halves = F.posexplode(F.array(F.col("fp").bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned("fp", 32)))
    table = prints.select("fp", halves.alias("half", "key"))
    # Neighbours at distance one differ in parity, so only even halves need to look around.
    around = F.array(F.col("key"), *(F.col("key").bitwiseXOR(F.lit(1 << i)) for i in range(32)))
    ball = table.select("half", F.col("fp").alias("other"), F.explode(
        F.when(F.bit_count("key") % 2 == 0, around).otherwise(F.array("key"))).alias("key"))
    bits = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    return (ball.join(table, ["half", "key"]).where((F.col("fp") != F.col("other")) & (bits <= max_bits))
            .select(F.col("fp").alias("src"), F.col("other").alias("dst")))


def _groups(rows: DataFrame, staged: Staged, max_bits: int) -> DataFrame:
    """fp, component and component_id of every fingerprint in ``rows``
    (columns doc_id, fp)."""
    prints = staged.put(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected_components(prints.select(F.col("fp").alias("node")), _links(prints, max_bits))
    named = staged.put(prints.join(groups.withColumnRenamed("node", "fp"), "fp").select("fp", "component", "first"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return join_weighted(named.drop("first"), names, "component")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Fingerprints link at ``max_bits`` or fewer differing bits, and groups are
    whatever links reach.  Returns ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group.  NULL and empty texts
    have fingerprint zero and link like any other.  Repeated ids keep a row
    each; a NULL id is grouped but never names a group, unless all are NULL."""
    ship_package(docs.sparkSession)
    staged = Staged(docs.sparkSession, "simhash")
    rows = staged.put(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                  _signer(shingle)(F.col(text_col).cast("string")).alias("fp")))
    return join_weighted(rows, _groups(rows, staged, max_bits), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep one row of every near-duplicate group, with all its columns: that
    with the smallest id (NULL comes last), and among equal ids that with the
    smallest hash.

    Ids, fingerprints and hashes decide which rows stay, so texts are read twice
    but at most moved once."""
    ship_package(docs.sparkSession)
    staged = Staged(docs.sparkSession, "simhash")
    key = [F.col(id_col).cast("long").alias("_id"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("_digest")]
    rows = staged.put(docs.select(*key, _signer(shingle)(F.col(text_col).cast("string")).alias("fp"))
                      .groupBy("fp", "_id", "_digest").agg(F.count(F.lit(1)).alias("copies")))
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_digest", "copies"))
    prints = staged.put(rows.groupBy("fp").agg(first.alias("first")))
    groups = connected_components(prints.select(F.col("fp").alias("node")), _links(prints, max_bits))
    kept = staged.put(prints.join(groups.withColumnRenamed("node", "fp"), "fp").groupBy("component")
                      .agg(F.min("first").alias("first")).select("first._id", "first._digest", "first.copies"))

    def look_up(keys: DataFrame) -> DataFrame:
        keys = keys.select(F.col("_id").alias("k"), F.col("_digest").alias("d"))
        return docs.select(F.struct("*").alias("row"), *key).join(
            keys, F.col("_id").eqNullSafe(F.col("k")) & (F.col("_digest") == F.col("d")), "left_semi")

    single = look_up(kept.where("copies = 1")).select("row.*")
    # Rows that are equal in every column share a key; one of them stays.
    repeated = look_up(staged.put(kept.where("copies > 1"))).groupBy("_id", "_digest").agg(F.first("row").alias("row"))
    return single.union(repeated.select("row.*"))
