"""Removing repeated lines across a corpus, also when one word differs.

Two lines within an edit distance of one word have a common deletion variant:
the line with one word left out, or the line itself.  Variants are hashed and
grouped, and within a group only the earliest line matters.  No pairs of a
template's thousands of fillings are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import pack, unpack
from postlake.operators.graph import join_spread
from postlake.session import Staged, ship_package

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def variants(line: str) -> tuple[int, list[int]]:
    """Hash of a line's words, and the hashes with each word left out."""
    h = _hashes(line.encode().split())
    terms = h * _powers(len(h))[:len(h)]
    total = np.cumsum(terms, dtype=np.uint64)
    before, after = total - terms, total[-1] - total
    left_out = before + after * np.uint64(_INVERSE)
    return int(total[-1:].view(np.int64)[0]), left_out.view(np.int64).tolist()


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether one inserted, deleted or replaced word turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def _line_rows(texts: list[str], min_words: int) -> pa.ListArray:
    """Every text's lines with a word: number, 128-bit hash of the words, and hashes
    of the halves.  Lines one word apart share the first or the last half."""
    numbers, lines, halves, half_ends, ends = [], [], [], [0], [0]
    for text in texts:
        for i, line in enumerate(text.encode().split(b"\n")):
            words = line.split()
            n = len(words)
            if not n:
                continue
            numbers.append(i)
            lines.append(xxhash.xxh3_128_digest(b" ".join(words)))
            if n >= min_words:
                for k in {(n - 1) // 2, n // 2}:
                    halves.append(xxhash.xxh3_64_intdigest(b" ".join(words[:k]), 2 * k))
                    halves.append(xxhash.xxh3_64_intdigest(b" ".join(words[n - k:]), 2 * k + 1))
            half_ends.append(len(halves))
        ends.append(len(numbers))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array(lines, pa.binary()),
         pa.ListArray.from_arrays(pa.array(half_ends, pa.int32()),
                                  pa.array(np.array(halves, dtype=np.uint64).view(np.int64)))],
        names=["line_no", "line", "halves"]))


def _pack_texts(texts: pa.Array) -> pa.Array:
    """Texts compressed one by one, which makes their shuffle a third smaller."""
    return pa.array([None if t is None else pack(np.frombuffer(t.encode(), dtype=np.uint8))
                     for t in texts.to_pylist()], pa.binary())


def _unpack_text(packed: bytes) -> str:
    return unpack(packed, np.uint8).tobytes().decode()


def repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Line numbers (from 0) that ``drop_repeated_lines`` removes, for every
    document that loses any: columns _id, _hash (of the text) and drop."""
    spark = docs.sparkSession
    ship_package(spark)
    staged = Staged(spark, "lines")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).cast("long").alias("_id"), F.xxhash64(text).alias("_hash"),
                       text.alias("_text"))

    @F.arrow_udf("array<struct<line_no: int, line: binary, halves: array<bigint>>>")
    def cut(texts: pa.Array) -> pa.Array:
        return _line_rows(texts.to_pylist(), min_words)

    @F.arrow_udf("struct<whole: bigint, left_out: array<bigint>>")
    def vary(lines: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("whole", "left_out"), variants(x.as_py()))) for x in lines],
                        pa.struct([("whole", pa.int64()), ("left_out", pa.list_(pa.int64()))]))

    @F.arrow_udf("array<string>")
    def pick(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for t, wanted in zip(texts.to_pylist(), numbers.to_pylist()):
            all_lines = _unpack_text(t).split("\n")
            out.append([all_lines[i] for i in wanted])
        return pa.array(out, pa.list_(pa.string()))

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([one_word_apart(x.as_py().encode().split(), y.as_py().encode().split())
                         for x, y in zip(a, b)])

    rows = staged.put(base.select("_id", "_hash", F.explode(cut("_text")).alias("l"))
                      .select("_id", "_hash", "l.*"))
    # Documents are ordered by id (NULL last), then by text.
    place = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_hash", "line_no").alias("place")
    firsts = staged.put(rows.groupBy("line").agg(F.min(place).alias("place"), F.first("halves").alias("halves"),
                                                    (F.count(F.lit(1)) > 1).alias("again")))
    # A 64-bit key is enough to find candidates: two lines with one key only add some.
    key = F.xxhash64("line").alias("key")
    half = firsts.select(key, F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("half")
    near = half.join(shared, "half", "left_semi").select("key").distinct()
    # The words of candidate lines come from the document where each is first.
    wanted = (firsts.select("line", "place", key).join(near, "key", "left_semi").select("place.*", "line")
              .groupBy("_id", "_hash").agg(F.collect_list(F.struct("line_no", "line")).alias("lines"))
              .withColumnsRenamed({"_id": "i", "_hash": "h"}))
    found = (base.select("_id", "_hash", F.arrow_udf(_pack_texts, "binary")("_text").alias("packed"))
             .join(wanted, F.col("_id").eqNullSafe(F.col("i")) & (F.col("_hash") == F.col("h")))
             .select("_id", "_hash", "lines", pick("packed", "lines.line_no").alias("words"))
             .select("_id", "_hash", F.explode(F.arrays_zip("lines", "words")).alias("l"))
             .select(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_hash", "l.lines.line_no").alias("place"),
                     "l.lines.line", "l.words")
             .dropDuplicates(["line"]))
    # Numbers in the order of places.  They are stored, so every later step sees the same ones.
    words = staged.put(found.orderBy("place").select(F.monotonically_increasing_id().alias("who"), "line", "words"))
    keys = staged.put(words.select("who", vary("words").alias("v")))
    one_less = keys.select("who", F.posexplode("v.left_out").alias("at", "key"))
    whole = keys.select(F.col("who").alias("short"), F.col("v.whole").alias("key"))
    # Replaced word: the same variant with the same word left out.  All lines of such a
    # group are one word apart, so each is compared with the earliest alone.
    groups = one_less.groupBy("key", "at").agg(F.min("who").alias("first"), F.max("who").alias("last")) \
        .where("first <> last").drop("last")
    replaced = one_less.join(groups, ["key", "at"]).where("first < who").select("who", "first")
    # Added word: one line is the other's variant.
    longer = one_less.join(whole, "key").where("who <> short")
    added = longer.select(F.greatest("who", "short").alias("who"), F.least("who", "short").alias("first"))
    dropped = (replaced.union(added).distinct().join(words, "who")
               .join(words.select(F.col("who").alias("first"), F.col("words").alias("other")), "first")
               .where(close("words", "other")).select("line").distinct().withColumn("near", F.lit(True)))
    fate = (firsts.select("line", F.col("place").alias("first"), "again").join(dropped, "line", "left")
            .where("again OR near").drop("again"))
    lost = join_spread(rows.select("line", place), fate, "line").where("near OR place <> first")
    return lost.groupBy("place._id", "place._hash").agg(F.collect_set("place.line_no").alias("drop"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Drop every line that the corpus has earlier, in an earlier document (by
    id) or higher up in the same one.

    Lines are equal if their words are, and a line of at least ``min_words``
    words also counts as repeated if an earlier line differs by one
    inserted, deleted or replaced word.  Lines without a word stay.  A document
    may end up empty.  NULL texts stay NULL and NULL ids come last.  Rows with equal
    id and text are one document: all of them keep the same lines.

    Returns all columns with the new text, and ``dropped_lines`` (array of line
    numbers, from 0), unless ``docs`` has a column of that name, which then stays."""
    drop = repeated_lines(docs, min_words, id_col, text_col)
    text = F.col(text_col).cast("string")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.arrow_udf(_pack_texts, "binary")(text).alias("packed"),
                       F.col(id_col).cast("long").alias("i"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("h"))
    joined = rows.join(drop, F.col("i").eqNullSafe(F.col("_id")) & (F.col("h") == F.col("_hash")), "left")
    gone = F.coalesce("drop", F.array().cast("array<int>"))

    @F.arrow_udf("string")
    def without(packed: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for p, d in zip(packed.to_pylist(), drops.to_pylist()):
            t = None if p is None else _unpack_text(p)
            if t and d:
                d = set(d)
                t = "\n".join([x for i, x in enumerate(t.split("\n")) if i not in d])
            out.append(t)
        return pa.array(out, pa.string())

    numbers = [] if "dropped_lines" in docs.columns else [F.array_sort(gone).alias("dropped_lines")]
    return joined.select("row", without("packed", gone).alias("new"), *numbers).select(
        *[F.col("new").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns],
        *["dropped_lines" for _ in numbers])
