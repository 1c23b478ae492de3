"""Fill-in-the-middle rewriting of documents.

A document is cut at two token borders, and its middle moves to the end, so
that a model learns to fill gaps.  To find the cuts, a rolling hash divides the
text into chunks where its content says so.  Passages that many documents
share then fall into equal chunks, whose tokens are counted once per task.  The
counts of the chunks add up to the document's, and lead to the chunk in which
a cut lies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.chunks import Memo
from postlake.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACE = frozenset(b" \t\n\v\f\r")
_WORD = re.compile(rb"[^ \t\n\v\f\r]+")
_LEAST, _MASK, _MOST = 128, 0xFF, 4096      # shortest chunk, about 256 bytes more on average, longest chunk


def borders(data: bytes) -> list[int]:
    """Where the chunks of a text end, decided by the 16 bytes before each place."""
    ends, last, n = [], 0, len(data)
    for at in range(0, n, 1 << 20):     # bounded memory for long texts
        first = max(0, at - 15)
        h = np.frombuffer(data, np.uint8, min(n, at + (1 << 20)) - first, first).astype(np.uint32)
        for step, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35), (8, 0x27D4EB2F)):
            h[step:] += h[:-step] * np.uint32(factor)
        stop = min(n, at + (1 << 20))
        places = (np.flatnonzero((h[at - first:] >> np.uint32(15)) & np.uint32(_MASK) == 0) + at + 1).tolist()
        while True:
            i = bisect_left(places, last + _LEAST)
            end = min(places[i], last + _MOST) if i < len(places) else last + _MOST
            if end > stop:
                break                   # the next stretch decides
            ends.append(end)
            last = end
    return ends if ends and ends[-1] == n else ends + [n]


def summary(chunk: bytes) -> tuple[int, bool, bool]:
    """Words of a chunk, and whether it starts and ends inside one."""
    return len(chunk.split()), chunk[0] not in SPACE, chunk[-1] not in SPACE


class Document:
    """Token borders of one text.  A token is a word with the white space
    before it; white space at the end is a token of its own."""

    def __init__(self, data: bytes, memo: Memo):
        self.data, self.ends = data, borders(data) if data else []
        chunks = [data[a:b] for a, b in zip([0, *self.ends], self.ends)]
        new = {c: summary(c) for c in set(chunks) if c not in memo}     # equal as a whole, not by hash alone
        found = [new[c] if c in new else memo[c] for c in chunks]
        memo.keep(new)
        # A word that goes on in the next chunk ends there.
        goes_on = [a[2] and b[1] for a, b in zip(found, found[1:])] + [False]
        self.words = list(accumulate(n - on for (n, _, _), on in zip(found, goes_on)))
        self.n_tokens = (self.words[-1] + (not found[-1][2])) if found else 0

    def cut(self, tokens: int) -> int:
        """Where the first ``tokens`` tokens end."""
        if tokens == 0:
            return 0
        if tokens == self.n_tokens:
            return len(self.data)
        i = bisect_left(self.words, tokens)
        before = self.words[i - 1] if i else 0
        begin = self.ends[i - 1] if i else 0
        return next(islice(_WORD.finditer(self.data, begin, self.ends[i]), tokens - before - 1, None)).end()


def rewrite(doc_id: str, text: str, memo: Memo, seed: int, rate: int, spm_rate: int) -> tuple:
    """n, form, prefix_chars, middle_chars and output of one document."""
    doc = Document(text.encode(), memo)
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = doc.n_tokens
    if not text or h[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted(doc.cut(x % (n + 1)) for x in h[:2])
    prefix, middle, suffix = (doc.data[i:j].decode() for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < spm_rate:
        return n, "spm", len(prefix), len(middle), SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", len(prefix), len(middle), PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rewrite ``rate`` percent of all documents for infilling.

    The id decides, through ``seed``, where a document is cut and which form it
    takes, so rows with equal ids are treated alike.  ``spm_rate`` percent of
    the rewritten ones begin with the suffix.  Texts that hold a marker stay as
    they are.  NULL texts count as empty ones, and a NULL id as an empty one.

    Returns the id column, ``n`` (tokens), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (NULL if plain) and ``output``."""
    ship_package(docs.sparkSession)
    fields = ["n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches):
        memo = Memo(limit=100_000, longest=_MOST)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [rewrite(i.as_py() or "", t.as_py() or "", memo, seed, rate, spm_rate)
                        for i, t in zip(part.column(1), part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, zip(*rows), types)], [id_col, *fields])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, F.col(id_col).cast("string").alias("_id"), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(form: Column, output: Column) -> Column:
    """The text that a rewritten document came from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))
