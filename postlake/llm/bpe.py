"""Byte-level BPE encoding and decoding over a rank file.

Lookup has two tiers.  A minimal perfect hash answers whether a whole
pre-token is in the vocabulary, which holds for most running text.  A miss is
merged bottom-up: its bytes form a linked list, and a heap yields the pair of
neighbours with the lowest rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.chunks import Memo, chunks
from postlake.session import ship_package

#: The split pattern that belongs to the public byte-level BPE rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` file in the order of their ids."""
    with open(path, "rb") as f:
        rows = [line.split() for line in f if line.strip()]
    ranks = {int(i): base64.b64decode(t) for t, i in rows}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Minimal perfect hash by hash and displace: n keys on n slots.

    Keys fall into small buckets.  Each bucket, the largest first, looks for a
    displacement that sends all its keys to free slots; a bucket of one key
    simply names its slot.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        self.buckets = max(1, n // 4)
        hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)
        home = (hashes % np.uint64(self.buckets)).astype(np.int64)
        members = np.split(np.argsort(home, kind="stable"),
                           np.cumsum(np.bincount(home, minlength=self.buckets))[:-1])
        free = np.ones(n, dtype=bool)
        self.shift = [0] * self.buckets
        self.slot_key = np.zeros(n, dtype=np.int64)
        for b in sorted(range(self.buckets), key=lambda i: -len(members[i])):
            m = members[b]
            if len(m) == 0:
                break
            if len(m) == 1:
                slot = int(np.argmax(free))
                self.shift[b], slots = -1 - slot, np.array([slot])
            else:
                self.shift[b], slots = self._place(hashes[m], free)
            free[slots] = False
            self.slot_key[slots] = m

    def _place(self, hashes: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        start, tries = 1, 64
        while True:
            d = np.arange(start, start + tries, dtype=np.uint64)
            x = hashes[None, :] + d[:, None] * np.uint64(_STEP)
            x ^= x >> np.uint64(32)
            slots = (x * np.uint64(_STEP) >> np.uint64(11)) % np.uint64(self.size)
            ordered = np.sort(slots, axis=1)
            good = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                i = int(np.argmax(good))
                return start + i, slots[i].astype(np.int64)
            start, tries = start + tries, 4096

    def index(self, key: bytes) -> int:
        """Index of the only stored key that ``key`` can be equal to."""
        h = xxhash.xxh64_intdigest(key)
        d = self.shift[h % self.buckets]
        if d < 0:
            return int(self.slot_key[-1 - d])
        x = (h + d * _STEP) & _MASK
        x ^= x >> 32
        return int(self.slot_key[((x * _STEP & _MASK) >> 11) % self.size])


class ByteBPE:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.whole = PerfectHash(tokens)
        self._ready = False

    def __getstate__(self):
        return {"tokens": self.tokens, "pattern": self.pattern, "whole": self.whole, "_ready": False}

    def _prepare(self) -> None:
        if not self._ready:
            self.ranks = {t: i for i, t in enumerate(self.tokens)}
            self.split = regex.compile(self.pattern).findall
            self.memo = Memo()
            self._ready = True

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary."""
        n, ranks = len(piece), self.ranks
        after = list(range(1, n + 2))   # start of the next part; n ends the list
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1)
                if (r := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            mid = after[i]
            if mid < 0 or mid >= n or after[mid] != end:
                continue                # one of the two parts has changed since
            after[i], after[mid] = end, -1
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i:after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if i and (r := ranks.get(piece[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def _chunk(self, text: str) -> bytes:
        ids: list[int] = []
        for word in self.split(text):
            piece = word.encode()
            i = self.whole.index(piece)
            if self.tokens[i] == piece:
                ids.append(i)
            else:
                ids += self.merge(piece)
        return np.array(ids, dtype="<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        self._prepare()
        parts = chunks(text)
        new = {c: self._chunk(c) for c in set(parts) if c not in self.memo}
        if new:
            seen = self.memo
            out = b"".join([new[c] if c in new else seen[c] for c in parts])
            self.memo.keep(new)
            return out
        return b"".join(map(self.memo.__getitem__, parts))


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Arrow lists of 32-bit ids from their bytes."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def encode_documents(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every document's whole text.

    A NULL or empty text has no tokens.  Rows are independent, so repeated
    ids and rows stay as they are, and no row moves between tasks.
    Returns the id column and ``token_ids`` (array of int)."""
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(ByteBPE(tokens))  # bounded by the vocabulary file

    def run(batches):
        bpe = model.value
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                lists = id_lists([bpe.encode(t or "") for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), lists], [id_col, "token_ids"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, token_ids array<int>")


def decode_column(tokens: list[bytes]):
    """A column function from an array of ids to the bytes they stand for.
    NULL gives empty bytes."""
    table = pa.array(tokens, pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([]) if ids.null_count else ids
        flat = ids.flatten()
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
        found = table.take(flat)
        size = np.frombuffer(found.buffers()[1], dtype=np.int32)[found.offset:][:len(flat) + 1]
        cuts = size[ends.astype(np.int64)].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), found.buffers()[2]])

    return decode
