"""Packing tokenised documents into training windows of a fixed length.

Documents longer than a window are cut into full windows first.  The
remainders are placed by best-fit decreasing: the longest remainder goes into
the open window with the least room that still takes it.  A segment tree over
remaining room finds that window in a few steps.

Each task packs the documents it reads, in groups of bounded size, so no
document is moved and memory does not grow with the input.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.bpe import PATTERN, ByteBPE
from postlake.llm.chunks import Memo, chunks
from postlake.session import ship_package


_LONG = 50_000      # the library's pattern matcher runs out of stack on much longer white space


class LibraryTokenizer:
    """Ids of whole texts by the ``tiktoken`` library and a rank file.  Names of
    special tokens in a text count as ordinary text.  Very long stretches without
    a word after a space are left to this package's own encoder, which gives the
    same ids."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern, self._model = tokens, pattern, None

    def __getstate__(self):
        return {"tokens": self.tokens, "pattern": self.pattern, "_model": None}

    def encode(self, text: str) -> bytes:
        if self._model is None:
            from tiktoken import Encoding
            self._model = Encoding("ranks", pat_str=self.pattern, special_tokens={},
                                   mergeable_ranks={t: i for i, t in enumerate(self.tokens)})
            self._memo, self._own = Memo(limit=500_000), None
        parts, memo, one = chunks(text), self._memo, self._model.encode_ordinary
        found = {c: array("i", one(c)).tobytes() if len(c) <= _LONG else self._long(c)
                 for c in set(parts) if c not in memo}
        if not found:
            return b"".join(map(memo.__getitem__, parts))
        out = b"".join([found[c] if c in found else memo[c] for c in parts])
        memo.keep(found)
        return out

    def _long(self, chunk: str) -> bytes:
        if self._own is None:
            self._own = ByteBPE(self.tokens, self.pattern)
        return self._own.encode(chunk)


class OpenWindows:
    """Open windows by remaining room, in a segment tree of counts."""

    def __init__(self, length: int):
        self.base = 1 << length.bit_length()
        self.count = [0] * (2 * self.base)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        i = room + self.base
        while i:
            self.count[i] += by
            i >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``need``, and its room."""
        i, count = need + self.base, self.count
        if not count[i]:
            while i & 1 or not count[i + 1]:    # up to a filled right sibling
                i >>= 1
                if i <= 1:
                    return None
            i += 1
            while i < self.base:
                i = 2 * i if count[2 * i] else 2 * i + 1
        room = i - self.base
        self._change(room, -1)
        return self.windows[room].pop(), room


def place(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts into windows.

    Returns pieces (document, start in the document, length, window number,
    offset in the window).  Every token lies in exactly one piece, offsets in
    a window have no gaps, and a document without tokens has no piece."""
    pieces, rest, n = [], [], 0
    for doc, length in enumerate(lengths):
        full = length - length % window
        for start in range(0, full, window):
            pieces.append((doc, start, window, n, 0))
            n += 1
        if length > full:
            rest.append((length - full, doc, full))
    rest.sort(key=lambda r: (-r[0], r[1]))
    tree = OpenWindows(window)
    for length, doc, start in rest:
        found = tree.take(length)
        if found is None:
            found, n = (n, window), n + 1
        at, room = found
        pieces.append((doc, start, length, at, window - room))
        tree.put(at, room - length)
    return pieces


def _groups(batches, encode: Callable[[str], bytes], end_id: int, group_tokens: int) -> Iterator:
    """Tokenised documents of a task, in groups of about ``group_tokens``."""
    end, ids, toks, size = np.array([end_id], dtype="<i4").tobytes(), [], [], 0
    for b in batches:
        for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
            t = encode(text.as_py() or "") + end
            ids.append(doc_id)
            toks.append(t)
            size += len(t) // 4
            if size >= group_tokens:
                yield ids, toks
                ids, toks, size = [], [], 0
    if ids:
        yield ids, toks


def pack_documents(docs: DataFrame, tokens: list[bytes], window: int = 2048, end_id: int = 1,
                   group_tokens: int = 8_000_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document's whole text into windows of at most ``window`` ids.

    A document is its text's ids and then ``end_id``; NULL and empty texts
    are just that id.  Rows with the same id are packed as separate documents.

    Returns one row per piece: the id column (as bigint), ``start`` (ids of
    the document before the piece), ``length``, ``token_ids`` (little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(LibraryTokenizer(tokens))

    def run(batches):
        first = TaskContext.get().partitionId() << 36
        for ids, toks in _groups(batches, model.value.encode, end_id, group_tokens):
            pieces = place([len(t) // 4 for t in toks], window)
            for at in range(0, len(pieces), 5000):
                p = pieces[at:at + 5000]
                doc, start, length, seq, offset = (np.array(c, dtype=np.int64) for c in zip(*p))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
                     pa.array([toks[d][4 * s:4 * (s + n)] for d, s, n, _, _ in p], pa.binary()),
                     pa.array([len(toks[d]) // 4 for d in doc], pa.int64()),
                     pa.array(seq + first), pa.array(offset)],
                    [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
            first += max(p[3] for p in pieces) + 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` bigint, start bigint, length bigint, token_ids binary, "
             "doc_tokens bigint, sequence_id bigint, offset bigint")


def token_matrices(docs: DataFrame, tokens: list[bytes], window: int = 2048, rows: int = 64,
                   end_id: int = 50256, group_tokens: int = 8_000_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole documents and return them as binary id matrices that a
    trainer can map into memory.

    One row per matrix of up to ``rows`` windows:

    - ``matrix_id``, ``n_rows``, ``n_columns``;
    - ``input_ids``: little-endian int32, row by row, padded with ``end_id``;
    - ``position_ids``: the same shape, restarting at 0 with every segment;
    - ``cu_seqlens``: cumulative segment lengths over the flattened matrix, as
      variable-length attention reads them (padding is a segment of its own);
    - ``doc_ids`` and ``doc_starts``: for every segment, its document and the
      number of that document's ids before it; both are NULL for padding.

    A document longer than a window is split without loss.  NULL and empty
    texts take one ``end_id``."""
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(LibraryTokenizer(tokens))
    names = ["matrix_id", "n_rows", "n_columns", "input_ids", "position_ids", "cu_seqlens",
             "doc_ids", "doc_starts"]

    def matrix(matrix_id, segments, n_rows, ids, toks):
        data, lengths, owners, starts = [], [], [], []
        for i, (doc, start, length, row, offset) in enumerate(segments):
            data.append(toks[doc][4 * start:4 * (start + length)])
            lengths.append(length)
            owners.append(ids[doc])
            starts.append(start)
            gap = window - offset - length
            if gap and (i + 1 == len(segments) or segments[i + 1][3] != row):
                data.append(np.full(gap, end_id, dtype="<i4").tobytes())
                lengths.append(gap)
                owners.append(None)
                starts.append(None)
        cuts = np.cumsum([0, *lengths])
        positions = np.arange(cuts[-1]) - np.repeat(cuts[:-1], lengths)
        return pa.RecordBatch.from_pylist([dict(zip(names, (
            matrix_id, n_rows, window, b"".join(data), positions.astype("<i4").tobytes(),
            cuts.tolist(), owners, starts)))], schema=pa.schema([
                ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("n_columns", pa.int32()),
                ("input_ids", pa.binary()), ("position_ids", pa.binary()),
                ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
                ("doc_starts", pa.list_(pa.int64()))]))

    def run(batches):
        matrix_id = TaskContext.get().partitionId() << 36
        for ids, toks in _groups(batches, model.value.encode, end_id, group_tokens):
            pieces = sorted(place([len(t) // 4 for t in toks], window), key=lambda p: (p[3], p[4]))
            cut = np.searchsorted([p[3] for p in pieces], np.arange(0, pieces[-1][3] + 1 + rows, rows))
            for a, b in zip(cut[:-1], cut[1:]):
                if a < b:
                    yield matrix(matrix_id, pieces[a:b], pieces[b - 1][3] - pieces[a][3] + 1, ids, toks)
                    matrix_id += 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "matrix_id bigint, n_rows int, n_columns int, input_ids binary, position_ids binary, "
             "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>")
