"""Removing byte strings that an earlier document already has.

Finding equal strings takes two steps.

1. *Anchors.*  Every window of ``length`` bytes is filed under the smallest hash
   of the 24-byte grams in it.  Equal windows have equal anchors, so only windows
   whose anchor occurs in two documents can repeat.  That leaves a small part
   of the corpus.
2. *Suffix order.*  The text around anchors of one bucket is sorted into a
   Burrows-Wheeler transform.  Extending intervals backwards, breadth first,
   yields the common prefixes of neighbouring suffixes by increasing value.  It
   stops at ``length``; whatever is not cut apart by then is a class of equal
   windows.

Documents are dealt into blocks and anchors into buckets, both of bounded size
however large the input is.  They exchange arrays, not a row for each position.
A block sends equal text around an anchor once, for its earliest document.  An
anchor so common that its surroundings could fill a bucket is not used as a key:
each window that has it is filed under a hash of the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import pack, unpack_rows
from postlake.session import ship_package

GRAM = 24
_LONGEST_RUN = 64
_SORTED_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAST_ID = np.iinfo(np.int64).max


def _words(data: np.ndarray, at: int, n: int) -> np.ndarray:
    """The eight bytes at each of ``n`` positions, as integers."""
    return np.ndarray((n,), dtype="<u8", buffer=data.data, offset=at, strides=(1,))


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same anchor: start, count and anchor.

    ``data`` holds documents that end at ``ends``, and 64 more bytes."""
    valid = np.ones(len(data) - 64, dtype=bool)
    begin = 0
    for end in ends.tolist():
        valid[max(begin, end - length + 1):end] = False
        begin = end
    grams, step, found = length - GRAM + 1, 1 << 18, []
    for lo in range(0, len(valid), step):
        n = min(step, len(valid) - lo)
        m = min(n + grams, len(data) - GRAM - lo)
        low = _words(data, lo, m) * _STEP
        for at in (8, 16):
            low ^= low >> np.uint64(29)
            low += _words(data, lo + at, m)
            low *= _STEP
        low ^= low >> np.uint64(32)
        span = 1
        while 2 * span <= grams:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:len(low) - grams + span], low[grams - span:])
        low, ok = low[:n], valid[lo:lo + n][:len(low)]
        first = ok.copy()
        first[1:] &= (low[1:] != low[:-1]) | ~ok[:-1]
        starts = np.flatnonzero(first)
        stops = np.flatnonzero(ok & np.append(first[1:] | ~ok[1:], True))
        found.append((starts + lo, stops - starts + 1, low[starts]))
    starts, counts, keys = (np.concatenate(x) for x in zip(*found)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    parts = -(-counts // _LONGEST_RUN)      # repetitive text gives long runs; cut them
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, left, keys = (np.repeat(x, parts) for x in (starts, counts, keys))
    return starts + nth * _LONGEST_RUN, np.minimum(left - nth * _LONGEST_RUN, _LONGEST_RUN), keys


def window_keys(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the whole window at each of ``starts``."""
    words, key = _words(data, 0, len(data) - 8), np.zeros(len(starts), dtype=np.uint64)
    for at in (*range(0, length - 8, 8), length - 8):
        key ^= key >> np.uint64(29)
        key += words[starts + at]
        key *= _STEP
    return key ^ key >> np.uint64(32)


def equal_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For every position, the class of its window of ``length`` bytes (at
    most 64).  ``text`` counts as a ring."""
    n = len(text)
    ring = np.concatenate([text, np.resize(text, 8)])
    rank = np.ndarray((n,), dtype=">u8", buffer=ring.data, strides=(1,)).astype(np.uint64)
    for shift in (8, 16, 32):               # from the first 8 bytes to 16, 32 and 64
        rank = np.unique(rank, return_inverse=True)[1]
        rank = rank * n + np.roll(rank, -shift)
    order = np.argsort(rank)
    before = text[order - 1]                # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable")
    cut = np.ones(n, dtype=bool)            # where neighbours share fewer bytes than reached so far
    cut[1:] = before[source[1:]] != before[source[:-1]]
    whole = np.flatnonzero(~cut)
    upper, lower = source[whole - 1], source[whole]
    for _ in range(1, length):
        reached = np.cumsum(cut, dtype=np.int32)
        new = reached[lower] > reached[upper]
        if not new.any():
            break
        cut[whole[new]] = True
        whole, upper, lower = whole[~new], upper[~new], lower[~new]
    classes = np.empty(n, dtype=np.int64)
    classes[order] = np.cumsum(cut)
    return classes


def _block(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block's documents in a fixed order: table, bytes, ends and ids."""
    table = table.sort_by([("_id", "ascending"), ("_hash", "ascending")])
    texts = [t.encode() for t in table.column("_text").to_pylist()]
    data = np.frombuffer(b"".join(texts) + bytes(64), dtype=np.uint8)
    return table, data, np.cumsum([len(t) for t in texts], dtype=np.int64), table.column("_id").to_numpy()


def _deal(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys`` by bucket, the buckets, and where each begins."""
    home = ((keys * _STEP) >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(home, kind="stable")
    found, at = np.unique(home[order], return_index=True)
    return order, found, np.append(at, len(keys))


def _array(table: pa.Table, name: str, kind) -> np.ndarray:
    return unpack_rows(table, name, kind)[0]


def _covered(starts, ends, docs, counts, keys, data, length) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of runs also start in an earlier document.

    Runs are given by their bytes' place in ``data``; returns for each window
    of each run whether it is repeated, and where each run's windows begin."""
    raw, number = data.tobytes(), {}
    same = np.fromiter((number.setdefault(raw[a:b], len(number)) for a, b in
                        zip(starts.tolist(), ends.tolist())), np.int64, len(starts))
    first = np.full(len(number), _LAST_ID)
    np.minimum.at(first, same, docs)        # earliest document of each distinct piece of text
    one = np.unique(same, return_index=True)[1]
    width = counts[one]
    at = np.cumsum(width) - width
    earliest = np.repeat(first, width)
    key, forms = np.unique(keys[one], return_inverse=True, return_counts=True)[1:]
    various = np.flatnonzero(forms[key] > 1)    # anchors seen in one form only need no comparing
    various = various[np.argsort(key[various], kind="stable")]
    sizes = np.cumsum(ends[one[various]] - starts[one[various]])
    # Windows of different anchors differ, so a part of the anchors at a time bounds the memory for sorting.
    edge = np.flatnonzero(np.diff(key[various], prepend=-1))
    part = np.unique((sizes[edge] - 1) // _SORTED_BYTES, return_index=True)[1] if len(edge) else edge
    for various in np.split(various, edge[part][1:]) if len(edge) else ():
        pieces = [raw[a:b] for a, b in zip(starts[one[various]].tolist(), ends[one[various]].tolist())]
        place = np.cumsum([0, *map(len, pieces)])[:-1]
        classes = equal_windows(np.frombuffer(b"".join(pieces), dtype=np.uint8), length)
        w = width[various]
        inner = np.arange(w.sum()) - np.repeat(np.cumsum(w) - w, w)
        mine, slot = classes[np.repeat(place, w) + inner], np.repeat(at[various], w) + inner
        lowest = np.full(len(classes) + 1, _LAST_ID)
        np.minimum.at(lowest, mine, earliest[slot])
        earliest[slot] = lowest[mine]
    begin = np.cumsum(counts) - counts
    inner = np.arange(counts.sum()) - np.repeat(begin, counts)
    return earliest[np.repeat(at[same], counts) + inner] < np.repeat(docs, counts), begin


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = 8 << 20,
                   id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller id.

    Strings are judged on the input, and none crosses documents.  A NULL text
    is empty, a NULL id counts as the largest, and rows with equal ids never
    take bytes from each other.  Returns ``row`` (a struct of all columns but
    the text), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes; with ``as_text`` a string, without the remains
    of characters cut in two)."""
    if not GRAM < length <= 64:
        raise ValueError(f"length must lie between {GRAM + 1} and 64")
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    most = max(1, block_bytes // (_LONGEST_RUN + length))      # pieces of text that a bucket has room for
    doc_id, digest = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)), F.xxhash64(text)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    block = F.pmod(F.xxhash64(doc_id, digest), F.lit(n)).alias("block")
    whole = docs.select(block, doc_id.alias("_id"), digest.alias("_hash"), text.alias("_text"),
                        F.struct(*rest).alias("row"))
    blocks = whole.groupBy("block")     # all steps share one shuffle of the texts

    def anchors(table: pa.Table) -> pa.Table:
        number = table.column("block")[0].as_py()
        _, data, ends, ids = _block(table)
        starts, _, keys = anchor_runs(data, ends, length)
        owner = ids[np.searchsorted(ends, starts, side="right")]
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        begin = np.flatnonzero(new)
        runs = np.diff(begin, append=len(keys)).astype(np.uint32)
        many = (np.minimum.reduceat(owner, begin) < np.maximum.reduceat(owner, begin)) if len(keys) else new
        keys = keys[begin]
        order, found, at = _deal(keys, n)
        return pa.table({"bucket": pa.array(found), "block": pa.array([number] * len(found), pa.int64()),
                         "keys": pa.array([pack(keys[order[a:b]]) for a, b in zip(at, at[1:])], pa.binary()),
                         "many": pa.array([pack(many[order[a:b]]) for a, b in zip(at, at[1:])], pa.binary()),
                         "runs": pa.array([pack(runs[order[a:b]]) for a, b in zip(at, at[1:])], pa.binary())})

    def repeated(table: pa.Table) -> pa.Table:
        (keys, cut), many = unpack_rows(table, "keys", np.uint64), _array(table, "many", bool)
        _, same, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = counts > 1
        again[same[many]] = True
        keep = again[same]
        common = keep & (np.bincount(same, _array(table, "runs", np.uint32), len(counts)) > most)[same]
        return pa.table({"block": table.column("block")} | {
            name: pa.array([pack(keys[a:b][which[a:b]]) for a, b in zip(cut, cut[1:])], pa.binary())
            for name, which in (("keys", keep), ("common", common))})

    def contexts(table: pa.Table, known: pa.Table) -> pa.Table:
        shape = ("bucket", "block", "starts", "counts", "keys", "docs", "data")
        if not table.num_rows:
            return pa.table({c: pa.array([], pa.int64() if i < 2 else pa.binary()) for i, c in enumerate(shape)})
        number = table.column("block")[0].as_py()
        _, data, ends, ids = _block(table)
        starts, counts, keys = anchor_runs(data, ends, length)
        pick = np.isin(keys, _array(known, "keys", np.uint64))
        starts, counts, keys = starts[pick], counts[pick], keys[pick]
        owner = ids[np.searchsorted(ends, starts, side="right")]
        raw, copies = data.tobytes(), []

        def distinct(starts, counts, keys, owner):
            """One of each piece of text, in its earliest document; the others are noted as copies."""
            order = np.lexsort((owner, keys))       # similar pieces side by side compress well
            starts, counts, keys, owner = (x[order] for x in (starts, counts, keys, owner))
            seen = {}
            of = np.fromiter((seen.setdefault(raw[s:s + c], i) for i, (s, c) in enumerate(
                zip(starts.tolist(), (counts + length - 1).tolist()))), np.int64, len(starts))
            one = of == np.arange(len(of))
            copies.append(np.stack([starts, starts[of], counts])[:, ~one])
            return starts[one], counts[one], keys[one], owner[one]

        pieces = distinct(starts, counts, keys, owner)
        common = np.isin(pieces[2], _array(known, "common", np.uint64))
        if common.any():
            starts, counts, _, owner = (x[common] for x in pieces)
            single = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            windows = distinct(single, np.ones_like(single), window_keys(data, single, length), np.repeat(owner, counts))
            pieces = [np.concatenate([x[~common], y]) for x, y in zip(pieces, windows)]
        starts, counts, keys, owner = pieces
        order, found, at = _deal(keys, n)
        none = pack(np.zeros(0, np.uint8))
        # Copies stay with their block: they pass by the buckets in one of their own.
        rows = [(n + number, number, none, none, none, none, pack(np.hstack(copies).astype(np.uint32).ravel()))]
        for bucket, a, b in zip(found.tolist(), at, at[1:]):
            o = order[a:b]
            rows.append((bucket, number, pack(starts[o].astype(np.uint32)), pack(counts[o].astype(np.uint8)),
                         pack(keys[o]), pack(owner[o]), pack(np.frombuffer(b"".join(
                             [raw[s:s + c] for s, c in zip(starts[o].tolist(), (counts[o] + length - 1).tolist())]), np.uint8))))
        return pa.table({c: pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.binary())
                         for i, c in enumerate(shape)})

    def compare(table: pa.Table) -> pa.Table:
        none = pack(np.zeros(0, np.uint32))
        if table.column("bucket")[0].as_py() >= n:
            return pa.table({"block": table.column("block"), "windows": pa.array([none] * table.num_rows, pa.binary()),
                             "copies": table.column("data")})
        counts, rows = unpack_rows(table, "counts", np.uint8)
        counts = counts.astype(np.int64)
        places, owner = _array(table, "starts", np.uint32).astype(np.int64), _array(table, "docs", np.int64)
        ends = np.cumsum(counts + length - 1)
        hit, begin = _covered(ends - counts - length + 1, ends, owner, counts, _array(table, "keys", np.uint64),
                              _array(table, "data", np.uint8), length)
        window = np.repeat(places - begin, counts) + np.arange(len(hit))
        cut = np.append(begin, len(hit))[rows]
        out = []
        for a, b in zip(cut, cut[1:]):      # repeated window starts of each block, as runs
            w = np.sort(window[a:b][hit[a:b]])
            edge = np.flatnonzero(np.diff(w) != 1)
            first, last = np.append(w[:1], w[edge + 1]), np.append(w[edge], w[-1:])
            out.append(pack(np.stack([first, last + 1]).T.astype(np.uint32).ravel()))
        return pa.table({"block": table.column("block"), "windows": pa.array(out, pa.binary()),
                         "copies": pa.array([none] * len(out), pa.binary())})

    def assemble(table: pa.Table, found: pa.Table) -> pa.Table:
        table, data, ends, ids = _block(table)
        runs = _array(found, "windows", np.uint32).reshape(-1, 2).astype(np.int64)
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(depth, runs[:, 0], 1)
        np.add.at(depth, runs[:, 1], -1)
        hit = np.cumsum(depth, out=depth)[:-1] > 0
        del depth, runs
        starts, of, counts = _array(found, "copies", np.uint32).reshape(3, -1).astype(np.int64)
        late = ids[np.searchsorted(ends, starts, side="right")] > ids[np.searchsorted(ends, of, side="right")]
        for _ in range(2):      # a piece may be a copy of one whose windows are copies themselves
            for k in range(counts.max(initial=0)):
                on = counts > k
                hit[starts[on] + k] = hit[of[on] + k] | late[on]
        seen = np.cumsum(hit, dtype=np.int32)
        gone = seen > 0
        gone[length:] = seen[length:] > seen[:-length]
        del seen, hit
        kept, removed, runs, begin = [], [], [], 0
        for end in ends.tolist():
            g = gone[begin:end]
            left = data[begin:end][~g].tobytes()
            kept.append(left.decode(errors="ignore") if as_text else left)
            removed.append(int(g.sum()))
            runs.append(int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()))
            begin = end
        sizes = np.diff(ends, prepend=0)
        return pa.table({"row": table.column("row"), "n_bytes": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
                         "kept": pa.array(kept, pa.string() if as_text else pa.binary())})

    keys = (blocks.applyInArrow(anchors, "bucket bigint, block bigint, keys binary, many binary, runs binary")
            .groupBy("bucket").applyInArrow(repeated, "block bigint, keys binary, common binary"))
    runs = blocks.cogroup(keys.groupBy("block")).applyInArrow(
        contexts, "bucket bigint, block bigint, starts binary, counts binary, keys binary, docs binary, data binary")
    windows = runs.groupBy("bucket").applyInArrow(compare, "block bigint, windows binary, copies binary")
    kind = whole.schema["row"].dataType.simpleString()
    return blocks.cogroup(windows.groupBy("block")).applyInArrow(
        assemble, f"row {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if as_text else 'binary'}")
