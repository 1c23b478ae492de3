"""Katz back-off language model over words: counting, and scoring every text.

An n-gram seen in training has its Good-Turing discounted share of its history's
count.  The mass that discounting frees goes to the words that never followed, in
proportion to their probability after the history without its first word, by a
weight that makes every history's probabilities sum to one.  That probability is
found the same way, down to words alone.

Each task cuts its documents into blocks, and counts are dealt into buckets, once for
each length of n-gram.  A block asks each bucket for the totals of its distinct n-grams, and gets
them back in the same order.  The answers also number the n-grams, so that the next
length names its histories by numbers.  The buckets are the model: tables
partitioned by word and by history.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import pack, unpack, unpack_rows
from postlake.session import Staged, release_shuffles, ship_package

END, START = (np.uint64(xxhash.xxh64_intdigest(x, 7)) for x in (b"end", b"start"))
TOP = 5                     # counts above this are taken as they are
_STEP = np.uint64(0x9E3779B97F4A7C15)

_STATE = {"ids": pa.list_(pa.int64()), "held": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int32()),
          "places": pa.binary(), "tokens": pa.binary()}
_WORDS = {"bucket": pa.int64(), "block": pa.int64(), "words": pa.binary(), "counts": pa.binary(), **_STATE}
_GRAMS = {"bucket": pa.int64(), "block": pa.int64(), "histories": pa.binary(), "lengths": pa.binary(),
          "words": pa.binary(), "counts": pa.binary(), "lower": pa.binary()}
_ANSWER = {"block": pa.int64(), "level": pa.int64(), "bucket": pa.int64(), "totals": pa.binary(),
           "numbers": pa.binary(), "sums": pa.binary()}
_TALLY = {f"n{r}": pa.int64() for r in range(1, TOP + 2)}
_SPARK = {pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>",
          pa.list_(pa.bool_()): "array<boolean>", pa.list_(pa.int32()): "array<int>"}


def _ddl(columns: dict) -> str:
    return ", ".join(f"{name} {_SPARK[kind]}" for name, kind in columns.items())


def _table(rows: list[dict], columns: dict) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=pa.schema(list(columns.items())))


def discounts(counts: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 1 to TOP (index 0 unused), from the
    numbers of n-grams that occur 1 to TOP + 1 times.  Where these are too
    sparse to give a factor between 0 and 1, half a count is taken off."""
    n = [0, *counts]
    d = np.ones(TOP + 1)
    tail = (TOP + 1) * n[TOP + 1] / n[1] if n[1] else 1.0
    for r in range(1, TOP + 1):
        d[r] = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0
        if not 0 < d[r] < 1:
            d[r] = (r - 0.5) / r
    return d


def _discounted(totals: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return np.where(totals <= TOP, factor[np.minimum(totals, TOP)], 1.0) * totals


def _by_count(owner: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each owner, how many of its counts are 1 to TOP, how many are higher, and
    the sum of the higher ones."""
    low = np.bincount(owner * (TOP + 1) + np.minimum(counts, TOP + 1) - 1, minlength=size * (TOP + 1))
    high = counts > TOP
    return np.column_stack([low.reshape(size, TOP + 1), np.bincount(owner[high], counts[high], size).astype(np.int64)])


def _home(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * _STEP) >> np.uint64(33)).astype(np.int64) % buckets


def _runs(h: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, h[1:] != h[:-1])[:len(h)])


def _steps(values: np.ndarray) -> bytes:
    """Pack nearly ascending numbers by their differences."""
    return pack(np.diff(values, prepend=0))


def tokenise(batches, buckets: int, block_bytes: int):
    """Cut a task's documents into blocks, and give each as token numbers and its
    questions about words."""
    block, docs, size = TaskContext.get().partitionId() << 36, [], 0
    for batch in batches:
        for doc_id, held, text in zip(*(batch.column(c) for c in ("_id", "_held", "_text"))):
            text = text.as_py().encode()
            words = text.lower().split()
            h = np.empty(len(words) + 1, dtype=np.uint64)
            h[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            h[-1] = END
            docs.append((doc_id.as_py(), held.as_py(), h))
            size += len(text)
            if size >= block_bytes:
                yield from _tokens(block, docs, buckets).to_batches()
                block, docs, size = block + 1, [], 0
    if docs:
        yield from _tokens(block, docs, buckets).to_batches()


def _tokens(block: int, docs: list[tuple], buckets: int) -> pa.Table:
    ids, held, hashes = zip(*docs)
    sizes, training = list(map(len, hashes)), ~np.array(held)
    names, token = np.unique(np.concatenate([*hashes, [START]]), return_inverse=True)
    frequent = np.argsort(-np.bincount(token), kind="stable")   # small numbers for these compress well
    names, token = names[frequent], np.argsort(frequent)[token]
    # A document's start is followed as often as there are documents.
    count = np.bincount(token[:-1][np.repeat(training, sizes)], minlength=len(names))
    count[token[-1]] = training.sum()
    home = _home(names, buckets)
    order = np.argsort(home, kind="stable")
    found, at = np.unique(home[order], return_index=True)
    state = {"block": block, "ids": ids, "held": held, "sizes": sizes,
             "places": pack(np.argsort(order).astype(np.int32)), "tokens": pack(token.astype(np.int32))}
    return _table([state] + [
        {"bucket": b, "block": block, "words": pack(names[o]), "counts": pack(count[o])}
        for b, o in zip(found.tolist(), np.split(order, at[1:]))], _WORDS)


def total_words(table: pa.Table, buckets: int) -> pa.Table:
    """A bucket's answers about words, and its numbers of tokens and types."""
    bucket = table.column("bucket")[0].as_py()
    words, cut = unpack_rows(table, "words", np.uint64)
    names, same = np.unique(words, return_inverse=True)
    total = np.bincount(same, unpack_rows(table, "counts", np.int64)[0]).astype(np.int64)
    number = np.empty(len(names), dtype=np.int64)
    number[np.argsort(-total, kind="stable")] = np.arange(len(names)) * buckets + bucket + 1
    rows = [{"block": b, "level": 1, "bucket": bucket, "totals": pack(total[same[i:j]]),
             "numbers": _steps(number[same[i:j]]), "tokens": 0, "types": 0}
            for b, i, j in zip(table.column("block").to_pylist(), cut, cut[1:])]
    real = total[names != START]
    rows[0] |= {"tokens": int(real.sum()), "types": int((real > 0).sum())}
    return _table(rows, _ANSWER | {"tokens": pa.int64(), "types": pa.int64()})


class Grams(NamedTuple):
    """A block's distinct n-grams of one length, in the order of their numbers."""

    of: np.ndarray          # for every token, the n-gram that ends with it, or -1
    number: np.ndarray
    total: np.ndarray       # occurrences in training


def _by_number(of: np.ndarray, number: np.ndarray, total: np.ndarray) -> Grams:
    order = np.argsort(number)
    place = np.full(len(order) + 1, -1)
    place[order] = np.arange(len(order))
    return Grams(place[of], number[order], total[order])


class Model(NamedTuple):
    """What is known of the whole corpus."""

    buckets: int
    split: int              # a history has a part for every so many occurrences
    tokens: int
    types: int
    factors: list           # discounts of pairs, of triples and so on


class Block:
    """A block's tokens with their probabilities, by the longest n-grams that
    ``answers`` tell of."""

    def __init__(self, state: pa.Table, answers: pa.Table, model: Model):
        row, self.model = state.slice(0, 1), model
        self.ids, self.held, self.sizes = (row.column(c).combine_chunks().values for c in ("ids", "held", "sizes"))
        sizes = self.sizes.to_numpy()
        self.begins = np.cumsum(sizes) - sizes
        self.training = np.repeat(~self.held.to_numpy(zero_copy_only=False), sizes)
        levels = {}
        for a in sorted(answers.to_pylist(), key=lambda a: a["bucket"]):
            levels.setdefault(a["level"], []).append(a)
        places = unpack(row.column("places")[0].as_py(), np.int32)
        total = np.concatenate([unpack(a["totals"], np.int64) for a in levels[1]])[places]
        number = np.concatenate([np.cumsum(unpack(a["numbers"], np.int64)) for a in levels[1]])[places]
        words = _by_number(unpack(row.column("tokens")[0].as_py(), np.int32), number, total)
        self.first = words.of[-1]               # what stands before a document's first word
        self.words = self.last = words._replace(of=words.of[:-1])
        self.known = total_of(words, self.words.of) > 0
        self.scale = np.full(len(self.known), model.tokens + 0.5 * (model.types + 1))
        self.weight = np.append(np.arange(1, TOP + 1) + 0.5, [0.5, 1])     # of what _by_count gives
        self.alone = self.chance = (total_of(words, self.words.of) + 0.5) / self.scale
        for level, factor in enumerate(model.factors, 2):
            self._extend(levels.get(level, []), factor)

    def ask(self) -> dict:
        """Find the distinct n-grams that are one word longer, and the order in
        which they are dealt to buckets.  None is longer than a history that
        training lacks, as such a history says nothing.  Returns what buckets need
        to know of each n-gram besides its history."""
        before, words, split = self.last, self.words, self.model.split
        self.history = np.roll(before.of, 1)
        self.history[self.begins] = self.first
        at = np.flatnonzero(total_of(before, self.history) > 0)
        code, same = np.unique(self.history[at] * len(words.total) + words.of[at], return_inverse=True)
        self.of = np.full(len(self.history), -1)
        self.of[at] = same
        h, w = np.divmod(code, len(words.total))
        lower = np.empty(len(code), dtype=np.int64)
        lower[same] = before.of[at]
        count = np.bincount(same[self.training[at]], minlength=len(code))
        parts = 1 + before.total // split
        part = (words.number[w].astype(np.uint64) * _STEP >> np.uint64(40)).astype(np.int64) % parts[h]
        # Every part of a split history is asked for its share of the history's sums.
        hot = np.unique(h[parts[h] > 1])
        extra = np.repeat(hot, parts[hot])
        nth = np.arange(len(extra)) - np.repeat(np.cumsum(parts[hot]) - parts[hot], parts[hot])
        none = np.zeros(len(extra), dtype=np.int64)
        self.h = np.concatenate([h, extra])
        home = _home(before.number[self.h].astype(np.uint64)
                     + np.append(part, nth).astype(np.uint64) * _STEP, self.model.buckets)
        self.order = np.lexsort((self.h, home))
        self.found, cut = np.unique(home[self.order], return_index=True)
        self.cut = np.append(cut, len(self.order))
        return {"words": np.append(words.number[w], none), "counts": np.append(count, none),
                "lower": np.append(before.total[lower], none)}

    def questions(self, block: int) -> pa.Table:
        columns, rows = self.ask(), []
        for bucket, i, j in zip(self.found.tolist(), self.cut, self.cut[1:]):
            o = self.order[i:j]
            first = _runs(self.h[o])
            rows.append({"bucket": bucket, "block": block, "histories": _steps(self.last.number[self.h[o[first]]]),
                         "lengths": pack(np.diff(first, append=len(o))),
                         **{k: pack(v[o]) for k, v in columns.items()}})
        return _table(rows, _GRAMS)

    def _extend(self, answers: list[dict], factor: np.ndarray) -> None:
        """Take in the answers about n-grams that are one word longer."""
        self.ask()
        before, size = self.last, self.of.max(initial=-1) + 1
        total, number = np.zeros((2, len(self.order)), dtype=np.int64)
        # Half an event is set aside, so that a history of frequent n-grams alone can back off too.
        freed, lower = np.full(len(before.total), 0.5), np.zeros(len(before.total))
        each = np.arange(1, TOP + 1)
        for a, i, j in zip(answers, self.cut, self.cut[1:]):
            o = self.order[i:j]
            total[o] = got = unpack(a["totals"], np.int64)
            if a["numbers"]:
                number[o] = np.cumsum(unpack(a["numbers"], np.int64))
            first = _runs(self.h[o])
            lacks = np.minimum.reduceat(got, first) == 0
            h, sums = self.h[o[first[lacks]]], unpack(a["sums"], np.int64).reshape(2 * TOP + 2, -1).T
            freed[h] += sums[:, :TOP] @ ((1 - factor[1:]) * each)
            lower[h] += sums[:, TOP:] @ self.weight
        at = np.flatnonzero(self.of >= 0)
        h, seen = self.history[at], total[self.of[at]]
        events = before.total[h] + 0.5
        others = 1 - lower[h] / self.scale[at]
        self.chance = self.chance.copy()
        self.chance[at] = np.where(seen > 0, _discounted(seen, factor) / events,
                                   freed[h] / events / others * self.chance[at])
        self.scale[at], self.weight = events, np.append(factor[1:] * each, [0, 1])
        self.last, self.first = _by_number(self.of, number[:size], total[:size]), -1


def total_of(grams: Grams, which: np.ndarray) -> np.ndarray:
    """Totals of n-grams; -1 has none."""
    return np.append(grams.total, 0)[which]


def total_grams(table: pa.Table, level: int, last: bool, buckets: int) -> pa.Table:
    """A bucket's answers to every block, and its numbers of n-grams by count.
    The ``last`` level's n-grams are no histories and need no numbers.

    For each history with an n-gram that training lacks, an answer also has what the
    back-off weight needs: the counts of its successors, and their counts after the
    shorter history, both summed up by size."""
    bucket = table.column("bucket")[0].as_py()
    h = np.concatenate([np.cumsum(unpack(x, np.int64)) for x in table.column("histories").to_pylist()])
    h = np.repeat(h, unpack_rows(table, "lengths", np.int64)[0])
    w, cut = unpack_rows(table, "words", np.int64)
    names, of = np.unique(h, return_inverse=True)
    _, one, same = np.unique(of * (w.max() + 1) + w, return_index=True, return_inverse=True)
    total = np.bincount(same, unpack_rows(table, "counts", np.int64)[0]).astype(np.int64)
    lacking = np.unique(of[total[same] == 0])
    place = np.full(len(names), -1)
    place[lacking] = np.arange(len(lacking))
    seen = np.flatnonzero((total > 0) & (place[of[one]] >= 0))
    owner, lower = place[of[one[seen]]], unpack_rows(table, "lower", np.int64)[0][one[seen]]
    sums = np.hstack([_by_count(owner, total[seen], len(lacking))[:, :TOP], _by_count(owner, lower, len(lacking))])
    rows = []
    for block, i, j in zip(table.column("block").to_pylist(), cut, cut[1:]):
        totals, mine = total[same[i:j]], of[i:j]
        first = _runs(mine)
        lacks = np.minimum.reduceat(totals, first) == 0
        rows.append({"block": block, "level": level, "bucket": bucket, "totals": pack(totals),
                     "numbers": None if last else _steps(same[i:j] * buckets + bucket + 1),
                     "sums": pack(sums[place[mine[first[lacks]]]].T.ravel()), **dict.fromkeys(_TALLY, 0)})
    rows[0] |= {f"n{r}": int((total == r).sum()) for r in range(1, TOP + 2)}
    return _table(rows, _ANSWER | _TALLY)


def score(docs: DataFrame, held_out, order: int = 3, block_bytes: int = 8 << 20, split: int = 2_000_000,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn n-grams of up to ``order`` words from the rows where ``held_out`` (a
    boolean column) is not true, and score all whole texts.

    A-Z counts as a-z, words end at ASCII white space, and every text ends with one
    more token.  NULL and empty texts have that token alone.  Words alone have their
    count plus a half, and so has the class of unknown words.  Repeated rows
    count and score as often as they occur, and rows without an id like any other.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score`` (log10 probability
    of the text by words alone, and by the model)."""
    spark = docs.sparkSession
    ship_package(spark)
    staged = Staged(spark, "katz")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(held_out, F.lit(False)).alias("_held"),
                        text.alias("_text"))
    tokenised = staged.put(texts.mapInArrow(lambda b: tokenise(b, n, block_bytes), _ddl(_WORDS)))
    words = staged.put(tokenised.where("bucket IS NOT NULL").select("bucket", "block", "words", "counts")
                       .groupBy("bucket").applyInArrow(lambda t: total_words(t, n),
                                                       _ddl(_ANSWER) + ", tokens bigint, types bigint"))
    blocks = staged.put(tokenised.where("bucket IS NULL").select("block", *_STATE)).groupBy("block")
    staged.drop(tokenised)
    tokens, types = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("types")).first())
    model, answers = Model(n, split, tokens, types, []), words.select(*_ANSWER)

    def next_level(level: int, model: Model) -> DataFrame:
        def ask(state: pa.Table, answers: pa.Table) -> pa.Table:
            return Block(state, answers, model).questions(state.column("block")[0].as_py())

        asked = blocks.cogroup(answers.groupBy("block")).applyInArrow(ask, _ddl(_GRAMS))
        return staged.put(asked.groupBy("bucket").applyInArrow(
            lambda t: total_grams(t, level, level == order, n), _ddl(_ANSWER | _TALLY)))

    for level in range(2, order + 1):
        release_shuffles(spark)
        found = next_level(level, model)
        factor = discounts([x or 0 for x in found.agg(*map(F.sum, _TALLY)).first()])
        model, answers = model._replace(factors=[*model.factors, factor]), answers.union(found.select(*_ANSWER))

    release_shuffles(spark)

    def evaluate(state: pa.Table, answers: pa.Table) -> pa.Table:
        b = Block(state, answers, model)
        return pa.table({
            "doc_id": b.ids, "held_out": b.held, "n_tokens": b.sizes.cast(pa.int64()),
            "n_known": np.add.reduceat(b.known.astype(np.int64), b.begins),
            "train_tokens": np.full(len(b.begins), model.tokens),
            "base_score": np.add.reduceat(np.log10(b.alone), b.begins),
            "score": np.add.reduceat(np.log10(b.chance), b.begins)})

    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        evaluate, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                  "base_score double, score double")
