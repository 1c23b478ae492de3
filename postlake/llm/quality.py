"""Quality rules for documents, and a line labeller that decides what stays.

The labeller is a linear-chain conditional random field with two labels,
content and boilerplate.  Viterbi decoding labels all lines of a text at once,
and a document stays if enough of its words lie in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import ship_package

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"

#: What is measured of every line, all between 0 and 1.
FEATURES = ("bias", "upper_case", "digits", "symbols_per_word", "exclamations_per_word",
            "repeated_words", "few_words", "ends_a_sentence", "seen_before")


def _class_table() -> np.ndarray:
    table = np.zeros((256, 5), dtype=np.int64)
    for name, chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", SYMBOLS, "!",
                                  "abcdefghijklmnopqrstuvwxyz")):
        table[list(chars.encode()), name] = 1
    return table


_CLASSES = _class_table()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines x FEATURES) and word counts of a text's lines."""
    lines = text.encode().split(b"\n")
    sums = np.zeros((len(lines), 5))
    out = np.zeros((len(lines), len(FEATURES)))
    words = np.zeros(len(lines), dtype=np.int64)
    seen: set[bytes] = set()
    for i, line in enumerate(lines):
        w = line.split()
        words[i] = len(w)
        if w:
            out[i, 5] = 1 - len(set(w)) / len(w)
            out[i, 7] = w[-1][-1:] in b".!?:;"
            out[i, 8] = line in seen
            seen.add(line)
            # The few distinct byte values of a line give all class counts at once.
            sums[i] = np.bincount(np.frombuffer(line, np.uint8), minlength=256) @ _CLASSES
    upper, digits, symbols, cries, lower = sums.T
    out[:, 0] = 1
    out[:, 1] = upper / np.maximum(1, upper + lower)
    out[:, 2] = digits / np.maximum(1, digits + upper + lower)
    out[:, 3] = np.minimum(1, symbols / np.maximum(1, words))
    out[:, 4] = np.minimum(1, cries / np.maximum(1, words))
    out[:, 6] = words < 4
    return out, words


@dataclass
class LineModel:
    """Weights of boilerplate against content, and of label changes."""

    weights: np.ndarray
    change: np.ndarray  # 2 x 2: from label, to label

    def boilerplate(self, features: np.ndarray) -> np.ndarray:
        """The most likely label of every line, by Viterbi decoding."""
        (cc, cb), (bc, bb) = self.change.tolist()
        first, *scores = (features @ self.weights).tolist()
        content, boiler, back = 0.0, first, []
        for score in scores:    # best sums so far, and whether each comes from boilerplate
            back.append((boiler + bc > content + cc, boiler + bb > content + cb))
            content, boiler = max(content + cc, boiler + bc), max(content + cb, boiler + bb) + score
        labels = np.zeros(len(features), dtype=bool)
        now = boiler > content
        for i in range(len(back), 0, -1):
            labels[i] = now
            now = back[i - 1][now]
        labels[0] = now
        return labels

    def content_share(self, text: str) -> float:
        """Share of the words that lie in content lines; 0 without words."""
        features, words = line_features(text)
        total = int(words.sum())
        return float(words[~self.boilerplate(features)].sum() / total) if total else 0.0


def _gradient(x, y, mask, w, t):
    """Gradient of the conditional log-likelihood, for all texts at once."""
    n, steps, _ = x.shape
    emit = np.stack([np.zeros((n, steps)), x @ w], axis=2)

    def lse(a, axis):
        return np.logaddexp(*np.moveaxis(a, axis, 0))

    fwd, bwd = np.zeros_like(emit), np.zeros_like(emit)
    fwd[:, 0] = emit[:, 0]
    for i in range(1, steps):
        new = lse(fwd[:, i - 1, :, None] + t, 1) + emit[:, i]
        fwd[:, i] = np.where(mask[:, i, None], new, fwd[:, i - 1])
    for i in range(steps - 2, -1, -1):
        new = lse((bwd[:, i + 1] + emit[:, i + 1])[:, None, :] + t, 2)
        bwd[:, i] = np.where(mask[:, i + 1, None], new, 0)
    total = lse(fwd[:, -1], 1)
    p = np.exp(fwd + bwd - total[:, None, None])[:, :, 1]
    pair = (fwd[:, :-1, :, None] + t + (emit + bwd)[:, 1:, None, :] - total[:, None, None, None])
    both = mask[:, 1:]
    expected = np.exp(pair[both]).sum(axis=0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    return np.einsum("ntf,nt->f", x, (y - p) * mask), seen - expected


def train(texts: list[np.ndarray], good: list[bool], rounds: int = 150) -> LineModel:
    """Fit the labeller to line features of whole documents that are good or bad.

    Lines of good documents are content.  A bad document may hold sound lines
    too, so a first fit without label changes sorts out those of its lines that
    look like content, and the second fit learns from the sorted lines."""
    n, steps = len(texts), max(map(len, texts))
    x, mask = np.zeros((n, steps, len(FEATURES))), np.zeros((n, steps), dtype=bool)
    for i, f in enumerate(texts):
        x[i, :len(f)], mask[i, :len(f)] = f, True
    bad = ~np.array(good)
    y = (bad[:, None] & mask).astype(np.int64)
    lines = mask.sum()
    for chain in (False, True):
        params = np.zeros(len(FEATURES) + 4)
        m, v = np.zeros_like(params), np.zeros_like(params)
        for k in range(1, rounds + 1):
            gw, gt = _gradient(x, y, mask, params[:-4], params[-4:].reshape(2, 2))
            g = np.concatenate([gw, gt.ravel() * chain]) / lines - 1e-3 * params
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            params += 0.2 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
        if not chain:
            y = (y.astype(bool) & (x @ params[:-4] > 0)).astype(np.int64)
    return LineModel(params[:-4], params[-4:].reshape(2, 2))


def spread_lines(lines: np.ndarray, most: int, run: int = 8) -> np.ndarray:
    """At most ``most`` rows: runs of neighbours at even distances, from the first to the last."""
    if len(lines) <= most:
        return lines
    starts = np.linspace(0, len(lines) - run, most // run).astype(int)
    return lines[(starts[:, None] + np.arange(run)).ravel()]


def fit_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 2000,
                   max_lines: int = 64) -> LineModel:
    """Fit the labeller to a bounded sample: the ``max_documents`` labelled
    documents (half good, half bad) with the smallest hashed ids, and
    ``max_lines`` lines of each, taken from all over the document.

    ``labels`` has doc_id and quality (1 good, 0 bad, NULL ignored).  If either
    kind is missing, every line counts as content."""
    ship_package(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("_id")).agg(
        F.min("quality").alias("_good"))
    pick = [known.where(F.col("_good") == q).orderBy(F.xxhash64("_id"), "_id").limit(max_documents // 2)
            for q in (0, 1)]
    sample = F.broadcast(pick[0].union(pick[1]))  # max_documents rows at most

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([spread_lines(line_features(t.as_py() or "")[0], max_lines).ravel().tolist() for t in texts],
                        pa.list_(pa.float64()))

    rows = (docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("_text"))
            .join(sample, "_id").select("_id", "_good", measure("_text").alias("f"))
            .orderBy("_id", F.hash("f")).limit(max_documents).collect())
    if len({r["_good"] for r in rows}) < 2:
        return LineModel(np.array([-1.0] + [0.0] * (len(FEATURES) - 1)), np.zeros((2, 2)))
    return train([np.array(r["f"]).reshape(-1, len(FEATURES)) for r in rows],
                 [r["_good"] == 1 for r in rows])


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of five words that occur twice or more."""
    n = len(words)
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    if n <= window or len(number) == n:
        return 0
    same = ids
    for k in range(1, window):      # classes of equal runs of k + 1 words
        _, same, counts = np.unique(same[:-1] * len(number) + ids[k:], return_inverse=True,
                                    return_counts=True)
        if len(counts) == len(same):
            return 0
    cover = np.zeros(n + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[same] > 1)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + window, -1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def measure_text(text: str, model: LineModel, min_share: float) -> dict:
    """All figures and both verdicts of one text."""
    words = text.encode().split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.encode().split():
            seen.add(line)
    repeats, share = repeated_words(words), model.content_share(text)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, _SPACES)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": repeated_lines,
            "n_repeat_words": repeats, "base_failed": failed,
            "kept": not failed and share >= min_share, "content_share": share}


_RESULT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                     ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("content_share", pa.float64())])


def judge(docs: DataFrame, model: LineModel, min_share: float = 0.5, text_col: str = "text"):
    """Column with the figures and verdicts of every whole text: a struct of
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and content_share.

    NULL and empty texts have no words, which fails the base rules.  Rows are
    judged one by one, so repeated ids and rows each get their own verdict."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, content_share double")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([measure_text(t.as_py() or "", model, min_share) for t in texts], _RESULT)

    return measure(docs[text_col].cast("string"))
