"""The language model against a plain implementation on small texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlake.llm import katz

TEXTS = [(i, t, i % 4 == 3) for i, t in enumerate(
    ["the cat sat on the mat", "The cat ran", "a dog sat on the mat", "the dog saw a zebra", "", None,
     "the cat sat", "a cat sat on a cat"] * 5 + ["the new word", "the\tcat sat x", "mat mat mat mat"])]


def plain(rows, order):
    """Scores by dictionaries, and the model's conditional distribution."""
    docs = [((t or "").encode().lower().split() + ["END"], held) for _, t, held in rows]
    seen, after = Counter(), Counter()      # n-grams, and what follows a history
    for d, held in docs:
        for n in range(1, order + 1):
            padded = d if n == 1 else ["START", *d]
            for i in range(0 if held else len(padded) - n + 1):
                seen[tuple(padded[i:i + n])] += 1
                after[tuple(padded[i:i + n - 1])] += 1
    words = [g[0] for g in seen if len(g) == 1]
    factor = {n: katz.discounts([sum(c == r for g, c in seen.items() if len(g) == n) for r in range(1, katz.TOP + 2)])
              for n in range(2, order + 1)}

    def prob(h, w):
        if not h:
            return (seen[w,] + 0.5) / (after[()] + 0.5 * (len(words) + 1))
        if not after[h]:
            return prob(h[1:], w)

        def share(v):
            c = seen[*h, v]
            return c * (factor[len(h) + 1][c] if c <= katz.TOP else 1) / (after[h] + 0.5)
        if seen[*h, w]:
            return share(w)
        known = [v for v in words if seen[*h, v]]
        return (1 - sum(map(share, known))) / (1 - sum(prob(h[1:], v) for v in known)) * prob(h[1:], w)

    scores = []
    for d, _ in docs:
        padded = ["START", *d]
        scores.append((len(d), sum(seen[w,] > 0 for w in d), sum(math.log10(prob((), w)) for w in d),
                       sum(math.log10(prob(tuple(padded[max(0, i - order + 1):i]), padded[i]))
                           for i in range(1, len(padded)))))
    return scores, prob, words


@pytest.mark.parametrize("order, split", [(2, 2_000_000), (3, 2_000_000), (3, 3), (4, 3)])
def test_scores_match_plain_model(spark, order, split):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, held boolean")
    got = {r.doc_id: r for r in katz.score(docs, F.col("held"), order, block_bytes=120, split=split).collect()}
    want, prob, words = plain(TEXTS, order)
    assert len(got) == len(TEXTS)
    for (i, _, held), (n, known, base, score) in zip(TEXTS, want):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known) == (held, n, known)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)
    for h in [(b"the",), (b"cat",), ("START",), (b"never",), (b"the", b"cat"), ("START", b"the"), (b"never", b"the")]:
        assert sum(prob(h[-order + 1:], w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_rows_without_id_or_text_and_all_held_out(spark):
    docs = spark.createDataFrame([(None, "a b a b"), (None, "a b a b"), (1, None)], "doc_id long, text string")
    got = katz.score(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id is None, r.n_tokens, r.train_tokens) for r in got) == [(False, 1, 11), (True, 5, 11), (True, 5, 11)]
    unlearned = katz.score(docs, F.lit(True)).collect()
    assert len(unlearned) == 3 and all(r.score == r.base_score == 0 and r.n_known == 0 for r in unlearned)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert katz.score(docs, F.lit(False)).collect() == []
