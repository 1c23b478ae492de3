"""Document operators against brute force on small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from postlake.llm import lines, quality, shards, simhash, substrings, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, fp string, row string, component string, n_chars int"


def corpus(seed=5, n=60):
    """Texts with shared passages, copies, near copies and odd ones."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeé") for _ in range(r.randrange(2, 8))) for _ in range(200)]
    passage = " ".join(r.choices(vocabulary, k=40))
    texts = []
    for _ in range(n):
        t = "\n".join(" ".join(r.choices(vocabulary, k=r.randrange(1, 30))) for _ in range(r.randrange(1, 6)))
        texts.append(t + "\n" + passage[r.randrange(60):] if r.random() < 0.4 else t)
    texts += [texts[3], texts[3] + " end", texts[4].replace("a", "b", 1), "", None, " \n\t", "a", "ab " * 400, "é" * 90]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (7, texts[8]), (None, texts[9]), (None, None), (None, "only here once and again")]
    return [(i, t, "x", "y", "z", 1) for i, t in rows]


def test_simhash_groups(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)

    def sign(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [sign(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group)), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes and kept.count() == len(set(group))
    assert simhash.drop_near_duplicates(docs.union(docs)).count() == len(set(group))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_every_close_fingerprint_is_found(spark, bits):
    r = random.Random(bits)
    base = [r.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in r.sample(range(64), bits)) for b in base]
    signed = [x - (x >> 63 << 64) for x in base + near]
    found = {frozenset(p) for p in simhash._links(spark.createDataFrame([(x,) for x in signed], "fp long"), 3).collect()}
    assert {frozenset(p) for p in zip(signed[:40], signed[40:])} <= found


def check_removed_bytes(spark, rows, block_bytes):
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA), block_bytes=block_bytes).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    last = 1 << 62
    data = [((r[0] if r[0] is not None else last), (r[1] or "").encode()) for r in rows]
    first = {}
    for i, b in data:
        for at in range(len(b) - 49):
            first[b[at:at + 50]] = min(i, first.get(b[at:at + 50], last))
    want = []
    for i, b in data:
        gone = [False] * len(b)
        for at in range(len(b) - 49):
            if first[b[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want.append((None if i == last else i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_removed_bytes(spark):
    check_removed_bytes(spark, corpus(), 2000)


def test_passages_are_removed_from_text_in_one_python_step(spark):
    passage = "\u00e9 repeated words of a passage that two documents share \u00e9"
    docs = spark.createDataFrame([
        (i, t, "x", "y", "z", 1) for i, t in ((1, "a" + passage), (2, "b\ufffd" + passage[:-1] + "\u00e8 c"))], SCHEMA)
    found = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert [tuple(r)[:2] for r in found.orderBy("doc_id").collect()] == [(1, "a" + passage), (2, "b\ufffd c")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("what", ["passage", "rule"])
def test_common_text_does_not_fill_a_bucket(spark, monkeypatch, what):
    r, real = random.Random(8), substrings._covered

    def prose(n):
        return "".join(r.choices("abcdefgh", k=n))

    passage = prose(70)
    texts = ([prose(200) + passage + prose(200) for _ in range(3000)] if what == "passage" else
             ["-" * 100_000, "x" + "-" * 200_000, "-" * 60, *(prose(200) for _ in range(100))])

    def bounded(starts, ends, docs, counts, keys, data, length):
        assert len(data) < 100_000, f"{len(data)} bytes in one bucket"
        return real(starts, ends, docs, counts, keys, data, length)

    monkeypatch.setattr(substrings, "_covered", bounded)
    check_removed_bytes(spark, [(i, t, "x", "y", "z", 1) for i, t in enumerate(texts)], 20_000)


def test_repeated_lines(spark):
    rows = [(1, "the quick brown fox jumps over it\nshort one\n\nkeep this"),
            (2, "the quick red fox jumps over it\nshort two\n\nshort one"),   # one word replaced
            (3, "the quick fox jumps over it\nquick the fox jumps over it"),     # one word less; two swapped
            (4, None), (5, ""), (None, "keep  this\nnew line"), (6, "same\nsame"), (6, "same\nsame")]
    docs = spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in rows], SCHEMA)
    out = lines.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "dropped_lines"]
    got = sorted(((r.doc_id, r.text, r.dropped_lines) for r in out.collect()), key=str)
    assert got == sorted([(1, rows[0][1], []), (2, "short two\n", [0, 3]), (3, "quick the fox jumps over it", [0]),
                          (4, None, []), (5, "", []), (None, "new line", [0]), (6, "same", [1]), (6, "same", [1])], key=str)


def test_lines_one_word_apart_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(rng.randint(1, 4)))
             for _ in range(60)]
    seen, want = [], {}
    for i, text in enumerate(texts):
        want[i] = []
        for n, line in enumerate(text.split("\n")):
            words = line.split()
            if any(words == old or min(len(words), len(old)) >= 5 and lines.one_word_apart(words, old) for old in seen):
                want[i].append(n)
            seen.append(words)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.dropped_lines for r in lines.drop_repeated_lines(docs).collect()}
    assert got == want
    # One word apart: at most one word is inserted, deleted or replaced.
    assert lines.one_word_apart(list("abcde"), list("abxde")) and lines.one_word_apart(list("abcde"), list("abde"))
    assert not lines.one_word_apart(list("abcde"), list("bacde"))


def test_quality_figures_and_labels(spark):
    clean = [(i, "The river runs past the old mill and the children play there all day %d.\n"
                 "Nobody knows who built the mill or why it was left." % i) for i in range(40)]
    # Made-up menus and symbol noise for the test.
    junk = [(100 + i, f"home{i} | about | products | contact | imprint | login\nwin### now*** big$$$ cash%%% {i}### yes*** ok&&&")
            for i in range(40)]
    rows = clean + junk + [(200, None), (201, ""), (202, "a b c d e " * 5), (203, "x\nx\n\n\ny")]
    docs = spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in clean[::2] + junk[::2]] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.fit_line_model(docs, labels)
    got = {r.doc_id: r for r in docs.select("doc_id", quality.judge(docs, model).alias("q")).select("doc_id", "q.*").collect()}
    assert all(got[i].kept for i, _ in clean) and not any(got[i].kept for i, _ in junk)
    assert got[200].base_failed and got[200].n_words == 0
    assert (got[202].n_repeat_words, got[203].n_dup_lines, got[203].word_chars) == (25, 1, 3)
    assert quality.fit_line_model(docs, labels.limit(0)).content_share("any text | at all") == 1


def test_viterbi_finds_the_best_labels():
    r = np.random.default_rng(1)
    for n in range(1, 9):
        model = quality.LineModel(r.normal(size=3), r.normal(size=(2, 2)))
        x = r.normal(size=(n, 3))
        score = lambda y: sum(x[i] @ model.weights * y[i] for i in range(n)) + sum(
            model.change[y[i - 1], y[i]] for i in range(1, n))
        best = max(([k >> i & 1 for i in range(n)] for k in range(1 << n)), key=score)
        assert score(model.boilerplate(x).astype(int)) == pytest.approx(score(best))


def test_shards_follow_ids_whatever_the_partitions(spark):
    rows = corpus()
    sized = sorted((((-1 if i is None else i), zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for i, t, *_ in rows))
    total, at, want = sum(size for *_, size in sized), 0, {s: [] for s in range(4)}
    for i, crc, size in sized:
        want[min(3, int((at + size / 2) * 4 // total))].append((i, crc, size))
        at += size
    for n in (1, 7):
        got = shards.balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(n), shards=4).collect()
        for s in want:
            mine = sorted((r for r in got if r.shard == s), key=lambda r: r.slot)
            assert [r.slot for r in mine] == list(range(len(want[s])))
            assert [(-1 if r.doc_id is None else r.doc_id, r.text_crc32, r.size) for r in mine] == want[s]


def test_near_vectors(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(30, 16))
    x = [(i, (centres[i % 30] + r.normal(size=16) * 0.12).tolist()) for i in range(300)]
    x += [(300, x[0][1]), (301, x[0][1]), (302, None), (303, [0.0] * 16), (304, [float("nan")] * 16), (305, [1.0]),
          (306, [None] * 16), (None, x[1][1])]
    df = spark.createDataFrame(x, "vec_id long, embedding array<double>")
    got = {g.vec_id: g for g in vectors.near_vectors(df, cell_size=40, block=16).collect()}
    good = x[:302] + x[-1:]
    m = np.array([v for _, v in good])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    link = m @ m.T >= 0.9
    found = sum(got[i].n_links for i, _ in good)
    assert all(got[i].n_links <= link[k].sum() - 1 for k, (i, _) in enumerate(good))
    assert found >= 0.9 * (link.sum() - len(good))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(302, 307))


def near_groups(x, ids):
    """Links and smallest reachable id of every row of ``x``, by comparing all pairs."""
    m = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = m @ m.T >= 0.9
    group = np.array(ids)
    while (low := np.where(link, group, group.max()).min(axis=1)).tolist() != group.tolist():
        group = low
    return {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, link.sum(axis=1), group)}


def test_vectors_meet_across_cell_borders(spark):
    r = np.random.default_rng(3)
    x = [np.eye(16)[i % 16] + r.normal(size=16) * 0.02 for i in range(640)]
    near, far = np.cos(np.pi / 4 - 0.22), np.sin(np.pi / 4 - 0.22)      # 0.44 apart: a cosine of 0.905
    for i in range(16):
        for j in range(i):
            x += [near * np.eye(16)[i] + far * np.eye(16)[j], far * np.eye(16)[i] + near * np.eye(16)[j]]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vectors.near_vectors(df, cell_size=25, block=16).collect()
    assert {g.vec_id: (g.n_links, g.component_id) for g in got} == near_groups(np.array(x), range(len(x)))


def test_vectors_of_every_length_are_compared(spark):
    r = np.random.default_rng(6)
    spots = {n: r.normal(size=(7, n)) for n in (3, 8, 20)}
    x = [(i, spots[n][r.integers(7)] + r.normal(size=n) * 0.05) for i, n in enumerate(r.choice([3, 8, 8, 8, 20], 200))]
    x += [(200, np.ones(5)), (201, np.ones(5)), (202, np.ones(6))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in x] + [(300, None), (301, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = {g.vec_id: (g.n_links, g.component_id) for g in vectors.near_vectors(df, cell_size=20, block=16).collect()}
    want = {300: (0, 300), 301: (0, 301)}
    for n in {len(v) for _, v in x}:
        ids = [i for i, v in x if len(v) == n]
        want |= near_groups(np.array([v for _, v in x if len(v) == n]), ids)
    assert got == want and got[201] == (1, 200)


def test_vectors_are_not_copied_for_every_comparison(spark, monkeypatch):
    plans = []

    class Recorded(vectors.Staged):
        def put(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().put(df)

    monkeypatch.setattr(vectors, "Staged", Recorded)
    x = np.random.default_rng(7).normal(size=(60, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = vectors.near_vectors(df, cell_size=20, block=16).collect()
    assert {g.vec_id: (g.n_links, g.component_id) for g in got} == near_groups(x.astype(np.float32).astype(float), range(60))
    compared = [p for p in plans if "compare(" in p]
    assert len(compared) == 1 and "Exchange" not in compared[0]


def test_line_samples_reach_the_end():
    lines = np.arange(1000)[:, None]
    some = quality.spread_lines(lines, 64)[:, 0]
    assert len(some) == len(set(some)) == 64 and some[0] == 0 and some[-1] == 999
    assert (quality.spread_lines(lines[:64], 64) == lines[:64]).all()
    assert len(set(quality.spread_lines(lines[:65], 64)[:, 0])) == 64


def test_a_clashing_column_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f\na b c d e f", 5)], "doc_id long, text string, dropped_lines int")
    assert [tuple(r) for r in lines.drop_repeated_lines(docs).collect()] == [(1, "a b c d e f", 5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for out in (simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs), substrings.remove_repeats(docs),
                lines.drop_repeated_lines(docs), shards.balanced_shards(docs),
                vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert out.collect() == []
