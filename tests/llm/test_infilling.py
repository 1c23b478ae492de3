"""Fill-in-the-middle against a plain version that splits whole texts."""

import random
import re
from hashlib import sha256

from postlake.llm import infilling
from postlake.llm.chunks import Memo

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_rewrite(doc_id, text):
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def texts():
    r = random.Random(5)
    shared = "".join(r.choice("abc \n") for _ in range(6000))
    odd = ["", " ", "a", " a", "a ", "\n\n", "x<P>y", "< P>", "é  ü  日本 語", "a\x1cb\x85c", " " * 50_000,
           "z" * 50_000, "ab " * 20_000, "<" * 30 + " S>" * 30]
    return odd + [shared[r.randrange(3000):] + "".join(r.choice("é a\t") for _ in range(r.randrange(400)))
                  for _ in range(120)]


def test_rewritten_documents_equal_plain_version_and_restore(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(7, None, "x"), (None, "a b c", None), (3, " a", "y"), (3, " a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    done = infilling.fill_in_middle(docs)
    got = done.select("*", infilling.restore(done.form, done.output).alias("back")).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _), r in zip(rows, got):
        assert tuple(r)[:6] == (doc_id, *plain_rewrite(doc_id, text or ""))
        assert r.back == (text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_every_cut_of_a_long_text():
    text = "".join(random.Random(2).choice("ab  \n") for _ in range(5000))
    doc = infilling.Document(text.encode(), Memo())
    ends = [0]
    for token in TOKEN.findall(text):
        ends.append(ends[-1] + len(token))
    assert [doc.cut(i) for i in range(doc.n_tokens + 1)] == ends


def test_shared_passages_share_chunks():
    r = random.Random(1)
    passage = bytes(r.randrange(97, 120) for _ in range(20_000))
    cut = [{d[a:b] for a, b in zip([0, *e], e)} for d in (b"one " + passage, b"another start " + passage)
           for e in [infilling.borders(d)]]
    assert len(cut[0] & cut[1]) > 0.8 * len(cut[0])


def test_long_texts_have_bounded_chunks():
    for data in (b" " * 3_000_000, b"ab" * 1_500_000 + b"c"):
        ends = infilling.borders(data)
        assert ends[-1] == len(data)
        assert max(b - a for a, b in zip([0, *ends], ends)) <= 4096
        assert ends == sorted(set(ends))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(empty).collect() == []
