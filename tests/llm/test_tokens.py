"""Encoders against the public libraries, and exact round trips of packing."""

import os
import random

import numpy as np
import pytest

from postlake.llm import bpe, packing

ODD = ["", " ", "  a", "a  b", "a \n b", "\t\n x", "it's we'll", "日本語 テキスト", "a\0b", "x" * 5000, "<|endoftext|> a",
       "1234 5,6", "é ǘ   b", "\x1c \x85", None]


def texts():
    r = random.Random(3)
    return ODD + ["".join(r.choice("ab 's \n\té1!# llre") for _ in range(r.randrange(60))) for _ in range(300)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_library_and_round_trips(spark):
    import tiktoken

    tokens = bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, token_ids string")
    got = bpe.encode_documents(docs, tokens)
    rows = got.select("doc_id", "token_ids", bpe.decode_column(tokens)("token_ids").alias("back")).collect()
    assert len(rows) == len(texts())
    for r in rows:
        text = texts()[r.doc_id] or ""
        assert r.token_ids == library.encode_ordinary(text)
        assert bytes(r.back) == text.encode()


def plain_ids():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts()]


def test_packed_pieces_restore_every_document(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    tokens = bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    rows = packing.pack_documents(docs, tokens, window=64, group_tokens=3000).collect()
    back, windows = {}, {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<i4").tolist()
        assert len(ids) == r.length
        back.setdefault(r.doc_id, []).append((r.start, ids))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in enumerate(plain_ids()):
        assert sum((x for _, x in sorted(back[i])), []) == ids + [1]
    for w in windows.values():
        w.sort()
        assert [o for o, _ in w] == np.cumsum([0, *(n for _, n in w)])[:-1].tolist() and sum(n for _, n in w) <= 64


def test_matrices_restore_every_document(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    tokens = bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    back = {}
    for m in packing.token_matrices(docs, tokens, window=64, rows=4, end_id=7).collect():
        ids, at = np.frombuffer(m.input_ids, "<i4"), np.frombuffer(m.position_ids, "<i4")
        assert len(ids) == len(at) == m.n_rows * m.n_columns == m.cu_seqlens[-1]
        for doc, start, a, b in zip(m.doc_ids, m.doc_starts, m.cu_seqlens, m.cu_seqlens[1:]):
            assert at[a:b].tolist() == list(range(b - a))
            if doc is not None:
                back.setdefault(doc, []).append((start, ids[a:b].tolist()))
    for i, ids in enumerate(plain_ids()):
        assert sum((x for _, x in sorted(back[i])), []) == ids + [7]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_takes_the_tightest_window(seed):
    r = random.Random(seed)
    lengths = [r.randrange(1, 200) for _ in range(200)]
    rooms = []
    for n in sorted((x % 64 for x in lengths if x % 64), reverse=True):
        fit = [x for x in rooms if x >= n]
        if fit:
            rooms.remove(min(fit))
        rooms.append((min(fit) if fit else 64) - n)
    assert len({p[3] for p in packing.place(lengths, 64)}) == len(rooms) + sum(x // 64 for x in lengths)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokens = [bytes([i]) for i in range(256)]
    assert packing.pack_documents(docs, tokens).count() == packing.token_matrices(docs, tokens).count() == 0
    assert bpe.encode_documents(docs, tokens).count() == 0


def test_long_white_space_packs_and_restores(spark):
    import tiktoken

    tokens = bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    text = "a" + "\n" * 2_000_000 + " b"
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokens).orderBy("start")
    ids = np.frombuffer(b"".join(r.token_ids for r in packed.collect()), dtype="<i4")
    assert b"".join(tokens[i] for i in ids[:-1]).decode() == text
    short = "a" + "\n" * 60_000 + " b"
    library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens)})
    assert np.frombuffer(packing.LibraryTokenizer(tokens).encode(short), "<i4").tolist() == library.encode_ordinary(short)
