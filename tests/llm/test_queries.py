"""Checksums and derived columns of the corpus jobs, recomputed in plain Python."""

import hashlib
import os
import zlib
from array import array

import pytest

from postlake.llm import queries

TEXTS = {0: "one two  three\n", 1: None, 2: "", 3: "One two  three\n", 4: "é 日本 " * 900, 5: " \n" * 40, 6: "word " * 5000,
         11: "password = abcdef123456 <P>"}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents")
    return path


def test_token_digests(spark, folder):
    import tiktoken

    from postlake.llm import bpe

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(ranks)})
    got = {r.doc_id: tuple(r)[1:4] for r in queries.token_digests(spark, folder).collect()}
    ids = {i: library.encode_ordinary(t or "") for i, t in TEXTS.items()}
    assert got == {i: (len(ids[i]), sha(",".join(map(str, ids[i]))), sha(t or "")) for i, t in TEXTS.items()}


def test_packed_pieces(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}
    ends, filled = dict.fromkeys(TEXTS, 0), {}
    for r in sorted(queries.packed_pieces(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == ends[r.doc_id] and len(piece) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(array("I", piece).tobytes())
        ends[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_shards_are_contiguous_and_gapless(spark, folder):
    rows = sorted(queries.byte_balanced_shards(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in TEXTS.values()]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    for shard in {r.shard for r in rows}:
        mine = [r.slot for r in rows if r.shard == shard]
        assert sorted(mine) == list(range(len(mine)))


def test_language_model_holds_out_a_fifth(spark, folder):
    got = queries.language_model_scores(spark, folder).collect()
    held = {i for i in TEXTS if zlib.crc32(str(i).encode()) % 5 == 1}
    size = {i: len((t or "").split()) + 1 for i, t in TEXTS.items()}
    assert {r.doc_id for r in got if r.held_out} == held and {r.doc_id: r.n_tokens for r in got} == size
    assert {r.train_tokens for r in got} == {sum(n for i, n in size.items() if i not in held)}


def test_infilling_restores_texts(spark, folder):
    got = {r.doc_id: r for r in queries.infilling_documents(spark, folder).collect()}
    assert {i: r.restored_sha256 for i, r in got.items()} == {i: sha(t or "") for i, t in TEXTS.items()}
    assert got[2].form == got[11].form == "plain" and got[11].output_sha256 == sha(TEXTS[11])
