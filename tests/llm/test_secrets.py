"""Secret spans against a plain scan with Python's regular expressions.  All
credentials here are made up for the tests."""

import random
import re

import pytest

from postlake.llm import secrets

MADE_UP = ["AKIA" + "Q7" * 8, "AKIA123", 'Token = "' + "ab1" * 6 + '"', "api_key:short", "APIKEY=" + "x" * 12, "deadbeef" * 4,
           "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "xoxb-" + "12-ab" * 4, "AIza" + "b" * 35, "sk_live_" + "9" * 20,
           "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + ".sig", "ftp://me:pw@host", "token: passwd: " + "v" * 14, "secret=token=" + "q" * 12]


def plain_spans(text):
    found = []
    for rank, rule in enumerate(secrets.BASE_RULES + secrets.MORE_RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), rank, m.end(), rule.kind))
    return sorted(found)


def texts():
    r = random.Random(8)
    words = MADE_UP + ["plain", "words", "é", "😀", "tokens", "to ken", "\n", "KEY", "pass", "Key", "paſſword=" + "z" * 12]
    return ["", " ", *MADE_UP] + ["".join(r.choice(words) + r.choice(["", " ", "; "]) for _ in range(r.randrange(40)))
                                  for _ in range(200)]


def test_spans_equal_plain_scan(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts())] + [(None, "xoxb-0123456789ab", 1), (1, None, 1), (2, MADE_UP[0], 1), (2, MADE_UP[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = secrets.find_secrets(docs).collect()

    def order(row):
        return str(row)

    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in got), key=order) == \
        sorted(((i, plain_spans(t)) for i, t, _ in rows), key=order)
    kinds = {s.kind for r in got for s in r.spans}
    assert kinds == {rule.kind for rule in secrets.BASE_RULES + secrets.MORE_RULES}


def test_long_text_with_many_secrets(spark):
    text = ("deadbeef" * 2 + " word ") * 20_000
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in row.spans] == plain_spans(text)


def test_empty_table_and_rules_without_trigrams(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    only = secrets.find_secrets(spark.createDataFrame([(1, "x" + "0" * 20)], "doc_id long, text string"), secrets.BASE_RULES[2:])
    assert [tuple(s) for s in only.first().spans] == [(1, 0, 21, "hex")]


@pytest.mark.parametrize("pattern,query", [
    ("abcd", [[["abc", "bcd"]]]),
    ("AKIA[A-Z]+", [[["aki", "kia"]]]),
    ("ab[cd]e?", [[["abc"], ["abd"]]]),
    ("(foo|barn)x*zip", [[["arn", "bar"], ["foo"]], [["zip"]]]),
    ("(abc)+d", [[["abc"]]]),
    ("(abc)*", []),
    ("[0-9a-f]{16,}", []),
    ("(ab|[a-z]+)cde", [[["cde"]]]),
])
def test_trigram_queries(pattern, query):
    assert secrets.trigram_query(pattern) == query


def test_index_reads_only_candidates(spark):
    docs = spark.createDataFrame([(1, "AKIA here"), (2, "aki and kia"), (3, "nothing")], "doc_id long, text string")
    index = secrets.trigram_index(docs, ["aki", "kia"])
    assert index.count() == 4
    found = secrets.candidates(index, {"access": secrets.trigram_query("AKIA[A-Z0-9]+")})
    assert [r.kinds for r in found.collect()] == [["access"], ["access"]]
