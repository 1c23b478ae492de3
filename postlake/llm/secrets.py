"""Secrets in document texts, found through a trigram inverted index.

Every rule is a regular expression.  From it follow strings that any match
must contain, and from those a Boolean query over trigrams: each clause needs
one of its strings, and a string needs all of its trigrams.  The index lists,
for every trigram that some rule asks for, the texts that hold it.
Intersecting these lists leaves the few texts worth a regular expression.  A
rule without such strings, like a run of hexadecimal digits, reads every text.
"""

from __future__ import annotations

from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.session import Staged


class Rule(NamedTuple):
    """A kind of secret.  Matches are read from left to right without overlaps;
    those whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
#: Shapes of well-known credentials, beside the three basic kinds.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_url", r"[a-z]{2,12}://[^\s:/@]{1,64}:[^\s:/@]{1,64}@"),
]

_MOST = 64      # strings that one stretch of a pattern may stand for


def _element(op, arg) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that a part of a pattern can match, or None if they are
    many; then also clauses that hold for every match."""
    if op == syntax.LITERAL:
        return {chr(arg)}, []
    if op in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, []
    if op == syntax.IN:
        chars = set()
        for kind, value in arg:
            low, high = value if kind == syntax.RANGE else (value, value)
            if kind not in (syntax.RANGE, syntax.LITERAL) or high - low >= _MOST:
                return None, []
            chars |= set(map(chr, range(low, high + 1)))
        return (chars, []) if len(chars) <= 8 else (None, [])
    if op == syntax.SUBPATTERN:
        return _sequence(arg[-1])
    if op == syntax.BRANCH:
        options = [_sequence(branch)[0] for branch in arg[1]]
        return (None if None in options else set().union(*options)), []
    if op in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        least, most, item = arg
        options, clauses = _sequence(item)
        if options and most == 1:
            return options | ({""} if least == 0 else set()), []
        return None, (clauses + [options or {""}] if least else [])
    return None, []


def _sequence(nodes) -> tuple[set[str] | None, list[set[str]]]:
    run, clauses, whole = {""}, [], True
    for op, arg in nodes:
        options, inner = _element(op, arg)
        longer = {a + b for a in run for b in options} if options else None
        if longer and len(longer) <= _MOST:
            run = longer
        else:
            clauses += [run, *inner]
            run, whole = options or {""}, False
    return (run, []) if whole and len(run) <= _MOST else (None, clauses + [run])


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Clauses that every text with a match fulfils, in lower case.  A clause
    lists options, and an option the trigrams that it needs together.  Without
    clauses, the pattern says nothing about trigrams."""
    options, clauses = _sequence(parser.parse(pattern))
    query = []
    for strings in [options] if options else clauses:
        folded = {s.lower() for s in strings}
        least = sorted(s for s in folded if not any(t != s and t in s for t in folded))
        if all(len(s) >= 3 for s in least):
            query.append([sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in least])
    return query


def trigram_index(docs: DataFrame, trigrams: list[str], text_col: str = "text") -> DataFrame:
    """Postings: ``trigram`` and ``text_key``, the hash of a text that holds it
    in any case.  Equal texts have one posting.  Two texts with one hash share
    their postings, which can only add candidates."""
    text = F.col(text_col).cast("string")
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.lower(text).alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    # A plain explode would have Spark filter by the array first, and fold the text anew for each trigram.
    return (texts.select("text_key", held.alias("held")).groupBy("text_key", "held").agg(F.lit(1))
            .select("text_key", F.explode_outer("held").alias("trigram")).where("trigram IS NOT NULL"))


def candidates(index: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """Texts that fulfil a query: ``text_key`` and ``kinds``, the names of the
    queries fulfilled.  The table of asked trigrams is as long as the patterns."""
    asked = [F.struct(F.lit(kind).alias("kind"), F.lit(len(query)).alias("n_clauses"), F.lit(c).alias("clause"),
                      F.lit(o).alias("option"), F.lit(len(option)).alias("n_trigrams"), F.lit(t).alias("trigram"))
             for kind, query in queries.items() for c, clause in enumerate(query)
             for o, option in enumerate(clause) for t in option]
    terms = index.sparkSession.range(1).select(F.inline(F.array(*asked)))
    clause = ["text_key", "kind", "n_clauses", "clause"]
    held = (index.distinct().join(F.broadcast(terms), "trigram").groupBy(*clause, "option", "n_trigrams").count()
            .where(F.col("count") == F.col("n_trigrams")).select(*clause).distinct())
    return (held.groupBy("text_key", "kind", "n_clauses").count().where(F.col("count") == F.col("n_clauses"))
            .groupBy("text_key").agg(F.collect_set("kind").alias("kinds")))


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _totals_before(numbers: Column, block: int = 512) -> Column:
    """The sum of all numbers before each one.  Whole blocks are summed first,
    so that long arrays stay cheap."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / block).cast("int")),
                         lambda b: _total(F.slice(numbers, b * block + 1, F.lit(block))))
    return _bind(blocks, lambda sums: F.transform(numbers, lambda _, i: _total(
        F.slice(sums, F.lit(1), F.floor(i / block).cast("int")))
        + _total(F.slice(numbers, i - i % block + 1, i % block))))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule as (start, rank, end, kind), in code points.

    Splitting by the pattern gives the stretches between the matches, whose
    lengths say where each match starts."""
    pattern = F.lit(rule.pattern)

    def lengths(strings):
        return F.transform(strings, F.char_length)

    parts = F.struct(lengths(F.split(text, pattern, -1)).alias("gaps"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("hits"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("sizes"))

    def place(p):
        steps = F.zip_with(p["gaps"], p["hits"], lambda gap, hit: gap + F.coalesce(hit, F.lit(0)))
        return _bind(_totals_before(steps), lambda before: F.transform(p["hits"], lambda hit, i: F.struct(
            (F.get(before, i) + F.get(p["gaps"], i)).alias("start"), F.lit(rank).alias("rank"),
            (F.get(before, i) + F.get(p["gaps"], i) + hit).alias("end"), F.lit(rule.kind).alias("kind"),
            F.get(p["sizes"], i).alias("size"))))

    found = F.filter(_bind(parts, place), lambda s: s["size"] >= rule.least)
    return F.when(text.rlike(rule.pattern), F.transform(
        found, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))


def find_secrets(docs: DataFrame, rules: list[Rule] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets in every whole text: the id column and ``spans``, an array of
    (start, rank, end, kind) by start and then by the order of the rules.

    Positions are code points, ends exclusive.  Spans of different rules may
    overlap.  NULL and empty texts have none, and repeated ids keep a row each.
    Patterns must mean the same to Python and to Java."""
    text = F.col(text_col).cast("string")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    asked = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    if asked:
        found = candidates(trigram_index(docs, asked, text_col), queries)
        rows = rows.join(Staged(docs.sparkSession, "secrets").put(found), "text_key", "left")
    spans = []
    for rank, rule in enumerate(rules):
        one = _spans(F.col("text"), rule, rank)
        if rule.kind in queries:
            one = F.when(F.array_contains("kinds", rule.kind), one)
        spans.append(F.coalesce(one, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.concat(*spans)).alias("spans"))
