"""Lexicon sentiment scoring, function-word language detection and
caller-supplied scorers.

The scorer follows the lexicon method of Taboada et al., "Lexicon-Based
Methods for Sentiment Analysis" (Computational Linguistics 37(2), 2011):

1. lower-case the text, replace each "n't" by " not", tokens are runs of a-z;
2. each polarity word is a hit worth its weight;
3. an intensifier directly before the word multiplies the hit;
4. a negator directly before the word, or before that intensifier,
   multiplies the hit by the negator's weight;
5. each hit is clamped to [-1, 1] and the score is their mean (0.0 with
   none), as a FLOAT.  NULL text scores NULL.

Only English posts are scored: ``lang = 'en'``, or ``lang`` NULL and the
function-word detector says English.

The word lists become literals of one SQL expression that Spark evaluates per
row in the JVM: no shuffle and no Python.  Batch jobs, streams and the SQL
function all use this expression.  A word list is a dictionary of its language,
so its size does not follow the number of posts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def _q(s: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _d(x: float) -> str:
    return repr(float(x)) + "D"


@dataclass(frozen=True)
class Lexicon:
    """Sentiment lexicon: polarity weights, intensifier and negator
    multipliers, keyed by lower-case word."""

    polarity: dict
    intensifier: dict
    negator: dict

    @classmethod
    def from_df(cls, df: DataFrame) -> "Lexicon":
        """Read a (word, kind, weight) table."""
        kinds: dict = {"polarity": {}, "intensifier": {}, "negator": {}}
        for r in df.select("word", "kind", "weight").collect():
            if r.word is None or r.kind not in kinds or r.weight is None:
                continue
            kinds[r.kind][r.word.lower()] = float(r.weight)
        return cls(kinds["polarity"], kinds["intensifier"], kinds["negator"])


@dataclass(frozen=True)
class FunctionWords:
    """Common words per language code."""

    words: dict  # lang -> frozenset of lower-case words

    @classmethod
    def from_df(cls, df: DataFrame) -> "FunctionWords":
        out: dict = {}
        for r in df.select("word", "lang").collect():
            if r.word is None or r.lang is None:
                continue
            out.setdefault(r.lang, set()).add(r.word.lower())
        return cls({k: frozenset(v) for k, v in out.items()})


# ---------------------------------------------------------------- SQL text


def _map_sql(d: dict) -> str | None:
    if not d:
        return None
    return "map(" + ", ".join(f"{_q(k)}, {_d(v)}" for k, v in sorted(d.items())) + ")"


def _lookup(m: str | None, key: str) -> str:
    return f"try_element_at({m}, {key})" if m else "CAST(NULL AS DOUBLE)"


def sentiment_tokens_sql(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), 'n\\'t', ' not'), '[a-z]+', 0)"


def hits_sql(tokens: str, lex: Lexicon) -> str:
    """SQL expression: the clamped hit values of a token array (ARRAY<DOUBLE>).

    Only polarity words look at the tokens before them.  The token array is bound
    to a lambda variable, so it is made once per row even if the optimizer inlines
    ``tokens``, and the work stays linear in the number of tokens.
    """
    # Only a-z tokens exist, so words with other characters can never match.
    keep = lambda d: {k: v for k, v in d.items() if k.isascii() and k.isalpha()}
    pol, inten, neg = (_map_sql(keep(lex.polarity)), _map_sql(keep(lex.intensifier)),
                       _map_sql(keep(lex.negator)))
    if pol is None:
        return "CAST(array() AS ARRAY<DOUBLE>)"
    t, p1, p2 = "_t", "get(_all, _i - 1)", "get(_all, _i - 2)"
    mult = _lookup(inten, p1)
    negw = f"CASE WHEN {mult} IS NOT NULL THEN {_lookup(neg, p2)} ELSE {_lookup(neg, p1)} END"
    w = _lookup(pol, t)
    # Most tokens are not polarity words: a hash-set membership test (IN on
    # literals becomes InSet) skips the map lookups for them.  The explicit
    # CASE also matters because greatest/least skip NULLs.
    words = ", ".join(_q(k) for k in sorted(keep(lex.polarity)))
    hit = (f"CASE WHEN {t} IN ({words}) THEN greatest(-1D, least(1D, {w} * coalesce({mult}, 1D)"
           f" * coalesce({negw}, 1D))) END")
    each = f"filter(transform(_all, (_t, _i) -> {hit}), _h -> _h IS NOT NULL)"
    return f"get(transform(array({tokens}), _all -> {each}), 0)"


def mean_sql(hits: str) -> str:
    """Mean of a hit array as FLOAT, 0.0 when empty, NULL when NULL."""
    return (f"CAST(CASE WHEN size({hits}) = 0 THEN 0D "
            f"ELSE aggregate({hits}, 0D, (_s, _x) -> _s + _x) / size({hits}) END AS FLOAT)")


def language_tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[\\\\p{{L}}\\\\p{{M}}\\\\p{{N}}_]+', 0)"


def language_counts_sql(tokens: str, fw: FunctionWords) -> list[tuple[str, str]]:
    """(lang, SQL count of the tokens that are its function words), sorted."""
    out = []
    for lang in sorted(fw.words):
        words = ", ".join(_q(w) for w in sorted(fw.words[lang]))
        out.append((lang, f"size(filter({tokens}, _t -> _t IN ({words})))"))
    return out


def pick_language_sql(counts: list[tuple[str, str]]) -> str:
    """The code with the highest count, ties to the first code, 'und' when
    every count is 0.  ``counts`` are SQL expressions of bound columns."""
    best_c, best_l = "0", "'und'"
    for lang, c in counts:
        best_l = f"CASE WHEN {c} > {best_c} THEN {_q(lang)} ELSE {best_l} END"
        best_c = f"greatest({best_c}, {c})"
    return best_l


# ------------------------------------------------------------ DataFrame API


def _qi(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _tmp(df: DataFrame, base: str) -> str:
    name, i = base, 0
    while name in df.columns:
        i += 1
        name = f"{base}{i}"
    return name


def add_detected_language(df: DataFrame, fw: FunctionWords, text: str = "text",
                          out: str = "detected_lang", only_when: Column | None = None) -> DataFrame:
    """Add the detected language of ``text`` (inline function words).

    With ``only_when`` the text is tokenised only on rows where it holds;
    other rows get 'und' without any work."""
    tk = _tmp(df, "_lang_tokens")
    toks = F.expr(language_tokens_sql(_qi(text)))
    if only_when is not None:
        toks = F.when(only_when, toks)
    with_tk = df.withColumn(tk, toks)
    counts = language_counts_sql(_qi(tk), fw)
    names = [_tmp(with_tk, f"_lang_n{i}") for i in range(len(counts))]
    for n, (_, c) in zip(names, counts):
        with_tk = with_tk.withColumn(n, F.expr(c))
    pick = pick_language_sql([(lang, _qi(n)) for n, (lang, _) in zip(names, counts)])
    res = F.when(F.col(tk).isNull(), F.lit("und")).otherwise(F.expr(pick))
    return with_tk.withColumn(out, res).drop(tk, *names)


def detect_language(df: DataFrame, function_words: DataFrame, text: str = "text",
                    out: str = "detected_lang") -> DataFrame:
    """Add the detected language of ``text`` as column ``out``."""
    return add_detected_language(df, FunctionWords.from_df(function_words), text, out)


def _english(df: DataFrame, fw: FunctionWords, text: str, lang: str):
    """(df with a detection column, english flag column, helper names)."""
    det = _tmp(df, "_detected")
    with_det = add_detected_language(df, fw, text, det, only_when=F.col(lang).isNull())
    flag = (F.col(lang) == "en") | (F.col(lang).isNull() & (F.col(det) == "en"))
    return with_det, F.coalesce(flag, F.lit(False)), det


def add_sentiment(df: DataFrame, lex: Lexicon, fw: FunctionWords, text: str = "text",
                  lang: str = "lang", out: str = "sentiment_score") -> DataFrame:
    """Inline scorer: tokens and hits are intermediate columns, so each is
    computed once per row and the plan stays in generated JVM code."""
    with_det, english, det = _english(df, fw, text, lang)
    tk, hits = _tmp(with_det, "_sent_tokens"), _tmp(with_det, "_sent_hits")
    scored = (with_det
              .withColumn(tk, F.when(english, F.expr(sentiment_tokens_sql(_qi(text)))))
              .withColumn(hits, F.expr(hits_sql(_qi(tk), lex)))
              .withColumn(out, F.expr(mean_sql(_qi(hits)))))
    return scored.drop(det, tk, hits)


def score_sentiment(df: DataFrame, lexicon: DataFrame, function_words: DataFrame,
                    text: str = "text", lang: str = "lang",
                    out: str = "sentiment_score") -> DataFrame:
    """Add the FLOAT sentiment score of English rows as column ``out``."""
    return add_sentiment(df, Lexicon.from_df(lexicon), FunctionWords.from_df(function_words),
                         text, lang, out)


def register_sentiment_sql(spark: SparkSession, lexicon: DataFrame, function_words: DataFrame,
                           name: str = "score_sentiment") -> str:
    """Register ``name(text STRING, lang STRING) -> FLOAT`` as a temporary
    SQL function with the same rule as :func:`score_sentiment`.

    It is composed of helper functions so the token array is bound to a
    parameter rather than repeated inside the per-token lambda."""
    lex, fw = Lexicon.from_df(lexicon), FunctionWords.from_df(function_words)
    counts = language_counts_sql("tk", fw)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_lang_tokens(text STRING) "
              f"RETURNS ARRAY<STRING> RETURN {language_tokens_sql('text')}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_lang_pick(tk ARRAY<STRING>) "
              f"RETURNS STRING RETURN {pick_language_sql(counts)}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_hits(tk ARRAY<STRING>) "
              f"RETURNS ARRAY<DOUBLE> RETURN {hits_sql('tk', lex)}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_mean(h ARRAY<DOUBLE>) "
              f"RETURNS FLOAT RETURN {mean_sql('h')}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, lang STRING) RETURNS FLOAT "
        f"RETURN CASE WHEN text IS NOT NULL AND (lang = 'en' OR (lang IS NULL AND "
        f"{name}_lang_pick({name}_lang_tokens(text)) = 'en')) "
        f"THEN {name}_mean({name}_hits({sentiment_tokens_sql('text')})) END")
    return name


def custom_scorer(fn, return_type: str = "float"):
    """Wrap a caller's ``str -> number`` function as an Arrow-batched pandas
    UDF; NULL text gives NULL without calling ``fn``."""
    import pandas as pd

    @F.pandas_udf(return_type)
    def _score(s: pd.Series) -> pd.Series:
        return s.map(lambda x: None if x is None else fn(x)).astype("float64")

    return _score


def apply_custom_scorer(df: DataFrame, fn, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``fn(text)`` as column ``out``."""
    from postlake.session import ship_package
    ship_package(df.sparkSession)
    return df.withColumn(out, custom_scorer(fn)(F.col(text)).cast("float"))
