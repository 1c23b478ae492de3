"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

import glob
import math
import os

import duckdb

TABLES = ["landing_posts", "lexicon", "function_words", "post_lines", "search_pages"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 5)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, float_tol: float = 1e-5):
    """Same column names (case-insensitive) and the same multiset of rows."""
    cols, drows = duck(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    srows = rows_of(spark_df)
    drows = [tuple(_norm(x) for x in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
