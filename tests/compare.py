"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["lexicon", "lexicon_versions", "corpus_files", "word_queue", "hit_queue", "mention_queue", "hit_archive"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duckdb(tables_dir: str, sql: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in data)


def assert_same(df, tables_dir, sql):
    got = rows_of_spark(df)
    want = rows_of_duckdb(tables_dir, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
