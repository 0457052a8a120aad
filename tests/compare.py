"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ("landed_objects", "object_records", "staging_drops", "corpus_lines")


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_multiset(spark_df, sql: str, tables_dir: str):
    cols, expected = duck(sql, tables_dir)
    actual = rows_of(spark_df.select(*cols))
    exp = [tuple(_norm(x) for x in r) for r in expected]
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(actual, key=key), sorted(exp, key=key)
