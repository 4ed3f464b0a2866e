"""Multiset comparison of a job's rows with reference SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["order_msgs", "customer_attr_msgs", "customer_proto_msgs", "customer_avro_msgs",
          "archive_lines", "api_requests"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def sql_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def job_rows(df, cols):
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_matches(df, folder: str, sql: str) -> None:
    cols, expected = sql_rows(folder, sql)
    assert sorted(cols) == sorted(df.columns)
    got = job_rows(df, cols)
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    assert got == expected, f"missing {missing}; extra {extra}"
