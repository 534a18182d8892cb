"""Compare a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["observations", "conditions", "sent_status", "gateway_log", "send_attempts",
          "outreach_report", "message_templates"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in got)


def assert_same(df, con, sql):
    cols = df.columns
    a = rows_of_spark(df)
    b = rows_of_duck(con, sql, cols)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"spark-only {sum(only_a.values())} e.g. {list(only_a)[:3]}; "
        f"sql-only {sum(only_b.values())} e.g. {list(only_b)[:3]}")
    return sum(a.values())
