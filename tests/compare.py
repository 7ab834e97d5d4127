"""Comparing a Spark result with a DuckDB result as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = [
    "feed_runs",
    "fetch_log",
    "corpus_docs",
    "override_lines",
    "nvd_records",
    "osv_records",
    "distro_notices",
    "audit_probes",
]


def canon(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def duck(sf_dir: str, sql: str):
    """Run ``sql`` over the feed tables of ``sf_dir``; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when both results hold the same rows (in any order) under the same column names."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    s = sorted((tuple(canon(x) for x in r) for r in s_rows), key=repr)
    d = sorted((tuple(canon(x) for x in r) for r in d_rows), key=repr)
    if s == d:
        return ""
    s_only = [r for r in s if r not in set(d)][:limit]
    d_only = [r for r in d if r not in set(s)][:limit]
    return f"{len(s)} spark rows vs {len(d)} duckdb rows\nspark only: {s_only}\nduckdb only: {d_only}"
