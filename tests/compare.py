"""Comparison of a Spark result with a DuckDB reference result, as multisets of rows."""

from __future__ import annotations

import json
import math
import os

TABLES = [
    "app_files",
    "decoded_files",
    "package_archives",
    "signature_reports",
    "worker_tasks",
    "tracker_rules",
    "permission_levels",
]


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, str) and v[:1] in "{[" and v[-1:] in "}]":
        try:
            return "json:" + json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(spark_df, sql: str, tables_dir: str):
    """Returns (equal, detail) comparing rows as multisets, columns by position."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    if list(s_cols) != list(d_cols):
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a, b = sorted(s_rows, key=repr), sorted(d_rows, key=repr)
    if a == b:
        return True, f"{len(a)} rows"
    only_s = [r for r in a if r not in b][:3]
    only_d = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_s}; only duckdb {only_d}"
