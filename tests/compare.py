"""Helpers to compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["text_files", "file_changes", "search_log", "index_lines", "query_set", "judgments", "documents", "labels"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, Counter(tuple(normalize(x) for x in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
