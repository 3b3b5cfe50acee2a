"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES_CACHE: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = TABLES_CACHE.get(data_dir)
    if con is None:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        TABLES_CACHE[data_dir] = con
    return con


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)


def duck_rows(data_dir: str, sql: str, drop=()):
    rel = duck(data_dir).sql(sql)
    cols = list(rel.columns)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    rows = [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()]
    return [cols[i] for i in keep], sorted(rows, key=_key)


def assert_matches(df, data_dir: str, sql: str, drop=()):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(data_dir, sql, drop)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
