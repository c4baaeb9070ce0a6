"""Comparing a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

LANDED = ("tx_feed", "client_feed", "product_feed", "store_feed", "brand_aliases", "drop_log", "drop_manifest", "events")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, root: str, sql: str, drop=()):
    cols = [c for c in spark_df.columns if c not in drop]
    got = normalized(tuple(r) for r in spark_df.select(*cols).collect())
    want = normalized(duckdb_rows(root, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
