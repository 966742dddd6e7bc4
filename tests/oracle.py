"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("event_log", "activity_events", "order_events", "payment_events", "telemetry_events", "consumer_commits", "metric_catalog")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v))
    return ("v", v)


def _round(key, digits=9):
    if key[0] == "num":
        x = key[1]
        return ("num", float(f"{x:.{digits}g}"))
    if key[0] == "list":
        return ("list", tuple(_round(k, digits) for k in key[1]))
    return key


def rows_of_spark(df, columns):
    return [tuple(_round(_norm(r[c])) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_round(_norm(d[c])) for c in columns))
    return out


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    a = Counter(rows_of_spark(spark_df, columns))
    b = Counter(rows_of_duck(con, sql, columns))
    missing = b - a
    extra = a - b
    assert not missing and not extra, f"{len(missing)} rows only in the reference, {len(extra)} only in Spark; e.g. {str(list(missing)[:1])[:600]} vs {str(list(extra)[:1])[:600]}"
