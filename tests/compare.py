"""Row-set comparison shared by tests: order-free, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = ("bus_records", "device_messages", "qr_scans", "web_requests", "offset_commits",
          "delivery_receipts", "declared_topics", "topic_routes", "documents")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)


def duck(folder, sql):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=key)


def assert_same(spark_df, folder, sql, limit=5):
    cols, expected = duck(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if got != expected:
        gs, es = set(got), set(expected)
        missing = [r for r in expected if r not in gs][:limit]
        extra = [r for r in got if r not in es][:limit]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected;\n"
                             f"missing: {missing}\nextra: {extra}")
