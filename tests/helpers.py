"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

LANDING_TABLES = ("store_orders", "online_orders", "order_lines", "quality_log", "load_requests")


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*LANDING_TABLES, "checked_store_orders", "checked_online_orders", "checked_order_lines"]:
        path = os.path.join(landing_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, json_col: bool = False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=False)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    return cols, [tuple(_canon(r[c], c in json_cols) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_canon(v, c in json_cols) for c, v in zip(cols, r)) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, json_cols=()):
    s_cols, s_rows = rows_of_spark(spark_df, json_cols)
    d_cols, d_rows = rows_of_duck(con, sql, json_cols)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    s_rows.sort(key=_sort_key)
    d_rows.sort(key=_sort_key)
    for a, b in zip(s_rows, d_rows):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row differs:\n spark {a}\n sql   {b}"
