"""Run a query on Spark and its reference SQL on DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "patients", "encounters", "observations", "conditions", "medications", "code_map", "marker_thresholds",
    "cohort_codes",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(a - b) <= 1e-5 * max(1.0, abs(a), abs(b))
    return a == b


def diff(spark_rows, sql_rows, limit=5):
    """Differences between two sorted row lists, as text lines (empty when equal)."""
    out = []
    if len(spark_rows) != len(sql_rows):
        out.append(f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}")
        sa, sb = set(spark_rows), set(sql_rows)
        out += [f"spark only: {r}" for r in list(sa - sb)[:limit]]
        out += [f"sql only: {r}" for r in list(sb - sa)[:limit]]
        return out
    for a, b in zip(spark_rows, sql_rows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a}\n  sql {b}")
            if len(out) >= limit:
                break
    return out


def compare(df, con, sql, columns=None):
    columns = list(columns or [c for c in df.columns if c != "json"])
    return diff(rows_of_spark(df, columns), rows_of_sql(con, sql, columns))
