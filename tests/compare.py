"""Comparing a job's rows with the rows of a plain SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "customers", "saved_report_rows", "period_specs")


def normal(value):
    """One cell in a form both engines agree on: money to cents, integers as int."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
            return str(value)
        return round(float(value), 2)
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def differences(df, folder: str, sql: str) -> str | None:
    """None when the job's rows equal the statement's rows as multisets, else a short report."""
    names, expected = duckdb_rows(folder, sql)
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    got = rows_of(df.collect())
    want = rows_of(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return f"{sum(got.values())} vs {sum(want.values())} rows; only in job: {extra}; only in SQL: {missing}"
