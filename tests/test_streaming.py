"""Keeping the summary and the report current as invoice-line files arrive.

Rows are made up for the test.  Files are dropped in two rounds; the stream
is stopped after the first and restarted on the same checkpoint.
"""

from __future__ import annotations

import os
from collections import Counter

import fixtures as fx
import pytest

from ledgerlens import DEFAULT_SPEC
from ledgerlens.plans import report
from ledgerlens.sinks.tables import read_published
from ledgerlens.streaming import live

RAW_SCHEMA = "customer_ref_list_id string, txn_date date, ship_date date, invoice_line_amount decimal(18,2)"


def _drop(spark, rows, source, pieces):
    step = max(1, len(rows) // pieces)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i: i + step], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _run_twice(spark, folder, start):
    source, out, checkpoint = (os.path.join(folder, p) for p in ("source", "out", "checkpoint"))
    half = len(fx.LINES) // 2
    # Late and repeated rows: the second round repeats early lines and adds old-dated ones.
    for rows in (fx.LINES[:half], fx.LINES[half:]):
        _drop(spark, rows, source, 3)
        query = start(live.invoice_line_stream(spark, source, files_per_batch=1), out, checkpoint)
        query.awaitTermination()
    return read_published(spark, out)


@pytest.fixture(scope="module")
def customers(spark):
    return fx.customers_df(spark)


def test_streaming_summary_equals_batch(spark, new_folder):
    got = _run_twice(
        spark, new_folder("stream"),
        lambda lines, out, cp: live.start_yearly_summary(lines, DEFAULT_SPEC, out, cp, available_now=True),
    )
    assert [tuple(r) for r in got.orderBy("year").collect()] == fx.SUMMARY


def test_streaming_customer_sales_equals_batch(spark, customers, new_folder):
    got = _run_twice(
        spark, new_folder("stream"),
        lambda lines, out, cp: live.start_customer_sales(lines, lambda: customers, DEFAULT_SPEC, out, cp, available_now=True),
    )
    want = report.sales_by_year(fx.lines_df(spark), customers, DEFAULT_SPEC)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_streaming_report_refresh_equals_batch(spark, customers, new_folder):
    got = _run_twice(
        spark, new_folder("stream"),
        lambda lines, out, cp: live.start_report_refresh(lines, lambda: customers, DEFAULT_SPEC, out, cp, available_now=True),
    )
    want = report.sales_highlighted(report.sales_by_year(fx.lines_df(spark), customers, DEFAULT_SPEC), DEFAULT_SPEC)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
