"""The whole report run: written outputs, its row count, reruns and refused specs."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import fixtures as fx
import pytest

from ledgerlens import DEFAULT_SPEC
from ledgerlens.plans import jobs, report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_from_customer_sums_equals_summary_from_lines(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = jobs.lines_of(spark, path)
    from_sums = report.summary_from_sales(report.customer_sales(lines, DEFAULT_SPEC), DEFAULT_SPEC)
    direct = report.yearly_summary(lines, DEFAULT_SPEC)
    assert Counter(map(tuple, from_sums.collect())) == Counter(map(tuple, direct.collect()))


def test_summary_from_customer_sums_of_no_lines_is_zero(spark):
    lines = fx.lines_df(spark).filter("false")
    from_sums = report.summary_from_sales(report.customer_sales(lines, DEFAULT_SPEC), DEFAULT_SPEC)
    direct = report.yearly_summary(lines, DEFAULT_SPEC)
    assert sorted(map(tuple, from_sums.collect())) == sorted(map(tuple, direct.collect()))
    assert all(r.ytd_total == 0 for r in from_sums.collect())


def test_reconciliation_from_customer_sums_equals_the_two_scan_form(spark):
    lines = fx.lines_df(spark)
    customers = fx.customers_df(spark, fx.CUSTOMERS + [fx.CUSTOMERS[0], fx.CUSTOMERS[7]])  # two ids stored twice
    numeric = report.sales_by_year(lines, customers, DEFAULT_SPEC)
    two_scans = report.summary_detail_reconciliation(lines, numeric, DEFAULT_SPEC)
    one_scan = report.reconciliation_from_sales(report.customer_sales(lines, DEFAULT_SPEC), customers, DEFAULT_SPEC)
    assert one_scan.columns == two_scans.columns
    assert sorted(map(tuple, one_scan.collect())) == sorted(map(tuple, two_scans.collect()))
