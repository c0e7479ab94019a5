"""Stored period specs: validation, schemas, and every-spec runs against one run per spec."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal as D

import fixtures as fx
import pytest

from ledgerlens import PeriodSpec
from ledgerlens.plans import report, specs

SPEC_SCHEMA = "spec_id bigint, full_years array<int>, ytd_only_years array<int>, as_of date, threshold decimal(18,2)"
# Made-up stored specs: valid ones (one unsorted, one YTD-only) and each kind of invalid one.
SPECS = [
    (1, [2023, 2024, 2025], [2026], date(2026, 5, 18), D("2000")),
    (2, [2025, 2023], [2026], date(2025, 12, 31), D("100")),
    (3, [], [2024], date(2024, 2, 29), D("0")),
    (4, [2022], [2026, 2023], date(2026, 1, 31), D("1000")),
    (5, [], [], date(2026, 5, 18), D("2000")),
    (6, [2024], [2024], date(2026, 5, 18), D("2000")),
    (7, [2023, 2023], [], date(2026, 5, 18), D("2000")),
    (8, [2023, None], [2026], date(2026, 5, 18), D("2000")),
    (9, [2023], [2026], None, D("2000")),
]
VALID = [s for s in SPECS if s[0] <= 4]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(SPECS, SPEC_SCHEMA)


@pytest.fixture(scope="module")
def lines(spark):
    return fx.lines_df(spark)


@pytest.fixture(scope="module")
def customers(spark):
    return fx.customers_df(spark, fx.CUSTOMERS + [fx.CUSTOMERS[0]])


def _spec(row):
    return PeriodSpec(tuple(row[1]), tuple(row[2]), row[3], row[4])


def test_validation(table):
    got = {r.spec_id: (r.valid, r.reason, r.cutoff) for r in specs.validate_specs(table).collect()}
    assert got == {
        1: (True, None, 138), 2: (True, None, 365), 3: (True, None, 60), 4: (True, None, 31),
        5: (False, "no_years", 138), 6: (False, "overlap", 138), 7: (False, "repeated_year", 138),
        8: (False, "missing_value", 138), 9: (False, "missing_value", None),
    }


def test_schemas_equal_each_specs_report_columns(table):
    got = {}
    for r in specs.report_schemas(table).collect():
        got.setdefault(r.spec_id, {})[r.position] = r.column_name
    assert sorted(got) == [1, 2, 3, 4]
    for row in VALID:
        cols = got[row[0]]
        assert [cols[i] for i in sorted(cols)] == _spec(row).report_columns()


def test_report_for_each_spec_equals_one_run_per_spec(table, lines, customers):
    got = Counter(map(tuple, specs.report_for_each_spec(lines, customers, table).collect()))
    want = Counter()
    for row in VALID:
        spec = _spec(row)
        for r in report.sales_by_year(lines, customers, spec).collect():
            for y in spec.all_years:
                full = r[f"full_{y}"] if y in spec.full_years else None
                want[(row[0], r.customer_id, r.customer_name, y, full, r[f"ytd_{y}"], r.total_sales)] += 1
    assert got == want


def test_summary_for_each_spec_equals_one_run_per_spec(table, lines):
    got = Counter(map(tuple, specs.summary_for_each_spec(lines, table).collect()))
    want = Counter()
    for row in VALID:
        for r in report.yearly_summary(lines, _spec(row)).collect():
            want[(row[0], *tuple(r))] += 1
    assert got == want


def test_highlights_for_each_spec_equal_one_run_per_spec(table, lines, customers):
    got = Counter(map(tuple, specs.highlights_for_each_spec(lines, customers, table).collect()))
    want = Counter()
    for row in VALID:
        spec = _spec(row)
        flagged = report.sales_highlighted(report.sales_by_year(lines, customers, spec), spec)
        for r in flagged.collect():
            want[(row[0], r.customer_id, r.is_significant, r.peak_year)] += 1
    assert got == want


def _report_rows_by_spec(stored, lines, customers):
    want = Counter()
    for row in stored:
        spec = _spec(row)
        for r in report.sales_by_year(lines, customers, spec).collect():
            for y in spec.all_years:
                full = r[f"full_{y}"] if y in spec.full_years else None
                want[(row[0], r.customer_id, r.customer_name, y, full, r[f"ytd_{y}"], r.total_sales)] += 1
    return want


@pytest.mark.parametrize(
    "days",
    [
        [136, 137, 138, 139, 140],  # cutoffs on both sides of the fixture lines' boundary days
        list(range(120, 160)),  # 40 distinct cutoffs, more than are bucketed: summed per day instead
    ],
)
def test_report_for_each_spec_with_many_cutoffs(spark, lines, customers, days):
    stored = [
        (i, [2023, 2024], [2026], date.fromordinal(date(2026, 1, 1).toordinal() + d - 1), D("2000"))
        for i, d in enumerate(days, start=1)
    ]
    table = spark.createDataFrame(stored, SPEC_SCHEMA)
    got = Counter(map(tuple, specs.report_for_each_spec(lines, customers, table).collect()))
    assert got == _report_rows_by_spec(stored, lines, customers)
