"""The report, its labels, highlights and summary on the hand-made boundary cases."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal as D

import fixtures as fx
import pytest
from pyspark.sql import functions as F

from ledgerlens import DEFAULT_SPEC, PeriodSpec
from ledgerlens.operators.aggregates import company_totals, customer_period_sales
from ledgerlens.plans import report


@pytest.fixture(scope="module")
def lines(spark):
    return fx.lines_df(spark)


@pytest.fixture(scope="module")
def customers(spark):
    return fx.customers_df(spark)


@pytest.fixture(scope="module")
def numeric(lines, customers):
    return report.sales_by_year(lines, customers, DEFAULT_SPEC)


def test_numeric_report_columns_and_rows(numeric):
    assert numeric.columns == DEFAULT_SPEC.report_columns()
    rows = {r.customer_id: r for r in numeric.collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5", "8"]
    one = rows["1"]
    assert (one.full_2023, one.full_2024, one.full_2025) == (D("2500.00"), D("300.00"), D("300.00"))
    assert (one.ytd_2023, one.ytd_2024, one.ytd_2025, one.ytd_2026) == (
        D("1000.00"), D("100.00"), D("300.00"), D("400.00"))
    assert one.total_sales == D("3500.00")
    assert rows["5"].ytd_2026 == D("0.00") and rows["5"].total_sales == D("5000.00")
    assert rows["8"].full_2024 == D("-1234.50") and rows["8"].ytd_2024 == D("0.00")
    assert {c: rows["1"][c] for c in ("contact_name", "email", "phone_number")} == {
        "contact_name": "Ari Lane", "email": "ari@example.com", "phone_number": "555-0101"}


def test_highlighted_report_matches_expected(numeric):
    got = report.sales_highlighted(numeric, DEFAULT_SPEC)
    assert got.columns == DEFAULT_SPEC.display_columns() + ["is_significant", "peak_year"]
    rows = {
        r.customer_id: (r.customer_id, r.customer_name, r.label_2023, r.label_2024, r.label_2025, r.label_2026,
                        r.is_significant, r.peak_year, r.contact_name, r.billing_address)
        for r in got.collect()
    }
    for e in fx.REPORT:
        assert rows[e[0]] == e[:6] + e[7:], e[0]
    assert {(r.spacer_1, r.spacer_2) for r in got.collect()} == {("", "")}


def test_totals_of_expected_rows(numeric):
    totals = {r.customer_id: r.total_sales for r in numeric.select("customer_id", "total_sales").collect()}
    assert totals == {e[0]: e[6] for e in fx.REPORT}


def test_print_order(numeric):
    ordered = [r.customer_id for r in report.order_by_name(numeric).collect()]
    assert ordered == [e[0] for e in fx.REPORT]
    positions = {r.customer_id: r.position for r in report.sort_by_name(numeric).collect()}
    assert positions == {e[0]: i + 1 for i, e in enumerate(fx.REPORT)}


def test_yearly_summary(lines):
    got = [tuple(r) for r in report.yearly_summary(lines, DEFAULT_SPEC).orderBy("year").collect()]
    assert got == fx.SUMMARY


def test_summary_is_not_the_sum_of_the_detail(lines, numeric):
    recon = {r.year: r for r in report.summary_detail_reconciliation(lines, numeric, DEFAULT_SPEC).collect()}
    # Customer 6 nets to zero, 7 is negative and 99 is unknown: all only in the summary.
    assert recon[2023].diff_full == D("700.00")
    assert recon[2025].diff_full == D("750.00")
    assert recon[2026].diff_full is None and recon[2026].detail_full is None


def test_cells_have_one_peak_each(numeric):
    cells = report.report_cells(numeric, DEFAULT_SPEC).collect()
    peaks = Counter(c.customer_id for c in cells if c.highlight == "peak")
    assert set(peaks.values()) == {1} and len(peaks) == 6
    by_key = {(c.customer_id, c.year): (c.value, c.highlight) for c in cells}
    assert by_key[("8", 2024)] == (D("-1234.00"), "significant")
    assert by_key[("2", 2024)] == (D("2000.00"), "peak")
    assert by_key[("2", 2023)] == (D("0.00"), "none")


def test_metrics_and_peak_distribution(numeric):
    m = report.report_metrics(numeric, DEFAULT_SPEC).first()
    assert (m.report_rows, m.total_sales_sum, m.significant_rows) == (6, D("15266.11"), 3)
    dist = {r.peak_year: r.customers for r in report.peak_year_distribution(numeric, DEFAULT_SPEC).collect()}
    assert dist == {2023: 3, 2024: 2, 2025: 0, 2026: 1}


def test_display_labels_read_back_to_shown_figures(numeric):
    checks = report.display_parse_check(numeric, DEFAULT_SPEC).collect()
    assert len(checks) == 6 * 4 and all(c.agree for c in checks)


def test_repeated_customer_row_repeats_report_row(spark, lines):
    twice = fx.customers_df(spark, fx.CUSTOMERS + [fx.CUSTOMERS[0]])
    got = report.sales_by_year(lines, twice, DEFAULT_SPEC)
    ids = Counter(r.customer_id for r in got.collect())
    assert ids["1"] == 2 and sum(ids.values()) == 7
    summary = [tuple(r) for r in report.yearly_summary(lines, DEFAULT_SPEC).orderBy("year").collect()]
    assert summary == fx.SUMMARY


def test_empty_lines_give_empty_report_and_zero_summary(spark, customers):
    empty = fx.lines_df(spark, [])
    got = report.sales_by_year(empty, customers, DEFAULT_SPEC)
    assert got.columns == DEFAULT_SPEC.report_columns() and got.count() == 0
    summary = report.yearly_summary(empty, DEFAULT_SPEC).orderBy("year").collect()
    assert [(r.year, r.full_total, r.ytd_total) for r in summary] == [
        (2023, D("0.00"), D("0.00")), (2024, D("0.00"), D("0.00")), (2025, D("0.00"), D("0.00")),
        (2026, None, D("0.00"))]
    assert summary[0].line == "2023: $0.00 / $0.00"


def test_one_year_and_gapped_years(lines, customers):
    gapped = PeriodSpec((2023,), (2025,), date(2026, 5, 18))
    got = report.sales_by_year(lines, customers, gapped)
    assert got.columns == ["customer_id", "customer_name", "full_2023", "ytd_2023", "ytd_2025", "total_sales",
                           "contact_name", "email", "phone_number", "billing_address"]
    totals = {r.customer_id: r.total_sales for r in got.collect()}
    # 2024 and 2026 are not listed, so they are not in the total either.
    assert totals["1"] == D("2800.00")
    assert "2" not in totals and "8" not in totals
    single = PeriodSpec((), (2026,), date(2026, 5, 18))
    flagged = report.sales_highlighted(report.sales_by_year(lines, customers, single), single)
    assert {r.customer_id: (r.label_2026, r.is_significant, r.peak_year) for r in flagged.collect()} == {
        "1": ("400", False, 2026), "5": ("0", False, 2026), "8": ("3,000", True, 2026)}


def test_company_totals_come_from_one_ungrouped_aggregate(lines):
    wide = customer_period_sales(lines, DEFAULT_SPEC)
    assert "customer_id" in wide.columns
    totals = company_totals(lines, DEFAULT_SPEC)
    assert totals.agg(F.count(F.lit(1))).first()[0] == 4


def test_period_sums_are_zero_when_every_matching_amount_is_null(spark):
    # "a" has amounts only in 2023 (one NULL, one real) and a NULL-only line in 2024;
    # "b" has nothing but NULL amounts, so its total stays NULL while its periods read 0.
    rows = [
        ("a", date(2023, 1, 10), None, D("50.00")),
        ("a", date(2023, 1, 11), None, None),
        ("a", date(2024, 1, 10), None, None),
        ("b", date(2024, 1, 10), None, None),
        ("b", date(2026, 1, 10), None, None),
    ]
    got = {r.customer_id: r.asDict() for r in customer_period_sales(fx.lines_df(spark, rows), DEFAULT_SPEC).collect()}
    assert got["a"]["full_2023"] == D("50.00") and got["a"]["ytd_2023"] == D("50.00")
    assert got["a"]["full_2024"] == D("0.00") and got["a"]["ytd_2024"] == D("0.00")
    assert got["a"]["total_sales"] == D("50.00")
    assert all(got["b"][c] == D("0.00") for c in got["b"] if c.startswith(("full_", "ytd_")))
    assert got["b"]["total_sales"] is None


def test_year_over_year_change_matches_pairs_computed_by_hand(numeric):
    got = report.year_over_year_change(numeric, DEFAULT_SPEC)
    assert got.columns == [
        "customer_id", "customer_name", "from_year", "to_year", "from_sales", "to_sales", "change", "ratio"]
    want = []
    years = DEFAULT_SPEC.full_years
    for r in numeric.collect():
        for a, b in zip(years, years[1:]):
            start, end = r[f"full_{a}"], r[f"full_{b}"]
            ratio = float(end - start) / float(start) if start > 0 else None
            want.append((r.customer_id, r.customer_name, a, b, start, end, end - start, ratio))
    rows = [tuple(x) for x in got.collect()]
    assert len(rows) == len(want) == 2 * numeric.count()
    key = lambda t: (t[0], t[2])
    for g, w in zip(sorted(rows, key=key), sorted(want, key=key)):
        assert g[:7] == w[:7]
        assert (g[7] is None and w[7] is None) or g[7] == pytest.approx(w[7], rel=1e-12)


def test_year_over_year_change_with_one_full_year_has_no_pairs(lines, customers):
    spec = PeriodSpec((2024,), (2025, 2026), date(2026, 5, 18), 2000)
    got = report.year_over_year_change(report.sales_by_year(lines, customers, spec), spec)
    assert got.columns[2:] == ["from_year", "to_year", "from_sales", "to_sales", "change", "ratio"]
    assert got.count() == 0


def test_ytd_pace_is_behind_only_below_the_earlier_cut(spark):
    rows = [("a", "A", 10, 4), ("b", "B", 5, 5), ("c", "C", -3, 0), ("d", "D", 0, -1)]
    numeric = spark.createDataFrame(rows, "customer_id string, customer_name string, ytd_2025 int, ytd_2026 int")
    numeric = numeric.selectExpr("customer_id", "customer_name", *(f"CAST(ytd_{y} AS decimal(28,2)) AS ytd_{y}" for y in (2025, 2026)))
    got = report.ytd_pace(numeric, 2026)
    assert dict(got.dtypes)["difference"] == "decimal(28,2)"
    assert {r.customer_id: (int(r.difference), r.is_behind) for r in got.collect()} == {
        "a": (-6, True), "b": (0, False), "c": (3, False), "d": (-1, True)}
