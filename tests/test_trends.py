"""Follow-up reports on hand-made rows: names that match, months without gaps, states of the report."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from fixtures import CUSTOMERS_SCHEMA, LINES_SCHEMA

from ledgerlens.plans import trends
from ledgerlens.plans.report import sales_by_year
from ledgerlens.spec import DEFAULT_SPEC

OLD, NEW = datetime(2026, 5, 1), datetime(2026, 5, 20)
LAST_RUN = datetime(2026, 5, 18, 17, 7, 46)


def customers(spark, names):
    rows = [(str(i), name, *[None] * 9, OLD) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, f"{CUSTOMERS_SCHEMA}, time_modified timestamp_ntz")


def lines(spark, rows):
    return spark.createDataFrame([(c, d, None, D(a), *more) for c, d, a, *more in rows], LINES_SCHEMA + ", time_modified timestamp_ntz")


def test_names_match_by_case_and_white_space_only(spark):
    names = ["Alder  Ltd", "ALDER ltd ", "Älder Ltd", "  ", "", None, None, "ΟΔΟΣ", "οδοσ", "Alder-Ltd", "\U0001f600 x", "\U0001f601 x"]
    sold = lines(spark, [(str(i), date(2025, 1, 1), "1500.00", OLD) for i in range(len(names))])
    got = trends.split_accounts(sold, customers(spark, names), DEFAULT_SPEC).collect()
    assert {r.customer_id for r in got} == {"0", "1", "7", "8"}
    assert {(r.accounts, r.combined_2025, r.significant_alone, r.significant_together) for r in got} == {(2, D("3000.00"), False, True)}


def test_december_sums_are_those_of_the_full_years(spark):
    rows = [("0", date(y, m, 28), f"{y - 2000}.{m:02}", OLD) for y in range(2022, 2027) for m in (1, 6, 12)]
    sold, known = lines(spark, [*rows, ("1", date(2026, 12, 1), "9.00", OLD)]), customers(spark, "ab")
    got = {(r.customer_id, r.month): r for r in trends.rolling_year_sales(sold, known, DEFAULT_SPEC).collect()}
    assert len(got) == 2 * 29 and got["1", date(2026, 4, 1)].twelve_month_sales == 0
    report = {r.customer_id: r for r in sales_by_year(sold, known, DEFAULT_SPEC).collect()}
    for y in (2023, 2024, 2025):
        for c in "01":
            assert got[c, date(y, 12, 1)].twelve_month_sales == report[c][f"full_{y}"]
    assert got["0", date(2024, 11, 1)].change is None
    assert got["0", date(2024, 12, 1)].change == report["0"].full_2024 - report["0"].full_2023


def test_changes_need_lines_after_the_last_run(spark):
    day = date(2025, 1, 1)
    old = [("0", day, "10.00", OLD), ("1", day, "10.00", OLD), ("2", day, "-1.00", OLD), ("3", day, "5.00", LAST_RUN)]
    new = [("0", day, "-10.00", NEW), ("1", date(2024, 1, 1), "2.00", NEW), ("2", day, "4.00", NEW), ("9", day, "4.00", NEW)]
    known = customers(spark, "abcd")
    assert trends.report_changes(lines(spark, old), known, DEFAULT_SPEC, LAST_RUN).count() == 0
    changes = trends.report_changes(lines(spark, old + new), known, DEFAULT_SPEC, LAST_RUN)
    got = {r.customer_id: (r.customer_name, r.status, r.change_full_2025, r.change_total_sales) for r in changes.collect()}
    assert got == {
        "0": ("a", "left", D("-10.00"), D("-10.00")),
        "1": ("b", "changed", D("0.00"), D("2.00")),
        "2": ("c", "entered", D("3.00"), D("3.00")),
    }
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("txn_date") and plan.count("LogicalRDD") == 2  # the lines and the customers, each read once


def test_items_share_a_place_on_equal_changes(spark):
    rows = [("0", date(2025, 1, 1), "9.00", "x"), ("0", date(2026, 1, 1), "4.00", "x"), ("0", date(2025, 1, 1), "5.00", None),
            ("0", date(2026, 5, 18), "1.00", "y"), ("0", date(2026, 5, 19), "7.00", "late"), ("1", date(2026, 1, 1), "-1.00", "x")]
    sold = spark.createDataFrame([(c, d, None, D(a), i) for c, d, a, i in rows], LINES_SCHEMA + ", item_ref_full_name string")
    got = trends.ytd_change_by_item(sold, customers(spark, "ab"), DEFAULT_SPEC, 2026).collect()
    assert sorted((r.place, r.item or "", r.difference) for r in got) == [(1, "", D("-5.00")), (1, "x", D("-5.00")), (3, "y", D("1.00"))]
