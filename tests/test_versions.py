"""Newest line versions, customer name changes and the report cut at the run date.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from compare import rows_of

from ledgerlens.operators.versions import customer_name_changes, latest_line_versions
from ledgerlens.plans import jobs
from ledgerlens.plans.report import sales_by_year
from ledgerlens.spec import DEFAULT_SPEC, PeriodSpec

LINES_SCHEMA = (
    "txn_line_id bigint, customer_id string, txn_date date, ship_date date, amount decimal(18,2), "
    "time_modified timestamp_ntz"
)

T1, T2, T3 = datetime(2025, 1, 1, 9), datetime(2025, 3, 1, 9), datetime(2025, 6, 1, 9)

LINES = [
    (1, "A", date(2025, 2, 1), None, D("100.00"), T1),  # an exact repeat ...
    (1, "A", date(2025, 2, 1), None, D("100.00"), T1),  # ... counts once
    (2, "A", date(2025, 2, 1), None, D("50.00"), T1),  # edited later: the old amount drops
    (2, "A", date(2025, 2, 1), None, D("75.00"), T3),
    (2, "A", date(2025, 2, 1), None, D("60.00"), T2),  # versions arrive out of order
    (3, "B", date(2025, 2, 1), None, D("500.00"), T1),  # edited into a year the report does not list
    (3, "B", date(2022, 2, 1), None, D("500.00"), T2),
    (4, "B", date(2025, 2, 1), None, D("30.00"), T1),
    (5, "C", None, None, D("10.00"), T1),  # undated at first, dated by the edit
    (5, "C", date(2024, 4, 1), None, D("10.00"), T2),
    (6, None, date(2025, 2, 1), None, D("9.00"), T1),  # no customer: kept as a line
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, LINES_SCHEMA).repartition(3)


def test_latest_keeps_one_row_per_line_as_last_modified(spark):
    got = {r["txn_line_id"]: r for r in latest_line_versions(_lines(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1]["amount"] == D("100.00")
    assert got[2]["amount"] == D("75.00") and got[2]["time_modified"] == T3
    assert got[3]["txn_date"] == date(2022, 2, 1)
    assert got[5]["txn_date"] == date(2024, 4, 1)
    assert got[6]["customer_id"] is None


def test_latest_keeps_the_input_columns(spark):
    lines = _lines(spark)
    assert latest_line_versions(lines).columns == lines.columns


def test_report_over_latest_versions_filters_after_the_edit(spark):
    customers = spark.createDataFrame(
        [("A", "Ash", None, None, None, None, None, None, None, None, None),
         ("B", "Beech", None, None, None, None, None, None, None, None, None),
         ("C", "Cherry", None, None, None, None, None, None, None, None, None)],
        "customer_id string, name string, first_name string, last_name string, email string, phone string, "
        "addr1 string, addr2 string, city string, state string, postal_code string",
    )
    got = {r["customer_id"]: r for r in sales_by_year(latest_line_versions(_lines(spark)), customers, DEFAULT_SPEC).collect()}
    assert got["A"]["full_2025"] == D("175.00")  # 100 once, plus the newest 75
    assert got["B"]["full_2025"] == D("30.00")  # line 3 moved to 2022
    assert got["C"]["full_2024"] == D("10.00") and got["C"]["ytd_2024"] == D("10.00")
    assert got["C"]["total_sales"] == D("10.00")


def test_name_changes_compare_with_the_newest_stored_name(spark):
    lines = spark.createDataFrame(
        [
            ("A", "Ash Ltd"),  # the current name: not listed
            ("A", "Ash Ltd"),
            ("A", "Ash Limited"),  # the old name, stored in an earlier customer row
            ("A", "  ash  ltd"),  # differs only in case and spaces
            ("B", "Beech"),  # the stored name is NULL: every name differs
            ("B", None),  # no name copied: not listed
            ("Z", "Zed"),  # no customer row: left to the unmatched check
            (None, "Nobody"),
        ],
        "customer_id string, customer_ref_full_name string",
    )
    customers = spark.createDataFrame(
        [
            ("A", "Ash Limited", datetime(2020, 1, 1)),
            ("A", "Ash Ltd", datetime(2024, 1, 1)),
            ("A", "Ash Ltd", datetime(2024, 1, 1)),  # an exact copy of the newest row
            ("B", None, datetime(2020, 1, 1)),
        ],
        "customer_id string, name string, time_modified timestamp_ntz",
    )
    got = sorted(tuple(r) for r in customer_name_changes(lines, customers).collect())
    assert got == [
        ("A", "Ash Ltd", "  ash  ltd", 1, True),
        ("A", "Ash Ltd", "Ash Limited", 1, False),
        ("B", None, "Beech", 1, False),
    ]


def test_report_as_of_run_date_cuts_at_todays_day(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = date.today()
    got = rows_of(jobs.report_as_of_run_date(spark, folder).collect())
    after = date.today()  # a run across midnight may use either day
    expected = [
        rows_of(
            sales_by_year(
                jobs.lines_of(spark, folder),
                jobs.customers_of(spark, folder),
                PeriodSpec(DEFAULT_SPEC.full_years, DEFAULT_SPEC.ytd_only_years, day, DEFAULT_SPEC.threshold),
            ).collect()
        )
        for day in {before, after}
    ]
    assert got in expected
