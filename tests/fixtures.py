"""A hand-made invoice and customer set that pins the report's boundary cases.

All rows are made up for the tests.  The standard spec applies: full years
2023-2025, year-to-date 2026 cut at 18 May (day 138), threshold 2000.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "customer_id string, txn_date date, ship_date date, amount decimal(18,2)"
CUSTOMERS_SCHEMA = (
    "customer_id string, name string, first_name string, last_name string, email string, phone string, "
    "addr1 string, addr2 string, city string, state string, postal_code string"
)

# (customer_id, txn_date, ship_date, amount) -- with the case each row pins.
LINES = [
    ("1", date(2023, 5, 18), None, D("1000.00")),  # day 138 is inside YTD
    ("1", date(2023, 5, 19), None, D("1500.00")),  # day 139 is outside
    ("1", date(2024, 5, 17), None, D("100.00")),  # leap year, day 138
    ("1", date(2024, 5, 18), None, D("200.00")),  # leap year: same calendar day is outside
    ("1", None, date(2025, 2, 1), D("300.00")),  # falls back to the ship date
    ("1", date(2026, 1, 10), date(2025, 12, 30), D("400.00")),  # the transaction date wins
    ("1", date(2022, 12, 31), date(2023, 1, 2), D("9000.00")),  # out of range, no fallback
    ("1", None, None, D("9000.00")),  # undated
    ("1", date(2025, 3, 1), None, None),  # NULL amount is skipped
    ("2", date(2024, 1, 15), None, D("2000.50")),  # rounds to the threshold
    ("3", date(2024, 1, 15), None, D("2000.51")),  # rounds above it
    ("4", date(2023, 8, 1), None, D("499.60")),  # ties after rounding, and wins
    ("4", date(2025, 8, 1), None, D("500.40")),  # larger, but loses the tie
    ("5", date(2026, 12, 1), None, D("5000.00")),  # after the cutoff: an all-zero row
    ("6", date(2023, 2, 1), None, D("700.00")),  # nets to zero with the next line
    ("6", date(2024, 2, 1), None, D("-700.00")),  # summary only
    ("7", date(2025, 2, 1), None, D("-50.00")),  # net negative: summary only
    ("8", date(2023, 2, 1), None, D("-0.40")),  # negative zero
    ("8", date(2024, 12, 31), None, D("-1234.50")),  # day 366; negative half-even rounding
    ("8", date(2026, 5, 18), None, D("3000.00")),  # the YTD-only year is the peak
    ("9", date(2025, 2, 1), None, None),  # NULL total is dropped
    ("99", date(2025, 2, 1), None, D("800.00")),  # unknown customer: summary only
    (None, date(2025, 2, 1), None, D("9000.00")),  # no customer: counts nowhere
]

CUSTOMERS = [
    ("1", "Alder", "Ari", "Lane", "ari@example.com", "555-0101", "1 Main St", "Suite 2", "Town", "ST", "00001"),
    ("2", "birch", None, "Moss", None, None, "2 Main St", None, "Town", "ST", "00002"),
    ("3", "Cedar", "Cam", None, None, None, "3 Main St", "", "Town", None, None),
    ("4", "Cedar", None, None, None, None, None, None, None, None, None),
    ("5", "Elm", *(None,) * 9),
    ("6", "Fir", *(None,) * 9),
    ("7", "Gum", *(None,) * 9),
    ("8", None, *(None,) * 9),
    ("9", "Ivy", *(None,) * 9),
    ("10", "Juniper", *(None,) * 9),
]

# Expected report rows in print order:
# (customer_id, customer_name, label_2023..label_2026, total_sales, is_significant, peak_year,
#  contact_name, billing_address)
REPORT = [
    ("8", None, "-0 / -0", "-1,234 / 0", "0 / 0", "3,000", D("1765.10"), True, 2026, "", ""),
    ("1", "Alder", "2,500 / 1,000", "300 / 100", "300 / 300", "400", D("3500.00"), True, 2023, "Ari Lane",
     "1 Main St, Suite 2, Town, ST, 00001"),
    ("2", "birch", "0 / 0", "2,000 / 2,000", "0 / 0", "0", D("2000.50"), False, 2024, "Moss",
     "2 Main St, Town, ST, 00002"),
    ("3", "Cedar", "0 / 0", "2,001 / 2,001", "0 / 0", "0", D("2000.51"), True, 2024, "Cam", "3 Main St, , Town"),
    ("4", "Cedar", "500 / 0", "0 / 0", "500 / 0", "0", D("1000.00"), False, 2023, "", ""),
    ("5", "Elm", "0 / 0", "0 / 0", "0 / 0", "0", D("5000.00"), False, 2023, "", ""),
]

# Expected yearly summary: (year, full_total, ytd_total, line).
SUMMARY = [
    (2023, D("3699.20"), D("1699.60"), "2023: $3,699.20 / $1,699.60"),
    (2024, D("2366.51"), D("3401.01"), "2024: $2,366.51 / $3,401.01"),
    (2025, D("1550.40"), D("1050.00"), "2025: $1,550.40 / $1,050.00"),
    (2026, None, D("3400.00"), "2026: $3,400.00"),
]


def lines_df(spark: SparkSession, rows=None, partitions: int = 4) -> DataFrame:
    return spark.createDataFrame(LINES if rows is None else rows, LINES_SCHEMA).repartition(partitions)


def customers_df(spark: SparkSession, rows=None, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(CUSTOMERS if rows is None else rows, CUSTOMERS_SCHEMA).repartition(partitions)
