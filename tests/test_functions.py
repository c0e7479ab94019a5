"""Column functions: effective dates, periods, contact text, labels and reading labels back."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import (
    billing_address,
    contact_name,
    date_day_of_year,
    date_year,
    display_round,
    effective_date,
    format_amount,
    format_currency,
    format_full_ytd,
    parse_leading_amount,
    predicate_ytd,
)


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "label, expected",
    [
        ("2,001 / 5", D("2001.00")),
        ("$1,234.50", D("1234.50")),
        ("-1,234 / 0", D("-1234.00")),
        ("-0", D("0.00")),
        ("  2,500/1,000 ", D("2500.00")),
        (" 3,000 ", D("3000.00")),
        ("+12", D("12.00")),
        ("n/a", None),
        ("", None),
        (None, None),
        ("nan", None),
        ("inf", None),
        ("#REF!", None),
        ("--", None),
        ("twelve", None),
        ("1.2.3", None),
        (".5", None),
    ],
)
def test_parse_leading_amount(spark, label, expected):
    assert _one(spark, parse_leading_amount(F.col("x")), label, "x string") == expected


@pytest.mark.parametrize(
    "amount, expected",
    [
        (D("2500"), "2,500"),
        (D("2000.50"), "2,000"),
        (D("2000.51"), "2,001"),
        (D("2001.50"), "2,002"),
        (D("-0.40"), "-0"),
        (D("-1234.50"), "-1,234"),
        (D("0"), "0"),
        (D("1234567.49"), "1,234,567"),
    ],
)
def test_format_amount_rounds_half_even_and_keeps_sign(spark, amount, expected):
    assert _one(spark, format_amount(F.col("x")), amount, "x decimal(28,2)") == expected


def test_label_parses_back_to_rounded_figure(spark):
    values = [D("2000.50"), D("2000.51"), D("-0.40"), D("-1234.50"), D("987654.50")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(28,2)")
    got = df.select(display_round("x").alias("shown"), parse_leading_amount(format_amount("x")).alias("parsed"))
    assert all(r.shown == r.parsed for r in got.collect())


def test_format_full_ytd_and_currency(spark):
    df = spark.createDataFrame([(D("2500"), D("1000"))], "f decimal(28,2), y decimal(28,2)")
    assert df.select(format_full_ytd("f", "y")).first()[0] == "2,500 / 1,000"
    assert _one(spark, format_currency(F.col("x")), D("3699.20"), "x decimal(28,2)") == "$3,699.20"
    assert _one(spark, format_currency(F.col("x")), D("-1234.50"), "x decimal(28,2)") == "$-1,234.50"


def test_contact_and_address_skip_nulls_keep_empty(spark):
    rows = [
        ("Ari", "Lane", "1 Main St", "Suite 2", "Town", "ST", "00001"),
        ("", "Moss", "3 Main St", "", "Town", None, None),
        (None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "first_name string, last_name string, addr1 string, addr2 string, "
                                     "city string, state string, postal_code string")
    got = [tuple(r) for r in df.select(contact_name(), billing_address()).collect()]
    assert got == [("Ari Lane", "1 Main St, Suite 2, Town, ST, 00001"), (" Moss", "3 Main St, , Town"), ("", "")]


def test_effective_date_and_periods(spark):
    rows = [
        (date(2024, 12, 31), None),
        (None, date(2025, 2, 1)),
        (date(2026, 1, 10), date(2025, 12, 30)),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "txn_date date, ship_date date")
    d = effective_date()
    got = [tuple(r) for r in df.select(d, date_year(d), date_day_of_year(d)).collect()]
    assert got == [(date(2024, 12, 31), 2024, 366), (date(2025, 2, 1), 2025, 32),
                   (date(2026, 1, 10), 2026, 10), (None, None, None)]
    ytd = df.select(predicate_ytd(date_year(d), date_day_of_year(d), 2024, 138).alias("p")).collect()
    assert [r.p for r in ytd] == [False, False, False, None]
