"""Loading days of invoice lines into a stored table, on lines made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ledgerlens.plans import daily_load

SCHEMA = "txn_line_id long, customer_id string, txn_date date, ship_date date, amount decimal(18,2), time_modified timestamp_ntz"
DAY1, DAY2, DAY3 = (date(2026, 3, d) for d in (1, 2, 5))


def line(line_id, day, hour, amount, customer="A", txn=date(2025, 4, 1), ship=None):
    return line_id, customer, txn, ship, None if amount is None else D(amount), datetime(day.year, day.month, day.day, hour)


LINES = [
    line(1, DAY1, 8, "10.00"),
    line(1, DAY1, 9, "12.00"),  # edited on its first day
    line(2, DAY1, 8, "5.00"),
    line(2, DAY1, 8, "5.00"),  # a copy
    line(3, DAY1, 8, "7.00", customer=None),  # in no total
    line(1, DAY2, 8, "20.00", txn=date(2024, 4, 1)),  # moves to another year
    line(3, DAY2, 8, "7.00"),  # gets a customer
    line(4, DAY2, 8, None, txn=None, ship=date(2025, 1, 1)),
    line(2, DAY3, 8, "5.00"),  # sent again, nothing else changed
    line(4, DAY3, 8, "1.50", txn=None, ship=date(2025, 1, 1)),
]
# load_date, new_lines, changed_lines, change_2024, change_2025
DAYS = [(DAY1, 3, 0, D("0.00"), D("17.00")), (DAY2, 1, 2, D("20.00"), D("-5.00")), (DAY3, 0, 2, D("0.00"), D("1.50"))]
STORED = {(1, D("20.00")), (2, D("5.00")), (3, D("7.00")), (4, D("1.50"))}


def days(df):
    return sorted(tuple(r) for r in df.collect())


def stored(spark, store):
    return {(r.txn_line_id, r.amount) for r in daily_load.stored_lines(spark, store).collect()}


@pytest.mark.parametrize("steps", [[DAY3], [DAY1, DAY2, DAY3], [DAY2, DAY3], [DAY1, DAY1, DAY3, DAY3]])
def test_days_count_the_same_however_they_are_loaded(spark, new_folder, steps):
    store = new_folder("store")
    for last in steps:  # each extract holds all days so far
        extract = spark.createDataFrame([r for r in LINES if r[5].date() <= last], SCHEMA)
        loaded = daily_load.load_days(spark, extract, store, [2024, 2025])
        assert days(loaded) == [d for d in DAYS if d[0] <= last]
    assert stored(spark, store) == STORED


def test_a_stopped_load_leaves_no_trace(spark, new_folder, monkeypatch):
    store = new_folder("store")
    extract = spark.createDataFrame(LINES, SCHEMA)
    daily_load.load_days(spark, extract.where("time_modified < TIMESTAMP_NTZ '2026-03-02 00:00:00'"), store, [2024, 2025])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(daily_load, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            daily_load.load_days(spark, extract, store, [2024, 2025])
    assert days(daily_load.loaded_days(spark, store)) == DAYS[:1]
    assert days(daily_load.load_days(spark, extract, store, [2024, 2025])) == DAYS
    assert stored(spark, store) == STORED


def test_an_extract_without_rows(spark, new_folder):
    store = new_folder("store")
    none = spark.createDataFrame([], SCHEMA)
    with pytest.raises(FileNotFoundError):
        daily_load.stored_lines(spark, store)
    assert days(daily_load.load_days(spark, none, store, [2024, 2025])) == []
    assert days(daily_load.load_days(spark, spark.createDataFrame(LINES, SCHEMA), store, [2024, 2025])) == DAYS
    with pytest.raises(ValueError):
        daily_load.load_days(spark, none, store, [2026])
