"""Period specs: validation and the report schema they fix before any data is read."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens import DEFAULT_SPEC, PeriodSpec, spec_problem


def test_default_spec():
    assert DEFAULT_SPEC.all_years == (2023, 2024, 2025, 2026)
    assert DEFAULT_SPEC.cutoff == 138
    assert DEFAULT_SPEC.threshold == Decimal("2000")
    assert len(DEFAULT_SPEC.report_columns()) == 14
    assert DEFAULT_SPEC.display_columns() == [
        "customer_id", "customer_name", "spacer_1", "label_2023", "label_2024", "label_2025", "label_2026",
        "spacer_2", "contact_name", "email", "phone_number", "billing_address"]
    assert DEFAULT_SPEC.shown_columns == ["full_2023", "full_2024", "full_2025", "ytd_2026"]


@pytest.mark.parametrize(
    "full, ytd, as_of, threshold, reason",
    [
        ([], [], date(2026, 5, 18), 2000, "no_years"),
        (None, None, date(2026, 5, 18), 2000, "no_years"),
        ([2023, 2024], [2024], date(2026, 5, 18), 2000, "overlap"),
        ([2023, 2023], [2026], date(2026, 5, 18), 2000, "repeated_year"),
        ([2023], [2026, 2026], date(2026, 5, 18), 2000, "repeated_year"),
        ([2023, None], [2026], date(2026, 5, 18), 2000, "missing_value"),
        ([2023], [2026], None, 2000, "missing_value"),
        ([2023], [2026], date(2026, 5, 18), None, "missing_value"),
        ([2025, 2023], [2026], date(2026, 5, 18), 2000, None),
    ],
)
def test_spec_problem(full, ytd, as_of, threshold, reason):
    assert spec_problem(full, ytd, as_of, threshold) == reason
    if reason is None:
        PeriodSpec(tuple(full), tuple(ytd), as_of, threshold)
    else:
        with pytest.raises(ValueError):
            PeriodSpec(tuple(full or ()), tuple(ytd or ()), as_of, threshold)


def test_cutoff_is_an_ordinal_day():
    assert PeriodSpec((2023,), (), date(2024, 12, 31)).cutoff == 366
    assert PeriodSpec((2023,), (), date(2025, 1, 1)).cutoff == 1


def test_unsorted_years_keep_display_order():
    spec = PeriodSpec((2022,), (2026, 2023), date(2026, 5, 18), 100)
    assert spec.all_years == (2022, 2026, 2023)
    assert spec.report_columns()[2:6] == ["full_2022", "ytd_2022", "ytd_2026", "ytd_2023"]
