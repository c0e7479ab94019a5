"""Scoring saved report sheets from their text labels."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerlens.plans import saved
from ledgerlens.sources.saved import saved_report_view

SCHEMA = (
    "report_id bigint, row_no int, customer_name string, spacer_1 string, label_2023 string, "
    "label_2024 string, label_2025 string, label_2026 string, spacer_2 string, contact_name string, "
    "email string, phone_number string, billing_address string"
)

# Made-up saved rows, including junk labels of the kinds old sheets carry.
ROWS = [
    (1, 1, "Alder", "", "2,500 / 1,000", "300 / 100", "300 / 300", "400", "", "Ari Lane", None, None, ""),
    (1, 2, "birch", "", "0 / 0", "2,000 / 2,000", "0 / 0", "0", "", "", None, None, ""),
    (1, 3, "Cedar", "", "n/a", "#REF!", None, "", "", "", None, None, ""),
    (1, 4, "Elm", "", "500 / 0", "$500", " 499.99 /0", "-0", "", "", None, None, ""),
    (2, 1, None, "", "nan", "inf", "--", "$-2,500.10", "", "", None, None, ""),
    (2, 2, "Fir", "", "2,001/5", "3,000", "3000.00", "1,000", "", "", None, None, ""),
]


@pytest.fixture(scope="module")
def sheet(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_scoring(sheet):
    got = {(r.report_id, r.row_no): (r.is_significant, r.peak_year)
           for r in saved.saved_report_scoring(sheet).collect()}
    assert got == {
        (1, 1): (True, 2023),
        (1, 2): (False, 2024),
        (1, 3): (False, None),  # no label parses
        (1, 4): (False, 2023),  # 500 ties with $500 and wins by column order
        (2, 1): (False, 2026),
        (2, 2): (True, 2024),  # 3,000 equals 3000.00; the earlier year wins
    }


def test_cells_and_failures(sheet):
    cells = {(c.report_id, c.row_no, c.year): (c.label, c.value, c.highlight)
             for c in saved.saved_report_cells(sheet).collect()}
    assert len(cells) == 24
    assert cells[(1, 4, 2025)] == (" 499.99 /0", D("499.99"), "none")
    assert cells[(2, 2, 2024)][2] == "peak" and cells[(2, 2, 2025)][2] == "significant"
    assert cells[(1, 3, 2023)] == ("n/a", None, "none")
    failures = {(f.report_id, f.row_no, f.year): f.label for f in saved.saved_label_parse_failures(sheet).collect()}
    assert failures == {
        (1, 3, 2023): "n/a", (1, 3, 2024): "#REF!", (1, 3, 2025): None, (1, 3, 2026): "",
        (2, 1, 2023): "nan", (2, 1, 2024): "inf", (2, 1, 2025): "--",
    }


def test_view_drops_spacers_and_needs_a_year_column(sheet):
    view = saved_report_view(sheet)
    assert "spacer_1" not in view.columns and view.columns[3:7] == [
        "label_2023", "label_2024", "label_2025", "label_2026"]
    with pytest.raises(ValueError):
        saved_report_view(sheet.select("report_id", "row_no", "customer_name"))
    with pytest.raises(ValueError):
        saved.saved_report_scoring(sheet.drop("label_2023", "label_2024", "label_2025", "label_2026"))
