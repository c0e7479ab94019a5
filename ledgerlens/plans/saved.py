"""Scoring saved report sheets from their text labels.

Older reports exist only as saved sheets.  Each year cell's label is read
back to its leading figure (``parse_leading_amount``) and the row is flagged
and given a best year exactly as a freshly computed report would be, except
that a row whose labels all fail to parse has no best year.  Year columns
are found by header name, so sheets with other year sets score too.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import parse_leading_amount
from ledgerlens.operators.highlights import cell_highlights, flag_significant, peak_year, select_year_columns
from ledgerlens.sources.saved import saved_report_view

DEFAULT_THRESHOLD = Decimal("2000")


def year_cells(saved: DataFrame) -> list[tuple[int, str]]:
    """Year label columns of a sheet, found by header name; fails when there are none."""
    cells = select_year_columns(saved)
    if not cells:
        raise ValueError(f"no label_<year> column among {saved.columns}")
    return cells


def score_saved_rows(saved: DataFrame, threshold=DEFAULT_THRESHOLD, keys=("report_id", "row_no")) -> DataFrame:
    """Adds ``is_significant`` and ``peak_year`` to saved rows, computed from the parsed labels."""
    cells = year_cells(saved)
    vals = F.array(*[parse_leading_amount(F.col(c)) for _, c in cells])
    view = saved_report_view(saved)
    return view.withColumns(
        {"is_significant": flag_significant(vals, threshold), "peak_year": peak_year(vals, [y for y, _ in cells])}
    )


def saved_report_scoring(saved: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """``report_id, row_no, is_significant, peak_year`` per saved row."""
    return score_saved_rows(saved, threshold).select("report_id", "row_no", "is_significant", "peak_year")


def saved_report_cells(saved: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per saved row and year cell: ``report_id, row_no, year, label, value, highlight``."""
    cells = year_cells(saved)
    scored = score_saved_rows(saved, threshold)
    return cell_highlights(
        scored,
        ["report_id", "row_no"],
        [(y, parse_leading_amount(F.col(c))) for y, c in cells],
        extra={"label": [F.col(c) for _, c in cells]},
    )


def saved_label_parse_failures(saved: DataFrame) -> DataFrame:
    """Quarantine list: ``report_id, row_no, year, label`` for every year cell that reads no number."""
    cells = year_cells(saved)
    rows = [
        F.struct(
            F.lit(y).cast("int").alias("year"),
            F.col(c).alias("label"),
            parse_leading_amount(F.col(c)).alias("value"),
        )
        for y, c in cells
    ]
    exploded = saved.select("report_id", "row_no", F.inline(F.array(*rows)))
    return exploded.filter(F.col("value").isNull()).select("report_id", "row_no", "year", "label")
