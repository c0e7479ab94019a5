"""Reloading saved report sheets so their labels can be scored again.

A saved sheet is found by its header, not by position: the year columns are
those named ``label_<yyyy>``, kept in the order they are stored, and the
empty spacer columns are dropped.  Every other value is returned as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.highlights import select_year_columns
from ledgerlens.sinks.tables import read_csv_text

SPACER_COLUMNS = ("spacer_1", "spacer_2")


def read_saved_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report folder written as delimited text, with every column named from the header, as text."""
    return read_csv_text(spark, path)


def saved_report_view(saved: DataFrame) -> DataFrame:
    """The saved rows without spacers, with the year columns in stored order.

    Raises ``ValueError`` when no header names a year column.
    """
    years = select_year_columns(saved)
    if not years:
        raise ValueError(f"no label_<year> column among {saved.columns}")
    return saved.drop(*[c for c in SPACER_COLUMNS if c in saved.columns])
