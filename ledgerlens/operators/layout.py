"""Turning numeric report columns into text labels and laying out the saved sheet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import format_amount, format_full_ytd
from ledgerlens.spec import PeriodSpec


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Selects the mapping's keys, renamed to its values, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def label_full_years(df: DataFrame, full_years: Iterable[int]) -> DataFrame:
    """``label_<y> = 'full / ytd'`` for each full year."""
    return df.withColumns({f"label_{y}": format_full_ytd(f"full_{y}", f"ytd_{y}") for y in full_years})


def label_ytd_years(df: DataFrame, ytd_only_years: Iterable[int]) -> DataFrame:
    """``label_<y> = 'ytd'`` for each YTD-only year."""
    return df.withColumns({f"label_{y}": format_amount(f"ytd_{y}") for y in ytd_only_years})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Removes the named columns."""
    return df.drop(*names)


def constant_columns(df: DataFrame, names: Iterable[str], value: str = "") -> DataFrame:
    """Adds columns holding one constant text value (the sheet's empty spacers)."""
    return df.withColumns({n: F.lit(value) for n in names})


def reorder_columns(df: DataFrame, order: Iterable[str]) -> DataFrame:
    """Puts the columns in the given order (dropping any not named)."""
    return df.select(*order)


def display_expr(name: str, spec: PeriodSpec) -> Column:
    """Expression for one column of the saved sheet, computed from the numeric report.

    ``label_<y>`` is ``'full / ytd'`` for a full year and ``'ytd'`` for a
    YTD-only year; spacers are empty text; other columns pass through.
    """
    if name.startswith("label_"):
        y = int(name[len("label_"):])
        if y in spec.full_years:
            return F.expr(f"concat(format_number(full_{y}, 0), ' / ', format_number(ytd_{y}, 0)) AS {name}")
        return F.expr(f"format_number(ytd_{y}, 0) AS {name}")
    if name in ("spacer_1", "spacer_2"):
        return F.expr(f"'' AS {name}")
    return F.col(name)


def label_report(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """The numeric report as the saved sheet: labels per year, spacers, contact details.

    Numeric year columns and ``total_sales`` are not in the output.  All of it
    is one projection, evaluated in the same stage as the join.
    """
    numeric = [f"full_{y}" for y in spec.full_years] + [f"ytd_{y}" for y in spec.all_years] + ["total_sales"]
    labelled = label_ytd_years(label_full_years(report, spec.full_years), spec.ytd_only_years)
    spaced = constant_columns(drop_columns(labelled, numeric), ["spacer_1", "spacer_2"])
    return reorder_columns(spaced, spec.display_columns())
