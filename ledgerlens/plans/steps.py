"""Each step of the report on its own, run over the whole stored tables.

The report is a chain of small steps: read and rename, file each line under
a date, test its period, take its amount where the test holds, sum per
customer, keep positive totals, join contact details, turn figures into
labels, lay out the sheet, and flag rows.  These jobs expose one step each,
over every stored row, so a step can be inspected, timed and checked by
itself.  All use the standard spec (full years 2023-2025, YTD 2026, cutoff
day 138, threshold 2000) and take ``(spark, folder)`` like ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import (
    as_of_cutoff,
    billing_address,
    conditional_amount,
    contact_name,
    date_day_of_year,
    date_year,
    effective_date,
    format_amount,
    format_currency,
    format_full_ytd,
    parse_leading_amount,
    predicate_in_year,
    predicate_ytd,
)
from ledgerlens.functions.text import PARSED_TYPE
from ledgerlens.operators import aggregates, layout
from ledgerlens.operators.filters import counted_lines
from ledgerlens.operators.highlights import flag_significant as _flag_significant
from ledgerlens.operators.highlights import peak_year as _peak_year
from ledgerlens.operators.highlights import select_year_columns as _select_year_columns
from ledgerlens.operators.highlights import shown_values
from ledgerlens.plans import report
from ledgerlens.plans.jobs import customers_of, lines_of, saved_rows_of, specs_of
from ledgerlens.sources.files import require_columns, table_path
from ledgerlens.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
MONEY = aggregates.MONEY
LINE_AMOUNT = "decimal(18,2)"

# Stored invoice-line columns and the names the report uses for them.
STORED_TO_REPORT_NAMES = {
    "txn_line_id": "txn_line_id",
    "customer_ref_list_id": "customer_id",
    "txn_date": "txn_date",
    "ship_date": "ship_date",
    "invoice_line_amount": "amount",
}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines_of(spark, folder, ["txn_line_id"])


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return report.sales_by_year(lines_of(spark, folder), customers_of(spark, folder), SPEC)


# ---------------------------------------------------------------- reading and dates


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoice-line columns selected and renamed to the report's names."""
    path = table_path(folder, "invoice_lines")
    require_columns(spark, path, list(STORED_TO_REPORT_NAMES))
    return layout.project_rename(spark.read.parquet(path), STORED_TO_REPORT_NAMES)


def effective_date_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored line, the transaction date, or the ship date when it is missing."""
    return _lines(spark, folder).select("txn_line_id", effective_date().alias("effective_date"))


def date_year_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored line, the calendar year of its effective date."""
    return _lines(spark, folder).select("txn_line_id", date_year(effective_date()).alias("year"))


def date_day_of_year_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored line, the ordinal day (1-366) of its effective date."""
    return _lines(spark, folder).select("txn_line_id", date_day_of_year(effective_date()).alias("day_of_year"))


def as_of_cutoff_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored spec, its run date and the YTD cutoff day that date gives."""
    specs = specs_of(spark, folder)
    return specs.select("spec_id", "as_of", as_of_cutoff("as_of").alias("cutoff"))


# ---------------------------------------------------------------- period tests and amounts


def predicate_in_year_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored line and listed year, whether the line is filed in that year (NULL when undated)."""
    year = date_year(effective_date())
    return _lines(spark, folder).select(
        "txn_line_id", *[predicate_in_year(year, y).alias(f"in_{y}") for y in SPEC.all_years]
    )


def predicate_ytd_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored line and listed year, whether it falls in that year on or before the cutoff day."""
    d = effective_date()
    year, doy = date_year(d), date_day_of_year(d)
    return _lines(spark, folder).select(
        "txn_line_id", *[predicate_ytd(year, doy, y, SPEC.cutoff).alias(f"ytd_{y}") for y in SPEC.all_years]
    )


def conditional_amount_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per counted line, its amount in each report column where the period test holds, else 0."""
    d = effective_date()
    year, doy = date_year(d), date_day_of_year(d)
    full = [
        conditional_amount(predicate_in_year(year, y)).cast(LINE_AMOUNT).alias(f"full_{y}")
        for y in SPEC.full_years
    ]
    ytd = [
        conditional_amount(predicate_ytd(year, doy, y, SPEC.cutoff)).cast(LINE_AMOUNT).alias(f"ytd_{y}")
        for y in SPEC.all_years
    ]
    return counted_lines(_lines(spark, folder), SPEC.all_years).select("txn_line_id", "customer_id", *full, *ytd)


# ---------------------------------------------------------------- sums


def customer_sales_cte(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer aggregate the report is built on, before the positive-total filter and the join."""
    return aggregates.customer_period_sales(lines_of(spark, folder), SPEC)


def sum_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per customer id over the listed years, ignoring the cutoff."""
    return aggregates.sum_by_customer(lines_of(spark, folder), SPEC)


def report_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the customer report, as a one-row table."""
    return aggregates.report_row_count(_report(spark, folder))


# ---------------------------------------------------------------- contact text


def contact_name_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored customer row, first and last name joined by a space."""
    return customers_of(spark, folder).select("customer_id", contact_name().alias("contact_name"))


def billing_address_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored customer row, the five address parts on one line."""
    return customers_of(spark, folder).select("customer_id", billing_address().alias("billing_address"))


# ---------------------------------------------------------------- labels and layout


def format_amount_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per report row and numeric column, the figure and its whole-unit text."""
    numeric = SPEC.report_columns()[2:-4]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), format_amount(c).alias("text"))
        for c in numeric
    ])
    return _report(spark, folder).select("customer_id", F.inline(cells))


def format_full_ytd_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per report row and full year, the 'full / ytd' label."""
    cells = F.array(*[
        F.struct(F.lit(y).alias("year"), format_full_ytd(f"full_{y}", f"ytd_{y}").alias("label"))
        for y in SPEC.full_years
    ])
    return _report(spark, folder).select("customer_id", F.inline(cells))


def format_currency_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed year, the company totals as dollar text with cents."""
    totals = aggregates.company_totals(lines_of(spark, folder), SPEC)
    return totals.select(
        "year", format_currency("full_total").alias("full_text"), format_currency("ytd_total").alias("ytd_text")
    )


def label_full_years(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric report with a 'full / ytd' label added for each full year."""
    return layout.label_full_years(_report(spark, folder), SPEC.full_years)


def label_ytd_years(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric report with a YTD label added for each YTD-only year."""
    return layout.label_ytd_years(_report(spark, folder), SPEC.ytd_only_years)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    labelled = layout.label_full_years(_report(spark, folder), SPEC.full_years)
    return layout.label_ytd_years(labelled, SPEC.ytd_only_years)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report without its numeric year columns and total."""
    numeric = SPEC.report_columns()[2:-4]
    return layout.drop_columns(_labelled(spark, folder), numeric)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report with the sheet's two empty spacer columns added."""
    return layout.constant_columns(drop_columns(spark, folder), ["spacer_1", "spacer_2"])


def reorder_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report in the saved sheet's column order."""
    return layout.reorder_columns(constant_columns(spark, folder), SPEC.display_columns())


# ---------------------------------------------------------------- highlights and saved sheets


def flag_significant(spark: SparkSession, folder: str) -> DataFrame:
    """Per report row, whether some shown figure is above the threshold."""
    return _report(spark, folder).select(
        "customer_id", _flag_significant(shown_values(SPEC), SPEC.threshold).alias("is_significant")
    )


def peak_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per report row, the year of its largest shown figure (earliest on ties)."""
    return _report(spark, folder).select("customer_id", _peak_year(shown_values(SPEC), SPEC.all_years).alias("peak_year"))


def select_year_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Saved sheet rows with just their keys and the year columns found by header name."""
    saved = saved_rows_of(spark, folder)
    years = _select_year_columns(saved)
    if not years:
        raise ValueError(f"no label_<year> column among {saved.columns}")
    return saved.select("report_id", "row_no", *[name for _, name in years])


def parse_leading_amount_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved year cell, the label and the figure read from it (NULL when unreadable)."""
    saved = saved_rows_of(spark, folder)
    cells = F.array(*[
        F.struct(
            F.lit(y).alias("year"), F.col(c).alias("label"),
            parse_leading_amount(F.col(c)).try_cast(PARSED_TYPE).alias("value"),
        )
        for y, c in _select_year_columns(saved)
    ])
    return saved.select("report_id", "row_no", F.inline(cells))
