"""Runnable report jobs over a folder of stored extracts.

Each job takes a Spark session and the folder holding the extracts
(``invoice_lines``, ``customers``, ``saved_report_rows``, ``period_specs``,
one Parquet table each) and returns a lazy DataFrame.  Jobs whose purpose is
to write a table (the sinks, the full report run, the quarantine list) write
it under the session's shared folder (``spark.checkpoint.dir``) and return
the table as read back, so the caller sees what downstream readers see.

Unless a job says otherwise it uses the standard period spec: full years
2023-2025, year-to-date 2026, cut at 18 May (day 138), threshold 2000.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import parse_leading_amount
from ledgerlens.operators.aggregates import pivot_full_year as _pivot_full_year
from ledgerlens.operators.aggregates import pivot_ytd as _pivot_ytd
from ledgerlens.operators.aggregates import sum_by_customer
from ledgerlens.operators.aggregates import total_full_year as _total_full_year
from ledgerlens.operators.aggregates import total_ytd as _total_ytd
from ledgerlens.operators.filters import filter_known_customer as _filter_known_customer
from ledgerlens.operators.filters import filter_positive_total as _filter_positive_total
from ledgerlens.operators.filters import filter_years as _filter_years
from ledgerlens.operators.highlights import with_highlights
from ledgerlens.operators.joins import customer_contacts as _customer_contacts
from ledgerlens.operators.quality import duplicate_customer_ids as _duplicate_customer_ids
from ledgerlens.operators.quality import uncounted_lines
from ledgerlens.operators.versions import customer_name_changes as _customer_name_changes
from ledgerlens.operators.versions import latest_line_versions as _latest_line_versions
from ledgerlens.operators.quality import unmatched_customer_lines as _unmatched_customer_lines
from ledgerlens.plans import daily_load, report, saved, specs, trends
from ledgerlens.plans.run import run_report
from ledgerlens.sinks.tables import (
    is_published,
    publish,
    publish_csv,
    read_published,
    read_published_csv,
    shared_folder,
)
from ledgerlens.sources.files import read_period_specs, scan_customers as _scan_customers
from ledgerlens.sources.files import scan_invoice_lines as _scan_invoice_lines
from ledgerlens.sources.files import table_path
from ledgerlens.sources.saved import saved_report_view
from ledgerlens.spec import DEFAULT_SPEC, PeriodSpec

# ---------------------------------------------------------------- inputs


def lines_of(spark: SparkSession, folder: str, extras=()) -> DataFrame:
    """The invoice lines of a folder as the report's typed columns."""
    return _scan_invoice_lines(spark, table_path(folder, "invoice_lines"), extras)


def customers_of(spark: SparkSession, folder: str, extras=()) -> DataFrame:
    """The customers of a folder as the report's typed columns."""
    return _scan_customers(spark, table_path(folder, "customers"), extras)


def saved_rows_of(spark: SparkSession, folder: str) -> DataFrame:
    """Saved report sheets of a folder, with whatever year columns their header names."""
    return spark.read.parquet(table_path(folder, "saved_report_rows"))


def specs_of(spark: SparkSession, folder: str) -> DataFrame:
    """Stored period specs of a folder."""
    return read_period_specs(spark, table_path(folder, "period_specs"))


def _report(spark: SparkSession, folder: str, spec: PeriodSpec = DEFAULT_SPEC) -> DataFrame:
    return report.sales_by_year(lines_of(spark, folder), customers_of(spark, folder), spec)


# ---------------------------------------------------------------- scans


def scan_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored invoice line as ``customer_id, txn_date, ship_date, amount``."""
    return lines_of(spark, folder)


def scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored customer row as the eleven canonical columns."""
    return customers_of(spark, folder)


def source_saved_report(spark: SparkSession, folder: str) -> DataFrame:
    """Saved sheets with their year columns found by header and the spacers dropped."""
    path = table_path(folder, "saved_report_rows")
    return saved_report_view(spark.read.parquet(path))


# ---------------------------------------------------------------- filters and sums


def filter_known_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines that name a customer."""
    return _filter_known_customer(lines_of(spark, folder))


def filter_years(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines whose effective year is one of the standard report's years."""
    return _filter_years(lines_of(spark, folder), DEFAULT_SPEC.all_years)


def effective_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored line, the date the report files it under, with its year and ordinal day."""
    return report.effective_dates(lines_of(spark, folder, ["txn_line_id"]))


def line_period_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per counted line, what it adds to its year's full-year and YTD columns."""
    return report.line_period_contributions(lines_of(spark, folder, ["txn_line_id"]), DEFAULT_SPEC)


def customer_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per customer id over the listed years, before any join or filter."""
    return sum_by_customer(lines_of(spark, folder), DEFAULT_SPEC)


def pivot_full_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id, one zero-filled full-year sum column per full year."""
    return _pivot_full_year(lines_of(spark, folder), DEFAULT_SPEC)


def pivot_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id, one zero-filled YTD sum column per listed year."""
    return _pivot_ytd(lines_of(spark, folder), DEFAULT_SPEC)


def filter_positive_total(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids whose net total is strictly positive."""
    return _filter_positive_total(sum_by_customer(lines_of(spark, folder), DEFAULT_SPEC))


def excluded_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with counted lines that the report leaves out (net total not positive)."""
    return report.excluded_customers(lines_of(spark, folder), customers_of(spark, folder), DEFAULT_SPEC)


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-total ids with the names of their stored customer rows."""
    return report.positive_with_names(lines_of(spark, folder), customers_of(spark, folder), DEFAULT_SPEC)


def customer_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id and listed year, the full-year and YTD sums in long form."""
    return report.customer_year_sales(lines_of(spark, folder), DEFAULT_SPEC)


def total_full_year(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide full-year total per full year."""
    return _total_full_year(lines_of(spark, folder), DEFAULT_SPEC)


def total_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide YTD total per listed year."""
    return _total_ytd(lines_of(spark, folder), DEFAULT_SPEC)


def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact details per stored customer row as the report shows them."""
    return _customer_contacts(customers_of(spark, folder))


# ---------------------------------------------------------------- the report


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric customer report for the standard spec."""
    return _report(spark, folder)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per report customer and consecutive full years of the standard spec, the change in net sales and its ratio."""
    return report.year_over_year_change(_report(spark, folder), DEFAULT_SPEC)


def ytd_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per report customer, this year's YTD sales against the same cut of the year before."""
    return report.ytd_pace(_report(spark, folder), DEFAULT_SPEC.ytd_only_years[-1])


def sales_display(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report as rounded text labels in the saved layout."""
    return report.sales_display(_report(spark, folder), DEFAULT_SPEC)


def sales_highlighted(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report plus each row's significance flag and best year."""
    return report.sales_highlighted(_report(spark, folder), DEFAULT_SPEC)


def cell_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """Per report row and year, the shown figure and its highlight class."""
    return report.report_cells(_report(spark, folder), DEFAULT_SPEC)


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide totals per listed year with a printable line."""
    return report.yearly_summary(lines_of(spark, folder), DEFAULT_SPEC)


def sort_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each report row's 1-based place in print order (name, case ignored, then id)."""
    return report.sort_by_name(_report(spark, folder))


def report_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, total of net sales and count of significant rows of the report."""
    return report.report_metrics(_report(spark, folder), DEFAULT_SPEC)


def significant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows marked significant, with their best year, for follow-up."""
    return report.significant_customers(_report(spark, folder), DEFAULT_SPEC)


def peak_year_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many report rows have each listed year as their best year."""
    return report.peak_year_distribution(_report(spark, folder), DEFAULT_SPEC)


def summary_detail_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, company totals against the sum of the customer report, from one scan of the lines."""
    sales = report.customer_sales(lines_of(spark, folder), DEFAULT_SPEC)
    return report.reconciliation_from_sales(sales, customers_of(spark, folder), DEFAULT_SPEC)


def display_parse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reads every displayed label back and checks it against the rounded figure."""
    return report.display_parse_check(_report(spark, folder), DEFAULT_SPEC)


# ---------------------------------------------------------------- data checks


def unmatched_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on invoice lines without a customer record, with counts and amounts."""
    return _unmatched_customer_lines(lines_of(spark, folder), customers_of(spark, folder))


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids stored more than once, with copies and distinct versions."""
    return _duplicate_customer_ids(spark.read.parquet(table_path(folder, "customers")))


def uncounted_lines_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lines that add nothing to any report figure, with the first reason, written as a quarantine table."""
    listed = uncounted_lines(lines_of(spark, folder, ["txn_line_id"]), DEFAULT_SPEC.all_years)
    target = out or shared_folder(spark, "uncounted_lines")
    publish(listed, target)
    return read_published(spark, target)


# ---------------------------------------------------------------- saved sheets


def saved_report_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Significance flag and best year of every saved sheet row, from its labels."""
    return saved.saved_report_scoring(saved_rows_of(spark, folder))


def saved_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved row and year cell: the label, its value and its highlight class."""
    return saved.saved_report_cells(saved_rows_of(spark, folder))


def saved_label_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Saved cells whose label cannot be read as a number."""
    return saved.saved_label_parse_failures(saved_rows_of(spark, folder))


# ---------------------------------------------------------------- stored specs


def period_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, refusal reason and cutoff day of every stored spec."""
    return specs.validate_specs(specs_of(spark, folder))


def report_schema_for_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered report columns of every valid stored spec."""
    return specs.report_schemas(specs_of(spark, folder))


def report_for_each_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report in long form under every valid stored spec."""
    return specs.report_for_each_spec(lines_of(spark, folder), customers_of(spark, folder), specs_of(spark, folder))


def summary_for_each_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide yearly totals and lines under every valid stored spec."""
    return specs.summary_for_each_spec(lines_of(spark, folder), specs_of(spark, folder))


def highlights_for_each_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and best year of every report row under every valid stored spec."""
    return specs.highlights_for_each_spec(
        lines_of(spark, folder), customers_of(spark, folder), specs_of(spark, folder)
    )


# ---------------------------------------------------------------- writes


def _own_folder(spark: SparkSession, name: str, folder: str) -> str:
    """Where a table that later jobs build on is kept by default: one place for each folder of extracts."""
    return shared_folder(spark, f"{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}")


def sink_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Saves the labelled report in name order as text with a header; returns the saved folder read back."""
    target = out or _own_folder(spark, "sales_display_csv", folder)
    publish_csv(report.sales_display(report.order_by_name(_report(spark, folder)), DEFAULT_SPEC), target)
    return read_published_csv(spark, target)


def sink_report_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Saves the highlighted report in name order as a Parquet table; returns it read back."""
    target = out or shared_folder(spark, "sales_highlighted")
    publish(report.order_by_name(report.sales_highlighted(_report(spark, folder), DEFAULT_SPEC)), target)
    return read_published(spark, target)


def sink_yearly_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Saves the yearly summary as a Parquet table; returns it read back."""
    target = out or shared_folder(spark, "yearly_summary")
    publish(report.yearly_summary(lines_of(spark, folder), DEFAULT_SPEC), target)
    return read_published(spark, target)


def highlights_from_saved_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reloads the labelled report that ``sink_report`` saved and scores its rows from the label text.

    The report is saved first if there is none yet; a saved one is only read.
    """
    target = out or _own_folder(spark, "sales_display_csv", folder)
    reloaded = read_published_csv(spark, target) if is_published(spark, target) else sink_report(spark, folder, target)
    cells = saved.year_cells(reloaded)
    vals = F.array(*[parse_leading_amount(F.col(c)) for _, c in cells])
    scored = with_highlights(reloaded, vals, [y for y, _ in cells], DEFAULT_SPEC.threshold)
    return scored.select("customer_id", "is_significant", "peak_year")


def yearly_customer_report(
    spark: SparkSession, folder: str, spec: PeriodSpec = DEFAULT_SPEC, out: str | None = None
) -> DataFrame:
    """The whole run: highlighted report and yearly summary, both written; returns the report."""
    result = run_report(spark, lines_of(spark, folder), customers_of(spark, folder), spec, out)
    return result.report


# ---------------------------------------------------------------- stored versions


def latest_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line once, as last modified: ``txn_line_id, customer_id, txn_date, ship_date, amount, time_modified``.

    Exact repeats collapse to one row, and a line re-extracted after an
    edit keeps only its newest stored version.
    """
    return _latest_line_versions(lines_of(spark, folder, ["txn_line_id", "time_modified"])).select(
        "txn_line_id", "customer_id", "txn_date", "ship_date", "amount", "time_modified"
    )


def sales_by_year_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric customer report for the standard spec over the newest version of each line.

    Compared with ``sales_by_year``, it shows how much repeated and edited
    lines move each customer's figures.
    """
    latest = _latest_line_versions(lines_of(spark, folder, ["txn_line_id", "time_modified"]))
    return report.sales_by_year(latest, customers_of(spark, folder), DEFAULT_SPEC)


def customer_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Names on invoices that differ from the customer's current stored name, with their line counts."""
    lines = lines_of(spark, folder, ["customer_ref_full_name"])
    return _customer_name_changes(lines, customers_of(spark, folder, ["time_modified"]))


# ---------------------------------------------------------------- unattended daily run


def report_as_of_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric customer report with every YTD column cut at today's day of year.

    Same years and threshold as the standard spec, but ``as_of`` is the date
    the job is planned on, as an unattended daily run uses it; the cutoff is
    fixed once, when the plan is built, so every task uses the same day.
    """
    spec = PeriodSpec.as_of_today(DEFAULT_SPEC.full_years, DEFAULT_SPEC.ytd_only_years, DEFAULT_SPEC.threshold)
    return _report(spark, folder, spec)


# ---------------------------------------------------------------- following up on the report

# When the standard report last ran; lines modified later are new to it.
LAST_RUN = datetime(2026, 5, 18, 17, 7, 46)


def report_changes_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that entered or left the report since its last run, or show other figures, with the changes."""
    lines = lines_of(spark, folder, ["time_modified"])
    return trends.report_changes(lines, customers_of(spark, folder, ["time_modified"]), DEFAULT_SPEC, LAST_RUN)


def rolling_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per report customer and month, net sales over the twelve months up to it and the change in a year."""
    return trends.rolling_year_sales(lines_of(spark, folder), customers_of(spark, folder), DEFAULT_SPEC)


def split_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that share a name, with their figures together and whether only those are significant."""
    return trends.split_accounts(lines_of(spark, folder), customers_of(spark, folder, ["time_modified"]), DEFAULT_SPEC)


def ytd_change_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per report customer and item, the change in year-to-date sales since last year, largest fall first."""
    lines = lines_of(spark, folder, ["item_ref_full_name"])
    return trends.ytd_change_by_item(lines, customers_of(spark, folder), DEFAULT_SPEC, DEFAULT_SPEC.ytd_only_years[-1])


def daily_line_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Takes the extract's new days into a stored line table; returns how every loaded day moved the yearly totals."""
    target = store or _own_folder(spark, "daily_lines", folder)
    lines = lines_of(spark, folder, ["txn_line_id", "time_modified"])
    return daily_load.load_days(spark, lines, target, list(DEFAULT_SPEC.all_years))
