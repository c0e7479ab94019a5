"""Every report job against a plain SQL statement of what it returns, on the stored tables.

The statements run in DuckDB over the stored Parquet files; rows are
compared as multisets, so order and partitioning do not matter.
"""

from __future__ import annotations

import os

import pytest
from compare import differences

from ledgerlens.plans import expected_sql as q
from ledgerlens.plans import jobs, steps
from ledgerlens.plans import steps_sql as s

CASES = {
    "scan_invoice_lines": (jobs.scan_invoice_lines, q.SCAN_INVOICE_LINES_SQL),
    "scan_customers": (jobs.scan_customers, q.SCAN_CUSTOMERS_SQL),
    "source_saved_report": (jobs.source_saved_report, q.SOURCE_SAVED_REPORT_SQL),
    "filter_known_customer": (jobs.filter_known_customer, q.FILTER_KNOWN_CUSTOMER_SQL),
    "filter_years": (jobs.filter_years, q.FILTER_YEARS_SQL),
    "effective_dates": (jobs.effective_dates, q.EFFECTIVE_DATES_SQL),
    "line_period_contributions": (jobs.line_period_contributions, q.LINE_PERIOD_CONTRIBUTIONS_SQL),
    "customer_sales_totals": (jobs.customer_sales_totals, q.CUSTOMER_SALES_TOTALS_SQL),
    "pivot_full_year": (jobs.pivot_full_year, q.PIVOT_FULL_YEAR_SQL),
    "pivot_ytd": (jobs.pivot_ytd, q.PIVOT_YTD_SQL),
    "filter_positive_total": (jobs.filter_positive_total, q.FILTER_POSITIVE_TOTAL_SQL),
    "excluded_customers": (jobs.excluded_customers, q.EXCLUDED_CUSTOMERS_SQL),
    "join_customers": (jobs.join_customers, q.JOIN_CUSTOMERS_SQL),
    "customer_year_sales": (jobs.customer_year_sales, q.CUSTOMER_YEAR_SALES_SQL),
    "total_full_year": (jobs.total_full_year, q.TOTAL_FULL_YEAR_SQL),
    "total_ytd": (jobs.total_ytd, q.TOTAL_YTD_SQL),
    "customer_contacts": (jobs.customer_contacts, q.CUSTOMER_CONTACTS_SQL),
    "sales_by_year": (jobs.sales_by_year, q.SALES_BY_YEAR_SQL),
    "sales_display": (jobs.sales_display, q.SALES_DISPLAY_SQL),
    "sales_highlighted": (jobs.sales_highlighted, q.SALES_HIGHLIGHTED_SQL),
    "cell_highlights": (jobs.cell_highlights, q.CELL_HIGHLIGHTS_SQL),
    "yearly_summary": (jobs.yearly_summary, q.YEARLY_SUMMARY_SQL),
    "sort_by_name": (jobs.sort_by_name, q.SORT_BY_NAME_SQL),
    "report_metrics": (jobs.report_metrics, q.REPORT_METRICS_SQL),
    "significant_customers": (jobs.significant_customers, q.SIGNIFICANT_CUSTOMERS_SQL),
    "peak_year_distribution": (jobs.peak_year_distribution, q.PEAK_YEAR_DISTRIBUTION_SQL),
    "summary_detail_reconciliation": (jobs.summary_detail_reconciliation, q.SUMMARY_DETAIL_RECONCILIATION_SQL),
    "display_parse_check": (jobs.display_parse_check, q.DISPLAY_PARSE_CHECK_SQL),
    "unmatched_customer_lines": (jobs.unmatched_customer_lines, q.UNMATCHED_CUSTOMER_LINES_SQL),
    "duplicate_customer_ids": (jobs.duplicate_customer_ids, q.DUPLICATE_CUSTOMER_IDS_SQL),
    "uncounted_lines_quarantine": (jobs.uncounted_lines_quarantine, q.UNCOUNTED_LINES_QUARANTINE_SQL),
    "saved_report_scoring": (jobs.saved_report_scoring, q.SAVED_REPORT_SCORING_SQL),
    "saved_report_cells": (jobs.saved_report_cells, q.SAVED_REPORT_CELLS_SQL),
    "saved_label_parse_failures": (jobs.saved_label_parse_failures, q.SAVED_LABEL_PARSE_FAILURES_SQL),
    "period_spec_validation": (jobs.period_spec_validation, q.PERIOD_SPEC_VALIDATION_SQL),
    "report_schema_for_spec": (jobs.report_schema_for_spec, q.REPORT_SCHEMA_FOR_SPEC_SQL),
    "report_for_each_spec": (jobs.report_for_each_spec, q.REPORT_FOR_EACH_SPEC_SQL),
    "summary_for_each_spec": (jobs.summary_for_each_spec, q.SUMMARY_FOR_EACH_SPEC_SQL),
    "highlights_for_each_spec": (jobs.highlights_for_each_spec, q.HIGHLIGHTS_FOR_EACH_SPEC_SQL),
    "sink_report": (jobs.sink_report, q.SALES_DISPLAY_SQL),
    "sink_report_parquet": (jobs.sink_report_parquet, q.SALES_HIGHLIGHTED_SQL),
    "sink_yearly_summary": (jobs.sink_yearly_summary, q.YEARLY_SUMMARY_SQL),
    "highlights_from_saved_labels": (jobs.highlights_from_saved_labels, q.HIGHLIGHTS_FROM_SAVED_LABELS_SQL),
    "yearly_customer_report": (jobs.yearly_customer_report, q.SALES_HIGHLIGHTED_SQL),
    "latest_line_versions": (jobs.latest_line_versions, q.LATEST_LINE_VERSIONS_SQL),
    "sales_by_year_latest": (jobs.sales_by_year_latest, q.SALES_BY_YEAR_LATEST_SQL),
    "report_changes_since_last_run": (jobs.report_changes_since_last_run, q.REPORT_CHANGES_SINCE_LAST_RUN_SQL),
    "rolling_year_sales": (jobs.rolling_year_sales, q.ROLLING_YEAR_SALES_SQL),
    "split_customer_accounts": (jobs.split_customer_accounts, q.SPLIT_CUSTOMER_ACCOUNTS_SQL),
    "ytd_change_by_item": (jobs.ytd_change_by_item, q.YTD_CHANGE_BY_ITEM_SQL),
    "daily_line_load": (jobs.daily_line_load, q.DAILY_LINE_LOAD_SQL),
    "customer_name_changes": (jobs.customer_name_changes, q.CUSTOMER_NAME_CHANGES_SQL),
    "project_rename": (steps.project_rename, s.PROJECT_RENAME_SQL),
    "effective_date": (steps.effective_date_step, s.EFFECTIVE_DATE_SQL),
    "date_year": (steps.date_year_step, s.DATE_YEAR_SQL),
    "date_day_of_year": (steps.date_day_of_year_step, s.DATE_DAY_OF_YEAR_SQL),
    "as_of_cutoff": (steps.as_of_cutoff_step, s.AS_OF_CUTOFF_SQL),
    "predicate_in_year": (steps.predicate_in_year_step, s.PREDICATE_IN_YEAR_SQL),
    "predicate_ytd": (steps.predicate_ytd_step, s.PREDICATE_YTD_SQL),
    "conditional_amount": (steps.conditional_amount_step, s.CONDITIONAL_AMOUNT_SQL),
    "customer_sales_cte": (steps.customer_sales_cte, s.CUSTOMER_SALES_CTE_SQL),
    "sum_by_customer": (steps.sum_by_customer, s.SUM_BY_CUSTOMER_SQL),
    "report_row_count": (steps.report_row_count, s.REPORT_ROW_COUNT_SQL),
    "contact_name": (steps.contact_name_step, s.CONTACT_NAME_SQL),
    "billing_address": (steps.billing_address_step, s.BILLING_ADDRESS_SQL),
    "format_amount": (steps.format_amount_step, s.FORMAT_AMOUNT_SQL),
    "format_full_ytd": (steps.format_full_ytd_step, s.FORMAT_FULL_YTD_SQL),
    "format_currency": (steps.format_currency_step, s.FORMAT_CURRENCY_SQL),
    "label_full_years": (steps.label_full_years, s.LABEL_FULL_YEARS_SQL),
    "label_ytd_years": (steps.label_ytd_years, s.LABEL_YTD_YEARS_SQL),
    "drop_columns": (steps.drop_columns, s.DROP_COLUMNS_SQL),
    "constant_columns": (steps.constant_columns, s.CONSTANT_COLUMNS_SQL),
    "reorder_columns": (steps.reorder_columns, s.REORDER_COLUMNS_SQL),
    "flag_significant": (steps.flag_significant, s.FLAG_SIGNIFICANT_SQL),
    "peak_year": (steps.peak_year, s.PEAK_YEAR_SQL),
    "select_year_columns": (steps.select_year_columns, s.SELECT_YEAR_COLUMNS_SQL),
    "parse_leading_amount": (steps.parse_leading_amount_step, s.PARSE_LEADING_AMOUNT_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    job, sql = CASES[name]
    assert differences(job(spark, path), path, sql) is None
