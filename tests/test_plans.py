"""Plan shape: one fact scan per pipeline, filters at the scan, sums before the join, no Python."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    "scan_invoice_lines", "scan_customers", "filter_known_customer", "filter_years", "effective_dates",
    "line_period_contributions", "customer_sales_totals", "pivot_full_year", "pivot_ytd",
    "filter_positive_total", "excluded_customers", "join_customers", "customer_year_sales", "total_full_year",
    "total_ytd", "customer_contacts", "sales_by_year", "sales_display", "sales_highlighted", "cell_highlights",
    "yearly_summary", "report_metrics", "significant_customers", "peak_year_distribution",
    "summary_detail_reconciliation", "display_parse_check", "unmatched_customer_lines", "duplicate_customer_ids",
    "saved_report_scoring", "saved_report_cells", "saved_label_parse_failures", "period_spec_validation",
    "report_schema_for_spec", "report_for_each_spec", "summary_for_each_spec", "highlights_for_each_spec",
    "latest_line_versions", "sales_by_year_latest", "customer_name_changes", "report_as_of_run_date",
    "year_over_year_change",
]


def plan_of(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def fact_scans(plan: str) -> int:
    return plan.count("invoice_lines.parquet]")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, folder, name):
    plan = plan_of(spark, getattr(jobs, name)(spark, folder))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize(
    "name",
    ["sales_by_year", "sales_display", "sales_highlighted", "cell_highlights", "yearly_summary",
     "report_for_each_spec", "summary_for_each_spec", "highlights_for_each_spec", "customer_year_sales",
     "summary_detail_reconciliation"],
)
def test_one_fact_scan(spark, folder, name):
    assert fact_scans(plan_of(spark, getattr(jobs, name)(spark, folder))) == 1


def test_filters_reach_the_scan_and_only_used_columns_are_read(spark, folder):
    plan = plan_of(spark, jobs.sales_by_year(spark, folder))
    scan = plan[plan.index("invoice_lines.parquet]"):]
    pushed = scan[scan.index("PushedFilters"): scan.index("\n", scan.index("PushedFilters"))]
    assert "IsNotNull(customer_ref_list_id)" in pushed
    assert "GreaterThanOrEqual(txn_date,2023-01-01)" in pushed and "LessThan(ship_date,2027-01-01)" in pushed
    read = scan[scan.index("ReadSchema"): scan.index("\n", scan.index("ReadSchema"))]
    assert read.count(":") == 5  # "ReadSchema:" plus the four columns the report uses


def test_sums_happen_below_the_customer_join(spark, folder):
    plan = plan_of(spark, jobs.sales_by_year(spark, folder))
    tree = plan.split("\n\n")[0]
    join_at = min(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    aggs = [i for i, line in enumerate(tree.splitlines()) if "HashAggregate" in line]
    assert aggs and all(i > join_at for i in aggs)
    assert "partial_sum" in plan


def test_labels_and_highlights_add_no_shuffle(spark, folder):
    base = plan_of(spark, jobs.sales_by_year(spark, folder)).split("\n\n")[0].count("Exchange")
    for name in ("sales_display", "sales_highlighted", "cell_highlights", "year_over_year_change"):
        assert plan_of(spark, getattr(jobs, name)(spark, folder)).split("\n\n")[0].count("Exchange") == base


def test_company_totals_shuffle_one_partial_row_per_task(spark, folder):
    plan = plan_of(spark, jobs.yearly_summary(spark, folder))
    assert "SinglePartition" in plan and "hashpartitioning" not in plan


def test_newest_versions_are_chosen_before_the_date_filter(spark, folder):
    """An edit can move a line out of the report's years, so no date test may reach the scan."""
    plan = plan_of(spark, jobs.sales_by_year_latest(spark, folder))
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "invoice_lines.parquet]" in b]
    assert len(blocks) == 1
    pushed = [ln for ln in blocks[0].splitlines() if ln.startswith("PushedFilters")]
    assert not any("txn_date" in ln or "ship_date" in ln for ln in pushed)


def test_report_pushes_the_year_range_to_the_scan(spark, folder):
    plan = plan_of(spark, jobs.sales_by_year(spark, folder))
    pushed = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters")]
    assert any("txn_date" in ln and "customer_ref_list_id" in ln for ln in pushed)


def test_newest_versions_aggregate_before_the_shuffle(spark, folder):
    """Partial aggregation below the exchange caps what a heavily copied line id sends to one task."""
    plan = plan_of(spark, jobs.latest_line_versions(spark, folder))
    tree = plan.split("\n\n")[0].splitlines()
    at = next(i for i, ln in enumerate(tree) if ln.lstrip(" :+-").startswith("Exchange ("))
    assert "Aggregate" in tree[at + 1]
