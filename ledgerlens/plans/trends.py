"""Questions a reader asks after the yearly report: what moved, where, and who belongs together.

* ``report_changes``: what changed in the report since the last run
* ``rolling_year_sales``: sales over the twelve months up to each month
* ``split_accounts``: customers entered under several ids
* ``ytd_change_by_item``: which items a customer's year-to-date change comes from

Each reads the invoice lines once and sums them per customer before any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import effective_date_sql
from ledgerlens.operators.aggregates import MONEY, customer_period_sales, full_year_sums, ytd_sums
from ledgerlens.operators.filters import counted_lines, with_period_columns
from ledgerlens.operators.highlights import flag_significant_sql, shown_values_sql
from ledgerlens.spec import PeriodSpec


def current_names(customers: DataFrame) -> DataFrame:
    """``customer_id, customer_name``: each id once, named as in its newest stored row (``time_modified``)."""
    return customers.groupBy("customer_id").agg(F.expr("max_by(name, time_modified) AS customer_name"))


def report_changes(lines: DataFrame, customers: DataFrame, spec: PeriodSpec, last_run: datetime) -> DataFrame:
    """Customers whose report row entered, left or shows other figures since ``last_run``.

    The report of that run had only the lines modified up to then.  Both states
    are summed in one pass: a line counts for ``now``, and for ``before`` if it
    is old enough.  ``change_<column>`` is now minus before for every numeric
    column, an absent row counting as zeros.
    """
    figures = [f"full_{y}" for y in spec.full_years] + [f"ytd_{y}" for y in spec.all_years] + ["total_sales"]
    old = f"time_modified <= TIMESTAMP_NTZ '{last_run.isoformat(sep=' ')}'"
    counted = with_period_columns(counted_lines(lines, spec.all_years)).selectExpr(
        "customer_id", "year", "day_of_year", "amount", f"CASE WHEN {old} THEN amount END AS old_amount"
    )
    sums = []
    for state, amount in (("now", "amount"), ("before", "old_amount")):
        total = F.expr(f"CAST(sum({amount}) AS {MONEY})")
        columns = [*full_year_sums(spec, amount=amount), *ytd_sums(spec, amount=amount), total]
        sums += [c.alias(f"{state}_{name}") for name, c in zip(figures, columns)]
    both = counted.groupBy("customer_id").agg(*sums)

    shown = {state: f"coalesce({state}_total_sales > 0, false)" for state in ("now", "before")}
    changes = [
        f"CAST(CASE WHEN {shown['now']} THEN now_{c} ELSE 0 END - CASE WHEN {shown['before']} THEN before_{c} ELSE 0 END AS {MONEY})"
        f" AS change_{c}"
        for c in figures
    ]
    status = f"CASE WHEN NOT {shown['before']} THEN 'entered' WHEN NOT {shown['now']} THEN 'left' ELSE 'changed' END AS status"
    moved = both.where(f"{shown['now']} OR {shown['before']}").selectExpr("customer_id", status, *changes)
    moved = moved.where(f"status <> 'changed' OR {' OR '.join(f'change_{c} <> 0' for c in figures)}")
    return moved.join(current_names(customers), "customer_id").select(
        "customer_id", "customer_name", "status", *[f"change_{c}" for c in figures]
    )


def _months(spec: PeriodSpec) -> list[int]:
    """Months (12 * year + month - 1) that were over on the run date and end twelve months of listed years."""
    over = 12 * spec.as_of.year + spec.as_of.month - 1
    last = range(12 * min(spec.all_years) + 11, min(over, 12 * max(spec.all_years) + 12))
    return [m for m in last if {m // 12, (m - 11) // 12} <= set(spec.all_years)]


def rolling_year_sales(lines: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per report customer and month: net sales over twelve months, and the change from a year earlier.

    Lines are summed per customer and month.  Each customer's months become an
    array without gaps, over which the twelve-month sums slide, so months
    without sales need no rows of their own.  ``change`` is null where no figure
    of a year earlier is shown.
    """
    months = _months(spec)
    columns = ["customer_id", "month", "twelve_month_sales", "change"]
    d = effective_date_sql()
    month = f"12 * year({d}) + month({d}) - 1 AS month"
    monthly = counted_lines(lines, spec.all_years).selectExpr("customer_id", month, "amount").groupBy("customer_id", "month")
    monthly = monthly.agg(F.expr(f"CAST(sum(amount) AS {MONEY}) AS sales"))
    per_customer = monthly.groupBy("customer_id").agg(
        F.sum("sales").alias("total_sales"), F.expr("map_from_entries(collect_list(struct(month, sales))) AS sales")
    )
    first = min(months, default=0)
    last = max(months, default=0)
    zero = f"CAST(0 AS {MONEY})"
    filled = f"transform(sequence({first - 11}, {last}), m -> coalesce(sales[m], {zero})) AS sales"
    added = f"aggregate(slice(sales, m - {first - 1}, 12), {zero}, (total, x) -> CAST(total + x AS {MONEY}))"
    known = customers.select("customer_id").distinct()
    report = per_customer.where("total_sales > 0").join(known, "customer_id", "left_semi").selectExpr("customer_id", filled)
    sums = report.selectExpr("customer_id", f"transform(sequence({first}, {last}), m -> {added}) AS sums")
    listed = ", ".join(str(m) for m in months)
    rows = sums.selectExpr("customer_id", "sums", f"explode(CAST(array({listed}) AS ARRAY<INT>)) AS m")
    earlier = f"CASE WHEN array_contains(CAST(array({listed}) AS ARRAY<INT>), m - 12) THEN sums[m - {first + 12}] END"
    return rows.selectExpr(
        "customer_id",
        "make_date(m DIV 12, CAST(m % 12 AS INT) + 1, 1) AS month",
        f"sums[m - {first}] AS twelve_month_sales",
        f"CAST(sums[m - {first}] - {earlier} AS {MONEY}) AS change",
    ).select(*columns)


# A name as it is compared: each character in lower case, and white space of every kind as single inner blanks.
SAME_NAME_SQL = (
    r"trim(BOTH ' ' FROM regexp_replace(array_join(transform(regexp_extract_all(customer_name, '(?s).', 0), c -> lower(c)), ''), "
    r"'(?U)\\s+', ' '))"
)


def split_accounts(lines: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Customer ids that share their name with another, with the figures of all of them together.

    Ids with counted lines take part under their newest stored name; blank and
    missing names match nothing.  Names are grouped by aggregation and joined
    back, so a very common one doesn't gather its ids in one task.
    """
    shown = [c.replace("full_", "").replace("ytd_", "") for c in spec.shown_columns]
    sales = customer_period_sales(lines, spec).join(current_names(customers), "customer_id")
    alone = f"coalesce(total_sales > 0, false) AND {flag_significant_sql(shown_values_sql(spec), spec.threshold)}"
    named = sales.selectExpr("*", f"{SAME_NAME_SQL} AS same_name", f"{alone} AS significant_alone").where("same_name <> ''")
    sums = [f"CAST(sum({c}) AS {MONEY}) AS {c}" for c in spec.shown_columns]
    groups = named.groupBy("same_name").agg(
        F.count("*").alias("accounts"), F.sum("total_sales").alias("total_sales"), *[F.expr(s) for s in sums]
    )
    together = f"coalesce(total_sales > 0, false) AND {flag_significant_sql(shown_values_sql(spec), spec.threshold)}"
    groups = groups.where("accounts > 1").selectExpr(
        "same_name", "accounts", *[f"{c} AS combined_{y}" for c, y in zip(spec.shown_columns, shown)], f"{together} AS significant_together"
    )
    return named.select("customer_id", "customer_name", "same_name", "significant_alone").join(groups, "same_name").select(
        "customer_id", "customer_name", "accounts", *[f"combined_{y}" for y in shown], "significant_alone", "significant_together"
    )


def ytd_change_by_item(lines: DataFrame, customers: DataFrame, spec: PeriodSpec, year: int) -> DataFrame:
    """Per report customer and item: the year-to-date sums of ``year`` and the year before, and the item's place.

    The largest fall has place 1; equal differences share a place.  Lines without
    an item are one row.  Lines are summed per customer and item first, so the
    ranking sees one row for each item that a customer buys.
    """
    before = year - 1
    if not {before, year} <= set(spec.all_years):
        raise ValueError(f"{before} and {year} must be listed years")
    counted = with_period_columns(counted_lines(lines, spec.all_years)).selectExpr(
        "customer_id", "item_ref_full_name AS item", "year", "day_of_year", "amount"
    )
    in_cut = f"year IN ({before}, {year}) AND day_of_year <= {spec.cutoff}"
    sums = {c: s for c, s in zip((f"ytd_{y}" for y in spec.all_years), ytd_sums(spec))}
    items = counted.groupBy("customer_id", "item").agg(
        sums[f"ytd_{before}"], sums[f"ytd_{year}"], F.expr("sum(amount) AS of_item"), F.expr(f"count_if({in_cut}) AS n")
    )
    totals = items.withColumn("total_sales", F.expr("sum(of_item) OVER (PARTITION BY customer_id)"))
    kept = totals.where("total_sales > 0 AND n > 0").withColumn("difference", F.expr(f"CAST(ytd_{year} - ytd_{before} AS {MONEY})"))
    placed = kept.withColumn("place", F.expr("CAST(rank() OVER (PARTITION BY customer_id ORDER BY difference) AS BIGINT)"))
    known = customers.select("customer_id").distinct()
    return placed.join(known, "customer_id", "left_semi").select(
        "customer_id", "item", f"ytd_{before}", f"ytd_{year}", "difference", "place"
    )
