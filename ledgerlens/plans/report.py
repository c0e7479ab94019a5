"""The customer report and the yearly summary, composed from the operators.

Every function here takes and returns DataFrames and adds only lazy plan
steps; nothing is collected.  The shapes:

* ``sales_by_year`` -- numeric report: per customer, ``full_<y>`` and
  ``ytd_<y>`` sums, ``total_sales`` and contact details, for customers with a
  positive net total.  Lines are summed per customer *before* the customer
  join, so the join sees one row per id and a customer holding a large share
  of all lines costs nothing extra there.
* ``sales_display`` -- the same rows as text labels, laid out as the saved sheet.
* ``sales_highlighted`` -- the labelled rows plus ``is_significant`` and
  ``peak_year``; all three are one projection over the numeric report.
* ``yearly_summary`` -- company-wide totals per year with a printable line,
  from one ungrouped aggregate.  It is *not* derived from the customer report:
  it also counts unknown ids and customers whose net total is not positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_day_of_year, date_year, effective_date
from ledgerlens.functions.text import PARSED_TYPE, display_round, format_currency, parse_leading_amount
from ledgerlens.operators.aggregates import (
    MONEY,
    company_totals,
    customer_period_sales,
    period_sums_by_year,
    sum_by_customer,
    year_rows_sql,
)
from ledgerlens.operators.filters import counted_lines, filter_positive_total, with_period_columns
from ledgerlens.operators.highlights import (
    cell_highlights,
    flag_significant_sql,
    peak_year_sql,
    shown_values_sql,
)
from ledgerlens.operators.joins import customer_contacts, join_customers, known_flag
from ledgerlens.operators.layout import display_expr, label_report
from ledgerlens.spec import PeriodSpec

HIGHLIGHT_COLUMNS = ["is_significant", "peak_year"]


def customer_sales(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """The per-customer aggregate the report is built on (ids and totals of every sign)."""
    return customer_period_sales(lines, spec)


def sales_by_year(lines: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Numeric customer report for ``spec`` (columns ``spec.report_columns()``).

    filter -> one groupBy/agg -> positive-total filter -> inner join with the
    customer rows -> projection.  A customer id stored k times gives k rows.
    """
    return report_from_sales(customer_period_sales(lines, spec), customers, spec)


def report_from_sales(sales: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """The numeric report from per-customer period sums: positive totals joined to customer rows."""
    joined = join_customers(filter_positive_total(sales), customer_contacts(customers))
    return joined.select(*spec.report_columns())


def order_by_name(report: DataFrame) -> DataFrame:
    """The report in print order: name with case ignored (NULLs first), then id."""
    return report.orderBy(*name_order())


def name_order() -> list[Column]:
    """Sort keys of the printed report: lower-cased name, NULLs first, then customer id."""
    return [k.asc_nulls_first() for k in _name_keys()]


def sales_display(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """The numeric report as text labels in the saved layout."""
    return label_report(report, spec)


def highlight_columns(spec: PeriodSpec) -> dict[str, Column]:
    """``is_significant`` and ``peak_year`` of a numeric report row, from its shown figures."""
    vals = shown_values_sql(spec)
    return {
        "is_significant": F.expr(flag_significant_sql(vals, spec.threshold)),
        "peak_year": F.expr(peak_year_sql(vals, spec.all_years)),
    }


def with_highlight_columns(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Numeric report plus ``is_significant`` and ``peak_year``."""
    return report.withColumns(highlight_columns(spec))


def sales_highlighted(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Labelled report plus ``is_significant`` and ``peak_year``, in one projection."""
    flags = highlight_columns(spec)
    return report.select(
        *[display_expr(c, spec) for c in spec.display_columns()],
        *[flags[c].alias(c) for c in HIGHLIGHT_COLUMNS],
    )


def report_cells(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per report row and year: the shown figure and its highlight class.

    ``customer_id, year, value, highlight``; exactly one ``peak`` per row.
    """
    flagged = with_highlight_columns(report, spec)
    cells = [(y, display_round(c)) for y, c in zip(spec.all_years, spec.shown_columns)]
    return cell_highlights(flagged, ["customer_id"], cells)


def yearly_summary(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """``year, full_total, ytd_total, line`` for every listed year."""
    return with_summary_line(company_totals(lines, spec))


def summary_from_sales(sales: DataFrame, spec: PeriodSpec) -> DataFrame:
    """The yearly summary from per-customer period sums (``customer_sales``), without reading lines again.

    Those rows hold every id with counted lines -- unknown ids and
    non-positive totals included -- so their column sums are exactly the
    company totals.  The aggregate runs over one row per customer.
    """
    sums = [f"CAST(coalesce(sum(full_{y}), 0) AS {MONEY}) AS full_{y}" for y in spec.full_years]
    sums += [f"CAST(coalesce(sum(ytd_{y}), 0) AS {MONEY}) AS ytd_{y}" for y in spec.all_years]
    return with_summary_line(period_sums_by_year(sales.selectExpr(*sums), spec))


def with_summary_line(totals: DataFrame) -> DataFrame:
    """Adds the printable ``line``: ``'2023: $3,699.20 / $1,699.60'``, or only YTD when there is no full total."""
    head = F.concat(F.col("year").cast("string"), F.lit(": "))
    line = F.when(
        F.col("full_total").isNotNull(),
        F.concat(head, format_currency("full_total"), F.lit(" / "), format_currency("ytd_total")),
    ).otherwise(F.concat(head, format_currency("ytd_total")))
    return totals.withColumn("line", line)


def customer_year_sales(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per customer id with counted lines and per listed year: ``full_amount`` (NULL for YTD-only) and ``ytd_amount``."""
    wide = customer_period_sales(lines, spec)
    return wide.selectExpr("customer_id", year_rows_sql(spec, "full_amount", "ytd_amount"))


def excluded_customers(lines: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Ids with counted lines whose net total is not positive (or NULL), with whether they are known."""
    totals = sum_by_customer(lines, spec)
    excluded = totals.filter(~F.coalesce(F.col("total_sales") > 0, F.lit(False)))
    return known_flag(excluded, customers).select("customer_id", "total_sales", "known")


def positive_with_names(lines: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Positive-total ids joined to the stored customer rows: ``customer_id, total_sales, customer_name``."""
    sales = filter_positive_total(sum_by_customer(lines, spec))
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    return join_customers(sales, names).select("customer_id", "total_sales", "customer_name")


def effective_dates(lines: DataFrame) -> DataFrame:
    """Per stored line: ``txn_line_id, effective_date, year, day_of_year``."""
    d = effective_date()
    return lines.select(
        "txn_line_id",
        d.alias("effective_date"),
        date_year(d).alias("year"),
        date_day_of_year(d).alias("day_of_year"),
    )


def line_period_contributions(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per counted line, what it adds to its year's full-year and YTD columns.

    A NULL amount stays NULL where it would be taken and is 0 elsewhere.
    """
    counted = with_period_columns(counted_lines(lines, spec.all_years))
    in_ytd = F.col("day_of_year") <= F.lit(spec.cutoff)
    is_full = F.col("year").isin(list(spec.full_years)) if spec.full_years else F.lit(False)
    zero = F.lit(0).cast("decimal(18,2)")
    return counted.select(
        "txn_line_id",
        "customer_id",
        F.col("year").cast("int").alias("year"),
        in_ytd.alias("in_ytd"),
        F.when(is_full, F.col("amount")).otherwise(zero).cast("decimal(18,2)").alias("full_amount"),
        F.when(in_ytd, F.col("amount")).otherwise(zero).cast("decimal(18,2)").alias("ytd_amount"),
    )


def report_metrics(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """One row: ``report_rows``, ``total_sales_sum`` and ``significant_rows`` of a numeric report (0 when empty)."""
    significant = highlight_columns(spec)["is_significant"]
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast(MONEY).alias("total_sales_sum"),
        F.count(F.when(significant, F.lit(1))).alias("significant_rows"),
    )


def significant_customers(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Rows the report marks significant: ``customer_id, customer_name, peak_year``."""
    flagged = with_highlight_columns(report, spec)
    return flagged.filter(F.col("is_significant")).select("customer_id", "customer_name", "peak_year")


def peak_year_distribution(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per listed year, how many report rows have it as their best year (0 when none).

    One ungrouped conditional count per year, so every listed year gets a
    row without a join, and the shuffle carries one partial row per task.
    """
    peak = highlight_columns(spec)["peak_year"]
    counts = report.agg(*[F.count(F.when(peak == F.lit(y), F.lit(1))).alias(f"n_{y}") for y in spec.all_years])
    rows = [
        F.struct(F.lit(y).cast("int").alias("peak_year"), F.col(f"n_{y}").cast("long").alias("customers"))
        for y in spec.all_years
    ]
    return counts.select(F.inline(F.array(*rows)))


def summary_detail_reconciliation(lines: DataFrame, report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per year, company totals against the sum of the customer report, and the differences."""
    summary = company_totals(lines, spec).select(
        "year", F.col("full_total").alias("summary_full"), F.col("ytd_total").alias("summary_ytd")
    )
    sums = report.agg(
        *[F.coalesce(F.sum(f"full_{y}"), F.lit(0)).cast(MONEY).alias(f"full_{y}") for y in spec.full_years],
        *[F.coalesce(F.sum(f"ytd_{y}"), F.lit(0)).cast(MONEY).alias(f"ytd_{y}") for y in spec.all_years],
    )
    detail = sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(y).cast("int").alias("year"),
                        (F.col(f"full_{y}") if y in spec.full_years else F.lit(None).cast(MONEY)).alias("detail_full"),
                        F.col(f"ytd_{y}").alias("detail_ytd"),
                    )
                    for y in spec.all_years
                ]
            )
        )
    )
    joined = summary.join(detail, "year")
    return joined.select(
        "year",
        "summary_full",
        "detail_full",
        (F.col("summary_full") - F.col("detail_full")).cast(MONEY).alias("diff_full"),
        "summary_ytd",
        "detail_ytd",
        (F.col("summary_ytd") - F.col("detail_ytd")).cast(MONEY).alias("diff_ytd"),
    )


def reconciliation_from_sales(sales: DataFrame, customers: DataFrame, spec: PeriodSpec) -> DataFrame:
    """``summary_detail_reconciliation`` from per-customer period sums, reading the lines once.

    The customer report holds an id once per stored customer row, and only
    when its total is positive.  So the report's column sums are the
    per-customer sums weighted by that copy count (0 for unknown ids and
    non-positive totals), and the company totals are the unweighted sums:
    both come out of one ungrouped aggregate over one row per customer id.
    The customer side is reduced to one count per id before the join.
    """
    copies = customers.groupBy("customer_id").agg(F.expr("CAST(count(1) AS INT) AS _copies"))
    weighted = sales.join(copies, "customer_id", "left").withColumn(
        "_k", F.expr("CASE WHEN total_sales > 0 THEN coalesce(_copies, 0) ELSE 0 END")
    )
    sums = []
    for kind, years in (("full", spec.full_years), ("ytd", spec.all_years)):
        for y in years:
            sums.append(f"CAST(coalesce(sum({kind}_{y}), 0) AS {MONEY}) AS summary_{kind}_{y}")
            sums.append(f"CAST(coalesce(sum({kind}_{y} * _k), 0) AS {MONEY}) AS detail_{kind}_{y}")
    null_money = f"CAST(NULL AS {MONEY})"

    def pair(kind: str, y: int) -> tuple[str, str]:
        if kind == "full" and y not in spec.full_years:
            return null_money, null_money
        return f"summary_{kind}_{y}", f"detail_{kind}_{y}"

    rows = []
    for y in spec.all_years:
        (sf, df), (sy, dy) = pair("full", y), pair("ytd", y)
        rows.append(
            f"named_struct('year', CAST({y} AS INT), 'summary_full', {sf}, 'detail_full', {df}, "
            f"'diff_full', CAST({sf} - {df} AS {MONEY}), 'summary_ytd', {sy}, 'detail_ytd', {dy}, "
            f"'diff_ytd', CAST({sy} - {dy} AS {MONEY}))"
        )
    return weighted.selectExpr(*sums).selectExpr(f"inline(array({', '.join(rows)}))")


def display_parse_check(report: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per report row and year: the rounded figure, its label read back, and whether they agree."""
    display_cols = {f"label_{y}": display_expr(f"label_{y}", spec) for y in spec.all_years}
    labelled = report.withColumns(display_cols)
    rows = [
        F.struct(
            F.lit(y).cast("int").alias("year"),
            display_round(c).alias("shown"),
            parse_leading_amount(F.col(f"label_{y}")).cast(PARSED_TYPE).alias("parsed"),
        )
        for y, c in zip(spec.all_years, spec.shown_columns)
    ]
    cells = labelled.select("customer_id", F.inline(F.array(*rows)))
    return cells.withColumn("agree", F.coalesce(F.col("shown") == F.col("parsed"), F.lit(False)))


def sort_by_name(report: DataFrame) -> DataFrame:
    """``position, customer_id, customer_name``: 1-based place of each row in print order.

    The global order is a range-partitioned sort (no single-task window).
    Each row then gets its rank inside its sort partition, and the partition's
    offset -- the row count of all earlier partitions -- comes from a table
    with one row per partition, which is broadcast back.  The sorted rows are
    checkpointed to the session's reliable checkpoint folder, so both passes
    see the same partitions even if an executor is lost in between.  The name
    as written is the last sort key, so only fully identical rows can trade
    places.
    """
    keys = _name_keys()
    keyed = report.select("customer_id", "customer_name", *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    sorted_rows = keyed.orderBy(*[F.col(f"_k{i}").asc_nulls_first() for i in range(len(keys))]).select(
        "customer_id", "customer_name",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    # The partition id is in the upper bits of the generated id; the lower 33
    # bits count rows within the partition from 0.
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sort partition: the window runs over a table as small as
    # the partition count, never over the data.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "_part")
    return ranked.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("long").alias("position"),
        "customer_id",
        "customer_name",
    )


def _name_keys() -> list[Column]:
    return [F.lower(F.col("customer_name")), F.col("customer_id"), F.col("customer_name")]


def year_over_year_change(numeric: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Per report row and pair of consecutive listed full years, how net sales moved.

    ``customer_id, customer_name, from_year, to_year, from_sales, to_sales, change, ratio``.
    ``change`` is ``to_sales - from_sales``; ``ratio`` is that change over
    ``from_sales`` as a double, NULL when ``from_sales`` is not positive (a
    rise from nothing has no ratio).  Pairs are consecutive in the spec's
    full-year list, which may have gaps.  The pairs are unpacked from the
    row itself (``inline``), so this adds no shuffle to the report's plan.
    """
    years = list(spec.full_years)
    pairs = ", ".join(
        f"named_struct('from_year', {a}, 'to_year', {b}, 'from_sales', full_{a}, 'to_sales', full_{b})"
        for a, b in zip(years, years[1:])
    )
    if pairs:
        unpacked = numeric.selectExpr("customer_id", "customer_name", f"inline(array({pairs}))")
    else:  # fewer than two full years: no pairs, same columns
        unpacked = numeric.selectExpr(
            "customer_id", "customer_name", "CAST(NULL AS int) AS from_year", "CAST(NULL AS int) AS to_year",
            f"CAST(NULL AS {MONEY}) AS from_sales", f"CAST(NULL AS {MONEY}) AS to_sales",
        ).where("false")
    return unpacked.selectExpr(
        "customer_id", "customer_name", "from_year", "to_year", "from_sales", "to_sales",
        f"CAST(to_sales - from_sales AS {MONEY}) AS change",
        "CASE WHEN from_sales > 0 THEN CAST(to_sales - from_sales AS double) / CAST(from_sales AS double) END AS ratio",
    )


def ytd_pace(numeric: DataFrame, year: int) -> DataFrame:
    """Per report row, the YTD sum of ``year`` against the same cut of the year before.

    ``difference`` is this year's sum less the earlier one; a customer
    ``is_behind`` when it is negative, so equal sums are not behind.
    """
    now, before = f"ytd_{year}", f"ytd_{year - 1}"
    return numeric.selectExpr(
        "customer_id", "customer_name", before, now,
        f"CAST({now} - {before} AS {MONEY}) AS difference", f"{now} < {before} AS is_behind",
    )
