"""Sums of invoice lines into per-customer and company-wide period figures.

Every per-year figure of a report comes out of one ``groupBy().agg()``: one
scan, one partial (map-side) aggregate and one shuffle of per-customer
partial sums, however many years are listed.  Map-side combining also
absorbs customers that hold a large share of all lines, since each task
sends at most one row per customer to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sql_name
from ledgerlens.operators.filters import counted_lines, with_period_columns
from ledgerlens.spec import PeriodSpec

MONEY = "decimal(28,2)"


def _zero_filled_sum(condition: str, amount: str, alias: str) -> Column:
    """Sum of the amount where the SQL condition holds; 0 (never NULL) over no amounts.

    Given as SQL text: one call into the JVM per column, however many
    operators the expression holds.  Rows outside the period give NULL,
    which ``sum`` skips, so a line costs a decimal add only in the columns
    its period falls in; ``coalesce`` turns a period with no amounts into 0.
    """
    return F.expr(
        f"CAST(coalesce(sum(CASE WHEN {condition} THEN {sql_name(amount)} END), 0) AS {MONEY})"
        f" AS {sql_name(alias)}"
    )


def full_year_sums(spec: PeriodSpec, year_col="year", amount="amount") -> list[Column]:
    """``full_<y>`` aggregate for each full year."""
    return [_zero_filled_sum(f"{sql_name(year_col)} = {y}", amount, f"full_{y}") for y in spec.full_years]


def ytd_sums(spec: PeriodSpec, year_col="year", doy_col="day_of_year", amount="amount") -> list[Column]:
    """``ytd_<y>`` aggregate for every listed year, all cut at the spec's cutoff day."""
    return [
        _zero_filled_sum(
            f"{sql_name(year_col)} = {y} AND {sql_name(doy_col)} <= {spec.cutoff}", amount, f"ytd_{y}"
        )
        for y in spec.all_years
    ]


def net_total(amount="amount") -> Column:
    """Net sum of all counted amounts, ignoring the cutoff; NULL when all are NULL."""
    return F.expr(f"CAST(sum({sql_name(amount)}) AS {MONEY}) AS total_sales")


def customer_period_sales(lines: DataFrame, spec: PeriodSpec, key: str = "customer_id") -> DataFrame:
    """One row per customer id with counted lines: ``full_<y>``, ``ytd_<y>``, ``total_sales``.

    Nothing is joined or filtered on the total here; ids absent from the
    customer list and non-positive totals are kept.
    """
    prepared = with_period_columns(counted_lines(lines, spec.all_years)).select(
        key, "year", "day_of_year", "amount"
    )
    return prepared.groupBy(key).agg(*full_year_sums(spec), *ytd_sums(spec), net_total())


def sum_by_customer(lines: DataFrame, spec: PeriodSpec, key: str = "customer_id") -> DataFrame:
    """Net sales per customer id over all listed years: ``customer_id, total_sales``."""
    counted = counted_lines(lines, spec.all_years).select(key, "amount")
    return counted.groupBy(key).agg(net_total())


def pivot_full_year(lines: DataFrame, spec: PeriodSpec, key: str = "customer_id") -> DataFrame:
    """Per customer id, a zero-filled ``full_<y>`` column per full year."""
    prepared = with_period_columns(counted_lines(lines, spec.all_years)).select(key, "year", "amount")
    return prepared.groupBy(key).agg(*full_year_sums(spec))


def pivot_ytd(lines: DataFrame, spec: PeriodSpec, key: str = "customer_id") -> DataFrame:
    """Per customer id, a zero-filled ``ytd_<y>`` column per listed year."""
    prepared = with_period_columns(counted_lines(lines, spec.all_years)).select(
        key, "year", "day_of_year", "amount"
    )
    return prepared.groupBy(key).agg(*ytd_sums(spec))


def company_period_sums(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """One row of company-wide ``full_<y>`` and ``ytd_<y>`` sums over lines naming a customer.

    An ungrouped aggregate: each task sends one partial row to the final
    step, so it costs a single scan whatever the data size.
    """
    prepared = with_period_columns(counted_lines(lines, spec.all_years)).select(
        "year", "day_of_year", "amount"
    )
    return prepared.agg(*full_year_sums(spec), *ytd_sums(spec))


def year_rows_sql(spec: PeriodSpec, full_name: str, ytd_name: str, full_fmt: str = "full_{}", ytd_fmt: str = "ytd_{}") -> str:
    """SQL text that turns one wide row into one row per listed year.

    ``inline`` over an array of ``(year, <full_name>, <ytd_name>)`` structs
    taken from the ``full_<y>`` / ``ytd_<y>`` columns; the full figure is
    NULL for YTD-only years.  No shuffle: each input row expands in place.
    """
    null_money = f"CAST(NULL AS {MONEY})"
    structs = [
        f"named_struct('year', CAST({y} AS INT), "
        f"'{full_name}', {sql_name(full_fmt.format(y)) if y in spec.full_years else null_money}, "
        f"'{ytd_name}', {sql_name(ytd_fmt.format(y))})"
        for y in spec.all_years
    ]
    return f"inline(array({', '.join(structs)}))"


def period_sums_by_year(wide: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Reshapes one wide row of period sums into ``year, full_total, ytd_total`` rows.

    ``full_total`` is NULL for YTD-only years.
    """
    return wide.selectExpr(year_rows_sql(spec, "full_total", "ytd_total"))


def company_totals(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Company-wide ``year, full_total, ytd_total`` for every listed year.

    Counts every line that names a customer, known or not, whatever that
    customer's net total -- so it is not the sum of the customer report.
    """
    return period_sums_by_year(company_period_sums(lines, spec), spec)


def total_full_year(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Company-wide full-year total per full year: ``year, full_total``."""
    return company_totals(lines, spec).filter(F.col("year").isin(list(spec.full_years))).select(
        "year", "full_total"
    )


def total_ytd(lines: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Company-wide YTD total for every listed year: ``year, ytd_total``."""
    return company_totals(lines, spec).select("year", "ytd_total")


def report_row_count(report: DataFrame) -> DataFrame:
    """Number of report rows as a one-row table."""
    return report.agg(F.count(F.lit(1)).alias("report_rows"))
