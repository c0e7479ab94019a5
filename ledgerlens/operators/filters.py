"""Row filters on invoice lines and per-customer sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import effective_date_sql, pushable_year_range_sql, sql_name


def filter_known_customer(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Lines that name a customer (the id may still be absent from the customer list)."""
    return lines.filter(f"{sql_name(key)} IS NOT NULL")


def filter_years(lines: DataFrame, years: Iterable[int]) -> DataFrame:
    """Lines whose effective year is one of ``years``; undated lines drop out.

    The exact test is on ``year(coalesce(txn_date, ship_date))``; an
    equivalent range on the stored dates is added so the scan can skip data.
    The test is given as one SQL expression: a single call into the JVM.
    """
    years = sorted({int(y) for y in years})
    listed = ", ".join(str(y) for y in years)
    return lines.filter(f"{pushable_year_range_sql(years)} AND year({effective_date_sql()}) IN ({listed})")


def with_period_columns(
    lines: DataFrame, date_col: str = "effective_date", year_col: str = "year", doy_col: str = "day_of_year"
) -> DataFrame:
    """Adds the effective date with its calendar year and ordinal day, computed once."""
    d = effective_date_sql()
    return lines.withColumns(
        {date_col: F.expr(d), year_col: F.expr(f"year({d})"), doy_col: F.expr(f"dayofyear({d})")}
    )


def counted_lines(lines: DataFrame, years: Iterable[int]) -> DataFrame:
    """Lines that can add to a report figure: a customer id and a listed effective year."""
    return filter_years(filter_known_customer(lines), years)


def filter_positive_total(sales: DataFrame, total: str = "total_sales") -> DataFrame:
    """Customers whose net total is strictly positive (NULL totals drop out)."""
    return sales.filter(F.col(total) > 0)
