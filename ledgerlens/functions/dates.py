"""Date expressions: which day a line is filed under and which period it falls in.

All functions return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_date(txn_date="txn_date", ship_date="ship_date") -> Column:
    """Transaction date, or ship date when the transaction date is NULL.

    The ship date is a fallback for a missing date only, not for a date out of
    the reported range.
    """
    return F.coalesce(_col(txn_date), _col(ship_date))


def date_year(d) -> Column:
    """Calendar year of a date."""
    return F.year(_col(d))


def date_day_of_year(d) -> Column:
    """Ordinal day of a date, 1 to 366."""
    return F.dayofyear(_col(d))


def as_of_cutoff(as_of) -> Column:
    """Ordinal day of the run date (a date, or a date column): the inclusive YTD cutoff for every year."""
    return F.dayofyear(F.lit(as_of) if isinstance(as_of, date) else _col(as_of))


def predicate_in_year(year_col, year: int) -> Column:
    """True when a (precomputed) year column equals ``year``."""
    return _col(year_col) == F.lit(year)


def predicate_ytd(year_col, doy_col, year: int, cutoff) -> Column:
    """In ``year`` and on or before the ordinal ``cutoff`` day (same day number every year)."""
    cutoff_col = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return (_col(year_col) == F.lit(year)) & (_col(doy_col) <= cutoff_col)


def conditional_amount(predicate: Column, amount="amount") -> Column:
    """The amount where the predicate holds, else zero (a NULL amount stays NULL)."""
    return F.when(predicate, _col(amount)).otherwise(F.lit(0))


def sql_name(name: str) -> str:
    """A column name quoted for a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def effective_date_sql(txn_date: str = "txn_date", ship_date: str = "ship_date") -> str:
    """SQL text of ``effective_date`` over named columns, for plans built as expressions."""
    return f"coalesce({sql_name(txn_date)}, {sql_name(ship_date)})"


def pushable_year_range_sql(years: Iterable[int], txn_date: str = "txn_date", ship_date: str = "ship_date") -> str:
    """SQL text of ``pushable_year_range``."""
    years = list(years)
    lo = date(min(years), 1, 1).isoformat()
    hi = date(max(years) + 1, 1, 1).isoformat()
    txn, ship = sql_name(txn_date), sql_name(ship_date)
    return (
        f"(({txn} >= DATE'{lo}' AND {txn} < DATE'{hi}') OR "
        f"({txn} IS NULL AND {ship} >= DATE'{lo}' AND {ship} < DATE'{hi}'))"
    )


def pushable_year_range(years: Iterable[int], txn_date: str = "txn_date", ship_date: str = "ship_date") -> Column:
    """A range test on the stored dates that a Parquet scan can push down.

    A year test on ``coalesce(txn_date, ship_date)`` is opaque to the scan;
    this equivalent bound on the raw columns lets row groups outside the
    years be skipped.  It is a superset test: pair it with the exact
    ``isin`` test, since the year list may have gaps.
    """
    return F.expr(pushable_year_range_sql(years, txn_date, ship_date))
