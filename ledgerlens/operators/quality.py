"""Data checks around the report: lines it cannot attribute and keys it repeats."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_year, effective_date
from ledgerlens.operators.aggregates import MONEY


def unmatched_customer_lines(lines: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Ids on lines that match no customer row: ``customer_id, line_count, amount_sum``.

    Lines are counted per id first (partial aggregation absorbs hot ids), and
    only the per-id rows meet the customer ids in an anti join.
    """
    per_id = (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("amount").cast(MONEY).alias("amount_sum"))
    )
    known = customers.select(key)
    return per_id.join(known, key, "left_anti")


def duplicate_customer_ids(customers: DataFrame, key: str = "list_id") -> DataFrame:
    """Ids stored in two or more rows: ``<key>, copies, versions``.

    ``versions`` counts distinct rows over all columns with NULLs equal to
    NULLs, which grouping gives (``countDistinct`` would skip rows with a NULL).
    """
    per_row = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(key).agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return per_id.filter(F.col("copies") >= 2)


# Reasons a stored line adds nothing to the report, in the order they are tested.
UNCOUNTED_REASONS = ("no_customer", "no_date", "other_year", "no_amount")


def uncounted_reason(years: Iterable[int], key: str = "customer_id") -> F.Column:
    """First reason a line is left out of every report figure, or NULL when it counts."""
    years = list(years)
    d = effective_date()
    return (
        F.when(F.col(key).isNull(), F.lit("no_customer"))
        .when(d.isNull(), F.lit("no_date"))
        .when(~date_year(d).isin(years), F.lit("other_year"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
    )


def uncounted_lines(lines: DataFrame, years: Iterable[int], id_col: str = "txn_line_id") -> DataFrame:
    """``txn_line_id, reason`` for every stored line that adds nothing; repeated rows repeat."""
    reason = uncounted_reason(years)
    return lines.select(id_col, reason.alias("reason")).filter(F.col("reason").isNotNull())
