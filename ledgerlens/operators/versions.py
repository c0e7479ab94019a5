"""Stored versions of invoice lines and customer names.

The extracts keep every copy they were given: a line repeated as it is, and
a line edited after entry and extracted again under the same
``txn_line_id`` with a later ``time_modified``.  The standard report counts
every stored row.  These operators give the view in which each line counts
once, as last modified, and show where the name copied onto invoices no
longer matches the customer list that labels the report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sql_name


def latest_line_versions(lines: DataFrame, id_col: str = "txn_line_id", version_col: str = "time_modified") -> DataFrame:
    """One row per line id: its stored row with the newest ``version_col``, same columns as ``lines``.

    Rows equal in id and version are copies, so any one of them is the line.
    ``max_by`` is an ordinary aggregate: every scan task keeps one row per id
    before the shuffle, so even an id repeated across a large share of the
    table sends one row per task, where a ranking window would pull all its
    copies into one task.  The filter on dates and customers must come after
    this step, since an edit can move a line into or out of the report's years.
    """
    others = [c for c in lines.columns if c != id_col]
    row = f"struct({', '.join(sql_name(c) for c in others)})"
    latest = lines.groupBy(id_col).agg(F.expr(f"max_by({row}, {sql_name(version_col)}) AS _row"))
    return latest.selectExpr(sql_name(id_col), *[f"_row.{sql_name(c)} AS {sql_name(c)}" for c in others])


def _normal_name(col: str) -> str:
    """SQL text of a name with case, surrounding and doubled spaces ignored."""
    return f"lower(regexp_replace(trim({sql_name(col)}), ' {{2,}}', ' '))"


def customer_name_changes(
    lines: DataFrame,
    customers: DataFrame,
    key: str = "customer_id",
    invoice_name: str = "customer_ref_full_name",
    version_col: str = "time_modified",
) -> DataFrame:
    """Names copied onto invoices that differ from the customer's current stored name.

    ``customer_id, customer_name, invoice_name, line_count, cosmetic``: one
    row per id and invoice name that is not, as exact text, the name of the
    id's newest stored customer row (a NULL stored name differs from every
    name).  ``cosmetic`` is true when the two differ only in case and in
    surrounding or doubled spaces.  Ids without a customer row are left to
    the unmatched-lines check.

    Lines are counted per (id, name) first, so a customer holding a large
    share of all lines sends one row per task and name to the shuffle;
    customers are reduced to one row per id before the join.
    """
    per_name = (
        lines.filter(f"{sql_name(key)} IS NOT NULL AND {sql_name(invoice_name)} IS NOT NULL")
        .groupBy(key, invoice_name)
        .agg(F.expr("count(1) AS line_count"))
        .withColumnRenamed(invoice_name, "invoice_name")
    )
    current = customers.groupBy(key).agg(
        F.expr(f"max_by(name, {sql_name(version_col)}) AS customer_name")
    )
    joined = per_name.join(current, key)
    return joined.filter("NOT (invoice_name <=> customer_name)").selectExpr(
        sql_name(key),
        "customer_name",
        "invoice_name",
        "line_count",
        f"coalesce({_normal_name('invoice_name')} = {_normal_name('customer_name')}, false) AS cosmetic",
    )
