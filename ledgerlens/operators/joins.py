"""Attaching customer details to per-customer sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import BILLING_ADDRESS_SQL, CONTACT_NAME_SQL


def customer_contacts(customers: DataFrame) -> DataFrame:
    """Contact details per stored customer row, as the report shows them.

    ``customer_id, customer_name, contact_name, email, phone_number,
    billing_address``.  Repeated ids are kept; text is not trimmed.
    """
    return customers.selectExpr(
        "customer_id",
        "name AS customer_name",
        f"{CONTACT_NAME_SQL} AS contact_name",
        "email",
        "phone AS phone_number",
        f"{BILLING_ADDRESS_SQL} AS billing_address",
    )


def join_customers(sales: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Inner equi-join of per-customer sales to customer rows on the exact id.

    Ids without a customer row, and customers without sales, drop out.  An id
    stored k times yields k rows; nothing is deduplicated.  The sales side
    has one row per id (it is aggregated first), so no hot key reaches the
    join; Spark picks broadcast or sort-merge from the measured sizes.
    """
    return sales.join(customers, on=key, how="inner")


def known_flag(ids: DataFrame, customers: DataFrame, key: str = "customer_id", flag: str = "known") -> DataFrame:
    """Adds a boolean column telling whether each id has a customer row.

    A left-outer join against the distinct customer ids, so repeated
    customer rows do not repeat the input rows.
    """
    distinct_ids = customers.select(F.col(key).alias("_known_id")).distinct().withColumn(flag, F.lit(True))
    joined = ids.join(distinct_ids, ids[key] == distinct_ids["_known_id"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_known_id")
