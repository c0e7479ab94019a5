"""Running the report for every stored period spec at once.

A table of specs (``spec_id, full_years, ytd_only_years, as_of,
threshold``) is validated with column expressions, then exploded into one
row per (spec, year).  Only lines of years that some spec lists are read.
They are summed per customer, year and stretch of days between the specs'
distinct cutoffs first; only those sums are fanned out to the specs listing
their year, so the fact table is scanned once for all specs and no line is
copied per spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import format_currency
from ledgerlens.operators.aggregates import MONEY
from ledgerlens.operators.filters import counted_lines, with_period_columns

INT_ARRAY = "array<int>"
SHOWN_TYPE = "decimal(28,2)"


# Both year lists with a missing list read as empty.
_FULL = "coalesce(full_years, CAST(array() AS array<int>))"
_YTD = "coalesce(ytd_only_years, CAST(array() AS array<int>))"

# First reason a stored spec is refused, or NULL: the rules of ``spec_problem``
# (missing value, no years, a year twice in one list, a year in both lists).
SPEC_REASON_SQL = f"""CASE
  WHEN as_of IS NULL OR threshold IS NULL
    OR exists({_FULL}, v -> v IS NULL) OR exists({_YTD}, v -> v IS NULL) THEN 'missing_value'
  WHEN size({_FULL}) + size({_YTD}) = 0 THEN 'no_years'
  WHEN size(array_distinct({_FULL})) < size({_FULL})
    OR size(array_distinct({_YTD})) < size({_YTD}) THEN 'repeated_year'
  WHEN arrays_overlap({_FULL}, {_YTD}) THEN 'overlap'
END"""


def validate_specs(specs: DataFrame) -> DataFrame:
    """``spec_id, valid, reason, cutoff`` for every stored spec."""
    return specs.selectExpr("*", f"{SPEC_REASON_SQL} AS reason").selectExpr(
        "spec_id", "reason IS NULL AS valid", "reason", "dayofyear(as_of) AS cutoff"
    )


def valid_specs(specs: DataFrame) -> DataFrame:
    """The usable specs with their year lists, cutoff and threshold; invalid ones are skipped."""
    return specs.filter(f"({SPEC_REASON_SQL}) IS NULL").selectExpr(
        "spec_id",
        f"CAST({_FULL} AS {INT_ARRAY}) AS full_years",
        f"CAST({_YTD} AS {INT_ARRAY}) AS ytd_only_years",
        f"concat({_FULL}, {_YTD}) AS years",
        f"size({_FULL}) AS n_full",
        "dayofyear(as_of) AS cutoff",
        f"CAST(threshold AS {SHOWN_TYPE}) AS threshold",
    )


def report_schemas(specs: DataFrame) -> DataFrame:
    """``spec_id, position, column_name``: the numeric report's columns for each valid spec."""
    names = (
        "concat(array('customer_id', 'customer_name'), "
        "transform(full_years, y -> concat('full_', CAST(y AS STRING))), "
        "transform(years, y -> concat('ytd_', CAST(y AS STRING))), "
        "array('total_sales', 'contact_name', 'email', 'phone_number', 'billing_address'))"
    )
    return valid_specs(specs).selectExpr("spec_id", f"posexplode({names}) AS (pos, column_name)").selectExpr(
        "spec_id", "CAST(pos + 1 AS INT) AS position", "column_name"
    )


def _years_of(valid: DataFrame, rank_sql: str) -> DataFrame:
    """One row per valid spec and listed year: ``spec_id, pos, year, is_full, cutoff_rank``."""
    return valid.selectExpr("spec_id", "n_full", "cutoff", "posexplode(years) AS (pos, year)").selectExpr(
        "spec_id", "pos", "year", "pos < n_full AS is_full", f"{rank_sql} AS cutoff_rank"
    )


@dataclass(frozen=True)
class SpecShape:
    """Facts of the valid spec table, read by one small job before planning.

    ``cutoffs`` are the distinct YTD cutoff days in ascending order, at most
    366 values, and ``years`` the distinct listed years that a date can have,
    at most 9,999, whatever the number of specs.
    """

    width: int
    cutoffs: tuple[int, ...]
    years: tuple[int, ...]


def spec_table_shape(valid: DataFrame) -> SpecShape:
    """The longest year list, the distinct cutoffs and the distinct years, from one small job."""
    dated = "filter(years, y -> y BETWEEN 1 AND 9999)"
    row = valid.selectExpr("cutoff", "size(years) AS width", f"explode_outer({dated}) AS year").selectExpr(
        "coalesce(max(width), 0)", "sort_array(collect_set(cutoff))", "sort_array(collect_set(year))"
    ).first()
    return SpecShape(int(row[0]), tuple(row[1]), tuple(row[2]))


def _cutoffs_before(shape: SpecShape, day: str) -> str:
    """SQL for the number of distinct cutoffs before the ordinal day ``day``, looked up by day number.

    It is the YTD bucket of a line's day and the rank of a spec's cutoff: a
    day lies on or before a cutoff exactly when its bucket is at most that
    cutoff's rank.
    """
    before = [sum(c < d for c in shape.cutoffs) for d in range(1, 367)]
    return f"element_at(array({', '.join(map(str, before))}), {day})"


def _day_sums(lines: DataFrame, shape: SpecShape, keys: list[str]) -> DataFrame:
    """Amounts of lines naming a customer, summed per ``keys``, year and YTD bucket.

    Only years that some valid spec lists are read.  This runs before any
    per-spec fan-out: partial aggregation in every scan task leaves at most one
    row per key, year and bucket, so a customer holding a large share of all
    lines costs no more than any other, and the fan-out below works on the
    reduced rows.
    """
    kept = counted_lines(lines, shape.years) if shape.years else lines.where("false")
    dated = with_period_columns(kept).withColumn("ytd_bucket", F.expr(_cutoffs_before(shape, "day_of_year")))
    return dated.groupBy(*keys, "year", "ytd_bucket").agg(F.expr("sum(amount) AS amount"))


def _by_spec_year(day_sums: DataFrame, years: DataFrame, keys: list[str]) -> DataFrame:
    """Each bucket sum once for every valid spec listing its year, with its YTD part under that spec's cutoff."""
    return day_sums.join(years, "year").selectExpr(
        "spec_id", *keys, "pos", "amount", "CASE WHEN ytd_bucket <= cutoff_rank THEN amount ELSE 0 END AS ytd_part"
    )


def _sales_by_spec(lines: DataFrame, valid: DataFrame, shape: SpecShape) -> DataFrame:
    """Per valid spec and customer id: ``total_sales`` and per-position ``full_sums`` / ``ytd_sums`` arrays.

    The arrays are as long as the longest year list, so they are bounded by
    the spec table, not the data.  A position with nothing summed holds NULL.
    """
    width = max(shape.width, 1)
    years = _years_of(valid, _cutoffs_before(shape, "cutoff"))
    parts = _by_spec_year(_day_sums(lines, shape, ["customer_id"]), years, ["customer_id"])
    sums = parts.groupBy("spec_id", "customer_id").agg(
        F.expr(f"CAST(sum(amount) AS {MONEY}) AS total_sales"),
        *[F.expr(f"sum(CASE WHEN pos = {k} THEN amount END) AS _full{k}") for k in range(width)],
        *[F.expr(f"sum(CASE WHEN pos = {k} THEN ytd_part END) AS _ytd{k}") for k in range(width)],
    )
    return sums.selectExpr(
        "spec_id",
        "customer_id",
        "total_sales",
        f"array({', '.join(f'_full{k}' for k in range(width))}) AS full_sums",
        f"array({', '.join(f'_ytd{k}' for k in range(width))}) AS ytd_sums",
    )


# Per spec year (in display order) the cell (year, full_amount, ytd_amount),
# 0 where nothing was summed and a NULL full amount for YTD-only years.
_ZERO_FILLED_CELLS_SQL = f"""transform(years, (y, k) -> named_struct(
  'year', y,
  'full_amount', CASE WHEN k < n_full
    THEN coalesce(CAST(element_at(full_sums, k + 1) AS {MONEY}), CAST(0 AS {MONEY})) END,
  'ytd_amount', coalesce(CAST(element_at(ytd_sums, k + 1) AS {MONEY}), CAST(0 AS {MONEY}))))"""


def reports_by_spec(lines: DataFrame, customers: DataFrame, specs: DataFrame) -> DataFrame:
    """Per valid spec, kept customer id and stored customer row: zero-filled ``vals`` array plus spec info.

    Kept ids have a positive total and a customer row; an id stored k times gives k rows.
    """
    valid = valid_specs(specs)
    shape = spec_table_shape(valid)
    sales = _sales_by_spec(lines, valid, shape).filter("total_sales > 0")
    info = valid.select("spec_id", "years", "n_full", "threshold")
    names = customers.selectExpr("customer_id", "name AS customer_name")
    joined = sales.join(info, "spec_id").join(names, "customer_id")
    return joined.selectExpr(
        "spec_id",
        "customer_id",
        "customer_name",
        "total_sales",
        "years",
        "threshold",
        f"{_ZERO_FILLED_CELLS_SQL} AS vals",
    )


def report_for_each_spec(lines: DataFrame, customers: DataFrame, specs: DataFrame) -> DataFrame:
    """Long form: ``spec_id, customer_id, customer_name, year, full_amount, ytd_amount, total_sales``."""
    wide = reports_by_spec(lines, customers, specs)
    return wide.selectExpr("spec_id", "customer_id", "customer_name", "total_sales", "inline(vals)").selectExpr(
        "spec_id", "customer_id", "customer_name", "CAST(year AS INT) AS year",
        "full_amount", "ytd_amount", "total_sales",
    )


def highlights_for_each_spec(lines: DataFrame, customers: DataFrame, specs: DataFrame) -> DataFrame:
    """``spec_id, customer_id, is_significant, peak_year`` under each spec's own threshold.

    The shown figure of a cell is its full amount, or its YTD amount for a
    YTD-only year, rounded half-to-even; the first largest one is the peak.
    """
    wide = reports_by_spec(lines, customers, specs)
    shown = wide.selectExpr(
        "spec_id",
        "customer_id",
        "years",
        "threshold",
        f"transform(vals, c -> CAST(bround(coalesce(c.full_amount, c.ytd_amount), 0) AS {SHOWN_TYPE})) AS shown",
    )
    return shown.selectExpr(
        "spec_id",
        "customer_id",
        "coalesce(array_max(shown) > threshold, false) AS is_significant",
        "CAST(element_at(years, CAST(array_position(shown, array_max(shown)) AS INT)) AS INT) AS peak_year",
    )


def summary_for_each_spec(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """``spec_id, year, full_total, ytd_total, line`` for every valid spec and listed year.

    Lines are first summed per (year, YTD bucket) -- at most a few rows per
    listed year leave each task -- then fanned out to the specs and summed per
    (spec, year), and joined back to the spec-year relation so years
    without lines show 0.
    """
    valid = valid_specs(specs)
    shape = spec_table_shape(valid)
    years = _years_of(valid, _cutoffs_before(shape, "cutoff"))
    sums = (
        _by_spec_year(_day_sums(lines, shape, []), years, [])
        .groupBy("spec_id", "pos")
        .agg(F.expr("sum(amount) AS year_sum"), F.expr("sum(ytd_part) AS ytd_sum"))
    )
    joined = years.join(sums, ["spec_id", "pos"], "left")
    totals = joined.selectExpr(
        "spec_id",
        "CAST(year AS INT) AS year",
        f"CASE WHEN is_full THEN coalesce(CAST(year_sum AS {MONEY}), CAST(0 AS {MONEY})) END AS full_total",
        f"coalesce(CAST(ytd_sum AS {MONEY}), CAST(0 AS {MONEY})) AS ytd_total",
    )
    head = F.concat(F.col("year").cast("string"), F.lit(": "))
    line = F.when(
        F.col("full_total").isNotNull(),
        F.concat(head, format_currency("full_total"), F.lit(" / "), format_currency("ytd_total")),
    ).otherwise(F.concat(head, format_currency("ytd_total")))
    return totals.withColumn("line", line)
