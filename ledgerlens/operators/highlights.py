"""Significance flags and best years, compared on the figures a reader sees.

Each row's shown figures form a small array in display order; the flag and
the best year are array expressions on that row, so neither needs a window
or a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import PARSED_TYPE, display_round
from ledgerlens.spec import PeriodSpec

_YEAR_HEADER = re.compile(r"^label_(\d{4})$")


def shown_values(spec: PeriodSpec) -> Column:
    """Array of shown figures in display order: rounded full-year sums, then rounded YTD-only sums."""
    return F.array(*[display_round(c) for c in spec.shown_columns])


def flag_significant(vals: Column, threshold) -> Column:
    """True when some figure is strictly above the threshold; false when none has a value."""
    return F.coalesce(F.array_max(vals) > F.lit(threshold).cast(PARSED_TYPE), F.lit(False))


def peak_year(vals: Column, years: Sequence[int] | Column) -> Column:
    """Year of the largest figure; the earliest in display order wins ties.

    NULL only when no figure has a value.
    """
    years_arr = years if isinstance(years, Column) else F.array(*[F.lit(int(y)) for y in years])
    pos = F.array_position(vals, F.array_max(vals)).cast("int")
    # The explicit NULL test matters: generated code for element_at over a
    # literal array does not return NULL for a NULL index.
    return F.when(pos.isNotNull(), F.element_at(years_arr, pos)).cast("int")


def shown_values_sql(spec: PeriodSpec) -> str:
    """SQL text of ``shown_values`` over the numeric report's columns."""
    return f"array({', '.join(f'CAST(bround({c}, 0) AS {PARSED_TYPE})' for c in spec.shown_columns)})"


def flag_significant_sql(vals: str, threshold) -> str:
    """SQL text of ``flag_significant`` for an array given as SQL text."""
    return f"coalesce(array_max({vals}) > CAST({threshold} AS {PARSED_TYPE}), false)"


def peak_year_sql(vals: str, years: Sequence[int]) -> str:
    """SQL text of ``peak_year`` for an array given as SQL text and a fixed year order."""
    pos = f"CAST(array_position({vals}, array_max({vals})) AS INT)"
    listed = ", ".join(str(int(y)) for y in years)
    return f"CAST(CASE WHEN {pos} IS NOT NULL THEN element_at(array({listed}), {pos}) END AS INT)"


def with_highlights(df: DataFrame, vals: Column, years: Sequence[int], threshold) -> DataFrame:
    """Adds ``is_significant`` and ``peak_year`` computed from the given figures."""
    return df.withColumns({"is_significant": flag_significant(vals, threshold), "peak_year": peak_year(vals, years)})


def select_year_columns(df: DataFrame) -> list[tuple[int, str]]:
    """Year label columns found by header name (``label_<yyyy>``), in table order."""
    found = []
    for name in df.columns:
        m = _YEAR_HEADER.match(name)
        if m:
            found.append((int(m.group(1)), name))
    return found


def highlight_class(year: Column, peak: Column, significant: Column) -> Column:
    """``peak`` overrides ``significant``, which overrides ``none``."""
    return (
        F.when(year == peak, F.lit("peak"))
        .when(significant, F.lit("significant"))
        .otherwise(F.lit("none"))
    )


def cell_highlights(
    df: DataFrame,
    id_cols: Sequence[str],
    cells: Sequence[tuple[int, Column]],
    extra: dict[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """One row per input row and year cell: ``*id_cols, year, value, highlight``.

    ``cells`` pairs each year with the figure it shows; the row must carry
    ``is_significant`` and ``peak_year``.  ``extra`` adds more per-cell
    columns, one expression per cell.  The reshape is a row-local explode.
    """
    extra = extra or {}
    structs = []
    for i, (y, value) in enumerate(cells):
        fields = [F.lit(int(y)).cast("int").alias("year"), value.try_cast(PARSED_TYPE).alias("value")]
        fields += [exprs[i].alias(name) for name, exprs in extra.items()]
        structs.append(F.struct(*fields))
    exploded = df.select(*id_cols, "is_significant", "peak_year", F.inline(F.array(*structs)))
    return exploded.select(
        *id_cols,
        "year",
        *extra.keys(),
        "value",
        highlight_class(F.col("year"), F.col("peak_year"), F.col("is_significant")).alias("highlight"),
    )
