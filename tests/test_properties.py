"""Random small invoice sets: the Spark report equals a plain-Python computation of it.

Rows are generated by hypothesis, with NULL ids, dates and amounts, repeats,
negative amounts, leap days and years outside the spec.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import fixtures as fx
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens import PeriodSpec
from ledgerlens.plans import report

SPEC = PeriodSpec((2023, 2024), (2025,), date(2024, 2, 29), Decimal("50"))

ids = st.sampled_from(["a", "b", "c", "A", None])
days = st.one_of(st.none(), st.integers(0, 5 * 366).map(lambda n: date(2022, 1, 1) + timedelta(days=n)))
amounts = st.one_of(st.none(), st.integers(-20000, 20000).map(lambda c: Decimal(c).scaleb(-2)))
line = st.tuples(ids, days, days, amounts)

CUSTOMERS = [
    ("a", "Alpha", "A", None, None, None, None, None, None, None, None),
    ("a", "alpha", None, "Z", None, None, None, None, None, None, None),
    ("b", None, None, None, None, None, "", None, None, None, None),
    ("A", "Upper", None, None, None, None, None, None, None, None, None),
]


def brute_force(rows):
    sums = defaultdict(lambda: defaultdict(Decimal))
    totals, seen = {}, set()
    for cid, txn, ship, amount in rows:
        d = txn or ship
        if cid is None or d is None or d.year not in SPEC.all_years:
            continue
        seen.add(cid)
        if amount is None:
            continue
        totals[cid] = totals.get(cid, Decimal(0)) + amount
        if d.year in SPEC.full_years:
            sums[cid][f"full_{d.year}"] += amount
        if d.timetuple().tm_yday <= SPEC.cutoff:
            sums[cid][f"ytd_{d.year}"] += amount
    out = Counter()
    for cust in CUSTOMERS:
        cid = cust[0]
        if cid in seen and totals.get(cid) is not None and totals[cid] > 0:
            shown = [sums[cid][c].quantize(Decimal(1), ROUND_HALF_EVEN) for c in SPEC.shown_columns]
            best = max(shown)
            out[(cid, cust[1], *[sums[cid][c] for c in SPEC.report_columns()[2:-5]], totals[cid],
                 best > SPEC.threshold, SPEC.all_years[shown.index(best)])] += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, max_size=40))
def test_report_equals_brute_force(spark, rows):
    lines = fx.lines_df(spark, rows, partitions=3)
    numeric = report.sales_by_year(lines, fx.customers_df(spark, CUSTOMERS), SPEC)
    flagged = report.with_highlight_columns(numeric, SPEC)
    value_cols = SPEC.report_columns()[:-4] + ["is_significant", "peak_year"]
    got = Counter(tuple(r) for r in flagged.select(*value_cols).collect())
    assert got == brute_force(rows)
