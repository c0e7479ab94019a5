"""Report period parameters.

A report compares a customer's purchases across calendar years.  Some years
are shown twice -- as a full-year sum and as a year-to-date (YTD) sum -- and
some only as YTD.  Every YTD figure is cut at the same ordinal day: the day of
year of the run date (``as_of``).  A year whose shown figure is above
``threshold`` marks the customer as significant.

The spec is plain Python data: every output column name is known from it
before any data is read, so the report schema never depends on the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


def spec_problem(full_years, ytd_only_years, as_of, threshold) -> str | None:
    """The first reason a parameter set would make a malformed report, or None.

    The reasons, in the order they are tested, are the same ones the stored-spec
    validation query reports: ``missing_value``, ``no_years``,
    ``repeated_year`` and ``overlap``.
    """
    full = list(full_years or [])
    ytd = list(ytd_only_years or [])
    if as_of is None or threshold is None or any(y is None for y in full + ytd):
        return "missing_value"
    if not full and not ytd:
        return "no_years"
    if len(set(full)) < len(full) or len(set(ytd)) < len(ytd):
        return "repeated_year"
    if set(full) & set(ytd):
        return "overlap"
    return None


@dataclass(frozen=True)
class PeriodSpec:
    """Which years a report shows, where YTD is cut, and what is significant.

    ``full_years`` are shown as full year and YTD, ``ytd_only_years`` as YTD
    only; both keep the caller's display order.  Invalid lists raise
    ``ValueError`` at construction, before any job is planned.
    """

    full_years: tuple[int, ...]
    ytd_only_years: tuple[int, ...]
    as_of: date
    threshold: Decimal = field(default=Decimal("2000"))

    def __post_init__(self):
        problem = spec_problem(self.full_years, self.ytd_only_years, self.as_of, self.threshold)
        if problem is not None:
            raise ValueError(f"invalid period spec ({problem}): {self!r}")
        object.__setattr__(self, "full_years", tuple(int(y) for y in self.full_years))
        object.__setattr__(self, "ytd_only_years", tuple(int(y) for y in self.ytd_only_years))
        object.__setattr__(self, "threshold", Decimal(str(self.threshold)))

    @classmethod
    def as_of_today(cls, full_years, ytd_only_years, threshold=Decimal("2000")) -> PeriodSpec:
        """A spec cut at today's day of year, as an unattended daily run uses."""
        return cls(tuple(full_years), tuple(ytd_only_years), date.today(), threshold)

    @property
    def all_years(self) -> tuple[int, ...]:
        """Full years followed by YTD-only years: the order of YTD columns."""
        return self.full_years + self.ytd_only_years

    @property
    def cutoff(self) -> int:
        """Ordinal day (1-366) of ``as_of``; YTD keeps days up to and including it."""
        return self.as_of.timetuple().tm_yday

    @property
    def shown_columns(self) -> list[str]:
        """Numeric column behind each displayed year, in display order."""
        return [f"full_{y}" for y in self.full_years] + [f"ytd_{y}" for y in self.ytd_only_years]

    def report_columns(self) -> list[str]:
        """Ordered columns of the numeric customer report for this spec."""
        return (
            ["customer_id", "customer_name"]
            + [f"full_{y}" for y in self.full_years]
            + [f"ytd_{y}" for y in self.all_years]
            + ["total_sales", "contact_name", "email", "phone_number", "billing_address"]
        )

    def display_columns(self) -> list[str]:
        """Ordered columns of the labelled report, as it is saved."""
        return (
            ["customer_id", "customer_name", "spacer_1"]
            + [f"label_{y}" for y in self.all_years]
            + ["spacer_2", "contact_name", "email", "phone_number", "billing_address"]
        )


# The standard report: three complete years, the current year to date,
# cut at 18 May (day 138), and a significance threshold of 2000.
DEFAULT_SPEC = PeriodSpec((2023, 2024, 2025), (2026,), date(2026, 5, 18), Decimal("2000"))
