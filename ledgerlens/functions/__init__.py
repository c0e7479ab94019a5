"""Column expressions used by the report: dates, periods, labels and parsing."""

from ledgerlens.functions.dates import (
    as_of_cutoff,
    conditional_amount,
    date_day_of_year,
    date_year,
    effective_date,
    predicate_in_year,
    predicate_ytd,
    pushable_year_range,
)
from ledgerlens.functions.text import (
    billing_address,
    contact_name,
    display_round,
    format_amount,
    format_currency,
    format_full_ytd,
    label_core,
    parse_leading_amount,
)

__all__ = [
    "as_of_cutoff",
    "billing_address",
    "conditional_amount",
    "contact_name",
    "date_day_of_year",
    "date_year",
    "display_round",
    "effective_date",
    "format_amount",
    "format_currency",
    "format_full_ytd",
    "label_core",
    "parse_leading_amount",
    "predicate_in_year",
    "predicate_ytd",
    "pushable_year_range",
]
