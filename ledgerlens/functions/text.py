"""Text expressions: contact fields, display labels and reading labels back.

Display rounding is half-to-even on the exact decimal value, the way the
saved report shows figures: 2000.50 shows as ``2,000`` and 2000.51 as
``2,001``.  A negative figure keeps its sign even when it rounds to zero
(``-0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSED_TYPE = "decimal(28,2)"
# A figure as written, before it is rounded to be returned.
EXACT_TYPE = "decimal(38,8)"

# Surrounding white space removed from a label before it is read as a number:
# ASCII white space plus every Unicode space separator (no-break spaces too).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# What is left must be an optional sign, digits, and an optional decimal part.
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The contact name and one-line address over the canonical customer columns,
# as SQL text for projections built in one call.
CONTACT_NAME_SQL = "concat_ws(' ', first_name, last_name)"
BILLING_ADDRESS_SQL = "concat_ws(', ', addr1, addr2, city, state, postal_code)"


def contact_name(first="first_name", last="last_name") -> Column:
    """First and last name joined by one space; NULL parts skipped, empty parts kept."""
    return F.concat_ws(" ", _col(first), _col(last))


def billing_address(addr1="addr1", addr2="addr2", city="city", state="state", postal_code="postal_code") -> Column:
    """The five address parts joined by ', '; NULL parts skipped, empty parts kept."""
    return F.concat_ws(", ", *(_col(c) for c in (addr1, addr2, city, state, postal_code)))


def format_amount(x) -> Column:
    """Whole units, half-to-even, with thousands separators: ``1,235``, ``-0``."""
    return F.format_number(_col(x), 0)


def format_full_ytd(full, ytd) -> Column:
    """Both figures of a full year in one label: ``2,500 / 1,000``."""
    return F.concat(format_amount(full), F.lit(" / "), format_amount(ytd))


def format_currency(x) -> Column:
    """Dollar sign, separators and two decimals; the minus follows the sign: ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(_col(x), 2))


def display_round(x) -> Column:
    """The figure a label shows: rounded to whole units, ties to even."""
    return F.bround(_col(x), 0).cast(PARSED_TYPE)


def label_core(label) -> Column:
    """The part of a label that carries its leading figure: text before the
    first '/', with every '$' and ',' removed and surrounding white space trimmed."""
    head = F.substring_index(_col(label), "/", 1)
    return F.regexp_replace(F.translate(head, "$,", ""), _EDGE_SPACE, "")


def parse_leading_amount(label) -> Column:
    """Read the leading figure of a label as a decimal; NULL when it is not a plain number.

    ``'2,001 / 5'`` reads 2001, ``'$1,234.50'`` reads 1234.50, ``'-0'`` reads 0;
    ``'n/a'``, ``'nan'``, ``'inf'``, dashes, words and empty text read NULL.
    """
    core = label_core(label)
    return F.when(core.rlike(_PLAIN_NUMBER), core.try_cast(EXACT_TYPE))
