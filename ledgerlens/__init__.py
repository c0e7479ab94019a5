"""ledgerlens: yearly customer sales reports as Spark DataFrame jobs.

From a table of invoice lines and a table of customers, the library computes
each customer's full-year and year-to-date purchases for chosen years,
attaches contact details, totals each year company-wide, flags significant
customers and their best year, and writes the results as tables.

Everything is expressed with ``pyspark.sql`` DataFrame operations and
built-in functions, so Catalyst plans it and the work runs on executors.
"""

from ledgerlens.spec import DEFAULT_SPEC, PeriodSpec, spec_problem

__all__ = ["DEFAULT_SPEC", "PeriodSpec", "spec_problem"]
