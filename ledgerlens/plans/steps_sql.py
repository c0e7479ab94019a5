"""Plain SQL statements of what each job in ``ledgerlens.plans.steps`` returns, for checking them.

Written for DuckDB over views named after the stored tables, sharing the
building blocks of ``expected_sql``.  Standard spec: full years 2023-2025,
YTD 2026, cutoff day 138, threshold 2000.
"""

from ledgerlens.plans.expected_sql import (
    _COUNTED,
    _LINES,
    _M,
    _REPORT,
    _SHOWN,
    _SUMMARY,
    _currency,
    _label,
    _parsed,
)

_YEARS = (2023, 2024, 2025, 2026)
_FULL = (2023, 2024, 2025)
_NUMERIC = [f"full_{y}" for y in _FULL] + [f"ytd_{y}" for y in _YEARS] + ["total_sales"]
_CONTACT = "contact_name, email, phone_number, billing_address"

PROJECT_RENAME_SQL = """
SELECT txn_line_id, customer_ref_list_id AS customer_id, txn_date, ship_date, invoice_line_amount AS amount
FROM invoice_lines"""

EFFECTIVE_DATE_SQL = "WITH" + _LINES + """
SELECT txn_line_id, d AS effective_date FROM lines"""

DATE_YEAR_SQL = "WITH" + _LINES + """
SELECT txn_line_id, CAST(year(d) AS INTEGER) AS year FROM lines"""

DATE_DAY_OF_YEAR_SQL = "WITH" + _LINES + """
SELECT txn_line_id, CAST(dayofyear(d) AS INTEGER) AS day_of_year FROM lines"""

AS_OF_CUTOFF_SQL = """
SELECT spec_id, as_of, CAST(dayofyear(as_of) AS INTEGER) AS cutoff FROM period_specs"""

PREDICATE_IN_YEAR_SQL = "WITH" + _LINES + """
SELECT txn_line_id, """ + ", ".join(f"year(d) = {y} AS in_{y}" for y in _YEARS) + """
FROM lines"""

PREDICATE_YTD_SQL = "WITH" + _LINES + """
SELECT txn_line_id, """ + ", ".join(f"(year(d) = {y} AND dayofyear(d) <= 138) AS ytd_{y}" for y in _YEARS) + """
FROM lines"""

CONDITIONAL_AMOUNT_SQL = "WITH" + _COUNTED + """
SELECT txn_line_id, customer_id, """ + ", ".join(
    [f"CAST(CASE WHEN y = {y} THEN amount ELSE 0 END AS DECIMAL(18,2)) AS full_{y}" for y in _FULL]
    + [f"CAST(CASE WHEN y = {y} AND doy <= 138 THEN amount ELSE 0 END AS DECIMAL(18,2)) AS ytd_{y}" for y in _YEARS]
) + """
FROM counted"""

_SALES_SELECT = """
SELECT customer_id, """ + ", ".join(
    [f"CAST(COALESCE(SUM(CASE WHEN y = {y} THEN amount ELSE 0 END), 0) AS {_M}) AS full_{y}" for y in _FULL]
    + [f"CAST(COALESCE(SUM(CASE WHEN y = {y} AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_{y}"
       for y in _YEARS]
) + f""", CAST(SUM(amount) AS {_M}) AS total_sales
FROM counted GROUP BY customer_id"""

CUSTOMER_SALES_CTE_SQL = "WITH" + _COUNTED + _SALES_SELECT

SUM_BY_CUSTOMER_SQL = "WITH" + _COUNTED + f"""
SELECT customer_id, CAST(SUM(amount) AS {_M}) AS total_sales FROM counted GROUP BY customer_id"""

REPORT_ROW_COUNT_SQL = "WITH" + _REPORT + """
SELECT COUNT(*) AS report_rows FROM report"""

CONTACT_NAME_SQL = """
SELECT list_id AS customer_id, concat_ws(' ', first_name, last_name) AS contact_name FROM customers"""

BILLING_ADDRESS_SQL = """
SELECT list_id AS customer_id,
       concat_ws(', ', bill_address_addr1, bill_address_addr2, bill_address_city, bill_address_state,
                 bill_address_postal_code) AS billing_address
FROM customers"""

FORMAT_AMOUNT_SQL = "WITH" + _REPORT + "\n" + "\nUNION ALL\n".join(
    f"SELECT customer_id, '{c}' AS column_name, {c} AS value, {_label(c)} AS text FROM report" for c in _NUMERIC
)

FORMAT_FULL_YTD_SQL = "WITH" + _REPORT + "\n" + "\nUNION ALL\n".join(
    f"SELECT customer_id, {y} AS year, {_label(f'full_{y}')} || ' / ' || {_label(f'ytd_{y}')} AS label FROM report"
    for y in _FULL
)

FORMAT_CURRENCY_SQL = "WITH" + _SUMMARY + f"""
SELECT CAST(year AS INTEGER) AS year, {_currency('full_total')} AS full_text, {_currency('ytd_total')} AS ytd_text
FROM summary"""

_LABELS = ", ".join(f"{_label(f'full_{y}')} || ' / ' || {_label(f'ytd_{y}')} AS label_{y}" for y in _FULL)

LABEL_FULL_YEARS_SQL = "WITH" + _REPORT + f"""
SELECT *, {_LABELS} FROM report"""

LABEL_YTD_YEARS_SQL = "WITH" + _REPORT + f"""
SELECT *, {_label('ytd_2026')} AS label_2026 FROM report"""

DROP_COLUMNS_SQL = "WITH" + _REPORT + f"""
SELECT customer_id, customer_name, {_CONTACT}, {_LABELS}, {_label('ytd_2026')} AS label_2026 FROM report"""

CONSTANT_COLUMNS_SQL = "WITH" + _REPORT + f"""
SELECT customer_id, customer_name, {_CONTACT}, {_LABELS}, {_label('ytd_2026')} AS label_2026,
       '' AS spacer_1, '' AS spacer_2
FROM report"""

REORDER_COLUMNS_SQL = "WITH" + _REPORT + f"""
SELECT customer_id, customer_name, '' AS spacer_1, {_LABELS}, {_label('ytd_2026')} AS label_2026,
       '' AS spacer_2, {_CONTACT}
FROM report"""

FLAG_SIGNIFICANT_SQL = "WITH" + _REPORT + f""",
shown AS (SELECT *, {_SHOWN} AS vals FROM report)
SELECT customer_id, COALESCE(list_max(vals) > 2000, false) AS is_significant FROM shown"""

PEAK_YEAR_SQL = "WITH" + _REPORT + f""",
shown AS (SELECT *, {_SHOWN} AS vals FROM report)
SELECT customer_id, CAST([2023, 2024, 2025, 2026][list_position(vals, list_max(vals))] AS INTEGER) AS peak_year
FROM shown"""

SELECT_YEAR_COLUMNS_SQL = """
SELECT report_id, row_no, label_2023, label_2024, label_2025, label_2026 FROM saved_report_rows"""

PARSE_LEADING_AMOUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT report_id, row_no, {y} AS year, label_{y} AS label, {_parsed(f'label_{y}')} AS value "
    "FROM saved_report_rows"
    for y in _YEARS
)
