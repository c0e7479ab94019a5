"""Plain SQL statements of what the report jobs compute, for checking them.

Each constant states, over views named ``invoice_lines``, ``customers``,
``saved_report_rows`` and ``period_specs`` (the stored tables as they are),
the rows one job in ``ledgerlens.plans.jobs`` returns for the standard spec:
full years 2023-2025, year-to-date 2026, cutoff day 138, threshold 2000.
They are written for DuckDB and share nothing with the Spark code, so a
disagreement points at a real mistake in one of them.  Column types are cast
to the job's output types.
"""

# Money as the jobs return it.
_M = "DECIMAL(28,2)"

# Invoice lines with the report's names and the effective date.
_LINES = """
lines AS (
  SELECT txn_line_id, customer_ref_list_id AS customer_id, txn_date, ship_date,
         invoice_line_amount AS amount, COALESCE(txn_date, ship_date) AS d
  FROM invoice_lines
)"""

# Lines that count towards the standard report.
_COUNTED = _LINES + """,
counted AS (
  SELECT *, CAST(year(d) AS INTEGER) AS y, CAST(dayofyear(d) AS INTEGER) AS doy
  FROM lines
  WHERE customer_id IS NOT NULL AND year(d) IN (2023, 2024, 2025, 2026)
)"""

_SUMS = f"""
  CAST(COALESCE(SUM(CASE WHEN y = 2023 THEN amount ELSE 0 END), 0) AS {_M}) AS full_2023,
  CAST(COALESCE(SUM(CASE WHEN y = 2024 THEN amount ELSE 0 END), 0) AS {_M}) AS full_2024,
  CAST(COALESCE(SUM(CASE WHEN y = 2025 THEN amount ELSE 0 END), 0) AS {_M}) AS full_2025,
  CAST(COALESCE(SUM(CASE WHEN y = 2023 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2023,
  CAST(COALESCE(SUM(CASE WHEN y = 2024 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2024,
  CAST(COALESCE(SUM(CASE WHEN y = 2025 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2025,
  CAST(COALESCE(SUM(CASE WHEN y = 2026 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2026"""

_CONTACTS = """
contacts AS (
  SELECT list_id AS customer_id, name AS customer_name,
         concat_ws(' ', first_name, last_name) AS contact_name,
         email, phone AS phone_number,
         concat_ws(', ', bill_address_addr1, bill_address_addr2, bill_address_city,
                   bill_address_state, bill_address_postal_code) AS billing_address
  FROM customers
)"""

# The numeric customer report.
_REPORT = _COUNTED + f""",
sales AS (
  SELECT customer_id, {_SUMS},
         CAST(SUM(amount) AS {_M}) AS total_sales
  FROM counted GROUP BY customer_id
),""" + _CONTACTS + """,
report AS (
  SELECT s.customer_id, c.customer_name, s.full_2023, s.full_2024, s.full_2025,
         s.ytd_2023, s.ytd_2024, s.ytd_2025, s.ytd_2026, s.total_sales,
         c.contact_name, c.email, c.phone_number, c.billing_address
  FROM sales s JOIN contacts c ON s.customer_id = c.customer_id
  WHERE s.total_sales > 0
)"""


def _label(x: str) -> str:
    """Whole units, ties to even, thousands separators, '-0' for small negatives."""
    return (
        f"(CASE WHEN {x} < 0 AND round_even({x}, 0) = 0 THEN '-0' "
        f"ELSE format('{{:,.0f}}', CAST(round_even({x}, 0) AS DOUBLE)) END)"
    )


def _currency(x: str) -> str:
    return f"('$' || format('{{:,.2f}}', CAST({x} AS DOUBLE)))"


def _parsed(label: str) -> str:
    """A label's leading figure: before the first '/', without '$' and ',', trimmed."""
    core = (
        f"regexp_replace(replace(replace(split_part({label}, '/', 1), '$', ''), ',', ''), "
        f"'^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    )
    return f"(CASE WHEN regexp_full_match({core}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({core} AS {_M}) END)"


_SHOWN = f"""
  [CAST(round_even(full_2023, 0) AS {_M}), CAST(round_even(full_2024, 0) AS {_M}),
   CAST(round_even(full_2025, 0) AS {_M}), CAST(round_even(ytd_2026, 0) AS {_M})]"""

_DISPLAY_COLUMNS = f"""
  customer_id, customer_name, '' AS spacer_1,
  {_label('full_2023')} || ' / ' || {_label('ytd_2023')} AS label_2023,
  {_label('full_2024')} || ' / ' || {_label('ytd_2024')} AS label_2024,
  {_label('full_2025')} || ' / ' || {_label('ytd_2025')} AS label_2025,
  {_label('ytd_2026')} AS label_2026,
  '' AS spacer_2, contact_name, email, phone_number, billing_address"""

_HIGHLIGHTED = _REPORT + f""",
shown AS (SELECT *, {_SHOWN} AS vals FROM report),
highlighted AS (
  SELECT {_DISPLAY_COLUMNS},
         COALESCE(list_max(vals) > 2000, false) AS is_significant,
         CAST([2023, 2024, 2025, 2026][list_position(vals, list_max(vals))] AS INTEGER) AS peak_year,
         vals
  FROM shown
)"""

_SUMMARY = _COUNTED + f""",
wide AS (SELECT {_SUMS} FROM counted),
summary AS (
  SELECT * FROM (
    SELECT 2023 AS year, full_2023 AS full_total, ytd_2023 AS ytd_total FROM wide UNION ALL
    SELECT 2024, full_2024, ytd_2024 FROM wide UNION ALL
    SELECT 2025, full_2025, ytd_2025 FROM wide UNION ALL
    SELECT 2026, CAST(NULL AS {_M}), ytd_2026 FROM wide)
)"""

_SUMMARY_SELECT = f"""
SELECT CAST(year AS INTEGER) AS year, full_total, ytd_total,
       CASE WHEN full_total IS NULL THEN year || ': ' || {_currency('ytd_total')}
            ELSE year || ': ' || {_currency('full_total')} || ' / ' || {_currency('ytd_total')} END AS line
FROM summary"""

SCAN_INVOICE_LINES_SQL = """
SELECT customer_ref_list_id AS customer_id, txn_date, ship_date, invoice_line_amount AS amount
FROM invoice_lines"""

SCAN_CUSTOMERS_SQL = """
SELECT list_id AS customer_id, name, first_name, last_name, email, phone,
       bill_address_addr1 AS addr1, bill_address_addr2 AS addr2, bill_address_city AS city,
       bill_address_state AS state, bill_address_postal_code AS postal_code
FROM customers"""

FILTER_KNOWN_CUSTOMER_SQL = "WITH" + _LINES + """
SELECT customer_id, txn_date, ship_date, amount FROM lines WHERE customer_id IS NOT NULL"""

FILTER_YEARS_SQL = "WITH" + _LINES + """
SELECT customer_id, txn_date, ship_date, amount FROM lines WHERE year(d) IN (2023, 2024, 2025, 2026)"""

EFFECTIVE_DATES_SQL = "WITH" + _LINES + """
SELECT txn_line_id, d AS effective_date, CAST(year(d) AS INTEGER) AS year,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM lines"""

LINE_PERIOD_CONTRIBUTIONS_SQL = "WITH" + _COUNTED + """
SELECT txn_line_id, customer_id, y AS year, doy <= 138 AS in_ytd,
       CAST(CASE WHEN y IN (2023, 2024, 2025) THEN amount ELSE 0 END AS DECIMAL(18,2)) AS full_amount,
       CAST(CASE WHEN doy <= 138 THEN amount ELSE 0 END AS DECIMAL(18,2)) AS ytd_amount
FROM counted"""

CUSTOMER_SALES_TOTALS_SQL = "WITH" + _COUNTED + f"""
SELECT customer_id, CAST(SUM(amount) AS {_M}) AS total_sales FROM counted GROUP BY customer_id"""

PIVOT_FULL_YEAR_SQL = "WITH" + _COUNTED + f"""
SELECT customer_id,
  CAST(COALESCE(SUM(CASE WHEN y = 2023 THEN amount ELSE 0 END), 0) AS {_M}) AS full_2023,
  CAST(COALESCE(SUM(CASE WHEN y = 2024 THEN amount ELSE 0 END), 0) AS {_M}) AS full_2024,
  CAST(COALESCE(SUM(CASE WHEN y = 2025 THEN amount ELSE 0 END), 0) AS {_M}) AS full_2025
FROM counted GROUP BY customer_id"""

PIVOT_YTD_SQL = "WITH" + _COUNTED + f"""
SELECT customer_id,
  CAST(COALESCE(SUM(CASE WHEN y = 2023 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2023,
  CAST(COALESCE(SUM(CASE WHEN y = 2024 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2024,
  CAST(COALESCE(SUM(CASE WHEN y = 2025 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2025,
  CAST(COALESCE(SUM(CASE WHEN y = 2026 AND doy <= 138 THEN amount ELSE 0 END), 0) AS {_M}) AS ytd_2026
FROM counted GROUP BY customer_id"""

FILTER_POSITIVE_TOTAL_SQL = "WITH" + _COUNTED + f"""
SELECT customer_id, CAST(SUM(amount) AS {_M}) AS total_sales FROM counted GROUP BY customer_id
HAVING SUM(amount) > 0"""

EXCLUDED_CUSTOMERS_SQL = "WITH" + _COUNTED + f"""
SELECT customer_id, CAST(SUM(amount) AS {_M}) AS total_sales,
       customer_id IN (SELECT list_id FROM customers WHERE list_id IS NOT NULL) AS known
FROM counted GROUP BY customer_id
HAVING SUM(amount) IS NULL OR SUM(amount) <= 0"""

JOIN_CUSTOMERS_SQL = "WITH" + _COUNTED + f""",
positive AS (
  SELECT customer_id, CAST(SUM(amount) AS {_M}) AS total_sales FROM counted GROUP BY customer_id
  HAVING SUM(amount) > 0
)
SELECT p.customer_id, p.total_sales, c.name AS customer_name
FROM positive p JOIN customers c ON p.customer_id = c.list_id"""

CUSTOMER_YEAR_SALES_SQL = "WITH" + _COUNTED + f""",
wide AS (SELECT customer_id, {_SUMS} FROM counted GROUP BY customer_id)
SELECT customer_id, 2023 AS year, full_2023 AS full_amount, ytd_2023 AS ytd_amount FROM wide UNION ALL
SELECT customer_id, 2024, full_2024, ytd_2024 FROM wide UNION ALL
SELECT customer_id, 2025, full_2025, ytd_2025 FROM wide UNION ALL
SELECT customer_id, 2026, CAST(NULL AS {_M}), ytd_2026 FROM wide"""

TOTAL_FULL_YEAR_SQL = "WITH" + _SUMMARY + """
SELECT CAST(year AS INTEGER) AS year, full_total FROM summary WHERE year IN (2023, 2024, 2025)"""

TOTAL_YTD_SQL = "WITH" + _SUMMARY + """
SELECT CAST(year AS INTEGER) AS year, ytd_total FROM summary"""

CUSTOMER_CONTACTS_SQL = "WITH" + _CONTACTS + """
SELECT * FROM contacts"""

SALES_BY_YEAR_SQL = "WITH" + _REPORT + """
SELECT * FROM report"""

SALES_DISPLAY_SQL = "WITH" + _REPORT + f"""
SELECT {_DISPLAY_COLUMNS} FROM report"""

SALES_HIGHLIGHTED_SQL = "WITH" + _HIGHLIGHTED + """
SELECT * EXCLUDE (vals) FROM highlighted"""

CELL_HIGHLIGHTS_SQL = "WITH" + _HIGHLIGHTED + f""",
cells AS (
  SELECT customer_id, is_significant, peak_year,
         unnest([2023, 2024, 2025, 2026]) AS year, unnest(vals) AS value
  FROM highlighted
)
SELECT customer_id, CAST(year AS INTEGER) AS year, CAST(value AS {_M}) AS value,
       CASE WHEN year = peak_year THEN 'peak' WHEN is_significant THEN 'significant' ELSE 'none' END AS highlight
FROM cells"""

YEARLY_SUMMARY_SQL = "WITH" + _SUMMARY + _SUMMARY_SELECT

SORT_BY_NAME_SQL = "WITH" + _REPORT + """
SELECT CAST(row_number() OVER (ORDER BY lower(customer_name) ASC NULLS FIRST, customer_id ASC) AS BIGINT)
         AS position,
       customer_id, customer_name
FROM report"""

REPORT_METRICS_SQL = "WITH" + _HIGHLIGHTED + f"""
SELECT (SELECT COUNT(*) FROM report) AS report_rows,
       (SELECT CAST(COALESCE(SUM(total_sales), 0) AS {_M}) FROM report) AS total_sales_sum,
       (SELECT COUNT(*) FROM highlighted WHERE is_significant) AS significant_rows"""

SIGNIFICANT_CUSTOMERS_SQL = "WITH" + _HIGHLIGHTED + """
SELECT customer_id, customer_name, peak_year FROM highlighted WHERE is_significant"""

PEAK_YEAR_DISTRIBUTION_SQL = "WITH" + _HIGHLIGHTED + """,
years AS (SELECT unnest([2023, 2024, 2025, 2026]) AS peak_year)
SELECT CAST(y.peak_year AS INTEGER) AS peak_year, CAST(COUNT(h.peak_year) AS BIGINT) AS customers
FROM years y LEFT JOIN highlighted h ON h.peak_year = y.peak_year
GROUP BY y.peak_year"""

SUMMARY_DETAIL_RECONCILIATION_SQL = "WITH" + _REPORT + f""",
wide AS (SELECT {_SUMS} FROM counted),
summary AS (
  SELECT 2023 AS year, full_2023 AS sf, ytd_2023 AS sy FROM wide UNION ALL
  SELECT 2024, full_2024, ytd_2024 FROM wide UNION ALL
  SELECT 2025, full_2025, ytd_2025 FROM wide UNION ALL
  SELECT 2026, CAST(NULL AS {_M}), ytd_2026 FROM wide
),
dsum AS (
  SELECT CAST(COALESCE(SUM(full_2023), 0) AS {_M}) AS f3, CAST(COALESCE(SUM(full_2024), 0) AS {_M}) AS f4,
         CAST(COALESCE(SUM(full_2025), 0) AS {_M}) AS f5, CAST(COALESCE(SUM(ytd_2023), 0) AS {_M}) AS y3,
         CAST(COALESCE(SUM(ytd_2024), 0) AS {_M}) AS y4, CAST(COALESCE(SUM(ytd_2025), 0) AS {_M}) AS y5,
         CAST(COALESCE(SUM(ytd_2026), 0) AS {_M}) AS y6
  FROM report
),
detail AS (
  SELECT 2023 AS year, f3 AS df, y3 AS dy FROM dsum UNION ALL
  SELECT 2024, f4, y4 FROM dsum UNION ALL
  SELECT 2025, f5, y5 FROM dsum UNION ALL
  SELECT 2026, CAST(NULL AS {_M}), y6 FROM dsum
)
SELECT CAST(s.year AS INTEGER) AS year, s.sf AS summary_full, d.df AS detail_full,
       CAST(s.sf - d.df AS {_M}) AS diff_full, s.sy AS summary_ytd, d.dy AS detail_ytd,
       CAST(s.sy - d.dy AS {_M}) AS diff_ytd
FROM summary s JOIN detail d ON s.year = d.year"""

DISPLAY_PARSE_CHECK_SQL = "WITH" + _REPORT + f""",
labelled AS (SELECT customer_id, {_SHOWN} AS vals,
    [{_label('full_2023')}, {_label('full_2024')}, {_label('full_2025')}, {_label('ytd_2026')}] AS labels
  FROM report),
cells AS (SELECT customer_id, unnest([2023, 2024, 2025, 2026]) AS year, unnest(vals) AS shown,
                 unnest(labels) AS label FROM labelled)
SELECT customer_id, CAST(year AS INTEGER) AS year, CAST(shown AS {_M}) AS shown,
       {_parsed('label')} AS parsed, COALESCE({_parsed('label')} = shown, false) AS agree
FROM cells"""

UNMATCHED_CUSTOMER_LINES_SQL = f"""
SELECT customer_ref_list_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(invoice_line_amount) AS {_M}) AS amount_sum
FROM invoice_lines
WHERE customer_ref_list_id IS NOT NULL
  AND customer_ref_list_id NOT IN (SELECT list_id FROM customers WHERE list_id IS NOT NULL)
GROUP BY customer_ref_list_id"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT list_id, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers c2 WHERE c2.list_id = c.list_id)) AS BIGINT)
         AS versions
FROM customers c
GROUP BY list_id HAVING COUNT(*) >= 2"""

UNCOUNTED_LINES_QUARANTINE_SQL = "WITH" + _LINES + """,
reasons AS (
  SELECT txn_line_id,
         CASE WHEN customer_id IS NULL THEN 'no_customer'
              WHEN d IS NULL THEN 'no_date'
              WHEN year(d) NOT IN (2023, 2024, 2025, 2026) THEN 'other_year'
              WHEN amount IS NULL THEN 'no_amount' END AS reason
  FROM lines
)
SELECT txn_line_id, reason FROM reasons WHERE reason IS NOT NULL"""

_SAVED_VALUES = f"""
saved AS (
  SELECT *, [{_parsed('label_2023')}, {_parsed('label_2024')}, {_parsed('label_2025')},
             {_parsed('label_2026')}] AS vals
  FROM saved_report_rows
),
scored AS (
  SELECT *, COALESCE(list_max(vals) > 2000, false) AS is_significant,
         CAST([2023, 2024, 2025, 2026][list_position(vals, list_max(vals))] AS INTEGER) AS peak_year
  FROM saved
)"""

SAVED_REPORT_SCORING_SQL = "WITH" + _SAVED_VALUES + """
SELECT report_id, row_no, is_significant, peak_year FROM scored"""

SAVED_REPORT_CELLS_SQL = "WITH" + _SAVED_VALUES + """,
cells AS (
  SELECT report_id, row_no, is_significant, peak_year, unnest([2023, 2024, 2025, 2026]) AS year,
         unnest([label_2023, label_2024, label_2025, label_2026]) AS label, unnest(vals) AS value
  FROM scored
)
SELECT report_id, row_no, CAST(year AS INTEGER) AS year, label, value,
       CASE WHEN year = peak_year THEN 'peak' WHEN is_significant THEN 'significant' ELSE 'none' END AS highlight
FROM cells"""

SAVED_LABEL_PARSE_FAILURES_SQL = "WITH" + _SAVED_VALUES + """,
cells AS (
  SELECT report_id, row_no, unnest([2023, 2024, 2025, 2026]) AS year,
         unnest([label_2023, label_2024, label_2025, label_2026]) AS label, unnest(vals) AS value
  FROM saved
)
SELECT report_id, row_no, CAST(year AS INTEGER) AS year, label FROM cells WHERE value IS NULL"""

SOURCE_SAVED_REPORT_SQL = """
SELECT report_id, row_no, customer_name, label_2023, label_2024, label_2025, label_2026,
       contact_name, email, phone_number, billing_address
FROM saved_report_rows"""

_SPECS = """
specs AS (
  SELECT spec_id, COALESCE(full_years, []) AS f, COALESCE(ytd_only_years, []) AS yl, as_of, threshold,
    CASE WHEN as_of IS NULL OR threshold IS NULL
              OR list_contains(list_transform(COALESCE(full_years, []) || COALESCE(ytd_only_years, []),
                                              lambda x: x IS NULL), true) THEN 'missing_value'
         WHEN len(COALESCE(full_years, [])) + len(COALESCE(ytd_only_years, [])) = 0 THEN 'no_years'
         WHEN len(list_distinct(COALESCE(full_years, []))) < len(COALESCE(full_years, []))
              OR len(list_distinct(COALESCE(ytd_only_years, []))) < len(COALESCE(ytd_only_years, []))
              THEN 'repeated_year'
         WHEN len(list_intersect(COALESCE(full_years, []), COALESCE(ytd_only_years, []))) > 0 THEN 'overlap'
    END AS reason,
    CAST(dayofyear(as_of) AS INTEGER) AS cutoff
  FROM period_specs
),
valid AS (SELECT * FROM specs WHERE reason IS NULL),
spec_years AS (
  SELECT spec_id, cutoff, threshold, pos, year, pos <= len(f) AS is_full
  FROM (SELECT spec_id, cutoff, threshold, f, unnest(generate_series(1, len(f || yl))) AS pos,
               unnest(f || yl) AS year FROM valid)
)"""

PERIOD_SPEC_VALIDATION_SQL = "WITH" + _SPECS + """
SELECT spec_id, reason IS NULL AS valid, reason, cutoff FROM specs"""

REPORT_SCHEMA_FOR_SPEC_SQL = "WITH" + _SPECS + """,
names AS (
  SELECT spec_id, ['customer_id', 'customer_name']
           || list_transform(f, lambda y: 'full_' || y)
           || list_transform(f || yl, lambda y: 'ytd_' || y)
           || ['total_sales', 'contact_name', 'email', 'phone_number', 'billing_address'] AS cols
  FROM valid
)
SELECT spec_id, CAST(unnest(generate_series(1, len(cols))) AS INTEGER) AS position,
       unnest(cols) AS column_name
FROM names"""

_SPEC_LINES = _SPECS + ",\n" + _LINES.strip() + f""",
spec_lines AS (
  SELECT s.spec_id, s.pos, s.year, s.is_full, l.customer_id, l.amount,
         CASE WHEN dayofyear(l.d) <= s.cutoff THEN l.amount ELSE 0 END AS ytd_part
  FROM lines l JOIN spec_years s ON year(l.d) = s.year
  WHERE l.customer_id IS NOT NULL
)"""

SUMMARY_FOR_EACH_SPEC_SQL = "WITH" + _SPEC_LINES + f""",
totals AS (
  SELECT s.spec_id, s.year, s.is_full,
         CAST(COALESCE((SELECT SUM(amount) FROM spec_lines x WHERE x.spec_id = s.spec_id AND x.pos = s.pos), 0)
              AS {_M}) AS full_sum,
         CAST(COALESCE((SELECT SUM(ytd_part) FROM spec_lines x WHERE x.spec_id = s.spec_id AND x.pos = s.pos), 0)
              AS {_M}) AS ytd_total
  FROM spec_years s
),
summary AS (SELECT spec_id, year, CASE WHEN is_full THEN full_sum END AS full_total, ytd_total FROM totals)
SELECT spec_id, CAST(year AS INTEGER) AS year, full_total, ytd_total,
       CASE WHEN full_total IS NULL THEN year || ': ' || {_currency('ytd_total')}
            ELSE year || ': ' || {_currency('full_total')} || ' / ' || {_currency('ytd_total')} END AS line
FROM summary"""

_SPEC_REPORT = _SPEC_LINES + f""",
kept AS (
  SELECT spec_id, customer_id, CAST(SUM(amount) AS {_M}) AS total_sales
  FROM spec_lines GROUP BY spec_id, customer_id HAVING SUM(amount) > 0
),
cells AS (
  SELECT k.spec_id, k.customer_id, k.total_sales, s.pos, s.year, s.is_full, s.threshold,
    CAST(COALESCE((SELECT SUM(amount) FROM spec_lines x
                   WHERE x.spec_id = k.spec_id AND x.customer_id = k.customer_id AND x.pos = s.pos), 0) AS {_M})
      AS full_sum,
    CAST(COALESCE((SELECT SUM(ytd_part) FROM spec_lines x
                   WHERE x.spec_id = k.spec_id AND x.customer_id = k.customer_id AND x.pos = s.pos), 0) AS {_M})
      AS ytd_amount
  FROM kept k JOIN spec_years s ON k.spec_id = s.spec_id
),
numbered AS (SELECT list_id, name, row_number() OVER () AS customer_row FROM customers),
rows AS (
  SELECT c.*, cu.name AS customer_name, cu.customer_row
  FROM cells c JOIN numbered cu ON c.customer_id = cu.list_id
)"""

REPORT_FOR_EACH_SPEC_SQL = "WITH" + _SPEC_REPORT + """
SELECT spec_id, customer_id, customer_name, CAST(year AS INTEGER) AS year,
       CASE WHEN is_full THEN full_sum END AS full_amount, ytd_amount, total_sales
FROM rows"""

HIGHLIGHTS_FOR_EACH_SPEC_SQL = "WITH" + _SPEC_REPORT + f""",
per_row AS (
  SELECT spec_id, customer_id, customer_row, any_value(threshold) AS threshold,
         list(CAST(round_even(CASE WHEN is_full THEN full_sum ELSE ytd_amount END, 0) AS {_M}) ORDER BY pos) AS vals,
         list(year ORDER BY pos) AS years
  FROM rows GROUP BY spec_id, customer_id, customer_row
)
SELECT spec_id, customer_id, COALESCE(list_max(vals) > threshold, false) AS is_significant,
       CAST(years[list_position(vals, list_max(vals))] AS INTEGER) AS peak_year
FROM per_row"""

HIGHLIGHTS_FROM_SAVED_LABELS_SQL = "WITH" + _HIGHLIGHTED + """
SELECT customer_id, is_significant, peak_year FROM highlighted"""

# Each stored line once, as last modified: rows equal in txn_line_id and
# time_modified are copies, so any one of the newest rows stands for the line.
LATEST_LINE_VERSIONS_SQL = """
SELECT txn_line_id, customer_ref_list_id AS customer_id, txn_date, ship_date,
       invoice_line_amount AS amount, time_modified
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY txn_line_id ORDER BY time_modified DESC) = 1"""

# The standard report with the stored invoice lines replaced by their newest versions.
SALES_BY_YEAR_LATEST_SQL = """WITH
invoice_lines AS (
  SELECT * FROM main.invoice_lines
  QUALIFY row_number() OVER (PARTITION BY txn_line_id ORDER BY time_modified DESC) = 1
),""" + _REPORT + """
SELECT * FROM report"""

CUSTOMER_NAME_CHANGES_SQL = """
WITH per_name AS (
  SELECT customer_ref_list_id AS customer_id, customer_ref_full_name AS invoice_name,
         CAST(COUNT(*) AS BIGINT) AS line_count
  FROM invoice_lines
  WHERE customer_ref_list_id IS NOT NULL AND customer_ref_full_name IS NOT NULL
  GROUP BY 1, 2
),
current AS (
  SELECT list_id, name FROM customers
  QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY time_modified DESC) = 1
)
SELECT p.customer_id, c.name AS customer_name, p.invoice_name, p.line_count,
       COALESCE(lower(regexp_replace(trim(p.invoice_name), ' {2,}', ' ', 'g'))
                = lower(regexp_replace(trim(c.name), ' {2,}', ' ', 'g')), false) AS cosmetic
FROM per_name p JOIN current c ON c.list_id = p.customer_id
WHERE p.invoice_name IS DISTINCT FROM c.name"""

# Each customer id under the name in its newest stored row.
_CURRENT_NAMES = """
current_names AS (
  SELECT list_id AS customer_id, name AS customer_name FROM customers
  QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY time_modified DESC) = 1
)"""

_FIGURES = ["full_2023", "full_2024", "full_2025", "ytd_2023", "ytd_2024", "ytd_2025", "ytd_2026", "total_sales"]

# The report over all lines against the one over lines modified up to the last run.
REPORT_CHANGES_SINCE_LAST_RUN_SQL = f"""WITH states AS (
  SELECT 'now' AS state, customer_ref_list_id AS customer_id, invoice_line_amount AS amount,
         CAST(year(COALESCE(txn_date, ship_date)) AS INTEGER) AS y, dayofyear(COALESCE(txn_date, ship_date)) AS doy
  FROM invoice_lines
  UNION ALL
  SELECT 'before', customer_ref_list_id, invoice_line_amount,
         year(COALESCE(txn_date, ship_date)), dayofyear(COALESCE(txn_date, ship_date))
  FROM invoice_lines WHERE time_modified <= TIMESTAMP '2026-05-18 17:07:46'
),
reports AS (
  SELECT state, customer_id, {_SUMS}, CAST(SUM(amount) AS {_M}) AS total_sales
  FROM states
  WHERE y BETWEEN 2023 AND 2026 AND customer_id IN (SELECT list_id FROM customers)
  GROUP BY state, customer_id HAVING SUM(amount) > 0
),""" + _CURRENT_NAMES + f""",
moved AS (
  SELECT COALESCE(n.customer_id, b.customer_id) AS customer_id,
         CASE WHEN b.customer_id IS NULL THEN 'entered' WHEN n.customer_id IS NULL THEN 'left' ELSE 'changed' END AS status,
         {', '.join(f'CAST(COALESCE(n.{c}, 0) - COALESCE(b.{c}, 0) AS {_M}) AS change_{c}' for c in _FIGURES)}
  FROM (SELECT * FROM reports WHERE state = 'now') n
  FULL JOIN (SELECT * FROM reports WHERE state = 'before') b ON n.customer_id = b.customer_id
)
SELECT customer_id, customer_name, status, {', '.join(f'change_{c}' for c in _FIGURES)}
FROM moved JOIN current_names USING (customer_id)
WHERE status <> 'changed' OR {' OR '.join(f'change_{c} <> 0' for c in _FIGURES)}"""

ROLLING_YEAR_SALES_SQL = "WITH " + _REPORT + f""",
months AS (SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS month),
sums AS (
  SELECT r.customer_id, m.month,
         CAST(COALESCE((SELECT SUM(c.amount) FROM counted c WHERE c.customer_id = r.customer_id
           AND c.d >= m.month - INTERVAL 11 MONTH AND c.d < m.month + INTERVAL 1 MONTH), 0) AS {_M}) AS twelve_month_sales
  FROM (SELECT DISTINCT customer_id FROM report) r CROSS JOIN months m
)
SELECT s.customer_id, s.month, s.twelve_month_sales,
       CAST(s.twelve_month_sales - e.twelve_month_sales AS {_M}) AS change
FROM sums s LEFT JOIN sums e ON e.customer_id = s.customer_id AND e.month = s.month - INTERVAL 1 YEAR"""

_ANY_SHOWN = "round_even({0}2023, 0) > 2000 OR round_even({0}2024, 0) > 2000 OR round_even({0}2025, 0) > 2000 OR round_even({1}2026, 0) > 2000"

SPLIT_CUSTOMER_ACCOUNTS_SQL = "WITH " + _REPORT + "," + _CURRENT_NAMES + f""",
named AS (
  SELECT s.*, customer_name, trim(regexp_replace(lower(customer_name), '[\\s\\p{{Z}}\\x0B\\x{{85}}]+', ' ', 'g')) AS same_name
  FROM sales s JOIN current_names USING (customer_id)
)
SELECT customer_id, customer_name, COUNT(*) OVER same AS accounts,
       CAST(SUM(full_2023) OVER same AS {_M}) AS combined_2023, CAST(SUM(full_2024) OVER same AS {_M}) AS combined_2024,
       CAST(SUM(full_2025) OVER same AS {_M}) AS combined_2025, CAST(SUM(ytd_2026) OVER same AS {_M}) AS combined_2026,
       COALESCE(total_sales > 0, false) AND ({_ANY_SHOWN.format('full_', 'ytd_')}) AS significant_alone,
       COALESCE(SUM(total_sales) OVER same > 0, false) AND ({_ANY_SHOWN.format('combined_', 'combined_')}) AS significant_together
FROM named WHERE same_name <> ''
WINDOW same AS (PARTITION BY same_name)
QUALIFY accounts > 1"""

YTD_CHANGE_BY_ITEM_SQL = "WITH " + _REPORT + f""",
items AS (
  SELECT customer_ref_list_id AS customer_id, item_ref_full_name AS item, invoice_line_amount AS amount,
         COALESCE(txn_date, ship_date) AS d
  FROM invoice_lines WHERE customer_ref_list_id IN (SELECT customer_id FROM report)
),
sums AS (
  SELECT customer_id, item,
         CAST(COALESCE(SUM(amount) FILTER (year(d) = 2025), 0) AS {_M}) AS ytd_2025,
         CAST(COALESCE(SUM(amount) FILTER (year(d) = 2026), 0) AS {_M}) AS ytd_2026
  FROM items WHERE year(d) IN (2025, 2026) AND dayofyear(d) <= 138 GROUP BY ALL
)
SELECT *, CAST(ytd_2026 - ytd_2025 AS {_M}) AS difference,
       rank() OVER (PARTITION BY customer_id ORDER BY ytd_2026 - ytd_2025) AS place
FROM sums"""

# How each day's newest versions of lines changed the yearly totals.
DAILY_LINE_LOAD_SQL = f"""WITH versions AS (
  SELECT txn_line_id, CAST(time_modified AS DATE) AS load_date, invoice_line_amount AS amount,
         CASE WHEN customer_ref_list_id IS NOT NULL THEN year(COALESCE(txn_date, ship_date)) END AS y
  FROM invoice_lines
  QUALIFY row_number() OVER (PARTITION BY txn_line_id, CAST(time_modified AS DATE) ORDER BY time_modified DESC) = 1
),
pairs AS (
  SELECT *, lag(load_date) OVER line AS old_date, lag(amount) OVER line AS old_amount, lag(y) OVER line AS old_y
  FROM versions WINDOW line AS (PARTITION BY txn_line_id ORDER BY load_date)
)
SELECT load_date, COUNT(*) FILTER (old_date IS NULL) AS new_lines, COUNT(old_date) AS changed_lines,
       {', '.join(f'''CAST(COALESCE(SUM(amount) FILTER (y = {y}), 0) - COALESCE(SUM(old_amount) FILTER (old_y = {y}), 0) AS {_M})
       AS change_{y}''' for y in (2023, 2024, 2025, 2026))}
FROM pairs GROUP BY load_date"""
