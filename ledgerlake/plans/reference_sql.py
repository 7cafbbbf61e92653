"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states.

Each statement reads the landed tables registered as views under their own
names and returns the same columns as the query of the same name.  Tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from ledgerlake.operators.layouts import LAYOUTS

# Devanagari digits and their ASCII counterparts, for translate().
_DIGITS = "translate({x}, '०१२३४५६७८९', '0123456789')"

# Month names in calendar order from baisakh.
_MONTHS = "['baisakh','jestha','asar','shrawan','bhadra','asoj','kartik','mangsir','poush','magh','falgun','chaitra']"


def _amount(cell: str, scale: str = "DECIMAL(20,2)") -> str:
    text = f"regexp_replace(replace({_DIGITS.format(x=cell)}, ',', ''), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({text} AS {scale}) END"


FILE_CATALOG = f"""
SELECT path, p[2] AS city, p[3] AS category, p[4] AS period,
       CASE WHEN contains(p[4], '-') THEN p[4] END AS year,
       CASE WHEN list_contains({_MONTHS}, p[4]) THEN p[4] END AS month,
       p[5] AS file_name,
       CASE WHEN ends_with(p[5], '.json') THEN 'json' ELSE 'xlsx' END AS type,
       modification_time AS modified, length AS size
FROM (SELECT *, string_split(path, '/') AS p FROM landed_files)
WHERE len(p) = 5 AND p[1] = 'landing'
"""

CONTENT_DIGESTS = """
SELECT path, sha256(content) AS sha256, octet_length(content) AS size FROM landed_files
"""

VALIDATE_UPLOAD_KEYS = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM upload_requests),
v AS (
  SELECT r.request_id, r.action,
    CASE
      WHEN r.month IS NOT NULL AND r.year IS NOT NULL THEN 'month_and_year'
      WHEN r.city NOT IN (SELECT city FROM municipalities) THEN 'unknown_city'
      WHEN r.month IS NOT NULL AND NOT list_contains({_MONTHS}, r.month) THEN 'unknown_month'
      WHEN contains(r.year, '/') THEN 'slash_in_year'
      WHEN r.month IS NULL AND r.year IS NULL THEN 'no_period'
      WHEN r.category NOT IN ('budget_expense','quadrimester_expense','local_activities',
                              'health_employee_details') THEN 'unknown_topic'
    END AS reject_reason,
    r.city, r.category, coalesce(r.year, r.month) AS period, r.file_name
  FROM r)
SELECT request_id, action, reject_reason,
       CASE WHEN reject_reason IS NULL THEN 'landing/' || city || '/' || category || '/' || period || '/' || file_name
       END AS target_path
FROM v
"""

REPORT_BANNERS = f"""
WITH paths AS (SELECT DISTINCT path FROM sheet_rows),
b AS (SELECT path, max(cells[1]) AS banner FROM sheet_rows WHERE row_no = 4 GROUP BY path),
t AS (SELECT paths.path, b.banner, {_DIGITS.format(x='b.banner')} AS a FROM paths LEFT JOIN b USING (path))
SELECT path, banner,
  CASE WHEN regexp_matches(a, '[0-9]{{4}}/[0-9]{{2}}')
       THEN regexp_extract(a, '([0-9]{{4}})/([0-9]{{2}})', 1) || '-' || regexp_extract(a, '([0-9]{{4}})/([0-9]{{2}})', 2)
  END AS fiscal_year,
  CASE WHEN regexp_matches(a, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})[\\s\\p{{Z}}]*-[\\s\\p{{Z}}]*([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})')
       THEN regexp_extract(a, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})[\\s\\p{{Z}}]*-[\\s\\p{{Z}}]*([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1)
  END AS period_start,
  CASE WHEN regexp_matches(a, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})[\\s\\p{{Z}}]*-[\\s\\p{{Z}}]*([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})')
       THEN regexp_extract(a, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})[\\s\\p{{Z}}]*-[\\s\\p{{Z}}]*([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 2)
  END AS period_end
FROM t
"""

DUPLICATE_FILE_CONTENTS = """
SELECT sha256(content) AS sha256, count(*) AS n_paths, count(DISTINCT split_part(path, '/', 2)) AS n_cities,
       min(path) AS first_path, octet_length(content) AS size
FROM landed_files WHERE octet_length(content) > 0
GROUP BY content HAVING count(*) >= 2
"""

PENDING_PARTITIONS = """
WITH raw AS (SELECT DISTINCT path FROM sheet_rows WHERE ends_with(path, '.xlsx')),
rp AS (SELECT split_part(path,'/',2) AS city, split_part(path,'/',3) AS topic, split_part(path,'/',4) AS period
       FROM raw),
cl AS (SELECT DISTINCT split_part(path,'/',2) AS city, split_part(path,'/',3) AS topic,
              split_part(path,'/',4) AS period
       FROM (SELECT path FROM report_envelopes UNION ALL SELECT path FROM landed_files)
       WHERE ends_with(path, '/data.json'))
SELECT city, topic, period, count(*) AS n_workbooks FROM rp
WHERE topic IN ('budget_expense','quadrimester_expense','local_activities')
  AND NOT EXISTS (SELECT 1 FROM cl WHERE cl.city = rp.city AND cl.topic = rp.topic AND cl.period = rp.period)
GROUP BY ALL
"""

# The monthly clean table: one workbook per (city, fiscal_year, month), body rows typed.
_INGEST_BUDGET_EXPENSE_CTE = f"""
rows AS (SELECT DISTINCT path, row_no, cells FROM sheet_rows
         WHERE split_part(path, '/', 3) = 'budget_expense'),
wb AS (
  SELECT path, string_split(path, '/') AS p,
         max(CASE WHEN row_no = 4 THEN cells[1] END) AS banner,
         max(CASE WHEN row_no = 6 THEN len(cells) END) AS header_width
  FROM rows GROUP BY path),
cand AS (
  SELECT wb.path, p[2] AS city, p[4] AS month, banner, header_width,
    CASE WHEN regexp_matches(banner, '[०-९]{{4}}/[०-९]{{2}}') THEN
      substr({_DIGITS.format(x="regexp_extract(banner, '([०-९]{4}/[०-९]{2})', 1)")}, 1, 4) || '-' ||
      substr({_DIGITS.format(x="regexp_extract(banner, '([०-९]{4}/[०-९]{2})', 1)")}, 6, 2) END AS fiscal_year,
    lf.modification_time
  FROM wb LEFT JOIN landed_files lf ON lf.path = wb.path
  WHERE len(p) = 5 AND ends_with(wb.path, '.xlsx') AND list_contains({_MONTHS}, p[4])),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, fiscal_year, month
                                 ORDER BY modification_time DESC NULLS LAST, path) AS rk
    FROM cand) WHERE rk = 1 AND header_width = 13),
clean AS (
  SELECT c.city, c.fiscal_year, c.month, r.row_no, r.path,
    CASE WHEN m.name_ne IS NULL THEN r.cells[1] ELSE replace(r.cells[1], m.name_ne || ' ', '') END AS serial,
    CASE WHEN m.name_ne IS NULL THEN r.cells[2] ELSE replace(r.cells[2], m.name_ne || ' ', '') END AS code,
    CASE WHEN m.name_ne IS NULL THEN r.cells[3] ELSE replace(r.cells[3], m.name_ne || ' ', '') END AS name,
    {_amount('r.cells[4]')} AS budget_current, {_amount('r.cells[5]')} AS budget_capital,
    {_amount('r.cells[6]')} AS budget_total, {_amount('r.cells[7]')} AS spent_current,
    {_amount('r.cells[8]')} AS spent_capital, {_amount('r.cells[9]')} AS spent_total,
    {_amount('r.cells[10]', 'DECIMAL(9,2)')} AS spent_pct, {_amount('r.cells[11]')} AS balance_current,
    {_amount('r.cells[12]')} AS balance_capital, {_amount('r.cells[13]')} AS balance_total,
    c.banner
  FROM chosen c JOIN rows r ON r.path = c.path AND r.row_no > 6
  LEFT JOIN municipalities m ON m.city = c.city)
"""

INGEST_BUDGET_EXPENSE = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}
SELECT city, fiscal_year, month, row_no, path, serial, code, name, budget_current, budget_capital, budget_total,
       spent_current, spent_capital, spent_total, spent_pct, balance_current, balance_capital, balance_total,
       coalesce(serial = 'जम्मा', false) AS is_total, banner
FROM clean
"""

BUDGET_EXPENSE_REPORT = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE},
g AS (SELECT source, arg_max(target, ordinal) AS target FROM glossary
      WHERE domain = 'budget_subheading' GROUP BY source)
SELECT city, fiscal_year, month, list_position({_MONTHS}, month) AS month_no, row_no, serial,
       coalesce(code, '') AS code, coalesce(g.target, coalesce(name, '')) AS name,
       budget_current, budget_capital, budget_total, spent_current,
       coalesce(spent_capital, 0) AS spent_capital, spent_total, spent_pct,
       balance_current, balance_capital, balance_total, coalesce(serial = 'जम्मा', false) AS is_total
FROM clean LEFT JOIN g ON g.source = coalesce(clean.name, '')
WHERE coalesce(serial = 'जम्मा', false)
"""

ROUTE_USAGE_BY_CITY = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_requests),
p AS (SELECT *, string_split(coalesce(query, ''), '&') AS kv FROM e
      WHERE starts_with(route, '/api/') AND method = 'GET'),
q AS (SELECT *,
        list_filter(kv, lambda x: split_part(x, '=', 1) = 'city')[1] AS c1,
        list_filter(kv, lambda x: split_part(x, '=', 1) = 'lang')[1] AS l1
      FROM p)
SELECT CAST(ts AS DATE) AS day, route,
       CASE WHEN contains(c1, '=') THEN substr(c1, 6) END AS city,
       CASE WHEN contains(l1, '=') THEN substr(l1, 6) END AS lang,
       count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients
FROM q GROUP BY ALL
"""


def _amount_b(cell: str, scale: str = "DECIMAL(20,2)") -> str:
    """Amount text with brackets removed as well (four-month reports)."""
    inner = f"regexp_replace({_DIGITS.format(x=cell)}, '[,()]', '', 'g')"
    text = f"regexp_replace({inner}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({text} AS {scale}) END"


# The four-month clean table: one workbook per (city, fiscal_year).
_INGEST_QUADRIMESTER_CTE = f"""
qrows AS (SELECT path, row_no, cells FROM sheet_rows WHERE split_part(path, '/', 3) = 'quadrimester_expense'),
qwb AS (
  SELECT path, string_split(path, '/') AS p,
         max(CASE WHEN row_no = 4 THEN cells[1] END) AS banner,
         max(CASE WHEN row_no = 6 THEN len(cells) END) AS header_width
  FROM qrows GROUP BY path),
qchosen AS (
  SELECT * FROM (
    SELECT qwb.path, p[2] AS city, p[4] AS fiscal_year, banner, header_width,
           row_number() OVER (PARTITION BY p[2], p[4] ORDER BY lf.modification_time DESC NULLS LAST, qwb.path) AS rk
    FROM qwb LEFT JOIN landed_files lf ON lf.path = qwb.path
    WHERE len(p) = 5 AND ends_with(qwb.path, '.xlsx') AND regexp_full_match(p[4], '[0-9]{{4}}-[0-9]{{2}}'))
  WHERE rk = 1 AND header_width = 13),
qe AS (
  SELECT c.city, c.fiscal_year, r.row_no, r.path, r.cells[1] AS serial, r.cells[2] AS code,
    coalesce(r.cells[3], '') AS title,
    {_amount_b('r.cells[4]')} AS first_budget, {_amount_b('r.cells[5]')} AS first_spent,
    {_amount_b('r.cells[6]')} AS second_budget, {_amount_b('r.cells[7]')} AS second_spent,
    {_amount_b('r.cells[8]')} AS third_budget, {_amount_b('r.cells[9]')} AS third_spent,
    {_amount_b('r.cells[10]')} AS budget_total, {_amount_b('r.cells[11]')} AS spent_total,
    {_amount_b('r.cells[12]', 'DECIMAL(9,2)')} AS spent_pct, {_amount_b('r.cells[13]')} AS balance_total,
    coalesce(r.cells[1] = 'कुल जम्मा', false) AS is_total, c.banner
  FROM qchosen c JOIN qrows r ON r.path = c.path AND r.row_no > 6)
"""

INGEST_QUADRIMESTER_EXPENSE = f"WITH {_INGEST_QUADRIMESTER_CTE} SELECT * FROM qe"

COMPARE_YEARS_BY_CODE = f"""
WITH {_INGEST_QUADRIMESTER_CTE}
SELECT a.city, a.code, a.row_no AS row_no_a, b.row_no AS row_no_b, a.title AS title_a,
       a.spent_total AS value_a, b.spent_total AS value_b
FROM qe a JOIN qe b ON a.city = b.city AND a.code = b.code
WHERE a.fiscal_year = '2079-80' AND b.fiscal_year = '2080-81'
"""

QUADRIMESTER_TERMS = f"""
WITH {_INGEST_QUADRIMESTER_CTE}
SELECT city, fiscal_year, row_no, 'first' AS term, 1 AS term_no, serial, code, title, first_budget AS budget,
       first_spent AS spent, NULL::DECIMAL(20,2) AS balance, NULL::DECIMAL(9,2) AS spent_pct FROM qe
UNION ALL
SELECT city, fiscal_year, row_no, 'second', 2, serial, code, title, second_budget, second_spent, NULL, NULL FROM qe
UNION ALL
SELECT city, fiscal_year, row_no, 'third', 3, serial, code, title, third_budget, third_spent, NULL, NULL FROM qe
UNION ALL
SELECT city, fiscal_year, row_no, 'total', 4, serial, code, title, budget_total, spent_total, balance_total,
       spent_pct FROM qe
"""

UNION_YEARS_DISTINCT = f"""
WITH {_INGEST_QUADRIMESTER_CTE}
SELECT fiscal_year, serial, code, title, first_budget, first_spent, second_budget, second_spent, third_budget,
       third_spent, budget_total, spent_total, spent_pct, balance_total, is_total, count(*) AS n_copies
FROM qe WHERE city = 'bhairavnagar' GROUP BY ALL
"""

# The activity clean table: categories carried down from heading rows, blank rows dropped.
_INGEST_ACTIVITIES_CTE = f"""
arows AS (SELECT path, row_no, cells FROM sheet_rows WHERE split_part(path, '/', 3) = 'local_activities'),
awb AS (
  SELECT path, string_split(path, '/') AS p,
         max(CASE WHEN row_no = 4 THEN cells[1] END) AS banner,
         max(CASE WHEN row_no = 5 THEN len(cells) END) AS header_width
  FROM arows GROUP BY path),
achosen AS (
  SELECT * FROM (
    SELECT awb.path, p[2] AS city, p[4] AS fiscal_year, banner, header_width,
           row_number() OVER (PARTITION BY p[2], p[4] ORDER BY lf.modification_time DESC NULLS LAST, awb.path) AS rk
    FROM awb LEFT JOIN landed_files lf ON lf.path = awb.path
    WHERE len(p) = 5 AND ends_with(awb.path, '.xlsx') AND regexp_full_match(p[4], '[0-9]{{4}}-[0-9]{{2}}'))
  WHERE rk = 1 AND header_width = 6),
abody AS (
  SELECT c.city, c.fiscal_year, r.row_no, r.path, r.cells AS cells, c.banner,
    last_value(CASE WHEN r.cells[3] IS NULL AND r.cells[4] IS NULL AND r.cells[5] IS NULL AND r.cells[6] IS NULL
                    THEN r.cells[1] END IGNORE NULLS)
      OVER (PARTITION BY r.path ORDER BY r.row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS category
  FROM achosen c JOIN arows r ON r.path = c.path AND r.row_no > 5),
la AS (
  SELECT city, fiscal_year, row_no, path, cells[1] AS serial, coalesce(cells[2], '') AS activity,
    {_amount('cells[3]')} AS allocation, {_amount('cells[4]')} AS spent,
    {_amount('cells[5]', 'DECIMAL(9,2)')} AS spent_pct, {_amount('cells[6]')} AS balance,
    category, coalesce(cells[1] = 'कुल जम्मा', false) AS is_total, banner
  FROM abody
  WHERE NOT (cells[2] IS NULL AND cells[3] IS NULL AND cells[4] IS NULL AND cells[5] IS NULL AND cells[6] IS NULL))
"""

INGEST_LOCAL_ACTIVITIES = f"WITH {_INGEST_ACTIVITIES_CTE} SELECT * FROM la"

REPORT_TOTALS = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}, {_INGEST_QUADRIMESTER_CTE}, {_INGEST_ACTIVITIES_CTE}
SELECT 'budget_expense' AS topic, city, fiscal_year, month, row_no, budget_total AS budget, spent_total AS spent,
       balance_total AS balance, spent_pct FROM clean WHERE coalesce(serial = 'जम्मा', false)
UNION ALL
SELECT 'quadrimester_expense', city, fiscal_year, NULL, row_no, budget_total, spent_total, balance_total, spent_pct
FROM qe WHERE is_total
UNION ALL
SELECT 'local_activities', city, fiscal_year, NULL, row_no, allocation, spent, balance, spent_pct FROM la
WHERE is_total
"""

TRANSLATE_LABELS = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}, {_INGEST_QUADRIMESTER_CTE}, {_INGEST_ACTIVITIES_CTE},
labels AS (
  SELECT DISTINCT 'budget_subheading' AS domain, name AS source FROM clean WHERE name IS NOT NULL
  UNION SELECT DISTINCT 'expense_title', title FROM qe WHERE title IS NOT NULL
  UNION SELECT DISTINCT 'activity', activity FROM la WHERE activity IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM la WHERE category IS NOT NULL),
g AS (SELECT domain, source, arg_max(target, ordinal) AS target FROM glossary GROUP BY ALL)
SELECT l.domain, l.source, coalesce(g.target, l.source) AS target, g.target IS NOT NULL AS matched
FROM labels l LEFT JOIN g ON g.domain = l.domain AND g.source = l.source
"""

MONTHLY_SPENDING_TREND = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE},
t AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, fiscal_year, month ORDER BY row_no DESC) AS rk
        FROM clean WHERE coalesce(serial = 'जम्मा', false) AND fiscal_year IS NOT NULL) WHERE rk = 1),
f AS (SELECT city, fiscal_year, month, ((list_position({_MONTHS}, month) + 8) % 12 + 1)::INTEGER AS fiscal_month,
             budget_total AS budget, spent_total AS spent FROM t)
SELECT city, fiscal_year, month, fiscal_month, budget, spent,
       CAST(sum(spent) OVER (PARTITION BY city, fiscal_year ORDER BY fiscal_month
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS cumulative_spent,
       CASE WHEN budget IS NOT NULL AND budget <> 0 THEN
         100.0 * CAST(sum(spent) OVER (PARTITION BY city, fiscal_year ORDER BY fiscal_month
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(budget AS DOUBLE) END
         AS execution_pct
FROM f
"""

CAPITAL_SPENDING_SHARE = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}
SELECT city, fiscal_year, count(DISTINCT month) AS months,
       CAST(sum(spent_capital) AS DECIMAL(30,2)) AS spent_capital, CAST(sum(spent_total) AS DECIMAL(30,2)) AS spent_total,
       CASE WHEN sum(spent_capital) IS NOT NULL AND sum(spent_total) IS NOT NULL AND sum(spent_total) <> 0
            THEN CAST(sum(spent_capital) AS DOUBLE) / CAST(sum(spent_total) AS DOUBLE) END AS capital_share
FROM clean WHERE coalesce(serial = 'जम्मा', false) AND fiscal_year IS NOT NULL
GROUP BY city, fiscal_year
"""

TOTAL_ROW_RECONCILIATION = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE},
x AS (SELECT *, coalesce(serial = 'जम्मा', false) AS t FROM clean),
g AS (SELECT city, fiscal_year, month, count(*) FILTER (WHERE t) AS n_total,
        CAST(sum(budget_total) FILTER (WHERE NOT t) AS DECIMAL(30,2)) AS detail_budget,
        max(budget_total) FILTER (WHERE t) AS stored_budget,
        CAST(sum(spent_total) FILTER (WHERE NOT t) AS DECIMAL(30,2)) AS detail_spent,
        max(spent_total) FILTER (WHERE t) AS stored_spent,
        max(balance_total) FILTER (WHERE t) AS stored_balance
      FROM x GROUP BY ALL)
SELECT city, fiscal_year, month, detail_budget, stored_budget, coalesce(detail_budget = stored_budget, false),
       detail_spent, stored_spent, coalesce(detail_spent = stored_spent, false),
       coalesce(stored_balance = stored_budget - stored_spent, false)
FROM g WHERE n_total = 1
"""

def _list_literal(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


list_literal_budget = _list_literal(LAYOUTS["budget_expense"].nepali)
list_literal_quad = _list_literal(LAYOUTS["quadrimester_expense"].nepali)
list_literal_act = _list_literal(LAYOUTS["local_activities"].nepali)

CHECK_SHEET_LAYOUTS = f"""
WITH r AS (SELECT *, split_part(path, '/', 3) AS topic,
                  CASE WHEN split_part(path, '/', 3) = 'local_activities' THEN 5 ELSE 6 END AS header_row,
                  CASE WHEN split_part(path, '/', 3) = 'local_activities' THEN 6 ELSE 13 END AS expected_width
           FROM sheet_rows
           WHERE split_part(path, '/', 3) IN ('budget_expense','quadrimester_expense','local_activities')),
g AS (SELECT path, topic, header_row, expected_width,
        max(CASE WHEN row_no = header_row THEN cells END) AS header,
        count(*) FILTER (WHERE row_no > header_row) AS n_body_rows,
        count(*) FILTER (WHERE row_no > header_row AND len(cells) <> expected_width) AS n_bad_width
      FROM r GROUP BY ALL),
e AS (SELECT *, CASE topic
        WHEN 'budget_expense' THEN {list_literal_budget}
        WHEN 'quadrimester_expense' THEN {list_literal_quad}
        ELSE {list_literal_act} END AS expected FROM g)
SELECT path, topic, header_row, CASE WHEN header IS NOT NULL THEN len(header) END AS header_width, expected_width,
       coalesce(header = expected, false) AS header_matches, n_body_rows, n_bad_width,
       CASE WHEN header IS NULL THEN 'no_header' WHEN len(header) <> expected_width THEN 'bad_width'
            WHEN NOT coalesce(header = expected, false) THEN 'bad_header' ELSE 'ok' END AS status
FROM e
"""


BUDGET_EXECUTION_RANKING = f"""
WITH {_INGEST_QUADRIMESTER_CTE},
t AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, fiscal_year ORDER BY row_no DESC) AS rk FROM qe
        WHERE is_total AND budget_total IS NOT NULL AND budget_total <> 0 AND spent_total IS NOT NULL)
      WHERE rk = 1),
r AS (SELECT fiscal_year, city, budget_total, spent_total,
             CAST(spent_total AS DOUBLE) / CAST(budget_total AS DOUBLE) AS rate FROM t)
SELECT fiscal_year, rank, city, budget_total, spent_total, rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY rate DESC, city) AS INTEGER) AS rank FROM r)
WHERE rank <= 10
"""

REPORT_FILTER_OPTIONS = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}, {_INGEST_QUADRIMESTER_CTE}, {_INGEST_ACTIVITIES_CTE},
p AS (SELECT DISTINCT 'budget_expense' AS topic, city, month AS period FROM clean
      UNION SELECT DISTINCT 'quadrimester_expense', city, fiscal_year FROM qe
      UNION SELECT DISTINCT 'local_activities', city, fiscal_year FROM la)
SELECT topic, city, period,
  CAST(dense_rank() OVER (PARTITION BY topic, city ORDER BY
    CASE WHEN topic = 'budget_expense' THEN list_position({_MONTHS}, period)
         ELSE TRY_CAST(regexp_extract(period, '^([0-9]{{4}})', 1) AS INTEGER) END NULLS LAST) AS INTEGER) AS position
FROM p
"""

PREVIEW_ROWS = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}
SELECT CAST(row_number() OVER (ORDER BY city, fiscal_year NULLS FIRST, list_position({_MONTHS}, month), row_no)
            AS INTEGER) AS position, city, fiscal_year, month, row_no, coalesce(name, '') AS name,
       budget_total, spent_total
FROM clean ORDER BY city, fiscal_year NULLS FIRST, list_position({_MONTHS}, month), row_no LIMIT 20
"""

LOOKUP_BALANCES = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}
SELECT fiscal_year, row_no, name, balance_current, balance_capital, balance_total FROM clean
WHERE city = 'bhairavnagar' AND month = 'asoj' AND (name IS NULL OR name IN ('शिक्षा शाखा', 'सडक शाखा'))
ORDER BY fiscal_year NULLS FIRST, row_no LIMIT 50
"""

CHART_SERIES = f"""
WITH {_INGEST_QUADRIMESTER_CTE}
SELECT city, fiscal_year, row_no, title, first_spent, second_spent, third_spent,
       CAST(0 AS DECIMAL(20,2)) AS fourth_spent
FROM qe WHERE NOT is_total
"""

QUADRIMESTER_EXPENSE_REPORT = f"""
WITH {_INGEST_QUADRIMESTER_CTE},
g AS (SELECT source, arg_max(target, ordinal) AS target FROM glossary WHERE domain = 'expense_title' GROUP BY source)
SELECT city, fiscal_year, row_no, serial, code, coalesce(g.target, title) AS title, first_budget, first_spent,
       second_budget, second_spent, third_budget, third_spent, budget_total, spent_total, spent_pct, balance_total,
       is_total
FROM qe LEFT JOIN g ON g.source = qe.title
"""

LOCAL_ACTIVITIES_REPORT = f"""
WITH {_INGEST_ACTIVITIES_CTE},
ga AS (SELECT source, arg_max(target, ordinal) AS target FROM glossary WHERE domain = 'activity' GROUP BY source),
gc AS (SELECT source, arg_max(target, ordinal) AS target FROM glossary WHERE domain = 'category' GROUP BY source),
c AS (SELECT *, regexp_replace(regexp_replace(activity, '[\\s\\p{{Z}}]+', ' ', 'g'),
                               '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS act FROM la)
SELECT city, fiscal_year, row_no, serial, coalesce(ga.target, act) AS activity, allocation, spent, spent_pct,
       balance, coalesce(gc.target, category) AS category, is_total
FROM c LEFT JOIN ga ON ga.source = c.act LEFT JOIN gc ON gc.source = c.category
"""

COMPARE_YEARS_TITLE = f"""
WITH {_INGEST_QUADRIMESTER_CTE}
SELECT a.city, a.code, a.row_no AS row_no_a, b.row_no AS row_no_b, a.title AS title_a,
       a.spent_total AS value_a, b.spent_total AS value_b
FROM qe a JOIN qe b ON a.city = b.city AND a.code = b.code
WHERE a.fiscal_year = '2079-80' AND b.fiscal_year = '2080-81' AND a.title = 'इन्धन'
"""

AMOUNT_PARSE_REJECTS = f"""
WITH r AS (SELECT path, row_no, split_part(path, '/', 3) AS topic, cells FROM sheet_rows
           WHERE split_part(path, '/', 3) IN ('budget_expense','quadrimester_expense','local_activities')),
c AS (SELECT path, row_no, topic, u.col AS "column", cells[u.col] AS text
      FROM r, (SELECT unnest(range(1, 14)) AS col) u
      WHERE u.col <= len(cells)
        AND ((topic = 'local_activities' AND row_no > 5 AND u.col BETWEEN 3 AND 6)
          OR (topic <> 'local_activities' AND row_no > 6 AND u.col BETWEEN 4 AND 13))),
t AS (SELECT *, regexp_replace(regexp_replace({_DIGITS.format(x='text')},
               CASE WHEN topic = 'quadrimester_expense' THEN '[,()]' ELSE ',' END, '', 'g'),
             '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS reduced
      FROM c WHERE text IS NOT NULL)
SELECT path, row_no, CAST("column" AS INTEGER) AS "column", text FROM t
WHERE reduced <> '' AND NOT regexp_full_match(reduced, '-?[0-9]+(\\.[0-9]+)?')
"""

PICK_SOURCE_FILES = f"""
WITH p AS (SELECT path, max(CASE WHEN row_no = 4 THEN cells[1] END) AS banner FROM sheet_rows
           WHERE ends_with(path, '.xlsx')
             AND split_part(path, '/', 3) IN ('budget_expense','quadrimester_expense','local_activities')
           GROUP BY path),
k AS (SELECT p.path, split_part(p.path,'/',2) AS city, split_part(p.path,'/',3) AS topic,
             split_part(p.path,'/',4) AS period,
             CASE WHEN split_part(p.path,'/',3) = 'budget_expense' THEN
               CASE WHEN regexp_matches(banner, '[०-९]{{4}}/[०-९]{{2}}') THEN
                 substr({_DIGITS.format(x="regexp_extract(banner, '([०-९]{4}/[०-९]{2})', 1)")}, 1, 4) || '-' ||
                 substr({_DIGITS.format(x="regexp_extract(banner, '([०-९]{4}/[०-९]{2})', 1)")}, 6, 2) END
             ELSE split_part(p.path,'/',4) END AS fiscal_year,
             lf.modification_time
      FROM p LEFT JOIN landed_files lf ON lf.path = p.path)
SELECT city, topic, period, fiscal_year, chosen_path, n_candidates FROM (
  SELECT city, topic, period, fiscal_year, path AS chosen_path,
         row_number() OVER w AS rk, count(*) OVER (PARTITION BY city, topic, period, fiscal_year) AS n_candidates
  FROM k WINDOW w AS (PARTITION BY city, topic, period, fiscal_year ORDER BY modification_time DESC NULLS LAST, path))
WHERE rk = 1
"""

_VALID_REQUESTS_CTE = f"""
vr AS ({VALIDATE_UPLOAD_KEYS}),
rq AS (SELECT vr.*, u.submitted_at, u.content FROM vr
       JOIN (SELECT DISTINCT ON (request_id) * FROM upload_requests) u USING (request_id))
"""

DETECT_FILE_CHANGES = f"""
WITH {_VALID_REQUESTS_CTE},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY target_path ORDER BY submitted_at DESC, request_id DESC) AS rk
  FROM rq WHERE action = 'add' AND reject_reason IS NULL) WHERE rk = 1)
SELECT l.target_path, l.request_id, sha256(lf.content) AS stored_sha256, sha256(l.content) AS incoming_sha256,
       CASE WHEN lf.path IS NULL THEN 'new' WHEN sha256(lf.content) <> sha256(l.content) THEN 'modified'
            ELSE 'unchanged' END AS status
FROM latest l LEFT JOIN landed_files lf ON lf.path = l.target_path
"""

ADD_UPLOADED_FILES = f"""
WITH {_VALID_REQUESTS_CTE},
adds AS (SELECT * FROM rq WHERE action = 'add'),
firsts AS (SELECT target_path, arg_min(request_id, (submitted_at, request_id)) AS first_id FROM adds
           WHERE reject_reason IS NULL GROUP BY target_path)
SELECT a.request_id, a.target_path,
       CASE WHEN a.reject_reason IS NOT NULL THEN a.reject_reason
            WHEN a.target_path IN (SELECT path FROM landed_files) OR a.request_id <> f.first_id THEN 'exists'
            ELSE 'added' END AS outcome
FROM adds a LEFT JOIN firsts f USING (target_path)
"""

REQUEST_RATE_PER_MINUTE = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_requests)
SELECT route, date_trunc('minute', ts) AS window_start, count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients
FROM e GROUP BY ALL
"""


REMOVE_DATASETS = f"""
WITH {_VALID_REQUESTS_CTE},
rem AS (SELECT rq.*, 'landing/' || split_part(target_path, '/', 2) || '/' || split_part(target_path, '/', 3) || '/'
               || split_part(target_path, '/', 4) || '/' AS folder
        FROM rq WHERE action = 'remove'),
lp AS (SELECT path, string_split(path, '/') AS p FROM landed_files),
infolder AS (SELECT p[1] || '/' || p[2] || '/' || p[3] || '/' || p[4] || '/' AS folder, count(*) AS n
             FROM lp WHERE len(p) >= 5 GROUP BY 1),
judged AS (
  SELECT rem.request_id, rem.target_path, rem.folder, rem.reject_reason,
    CASE WHEN rem.reject_reason IS NOT NULL THEN rem.reject_reason
         WHEN f.n IS NULL THEN 'folder_missing'
         WHEN rem.target_path NOT IN (SELECT path FROM landed_files) THEN 'file_missing'
         ELSE 'deleted' END AS outcome, coalesce(f.n, 0) AS n
  FROM rem LEFT JOIN infolder f ON f.folder = rem.folder),
gone AS (SELECT folder, count(DISTINCT target_path) AS d FROM judged WHERE outcome = 'deleted' GROUP BY folder)
SELECT request_id, target_path, outcome,
       CASE WHEN reject_reason IS NULL THEN n - coalesce(g.d, 0) = 0 END AS partition_emptied
FROM judged LEFT JOIN gone g USING (folder)
"""

REPLACE_CHANGED_FILES = f"""
WITH ch AS ({DETECT_FILE_CHANGES}),
touched AS (SELECT * FROM ch WHERE status IN ('new', 'modified')),
inc AS (SELECT t.target_path AS path, rq.submitted_at AS modification_time, octet_length(rq.content) AS size,
               t.incoming_sha256 AS sha256, 'incoming' AS source
        FROM touched t JOIN (SELECT DISTINCT ON (request_id) * FROM upload_requests) rq USING (request_id))
SELECT path, modification_time, length AS size, sha256(content) AS sha256, 'stored' AS source
FROM landed_files WHERE path NOT IN (SELECT target_path FROM touched)
UNION ALL SELECT * FROM inc
"""

COMPARE_YEARS_WIDE = f"""
WITH {_INGEST_QUADRIMESTER_CTE}
SELECT a.city, a.code, a.row_no AS row_no_a, b.row_no AS row_no_b, a.serial AS serial_a, b.serial AS serial_b,
       a.title AS title_a, b.title AS title_b, a.first_budget, b.first_budget, a.first_spent, b.first_spent,
       a.second_budget, b.second_budget, a.second_spent, b.second_spent, a.third_budget, b.third_budget,
       a.third_spent, b.third_spent, a.budget_total, b.budget_total, a.spent_total, b.spent_total,
       a.spent_pct, b.spent_pct, a.balance_total, b.balance_total
FROM qe a JOIN qe b ON a.city = b.city AND a.code = b.code
WHERE a.fiscal_year = '2079-80' AND b.fiscal_year = '2080-81'
"""

ORDER_AS_REQUESTED = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE},
t AS (SELECT * FROM clean WHERE coalesce(serial = 'जम्मा', false))
SELECT CAST(row_number() OVER (ORDER BY city DESC, list_position(list_reverse({_MONTHS}), month),
                               fiscal_year NULLS FIRST, row_no) AS INTEGER) AS position,
       city, fiscal_year, month, row_no, spent_total
FROM t
"""

SCAN_REPORT_PARTITIONS = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE},
top AS (SELECT city FROM clean GROUP BY city ORDER BY count(*) DESC, city LIMIT 5)
SELECT city, fiscal_year, month, row_no, path FROM clean WHERE city IN (SELECT city FROM top)
"""

_LABEL_ROWS_CTE = f"""
{_INGEST_BUDGET_EXPENSE_CTE}, {_INGEST_QUADRIMESTER_CTE}, {_INGEST_ACTIVITIES_CTE},
lrows AS (
  SELECT 'budget_subheading' AS domain, name AS source, city FROM clean WHERE name IS NOT NULL
  UNION ALL SELECT 'expense_title', title, city FROM qe WHERE title IS NOT NULL
  UNION ALL SELECT 'activity', activity, city FROM la WHERE activity IS NOT NULL
  UNION ALL SELECT 'category', category, city FROM la WHERE category IS NOT NULL)
"""

UNTRANSLATED_LABELS = f"""
WITH {_LABEL_ROWS_CTE},
miss AS (SELECT domain, source, count(*) AS n_rows, count(DISTINCT city) AS n_cities FROM lrows
         WHERE NOT EXISTS (SELECT 1 FROM glossary g WHERE g.domain = lrows.domain AND g.source = lrows.source)
         GROUP BY ALL)
SELECT domain, source, n_rows, n_cities,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY n_rows DESC, source) AS INTEGER) AS rank
FROM miss
"""

EXPORT_REPORT_CSV = f"""
WITH {_INGEST_ACTIVITIES_CTE}
SELECT fiscal_year, count(*) AS n_rows, count(DISTINCT city) AS n_cities FROM la GROUP BY fiscal_year
"""

NULL_PROFILE = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE},
c AS (SELECT city, fiscal_year, month, row_no, path, serial, code, name, budget_current, budget_capital,
             budget_total, spent_current, spent_capital, spent_total, spent_pct, balance_current, balance_capital,
             balance_total, coalesce(serial = 'जम्मा', false) AS is_total, banner FROM clean)
SELECT name AS "column", n_null, (SELECT count(*) FROM c) AS n_rows FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE city IS NULL) AS city,
                  count(*) FILTER (WHERE fiscal_year IS NULL) AS fiscal_year,
                  count(*) FILTER (WHERE month IS NULL) AS month, count(*) FILTER (WHERE row_no IS NULL) AS row_no,
                  count(*) FILTER (WHERE path IS NULL) AS path, count(*) FILTER (WHERE serial IS NULL) AS serial,
                  count(*) FILTER (WHERE code IS NULL) AS code, count(*) FILTER (WHERE name IS NULL) AS name,
                  count(*) FILTER (WHERE budget_current IS NULL) AS budget_current,
                  count(*) FILTER (WHERE budget_capital IS NULL) AS budget_capital,
                  count(*) FILTER (WHERE budget_total IS NULL) AS budget_total,
                  count(*) FILTER (WHERE spent_current IS NULL) AS spent_current,
                  count(*) FILTER (WHERE spent_capital IS NULL) AS spent_capital,
                  count(*) FILTER (WHERE spent_total IS NULL) AS spent_total,
                  count(*) FILTER (WHERE spent_pct IS NULL) AS spent_pct,
                  count(*) FILTER (WHERE balance_current IS NULL) AS balance_current,
                  count(*) FILTER (WHERE balance_capital IS NULL) AS balance_capital,
                  count(*) FILTER (WHERE balance_total IS NULL) AS balance_total,
                  count(*) FILTER (WHERE is_total IS NULL) AS is_total,
                  count(*) FILTER (WHERE banner IS NULL) AS banner FROM c)
  ON COLUMNS(*) INTO NAME name VALUE n_null)
"""


# The program counter walk of the activity reports, as a recursive query.
_HIERARCHY_CTE = f"""
{_INGEST_ACTIVITIES_CTE},
numbered AS (
  SELECT city, fiscal_year, row_no, TRY_CAST({_DIGITS.format(x='serial')} AS BIGINT) AS s,
         row_number() OVER (PARTITION BY city, fiscal_year ORDER BY row_no) AS i
  FROM la WHERE NOT is_total AND regexp_full_match({_DIGITS.format(x='serial')}, '[0-9]+')),
walk AS (
  SELECT city, fiscal_year, i, row_no, s = 1 AS prog, CAST(NULL AS INTEGER) AS parent,
         CASE WHEN s = 1 THEN 2 ELSE 1 END AS next_exp, CASE WHEN s = 1 THEN row_no END AS last_prog
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.city, n.fiscal_year, n.i, n.row_no, n.s = w.next_exp,
         CASE WHEN n.s = w.next_exp THEN NULL ELSE w.last_prog END,
         CASE WHEN n.s = w.next_exp THEN w.next_exp + 1 ELSE w.next_exp END,
         CASE WHEN n.s = w.next_exp THEN n.row_no ELSE w.last_prog END
  FROM walk w JOIN numbered n ON n.city = w.city AND n.fiscal_year = w.fiscal_year AND n.i = w.i + 1),
hier AS (SELECT city, fiscal_year, row_no, CASE WHEN prog THEN 'program' ELSE 'sub_activity' END AS level,
                CAST(parent AS INTEGER) AS parent_row_no FROM walk)
"""

ACTIVITY_HIERARCHY = f"WITH RECURSIVE {_HIERARCHY_CTE} SELECT * FROM hier"

ACTIVITY_CATEGORY_SUMMARY = f"""
WITH RECURSIVE {_HIERARCHY_CTE}
SELECT la.city, la.fiscal_year, la.category, count(*) AS n_programs,
       CAST(sum(la.allocation) AS DECIMAL(30,2)) AS allocation, CAST(sum(la.spent) AS DECIMAL(30,2)) AS spent
FROM la JOIN hier h ON h.city = la.city AND h.fiscal_year = la.fiscal_year AND h.row_no = la.row_no
WHERE h.level = 'program'
GROUP BY la.city, la.fiscal_year, la.category
"""

TOP_ACTIVITIES_BY_ALLOCATION = f"""
WITH RECURSIVE {_HIERARCHY_CTE},
p AS (SELECT la.* FROM la JOIN hier h ON h.city = la.city AND h.fiscal_year = la.fiscal_year
      AND h.row_no = la.row_no WHERE h.level = 'program' AND la.allocation IS NOT NULL)
SELECT city, fiscal_year, rank, row_no, activity, category, allocation, spent FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city, fiscal_year ORDER BY allocation DESC, row_no) AS INTEGER)
         AS rank FROM p)
WHERE rank <= 5
"""


# The token bucket (capacity 35, one token per second, 15 s block) replayed event by event,
# in micro-tokens and microseconds.
_THROTTLE_CTE = """
ev AS (SELECT DISTINCT event_id, client_ip, ts, epoch_us(ts) AS t FROM api_requests),
n AS (SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY t, event_id) AS i FROM ev),
walk AS (
  SELECT client_ip, i, event_id, ts, true AS admitted, false AS sets_block,
         CAST(34000000 AS HUGEINT) AS tokens, t AS last_refill, CAST(NULL AS BIGINT) AS blocked_until
  FROM n WHERE i = 1
  UNION ALL
  SELECT client_ip, i, event_id, ts,
    CASE WHEN blocked THEN false ELSE refilled >= 1000000 END,
    CASE WHEN blocked THEN false ELSE refilled < 1000000 END,
    CASE WHEN blocked THEN tokens WHEN refilled >= 1000000 THEN refilled - 1000000 ELSE refilled END,
    CASE WHEN blocked THEN last_refill WHEN tokens < 35000000 THEN t ELSE last_refill END,
    CASE WHEN blocked THEN blocked_until WHEN refilled >= 1000000 THEN blocked_until ELSE t + 15000000 END
  FROM (
    SELECT n.client_ip, n.i, n.event_id, n.ts, n.t, w.tokens, w.last_refill, w.blocked_until,
           (w.blocked_until IS NOT NULL AND n.t < w.blocked_until) AS blocked,
           CASE WHEN w.tokens < 35000000 THEN least(CAST(35000000 AS HUGEINT), w.tokens + (n.t - w.last_refill))
                ELSE w.tokens END AS refilled
    FROM walk w JOIN n ON n.client_ip = w.client_ip AND n.i = w.i + 1))
"""

THROTTLE_REQUESTS = f"""
WITH RECURSIVE {_THROTTLE_CTE}
SELECT event_id, client_ip, ts, admitted, CAST(tokens AS DOUBLE) / 1000000 AS tokens_after FROM walk
"""

BLOCKED_CLIENTS_REPORT = f"""
WITH RECURSIVE {_THROTTLE_CTE}
SELECT client_ip, count(*) AS n_events, count(*) FILTER (WHERE admitted) AS n_admitted,
       count(*) FILTER (WHERE NOT admitted) AS n_rejected, count(*) FILTER (WHERE sets_block) AS n_blocks,
       min(ts) FILTER (WHERE sets_block) AS first_block,
       count(*) FILTER (WHERE NOT admitted) / count(*) AS share_rejected
FROM walk GROUP BY client_ip HAVING count(*) FILTER (WHERE NOT admitted) > 0
"""


MONTHLY_VS_QUADRIMESTER = f"""
WITH {_INGEST_BUDGET_EXPENSE_CTE}, {_INGEST_QUADRIMESTER_CTE},
mt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, fiscal_year, month ORDER BY row_no DESC) AS rk
                      FROM clean WHERE coalesce(serial = 'जम्मा', false) AND fiscal_year IS NOT NULL) WHERE rk = 1),
m AS (SELECT city, fiscal_year, count(DISTINCT month) AS months,
             CAST(sum(spent_total) AS DECIMAL(30,2)) AS monthly_spent FROM mt GROUP BY ALL),
y AS (SELECT city, fiscal_year, spent_total AS quadrimester_spent FROM (
        SELECT *, row_number() OVER (PARTITION BY city, fiscal_year ORDER BY row_no DESC) AS rk FROM qe
        WHERE is_total) WHERE rk = 1)
SELECT coalesce(m.city, y.city) AS city, coalesce(m.fiscal_year, y.fiscal_year) AS fiscal_year,
       coalesce(m.months, 0) AS months, m.monthly_spent, y.quadrimester_spent,
       CAST(m.monthly_spent - y.quadrimester_spent AS DECIMAL(30,2)) AS difference
FROM m FULL OUTER JOIN y ON m.city = y.city AND m.fiscal_year = y.fiscal_year
"""

ORACLES: dict[str, str] = {
    "file_catalog": FILE_CATALOG,
    "content_digests": CONTENT_DIGESTS,
    "validate_upload_keys": VALIDATE_UPLOAD_KEYS,
    "report_banners": REPORT_BANNERS,
    "duplicate_file_contents": DUPLICATE_FILE_CONTENTS,
    "pending_partitions": PENDING_PARTITIONS,
    "ingest_budget_expense": INGEST_BUDGET_EXPENSE,
    "budget_expense_report": BUDGET_EXPENSE_REPORT,
    "route_usage_by_city": ROUTE_USAGE_BY_CITY,
    "ingest_quadrimester_expense": INGEST_QUADRIMESTER_EXPENSE,
    "compare_years_by_code": COMPARE_YEARS_BY_CODE,
    "quadrimester_terms": QUADRIMESTER_TERMS,
    "union_years_distinct": UNION_YEARS_DISTINCT,
    "ingest_local_activities": INGEST_LOCAL_ACTIVITIES,
    "report_totals": REPORT_TOTALS,
    "monthly_spending_trend": MONTHLY_SPENDING_TREND,
    "capital_spending_share": CAPITAL_SPENDING_SHARE,
    "total_row_reconciliation": TOTAL_ROW_RECONCILIATION,
    "check_sheet_layouts": CHECK_SHEET_LAYOUTS,
    "budget_execution_ranking": BUDGET_EXECUTION_RANKING,
    "report_filter_options": REPORT_FILTER_OPTIONS,
    "preview_rows": PREVIEW_ROWS,
    "lookup_balances": LOOKUP_BALANCES,
    "chart_series": CHART_SERIES,
    "quadrimester_expense_report": QUADRIMESTER_EXPENSE_REPORT,
    "local_activities_report": LOCAL_ACTIVITIES_REPORT,
    "compare_years_title": COMPARE_YEARS_TITLE,
    "amount_parse_rejects": AMOUNT_PARSE_REJECTS,
    "pick_source_files": PICK_SOURCE_FILES,
    "detect_file_changes": DETECT_FILE_CHANGES,
    "add_uploaded_files": ADD_UPLOADED_FILES,
    "request_rate_per_minute": REQUEST_RATE_PER_MINUTE,
    "remove_datasets": REMOVE_DATASETS,
    "replace_changed_files": REPLACE_CHANGED_FILES,
    "compare_years_wide": COMPARE_YEARS_WIDE,
    "order_as_requested": ORDER_AS_REQUESTED,
    "scan_report_partitions": SCAN_REPORT_PARTITIONS,
    "null_profile": NULL_PROFILE,
    "catalog_stream": FILE_CATALOG,
    "activity_hierarchy": ACTIVITY_HIERARCHY,
    "activity_category_summary": ACTIVITY_CATEGORY_SUMMARY,
    "top_activities_by_allocation": TOP_ACTIVITIES_BY_ALLOCATION,
    "throttle_requests": THROTTLE_REQUESTS,
    "blocked_clients_report": BLOCKED_CLIENTS_REPORT,
    "throttle_requests_stream": THROTTLE_REQUESTS,
    "monthly_vs_quadrimester": MONTHLY_VS_QUADRIMESTER,
}
