"""Expected results of the reports, stated as SQL in DuckDB's dialect.

Each constant states, independently of the DataFrame code, what one report
returns over the input tables registered as views under their own names
(``invoice_lines``, ``stored_lines``, ``invoice_files``).  The tests run both
and compare.  Pair counts here use the plain line-by-line self-join, so they
also check the weighted method of :mod:`tillwise.operators.baskets`.
"""

from tillwise.functions.missing import MISSING_TOKENS
from tillwise.functions.numeric import NUMBER_PATTERN

_TOKENS = ", ".join(["''"] + ["'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS])
_NUM = NUMBER_PATTERN


def _missing_to_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def _number(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{_NUM}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


_RAW = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]

NORMALIZE_MISSING_SQL = "SELECT " + ", ".join(_missing_to_null(c) for c in _RAW) + " FROM invoice_lines"

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({NORMALIZE_MISSING_SQL})
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
"""

COERCE_NUMERIC_SQL = f"""
SELECT invoice, stock_code, description, {_number('quantity')} AS quantity, invoice_date,
       {_number('price')} AS price, customer_id, country
FROM invoice_lines
"""

FLAG_REFUNDS_SQL = f"SELECT *, coalesce(quantity < 0, false) AS Refund FROM ({COERCE_NUMERIC_SQL})"

KEEP_VALID_LINES_SQL = f"SELECT * FROM ({COERCE_NUMERIC_SQL}) WHERE quantity IS DISTINCT FROM 0 AND price > 0"

LINE_TOTALS_SQL = f"SELECT *, quantity * price AS TotalAmount FROM ({COERCE_NUMERIC_SQL})"

PARSE_TIMESTAMPS_SQL = f"""
SELECT invoice, stock_code, description, quantity,
       CAST(strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_date,
       price, customer_id, country
FROM ({DROP_INCOMPLETE_SQL})
"""

CALENDAR_FEATURES_SQL = f"""
SELECT *, CAST(year(invoice_date) AS INTEGER) AS Year, CAST(month(invoice_date) AS INTEGER) AS Month,
       CAST(day(invoice_date) AS INTEGER) AS Day, CAST(isodow(invoice_date) - 1 AS INTEGER) AS DayOfWeek,
       CAST(invoice_date AS DATE) AS Date
FROM ({PARSE_TIMESTAMPS_SQL})
"""

_CUSTOMER = (
    "CASE WHEN regexp_matches(customer_id, '" + _NUM + "') "
    "AND TRY_CAST(trim(customer_id) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(customer_id) AS DECIMAL(38,6))) "
    "THEN TRY_CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38,6)) AS BIGINT) END"
)


def _clean_from(typed_sql: str) -> str:
    return f"""
SELECT *, coalesce(quantity < 0, false) AS Refund, quantity * price AS TotalAmount,
       CAST(year(invoice_date) AS INTEGER) AS Year, CAST(month(invoice_date) AS INTEGER) AS Month,
       CAST(day(invoice_date) AS INTEGER) AS Day, CAST(isodow(invoice_date) - 1 AS INTEGER) AS DayOfWeek
FROM ({typed_sql}) typed
WHERE quantity IS DISTINCT FROM 0 AND price > 0
"""


CLEAN_LINES_SQL = _clean_from(f"""
SELECT invoice, stock_code, description, {_number('quantity')} AS quantity,
       CAST(strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_date,
       {_number('price')} AS price, {_CUSTOMER} AS customer_id, country
FROM ({DROP_INCOMPLETE_SQL})
""")

CLEAN_STORED_LINES_SQL = _clean_from("""
SELECT invoice, stock_code, description, CAST(quantity AS DOUBLE) AS quantity,
       CAST(strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_date,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN customer_id = floor(customer_id) THEN CAST(customer_id AS BIGINT) END AS customer_id, country
FROM stored_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
""")

_CLEAN = f"clean AS ({CLEAN_LINES_SQL})"
_MONEY = "CAST(coalesce(sum(CAST(TotalAmount AS DECIMAL(28,6))), 0) AS DOUBLE)"
_QTY = "coalesce(sum(quantity), 0.0)"

DAILY_SALES_SQL = f"""
WITH {_CLEAN}
SELECT CAST(invoice_date AS DATE) AS Date, {_MONEY} AS DailySales, {_QTY} AS DailyQuantity,
       count(DISTINCT invoice) AS DailyOrders
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1
"""

MONTHLY_SALES_SQL = f"""
WITH {_CLEAN}
SELECT Year, Month, {_MONEY} AS MonthlySales, {_QTY} AS MonthlyQuantity, count(DISTINCT invoice) AS MonthlyOrders
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

REFUND_SUMMARY_MONTHLY_SQL = f"""
WITH {_CLEAN}
SELECT Year, Month,
       CAST(coalesce(sum(CAST(TotalAmount AS DECIMAL(28,6))) FILTER (WHERE NOT Refund), 0) AS DOUBLE) AS gross_sales,
       CAST(-coalesce(sum(CAST(TotalAmount AS DECIMAL(28,6))) FILTER (WHERE Refund), 0) AS DOUBLE) AS refunds,
       {_MONEY} AS net_sales,
       count(*) FILTER (WHERE Refund) AS refund_lines,
       count(DISTINCT invoice) FILTER (WHERE Refund) AS refund_invoices
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH {_CLEAN}
SELECT stock_code, count(*) AS lines, {_QTY} AS quantity, {_MONEY} AS sales,
       count(DISTINCT invoice) AS invoices, count(*) FILTER (WHERE Refund) AS refund_lines
FROM clean GROUP BY 1
"""

COUNTRY_MONTHLY_SALES_SQL = f"""
WITH {_CLEAN}
SELECT country, Year, Month, {_MONEY} AS sales, {_QTY} AS quantity, count(DISTINCT invoice) AS orders
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT DayOfWeek, CAST(hour(invoice_date) AS INTEGER) AS hour, {_MONEY} AS sales, {_QTY} AS quantity,
       count(DISTINCT invoice) AS orders
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_CLEAN}, sizes AS (SELECT invoice, count(*) AS lines_per_invoice FROM clean GROUP BY 1)
SELECT lines_per_invoice, count(*) AS invoices FROM sizes GROUP BY 1
"""

_LINE_PAIRS = """
numbered AS (SELECT invoice, stock_code, row_number() OVER () AS rn FROM clean),
line_pairs AS (
  SELECT a.invoice, least(a.stock_code, b.stock_code) AS Product1, greatest(a.stock_code, b.stock_code) AS Product2
  FROM numbered a JOIN numbered b ON a.invoice = b.invoice AND a.rn < b.rn
),
freq AS (SELECT Product1, Product2, count(*) AS Frequency FROM line_pairs GROUP BY 1, 2),
lookup AS (SELECT DISTINCT stock_code, description FROM clean),
described AS (
  SELECT f.Product1, l1.description AS Product1_Description, f.Product2, l2.description AS Product2_Description, f.Frequency
  FROM freq f LEFT JOIN lookup l1 ON f.Product1 = l1.stock_code LEFT JOIN lookup l2 ON f.Product2 = l2.stock_code
)
"""

BASKET_PAIRS_SQL = f"WITH {_CLEAN}, {_LINE_PAIRS} SELECT invoice, Product1, Product2 FROM line_pairs"

PAIR_FREQUENCIES_SQL = f"WITH {_CLEAN}, {_LINE_PAIRS} SELECT * FROM freq"

PRODUCT_LOOKUP_SQL = f"WITH {_CLEAN} SELECT DISTINCT stock_code, description FROM clean"

DESCRIBE_PAIRS_SQL = f"WITH {_CLEAN}, {_LINE_PAIRS} SELECT * FROM described"

_RANKING = (
    "Frequency DESC, Product1 ASC NULLS FIRST, Product2 ASC NULLS FIRST, "
    "Product1_Description ASC NULLS FIRST, Product2_Description ASC NULLS FIRST"
)

TOP_PAIRS_SQL = f"WITH {_CLEAN}, {_LINE_PAIRS} SELECT * FROM described ORDER BY {_RANKING} LIMIT 1000"

PRODUCT_PAIR_SUMMARY_SQL = f"""
WITH {_CLEAN}, {_LINE_PAIRS}, top AS (SELECT * FROM described ORDER BY {_RANKING} LIMIT 1000)
SELECT Product1, coalesce(Product1_Description, '') AS Product1_Description, Product2,
       coalesce(Product2_Description, '') AS Product2_Description, Frequency
FROM top
"""

PAIR_BASKET_SUPPORT_SQL = f"""
WITH {_CLEAN}, codes AS (SELECT DISTINCT invoice, stock_code FROM clean)
SELECT a.stock_code AS Product1, b.stock_code AS Product2, count(*) AS baskets
FROM codes a JOIN codes b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
GROUP BY 1, 2
"""

TOP_PARTNERS_PER_PRODUCT_SQL = f"""
WITH {_CLEAN}, {_LINE_PAIRS},
both_ways AS (
  SELECT Product1 AS stock_code, Product2 AS partner, Frequency FROM freq WHERE Product1 <> Product2
  UNION ALL
  SELECT Product2, Product1, Frequency FROM freq WHERE Product1 <> Product2
),
ranked AS (
  SELECT stock_code, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY Frequency DESC, partner ASC) AS INTEGER) AS rank,
         partner, Frequency
  FROM both_ways
)
SELECT * FROM ranked WHERE rank <= 10
"""

_TS_TEXT = "coalesce(strftime(invoice_date, '%Y-%m-%d %H:%M:%S'), 'NaT')"
_CLEAN_COLS_AFTER_DATE = "price, customer_id, country, Refund, TotalAmount, Year, Month, Day, DayOfWeek"

TEMPORAL_TO_TEXT_SQL = f"""
WITH {_CLEAN}
SELECT invoice, stock_code, description, quantity, {_TS_TEXT} AS invoice_date, {_CLEAN_COLS_AFTER_DATE} FROM clean
"""

FILL_MISSING_NUMBERS_SQL = f"""
WITH {_CLEAN}
SELECT invoice, stock_code, description, coalesce(quantity, 0.0) AS quantity, invoice_date,
       coalesce(price, 0.0) AS price, coalesce(customer_id, 0) AS customer_id, country, Refund,
       coalesce(TotalAmount, 0.0) AS TotalAmount, coalesce(Year, 0) AS Year, coalesce(Month, 0) AS Month,
       coalesce(Day, 0) AS Day, coalesce(DayOfWeek, 0) AS DayOfWeek
FROM clean
"""


def _blank(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '0' THEN '' ELSE {col} END"


BLANK_ZERO_TEXT_SQL = f"""
WITH {_CLEAN}
SELECT {_blank('invoice')} AS invoice, {_blank('stock_code')} AS stock_code, {_blank('description')} AS description,
       quantity, invoice_date, price, customer_id, {_blank('country')} AS country,
       Refund, TotalAmount, Year, Month, Day, DayOfWeek
FROM clean
"""

EXPORT_FORMAT_SQL = f"""
WITH {_CLEAN}
SELECT {_blank('invoice')} AS invoice, {_blank('stock_code')} AS stock_code, {_blank('description')} AS description,
       coalesce(quantity, 0.0) AS quantity, {_TS_TEXT} AS invoice_date, coalesce(price, 0.0) AS price,
       coalesce(customer_id, 0) AS customer_id, {_blank('country')} AS country, Refund,
       coalesce(TotalAmount, 0.0) AS TotalAmount, coalesce(Year, 0) AS Year, coalesce(Month, 0) AS Month,
       coalesce(Day, 0) AS Day, coalesce(DayOfWeek, 0) AS DayOfWeek
FROM clean
"""

PREVIEW_ROWS_SQL = f"""
WITH {_CLEAN}
SELECT * FROM clean
ORDER BY invoice_date ASC NULLS LAST, invoice ASC NULLS FIRST, stock_code ASC NULLS FIRST,
         description ASC NULLS FIRST, quantity ASC NULLS FIRST, price ASC NULLS FIRST,
         customer_id ASC NULLS FIRST, country ASC NULLS FIRST, Refund ASC NULLS FIRST,
         TotalAmount ASC NULLS FIRST, Year ASC NULLS FIRST, Month ASC NULLS FIRST,
         Day ASC NULLS FIRST, DayOfWeek ASC NULLS FIRST
LIMIT 10000
"""

DELIMITED_LINES_SQL = (
    "SELECT concat_ws(chr(9), " + ", ".join(f"coalesce({c}, '')" for c in _RAW) + ") AS line FROM invoice_lines"
)

DUPLICATE_LINES_REPORT_SQL = (
    "SELECT " + ", ".join(_RAW) + ", count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) > 1"
)

_SUMMARY = f"""
summary AS (
  SELECT customer_id, count(DISTINCT invoice) AS invoices, count(*) AS lines, {_MONEY} AS net_sales,
         count(DISTINCT invoice) FILTER (WHERE Refund) AS refund_invoices,
         min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
  FROM clean WHERE customer_id IS NOT NULL GROUP BY 1
)"""

CUSTOMER_SUMMARY_SQL = f"WITH {_CLEAN}, {_SUMMARY} SELECT * FROM summary"

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM clean WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_customers
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 4
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_CLEAN}, {_SUMMARY},
latest AS (SELECT CAST(max(invoice_date) AS DATE) AS d FROM clean),
base AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_purchase AS DATE), (SELECT d FROM latest)) AS INTEGER) AS recency_days,
         invoices AS frequency, net_sales AS monetary
  FROM summary WHERE last_purchase IS NOT NULL
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM base
"""

ASSOCIATION_RULES_SQL = f"""
WITH {_CLEAN},
items AS (SELECT DISTINCT invoice, stock_code FROM clean),
total AS (SELECT count(DISTINCT invoice) AS n FROM clean),
support AS (SELECT stock_code, count(*) AS b FROM items GROUP BY 1),
pairs AS (
  SELECT a.stock_code AS x, c.stock_code AS y, count(*) AS baskets
  FROM items a JOIN items c ON a.invoice = c.invoice AND a.stock_code <> c.stock_code GROUP BY 1, 2
)
SELECT x AS antecedent, y AS consequent, baskets, baskets / n AS support, baskets / sa.b AS confidence,
       baskets / sa.b / (sc.b / n) AS lift
FROM pairs, total, support sa, support sc
WHERE sa.stock_code = x AND sc.stock_code = y AND baskets >= 0.001 * n
"""

REDELIVERED_FILE_DEDUP_SQL = """
SELECT file_name, landed_at, first_value(file_name) OVER w = file_name AS accepted,
       CASE WHEN first_value(file_name) OVER w = file_name THEN NULL ELSE first_value(file_name) OVER w END AS duplicate_of
FROM invoice_files
WINDOW w AS (PARTITION BY body ORDER BY landed_at, file_name)
"""

PRODUCT_CATALOGUE_SQL = f"""
WITH {_CLEAN},
wording AS (SELECT stock_code, description, count(*) AS n FROM clean WHERE description IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT stock_code, description, count(*) OVER (PARTITION BY stock_code) AS wordings,
           row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS place
    FROM wording
),
sold AS (
    SELECT stock_code, min(invoice_date) FILTER (NOT Refund) AS first_sold, max(invoice_date) FILTER (NOT Refund) AS last_sold
    FROM clean GROUP BY stock_code
)
SELECT stock_code, description, coalesce(wordings, 0) AS wordings, first_sold, last_sold
FROM sold LEFT JOIN (SELECT * FROM usual WHERE place = 1) USING (stock_code)
"""

REFUND_MATCHES_SQL = f"""
WITH {_CLEAN},
refund AS (SELECT *, row_number() OVER () AS line FROM clean WHERE Refund),
pair AS (
    SELECT r.line, p.invoice, p.invoice_date,
           row_number() OVER (PARTITION BY r.line ORDER BY p.invoice_date DESC, p.invoice DESC) AS place
    FROM refund r JOIN clean p
    ON p.quantity > 0 AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.invoice_date <= r.invoice_date
)
SELECT r.invoice, r.stock_code, r.quantity, r.invoice_date, r.customer_id, p.invoice AS purchase_invoice, p.invoice_date AS purchase_date
FROM refund r LEFT JOIN pair p ON p.line = r.line AND p.place = 1
"""

DAILY_SALES_TREND_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
day AS (SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS Date FROM daily),
line AS (SELECT Date, coalesce(DailySales, 0) AS DailySales FROM day LEFT JOIN daily USING (Date))
SELECT Date, DailySales,
       CASE WHEN row_number() OVER w > 6 THEN avg(DailySales) OVER (ORDER BY Date ROWS 6 PRECEDING) END AS average_7_days,
       lag(DailySales, 364) OVER w AS year_earlier
FROM line WINDOW w AS (ORDER BY Date)
"""

SUSPECT_LINES_SQL = f"""
WITH {_CLEAN},
usual AS (SELECT stock_code, median(quantity) AS usual_quantity, median(price) AS usual_price FROM clean WHERE quantity > 0 GROUP BY stock_code),
judged AS (
    SELECT invoice, stock_code, invoice_date, quantity, price, customer_id, TotalAmount, usual_quantity, usual_price,
           coalesce(abs(quantity) > 100 * usual_quantity, false) AS q, price > 10 * usual_price OR price * 10 < usual_price AS p
    FROM clean JOIN usual USING (stock_code)
)
SELECT * EXCLUDE (q, p), CASE WHEN q AND p THEN 'both' WHEN q THEN 'quantity' ELSE 'price' END AS reason FROM judged WHERE q OR p
"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH {_CLEAN},
dated AS (SELECT * FROM clean WHERE invoice_date IS NOT NULL),
month AS (
    SELECT Year, Month, row_number() OVER (ORDER BY Year, Month) AS i, coalesce(sum(TotalAmount), 0) AS sales,
           coalesce(sum(TotalAmount) FILTER (Refund), 0) AS refunds
    FROM dated GROUP BY Year, Month
),
product AS (
    SELECT i, stock_code, sum(quantity) AS q, sum(TotalAmount) AS s FROM dated JOIN month USING (Year, Month) WHERE quantity > 0 GROUP BY ALL
),
pair AS (
    SELECT coalesce(a.i, b.i + 1) AS i, a.q AS q1, a.s AS s1, b.q AS q0, b.s AS s0
    FROM product a FULL JOIN product b ON a.i = b.i + 1 AND a.stock_code = b.stock_code
),
effect AS (
    SELECT i, sum((q1 - q0) * s0 / q0) AS v, sum(s1 - q1 * s0 / q0) AS p, sum(s1) FILTER (q0 IS NULL) AS n, -sum(s0) FILTER (q1 IS NULL) AS d
    FROM pair GROUP BY i
)
SELECT m.Year, m.Month, m.sales, b.sales AS sales_before, coalesce(v, 0) AS volume_effect, coalesce(p, 0) AS price_effect,
       coalesce(n, 0) AS new_products, coalesce(d, 0) AS dropped_products, m.refunds - b.refunds AS refunds_effect
FROM month m JOIN month b ON b.i = m.i - 1 LEFT JOIN effect e ON e.i = m.i
"""
