"""What each named query returns, stated in plain SQL (DuckDB dialect).

Every statement runs over the exports registered as views under their own
names (order_lines, customer_master, product_master, order_submissions,
intake_log) and gives the same rows as the Spark query of the same name in
``bloomstar.plans.jobs``.  The tests compare the two; money stays decimal on
both sides.  Estimates, forecasts and clusters have no statement here.
"""

from __future__ import annotations

from bloomstar.functions.text import UNICODE_WHITESPACE
from bloomstar.operators.validation import RULES


def _parse_date(e: str) -> str:
    return (f"CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND substr({e}, 1, 4) <> '0000' THEN CAST(try_strptime({e}, '%Y-%m-%d') AS DATE) END")


def _model_ctes(order_lines: str = "order_lines") -> str:
    return f"""
stg_orders AS (SELECT * FROM {order_lines} WHERE quantity > 0 AND unit_price > 0),
stg_products AS (SELECT * FROM product_master WHERE cost >= 0),
dim_products AS (SELECT DISTINCT sku, category, cost FROM stg_products),
dim_customers AS (SELECT DISTINCT customer_id, name, country, segment FROM customer_master),
fact_p AS (
  SELECT o.order_id, o.customer_id, o.sku, o.quantity, o.unit_price,
         {_parse_date('o.order_date')} AS order_date, o.channel,
         CAST(o.quantity * o.unit_price AS DECIMAL(29,2)) AS total_sales,
         CAST(o.quantity * (o.unit_price - p.cost) AS DECIMAL(30,2)) AS margin,
         p.category, p.cost
  FROM stg_orders o JOIN dim_products p ON o.sku = p.sku),
fact_orders AS (
  SELECT order_id, customer_id, sku, quantity, unit_price, order_date, channel, total_sales, margin
  FROM fact_p),
star_orders AS (
  SELECT f.order_id, f.customer_id, f.sku, f.quantity, f.unit_price, f.order_date, f.channel,
         f.total_sales, f.margin, c.name, c.country, c.segment, f.category, f.cost
  FROM fact_p f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id)"""


MODEL = "WITH " + _model_ctes()
LINE_COLS = "order_id, customer_id, sku, quantity, unit_price, order_date, channel"
SUMS = "CAST(SUM(total_sales) AS DECIMAL(38,2))"
MARGINS = "CAST(SUM(margin) AS DECIMAL(38,2))"


def _kpis(where: str = "") -> str:
    return (f"{SUMS} AS total_sales, {MARGINS} AS total_margin, "
            f"CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, "
            f"CASE WHEN COUNT(DISTINCT order_id) > 0 THEN CAST(SUM(total_sales) AS DOUBLE) "
            f"/ COUNT(DISTINCT order_id) END AS average_ticket")


STG_ORDERS = f"{MODEL} SELECT * FROM stg_orders"
STG_PRODUCTS = f"{MODEL} SELECT * FROM stg_products"
STG_CUSTOMERS = "SELECT * FROM customer_master"
DIM_CUSTOMERS = f"{MODEL} SELECT * FROM dim_customers"
DIM_PRODUCTS = f"{MODEL} SELECT * FROM dim_products"
FACT_ORDERS = f"{MODEL} SELECT * FROM fact_orders"
STAR_ORDERS = f"{MODEL} SELECT * FROM star_orders"

STAGING_QUARANTINE = f"""
SELECT {LINE_COLS},
       CASE WHEN quantity IS NULL THEN 'quantity_missing'
            WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN unit_price IS NULL THEN 'price_missing'
            ELSE 'price_not_positive' END AS reason
FROM order_lines
WHERE quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0"""

DQ_DUPLICATE_ORDERS = """
SELECT order_id, COUNT(*) AS n_rows FROM order_lines WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) > 1"""
DQ_DUPLICATE_CUSTOMERS = """
SELECT customer_id, COUNT(*) AS n_rows FROM customer_master WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) > 1"""
DQ_DUPLICATE_PRODUCTS = """
SELECT sku, COUNT(*) AS n_rows FROM product_master WHERE sku IS NOT NULL
GROUP BY sku HAVING COUNT(*) > 1"""
DQ_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM order_lines"
    for c in ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"])
DQ_INVALID_AMOUNTS = "SELECT * FROM order_lines WHERE quantity <= 0 OR unit_price <= 0"
DQ_INVALID_DATES = f"SELECT * FROM order_lines WHERE order_date IS NOT NULL AND ({_parse_date('order_date')}) IS NULL"
DQ_ORPHAN_CUSTOMERS = """
SELECT * FROM order_lines o WHERE customer_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)"""
DQ_ORPHAN_SKUS = """
SELECT * FROM order_lines o WHERE sku IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM product_master p WHERE p.sku = o.sku)"""
DQ_INVALID_PRODUCTS = "SELECT * FROM product_master WHERE sku IS NULL OR category IS NULL OR cost IS NULL OR cost < 0"
DQ_LINES_LOST_FROM_FACT = f"""{MODEL}
SELECT CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,2)) AS lost_sales
FROM stg_orders o WHERE o.sku IS NULL OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.sku = o.sku)"""


def _count(check_table: str, check: str, sql: str) -> str:
    return f"SELECT '{check_table}' AS table_name, '{check}' AS check_name, CAST(({sql}) AS BIGINT) AS n_violations"


DATA_QUALITY_REVIEW = " UNION ALL ".join([
    _count("order_lines", "duplicate_order_ids", f"SELECT COUNT(*) FROM ({DQ_DUPLICATE_ORDERS})"),
    *[_count("order_lines", f"null_{c}", f"SELECT COUNT(*) FROM order_lines WHERE {c} IS NULL")
      for c in ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]],
    _count("order_lines", "invalid_amounts", f"SELECT COUNT(*) FROM ({DQ_INVALID_AMOUNTS})"),
    _count("order_lines", "orphan_customers", f"SELECT COUNT(*) FROM ({DQ_ORPHAN_CUSTOMERS})"),
    _count("order_lines", "orphan_skus", f"SELECT COUNT(*) FROM ({DQ_ORPHAN_SKUS})"),
    _count("order_lines", "invalid_dates", f"SELECT COUNT(*) FROM ({DQ_INVALID_DATES})"),
    _count("customer_master", "duplicate_keys", f"SELECT COUNT(*) FROM ({DQ_DUPLICATE_CUSTOMERS})"),
    _count("product_master", "duplicate_keys", f"SELECT COUNT(*) FROM ({DQ_DUPLICATE_PRODUCTS})"),
    _count("product_master", "invalid_products", f"SELECT COUNT(*) FROM ({DQ_INVALID_PRODUCTS})"),
])

LOAD_RAW_TABLES = """
SELECT 'order_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM order_lines
UNION ALL SELECT 'customer_master', COUNT(*) FROM customer_master
UNION ALL SELECT 'product_master', COUNT(*) FROM product_master"""

TOTAL_SALES = f"{MODEL} SELECT {SUMS} AS total_sales FROM fact_orders"
TOTAL_MARGIN = f"{MODEL} SELECT {MARGINS} AS total_margin FROM fact_orders"
ORDER_COUNT = f"{MODEL} SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count FROM fact_orders"
AVERAGE_TICKET = f"{MODEL} SELECT CASE WHEN COUNT(DISTINCT order_id) > 0 THEN CAST(SUM(total_sales) AS DOUBLE) / COUNT(DISTINCT order_id) END AS average_ticket FROM fact_orders"
KPI_SUMMARY = f"{MODEL} SELECT {_kpis()} FROM fact_orders"
SALES_BY_MONTH = f"""{MODEL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, {SUMS} AS total_sales
FROM fact_orders GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""
SALES_BY_CHANNEL = f"{MODEL} SELECT channel, {SUMS} AS total_sales FROM fact_orders GROUP BY channel"
MARGIN_BY_CATEGORY = f"{MODEL} SELECT category, {MARGINS} AS total_margin FROM star_orders GROUP BY category"
TOP_CUSTOMERS = f"""{MODEL},
rev AS (SELECT customer_id, {SUMS} AS total_sales FROM star_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.customer_id, c.name, r.total_sales FROM rev r LEFT JOIN dim_customers c ON r.customer_id = c.customer_id
ORDER BY r.total_sales DESC, r.customer_id ASC LIMIT 10"""


def _top_products(order: str) -> str:
    return f"""{MODEL}
SELECT sku, category, CAST(SUM(quantity) AS BIGINT) AS units, {SUMS} AS total_sales
FROM star_orders WHERE sku IS NOT NULL GROUP BY sku, category
ORDER BY {order} DESC, sku ASC LIMIT 10"""


TOP_PRODUCTS = _top_products("units")
TOP_PRODUCTS_BY_REVENUE = _top_products("total_sales")

KPI_BY_COUNTRY = f"{MODEL} SELECT country, {_kpis()} FROM star_orders GROUP BY country"
KPI_BY_MONTH_CHANNEL = f"""{MODEL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel, {_kpis()}
FROM fact_orders GROUP BY 1, 2"""
KPI_CELLS = f"""{MODEL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel, category, country,
       CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units,
       {SUMS} AS total_sales, {MARGINS} AS total_margin,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM star_orders GROUP BY 1, 2, 3, 4"""
TOP_CUSTOMERS_BY_COUNTRY = f"""{MODEL},
rev AS (SELECT country, customer_id, {SUMS} AS total_sales FROM star_orders
        WHERE customer_id IS NOT NULL GROUP BY country, customer_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, customer_id ASC) AS INTEGER)
           AS rank_in_country FROM rev)
SELECT r.country, r.rank_in_country, r.customer_id, c.name, r.total_sales
FROM ranked r LEFT JOIN dim_customers c ON r.customer_id = c.customer_id WHERE r.rank_in_country <= 10"""

FILTER_DATES = f"{MODEL} SELECT * FROM fact_orders WHERE order_date >= DATE '2024-02-01' AND order_date <= DATE '2024-02-29'"
FILTER_CHANNELS = f"{MODEL} SELECT * FROM fact_orders WHERE channel IN ('web', 'Web') OR channel IS NULL"
FILTER_CATEGORIES = f"{MODEL} SELECT * FROM star_orders WHERE category IN ('Bouquet', 'Wedding')"
FILTER_COUNTRIES = f"{MODEL} SELECT * FROM star_orders WHERE country IN ('Peru', 'Chile') OR country IS NULL"
SLICE_WHERE = """order_date >= DATE '2024-02-01' AND order_date <= DATE '2024-05-31'
  AND channel IN ('web', 'store') AND category IN ('Bouquet', 'Gift Set')
  AND (country = 'Colombia' OR country IS NULL)"""
SLICE_SALES = f"{MODEL} SELECT * FROM star_orders WHERE {SLICE_WHERE}"
SLICED_KPI_SUMMARY = f"{MODEL} SELECT {_kpis()} FROM star_orders WHERE {SLICE_WHERE}"


def dashboard_sql(order_lines: str = "order_lines") -> str:
    """The nine panels; the ticket is rounded half up to six places in integer arithmetic."""
    return f"""WITH {_model_ctes(order_lines)},
k AS (SELECT SUM(total_sales) AS s, SUM(margin) AS m, COUNT(DISTINCT order_id) AS n FROM star_orders),
t AS (SELECT CASE WHEN n > 0 THEN
        (CAST(s * 100 AS HUGEINT) * 10000 + (n // 2)) // n END AS micros FROM k),
panels AS (
  SELECT 'total_sales' AS panel, CAST(NULL AS VARCHAR) AS label, CAST(s AS DECIMAL(38,6)) AS value FROM k
  UNION ALL SELECT 'total_margin', NULL, CAST(m AS DECIMAL(38,6)) FROM k
  UNION ALL SELECT 'order_count', NULL, CAST(n AS DECIMAL(38,6)) FROM k
  UNION ALL SELECT 'average_ticket', NULL,
        CAST(CAST(micros AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) FROM t
  UNION ALL SELECT 'sales_by_month', strftime(date_trunc('month', order_date), '%Y-%m'),
        CAST(SUM(total_sales) AS DECIMAL(38,6)) FROM star_orders GROUP BY 2
  UNION ALL SELECT 'sales_by_channel', channel, CAST(SUM(total_sales) AS DECIMAL(38,6)) FROM star_orders GROUP BY 2
  UNION ALL SELECT 'margin_by_category', category, CAST(SUM(margin) AS DECIMAL(38,6)) FROM star_orders GROUP BY 2
  UNION ALL SELECT * FROM (
    SELECT 'top_customers', customer_id, CAST(SUM(total_sales) AS DECIMAL(38,6)) AS v FROM star_orders
    WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY v DESC, customer_id ASC LIMIT 10)
  UNION ALL SELECT * FROM (
    SELECT 'top_products', sku, CAST(SUM(quantity) AS DECIMAL(38,6)) AS v FROM star_orders
    WHERE sku IS NOT NULL GROUP BY sku ORDER BY v DESC, sku ASC LIMIT 10))
SELECT panel, label, value FROM panels"""


KPI_DASHBOARD = dashboard_sql()
FULL_REFRESH_RUN = KPI_DASHBOARD
RECONCILE_KPIS = f"""
WITH e AS ({dashboard_sql()}),
p AS ({dashboard_sql("(SELECT * FROM order_lines WHERE order_date IS NULL OR NOT starts_with(order_date, '2025-12'))")})
SELECT COALESCE(e.panel, p.panel) AS panel,
       CASE WHEN e.panel IS NOT NULL THEN e.label ELSE p.label END AS label,
       e.value AS expected, p.value AS published,
       COALESCE(e.value = p.value, false) AS matches
FROM e FULL OUTER JOIN p ON e.panel IS NOT DISTINCT FROM p.panel AND e.label IS NOT DISTINCT FROM p.label"""

REFRESH_STAR_MODEL = f"{MODEL} SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_orders"

# -- intake -------------------------------------------------------------------------

_WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _message_case(code: str) -> str:
    return "CASE " + " ".join(f"WHEN {code} = '{c}' THEN '{m}'" for c, m in RULES) + " END"


def validated_sql(strict_cents: bool = False) -> str:
    cents_rule = ""
    if strict_cents:
        cents_rule = """WHEN isnan(p) OR isinf(p) THEN 'price_not_cents'
            WHEN p_exact IS NOT NULL AND p_exact <> round(p_exact, 2) THEN 'price_not_cents'"""
    return f"""
ws AS (SELECT {_WS} AS w),
trimmed AS (
  SELECT s.*, trim(s.order_id, w) AS t_order_id, trim(s.customer_id, w) AS t_customer_id,
         trim(s.sku, w) AS t_sku, trim(s.channel, w) AS t_channel,
         trim(s.quantity, w) AS tq, trim(s.unit_price, w) AS tp
  FROM order_submissions s, ws),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tq, '[+-]?[0-9]+') THEN TRY_CAST(tq AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(tp, '{_DECIMAL}') THEN TRY_CAST(tp AS DOUBLE)
         WHEN regexp_full_match(lower(tp), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
         WHEN regexp_full_match(lower(tp), '[+]?inf(inity)?') THEN CAST('inf' AS DOUBLE)
         WHEN regexp_full_match(lower(tp), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(tp, '{_DECIMAL}') THEN TRY_CAST(tp AS DECIMAL(38,20)) END AS p_exact,
    {_parse_date('order_date')} AS d
  FROM trimmed),
ck AS (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL),
sk AS (SELECT DISTINCT sku FROM product_master WHERE sku IS NOT NULL AND cost >= 0),
coded AS (
  SELECT p.*, round(p.p_exact, 2) AS p_cents,
    CASE
      WHEN q IS NULL OR p IS NULL THEN 'malformed'
      WHEN t_order_id IS NULL OR t_order_id = '' OR t_customer_id IS NULL OR t_customer_id = ''
        OR t_sku IS NULL OR t_sku = '' OR t_channel IS NULL OR t_channel = ''
        OR order_date IS NULL OR order_date = '' THEN 'required'
      WHEN length(t_order_id) > 20 THEN 'order_id_too_long'
      WHEN length(t_customer_id) > 20 THEN 'customer_id_too_long'
      WHEN length(t_sku) > 20 THEN 'sku_too_long'
      WHEN length(t_channel) > 50 THEN 'channel_too_long'
      WHEN q <= 0 THEN 'quantity_not_positive'
      WHEN p <= 0 THEN 'price_not_positive'
      {cents_rule}
      WHEN d IS NULL THEN 'bad_date'
      WHEN ck.customer_id IS NULL THEN 'unknown_customer'
      WHEN sk.sku IS NULL THEN 'unknown_sku'
      WHEN NOT (q BETWEEN -2147483648 AND 2147483647) OR round(p_exact, 2) IS NULL
        OR round(p_exact, 2) <= 0 OR round(p_exact, 2) >= 10000000000000000 THEN 'not_storable'
    END AS error_code
  FROM parsed p
  LEFT JOIN ck ON ck.customer_id = p.t_customer_id
  LEFT JOIN sk ON sk.sku = p.t_sku),
validated AS (SELECT *, {_message_case('error_code')} AS error_message FROM coded),
accepted AS (
  SELECT seq, received_at, t_order_id AS order_id, t_customer_id AS customer_id, t_sku AS sku,
         CAST(q AS INTEGER) AS quantity, CAST(p_cents AS DECIMAL(18,2)) AS unit_price,
         d AS order_date, t_channel AS channel
  FROM validated WHERE error_code IS NULL),
with_ids AS (
  SELECT (SELECT COALESCE(MAX(id), 0) FROM intake_log) + row_number() OVER (ORDER BY seq) AS id, *
  FROM accepted),
appended AS (
  SELECT CAST(id AS BIGINT) AS id, order_id, customer_id, sku, quantity, unit_price, order_date,
         channel, received_at AS created_at FROM with_ids)"""


VALIDATED = "WITH " + validated_sql()
VALIDATE_SUBMISSIONS = f"{VALIDATED} SELECT seq, error_code, error_message FROM validated"
VALIDATE_SUBMISSIONS_STRICT = f"WITH {validated_sql(True)} SELECT seq, error_code, error_message FROM validated"
ACCEPTED_SUBMISSIONS = f"{VALIDATED} SELECT * FROM accepted"
INTAKE_REJECTS = f"""{VALIDATED}
SELECT seq, received_at, order_id, customer_id, sku, quantity, unit_price, order_date, channel,
       error_code, error_message FROM validated WHERE error_code IS NOT NULL"""
REJECTION_SUMMARY = f"{VALIDATED} SELECT error_code, CAST(COUNT(*) AS BIGINT) AS n_submissions FROM validated GROUP BY error_code"
STREAM_REJECTION_COUNTS = REJECTION_SUMMARY
STREAM_LOST_ORDERS = f"""{VALIDATED},
opened AS (SELECT *, MIN(received_at) OVER (PARTITION BY t_order_id) AS opened_at FROM validated WHERE t_order_id <> '')
SELECT t_order_id, opened_at, COUNT(*), last(t_customer_id ORDER BY received_at, seq), last(error_code ORDER BY received_at, seq)
FROM opened WHERE received_at <= opened_at + INTERVAL 24 HOUR
GROUP BY t_order_id, opened_at HAVING COUNT(*) = COUNT(error_code)"""
COERCE_SUBMISSIONS = f"{VALIDATED} SELECT seq, q AS quantity_value, p AS price_value FROM validated"
ASSIGN_INTAKE_IDS = f"{VALIDATED} SELECT seq, CAST(id AS BIGINT) AS id FROM with_ids"
INTAKE_BATCH_LOAD = f"{VALIDATED} SELECT * FROM appended"
INTAKE_STREAM = INTAKE_BATCH_LOAD
APPEND_INTAKE = f"""{VALIDATED}
SELECT id, order_id, customer_id, sku, quantity, unit_price, order_date, channel, created_at FROM intake_log
UNION ALL SELECT * FROM appended"""
INTAKE_INCREMENTAL_BATCHES = APPEND_INTAKE
STREAM_HOURLY_INTAKE = f"""{VALIDATED}
SELECT date_trunc('hour', received_at) AS window_start, CAST(COUNT(*) AS BIGINT) AS n_forms,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS sales
FROM accepted GROUP BY 1"""
STREAM_RUNNING_KPIS = f"""{VALIDATED}
SELECT CAST(COUNT(*) AS BIGINT) AS n_forms, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(38,2)) AS sales
FROM accepted"""
KNOWN_CUSTOMERS = f"""WITH ws AS (SELECT {_WS} AS w)
SELECT s.seq, trim(s.customer_id, w) AS customer_id FROM order_submissions s, ws
WHERE trim(s.customer_id, w) IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)"""
KNOWN_SKUS = f"""WITH ws AS (SELECT {_WS} AS w)
SELECT s.seq, trim(s.sku, w) AS sku FROM order_submissions s, ws
WHERE trim(s.sku, w) IN (SELECT sku FROM product_master WHERE sku IS NOT NULL AND cost >= 0)"""
RESET_INTAKE = "SELECT * FROM intake_log WHERE false"
LIST_ORDERS = "SELECT * FROM intake_log ORDER BY id DESC"
RECENT_ORDERS = """
SELECT *, '$' || CAST(unit_price AS VARCHAR) AS price_text FROM intake_log ORDER BY id DESC LIMIT 10"""
APPROX_TOP_PRODUCTS = f"""{MODEL},
u AS (SELECT sku, SUM(quantity) AS units FROM fact_orders WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, CAST(units AS DOUBLE) AS approx_units FROM u
WHERE units >= 0.01 * (SELECT SUM(quantity) FROM fact_orders)"""


_FOLD = "lower(trim({k}, (SELECT w FROM ws)))"
DQ_NEAR_MISS_KEYS = f"""WITH ws AS (SELECT {_WS} AS w),
ck AS (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL),
sk AS (SELECT DISTINCT sku FROM product_master WHERE sku IS NOT NULL),
oc AS (SELECT customer_id, COUNT(*) AS n FROM order_lines WHERE customer_id IS NOT NULL
       AND customer_id NOT IN (SELECT customer_id FROM ck) GROUP BY customer_id),
os AS (SELECT sku, COUNT(*) AS n FROM order_lines WHERE sku IS NOT NULL
       AND sku NOT IN (SELECT sku FROM sk) GROUP BY sku)
SELECT 'customer_id' AS key_type, oc.customer_id AS raw_key, ck.customer_id AS matched_key,
       CAST(oc.n AS BIGINT) AS n_lines
FROM oc JOIN ck ON {_FOLD.format(k="oc.customer_id")} = {_FOLD.format(k="ck.customer_id")}
UNION ALL
SELECT 'sku', os.sku, sk.sku, CAST(os.n AS BIGINT)
FROM os JOIN sk ON {_FOLD.format(k="os.sku")} = {_FOLD.format(k="sk.sku")}"""

CHANNEL_VARIANTS = f"""WITH ws AS (SELECT {_WS} AS w),
v AS (SELECT channel, COUNT(*) AS n_lines FROM order_lines GROUP BY channel),
c AS (SELECT *, regexp_replace(lower(trim(channel, (SELECT w FROM ws))), '\\s+', '', 'g') AS canonical FROM v)
SELECT canonical, channel, CAST(n_lines AS BIGINT) AS n_lines,
       CAST(COUNT(*) OVER (PARTITION BY canonical) AS BIGINT) AS n_variants FROM c"""

REPEATED_SUBMISSIONS = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY seq) AS pos FROM order_submissions)
SELECT b.seq, a.seq AS previous_seq, b.order_id
FROM p b JOIN p a ON b.pos = a.pos + 1
WHERE b.order_id IS NOT DISTINCT FROM a.order_id AND b.customer_id IS NOT DISTINCT FROM a.customer_id
  AND b.sku IS NOT DISTINCT FROM a.sku AND b.quantity IS NOT DISTINCT FROM a.quantity
  AND b.unit_price IS NOT DISTINCT FROM a.unit_price AND b.order_date IS NOT DISTINCT FROM a.order_date
  AND b.channel IS NOT DISTINCT FROM a.channel"""


CUSTOMER_COHORT_RETENTION = f"""{MODEL},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month),
counts AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since_first,
                  COUNT(*) AS n_customers
           FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since_first, CAST(c.n_customers AS BIGINT) AS n_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, c.n_customers / s.cohort_size AS retention
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month"""


INTAKE_LATENESS = """
WITH p AS (SELECT seq, received_at,
                  MAX(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM order_submissions),
l AS (SELECT received_at, CASE WHEN prev_max > received_at
                               THEN date_diff('microsecond', received_at, prev_max) ELSE 0 END AS late_us FROM p)
SELECT CAST(received_at AS DATE) AS received_day, CAST(COUNT(*) AS BIGINT) AS n_forms,
       CAST(COUNT(*) FILTER (WHERE late_us > 0) AS BIGINT) AS n_late,
       MAX(late_us) / 3600000000.0 AS max_late_hours
FROM l GROUP BY 1"""


WEB_ORDERS_VS_FACT = f"""{MODEL},
f AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, channel AS c,
             CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS s, COUNT(DISTINCT order_id) AS n
      FROM fact_orders GROUP BY 1, 2),
w AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, channel AS c,
             CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS s, COUNT(DISTINCT order_id) AS n
      FROM intake_log GROUP BY 1, 2)
SELECT CASE WHEN f.s IS NOT NULL THEN f.m ELSE w.m END AS order_month,
       CASE WHEN f.s IS NOT NULL THEN f.c ELSE w.c END AS channel,
       f.s AS fact_sales, CAST(COALESCE(f.n, 0) AS BIGINT) AS fact_orders,
       w.s AS web_sales, CAST(COALESCE(w.n, 0) AS BIGINT) AS web_orders
FROM f FULL OUTER JOIN w ON f.m IS NOT DISTINCT FROM w.m AND f.c IS NOT DISTINCT FROM w.c"""


COMPANION_PRODUCTS = f"""{MODEL},
held AS (SELECT DISTINCT order_id, sku FROM fact_orders WHERE order_id IS NOT NULL AND sku IS NOT NULL),
pairs AS (SELECT a.sku, b.sku AS companion_sku, CAST(COUNT(*) AS BIGINT) AS n_orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY 1, 2),
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY sku ORDER BY n_orders DESC, companion_sku) AS INTEGER) AS position
           FROM pairs),
totals AS (SELECT sku, COUNT(*) AS n FROM held GROUP BY sku)
SELECT p.sku, p.companion_sku, p.position, p.n_orders, p.n_orders / t.n AS share
FROM placed p JOIN totals t ON p.sku = t.sku WHERE p.position <= 10"""


DQ_CONFLICTING_ORDERS = """
SELECT * FROM (
  SELECT order_id, COUNT(*) AS n_rows,
         COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n_customers,
         COUNT(DISTINCT order_date) + MAX(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) AS n_dates,
         COUNT(DISTINCT channel) + MAX(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) AS n_channels
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE n_customers > 1 OR n_dates > 1 OR n_channels > 1"""

PRICE_AS_OF = f"""
WITH accepted AS ({ACCEPTED_SUBMISSIONS}), fact AS ({FACT_ORDERS}),
paid AS (SELECT sku, order_date, CAST(SUM(total_sales) AS DOUBLE) / SUM(quantity) AS price
         FROM fact WHERE order_date IS NOT NULL GROUP BY sku, order_date)
SELECT a.seq, a.sku, a.order_date, a.unit_price, p.order_date AS last_date, p.price AS last_price,
       CAST(a.unit_price AS DOUBLE) / p.price AS price_ratio
FROM accepted a ASOF LEFT JOIN paid p ON a.sku = p.sku AND a.order_date > p.order_date"""

SALES_CHANGE_DRIVERS = f"""
{MODEL}, months AS (
  SELECT category, sku, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         SUM(total_sales) AS sales, SUM(quantity) AS units
  FROM fact_p WHERE order_date IS NOT NULL GROUP BY ALL),
present AS (SELECT DISTINCT order_month, category FROM months),
skus AS (
  SELECT COALESCE(n.order_month, CAST(b.order_month + INTERVAL 1 YEAR AS DATE)) AS order_month,
         CASE WHEN n.sku IS NULL THEN b.category ELSE n.category END AS category,
         n.sales AS s, n.units AS u, b.sales AS s0, b.units AS u0
  FROM months n FULL JOIN months b ON n.sku = b.sku AND n.order_month = CAST(b.order_month + INTERVAL 1 YEAR AS DATE))
SELECT p.order_month, p.category, CAST(SUM(COALESCE(s, 0)) AS DECIMAL(38,2)), CAST(SUM(COALESCE(s0, 0)) AS DECIMAL(38,2)),
       SUM(COALESCE((u - u0) * (CAST(s0 AS DOUBLE) / u0), 0)),
       SUM(COALESCE((CAST(s AS DOUBLE) / u - CAST(s0 AS DOUBLE) / u0) * u, 0)),
       CAST(SUM(CASE WHEN s IS NULL THEN -s0 WHEN s0 IS NULL THEN s ELSE 0 END) AS DECIMAL(38,2))
FROM present p JOIN skus k ON p.order_month = k.order_month AND p.category IS NOT DISTINCT FROM k.category
GROUP BY p.order_month, p.category"""

PURCHASE_SEQUENCES = f"""
{MODEL}, bought AS (
  SELECT DISTINCT customer_id, order_date, sku FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
visits AS (
  SELECT customer_id, order_date, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date) AS visit,
         COUNT(*) OVER (PARTITION BY customer_id) AS n_visits
  FROM (SELECT DISTINCT customer_id, order_date FROM bought)),
numbered AS (SELECT * FROM bought JOIN visits USING (customer_id, order_date)),
pairs AS (
  SELECT a.sku, b.sku AS next_sku, COUNT(DISTINCT a.customer_id) AS n_customers
  FROM numbered a JOIN numbered b ON a.customer_id = b.customer_id AND b.visit = a.visit + 1 GROUP BY ALL),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY n_customers DESC, next_sku) AS position FROM pairs)
SELECT p.sku, p.next_sku, CAST(p.position AS INT), p.n_customers,
       p.n_customers / (SELECT COUNT(DISTINCT customer_id) FROM numbered n WHERE n.sku = p.sku AND visit < n_visits),
       (SELECT COUNT(DISTINCT customer_id) FROM numbered n WHERE n.sku = p.next_sku AND visit > 1)
         / (SELECT COUNT(DISTINCT customer_id) FROM visits WHERE n_visits > 1)
FROM placed p WHERE p.position <= 10"""


def by_query() -> dict[str, str]:
    """Query name -> statement, for every query that has one."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and not name.startswith("_")
            and name not in {"MODEL", "LINE_COLS", "SUMS", "MARGINS", "SLICE_WHERE", "VALIDATED",
                             "UNICODE_WHITESPACE", "_FOLD"}}
