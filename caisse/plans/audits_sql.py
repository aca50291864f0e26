"""Reference SQL (DuckDB dialect) for the raw-data audits and weather loads,
used by the tests."""

from caisse.plans.sales_sql import ITEM_CATEGORIES_CTE, KEPT_ORDERS_CTE
from caisse.schemas import TILL_TABLES, WEATHER_MEASURES

_ACCEPTED = "upper(trim(dim_status)) = 'ACCEPTED' AND m_amount IS NOT NULL"

STALE_ORDER_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM till_orders WHERE id_order IS NOT NULL AND id_store IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY id_order, id_store
      ORDER BY date_closed ASC NULLS LAST, id_table ASC NULLS FIRST, id_waiter ASC NULLS FIRST,
               id_device ASC NULLS FIRST, date_opened ASC NULLS FIRST, dim_status ASC NULLS FIRST,
               dim_source ASC NULLS FIRST, m_nb_customer ASC NULLS FIRST,
               m_cached_payed ASC NULLS FIRST, m_cached_price ASC NULLS FIRST) AS first_rn,
    row_number() OVER (PARTITION BY id_order, id_store
      ORDER BY date_closed DESC NULLS LAST, id_table ASC NULLS FIRST, id_waiter ASC NULLS FIRST,
               id_device ASC NULLS FIRST, date_opened ASC NULLS FIRST, dim_status ASC NULLS FIRST,
               dim_source ASC NULLS FIRST, m_nb_customer ASC NULLS FIRST,
               m_cached_payed ASC NULLS FIRST, m_cached_price ASC NULLS FIRST) AS last_rn
  FROM v)
SELECT id_order, id_store, count(*) AS versions, min(date_closed) AS first_closed,
       max(date_closed) AS last_closed,
       any_value(CASE WHEN first_rn = 1 THEN m_cached_price END) AS first_price,
       any_value(CASE WHEN last_rn = 1 THEN m_cached_price END) AS last_price
FROM r GROUP BY id_order, id_store HAVING count(*) >= 2"""

ORPHAN_LINES_SQL = """
SELECT id_order_line, id_order, date_created, m_total_price_inc_vat, dim_name_translated
FROM order_details d
WHERE d.id_order IS NULL
   OR NOT EXISTS (SELECT 1 FROM till_orders o WHERE o.id_order = d.id_order)"""

ORDER_ID_STORE_COLLISIONS_SQL = """
WITH s AS (SELECT id_order, count(DISTINCT id_store) AS stores FROM till_orders
           WHERE id_order IS NOT NULL GROUP BY id_order HAVING count(DISTINCT id_store) >= 2)
SELECT s.id_order, s.stores,
       (SELECT count(*) FROM order_details d WHERE d.id_order = s.id_order) AS lines
FROM s"""

UNPAID_ORDERS_SQL = "WITH " + KEPT_ORDERS_CTE + f"""
SELECT id_order, id_store, date_closed, m_cached_price FROM kept k
WHERE upper(trim(dim_status)) = 'CLOSED' AND m_cached_price > 0
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.id_order = k.id_order AND {_ACCEPTED})"""

BILL_RECONCILIATION_SQL = "WITH " + KEPT_ORDERS_CTE + f""",
l AS (SELECT id_order, sum(CAST(m_total_price_inc_vat AS DECIMAL(24,9))) AS lines_total FROM (
        SELECT DISTINCT ON (id_order_line) id_order_line, id_order, m_total_price_inc_vat
        FROM order_details WHERE m_unit_price > 0 AND id_order IS NOT NULL)
      GROUP BY id_order),
p AS (SELECT id_order, sum(CAST(m_amount AS DECIMAL(24,9))) AS paid_total FROM (
        SELECT DISTINCT ON (id_pay) id_pay, id_order, m_amount FROM payments
        WHERE {_ACCEPTED} AND id_order IS NOT NULL)
      GROUP BY id_order)
SELECT k.id_order, k.id_store, k.m_cached_price AS order_price,
       CAST(COALESCE(l.lines_total, 0) AS DOUBLE) AS lines_total,
       CAST(COALESCE(p.paid_total, 0) AS DOUBLE) AS paid_total,
       CAST(COALESCE(l.lines_total, 0) - CAST(k.m_cached_price AS DECIMAL(24,9)) AS DOUBLE)
         AS price_gap,
       CAST(COALESCE(p.paid_total, 0) - CAST(k.m_cached_price AS DECIMAL(24,9)) AS DOUBLE)
         AS pay_gap,
       abs(COALESCE(l.lines_total, 0) - CAST(k.m_cached_price AS DECIMAL(24,9))) < 0.005
         AS price_matches
FROM kept k LEFT JOIN l ON k.id_order = l.id_order LEFT JOIN p ON k.id_order = p.id_order"""

_ORDER_STORE_CTE = """
os AS (
  SELECT id_order, id_store FROM (
    SELECT id_order, id_store, row_number() OVER (
      PARTITION BY id_order ORDER BY date_closed DESC NULLS LAST, id_store DESC NULLS LAST) AS rn
    FROM till_orders WHERE id_order IS NOT NULL)
  WHERE rn = 1)"""

STORE_ATTRIBUTES_SQL = "WITH " + _ORDER_STORE_CTE + """
SELECT p.id_pay, p.id_order, p.m_amount, os.id_store, trim(s.dim_zipcode) AS dim_zipcode,
       upper(trim(s.dim_country)) AS dim_country, upper(trim(s.dim_currency)) AS dim_currency
FROM payments p LEFT JOIN os ON p.id_order = os.id_order
LEFT JOIN stores s ON os.id_store = s.id_store"""

PAYMENT_MIX_SQL = "WITH " + _ORDER_STORE_CTE + f""",
pay AS (SELECT DISTINCT ON (id_pay) * FROM payments WHERE {_ACCEPTED} AND id_order IS NOT NULL),
g AS (
  SELECT os.id_store, CAST(date_trunc('month', timezone('UTC', pay.date_created)) AS DATE) AS month,
         upper(trim(pay.dim_type)) AS tender_type, count(*) AS payments,
         sum(CAST(pay.m_amount AS DECIMAL(24,9))) AS amount
  FROM pay JOIN os ON pay.id_order = os.id_order
  WHERE os.id_store IS NOT NULL GROUP BY ALL)
SELECT id_store, month, tender_type, payments, CAST(amount AS DOUBLE) AS amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(sum(amount) OVER (PARTITION BY id_store, month) AS DOUBLE), 0)
         AS share
FROM g"""

TAX_SUMMARY_SQL = "WITH " + KEPT_ORDERS_CTE + """,
sl AS (
  SELECT DISTINCT ON (k.id_store, d.id_order_line) k.id_store, d.id_order_line,
         k.date_closed, d.m_total_price_inc_vat, d.m_total_price_exc_vat, d.m_tax_percent
  FROM kept k JOIN order_details d ON k.id_order = d.id_order WHERE d.m_unit_price > 0)
SELECT id_store, CAST(date_trunc('month', timezone('UTC', date_closed)) AS DATE) AS month,
       m_tax_percent AS tax_rate,
       CAST(sum(CAST(m_total_price_inc_vat AS DECIMAL(24,9))) AS DOUBLE) AS gross,
       CAST(sum(CAST(m_total_price_exc_vat AS DECIMAL(24,9))) AS DOUBLE) AS net,
       CAST(sum(CAST(m_total_price_inc_vat AS DECIMAL(24,9)))
            - sum(CAST(m_total_price_exc_vat AS DECIMAL(24,9))) AS DOUBLE) AS vat,
       count(*) AS lines
FROM sl GROUP BY ALL"""

UNCATEGORIZED_LABELS_SQL = "WITH " + ITEM_CATEGORIES_CTE + """
SELECT c.original_category,
       (SELECT count(*) FROM order_details d
        WHERE d.dim_category_translated IS NOT DISTINCT FROM c.original_category) AS lines,
       (SELECT CAST(COALESCE(sum(CAST(m_total_price_inc_vat AS DECIMAL(24,9))), 0) AS DOUBLE)
        FROM order_details d
        WHERE d.dim_category_translated IS NOT DISTINCT FROM c.original_category) AS line_value
FROM cat c WHERE c.consolidated_category = 'Other'"""

ITEM_PRICE_HISTORY_SQL = "WITH " + KEPT_ORDERS_CTE + """,
sl AS (
  SELECT DISTINCT ON (k.id_store, d.id_order_line) k.id_store, d.dim_name_translated AS item_name,
         d.id_order_line AS item_id, k.date_opened, d.m_unit_price AS unit_price
  FROM kept k JOIN order_details d ON k.id_order = d.id_order
  WHERE d.m_unit_price > 0 AND d.dim_name_translated IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(unit_price) OVER w IS NULL OR lag(unit_price) OVER w <> unit_price
                 THEN 1 ELSE 0 END AS new_run
  FROM sl WINDOW w AS (PARTITION BY id_store, item_name
                       ORDER BY date_opened ASC NULLS FIRST, item_id)),
n AS (
  SELECT *, sum(new_run) OVER (PARTITION BY id_store, item_name
                               ORDER BY date_opened ASC NULLS FIRST, item_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM f),
v AS (
  SELECT id_store, item_name, run_no, any_value(unit_price) AS unit_price,
         first(date_opened ORDER BY date_opened ASC NULLS FIRST, item_id) AS valid_from,
         count(*) AS lines
  FROM n GROUP BY ALL)
SELECT id_store, item_name, unit_price, valid_from,
       lead(valid_from) OVER (PARTITION BY id_store, item_name ORDER BY run_no) AS valid_to,
       lines,
       run_no = max(run_no) OVER (PARTITION BY id_store, item_name) AS is_current
FROM v"""

WEATHER_GAPS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS stored_hours,
                  sum((temperature_2m IS NULL)::INT + (relative_humidity_2m IS NULL)::INT
                      + (apparent_temperature IS NULL)::INT + (precipitation IS NULL)::INT
                      + (rain IS NULL)::INT + (snowfall IS NULL)::INT) AS null_cells
           FROM weather_hourly GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM d)
SELECT span.day, COALESCE(d.stored_hours, 0) AS stored_hours,
       24 - COALESCE(d.stored_hours, 0) AS missing_hours,
       CAST(COALESCE(d.null_cells, 0) AS BIGINT) AS null_cells
FROM span LEFT JOIN d ON span.day = d.day
WHERE COALESCE(d.stored_hours, 0) < 24"""

# Hours of landed responses, numbered per UTC day by the response they come
# from: first fetched first.  Missing elements sort before all values.
_INCOMING_CTE = """
steps AS (
  SELECT r.*, unnest(range(0, CAST(ceil((time_end - time) / interval) AS BIGINT))) AS i
  FROM weather_responses r WHERE time_end > time),
hours AS (
  SELECT to_timestamp(time + i * interval) AS date, """ + ", ".join(
    f"{m}[i + 1] AS {m}" for m in WEATHER_MEASURES) + """,
         dense_rank() OVER (
           PARTITION BY CAST(timezone('UTC', to_timestamp(time + i * interval)) AS DATE)
           ORDER BY fetched_at NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, time,
                    time_end, interval, """ + ", ".join(
    f"list_transform({m}, lambda v: coalesce(v, -1e300)) NULLS FIRST" for m in WEATHER_MEASURES) + """
         ) AS nth_response
  FROM steps),
new_days AS (
  SELECT DISTINCT * EXCLUDE (nth_response) FROM hours
  WHERE nth_response = 1 AND CAST(timezone('UTC', date) AS DATE) NOT IN
        (SELECT CAST(timezone('UTC', date) AS DATE) FROM weather_hourly))"""

WEATHER_HOURLY_ROWS_SQL = """
WITH steps AS (
  SELECT r.*, unnest(range(0, CAST(ceil((time_end - time) / interval) AS BIGINT))) AS i
  FROM weather_responses r WHERE time_end > time)
SELECT latitude, longitude, to_timestamp(time + i * interval) AS date,
       temperature_2m[i + 1] AS temperature_2m, relative_humidity_2m[i + 1] AS relative_humidity_2m,
       apparent_temperature[i + 1] AS apparent_temperature, precipitation[i + 1] AS precipitation,
       rain[i + 1] AS rain, snowfall[i + 1] AS snowfall, fetched_at
FROM steps"""

APPEND_MISSING_DAYS_SQL = "WITH " + _INCOMING_CTE + "\nSELECT * FROM new_days"

APPEND_MISSING_HOURS_SQL = "WITH " + _INCOMING_CTE + """
SELECT DISTINCT ON (date) * EXCLUDE (nth_response) FROM hours
WHERE date NOT IN (SELECT date FROM weather_hourly)
ORDER BY date, nth_response"""

WEATHER_DAILY_LOAD_SQL = "WITH " + _INCOMING_CTE + """
SELECT * FROM weather_hourly
UNION ALL
SELECT * FROM new_days"""

# One SELECT per declared column of the four raw till tables.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
    f"count(*) FILTER (WHERE {name} IS NULL) AS null_rows, count(*) AS total_rows FROM {table}"
    for table, fields in TILL_TABLES.items() for name, _, _ in fields)

HEAVY_HITTER_ITEMS_SQL = """
SELECT dim_name_translated AS item_name, count(*) AS est_lines FROM order_details
WHERE dim_name_translated IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_details)"""

REFUND_LINES_SQL = "WITH " + KEPT_ORDERS_CTE + """,
r AS (
  SELECT DISTINCT ON (k.id_store, d.id_order_line) k.id_store, k.date_closed,
         d.m_total_price_inc_vat
  FROM kept k JOIN order_details d ON k.id_order = d.id_order
  WHERE d.m_quantity < 0 OR d.m_unit_price < 0)
SELECT id_store, CAST(date_trunc('month', timezone('UTC', date_closed)) AS DATE) AS month,
       count(*) AS lines,
       CAST(sum(CAST(m_total_price_inc_vat AS DECIMAL(24,9))) AS DOUBLE) AS value
FROM r GROUP BY ALL"""
