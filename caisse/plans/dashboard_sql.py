"""Reference SQL (DuckDB dialect) for the dashboard tables and the item master."""

from caisse.plans.operations_sql import WAITER_SHIFTS_SQL
from caisse.plans.sales_sql import ITEM_CATEGORIES_CTE, SALES_FACT_CTE

DASHBOARD_TOTALS_SQL = "WITH " + SALES_FACT_CTE + """,
m AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact)
SELECT concat_ws(',', if(grouping(id_store) = 0, 'id_store', NULL),
                 if(grouping(month) = 0, 'month', NULL),
                 if(grouping(consolidated_category) = 0, 'consolidated_category', NULL),
                 if(grouping(weather_type) = 0, 'weather_type', NULL)) AS level,
       id_store, month, consolidated_category, weather_type,
       coalesce(sum(item_price), 0) AS revenue, count(*) AS lines,
       count(DISTINCT (id_order, id_store)) AS orders
FROM m GROUP BY CUBE (id_store, month, consolidated_category, weather_type)"""

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + SALES_FACT_CTE + """,
i AS (
  SELECT id_store, CAST(date_trunc('month', order_date) AS DATE) AS month, order_item,
         coalesce(sum(item_quantity), 0) AS q, coalesce(sum(item_price), 0) AS r
  FROM fact WHERE order_date IS NOT NULL GROUP BY ALL),
later AS (SELECT * REPLACE (CAST(month + INTERVAL 1 YEAR AS DATE) AS month) FROM i),
j AS (
  SELECT id_store, month, coalesce(i.q, 0) AS q1, coalesce(i.r, 0) AS r1,
         coalesce(later.q, 0) AS q0, coalesce(later.r, 0) AS r0
  FROM i FULL JOIN later USING (id_store, month, order_item))
SELECT id_store, month, sum(r1) AS revenue, sum(r0) AS prior_revenue,
       coalesce(sum((r1 / q1 - r0 / q0) * q1) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum((q1 - q0) * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS volume_effect,
       coalesce(sum(r1) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS added_items,
       coalesce(-sum(r0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS dropped_items
FROM j
WHERE (id_store, month) IN (SELECT (id_store, month) FROM i)
  AND (id_store, month) IN (SELECT (id_store, month) FROM later)
GROUP BY ALL"""

WAITER_EXPECTED_SALES_SQL = "WITH " + SALES_FACT_CTE + """,
b AS (
  SELECT DISTINCT id_order, id_store, id_waiter, CAST(order_price AS DOUBLE) AS price, hour_of_day,
         number_customer FROM fact),
e AS (
  SELECT *, avg(price) OVER (PARTITION BY id_store, hour_of_day, number_customer) AS expected
  FROM b)
SELECT id_waiter, id_store, any_value(waiter_name) AS waiter_name, count(*) AS bills,
       sum(price) AS sales, sum(expected) AS expected_sales,
       sum(price) / sum(expected) AS sales_index
FROM e LEFT JOIN waiter_names USING (id_waiter) WHERE id_waiter <> 0 GROUP BY id_waiter, id_store"""

WAITER_SHIFT_SUMMARY_SQL = "WITH shifts AS (" + WAITER_SHIFTS_SQL + """),
m AS (
  SELECT id_waiter, CAST(date_trunc('month', timezone('UTC', shift_start)) AS DATE) AS month,
         count(*) AS shifts,
         coalesce(sum(epoch_us(shift_end) - epoch_us(shift_start)), 0) / 3.6e9 AS hours,
         coalesce(sum(takings), 0) AS takings
  FROM shifts GROUP BY ALL)
SELECT *, takings / nullif(hours, 0) AS takings_per_hour FROM m"""

# DuckDB has no function for HTML entities: those that names hold are replaced in turn.
ITEM_MASTER_SQL = "WITH " + ITEM_CATEGORIES_CTE + """,
l AS (
  SELECT DISTINCT ON (id_order_line) dim_name_translated AS raw, dim_category_translated AS label
  FROM order_details WHERE dim_name_translated IS NOT NULL
  ORDER BY id_order_line, dim_name_translated, dim_category_translated NULLS FIRST),
c AS (
  SELECT raw, consolidated_category AS category, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(regexp_replace(raw, '&#39;|&apos;', '''', 'gi'), '&quot;', '"', 'gi'),
           '&lt;', '<', 'gi'), '&gt;', '>', 'gi'), '&amp;', '&', 'gi'),
           '[\\s\\x0b\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+',
           ' ', 'g')) AS name
  FROM l JOIN cat ON label IS NOT DISTINCT FROM original_category),
k AS (SELECT *, lower(name) AS item_key FROM c WHERE name <> ''),
names AS (
  SELECT item_key, name, row_number() OVER (PARTITION BY item_key ORDER BY count(*) DESC, name) AS nth
  FROM k GROUP BY item_key, name),
cats AS (
  SELECT item_key, category,
         row_number() OVER (PARTITION BY item_key ORDER BY count(*) DESC, category) AS nth
  FROM k GROUP BY item_key, category),
totals AS (
  SELECT item_key, count(DISTINCT raw) AS spellings, count(*) AS lines FROM k GROUP BY item_key)
SELECT item_key, names.name AS item_name, spellings, lines, category AS consolidated_category
FROM totals JOIN names USING (item_key) JOIN cats USING (item_key)
WHERE names.nth = 1 AND cats.nth = 1"""
