"""Reference SQL (DuckDB dialect) for what is said about single menu items, used by the tests."""

from caisse.plans.sales_sql import ITEM_CATEGORIES_CTE, SALES_LINES_CTE

#: The cleaned, lower-cased name in a column.
_CLEAN = """nullif(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(%s, '&#39;|&apos;', '''', 'gi'), '&quot;', '"', 'gi'),
  '&lt;', '<', 'gi'), '&gt;', '>', 'gi'), '&amp;', '&', 'gi'),
  '[\\s\\x0b\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+',
  ' ', 'g'))), '')"""

LOST_SALES_RECOVERY_SQL = "WITH " + SALES_LINES_CTE + "," + ITEM_CATEGORIES_CTE + f""",
named AS (
  SELECT DISTINCT ON (id_order_line) {_CLEAN % 'dim_name_translated'} AS item_key,
         consolidated_category AS category
  FROM order_details JOIN cat ON dim_category_translated = original_category),
votes AS (
  SELECT item_key, category, count(*) / sum(count(*)) OVER (PARTITION BY item_key) AS share,
         row_number() OVER (PARTITION BY item_key ORDER BY count(*) DESC, category) AS n
  FROM named WHERE item_key IS NOT NULL GROUP BY item_key, category)
SELECT item_id, id_order, id_store, CAST(timezone('UTC', order_date_closed) AS DATE) AS order_date,
       upper(substr(item_name, 1, 1)) || lower(substr(item_name, 2)) AS order_item, item_price,
       coalesce(category, 'Other') AS consolidated_category, share AS category_share
FROM sl LEFT JOIN votes ON item_key = {_CLEAN % 'item_name'} AND n = 1
WHERE item_category IS NULL AND order_price > 0 AND id_store <> 6008
  AND NOT regexp_matches(lower(item_name), 'deposit|conso')
  AND id_order IN (SELECT id_order FROM payments WHERE id_order IS NOT NULL)"""

ITEM_PRICE_ELASTICITY_SQL = "WITH " + SALES_LINES_CTE + f""",
s AS (
  SELECT DISTINCT ON (id_store, item_id) {_CLEAN % 'item_name'} AS item_key, id_store,
         date_trunc('month', timezone('UTC', order_date_closed)) AS month,
         coalesce(item_quantity, 0) AS q, d.m_unit_price AS price
  FROM sl JOIN (SELECT DISTINCT id_order_line, m_unit_price FROM order_details) d
    ON d.id_order_line = item_id
  WHERE order_date_closed IS NOT NULL),
at_price AS (SELECT item_key, id_store, month, price, sum(q) AS q, count(*) AS n
             FROM s WHERE item_key IS NOT NULL GROUP BY ALL),
c AS (SELECT item_key, id_store, month, sum(q) AS q, first(price ORDER BY n DESC, price) AS price
      FROM at_price GROUP BY ALL HAVING sum(q) > 0),
x AS (SELECT *, ln(price) AS x, ln(q / sum(q) OVER (PARTITION BY id_store, month)) AS y FROM c),
m AS (SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy,
             min(price) OVER w < max(price) OVER w AS moved
      FROM x WINDOW w AS (PARTITION BY item_key, id_store)),
f AS (SELECT item_key, count(DISTINCT id_store) AS stores, count(*) AS cells,
             sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope
      FROM m GROUP BY item_key HAVING bool_or(moved))
SELECT item_key, stores, cells, slope AS elasticity,
       CASE WHEN cells - stores >= 2 THEN sqrt(sum(pow(dy - slope * dx, 2)) / (cells - stores - 1)
                                               / sum(dx * dx)) END AS standard_error
FROM f JOIN m USING (item_key) GROUP BY item_key, stores, cells, slope"""
