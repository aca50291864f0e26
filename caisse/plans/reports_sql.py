"""Reference SQL (DuckDB dialect) for the fact reports, used by the tests.

Each builds on the plain sales-fact CTE and states the report directly
(distinct counts as ``count(DISTINCT ...)``, bill values via ``any_value``).
"""

from caisse.plans.sales_sql import SALES_FACT_CTE

_F = "WITH " + SALES_FACT_CTE + ",\n"

_BILLS = """
bills AS (
  SELECT id_order, id_store, count(*) AS lines, sum(item_price) AS items_value,
         any_value(order_price) AS order_price, any_value(order_tip) AS order_tip,
         any_value(voucher_amount) AS voucher_amount,
         any_value(number_customer) AS number_customer, any_value(type_dinner) AS type_dinner,
         any_value(order_date) AS order_date, any_value(store_name) AS store_name,
         any_value(id_waiter) AS id_waiter, any_value(order_duration) AS order_duration,
         any_value(weather_type) AS weather_type, any_value(id_table) AS id_table,
         any_value(order_date_closed) AS order_date_closed
  FROM fact GROUP BY id_order, id_store)"""

SALES_SUMMARY_SQL = _F + _BILLS + """,
rev AS (SELECT id_store, type_dinner, sum(item_price) AS revenue FROM fact GROUP BY ALL),
b AS (SELECT id_store, type_dinner, any_value(store_name) AS store_name,
             count(DISTINCT id_order) AS orders, sum(number_customer) AS customers,
             CAST(sum(order_price) AS DOUBLE) AS price, sum(order_tip) AS tips,
             sum(voucher_amount) AS vouchers
      FROM bills GROUP BY ALL)
SELECT b.id_store, b.store_name, b.type_dinner, rev.revenue, b.orders,
       CAST(b.customers AS BIGINT) AS customers, b.price / b.orders AS mean_bill, b.tips, b.vouchers
FROM b JOIN rev ON b.id_store = rev.id_store AND b.type_dinner = rev.type_dinner"""

SALES_TREND_SQL = _F + """
periods AS (
  SELECT id_store, 'day' AS grain, order_date AS period_start, id_order, item_price FROM fact
  UNION ALL
  SELECT id_store, 'week', CAST(date_trunc('week', order_date) AS DATE), id_order, item_price FROM fact
  UNION ALL
  SELECT id_store, 'month', CAST(date_trunc('month', order_date) AS DATE), id_order, item_price FROM fact)
SELECT id_store, grain, period_start, sum(item_price) AS revenue,
       count(DISTINCT id_order) AS orders
FROM periods GROUP BY ALL"""

SALES_BY_WEEKDAY_HOUR_SQL = _F + """
x AS (SELECT 1)
SELECT day_of_week, hour_of_day, sum(item_price) AS revenue,
       count(DISTINCT (id_order, id_store)) AS orders
FROM fact GROUP BY ALL"""

TOP_SELLERS_SQL = _F + """
k AS (
  SELECT *, CASE WHEN consolidated_category IN ('Non-Alcoholic Drinks', 'Alcoholic Drinks')
                 THEN 'drink'
                 WHEN consolidated_category IN ('Menu', 'Appetizer', 'Main Dish', 'Dessert')
                 THEN 'food' END AS kind
  FROM fact),
g AS (
  SELECT id_store, kind, order_item,
         CAST(sum(CAST(item_quantity AS DECIMAL(24,9))) AS DOUBLE) AS quantity,
         CAST(sum(CAST(item_price AS DECIMAL(24,9))) AS DOUBLE) AS revenue
  FROM k WHERE kind IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id_store, kind
                               ORDER BY quantity DESC NULLS LAST, revenue DESC NULLS LAST,
                                        order_item ASC NULLS FIRST) AS seller_rank
  FROM g)
SELECT id_store, kind, order_item, quantity, revenue, seller_rank FROM r WHERE seller_rank <= 10"""

SALES_BY_WEATHER_SQL = _F + """
d AS (SELECT weather_type, count(DISTINCT order_date) AS trading_days FROM fact GROUP BY ALL),
r AS (SELECT weather_type, consolidated_category, sum(item_price) AS revenue FROM fact GROUP BY ALL)
SELECT r.weather_type, r.consolidated_category, d.trading_days, r.revenue,
       r.revenue / d.trading_days AS revenue_per_day
FROM r JOIN d ON r.weather_type IS NOT DISTINCT FROM d.weather_type"""

STORE_DAILY_KPIS_SQL = _F + _BILLS + """
SELECT id_store, order_date, sum(items_value) AS revenue, count(*) AS orders,
       CAST(sum(number_customer) AS BIGINT) AS customers,
       CAST(sum(order_price) AS DOUBLE) / count(*) AS avg_ticket, sum(order_tip) AS tips
FROM bills GROUP BY ALL"""

ORDER_FACT_SQL = _F + _BILLS + """
SELECT id_order, id_store, order_date, store_name, id_waiter, lines, items_value, order_price,
       order_tip, voucher_amount, number_customer, type_dinner, order_duration, weather_type
FROM bills"""

CATEGORY_MIX_BY_STORE_MONTH_SQL = _F + """
g AS (SELECT id_store, CAST(date_trunc('month', order_date) AS DATE) AS month,
             consolidated_category, sum(item_price) AS revenue
      FROM fact GROUP BY ALL)
SELECT id_store, month, consolidated_category, revenue,
       revenue / NULLIF(sum(revenue) OVER (PARTITION BY id_store, month), 0) AS share
FROM g"""

STORE_MONTHLY_RANK_SQL = _F + """
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, id_store,
             sum(CAST(item_price AS DECIMAL(24,9))) AS revenue
      FROM fact GROUP BY ALL)
SELECT month, id_store, CAST(revenue AS DOUBLE) AS revenue,
       rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS revenue_rank,
       count(*) OVER (PARTITION BY month) AS stores_in_month
FROM g"""

REVENUE_GROWTH_WEEK_OVER_WEEK_SQL = _F + """
g AS (SELECT id_store, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
             sum(item_price) AS revenue
      FROM fact GROUP BY ALL)
SELECT a.id_store, a.week_start, a.revenue, p.revenue AS prev_revenue,
       (a.revenue - p.revenue) / NULLIF(p.revenue, 0) AS growth
FROM g a LEFT JOIN g p ON a.id_store = p.id_store AND p.week_start = a.week_start - 7"""

ITEM_PARETO_SQL = _F + """
g AS (SELECT id_store, order_item,
             CAST(sum(CAST(item_price AS DECIMAL(24,9))) AS DOUBLE) AS revenue FROM fact
      WHERE order_item IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *, sum(revenue) OVER (PARTITION BY id_store ORDER BY revenue DESC, order_item ASC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(revenue) OVER (PARTITION BY id_store) AS total
  FROM g)
SELECT id_store, order_item, revenue,
       CASE WHEN total > 0 THEN run / total END AS cum_share,
       CASE WHEN total <= 0 THEN NULL
            WHEN (run - revenue) / total < 0.8 THEN 'A'
            WHEN (run - revenue) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c"""

TABLE_TURNOVER_SQL = _F + _BILLS + """
SELECT id_store, id_table, order_date, count(*) AS seatings,
       CAST(sum(COALESCE(number_customer, 0)) AS BIGINT) AS covers,
       avg(order_duration) AS mean_minutes
FROM bills WHERE id_table IS NOT NULL GROUP BY ALL"""

SERVICE_TIME_PERCENTILES_SQL = _F + _BILLS + """
SELECT id_store, type_dinner, count(*) AS bills,
       CAST(quantile_disc(order_duration, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc(order_duration, 0.9) AS BIGINT) AS p90
FROM bills GROUP BY ALL"""

ORDER_VALUE_OUTLIERS_SQL = _F + _BILLS + """,
s AS (SELECT id_store, avg(CAST(order_price AS DOUBLE)) AS store_mean,
             stddev_pop(CAST(order_price AS DOUBLE)) AS store_sd
      FROM bills GROUP BY id_store)
SELECT b.id_order, b.id_store, CAST(b.order_price AS DOUBLE) AS order_price, s.store_mean,
       s.store_sd, (CAST(b.order_price AS DOUBLE) - s.store_mean) / s.store_sd AS z
FROM bills b JOIN s ON b.id_store = s.id_store
WHERE s.store_sd > 0 AND abs(CAST(b.order_price AS DOUBLE) - s.store_mean) > 3 * s.store_sd"""

WEATHER_REVENUE_UPLIFT_SQL = _F + """
st AS (SELECT id_store, sum(item_price) / NULLIF(count(DISTINCT order_date), 0) AS store_per_day
       FROM fact GROUP BY id_store),
t AS (SELECT id_store, weather_type, count(DISTINCT order_date) AS days,
             sum(item_price) / NULLIF(count(DISTINCT order_date), 0) AS revenue_per_day
      FROM fact GROUP BY ALL)
SELECT t.id_store, t.weather_type, t.days, t.revenue_per_day,
       t.revenue_per_day / NULLIF(st.store_per_day, 0) - 1 AS uplift
FROM t JOIN st ON t.id_store = st.id_store"""

SALES_PROJECTION_SQL = _F + """
d AS (SELECT id_store, order_date, sum(item_price) AS revenue,
             CAST(order_date - DATE '2018-01-01' AS DOUBLE) AS t
      FROM fact WHERE order_date IS NOT NULL GROUP BY id_store, order_date),
fit AS (SELECT id_store, regr_slope(revenue, t) AS slope, regr_intercept(revenue, t) AS intercept,
               max(order_date) AS last_day
        FROM d GROUP BY id_store HAVING count(DISTINCT order_date) >= 2),
ahead AS (SELECT id_store, slope, intercept,
                 CAST(unnest(generate_series(last_day + 1, last_day + 30, INTERVAL 1 DAY)) AS DATE)
                 AS day
          FROM fit)
SELECT id_store, day, intercept + slope * CAST(day - DATE '2018-01-01' AS DOUBLE)
       AS projected_revenue, slope, intercept
FROM ahead"""

MOVING_AVG_7_DAYS_SQL = _F + _BILLS + """
SELECT id_order, id_store, order_date_closed, order_price,
       CASE WHEN order_date_closed IS NOT NULL THEN avg(CAST(order_price AS DOUBLE)) OVER (
         PARTITION BY id_store ORDER BY order_date_closed
         RANGE BETWEEN INTERVAL 604799999999 MICROSECONDS PRECEDING AND CURRENT ROW) END
         AS moving_avg_7d
FROM bills"""

TIPS_FROM_ALL_PAYMENTS_SQL = _F + _BILLS + """,
acc AS (
  SELECT id_order, sum(CAST(m_amount AS DECIMAL(24,9))) AS paid_total FROM (
    SELECT DISTINCT ON (id_pay) id_pay, id_order, m_amount FROM payments
    WHERE upper(trim(dim_status)) = 'ACCEPTED' AND m_amount IS NOT NULL
      AND id_order IS NOT NULL)
  GROUP BY id_order)
SELECT b.id_order, b.id_store, b.order_price, b.order_tip, b.voucher_amount,
       CAST(COALESCE(acc.paid_total, 0) AS DOUBLE) AS paid_total,
       CAST(greatest(COALESCE(acc.paid_total, 0) - b.order_price, 0) AS DOUBLE) AS tip_all,
       CAST(greatest(b.order_price - COALESCE(acc.paid_total, 0), 0) AS DOUBLE) AS voucher_all
FROM bills b LEFT JOIN acc ON b.id_order = acc.id_order"""

BASKET_PAIRS_SQL = _F + """
bk AS (SELECT DISTINCT id_order, id_store, order_item FROM fact WHERE order_item IS NOT NULL),
n AS (SELECT count(*) AS big_n FROM (SELECT DISTINCT id_order, id_store FROM bk)),
single AS (SELECT order_item, count(*) AS c FROM bk GROUP BY order_item),
pairs AS (
  SELECT a.order_item AS item_a, b.order_item AS item_b, count(*) AS together
  FROM bk a JOIN bk b ON a.id_order = b.id_order AND a.id_store = b.id_store
                     AND a.order_item < b.order_item
  GROUP BY ALL)
SELECT item_a, item_b, together, together / big_n AS support, together / ca.c AS confidence_ab,
       together / cb.c AS confidence_ba, (together / big_n) * big_n * big_n / (ca.c * cb.c) AS lift
FROM pairs
JOIN single ca ON ca.order_item = pairs.item_a
JOIN single cb ON cb.order_item = pairs.item_b,
n
WHERE together / big_n >= 0.001"""

STORE_WEATHER_DAYS_SQL = _F + _BILLS + """
SELECT b.id_store, b.order_date, any_value(b.store_name) AS store_name,
       sum(b.items_value) AS revenue, count(*) AS bills,
       CAST(sum(b.number_customer) AS BIGINT) AS covers, any_value(w.weather_type) AS weather_type,
       any_value(w.avg_temp) AS avg_temp, any_value(w.rain_cm) AS rain_cm
FROM bills b LEFT JOIN w ON b.order_date = w.date_day
WHERE b.order_date IS NOT NULL GROUP BY b.id_store, b.order_date"""

CATEGORY_TREND_BY_MONTH_SQL = _F + """
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, consolidated_category,
             sum(CAST(item_price AS DECIMAL(24,9))) AS revenue, count(*) AS lines
      FROM fact GROUP BY ALL)
SELECT month, consolidated_category, CAST(revenue AS DOUBLE) AS revenue, lines,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE), 0)
         AS share
FROM g"""

WAITER_TIP_RATE_BY_HOUR_SQL = _F + _BILLS.replace(
    "any_value(order_date_closed) AS order_date_closed",
    "any_value(order_date_closed) AS order_date_closed, any_value(hour_of_day) AS hour_of_day") + """
SELECT id_waiter, hour_of_day, count(*) AS bills,
       sum(CASE WHEN order_tip > 0 THEN 1 ELSE 0 END) AS tipped_bills,
       avg(CASE WHEN order_tip > 0 THEN 1.0 ELSE 0.0 END) AS tip_rate,
       avg(order_tip / CAST(order_price AS DOUBLE)) AS mean_tip_fraction
FROM bills WHERE id_waiter <> 0 GROUP BY ALL"""
