"""Reference SQL (DuckDB dialect) for floor operations, used by the tests.

Stated the direct way: hours and days are generated per bill, peak
concurrency counts open bills at every candidate instant, and shifts use a
running maximum over each waiter's whole history.
"""

from caisse.plans.sales_sql import KEPT_ORDERS_CTE

_BILLS_CTE = KEPT_ORDERS_CTE + """,
b AS (
  SELECT id_order, id_store, timezone('UTC', date_opened) AS o, timezone('UTC', date_closed) AS c
  FROM kept WHERE date_closed IS NOT NULL AND date_closed > date_opened)"""

OPEN_ORDERS_BY_HOUR_SQL = "WITH " + _BILLS_CTE + """,
h AS (
  SELECT id_store, unnest(generate_series(date_trunc('hour', o),
                                          date_trunc('hour', c - INTERVAL 1 MICROSECOND),
                                          INTERVAL 1 HOUR)) AS hour_start
  FROM b)
SELECT id_store, hour_start, count(*) AS open_bills FROM h GROUP BY ALL"""

PEAK_CONCURRENCY_SQL = "WITH " + _BILLS_CTE + """,
days AS (
  SELECT DISTINCT id_store,
         CAST(unnest(generate_series(CAST(o AS DATE), CAST(c - INTERVAL 1 MICROSECOND AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM b),
cand AS (
  SELECT id_store, day, CAST(day AS TIMESTAMP) AS t FROM days
  UNION SELECT id_store, CAST(o AS DATE) AS day, o AS t FROM b),
cnt AS (
  SELECT cand.id_store, cand.day, cand.t, count(b.o) AS n
  FROM cand LEFT JOIN b ON b.id_store = cand.id_store AND b.o <= cand.t AND cand.t < b.c
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_store, day ORDER BY n DESC, t) AS rn FROM cnt)
SELECT id_store, day, n AS peak_open, t AS peak_at FROM r WHERE rn = 1"""

WAITER_SHIFTS_SQL = "WITH " + KEPT_ORDERS_CTE + """,
b AS (
  SELECT id_waiter, id_order, date_opened AS o, greatest(date_opened, date_closed) AS e,
         m_cached_price AS p
  FROM kept
  WHERE id_waiter IS NOT NULL AND id_waiter <> 0 AND date_closed IS NOT NULL),
f AS (
  SELECT *, CASE WHEN max(e) OVER w IS NULL OR o > max(e) OVER w + INTERVAL 2 HOUR
                 THEN 1 ELSE 0 END AS new_shift
  FROM b
  WINDOW w AS (PARTITION BY id_waiter ORDER BY o ASC NULLS FIRST, id_order
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (
  SELECT *, sum(new_shift) OVER (PARTITION BY id_waiter ORDER BY o ASC NULLS FIRST, id_order
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift
  FROM f)
SELECT id_waiter, min(o) AS shift_start, max(e) AS shift_end, count(*) AS bills,
       sum(p) AS takings
FROM s GROUP BY id_waiter, shift"""

STORE_HOURLY_STAFFING_SQL = "WITH " + KEPT_ORDERS_CTE + """,
b AS (
  SELECT id_store, CASE WHEN id_waiter <> 0 THEN id_waiter END AS waiter,
         timezone('UTC', date_opened) AS o, timezone('UTC', date_closed) AS c
  FROM kept WHERE date_closed IS NOT NULL AND date_closed > date_opened),
h AS (
  SELECT id_store, waiter,
         unnest(generate_series(date_trunc('hour', o), date_trunc('hour', c - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS hour_start
  FROM b)
SELECT id_store, hour_start, count(*) AS open_bills, count(DISTINCT waiter) AS waiters,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT waiter), 0) AS bills_per_waiter
FROM h GROUP BY ALL"""
