"""Reference SQL (DuckDB dialect) for bills with local weather, used by the tests."""

from caisse.plans.sales_sql import SALES_FACT_CTE

BILL_LOCAL_WEATHER_SQL = "WITH " + SALES_FACT_CTE + """,
b AS (SELECT id_order, id_store, date_trunc('hour', any_value(order_date_closed)) AS hour
      FROM fact GROUP BY id_order, id_store),
r AS (SELECT * FROM (
        SELECT *, date_trunc('hour', date) AS hour, max(id_reading) OVER (
          PARTITION BY id_station, date_trunc('hour', date)) AS newest FROM station_readings)
      WHERE id_reading = newest AND temperature_2m IS NOT NULL),
d AS (SELECT id_store, id_station, 12742 * asin(sqrt(
               pow(sin(radians(s.latitude - p.latitude) / 2), 2) + cos(radians(p.latitude))
               * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2))) AS km
      FROM store_places p, weather_stations s),
near AS (SELECT b.id_order, b.id_store, d.id_station, d.km, r.temperature_2m, r.rain, r.snowfall,
                row_number() OVER (PARTITION BY b.id_order, b.id_store ORDER BY d.km, d.id_station) AS n
         FROM b JOIN d USING (id_store) JOIN r ON r.id_station = d.id_station AND r.hour = b.hour)
SELECT b.id_order, b.id_store, id_station, km AS distance_km, temperature_2m, rain, snowfall
FROM b LEFT JOIN (SELECT * FROM near WHERE n = 1) w USING (id_order, id_store)"""
