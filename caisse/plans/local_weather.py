"""The weather at each bill's own store and hour, from stations near the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two places on a sphere, by the haversine formula."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)

    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def station_distances(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``id_store``, ``id_station`` and ``distance_km`` for every store with a place."""
    station = F.struct("id_station", "latitude", "longitude")
    listed = places.withColumn("stations", stations.agg(F.collect_list(station)).scalar())
    one = listed.select("id_store", "latitude", "longitude", F.explode("stations").alias("s"))
    return one.select("id_store", "s.id_station", great_circle_km(
        F.col("latitude"), F.col("longitude"), F.col("s.latitude"), F.col("s.longitude"))
        .alias("distance_km"))


def current_readings(readings: DataFrame) -> DataFrame:
    """The last reading to arrive for each station and hour, if it has a temperature."""
    last = readings.groupBy("id_station", F.date_trunc("hour", "date").alias("hour")).agg(
        F.max_by(F.struct("temperature_2m", "rain", "snowfall"), "id_reading").alias("r"))
    return last.filter(F.col("r.temperature_2m").isNotNull()).select("id_station", "hour", "r.*")


def bill_local_weather(bills: DataFrame, places: DataFrame, stations: DataFrame,
                       readings: DataFrame) -> DataFrame:
    """Each bill with the nearest station that reported in its hour of closing.

    Stations are chosen once for each store and hour, not for each bill.  A
    bill without a place, a time or a report keeps NULLs.
    """
    timed = bills.select("id_order", "id_store",
                         F.date_trunc("hour", "order_date_closed").alias("hour"))
    near = (timed.select("id_store", "hour").distinct()
            .join(station_distances(places, stations), "id_store")
            .join(current_readings(readings), ["id_station", "hour"])
            .groupBy("id_store", "hour")
            .agg(F.min(F.struct("distance_km", "id_station", "temperature_2m", "rain", "snowfall"))
                 .alias("w")))
    return timed.join(near, ["id_store", "hour"], "left").select(
        "id_order", "id_store", "w.id_station", "w.distance_km", "w.temperature_2m", "w.rain",
        "w.snowfall")
