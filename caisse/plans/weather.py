"""Incremental hourly-weather loads and weather coverage.

Landed responses are expanded to hours and compared with the stored table
by an anti join, so a load adds only what is missing and a re-run adds
nothing.  Two policies exist: whole missing days (a day with any stored hour
is left as it is) and missing hours (partial days are completed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.schemas import WEATHER_MEASURES
from caisse.session import materialized
from caisse.sources.sinks import append_table
from caisse.sources.weather import (HOURLY_COLUMNS, fetch_responses, first_of_each_day,
                                    first_of_each_hour, hourly_rows)


def append_missing_days(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming hours of UTC days for which the stored table has no row."""
    return first_of_each_day(responses, stored)


def append_missing_hours(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming hours whose exact instant the stored table lacks."""
    return (first_of_each_hour(hourly_rows(responses))
            .join(stored.select("date"), "date", "left_anti").select(*HOURLY_COLUMNS))


def backfill_trading_days(orders: DataFrame, path: str, latitude: float, longitude: float,
                          fetch, **retrying) -> DataFrame:
    """Fetch the weather of each closing date of a bill that the hourly table
    at ``path`` lacks, and append the answers.

    ``fetch`` and ``retrying`` are those of ``fetch_responses``.  Returns one row
    per wanted day: whether it was answered, the hours appended and their mean
    temperature.  A day that fails stays missing, so the next run requests it again.
    """
    stored = orders.sparkSession.read.parquet(path)
    wanted = materialized(
        orders.select(F.to_date("date_closed").alias("day")).filter(F.col("day").isNotNull())
        .distinct().join(stored.select(F.to_date("date").alias("day")), "day", "left_anti"))
    requests = wanted.select(F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude"),
                             "day").repartition("day")
    # Stored before use, so that each day is requested once.
    answers = materialized(fetch_responses(requests, fetch, **retrying))
    hours = materialized(first_of_each_day(answers, stored))
    append_table(hours, path)
    loaded = answers.select(F.to_date(F.timestamp_seconds("time")).alias("day"),
                            F.lit(True).alias("loaded")).distinct()
    per_day = hours.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("temperature_2m").alias("mean_temperature"))
    return (wanted.join(loaded, "day", "left").join(per_day, "day", "left")
            .select("day", F.coalesce("loaded", F.lit(False)).alias("loaded"),
                    F.coalesce("hours", F.lit(0)).cast("long").alias("hours"), "mean_temperature"))


def weather_gaps(hourly: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Days between the first and last stored day with fewer than
    ``hours_per_day`` stored hours, with their NULL measure count."""
    per_day = hourly.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("stored_hours"),
        F.sum(sum(F.col(m).isNull().cast("int") for m in WEATHER_MEASURES)).alias("null_cells"))
    span = hourly.agg(F.to_date(F.min("date")).alias("lo"), F.to_date(F.max("date")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    j = days.join(per_day, "day", "left")
    stored = F.coalesce(F.col("stored_hours"), F.lit(0))
    return (j.filter(stored < hours_per_day)
            .select("day", stored.cast("long").alias("stored_hours"),
                    (F.lit(hours_per_day) - stored).cast("long").alias("missing_hours"),
                    F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells")))
