"""Weather responses to hourly rows.

A weather response holds a start, an end (excluded) and a step in epoch
seconds, and one array per measure with element ``i`` for the instant
``start + i * step``.  ``hourly_rows`` turns each response into one row per
step with ``posexplode`` over a generated index, in the JVM.

Repeated fetches of a day can differ in missing elements.  They are never
mixed: ``first_of_each_day`` and ``first_of_each_hour`` take a day or an hour
whole from the response fetched first.

``fetch_responses`` calls a weather service for a table of requests inside
``mapInPandas`` on the executors: the caller supplies the function that
performs one request, so the job itself holds no client or credentials.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.schemas import WEATHER_MEASURES

RESPONSE_SCHEMA = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
     T.StructField("time", T.LongType()), T.StructField("time_end", T.LongType()),
     T.StructField("interval", T.LongType())]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in WEATHER_MEASURES]
    + [T.StructField("fetched_at", T.TimestampType())])

HOURLY_COLUMNS = ["date", *WEATHER_MEASURES]


def hourly_rows(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per step of each response: latitude, longitude, the UTC
    instant ``date``, element ``i`` of each measure array (NULL when absent),
    ``fetched_at`` and the ``keep`` columns.  Repeated fetches give repeated rows."""
    steps = F.when(F.col("time_end") > F.col("time"), F.sequence(
        F.lit(0).cast("long"),
        F.ceil((F.col("time_end") - F.col("time")) / F.col("interval")).cast("long") - 1))
    exploded = responses.select("*", F.explode(F.coalesce(steps, F.array().cast("array<long>")))
                                .alias("_i"))
    return exploded.select(
        "latitude", "longitude",
        F.timestamp_seconds(F.col("time") + F.col("_i") * F.col("interval")).alias("date"),
        *[F.try_element_at(F.col(m), (F.col("_i") + 1).cast("int")).alias(m)
          for m in WEATHER_MEASURES],
        "fetched_at", *keep)


def first_of_each_day(responses: DataFrame, stored: DataFrame,
                      arrival: str = "fetched_at") -> DataFrame:
    """Hours of the UTC days without a ``stored`` row, each day whole from the
    response with the least ``arrival`` (ties: the least other columns, in table
    order, NULLs first).  The choice is made per response, before hours are
    expanded, so only one response a day is exploded."""
    last_second = F.greatest(F.col("time"), F.col("time_end") - 1)
    spanned = F.sequence(*[F.to_date(F.timestamp_seconds(t)) for t in (F.col("time"), last_second)])
    others = [c for c in RESPONSE_SCHEMA.fieldNames() if c != arrival]
    stored_days = stored.select(F.to_date("date").alias("_day")).distinct()
    chosen = (responses.select(F.explode(spanned).alias("_day"),
                               F.struct(arrival, *others).alias("_response"))
              .join(stored_days, "_day", "left_anti")
              .groupBy("_day").agg(F.min("_response").alias("_response")))
    return (hourly_rows(chosen.select("_day", "_response.*"), "_day")
            .filter(F.to_date("date") == F.col("_day")).select(*HOURLY_COLUMNS))


def first_of_each_hour(rows: DataFrame) -> DataFrame:
    """One row per hour, whole from the response fetched first."""
    first = rows.groupBy("date").agg(
        F.min(F.struct("fetched_at", *WEATHER_MEASURES)).alias("_first"))
    return first.select("date", *[F.col(f"_first.{m}").alias(m) for m in WEATHER_MEASURES])


Fetch = Callable[[float, float, str], dict]


def with_retries(fetch: Fetch, latitude: float, longitude: float, day: str, retries: int = 5,
                 backoff_seconds: float = 0.2) -> dict | None:
    """One response, or None if every call raised ``OSError``, which connection and time-out
    errors are; the pause between calls doubles each time."""
    for attempt in range(retries + 1):
        try:
            return fetch(latitude, longitude, day)
        except OSError:
            if attempt < retries:
                time.sleep(backoff_seconds * 2 ** attempt)
    return None


def fetch_responses(requests: DataFrame, fetch: Fetch, retries: int = 5,
                    backoff_seconds: float = 0.2) -> DataFrame:
    """Responses for ``(latitude, longitude, day)`` requests.

    ``fetch(lat, lon, 'yyyy-MM-dd')`` returns one response as a dict with the
    keys of ``RESPONSE_SCHEMA``; it runs on the executors.  A request that still
    fails after all retries gives no row and holds up no other.
    """
    def run(batches):
        for pdf in batches:
            answers = [with_retries(fetch, float(r.latitude), float(r.longitude), str(r.day),
                                    retries, backoff_seconds) for r in pdf.itertuples(index=False)]
            yield pd.DataFrame([a for a in answers if a is not None],
                               columns=RESPONSE_SCHEMA.fieldNames())

    return requests.select("latitude", "longitude",
                           F.date_format("day", "yyyy-MM-dd").alias("day")) \
        .mapInPandas(run, RESPONSE_SCHEMA)


def archived_responses(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Answer ``(latitude, longitude, day)`` requests from landed responses.

    Each request gets the latest fetch whose span starts at that UTC day
    (the archive plays the part of the service's response cache); a request
    with no archived response keeps NULL response columns and
    ``answered = false``, ready for ``fetch_responses``.
    """
    keyed = archive.withColumn("day", F.to_date(F.timestamp_seconds("time")))
    fields = [c for c in RESPONSE_SCHEMA.fieldNames() if c not in ("latitude", "longitude")]
    latest = (keyed.groupBy("latitude", "longitude", "day")
              .agg(F.max_by(F.struct(*fields), F.col("fetched_at")).alias("r"))
              .select("latitude", "longitude", "day", *[F.col(f"r.{c}").alias(c) for c in fields]))
    answered = requests.select("latitude", "longitude", "day").distinct().join(
        latest, ["latitude", "longitude", "day"], "left")
    return answered.withColumn("answered", F.col("time").isNotNull())


def gap_requests(gaps: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests for each ``day`` of ``gaps``, at every location whose landed
    responses span it."""
    day = F.to_date(F.timestamp_seconds("time"))
    spans = responses.groupBy("latitude", "longitude").agg(F.min(day).alias("_first"),
                                                           F.max(day).alias("_last"))
    days = spans.select("latitude", "longitude",
                        F.explode(F.sequence("_first", "_last")).alias("day"))
    return days.join(gaps.select("day"), "day", "left_semi").select("latitude", "longitude", "day")
