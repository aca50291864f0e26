"""A weather service as a Spark data source that requests only the days a query asks for.

``read_weather(spark, fetch, ...)`` gives one row per day of a span.  Filters on
``day`` are pushed down to the source, so a day that they rule out is never
requested, and requests are spread over tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as D
from pyspark.sql import types as T

from caisse.sources.weather import RESPONSE_SCHEMA, Fetch, with_retries

SCHEMA = T.StructType([T.StructField("day", T.DateType()), *RESPONSE_SCHEMA.fields])
DAYS_A_TASK = 30

_COMPARISONS = {D.EqualTo: operator.eq, D.GreaterThan: operator.gt, D.GreaterThanOrEqual: operator.ge,
                D.LessThan: operator.lt, D.LessThanOrEqual: operator.le,
                D.In: lambda day, days: day in days}


class _Reader(D.DataSourceReader):
    def __init__(self, fetch: Fetch, latitude: float, longitude: float, days: list[date]):
        self.fetch, self.latitude, self.longitude, self.days = fetch, latitude, longitude, days

    def pushFilters(self, filters: list[D.Filter]) -> Iterable[D.Filter]:
        for wanted in filters:
            compare = _COMPARISONS.get(type(wanted))
            if compare and wanted.attribute == ("day",):
                self.days = [day for day in self.days if compare(day, wanted.value)]
            else:
                yield wanted

    def partitions(self) -> list[D.InputPartition]:
        return [D.InputPartition(self.days[at:at + DAYS_A_TASK])
                for at in range(0, len(self.days), DAYS_A_TASK)] or [D.InputPartition([])]

    def read(self, partition: D.InputPartition) -> Iterator[tuple]:
        for day in partition.value:
            answer = with_retries(self.fetch, self.latitude, self.longitude, day.isoformat())
            if answer is not None:
                yield (day, *(answer[name] for name in RESPONSE_SCHEMA.fieldNames()))


def read_weather(spark: SparkSession, fetch: Fetch, latitude: float, longitude: float,
                 first: date, last: date) -> DataFrame:
    """``day`` and the service's response for each day from ``first`` to ``last``.

    ``fetch(lat, lon, 'yyyy-MM-dd')`` runs on the executors.  A day whose request
    fails after all retries has no row.
    """
    days = [first + timedelta(n) for n in range((last - first).days + 1)]

    class WeatherService(D.DataSource):
        @classmethod
        def name(cls) -> str:
            return "weather_service"

        def schema(self) -> T.StructType:
            return SCHEMA

        def reader(self, schema: T.StructType) -> D.DataSourceReader:
            return _Reader(fetch, latitude, longitude, days)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WeatherService)
    return spark.read.format("weather_service").load()
