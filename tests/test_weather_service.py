"""Only the days that a query wants are requested from the weather service."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from caisse.sources.weather import RESPONSE_SCHEMA
from caisse.sources.weather_service import read_weather


def test_filters_on_days_reach_the_service(spark, tmp_path):
    asked = str(tmp_path)

    def fetch(latitude, longitude, day):
        """Made-up answers; each call leaves a file, and one day never answers."""
        open(os.path.join(asked, day), "w").close()
        if day == "2024-02-03":
            raise FileNotFoundError(day)
        answer = {f.name: [latitude] * 24 for f in RESPONSE_SCHEMA}
        return answer | {"latitude": latitude, "longitude": longitude, "time": 0, "time_end": 86400,
                         "interval": 3600, "fetched_at": datetime(2024, 5, 1)}

    days = read_weather(spark, fetch, 48.5, 2.5, date(2024, 1, 1), date(2024, 12, 31))
    wanted = days.filter((F.col("day") >= date(2024, 2, 1)) & (F.col("day") < date(2024, 2, 5))
                         & (F.col("latitude") > 0))
    assert sorted(r.day.day for r in wanted.collect()) == [1, 2, 4]
    assert sorted(os.listdir(asked)) == [f"2024-02-0{d}" for d in (1, 2, 3, 4)]
    assert days.filter(F.col("day").isin(date(2024, 7, 1), date(2025, 7, 1))).count() == 1
    assert days.filter(F.col("day") > date(2025, 1, 1)).count() == 0
    assert len(os.listdir(asked)) == 5
