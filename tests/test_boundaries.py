"""Boundary cases of the column rules and the weather loads."""

import os
import tempfile
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.functions.categories import (add_category, classify_category,
                                         rules_from_table)
from caisse.plans import sales as S
from caisse.plans import weather as W
from caisse.sources.weather import RESPONSE_SCHEMA, hourly_rows


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_weather_labels(spark):
    rows = [(9.999, 0.0, 0.0), (10.0, 0.0, 0.0), (15.0, 0.0, 0.0), (20.0, 0.0, 0.0),
            (20.001, 0.0, 0.0), (12.0, 0.01, 0.0), (12.0, 0.02, 0.0), (12.0, None, 0.0),
            (None, 0.0, 0.02)]
    got = _one(spark, C.classify_weather("t", "r", "s"), rows, "t double, r double, s double")
    assert got == ["dry_very_cold", "dry_cold", "dry_warm", None, "dry_hot", "dry_cold",
                   "rain_cold", "dry_cold", "snow"]


def test_service_type_and_duration(spark):
    o = dt(2024, 1, 1, 10)
    rows = [(o, dt(2024, 1, 1, 10, 1, 59)), (o, dt(2024, 1, 1, 10, 2)),
            (o, dt(2024, 1, 1, 9, 59)), (o, None),
            (dt(2024, 1, 1, 10, 0, 50), dt(2024, 1, 1, 10, 2, 10))]
    df = spark.createDataFrame(rows, "o timestamp, c timestamp")
    out = df.select(C.minutes_between("o", "c").alias("m")) \
        .select("m", C.service_type("m").alias("t")).collect()
    assert [(r.m, r.t) for r in out] == [(1, "take away"), (2, "dine in"), (-1, "take away"),
                                         (None, "dine in"), (1, "take away")]


def test_sentence_case(spark):
    got = _one(spark, C.sentence_case("s"), [("",), ("é",), (" tea",), (None,), ("big PIZZA",)],
               "s string")
    assert got == ["", "É", " tea", None, "Big pizza"]


def test_non_sale_items_and_null_names(spark):
    rows = [("Consommé", 1.0, 1), ("DEPOSIT", 1.0, 1), (None, 1.0, 1), ("Soup", 1.0, 1),
            ("Soup", 0.0, 1), ("Soup", 1.0, 6008)]
    df = spark.createDataFrame(rows, "item_name string, order_price double, id_store long") \
        .withColumn("order_price", F.col("order_price").cast("decimal(24,9)"))
    assert [r.item_name for r in S.reportable(df).collect()] == ["Soup"]


def test_tip_and_voucher_with_missing_payment(spark):
    rows = [(None, 10.0), (12.5, 10.0), (7.0, 10.0)]
    df = spark.createDataFrame(rows, "paid double, price double") \
        .withColumn("price", F.col("price").cast("decimal(24,9)"))
    out = df.select(C.tip_amount("paid", "price").alias("t"),
                    C.voucher_amount("paid", "price").alias("v")).collect()
    assert [(r.t, r.v) for r in out] == [(0.0, 0.0), (2.5, 0.0), (0.0, 3.0)]


def test_table_order_key_collides_as_text(spark):
    got = _one(spark, C.table_order_key("t", "o"), [(1, 23), (12, 3), (None, 4)],
               "t long, o long")
    assert got == ["123", "123", None]


def test_category_rules_first_match_and_whole_words(spark):
    rules = [("Non-Alcoholic Drinks", "tea|coffee"), ("Main Dish", "steak")]
    rows = [("Steaks",), ("Tea & cakes",), (None,), ("Iced TEA",)]
    assert _one(spark, classify_category("c", rules), rows, "c string") == \
        ["Non-Alcoholic Drinks", "Non-Alcoholic Drinks", "Other", "Non-Alcoholic Drinks"]
    assert _one(spark, classify_category("c", rules, whole_words=True), rows, "c string") == \
        ["Other", "Non-Alcoholic Drinks", "Other", "Non-Alcoholic Drinks"]


def _response(day, values, fetched):
    start = int((dt(2024, 1, day) - dt(1970, 1, 1)).total_seconds())
    arr = list(values)
    return (48.86, 2.35, start, start + 86400, 3600, arr, arr, arr, arr, arr, arr, fetched)


def test_hourly_rows_one_day(spark):
    df = spark.createDataFrame([_response(5, [float(i) for i in range(24)], dt(2024, 1, 6))],
                               RESPONSE_SCHEMA)
    rows = hourly_rows(df).orderBy("date").collect()
    assert len(rows) == 24
    assert rows[0].date == dt(2024, 1, 5, 0) and rows[-1].date == dt(2024, 1, 5, 23)
    assert rows[7].temperature_2m == 7.0


def test_hourly_rows_short_array_gives_null(spark):
    df = spark.createDataFrame([_response(5, [1.0, None], dt(2024, 1, 6))], RESPONSE_SCHEMA)
    rows = hourly_rows(df).orderBy("date").collect()
    assert len(rows) == 24
    assert [r.rain for r in rows[:3]] == [1.0, None, None]


def test_missing_days_keep_partial_days_and_rerun_adds_nothing(spark):
    stored = spark.createDataFrame([(dt(2024, 1, 5, 0), 1.0, 1.0, 1.0, 0.0, 0.0, 0.0)],
                                   "date timestamp, temperature_2m double, "
                                   "relative_humidity_2m double, apparent_temperature double, "
                                   "precipitation double, rain double, snowfall double")
    responses = spark.createDataFrame(
        [_response(5, [2.0] * 24, dt(2024, 1, 6)), _response(6, [3.0] * 24, dt(2024, 1, 7)),
         _response(6, [3.0] * 24, dt(2024, 1, 9))], RESPONSE_SCHEMA)
    new = W.append_missing_days(responses, stored)
    assert new.count() == 24
    assert {r.date.day for r in new.collect()} == {6}
    assert W.append_missing_days(responses, stored.unionByName(new)).count() == 0
    hours = W.append_missing_hours(responses, stored)
    assert hours.count() == 47


def test_weather_gaps_counts_absent_and_partial_days(spark):
    rows = [(dt(2024, 1, 1, h), 1.0, None, 1.0, 1.0, 1.0, 1.0) for h in range(24)] + \
           [(dt(2024, 1, 3, h), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for h in range(5)]
    hourly = spark.createDataFrame(rows, "date timestamp, temperature_2m double, "
                                         "relative_humidity_2m double, apparent_temperature double, "
                                         "precipitation double, rain double, snowfall double")
    gaps = {r.day.day: (r.stored_hours, r.missing_hours, r.null_cells)
            for r in W.weather_gaps(hourly).collect()}
    assert gaps == {2: (0, 24, 0), 3: (5, 19, 0)}


@pytest.mark.parametrize("value,places,want", [(1.005, 2, 1.01), (2.5, 0, 3.0), (-2.5, 0, -3.0)])
def test_rounding_is_half_away_from_zero(spark, value, places, want):
    got = spark.range(1).select(F.round(F.lit(value), places)).first()[0]
    assert got == want


def test_archived_responses_latest_fetch_and_misses(spark):
    from caisse.sources.weather import archived_responses, gap_requests
    archive = spark.createDataFrame(
        [_response(5, [1.0] * 24, dt(2024, 1, 6)), _response(5, [2.0] * 24, dt(2024, 1, 8))],
        RESPONSE_SCHEMA)
    requests = spark.createDataFrame([(48.86, 2.35, dt(2024, 1, 5).date()),
                                      (48.86, 2.35, dt(2024, 1, 6).date())],
                                     "latitude double, longitude double, day date")
    out = {r.day.day: r for r in archived_responses(requests, archive).collect()}
    assert out[5].answered and out[5].rain[0] == 2.0
    assert not out[6].answered and out[6].rain is None
    gaps = requests.select("day")
    assert [(r.latitude, r.day.day) for r in gap_requests(gaps, archive).collect()] == [(48.86, 5)]


def test_a_missing_day_comes_whole_from_its_first_response(spark):
    stored = hourly_rows(spark.createDataFrame([], RESPONSE_SCHEMA)).drop(
        "latitude", "longitude", "fetched_at")
    responses = spark.createDataFrame(
        [_response(6, [9.0] * 24, dt(2024, 1, 9)), _response(6, [None, 3.0] * 12, dt(2024, 1, 7)),
         _response(6, [None, 3.0] * 12, dt(2024, 1, 7))], RESPONSE_SCHEMA)
    for load in (W.append_missing_days, W.append_missing_hours):
        assert [r.rain for r in load(responses, stored).orderBy("date").collect()] == [None, 3.0] * 12


def test_backfill_retries_and_leaves_failed_days_for_the_next_run(spark):
    # Made-up service: each request fails twice, and the 7th of the month always.
    answers = {f"2024-01-{d:02d}": dict(zip(RESPONSE_SCHEMA.fieldNames(), _response(
        d, [1.0, None] + [3.0] * 22, dt(2024, 2, 1)))) for d in (6, 7)}

    def service(up_on_the_7th):
        calls = {}

        def fetch(latitude, longitude, day):
            calls[day] = calls.get(day, 0) + 1
            if calls[day] < 3 or (day.endswith("07") and not up_on_the_7th):
                raise ConnectionError("service unavailable")
            return answers[day]
        return fetch

    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "hourly")
    hourly_rows(spark.createDataFrame([_response(5, [0.0] * 24, dt(2024, 1, 6))], RESPONSE_SCHEMA)) \
        .drop("latitude", "longitude", "fetched_at").write.parquet(path)
    orders = spark.createDataFrame([(dt(2024, 1, d, 20),) for d in (5, 6, 6, 7)] + [(None,)],
                                   "date_closed timestamp")

    def run(up):
        done = W.backfill_trading_days(orders, path, 48.86, 2.35, service(up), backoff_seconds=0)
        return sorted((r.day.day, r.loaded, r.hours) for r in done.collect())

    assert run(False) == [(6, True, 24), (7, False, 0)]
    assert run(True) == [(7, True, 24)]
    assert run(True) == []
    assert spark.read.parquet(path).count() == 72


def test_many_rules_from_a_table_in_their_order(spark):
    """More rules than a plan could hold as text; the last one that matches is number 10,000."""
    rules = spark.range(10_001).selectExpr(
        "10001 - id AS rule_order", "concat('label ', id) AS label",
        "if(id <= 1, '^wine$|tea', concat('^', id, '$')) AS pattern")
    labels = spark.createDataFrame([("Wine",), ("Steam",), ("777",), ("beer",), (None,)], "c string")
    for whole, steam in ((False, "label 1"), (True, "Other")):
        got = {r.c: r.label for r in add_category(
            labels, "c", "label", rules_from_table(rules), whole).collect()}
        assert got == {"Wine": "label 1", "Steam": steam, "777": "label 777", "beer": "Other",
                       None: "Other"}
