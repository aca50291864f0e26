"""Streams over files landed in order: results equal the batch computation,
and a stop plus a restart from the checkpoint changes nothing."""

import os
import random
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from caisse import schemas
from caisse.plans.operations import waiter_shifts
from caisse.sources.weather import HOURLY_COLUMNS, RESPONSE_SCHEMA, hourly_rows
from caisse.streaming import ingest

T0 = datetime(2024, 2, 1, 9)
ORDER_SCHEMA = schemas.struct_of(schemas.ORDER_FIELDS)


def _orders(seed=3, n=240):
    """Bill versions arriving out of time order: later versions of some bills
    land after earlier ones, some keys are NULL, some rows are copies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        bill = rnd.randrange(1, 80)
        opened = T0 + timedelta(hours=bill * 3 % 50, minutes=bill % 7)
        closed = None if rnd.random() < 0.1 else opened + timedelta(minutes=rnd.randrange(1, 200))
        store = None if rnd.random() < 0.03 else 1 + bill % 3
        rows.append((bill, store, 1, 10 + bill % 4, None, opened, closed, "CLOSED", None, 2,
                     10.0, float(rnd.randrange(5, 60))))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return rows


def _land(spark, rows, schema, landing, chunks, first, last):
    size = -(-len(rows) // chunks)
    for i in range(first, last):
        part = rows[i * size:(i + 1) * size]
        out = tempfile.mkdtemp(prefix="run-")
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.replace(os.path.join(out, f), os.path.join(landing, f"chunk-{i:03d}.parquet"))


def _run_in_two_rounds(spark, rows, schema, start, chunks=6):
    landing = tempfile.mkdtemp(prefix="run-")
    for first, last in ((0, chunks // 2), (chunks // 2, chunks)):
        _land(spark, rows, schema, landing, chunks, first, last)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream).awaitTermination()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-")


def test_lines_stream_keeps_each_line_once(spark, work):
    schema = schemas.struct_of(schemas.ORDER_LINE_FIELDS)
    base = [(i, i // 3, None, None, 1.0, 2.0, None, 2.0, None, 0.1, None, "PRODUCT", None,
             None, None, None, None, None, "Beer", f"item {i}") for i in range(60)]
    rows = base + base[5:15] + base[40:42]   # reloaded copies, some much later
    _run_in_two_rounds(spark, rows, schema, lambda s: ingest.lines_stream_dedup(
        s, f"{work}/lines", f"{work}/ck"))
    got = spark.read.parquet(f"{work}/lines")
    assert got.count() == 60 and got.select("id_order_line").distinct().count() == 60


def _values(table, **as_of):
    return {r.k: r.v for r in table.read(**as_of).collect()}


def test_first_weather_response_wins_however_files_are_batched(spark, tmp_path):
    """Five responses for one day, landed in an order that neither names nor fetch times follow."""
    schema = RESPONSE_SCHEMA
    landing = tmp_path / "landing"
    landing.mkdir()
    for k, temperature in enumerate([7.0, 3.0, 9.0, 1.0, 5.0]):
        response = {f.name: [temperature] * 24 for f in schema if f.dataType.typeName() == "array"}
        response |= {"latitude": 0.0, "longitude": 0.0, "time": 0, "time_end": 86400,
                     "interval": 3600, "fetched_at": datetime(2024, 1, 9 - k)}
        part = tmp_path / f"part-{k}"
        spark.createDataFrame([response], schema).coalesce(1).write.parquet(str(part))
        landed = landing / f"{9 - k}.parquet"
        next(part.glob("*.parquet")).rename(landed)
        os.utime(landed, (1e9 + k, 1e9 + k))
    tables = []
    for files in (1, 10):
        table = str(tmp_path / f"hourly-{files}")
        empty = spark.createDataFrame([], schema)
        hourly_rows(empty).select(*HOURLY_COLUMNS).write.parquet(table)
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
                  .parquet(str(landing)))
        ingest.weather_stream_ingest(stream, table, str(tmp_path / f"check-{files}")).awaitTermination()
        tables.append([r.temperature_2m for r in spark.read.parquet(table).collect()])
    assert tables == [[7.0] * 24] * 2
