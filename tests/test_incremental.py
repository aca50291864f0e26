"""Incremental refresh of the month-partitioned fact: the refreshed table
equals a full rebuild, and months with no changed row keep their files."""

import glob
import os
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from caisse import schemas
from caisse.plans import incremental as I
from caisse.plans import sales as S

RULES = [("Drinks", "coffee|beer"), ("Food", "pizza")]
T0 = datetime(2023, 1, 1)


def _tables(spark, seed=21):
    rnd = random.Random(seed)
    orders, lines, payments = [], [], []
    for bill in range(1, 161):
        opened = T0 + timedelta(days=bill * 0.75, hours=rnd.randrange(8, 20))
        closed = None if bill % 37 == 0 else opened + timedelta(minutes=rnd.randrange(1, 90))
        price = float(rnd.randrange(10, 60))
        orders.append((bill, 1 + bill % 3, 1, 7, None, opened, closed, "CLOSED", None, 2,
                       price, price))
        for k in range(rnd.randrange(1, 4)):
            name = rnd.choice(["coffee", "beer", "pizza"])
            lines.append((bill * 10 + k, bill, None, None, 1.0, 5.0, None, 5.0, None, 0.1,
                          None, "PRODUCT", None, None, None, None, None, None, name, name))
        payments.append((bill, bill, "ACCEPTED", "CARD", price + rnd.choice([0.0, 2.0]), 0.0,
                         0.0, None))
    # A later version of an early bill arrives with the increment.
    late = list(orders[10])
    late[6] = late[6] + timedelta(minutes=5)
    late[11] = late[10] = late[11] + 7.0
    increment_orders = [tuple(late)]
    o = spark.createDataFrame(orders, schemas.struct_of(schemas.ORDER_FIELDS))
    l = spark.createDataFrame(lines, schemas.struct_of(schemas.ORDER_LINE_FIELDS))
    p = spark.createDataFrame(payments, schemas.struct_of(schemas.PAYMENT_FIELDS))
    inc = spark.createDataFrame(increment_orders, schemas.struct_of(schemas.ORDER_FIELDS))
    weather = spark.createDataFrame([(T0, 10.0, None, None, None, 0.0, 0.0)],
                                    schemas.WEATHER_SCHEMA)
    names = spark.createDataFrame([(1, "A"), (2, "B")], "id_store long, store_name string")
    return o, l, p, inc, weather, names


def _fact(o, l, p, weather, names, **kw):
    return S.sales_fact(S.sales_lines(o, l), p, weather, RULES, names, chunk_rows=9, **kw)


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")}


def test_refresh_equals_full_rebuild_and_keeps_untouched_months(spark):
    o, l, p, inc, weather, names = _tables(spark)
    last_month = "2023-04"
    base_ids = o.filter(F.date_format("date_opened", "yyyy-MM") < last_month).select("id_order")
    base = [df.join(base_ids, "id_order", "left_semi") for df in (o, l, p)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "fact")
    I.write_fact(_fact(*base, weather, names), path)
    before = _files(path)

    all_orders = o.unionByName(inc)
    changed = (o.join(base_ids, "id_order", "left_anti").select("id_order")
               .unionByName(inc.select("id_order")).distinct())
    touched = [df.join(changed, "id_order", "left_semi") for df in (all_orders, l, p)]
    rewritten = I.refresh_changed_bills(
        spark, path, _fact(*touched, weather, names, moving_average=False), changed,
        chunk_rows=9)

    full = sorted(_fact(all_orders, l, p, weather, names).collect())
    got = sorted(I.read_fact(spark, path).collect())
    assert got == full
    after = _files(path)
    kept = {f: t for f, t in before.items()
            if os.path.basename(os.path.dirname(f)).split("=")[1] not in rewritten}
    assert kept and all(after.get(f) == t for f, t in kept.items())
    assert last_month in rewritten


def test_refresh_seeds_sparse_store_from_older_months(spark):
    o, l, p, inc, weather, names = _tables(spark, seed=5)
    # Store 1 keeps a single bill in March, so its six predecessors of April
    # lie partly in February.
    march = F.date_format("date_opened", "yyyy-MM") == "2023-03"
    march_store1 = o.filter(march & (F.col("id_store") == 1)).select("id_order")
    keep = march_store1.orderBy("id_order").limit(1)
    dropped = march_store1.join(keep, "id_order", "left_anti")
    o, l, p = [df.join(dropped, "id_order", "left_anti") for df in (o, l, p)]
    base_ids = o.filter(F.date_format("date_opened", "yyyy-MM") < "2023-04").select("id_order")
    base = [df.join(base_ids, "id_order", "left_semi") for df in (o, l, p)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "fact")
    I.write_fact(_fact(*base, weather, names), path)
    changed = o.join(base_ids, "id_order", "left_anti").select("id_order").distinct()
    touched = [df.join(changed, "id_order", "left_semi") for df in (o, l, p)]
    I.refresh_changed_bills(spark, path, _fact(*touched, weather, names, moving_average=False),
                            changed, chunk_rows=9)
    assert sorted(I.read_fact(spark, path).collect()) == \
        sorted(_fact(o, l, p, weather, names).collect())
