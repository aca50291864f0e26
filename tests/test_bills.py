"""Tables stored by bill: joins without a shuffle, hot bills apart, and a second session's read."""

import contextlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from caisse import jobs
from caisse.operators.payments import top_payments
from caisse.plans.sales import sales_lines
from caisse.sources.bills import BillStore


def paid_lines(orders, lines, payments):
    return sales_lines(orders, lines).join(top_payments(payments), "id_order", "left")


@pytest.fixture
def tables(spark, small_dir):
    i = jobs.Inputs(spark, small_dir)
    busy = i.orders.filter(F.col("id_store").isNotNull()).agg(F.min("id_order")).first()[0]
    # Made up: one bill that holds a third of all lines.
    share = i.lines.limit(300).withColumn("id_order", F.lit(busy).cast("long"))
    return i.orders, i.lines.union(share), i.payments


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("hot_rows", [100, 1 << 20])
def test_model_over_stored_bills_equals_plain_joins(spark, tables, tmp_path, hot_rows):
    name = f"t_{uuid.uuid4().hex}"
    store = BillStore(spark, str(tmp_path), name, buckets=4)
    store.save(*tables, hot_rows=hot_rows)
    want = rows(paid_lines(*tables))
    assert rows(store.model(paid_lines)) == want
    apart = spark.read.parquet(f"{tmp_path}/hot_lines").count()
    assert apart >= 300 if hot_rows == 100 else apart == 0
    again = BillStore(spark, str(tmp_path), f"{name}_again", buckets=4)
    assert rows(again.model(paid_lines)) == want


def test_stored_bills_join_without_a_shuffle(spark, tables, tmp_path):
    store = BillStore(spark, str(tmp_path), f"t_{uuid.uuid4().hex}", buckets=4)
    store.save(*tables)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    saved = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            store.model(paid_lines).explain()
    finally:
        spark.conf.set(threshold, saved)
    assert "SortMergeJoin" in out.getvalue() and "Exchange" not in out.getvalue()
