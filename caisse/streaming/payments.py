"""Streamed payments matched to bills, each bill's top payment kept current.

Payments are joined to the latest bill versions (a static table) on the bill
id and aggregated per bill in the streaming state store: the set of payment
ids (reloaded copies count once) and the largest amount.  Each micro-batch
emits the bills whose aggregate changed (update mode), which replace their
rows in a keyed result table; a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.streaming.keyed import KeyedTable, newest_batch, stream_state_settings

BILL = ["id_order", "id_store"]


def keyed_tips(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, newest_batch(BILL))


def payments_stream_tips(payments: DataFrame, bills: DataFrame, path: str, checkpoint: str):
    """Start the query: ``payments`` is a stream of raw payments, ``bills``
    the latest bill versions (``id_order``, ``id_store``, ``m_cached_price``).
    Results are kept in the keyed table at ``path``; read them with
    ``bill_tips``."""
    spark = payments.sparkSession
    stream_state_settings(spark)
    matched = payments.join(bills.select(*BILL, "m_cached_price"), "id_order", "inner")
    per_bill = matched.groupBy(*BILL).agg(
        F.collect_set("id_pay").alias("pay_ids"),
        F.max("m_amount").alias("top_amount"),
        F.max("m_cached_price").alias("m_cached_price"))
    table = keyed_tips(spark, path)

    def upsert(df: DataFrame, batch_id: int) -> None:
        table.add(df.select(*BILL, F.size("pay_ids").cast("long").alias("payments"),
                            "top_amount", "m_cached_price"), batch_id)

    return (per_bill.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def bill_tips(table: KeyedTable) -> DataFrame:
    """Per bill: payment count, top amount, tip and voucher."""
    t = table.read()
    d = F.col("top_amount").cast("decimal(24,9)") - F.col("m_cached_price").cast("decimal(24,9)")
    return t.select(*BILL, "payments", "top_amount",
                    F.when(d > 0, d).otherwise(0).cast("double").alias("tip"),
                    F.when(d < 0, -d).otherwise(0).cast("double").alias("voucher"))
