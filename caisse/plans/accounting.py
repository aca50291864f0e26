"""Daily bookkeeping entries per store, from bills, their lines and their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.operators.payments import accepted
from caisse.operators.versions import latest_order_per_id
from caisse.schemas import MONEY


def _entry(name: str, amount: Column, tender: Column | None = None,
           rate: Column | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("entry"),
        (F.lit(None).cast("string") if tender is None else tender).alias("tender_type"),
        (F.lit(None).cast("double") if rate is None else rate).alias("tax_rate"),
        amount.cast(MONEY).alias("amount"))


def bill_entries(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, net sales and VAT of each bill, added up by tender and tax rate.

    Debits are positive, credits negative.  Reloaded copies count once and
    NULL amounts as 0.
    """
    zero = F.lit(0).cast(MONEY)
    gross, net = (F.coalesce(C.to_money(c), zero)
                  for c in ("m_total_price_inc_vat", "m_total_price_exc_vat"))
    sold = (lines.filter((F.col("m_unit_price") > 0) & F.col("id_order").isNotNull())
            .dropDuplicates(["id_order_line"]).groupBy("id_order", "m_tax_percent")
            .agg(F.sum(gross).alias("gross"), F.sum(net).alias("net")))
    rate = F.col("m_tax_percent")
    paid = (payments.filter(accepted() & F.col("m_amount").isNotNull() & F.col("id_order").isNotNull())
            .dropDuplicates(["id_pay"])
            .groupBy("id_order", F.upper(F.trim("dim_type")).alias("tender"))
            .agg(F.sum(C.to_money("m_amount")).alias("paid")))
    return sold.select("id_order", F.inline(F.array(
        _entry("sales", -F.col("net"), rate=rate),
        _entry("vat", F.col("net") - F.col("gross"), rate=rate)))).unionByName(
            paid.select("id_order", F.inline(F.array(
                _entry("payment", F.col("paid"), tender=F.col("tender"))))))


def accounting_journal(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Entries of each store and day of closing, which add up to 0.

    What a bill was paid above its lines is a tip, what it was paid below them a
    shortfall.  Each day with a bill has one row of both.
    """
    bills = latest_order_per_id(orders).filter(
        F.col("id_store").isNotNull() & F.col("date_closed").isNotNull()).select(
        "id_order", "id_store", F.to_date("date_closed").alias("day"))
    entries = bill_entries(lines, payments)
    balance = entries.groupBy("id_order").agg(F.sum("amount").alias("balance"))
    left = F.coalesce("balance", F.lit(0))
    open_ends = bills.join(balance, "id_order", "left").groupBy("id_store", "day").agg(
        F.sum(F.greatest(left, F.lit(0))).alias("above"),
        F.sum(F.least(left, F.lit(0))).alias("below"))
    closing = open_ends.select("id_store", "day", F.inline(F.array(
        _entry("tip", -F.col("above")), _entry("shortfall", -F.col("below")))))
    booked = bills.join(entries, "id_order").groupBy(
        "id_store", "day", "entry", "tender_type", "tax_rate").agg(F.sum("amount").alias("amount"))
    return booked.unionByName(closing).withColumn("amount", F.col("amount").cast("double"))
