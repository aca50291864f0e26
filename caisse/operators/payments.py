"""Payments reduced to one row per bill id.

Only the amount of a bill's largest payment is ever read, so it is an
aggregate (``max``) rather than a ranked sort: it combines map-side, and a
bill with very many tenders costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accepted(status_col: str = "dim_status") -> Column:
    """``ACCEPTED`` in any case, ignoring edge spaces."""
    return F.upper(F.trim(F.col(status_col))) == F.lit("ACCEPTED")


def top_payments(payments: DataFrame) -> DataFrame:
    """Per paid ``id_order``: the largest non-NULL amount (NULL if none) and
    the number of payment rows."""
    return (payments.filter(F.col("id_order").isNotNull())
            .groupBy("id_order")
            .agg(F.max("m_amount").alias("top_amount"),
                 F.count(F.lit(1)).alias("payment_rows")))


def accepted_totals(payments: DataFrame) -> DataFrame:
    """Per ``id_order``: the sum of accepted, non-NULL amounts over distinct
    payment ids (reloaded copies of a payment count once)."""
    distinct_pays = (payments
                     .filter(F.col("id_order").isNotNull() & F.col("m_amount").isNotNull()
                             & accepted())
                     .select("id_pay", "id_order", "m_amount")
                     .dropDuplicates(["id_pay"]))
    return (distinct_pays.groupBy("id_order")
            .agg(F.sum(F.col("m_amount").cast("decimal(24,9)")).alias("paid_total"),
                 F.count(F.lit(1)).alias("accepted_payments")))
