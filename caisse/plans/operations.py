"""Floor operations: bills open per hour, peak concurrency, waiter shifts.

All start from the latest version of each keyed bill that was closed after
it opened, treated as the interval ``[date_opened, date_closed)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.columns import month_start
from caisse.operators.intervals import open_per_hour, peak_open
from caisse.operators.sessions import sessionize
from caisse.operators.versions import latest_versions

SHIFT_GAP_SECONDS = 2 * 3600


def bill_intervals(orders: DataFrame) -> DataFrame:
    """Latest keyed bill versions with a close after their opening."""
    kept = latest_versions(orders)
    return (kept.filter(F.col("date_closed").isNotNull()
                        & (F.col("date_closed") > F.col("date_opened")))
            .select("id_order", "id_store", F.col("date_opened").alias("opened"),
                    F.col("date_closed").alias("closed")))


def open_orders_by_hour(orders: DataFrame) -> DataFrame:
    """Bills open during each clock hour, per store."""
    return open_per_hour(bill_intervals(orders), "id_store")


def peak_concurrency(orders: DataFrame) -> DataFrame:
    """Most bills open at once per store and day, and when it first happened."""
    return peak_open(bill_intervals(orders), "id_store")


def waiter_shifts(orders: DataFrame, gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Each waiter's bills grouped into shifts split by idle gaps longer than
    ``gap_seconds`` (measured from the latest end so far in the shift)."""
    kept = latest_versions(orders).filter(
        F.col("id_waiter").isNotNull() & (F.col("id_waiter") != 0)
        & F.col("date_closed").isNotNull())
    # Two stores may use the same bill id.
    bills = kept.select("id_waiter", F.struct("id_order", "id_store").alias("bill"),
                        "date_opened", "m_cached_price",
                        F.greatest("date_opened", "date_closed").alias("bill_end"))
    numbered = sessionize(bills, "id_waiter", "date_opened", "bill_end", "bill", gap_seconds)
    return numbered.groupBy("id_waiter", "session_no").agg(
        F.min("date_opened").alias("shift_start"),
        F.max("bill_end").alias("shift_end"),
        F.count(F.lit(1)).cast("long").alias("bills"),
        F.sum("m_cached_price").cast("double").alias("takings")).drop("session_no")


def store_hourly_staffing(orders: DataFrame) -> DataFrame:
    """Per store and clock hour: bills open during the hour, the distinct
    waiters (not 0) serving them, and bills per waiter, to set load against
    staffing."""
    kept = latest_versions(orders).filter(
        F.col("date_closed").isNotNull() & (F.col("date_closed") > F.col("date_opened")))
    one_micro = F.make_dt_interval(secs=F.lit(0.000001))
    hours = kept.select("id_store", F.when(F.col("id_waiter") != 0, F.col("id_waiter"))
                        .alias("waiter"), F.explode(F.sequence(
                            F.date_trunc("hour", "date_opened"),
                            F.date_trunc("hour", F.col("date_closed") - one_micro),
                            F.make_dt_interval(hours=F.lit(1)))).alias("hour_start"))
    g = hours.groupBy("id_store", "hour_start").agg(
        F.count(F.lit(1)).cast("long").alias("open_bills"),
        F.count_distinct("waiter").cast("long").alias("waiters"))
    return g.withColumn("bills_per_waiter",
                        F.try_divide(F.col("open_bills").cast("double"), F.col("waiters")))


def waiter_shift_summary(shifts: DataFrame) -> DataFrame:
    """Shifts, hours on shift and takings per shift hour, per waiter and the
    month in which the shift starts."""
    seconds = (F.unix_micros("shift_end") - F.unix_micros("shift_start")) / 1e6
    sums = shifts.groupBy("id_waiter", month_start("shift_start").alias("month")).agg(
        F.count(F.lit(1)).alias("shifts"),
        (F.coalesce(F.sum(seconds), F.lit(0.0)) / 3600).alias("hours"),
        F.coalesce(F.sum("takings"), F.lit(0.0)).alias("takings"))
    return sums.withColumn("takings_per_hour", F.try_divide("takings", "hours"))
