"""Interval overlap counts over bills open from ``opened`` to ``closed``.

A bill is the half-open interval ``[opened, closed)``.

``open_per_hour`` expands each bill into the clock hours it overlaps (a
generated sequence, evaluated in the JVM) and counts per hour.

``peak_open`` finds, per store and UTC day, the most bills open at one
instant and the first instant reaching it.  It is a sweep line cut by hour:
the count at the hour's first instant comes from the bills spanning into
it, and within the hour openings add one and closings remove one, closings
first at equal instants.  Partitioning by (store, hour) keeps every sort
small and spreads one busy store over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _one_micro():
    return F.make_dt_interval(secs=F.lit(0.000001))


def _one_hour():
    return F.make_dt_interval(hours=F.lit(1))


def open_per_hour(bills: DataFrame, group: str = "id_store") -> DataFrame:
    """Bills overlapping each clock hour ``[h, h + 1 hour)``, per group."""
    first = F.date_trunc("hour", F.col("opened"))
    last = F.date_trunc("hour", F.col("closed") - _one_micro())
    hours = bills.select(group, F.explode(F.sequence(first, last, _one_hour()))
                         .alias("hour_start"))
    return hours.groupBy(group, "hour_start").agg(F.count(F.lit(1)).cast("long")
                                                  .alias("open_bills"))


def peak_open(bills: DataFrame, group: str = "id_store") -> DataFrame:
    """Per group and UTC day on which some bill is open: the greatest number
    open at one instant (``peak_open``) and its first instant (``peak_at``).

    The sweep runs per (group, hour): the count at the hour's first instant
    is the number of bills spanning into it, openings inside the hour add
    one and closings remove one (closings first at equal instants).  Each
    hour's peak and first peak instant then reduce to the day.
    """
    hour = F.make_dt_interval(hours=F.lit(1))
    blocks = bills.select(group, "opened", "closed", F.explode(F.sequence(
        F.date_trunc("hour", "opened"), F.date_trunc("hour", F.col("closed") - _one_micro()),
        hour)).alias("blk"))
    starts = blocks.groupBy(group, "blk").agg(
        F.count_if(F.col("opened") <= F.col("blk")).alias("at_start"))
    inside = (F.col("blk") < F.col("t")) & (F.col("t") < F.col("blk") + hour)
    opens = blocks.select(group, "blk", F.col("opened").alias("t"), F.lit(1).alias("delta"))
    closes = blocks.select(group, "blk", F.col("closed").alias("t"), F.lit(-1).alias("delta"))
    events = opens.unionByName(closes).filter(inside).join(starts, [group, "blk"], "inner")
    w = Window.partitionBy(group, "blk").orderBy("t", "delta").rowsBetween(
        Window.unboundedPreceding, 0)
    running = events.withColumn("open_now", F.col("at_start") + F.sum("delta").over(w))
    best = running.groupBy(group, "blk").agg(
        F.max("open_now").alias("_max"),
        F.min_by("t", F.struct(-F.col("open_now"), F.col("t"))).alias("_first"))
    per_hour = starts.join(best, [group, "blk"], "left")
    peak = F.greatest(F.col("at_start"), F.coalesce(F.col("_max"), F.col("at_start")))
    at = F.when(F.col("at_start") >= peak, F.col("blk")).otherwise(F.col("_first"))
    hourly = per_hour.select(group, F.to_date("blk").alias("day"), peak.alias("_peak"),
                             at.alias("_at"))
    return hourly.groupBy(group, "day").agg(
        F.max("_peak").cast("long").alias("peak_open"),
        F.min_by("_at", F.struct(-F.col("_peak"), F.col("_at"))).alias("peak_at"))
