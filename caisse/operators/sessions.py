"""Gap-based sessions (shifts) without sorting a whole key in one task.

Rows of a key are ordered by start time.  A row opens a new session when it
starts more than ``gap`` after the latest end of all earlier rows of the key
(within a session that is the session's latest end, since each new session
starts after everything before it has ended).

The scan is cut into hour blocks: a window over (key, block) gives each row
the latest end of the earlier rows of its block; a small per-block summary
and a running maximum over blocks give the latest end before the block.
Session numbers are a running count of session starts, again block-local
plus a prefix over blocks.  All large sorts are per (key, hour); only the
per-block summaries (one row per key and hour) are scanned per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_block(ts: str, unit: str = "hour") -> Column:
    """Start of the ``unit`` (hour, day, ...) holding a timestamp; NULL
    timestamps (which sort first) share a block before every real one, so
    block joins never meet a NULL key."""
    return F.coalesce(F.date_trunc(unit, F.col(ts)),
                      F.lit("0001-01-01 00:00:00").cast("timestamp"))


def sessionize(df: DataFrame, key: str, start: str, end: str, tiebreak: str,
               gap_seconds: int) -> DataFrame:
    """``df`` with a ``session_no`` per ``key`` (1, 2, ... in start order)."""
    rows = df.withColumn("_blk", time_block(start))
    in_block = Window.partitionBy(key, "_blk").orderBy(start, tiebreak)
    rows = rows.withColumn("_local_prev_end", F.max(end).over(
        in_block.rowsBetween(Window.unboundedPreceding, -1)))

    summary = rows.groupBy(key, "_blk").agg(F.max(end).alias("_blk_end"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_blk", F.max("_blk_end").over(before).alias("_carry_end"))
    rows = rows.join(carry, [key, "_blk"], "inner")

    prev_end = F.greatest(F.col("_carry_end"), F.col("_local_prev_end"))
    limit = prev_end + F.make_interval(secs=F.lit(gap_seconds))
    rows = rows.withColumn("_new", F.when(prev_end.isNull() | (F.col(start) > limit), 1)
                           .otherwise(0))
    rows = rows.withColumn("_local_no", F.sum("_new").over(
        in_block.rowsBetween(Window.unboundedPreceding, 0)))

    starts = rows.groupBy(key, "_blk").agg(F.sum("_new").alias("_blk_new"))
    offset = starts.select(key, "_blk", F.coalesce(F.sum("_blk_new").over(before), F.lit(0))
                           .alias("_offset"))
    rows = rows.join(offset, [key, "_blk"], "inner")
    return (rows.withColumn("session_no", (F.col("_offset") + F.col("_local_no")).cast("long"))
            .drop("_blk", "_local_prev_end", "_carry_end", "_new", "_local_no", "_offset"))


def value_runs(df: DataFrame, key: list[str], ts: str, tiebreak: str, value: str) -> DataFrame:
    """Number maximal runs of equal ``value`` within each key.

    Rows of a key are ordered by ``ts`` then ``tiebreak``; a row starts a new
    run when its value differs from the previous row's.  Returns ``df`` with
    ``run_no`` (1, 2, ...).  As in ``sessionize``, the previous row across a
    block boundary comes from a per-(key, hour) summary, so no key is sorted
    in one task.
    """
    rows = df.withColumn("_blk", time_block(ts))
    in_block = Window.partitionBy(*key, "_blk").orderBy(ts, tiebreak)
    rows = rows.withColumn("_local_prev", F.lag(value).over(in_block)) \
        .withColumn("_pos", F.row_number().over(in_block))

    summary = rows.groupBy(*key, "_blk").agg(
        F.max_by(value, F.struct(F.col(ts), F.col(tiebreak))).alias("_blk_last"))
    blocks = Window.partitionBy(*key).orderBy("_blk")
    carry = summary.select(*key, "_blk", F.lag("_blk_last").over(blocks).alias("_carry"))
    rows = rows.join(carry, [*key, "_blk"], "inner")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_local_prev"))
    rows = rows.withColumn("_new", F.when(prev.isNull() | (F.col(value) != prev), 1)
                           .otherwise(0))
    rows = rows.withColumn("_local_no", F.sum("_new").over(
        in_block.rowsBetween(Window.unboundedPreceding, 0)))
    starts = rows.groupBy(*key, "_blk").agg(F.sum("_new").alias("_blk_new"))
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    offset = starts.select(*key, "_blk", F.coalesce(F.sum("_blk_new").over(before), F.lit(0))
                           .alias("_offset"))
    rows = rows.join(offset, [*key, "_blk"], "inner")
    return (rows.withColumn("run_no", (F.col("_offset") + F.col("_local_no")).cast("long"))
            .drop("_blk", "_local_prev", "_pos", "_carry", "_new", "_local_no", "_offset"))
