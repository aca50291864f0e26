"""Moving averages whose work follows the data, not the number of groups.

A plain window over a store sorts that store in one task, so a chain with a
handful of stores gets a handful of tasks however large the fact grows.  Both
averages here cut each group into blocks along its order, and let a few extra
rows carry what a block needs from the blocks before it.  Rows are shuffled
once, by block, and the result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.session import materialized

MICROS_PER_HOUR = 3_600_000_000
#: Values of a time-based average count to this many decimals, so that sums stay exact.
_EXACT = "decimal(28,6)"


def _same(df: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the columns of ``other``, which has one row for each value of ``columns``."""
    renamed = other.withColumnsRenamed({c: f"_mv_{c}" for c in columns})
    on = [df[c].eqNullSafe(renamed[f"_mv_{c}"]) for c in columns]
    return df.join(renamed, on).drop(*[f"_mv_{c}" for c in columns])


def _in_blocks(df: DataFrame, group: list[str], order: list[str], chunk_rows: int) -> DataFrame:
    """``df`` with ``_mv_timed`` and ``_mv_block``, which rise with the order and fix a run of rows.

    Rows with a time are cut into equal spans of time, rows without one into
    equal spans of the next order column.  The middle half of a group's rows
    sets the span, so that about ``chunk_rows`` rows fall into a block and a few
    far-off values don't stretch it.
    """
    timed = F.col(order[0]).isNotNull()
    place = F.when(timed, F.unix_micros(order[0]))
    if len(order) > 1:
        place = place.otherwise(F.col(order[1]).cast("long"))
    placed = df.withColumn("_mv_timed", timed).withColumn("_mv_place", place)
    quarters = F.percentile_approx("_mv_place", [0.25, 0.75])
    span = (quarters[1] - quarters[0]).cast("double") * (2.0 * chunk_rows) / F.count(F.lit(1))
    least = F.when(F.col("_mv_timed"), MICROS_PER_HOUR).otherwise(1)
    grid = (placed.groupBy(*group, "_mv_timed").agg(span.alias("_mv_span"))
            .withColumn("_mv_span", F.greatest(F.least("_mv_span", F.lit(1e18)).cast("long"), least)))
    # Stored: one row a group, whose size lets Spark broadcast it.
    return _same(placed, materialized(grid), [*group, "_mv_timed"]).withColumn(
        "_mv_block", F.floor(F.col("_mv_place") / F.col("_mv_span"))).drop("_mv_place", "_mv_span")


def rows_moving_average(df: DataFrame, value: str, group: list[str], order: list[str],
                        out: str, rows: int = 7, chunk_rows: int = 1 << 20,
                        materialize: bool = False, layout: Column | None = None) -> DataFrame:
    """Mean of ``value`` over each row and the ``rows - 1`` rows before it.

    Rows are ordered within ``group`` by ``order`` ascending with NULLs first;
    the first ``order`` column is a timestamp, the second one a whole number.
    Rows tied on every ``order`` column are interchangeable only if they also
    share ``value``; callers order by a key that makes this hold.

    The last ``rows - 1`` rows before each block are copied into it.  A block
    holds about ``chunk_rows`` rows, also where most rows of a group lack a
    time.  ``layout`` is an expression that never falls along the order, such as
    the month: the result then arrives range-partitioned by it, ready to be
    written in that layout without another shuffle.

    The input is read several times; ``materialize`` stores it first so an
    expensive upstream plan runs once.
    """
    look_back = rows - 1
    if materialize:
        df = materialized(df)
    keyed = _in_blocks(df, group, order, chunk_rows).withColumn(
        "_mv_layout", F.lit(0) if layout is None else layout)
    block = ["_mv_layout", *group, "_mv_timed", "_mv_block"]
    rising = [F.col(c).asc_nulls_first() for c in order]
    falling = [F.col(c).desc_nulls_last() for c in order]

    # Spark keeps the last rows of a block within each task before it shuffles them.
    last = (keyed.select(*block, *[c for c in order if c not in block], value)
            .withColumn("_mv_n", F.row_number().over(Window.partitionBy(*block).orderBy(*falling)))
            .filter(F.col("_mv_n") <= look_back)
            .groupBy(*block).agg(F.sort_array(F.collect_list(F.struct(
                *order, F.col(value).alias("_mv_value")))).alias("_mv_last")))
    before = Window.partitionBy(*group).orderBy(
        "_mv_timed", F.col("_mv_block").asc_nulls_first(), "_mv_layout").rowsBetween(-look_back, -1)
    carried = last.select(*block, F.slice(F.reverse(F.flatten(
        F.collect_list("_mv_last").over(before))), 1, look_back).alias("_mv_rows"))
    carried = materialized(carried.select(*block, F.inline("_mv_rows")).withColumnRenamed(
        "_mv_value", value).withColumn("_mv_copy", F.lit(True)))

    spread = keyed.withColumn("_mv_copy", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    if layout is not None:
        spread = spread.repartitionByRange(*block)
    frame = Window.partitionBy(*block).orderBy(*rising).rowsBetween(-look_back, 0)
    return (spread.withColumn(out, F.avg(F.col(value).cast("double")).over(frame))
            .filter(~F.col("_mv_copy")).select(*df.columns, out))


def rows_moving_average_plain(df: DataFrame, value: str, group: list[str], order: list[str],
                              out: str, rows: int = 7) -> DataFrame:
    """The same average as one window per group: simple, but one task per group."""
    w = (Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
         .rowsBetween(-(rows - 1), 0))
    return df.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def range_moving_average(df: DataFrame, value: str, group: list[str], ts: str, out: str,
                         span_seconds: int = 7 * 86400, block_seconds: int = 3600) -> DataFrame:
    """Mean of ``value`` over rows of the same group whose ``ts`` lies in
    ``(ts - span, ts]`` (ties at ``ts`` included).

    Each value enters a running sum at its time and leaves it ``span`` later.
    Sums run within blocks of ``block_seconds``, and one more row a block brings
    in the sum of all blocks before it.  Values count to six decimals.
    Rows with a NULL ``ts`` get a NULL average.
    """
    df = materialized(df)
    span_us, block_us = span_seconds * 1_000_000, block_seconds * 1_000_000
    entering = df.filter(F.col(ts).isNotNull()).withColumns({
        "_rm_us": F.unix_micros(ts), "_rm_sum": F.col(value).cast(_EXACT),
        "_rm_n": F.when(F.col(value).isNotNull(), 1).otherwise(0), "_rm_own": F.lit(True)})
    leaving = entering.select(*group, (F.col("_rm_us") + span_us).alias("_rm_us"),
                              (-F.col("_rm_sum")).cast(_EXACT).alias("_rm_sum"),
                              (-F.col("_rm_n")).alias("_rm_n"), F.lit(False).alias("_rm_own"))
    block = F.floor(F.col("_rm_us") / block_us)
    changes = entering.unionByName(leaving, allowMissingColumns=True).withColumn("_rm_block", block)
    before = Window.partitionBy(*group).orderBy("_rm_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (changes.groupBy(*group, "_rm_block")
               .agg(F.sum("_rm_sum").alias("_rm_sum"), F.sum("_rm_n").alias("_rm_n"))
               .select(*group, "_rm_block", (F.col("_rm_block") * block_us).alias("_rm_us"),
                       F.sum("_rm_sum").over(before).cast(_EXACT).alias("_rm_sum"),
                       F.sum("_rm_n").over(before).cast("int").alias("_rm_n"),
                       F.lit(False).alias("_rm_own")))
    so_far = Window.partitionBy(*group, "_rm_block").orderBy("_rm_us")
    mean = F.try_divide(F.sum("_rm_sum").over(so_far).cast("double"), F.sum("_rm_n").over(so_far))
    timed = (changes.unionByName(carried, allowMissingColumns=True)
             .withColumn(out, mean).filter("_rm_own").select(*df.columns, out))
    return timed.unionByName(df.filter(F.col(ts).isNull())
                             .withColumn(out, F.lit(None).cast("double")))
