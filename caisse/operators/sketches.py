"""Approximate aggregates with bounded state per group.

* distinct counts use Spark's HyperLogLog sketch (``hll_sketch_agg``), which
  keeps an exact coupon list while a group is small and switches to
  registers as it grows; sketches merge across partitions, so a hot group
  costs one small sketch per map task;
* percentiles use ``percentile_approx`` (a mergeable quantile summary) with
  a rank error of ``1 / accuracy``;
* heavy hitters are counted with map-side combining: each map task ships
  one partial count per item, so the shuffle grows with distinct items,
  not with rows, and the counts are exact (an exact count meets any
  approximation bound).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_config_k: int = 12) -> Column:
    """Estimated number of distinct non-NULL values (relative error about
    1.04 / sqrt(2 ** lg_config_k); exact while a group holds few values)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("long")


def approx_quantiles(col: str, qs: list[float], accuracy: int = 10_000) -> Column:
    """Values of ``col`` at quantiles ``qs``, rank error at most 1/accuracy."""
    return F.percentile_approx(F.col(col), qs, accuracy)


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Non-NULL values of ``col`` in at least ``min_share`` of all rows, with
    their row counts ``n``; the total row count is ``total``."""
    total = df.count()
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= F.lit(min_share * total))
            .withColumn("total", F.lit(total)))
