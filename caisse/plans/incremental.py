"""Refresh of the month-partitioned gold fact, rewriting only changed months.

The fact is stored partitioned by ``order_month`` (``yyyy-MM`` of the order
date).  A refresh computes the fact from the current raw tables, compares
each month with the stored one through an order-free fingerprint (row count
and the sum of a 64-bit hash of every row), and overwrites only the months
whose fingerprints differ (dynamic partition overwrite, after a checkpoint so
the stored files are not read while they are replaced).  Months whose rows
did not change keep their files untouched; a month whose rows all
disappeared is replaced by an empty partition.  The result equals a full
rebuild, moving averages included, because every row is recomputed with its
full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caisse.operators.moving import rows_moving_average
from caisse.plans.sales import SALES_FACT_COLUMNS
from caisse.session import materialized

MONTH = "order_month"
NULL_MONTH = "none"


def month_key(date_col: str = "order_date") -> Column:
    """Partition value of a fact row: ``yyyy-MM``, or ``none`` without a date."""
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(NULL_MONTH))


def by_month(df: DataFrame) -> DataFrame:
    """Rows range-partitioned by (month, store, closing): each write task
    covers a few consecutive months, so the files per month stay few, and a
    heavy month is still split over several tasks by the sampled ranges."""
    return df.repartitionByRange(MONTH, "id_store", "order_date_closed")


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store the whole fact partitioned by month and return it.

    ``sales_fact`` hands its rows over by month already, so they are written
    from the tasks that computed them.
    """
    (fact.withColumn(MONTH, month_key())
     .write.mode("overwrite").partitionBy(MONTH).parquet(path))
    return read_fact(fact.sparkSession, path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SALES_FACT_COLUMNS)


def _fingerprints(df: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in SALES_FACT_COLUMNS])
    return df.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n"),
                                 F.sum(row_hash.cast("decimal(38,0)")).alias("h"))


def refresh_fact(spark: SparkSession, path: str, fact: DataFrame) -> list[str]:
    """Bring the stored fact at ``path`` in line with ``fact`` (the fact
    computed from all current raw tables), rewriting only months whose rows
    changed.  ``refresh_changed_bills`` does the same from the changed bills
    alone.  Returns the rewritten months."""
    stored = spark.read.parquet(path).withColumn(MONTH, F.col(MONTH).cast("string"))
    fresh = materialized(fact.withColumn(MONTH, month_key()))
    changed = _changed_months(stored, fresh)
    _rewrite(path, fresh, changed)
    return sorted(changed)


FACT_ORDER = ["order_date_closed", "id_order", "item_id"]
MOVING_AVG = "order_price_weekly_moving_avg"


def _month_order(m: str) -> str:
    """Sort key of a partition value: bills never closed come first."""
    return "0000-00" if m == NULL_MONTH else m


def _months(df: DataFrame) -> set[str]:
    # One row per month at most: a bounded list.
    return {r[0] for r in df.select(MONTH).distinct().collect()}


def _runs(candidates: set[str], ordered: list[str]) -> list[list[str]]:
    """Maximal runs of candidate months that are consecutive in ``ordered``."""
    runs, current = [], []
    for m in ordered:
        if m in candidates:
            current.append(m)
        elif current:
            runs.append(current)
            current = []
    if current:
        runs.append(current)
    return runs


def refresh_changed_bills(spark: SparkSession, path: str, bill_rows: DataFrame,
                          changed_ids: DataFrame, moving_rows: int = 7,
                          chunk_rows: int = 1 << 20) -> list[str]:
    """Refresh the stored fact for bills whose raw rows changed.

    ``bill_rows`` are the current fact rows (without the moving average) of
    the changed bills, computed from the raw tables restricted to
    ``changed_ids`` (a column ``id_order``).  Only months holding an old or a
    new row of those bills are rebuilt, plus the month after each of them
    (the seven-row window reaches across a month edge) and further months
    while a change keeps spilling over.  Each run of rebuilt months starts
    from the last ``moving_rows - 1`` rows per store before it, read from
    the nearest earlier months only, so every moving average sees its true
    predecessors; months whose rows come out unchanged keep their files.
    Returns the rewritten months.
    """
    look_back = moving_rows - 1
    stored = spark.read.parquet(path).withColumn(MONTH, F.col(MONTH).cast("string"))
    ids = changed_ids.select("id_order").distinct()
    new_rows = materialized(bill_rows.withColumn(MONTH, month_key()))
    affected = _months(stored.join(ids, "id_order", "left_semi")) | _months(new_rows)
    if not affected:
        return []
    ordered = sorted(_months(stored) | affected, key=_month_order)
    position = {m: i for i, m in enumerate(ordered)}
    candidates = set(affected) | {ordered[position[m] + 1] for m in affected
                                  if position[m] + 1 < len(ordered)}
    plain = [c for c in SALES_FACT_COLUMNS if c != MOVING_AVG]
    while True:
        kept = (stored.filter(F.col(MONTH).isin(sorted(candidates)))
                .join(ids, "id_order", "left_anti").select(*plain, MONTH))
        rebuilt = kept.unionByName(new_rows.filter(F.col(MONTH).isin(sorted(candidates)))
                                   .select(*plain, MONTH))
        def current(months: list[str]) -> DataFrame:
            """Rows of ``months`` as they stand after this refresh."""
            old = [m for m in months if m not in candidates]
            redo = [m for m in months if m in candidates]
            frames = ([stored.filter(F.col(MONTH).isin(old)).select(*plain, MONTH)] if old
                      else []) + ([rebuilt.filter(F.col(MONTH).isin(redo))] if redo else [])
            out = frames[0]
            for f in frames[1:]:
                out = out.unionByName(f)
            return out

        parts = []
        for n, run in enumerate(_runs(candidates, ordered)):
            before = ordered[:position[run[0]]]
            rows = rebuilt.filter(F.col(MONTH).isin(run)).withColumn("_seed", F.lit(False))
            if before:
                seed = _seed_rows(current, before, rows, look_back)
                rows = rows.unionByName(seed.withColumn("_seed", F.lit(True)))
            parts.append(rows.withColumn("_run", F.lit(n)))
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        averaged = rows_moving_average(combined, "order_price", ["id_store", "_run"],
                                       FACT_ORDER, MOVING_AVG, rows=moving_rows,
                                       chunk_rows=chunk_rows, materialize=True)
        fresh = materialized(averaged.filter(~F.col("_seed"))
                             .select(*SALES_FACT_COLUMNS, MONTH))
        changed = _changed_months(stored.filter(F.col(MONTH).isin(sorted(candidates))), fresh)
        spill = {ordered[position[run[-1]] + 1] for run in _runs(candidates, ordered)
                 if run[-1] in changed and position[run[-1]] + 1 < len(ordered)} - candidates
        if not spill:
            break
        candidates |= spill
    _rewrite(path, fresh, changed)
    return sorted(changed)


def _seed_rows(current, before: list[str], run_rows: DataFrame, look_back: int) -> DataFrame:
    """The last ``look_back`` rows per store before a run of months.

    Reads the month just before the run first and widens (doubling) only
    while some store of the run has fewer than ``look_back`` rows in the
    window and still has older rows.  The per-store top rows are a
    row-number limit, so each map task ships at most ``look_back`` rows per
    store to the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("id_store").orderBy(
        *[F.col(c).desc_nulls_last() for c in FACT_ORDER]))
    k = 1
    while True:
        seed = (current(before[-k:]).withColumn("_r", rank)
                .filter(F.col("_r") <= look_back).drop("_r"))
        if k >= len(before):
            return seed
        have = seed.groupBy("id_store").agg(F.count(F.lit(1)).alias("_c"))
        short = (run_rows.select("id_store").distinct().join(have, "id_store", "left")
                 .filter(F.coalesce(F.col("_c"), F.lit(0)) < look_back).select("id_store"))
        if short.limit(1).count() == 0:
            return seed
        older = current(before[:-k]).join(short, "id_store", "left_semi")
        if older.limit(1).count() == 0:
            return seed
        k = min(2 * k, len(before))


def _changed_months(stored: DataFrame, fresh: DataFrame) -> set[str]:
    old_fp = _fingerprints(stored).withColumnRenamed("n", "n_old").withColumnRenamed("h", "h_old")
    diff = old_fp.join(_fingerprints(fresh), MONTH, "full_outer").filter(
        ~F.col("n").eqNullSafe(F.col("n_old")) | ~F.col("h").eqNullSafe(F.col("h_old")))
    return {r[MONTH] for r in diff.select(MONTH).collect()}


def _rewrite(path: str, fresh: DataFrame, changed: set[str]) -> None:
    """Overwrite the changed months' partitions with ``fresh`` rows; a month
    left without rows becomes an empty partition."""
    if not changed:
        return
    rows = fresh.filter(F.col(MONTH).isin(sorted(changed)))
    (by_month(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))
    for m in sorted(changed - _months(rows)):
        fresh.limit(0).drop(MONTH).write.mode("overwrite").parquet(f"{path}/{MONTH}={m}")
