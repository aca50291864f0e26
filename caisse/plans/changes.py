"""What changed between two full exports of a table, and a stored copy kept up to date with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.sources.sinks import Warehouse


def export_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row for each ``key`` that differs between two exports.

    ``change`` is ``added``, ``removed`` or ``changed``, ``changed_columns``
    lists the columns whose values differ, in table order (empty unless
    changed), and ``row`` is the row of the later export.  NULL equals NULL.
    Both exports hold a key once and no NULL in it.
    """
    old = before.select(*key, F.struct(*before.columns).alias("old"))
    new = after.select(*key, F.struct(*before.columns).alias("row"))
    differing = F.filter(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("row")[c]), F.lit(c))
        for c in before.columns if c not in key]), lambda c: c.isNotNull())
    both = F.col("old").isNotNull() & F.col("row").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("row").isNull(), "removed") \
        .otherwise("changed")
    return (old.join(new, key, "full_outer")
            .withColumn("changed_columns", F.when(both, differing).otherwise(
                F.array().cast("array<string>")))
            .filter(~both | (F.size("changed_columns") > 0))
            .select(*key, change.alias("change"), "changed_columns", "row"))


def apply_changes(stored: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``stored`` with ``changes`` taken in: rows added, replaced and removed."""
    kept = stored.join(changes.select(*key), key, "left_anti").select(*stored.columns)
    fresh = changes.filter(F.col("change") != "removed").select("row.*")
    return kept.unionByName(fresh)


def follow_export(wh: Warehouse, layer: str, name: str, export: DataFrame,
                  key: list[str]) -> DataFrame:
    """Bring the stored table up to date with a new full export; returns what changed.

    The changes are stored next to the table as ``<name>_changes`` first, and
    the table is replaced as a whole, so a failure leaves a complete one.
    """
    stored = wh.read(layer, name)
    changes = wh.replace(export_changes(stored, export, key), layer, f"{name}_changes")
    wh.replace(apply_changes(stored, changes, key), layer, name)
    return changes.drop("row")
