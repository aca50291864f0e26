"""Latest version of each bill.

The till exports a bill again whenever it changes, so ``till_orders`` holds
stale versions and reloaded copies.  The kept version of an
``(id_order, id_store)`` key is the one closed last (never-closed versions
rank last); remaining ties go to the first version by the other columns in
table order, ascending with NULLs first, which makes the choice deterministic.

``row_number() == 1`` is planned as a ``WindowGroupLimit``, which keeps one
row per key inside each map task before the shuffle, so a bill exported many
times costs no more to shuffle than one exported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.schemas import ORDER_FIELDS

ORDER_KEY = ["id_order", "id_store"]
ORDER_COLUMNS = [f[0] for f in ORDER_FIELDS]


def version_order(columns: list[str] = ORDER_COLUMNS, key: list[str] = ORDER_KEY,
                  closed: str = "date_closed"):
    """Sort order that puts the kept version of a key first."""
    rest = [c for c in columns if c not in key and c != closed]
    return [F.col(closed).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def latest_versions(orders: DataFrame, key: list[str] = ORDER_KEY,
                    keyed_only: bool = True) -> DataFrame:
    """One row per key: the latest version of each bill.

    With ``keyed_only`` rows with a NULL key part are dropped first, as the
    sales model requires.
    """
    if keyed_only:
        for k in key:
            orders = orders.filter(F.col(k).isNotNull())
    w = Window.partitionBy(*key).orderBy(*version_order(orders.columns, key))
    return (orders.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def latest_order_per_id(orders: DataFrame) -> DataFrame:
    """One row per ``id_order``: closed last (NULL last), then highest store
    (NULL last).  Used to attach a store to records that carry only the order."""
    w = Window.partitionBy("id_order").orderBy(F.col("date_closed").desc_nulls_last(),
                                               F.col("id_store").desc_nulls_last())
    return (orders.filter(F.col("id_order").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))
