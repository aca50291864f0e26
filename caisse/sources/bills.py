"""Tables stored by bill, so that orders, lines and payments meet without a shuffle.

Rows are dealt to buckets by their bill id once, when they are stored.  Every
later job joins bucket to bucket.  Buckets can't be split at run time, so
the lines and payments of a bill with very many of them are stored apart, and
jobs join those few bills the ordinary way, which Spark does split.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators.versions import latest_versions
from caisse.session import materialized

KEY = "id_order"
BUCKETS = 64
#: Rows of one bill in a table beyond which the bill is stored apart.
HOT_ROWS = 1 << 20

Model = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


class BillStore:
    """Orders, lines and payments under ``root``, in ``buckets`` files each.

    The folders outlive the session; a later one that names the same ``root``
    and ``buckets`` reads them again.  ``name`` prefixes the tables in the
    session's catalog.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, buckets: int = BUCKETS):
        self.spark, self.root, self.name, self.buckets = spark, root.rstrip("/"), name, buckets

    def save(self, orders: DataFrame, lines: DataFrame, payments: DataFrame,
             hot_rows: int = HOT_ROWS) -> None:
        """Store the latest version of each keyed bill, and all lines and payments that name a bill.

        Fails where a folder holds a table already.
        """
        counts = [df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > hot_rows)
                  for df in (lines, payments)]
        hot = materialized(counts[0].union(counts[1]).filter(F.col(KEY).isNotNull())
                           .select(KEY).distinct())
        self._store(latest_versions(orders), "orders")
        for df, table in ((lines, "lines"), (payments, "payments")):
            known = df.filter(F.col(KEY).isNotNull())
            self._store(known.join(hot, KEY, "left_anti").select(*df.columns), table)
            known.join(hot, KEY, "left_semi").select(*df.columns).write.parquet(
                f"{self.root}/hot_{table}")
        hot.write.parquet(f"{self.root}/hot_bills")

    def _store(self, df: DataFrame, table: str) -> None:
        (df.repartition(self.buckets, KEY).write.mode("errorifexists")
         .bucketBy(self.buckets, KEY).sortBy(KEY).option("path", f"{self.root}/{table}")
         .saveAsTable(f"{self.name}_{table}"))

    def _read(self, table: str) -> DataFrame:
        name, path = f"{self.name}_{table}", f"{self.root}/{table}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{c}` {kind}" for c, kind in self.spark.read.parquet(path).dtypes)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) "
                           f"SORTED BY ({KEY}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def model(self, build: Model) -> DataFrame:
        """``build(orders, lines, payments)`` over all bills.

        ``build`` gets the bills in buckets and, if there are any, the bills
        stored apart; its results are put together.  It must treat each bill
        on its own.
        """
        orders = self._read("orders")
        parts = [build(orders, self._read("lines"), self._read("payments"))]
        hot = self.spark.read.parquet(f"{self.root}/hot_bills")
        if not hot.isEmpty():
            few = orders.join(hot, KEY, "left_semi")
            lines, payments = (self.spark.read.parquet(f"{self.root}/hot_{table}")
                               for table in ("lines", "payments"))
            parts.append(build(few, lines, payments))
        return reduce(DataFrame.unionByName, parts)
