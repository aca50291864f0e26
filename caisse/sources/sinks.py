"""Writing model results: tables replaced whole, appended, or exposed as views.

A stored table is Parquet under a layer folder.  Writing and reading it back
also cuts the lineage, so later jobs (and task retries after a lost executor)
start from the stored files instead of recomputing the whole chain.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` and read the whole table back."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class VersionedTable:
    """A table replaced atomically: each replacement is written to a new
    version folder ``<path>/v=<id>``, and the current version is the newest
    one whose write committed (it holds ``_SUCCESS``).  Readers never see a
    half-written replacement, and a failed write leaves the previous version
    current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed_versions(self) -> list[str]:
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        names = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and fs.exists(
                    st.getPath().suffix("/_SUCCESS")):
                names.append(name)
        return sorted(names)

    def current(self) -> str | None:
        versions = self.committed_versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(cur)

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version and return it.

        Earlier versions stay for readers that still use them; clear them by age.
        """
        version = f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{version}")
        return self.read()


class Warehouse:
    """Layered table storage: ``<root>/<layer>/<name>``, each table replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}/{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table with ``df``'s full result and return the stored table."""
        return self.table(layer, name).replace(df, partition_by)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append ``df`` to the current version of a table and return the whole table."""
        return append_table(df, self.table(layer, name).current())
