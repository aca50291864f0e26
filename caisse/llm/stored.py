"""Intermediate tables in the shared checkpoint folder of the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.session import checkpoint_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and written as Parquet, so that later steps read only the
    columns they need and a lost executor costs a read.

    The files stay in the folder ``spark.checkpoint.dir`` names, since the
    result is read lazily; whoever runs that folder clears it by age.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Tables:
    """Tables that one computation stores for itself, and drops once no later step reads them.

    Shuffle files go as soon as the table that needed them is written.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
        self.made: list[tuple[DataFrame, str]] = []

    def _write(self, df: DataFrame, path: str, *by: str) -> None:
        before = self.spark.conf.get(CLEANUP, None)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.partitionBy(*by).parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(CLEANUP)
            else:
                self.spark.conf.set(CLEANUP, before)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        self._write(df, path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((table, path))
        return table

    def store_parts(self, name: str, df: DataFrame, by: str,
                    values: Iterable[int]) -> dict[int, DataFrame]:
        """One table for each of the ``values`` of column ``by``, all written at once."""
        path = f"{self.root}/{name}"
        self._write(df, path, by)
        whole = self.spark.read.schema(df.schema).parquet(path)
        parts = {value: whole.where(F.col(by) == value).drop(by) for value in values}
        self.made += [(part, f"{path}/{by}={value}") for value, part in parts.items()]
        return parts

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = next(path for made, path in self.made if made is table)
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(
                folder, True)
