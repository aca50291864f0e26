"""Reading stored tables by name from a folder of Parquet tables.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files).  Reads go through ``spark.read.parquet`` so filters and column
selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``.

    The four till tables and hourly weather are cast to their declared
    schema, in declared column order, so every job sees the same types
    whatever wrote the files.
    """
    df = spark.read.parquet(table_path(root, name))
    fields = schemas.TILL_TABLES.get(name)
    if name == "weather_hourly":
        fields = schemas.WEATHER_FIELDS
    if fields is None:
        return df
    st = schemas.struct_of(fields)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def table_reader(spark: SparkSession, root: str):
    """``read(name)`` shortcut bound to one session and folder."""
    return lambda name: read_table(spark, root, name)
