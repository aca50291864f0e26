"""Names looked up in small dimension tables.

The joins carry no hints: Spark broadcasts a side whose size in bytes is under
its own threshold and shuffles larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_name(df: DataFrame, names: DataFrame, key: str, name_col: str) -> DataFrame:
    """Left-join a unique ``(key, name)`` lookup; unlisted keys get NULL."""
    return df.join(names.select(key, name_col).dropDuplicates([key]), on=key, how="left")
