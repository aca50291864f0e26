"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from, at most (about).  A dozen bytes each.
SAMPLE_ROWS = 200_000


def labelled_ids(labels: DataFrame, label_col: str, id_col: str = "doc_id",
                 max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id`` and ``label`` (0 or 1) of at most about ``max_rows`` labelled documents.

    Larger label tables are sampled by a hash of the id.  Rows with a NULL id
    or label are left out; an id labelled twice takes the larger label.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = known.count()
    if rows > max_rows:
        share = int(max_rows / rows * (1 << 30))
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share)
    return known.groupBy("id").agg(F.max("label").alias("label"))


def with_labels(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``labelled_ids`` lists, with ``label``.

    The list has a bounded number of rows, so it is broadcast and the texts
    stay where they are.
    """
    return docs.join(F.broadcast(ids.withColumnRenamed("id", "_labelled")),
                     F.col(id_col) == F.col("_labelled")).drop("_labelled")
