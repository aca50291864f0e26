"""Data-quality checks.

Each check is one aggregation over its table and returns the failing values
(or a count of them); an empty result means the check passes.  Null profiles
scan a table once for all its columns, and NULLs of a table that is being
written are counted on the way, without reading it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``(table_name, column_name, null_rows, total_rows)``.

    A single pass computes every column's NULL count; the one-row result is
    then unpivoted.  An empty string is a value, not a NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(df.columns)])
    return (wide.select(F.lit(table_name).alias("table_name"), F.col("_total"),
                        F.inline(pairs))
            .select("table_name", "column_name", F.col("null_rows").cast("long"),
                    F.col("_total").cast("long").alias("total_rows")))


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(df, n) for n, df in tables.items()])


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with ``n``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def repeated_combinations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key tuples occurring in more than one row (NULL equal to NULL), with ``n``."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def count_failures(df: DataFrame, check: str, columns: list[str]) -> DataFrame:
    """Failure count of one declared test as a one-row DataFrame."""
    if check == "not_null":
        fails = df.agg(F.count_if(F.col(columns[0]).isNull()).alias("failures"))
    elif check == "unique":
        fails = repeated_values(df, columns[0]).agg(F.count(F.lit(1)).alias("failures"))
    elif check == "unique_combination":
        fails = repeated_combinations(df, columns).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check {check}")
    return fails.select(F.col("failures").cast("long"))


# The declared tests of the built tables: (table, check, columns).
DECLARED_TESTS = [
    ("tb_sales", "not_null", ["id_order"]),
    ("tb_sales", "not_null", ["id_store"]),
    ("tb_sales", "unique_combination", ["id_store", "id_order"]),
    ("tb_waiter", "unique", ["id_waiter"]),
    ("tb_waiter", "not_null", ["id_waiter"]),
    ("tb_item_categories", "not_null", ["original_category"]),
    ("tb_item_categories", "not_null", ["consolidated_category"]),
    ("tb_sales_final", "not_null", ["id_order"]),
    ("tb_sales_final", "not_null", ["id_store"]),
    ("tb_sales_final", "unique_combination", ["id_store", "id_order"]),
]


class Written:
    """Row and NULL counts of tables, taken while Spark writes them."""

    def __init__(self, tests=DECLARED_TESTS):
        self.tests = tests
        self._seen: dict[str, Observation] = {}

    def watch(self, df: DataFrame, table: str) -> DataFrame:
        """``df``, counted when it is next computed as ``table``; write it as it is.

        Counts are exact if nothing shuffles the rows between here and the
        files, since Spark adds up each written task once.
        """
        self._seen[table] = seen = Observation()
        columns = {cols[0] for name, check, cols in self.tests
                   if (name, check) == (table, "not_null")}
        return df.observe(seen, F.count(F.lit(1)).alias("rows"), *[
            F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in sorted(columns)])

    def rows(self, table: str) -> int | None:
        """Rows written to ``table``; None if it wasn't watched."""
        return self._seen[table].get["rows"] if table in self._seen else None

    def nulls(self, table: str, column: str) -> int | None:
        """NULLs written to ``column``; None if that wasn't watched."""
        return self._seen[table].get.get(f"null_{column}") if table in self._seen else None


def quality_report(tables: dict[str, DataFrame], tests=DECLARED_TESTS,
                   written: Written | None = None) -> DataFrame:
    """One row per declared test: ``(table_name, check_name, column_names,
    failures, passed)``.  Failing tests are reported, never raised.

    NULL checks that ``written`` has counted don't read their table.
    """
    spark = next(iter(tables.values())).sparkSession
    rows, known = [], []
    for table, check, cols in tests:
        nulls = written.nulls(table, cols[0]) if written and check == "not_null" else None
        if nulls is not None:
            known.append((table, check, ",".join(cols), nulls))
        else:
            rows.append(count_failures(tables[table], check, cols).select(
                F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                F.lit(",".join(cols)).alias("column_names"), "failures"))
    if known:
        rows.append(spark.createDataFrame(
            known, "table_name string, check_name string, column_names string, failures long"))
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0)


def duplicate_summary(df: DataFrame, table_name: str, deduplicated: DataFrame) -> DataFrame:
    """Total, distinct and duplicate row counts of a table, given its
    deduplicated copy."""
    none = F.lit(None).cast("long")
    total = df.agg(F.count(F.lit(1)).alias("total_rows"), none.alias("distinct_rows"))
    distinct = deduplicated.agg(none.alias("total_rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
    both = total.unionByName(distinct).agg(F.max("total_rows").alias("total_rows"),
                                           F.max("distinct_rows").alias("distinct_rows"))
    return both.select(
        F.lit(table_name).alias("table_name"), F.col("total_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))
