"""Rebuild of the silver and gold layers from the raw tables, in dependency order.

weather and raw tables -> {tb_sales, tb_item_categories} -> tb_waiter;
{tb_sales, categories} -> tb_sales_final -> tb_sales_per_weather (a view);
then the declared data tests.  Each stored table is written whole
(replacing earlier contents) and read back, so downstream models start from
stored files.  Failing tests are reported in the quality table, never raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.operators.quality import Written, quality_report
from caisse.plans import sales as sales_plans
from caisse.plans.incremental import MONTH, month_key
from caisse.plans.waiters import waiter_performance
from caisse.sources.sinks import Warehouse, materialize_view


def store_fact(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the gold fact partitioned by month of its order date."""
    return wh.replace(fact.withColumn(MONTH, month_key()), "gold", "tb_sales_final",
                      [MONTH]).select(*sales_plans.SALES_FACT_COLUMNS)


def build_layers(wh: Warehouse, orders: DataFrame, lines: DataFrame, payments: DataFrame,
                 hourly: DataFrame, rules: Column, store_names: DataFrame,
                 waiter_names: DataFrame) -> tuple[dict[str, DataFrame], Written]:
    """Write every model; the stored tables by name, and what was counted on the way."""
    written = Written()

    def silver(df: DataFrame, name: str) -> DataFrame:
        return wh.replace(written.watch(df, name), "silver", name)

    tb_sales = silver(sales_plans.sales_lines(orders, lines), "tb_sales")
    tb_categories = silver(sales_plans.item_categories(lines, rules), "tb_item_categories")
    tb_waiter = silver(waiter_performance(tb_sales, payments, waiter_names, store_names),
                       "tb_waiter")
    fact = sales_plans.sales_fact(tb_sales, payments, hourly, rules, store_names,
                                  categories=tb_categories)
    tb_final = store_fact(wh, written.watch(fact, "tb_sales_final"))
    view = materialize_view(sales_plans.sort_report(sales_plans.top_items_by_weather(tb_final)),
                            "tb_sales_per_weather")
    return {"tb_sales": tb_sales, "tb_item_categories": tb_categories, "tb_waiter": tb_waiter,
            "tb_sales_final": tb_final, "tb_sales_per_weather": view}, written


def built_quality(wh: Warehouse, **inputs) -> DataFrame:
    """Rebuild all layers and store the quality report of the built tables."""
    built, written = build_layers(wh, **inputs)
    return wh.replace(quality_report(built, written=written), "gold", "quality_report")


def refresh_layers(wh: Warehouse, **inputs) -> DataFrame:
    """Rebuild all layers, store the quality report, and return one row per
    built table or view with its row count."""
    built, written = build_layers(wh, **inputs)
    wh.replace(quality_report(built, written=written), "gold", "quality_report")
    counts = []
    for name, df in built.items():
        rows = written.rows(name)
        count = df.agg(F.count(F.lit(1)).alias("rows")) if rows is None else \
            df.sparkSession.range(1).select(F.lit(rows).cast("long").alias("rows"))
        counts.append(count.select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)
