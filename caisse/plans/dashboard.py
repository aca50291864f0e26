"""Tables behind the management dashboard, and their publication.

Each table is reduced from the sales fact in one pass: bills repeat their
columns on every line, so distinct bills are counted on a small
pre-aggregate, never with a distinct aggregate over all dimension subsets.
``publish_reports`` writes the dashboard's reports from a stored fact alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.plans import reports
from caisse.plans import sales as sales_plans
from caisse.plans.reports import BILL_KEY, bills
from caisse.sources.sinks import Warehouse

FILTERS = ["id_store", "month", "consolidated_category", "weather_type"]


def dashboard_totals(fact: DataFrame) -> DataFrame:
    """Revenue, lines and orders for every subset of store, month, category and
    weather.  ``level`` names the subset's dimensions; the others are NULL.

    A bill has one store, month and weather but may hold several categories, so
    ``orders`` adds up one row per bill where the category is free and one row
    per bill and category where it is fixed.
    """
    per_category = (fact.withColumn("month", C.month_start("order_date"))
                    .groupBy(*BILL_KEY, "month", "weather_type", "consolidated_category")
                    .agg(F.sum("item_price").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    per_bill = per_category.groupBy(*BILL_KEY, "month", "weather_type").agg(
        F.collect_list(F.struct("consolidated_category", "revenue", "lines")).alias("parts"))
    # The first category row of a bill also counts the bill itself.
    parts = per_bill.select("id_store", "month", "weather_type",
                            F.posexplode("parts").alias("nth", "part"))
    cells = parts.select("id_store", "month", "weather_type", "part.*",
                         (F.col("nth") == 0).cast("long").alias("bill")) \
        .groupBy(*FILTERS).agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"),
                               F.sum("bill").alias("bills"), F.count(F.lit(1)).alias("parts"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in FILTERS])
    return cells.cube(*FILTERS).agg(
        level.alias("level"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.sum("lines").alias("lines"),
        F.when(F.grouping("consolidated_category") == 1, F.sum("bills"))
        .otherwise(F.sum("parts")).alias("orders")) \
        .select("level", *FILTERS, "revenue", "lines", "orders")


def revenue_change_drivers(fact: DataFrame) -> DataFrame:
    """Each store's change of monthly revenue against the same month a year
    earlier, split into price, volume, added and dropped items.

    Every monthly item total is counted for its own month and, as the prior
    figure, for the month a year later; no join is needed.
    """
    items = (fact.filter(F.col("order_date").isNotNull())
             .groupBy("id_store", C.month_start("order_date").alias("month"), "order_item")
             .agg(F.coalesce(F.sum("item_quantity"), F.lit(0.0)).alias("q"),
                  F.coalesce(F.sum("item_price"), F.lit(0.0)).alias("r")))
    role = F.explode(F.array(F.lit(0), F.lit(1))).alias("prior")
    both = items.select("*", role).withColumn(
        "month", F.when(F.col("prior") == 1, F.add_months("month", 12)).otherwise(F.col("month")))

    def total(column, prior):
        return F.sum(F.when(F.col("prior") == prior, F.col(column)).otherwise(0.0))

    pairs = both.groupBy("id_store", "month", "order_item").agg(
        total("q", 0).alias("q1"), total("r", 0).alias("r1"),
        total("q", 1).alias("q0"), total("r", 1).alias("r0"),
        F.min("prior").alias("least"), F.max("prior").alias("most"))
    common = (F.col("q0") > 0) & (F.col("q1") > 0)
    p0, p1 = F.try_divide("r0", "q0"), F.try_divide("r1", "q1")

    def over(condition, value):
        return F.sum(F.when(condition, value).otherwise(0.0))

    return pairs.groupBy("id_store", "month").agg(
        F.sum("r1").alias("revenue"), F.sum("r0").alias("prior_revenue"),
        over(common, (p1 - p0) * F.col("q1")).alias("price_effect"),
        over(common, (F.col("q1") - F.col("q0")) * p0).alias("volume_effect"),
        over(~common, F.col("r1")).alias("added_items"),
        over(~common, -F.col("r0")).alias("dropped_items"),
        F.min("least").alias("_least"), F.max("most").alias("_most")) \
        .filter((F.col("_least") == 0) & (F.col("_most") == 1)).drop("_least", "_most")


def waiter_expected_sales(fact: DataFrame, waiter_names: DataFrame) -> DataFrame:
    """Waiters' sales against what their store takes on average from a party of
    the same size at the same hour.

    Bills are first summed per waiter and peer group, so the window over a peer
    group sees one row per waiter, not one per bill.
    """
    peers = ["id_store", "hour_of_day", "number_customer"]
    sums = bills(fact).groupBy("id_waiter", *peers).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("order_price").cast("double").alias("sales"))
    group = Window.partitionBy(*peers)
    expected = F.col("bills") * F.sum("sales").over(group) / F.sum("bills").over(group)
    judged = (sums.withColumn("expected", expected).filter(F.col("id_waiter") != 0)
              .groupBy("id_waiter", "id_store")
              .agg(F.sum("bills").alias("bills"), F.sum("sales").alias("sales"),
                   F.sum("expected").alias("expected_sales")))
    return judged.join(waiter_names, "id_waiter", "left").select(
        "id_waiter", "id_store", "waiter_name", "bills", "sales", "expected_sales",
        F.try_divide("sales", "expected_sales").alias("sales_index"))


# Report table -> (function of the fact, the column that holds its revenue).
PUBLISHED = {
    "sales_summary": (reports.sales_summary, "revenue"),
    "sales_trend": (reports.sales_trend, "revenue"),
    "sales_by_weekday_hour": (reports.sales_by_weekday_hour, "revenue"),
    "top_sellers": (reports.top_sellers, "revenue"),
    "sales_by_weather": (reports.sales_by_weather, "revenue"),
    "sales_projection": (reports.sales_projection, "projected_revenue"),
    "top_items_by_weather": (sales_plans.top_items_by_weather, "item_sales"),
}


def publish_reports(wh: Warehouse) -> DataFrame:
    """Write the dashboard's report tables from the warehouse's stored fact;
    row count and revenue of each.  Raw tables are not read."""
    fact = wh.read("gold", "tb_sales_final").select(*sales_plans.SALES_FACT_COLUMNS)
    totals = []
    for name, (report, revenue) in PUBLISHED.items():
        table = wh.replace(report(fact), "reports", name)
        totals.append(table.agg(F.count(F.lit(1)).alias("rows"),
                                F.sum(revenue).cast("double").alias("revenue"))
                      .select(F.lit(name).alias("report_name"), "rows", "revenue"))
    return reduce(DataFrame.unionByName, totals)
