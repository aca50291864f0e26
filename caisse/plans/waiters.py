"""Waiter models.

``waiter_performance`` reproduces the historical scorecard exactly.  That
scorecard joined line-level tips back to line-level sales on the order id,
so an order with n lines produced n * n rows: orders, customers and tips
were counted n * n times, sales n times, and means were weighted by n * n;
three totals were then divided by ten.  The same numbers are computed here
without building the pairs: each order is reduced to ``N`` (its paid line
count) and ``Tsum`` (the sum of its lines' tips), and every bill carries
those weights.  Row count becomes sum(N), customers sum(N * covers), sales
sum(N * price), tips sum(Tsum), and means are weighted accordingly.  The
work stays linear in the number of lines, and everything is keyed by
``id_order``, which the sales lines are already distributed on.

``waiter_report`` gives the true figures, each bill counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.operators.lookups import lookup_name
from caisse.operators.payments import top_payments
from caisse.schemas import MONEY

TIP_OUTLIER_LIMIT = 15


def known_waiters(df: DataFrame) -> DataFrame:
    """Rows with a real waiter: id not NULL and not 0."""
    return df.filter(F.col("id_waiter").isNotNull() & (F.col("id_waiter") != 0))


def paid_lines_with_tip(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales lines of orders with a payment row, each with its order's tip
    ``T`` from the largest payment (0 when no amount is known)."""
    top = top_payments(payments).select("id_order", "top_amount")
    paid = sales.join(top, on="id_order", how="inner")
    diff = C.to_money("top_amount") - F.col("order_price")
    return paid.withColumn("tip", F.when(diff > 0, diff).otherwise(F.lit(0)).cast(MONEY))


def waiter_performance(sales: DataFrame, payments: DataFrame, waiter_names: DataFrame,
                       store_names: DataFrame, outlier_limit: float = TIP_OUTLIER_LIMIT,
                       divisor: int = 10) -> DataFrame:
    """Waiter scorecard per (waiter, store), historical weighting included."""
    # One row per bill, which Spark adds up before any shuffle but that of the joins; the
    # weights then come from the few bills that share an order id.
    minutes = C.minutes_between("order_date_opened", "order_date_closed")
    bills = paid_lines_with_tip(sales, payments).groupBy(
        "id_order", "id_store", "id_waiter", "id_table", "number_customer",
        minutes.alias("_min")).agg(F.count(F.lit(1)).alias("_lines"), F.sum("tip").alias("_tip"),
                                   F.sum("item_price").alias("_price"))
    order = Window.partitionBy("id_order")
    weighted = known_waiters(bills.withColumns({
        "_n": F.sum("_lines").over(order), "_tsum": F.sum("_tip").over(order)}))
    n, pairs = F.col("_n"), F.col("_n") * F.col("_lines")
    grouped = weighted.groupBy("id_waiter", "id_store").agg(
        F.count_distinct(C.table_order_key("id_table", "id_order")).alias("nb_tables"),
        F.sum(pairs * F.col("number_customer")).alias("_customers"),
        F.sum(pairs).alias("_rows"),
        F.sum(pairs * F.col("_min")).alias("_minutes"),
        F.sum(F.when(F.col("_min").isNotNull(), pairs)).alias("_timed_rows"),
        F.sum(F.col("_lines") * F.col("_tsum")).alias("_tips"),
        F.sum(n * F.col("_price")).alias("_sales"),
    )
    mean_tip = F.col("_tips") / F.col("_rows")
    scored = grouped.filter(mean_tip < outlier_limit).select(
        "id_waiter", "id_store", F.col("nb_tables").cast("long"),
        (F.col("_customers") / divisor).cast("double").alias("nb_customers_tst"),
        (F.col("_rows") / divisor).cast("double").alias("nb_orders_tst"),
        F.round(F.try_divide(F.col("_minutes").cast("double"), F.col("_timed_rows")), 0)
        .cast("double").alias("avg_order_duration_min"),
        F.round(F.col("_tips"), 0).cast("double").alias("total_tips"),
        F.round(mean_tip, 2).cast("double").alias("avg_tip"),
        (F.col("_sales") / divisor).cast("double").alias("waiter_sales_tst"),
    )
    named = lookup_name(lookup_name(scored, waiter_names, "id_waiter", "waiter_name"),
                        store_names, "id_store", "store_name")
    return named.select("id_waiter", "waiter_name", "store_name", "id_store", "nb_tables",
                        "nb_customers_tst", "nb_orders_tst", "avg_order_duration_min",
                        "total_tips", "avg_tip", "waiter_sales_tst")


def waiter_report(sales: DataFrame, payments: DataFrame, waiter_names: DataFrame,
                  store_names: DataFrame) -> DataFrame:
    """True orders, customers, sales and tips per (waiter, store)."""
    lines = known_waiters(paid_lines_with_tip(sales, payments))
    per_order = lines.groupBy("id_waiter", "id_store", "id_order").agg(
        F.first("number_customer").alias("_covers"),
        F.first("tip").alias("_tip"),
        F.sum("item_price").alias("_sales"))
    grouped = per_order.groupBy("id_waiter", "id_store").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_covers").cast("long").alias("customers"),
        F.sum("_sales").cast("double").alias("sales"),
        F.sum("_tip").alias("_tips"))
    out = grouped.select(
        "id_waiter", "id_store", "orders", "customers", "sales",
        F.col("_tips").cast("double").alias("tips"),
        (F.col("_tips").cast("double") / F.col("orders")).alias("mean_tip"))
    named = lookup_name(lookup_name(out, waiter_names, "id_waiter", "waiter_name"),
                        store_names, "id_store", "store_name")
    return named.select("id_waiter", "waiter_name", "id_store", "store_name", "orders",
                        "customers", "sales", "tips", "mean_tip")
