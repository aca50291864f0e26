"""Reports over the gold sales fact.

Every line of a bill repeats the bill-level columns (price, tip, voucher,
covers), so reports first reduce the fact to one row per bill
(``(id_order, id_store)``) where they need bill-level sums.  That step is a
map-side-combinable aggregation, and it turns "distinct orders" into a plain
row count, so no report needs a distinct aggregate over the fact.  Ranking
windows run on aggregated tables (items per store, stores per month), which
are small next to the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.session import materialized

BILL_KEY = ["id_order", "id_store"]
DRINK_CATEGORIES = ["Non-Alcoholic Drinks", "Alcoholic Drinks"]
FOOD_CATEGORIES = ["Menu", "Appetizer", "Main Dish", "Dessert"]


def bills(fact: DataFrame, *extra: str) -> DataFrame:
    """One row per bill: bill-level columns, line count and line revenue."""
    firsts = ["order_price", "order_tip", "voucher_amount", "number_customer", "type_dinner",
              "order_date", "order_date_closed", "store_name", "id_waiter", "order_duration",
              "weather_type", "id_table", "day_of_week", "hour_of_day", *extra]
    seen = []
    for c in firsts:
        if c not in seen:
            seen.append(c)
    return fact.groupBy(*BILL_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_price").alias("items_value"),
        *[F.first(c).alias(c) for c in seen])


def sales_summary(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers, mean bill, tips and vouchers per store and
    service type."""
    b = bills(fact)
    g = b.groupBy("id_store", "type_dinner").agg(
        F.first("store_name").alias("store_name"),
        F.sum("items_value").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("number_customer").alias("customers"),
        F.sum("order_price").alias("_price"),
        F.sum("order_tip").alias("tips"),
        F.sum("voucher_amount").alias("vouchers"))
    return g.select("id_store", "store_name", "type_dinner", F.col("revenue").cast("double"),
                    F.col("orders").cast("long"), F.col("customers").cast("long"),
                    (F.col("_price").cast("double") / F.col("orders")).alias("mean_bill"),
                    F.col("tips").cast("double"), F.col("vouchers").cast("double"))


def sales_trend(fact: DataFrame, grains=("day", "week", "month")) -> DataFrame:
    """Revenue and orders per store at each grain: day, ISO week (Monday
    start) and month, in one pass over the per-bill-day table."""
    per_bill = fact.groupBy("id_store", "order_date", "id_order").agg(
        F.sum("item_price").alias("revenue"))
    starts = {"day": F.col("order_date"), "week": C.week_start("order_date"),
              "month": C.month_start("order_date")}
    spread = per_bill.select("id_store", "id_order", "revenue", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains]))
        .alias("p"))
    # An order has one closing date, so within (store, grain, period) each
    # id_order occurs once and a row count is the distinct order count.
    return (spread.groupBy("id_store", F.col("p.grain").alias("grain"),
                           F.col("p.period_start").alias("period_start"))
            .agg(F.sum("revenue").cast("double").alias("revenue"),
                 F.count(F.lit(1)).cast("long").alias("orders")))


def updated_trend(trend: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """A stored ``sales_trend`` brought up to date from the bills that changed.

    ``before`` and ``after`` hold the fact rows of these bills, as they were and
    as they are.  What they added to their days, weeks and months is taken out
    and put in again; no other bill is read.  Revenue is kept to six decimals.
    """
    out = [F.col(c) if c not in ("revenue", "orders") else (-F.col(c)).alias(c)
           for c in trend.columns]
    signed = trend.unionByName(sales_trend(before).select(*out)).unionByName(sales_trend(after))
    return (signed.groupBy("id_store", "grain", "period_start")
            .agg(F.round(F.sum("revenue"), 6).alias("revenue"), F.sum("orders").alias("orders"))
            .filter(F.col("orders") > 0))


def sales_by_weekday_hour(fact: DataFrame) -> DataFrame:
    """Revenue and orders by weekday and hour of closing, all stores."""
    per_bill = fact.groupBy(*BILL_KEY, "day_of_week", "hour_of_day").agg(
        F.sum("item_price").alias("revenue"))
    return per_bill.groupBy("day_of_week", "hour_of_day").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("orders"))


def top_sellers(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling drinks and foods of each store, by quantity."""
    kind = (F.when(F.col("consolidated_category").isin(DRINK_CATEGORIES), F.lit("drink"))
            .when(F.col("consolidated_category").isin(FOOD_CATEGORIES), F.lit("food")))
    items = (fact.withColumn("kind", kind).filter(F.col("kind").isNotNull())
             .groupBy("id_store", "kind", "order_item")
             .agg(F.sum(C.to_money("item_quantity")).alias("quantity"),
                  F.sum(C.to_money("item_price")).alias("revenue")))
    w = Window.partitionBy("id_store", "kind").orderBy(
        F.col("quantity").desc_nulls_last(), F.col("revenue").desc_nulls_last(),
        F.col("order_item").asc_nulls_first())
    return (items.withColumn("seller_rank", F.row_number().over(w).cast("long"))
            .filter(F.col("seller_rank") <= k)
            .select("id_store", "kind", "order_item", F.col("quantity").cast("double"),
                    F.col("revenue").cast("double"), "seller_rank"))


def sales_by_weather(fact: DataFrame) -> DataFrame:
    """Revenue per trading day by weather type and consolidated category."""
    # One pass over the fact into a small (weather, category, day) table,
    # stored once because both results below read it.
    daily = materialized(fact.groupBy("weather_type", "consolidated_category", "order_date")
                         .agg(F.sum("item_price").alias("revenue")))
    days = (daily.filter(F.col("order_date").isNotNull())
            .select("weather_type", "order_date").distinct()
            .groupBy("weather_type").agg(F.count(F.lit(1)).alias("trading_days")))
    rev = daily.groupBy("weather_type", "consolidated_category").agg(
        F.sum("revenue").alias("revenue"))
    # A type seen only on bills without a closing date has revenue, but no trading day.
    j = rev.join(days, rev["weather_type"].eqNullSafe(days["weather_type"]), "left") \
        .drop(days["weather_type"]).fillna(0, ["trading_days"])
    return j.select("weather_type", "consolidated_category",
                    F.col("trading_days").cast("long"), F.col("revenue").cast("double"),
                    F.when(F.col("trading_days") > 0, F.col("revenue") / F.col("trading_days"))
                    .cast("double").alias("revenue_per_day"))


def store_daily_kpis(fact: DataFrame) -> DataFrame:
    """Daily store indicators: revenue, bills, covers, average ticket, tips."""
    b = bills(fact)
    g = b.groupBy("id_store", "order_date").agg(
        F.sum("items_value").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("number_customer").alias("customers"),
        F.sum("order_price").alias("_price"),
        F.sum("order_tip").alias("tips"))
    return g.select("id_store", "order_date", F.col("revenue").cast("double"),
                    F.col("orders").cast("long"), F.col("customers").cast("long"),
                    (F.col("_price").cast("double") / F.col("orders")).alias("avg_ticket"),
                    F.col("tips").cast("double"))


def order_fact(fact: DataFrame) -> DataFrame:
    """One row per reportable bill, rolled up from the line-level fact."""
    b = bills(fact)
    return b.select("id_order", "id_store", "order_date", "store_name", "id_waiter",
                    F.col("lines").cast("long"), F.col("items_value").cast("double"),
                    "order_price", "order_tip", "voucher_amount", "number_customer",
                    "type_dinner", "order_duration", "weather_type")


def category_mix_by_store_month(fact: DataFrame) -> DataFrame:
    """Share of each consolidated category in each store's monthly revenue."""
    g = (fact.withColumn("month", C.month_start("order_date"))
         .groupBy("id_store", "month", "consolidated_category")
         .agg(F.sum("item_price").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("id_store", "month"))
    return g.select("id_store", "month", "consolidated_category",
                    F.col("revenue").cast("double"),
                    F.try_divide(F.col("revenue"), F.when(total != 0, total)).cast("double")
                    .alias("share"))


def store_monthly_rank(fact: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month (ties share a rank)."""
    # Exact decimal sums: ranks must not depend on summation order.
    g = (fact.withColumn("month", C.month_start("order_date"))
         .groupBy("month", "id_store").agg(F.sum(C.to_money("item_price")).alias("revenue")))
    by_month = Window.partitionBy("month")
    return g.select("month", "id_store", F.col("revenue").cast("double"),
                    F.rank().over(by_month.orderBy(F.col("revenue").desc_nulls_last()))
                    .cast("long").alias("revenue_rank"),
                    F.count(F.lit(1)).over(by_month).cast("long").alias("stores_in_month"))


def revenue_growth_week_over_week(fact: DataFrame) -> DataFrame:
    """Weekly store revenue with the previous week's and the relative change."""
    # The weekly table is read twice (this week and last week): stored once.
    g = materialized(fact.withColumn("week_start", C.week_start("order_date"))
                     .groupBy("id_store", "week_start").agg(F.sum("item_price").alias("revenue")))
    prev = g.select("id_store", F.date_add("week_start", 7).alias("week_start"),
                    F.col("revenue").alias("prev_revenue"))
    j = g.join(prev, ["id_store", "week_start"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return j.select("id_store", "week_start", F.col("revenue").cast("double"),
                    F.col("prev_revenue").cast("double"), growth.cast("double").alias("growth"))


def item_pareto(fact: DataFrame, a_limit: float = 0.8, b_limit: float = 0.95) -> DataFrame:
    """ABC classes of items by cumulative revenue share within each store."""
    # Exact decimal sums: the ranking must not depend on summation order.
    items = (fact.filter(F.col("order_item").isNotNull())
             .groupBy("id_store", "order_item")
             .agg(F.sum(C.to_money("item_price")).cast("double").alias("revenue")))
    ordered = Window.partitionBy("id_store").orderBy(F.col("revenue").desc_nulls_last(),
                                                     F.col("order_item").asc_nulls_first())
    running = F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("revenue").over(Window.partitionBy("id_store"))
    t = items.withColumn("_total", total).withColumn("_run", running)
    valid = F.col("_total") > 0
    cum = F.when(valid, F.col("_run") / F.col("_total"))
    prior = F.when(valid, (F.col("_run") - F.col("revenue")) / F.col("_total"))
    cls = (F.when(~valid, F.lit(None).cast("string"))
           .when(prior < a_limit, F.lit("A")).when(prior < b_limit, F.lit("B"))
           .otherwise(F.lit("C")))
    return t.select("id_store", "order_item", "revenue", cum.alias("cum_share"),
                    cls.alias("abc_class"))


def table_turnover(fact: DataFrame) -> DataFrame:
    """Seatings, covers and mean sitting time per table and day."""
    b = bills(fact).filter(F.col("id_table").isNotNull())
    return b.groupBy("id_store", "id_table", "order_date").agg(
        F.count(F.lit(1)).cast("long").alias("seatings"),
        F.sum(F.coalesce("number_customer", F.lit(0))).cast("long").alias("covers"),
        F.avg("order_duration").cast("double").alias("mean_minutes"))


def service_time_percentiles(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of bill duration per store and
    service type.  The discrete percentile keeps one counter per distinct
    duration, so its state grows with distinct minutes, not with bills."""
    b = bills(fact)
    return b.groupBy("id_store", "type_dinner").agg(
        F.count(F.lit(1)).cast("long").alias("bills"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY order_duration)")
        .cast("long").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY order_duration)")
        .cast("long").alias("p90"))


def order_value_outliers(fact: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Bills priced more than ``sigmas`` standard deviations from their
    store's mean (population deviation)."""
    # Bill prices are read twice (store statistics, then the comparison):
    # stored once rather than recomputing the fact for each read.
    b = materialized(bills(fact).select(*BILL_KEY,
                                        F.col("order_price").cast("double").alias("order_price")))
    stats = b.groupBy("id_store").agg(F.avg("order_price").alias("store_mean"),
                                      F.stddev_pop("order_price").alias("store_sd"))
    j = b.join(stats, "id_store", "inner")
    dev = F.col("order_price") - F.col("store_mean")
    return (j.filter((F.col("store_sd") > 0) & (F.abs(dev) > sigmas * F.col("store_sd")))
            .select("id_order", "id_store", "order_price", "store_mean", "store_sd",
                    (dev / F.col("store_sd")).alias("z")))


def weather_revenue_uplift(fact: DataFrame) -> DataFrame:
    """How each weather type moves a store's revenue per trading day against
    its overall daily average."""
    daily = fact.groupBy("id_store", "weather_type", "order_date").agg(
        F.sum("item_price").alias("revenue"))
    # Trading days are distinct date values: a NULL date adds revenue, not a day.
    by_type = daily.groupBy("id_store", "weather_type").agg(
        F.count("order_date").alias("days"), F.sum("revenue").alias("revenue"))
    store = Window.partitionBy("id_store")
    store_per_day = F.sum("revenue").over(store) / F.sum("days").over(store)
    per_day = F.try_divide(F.col("revenue"), F.col("days"))
    return by_type.select(
        "id_store", "weather_type", F.col("days").cast("long"),
        per_day.cast("double").alias("revenue_per_day"),
        F.when(store_per_day != 0, per_day / store_per_day - 1).cast("double").alias("uplift"))


def sales_projection(fact: DataFrame, days: int = 30, origin: str = "2018-01-01") -> DataFrame:
    """Each store's least-squares line of daily revenue, carried forward
    ``days`` days past its last trading day."""
    daily = fact.groupBy("id_store", "order_date").agg(F.sum("item_price").alias("revenue"))
    t = F.datediff("order_date", F.lit(origin).cast("date"))
    fit = (daily.filter(F.col("order_date").isNotNull())
           .withColumn("t", t.cast("double"))
           .groupBy("id_store")
           .agg(F.regr_slope("revenue", "t").alias("slope"),
                F.regr_intercept("revenue", "t").alias("intercept"),
                F.max("order_date").alias("last_day"),
                F.count_distinct("order_date").alias("n_days"))
           .filter(F.col("n_days") >= 2))
    ahead = fit.select("id_store", "slope", "intercept", F.explode(
        F.sequence(F.date_add("last_day", 1), F.date_add("last_day", days))).alias("day"))
    return ahead.select(
        "id_store", "day",
        (F.col("intercept") + F.col("slope") * F.datediff("day", F.lit(origin).cast("date")))
        .cast("double").alias("projected_revenue"),
        F.col("slope").cast("double"), F.col("intercept").cast("double"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def store_weather_days(fact: DataFrame) -> DataFrame:
    """Per store and trading day: revenue, bills and covers next to the day's
    weather label, mean temperature and rain — the table behind a
    sales-versus-weather view."""
    b = bills(fact, "avg_temp", "rain_cm").filter(F.col("order_date").isNotNull())
    return b.groupBy("id_store", "order_date").agg(
        F.first("store_name").alias("store_name"),
        F.sum("items_value").cast("double").alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("bills"),
        F.sum("number_customer").cast("long").alias("covers"),
        F.first("weather_type").alias("weather_type"),
        F.first("avg_temp").alias("avg_temp"),
        F.first("rain_cm").alias("rain_cm"))


def category_trend_by_month(fact: DataFrame) -> DataFrame:
    """Revenue and lines per consolidated category and month across stores,
    with the category's share of the month."""
    g = (fact.withColumn("month", C.month_start("order_date"))
         .groupBy("month", "consolidated_category")
         .agg(F.sum(C.to_money("item_price")).alias("revenue"),
              F.count(F.lit(1)).alias("lines")))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return g.select("month", "consolidated_category", F.col("revenue").cast("double"),
                    F.col("lines").cast("long"),
                    F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
                    .alias("share"))


def waiter_tip_rate_by_hour(fact: DataFrame) -> DataFrame:
    """Per waiter and closing hour: bills, tipped bills, the tipped share and
    the mean tip as a fraction of the bill, each bill counted once."""
    b = bills(fact, "order_tip").filter(F.col("id_waiter") != 0)
    tipped = (F.col("order_tip") > 0).cast("long")
    ratio = F.col("order_tip") / F.col("order_price").cast("double")
    return b.groupBy("id_waiter", "hour_of_day").agg(
        F.count(F.lit(1)).cast("long").alias("bills"),
        F.sum(tipped).cast("long").alias("tipped_bills"),
        F.avg(tipped.cast("double")).alias("tip_rate"),
        F.avg(ratio).alias("mean_tip_fraction"))
