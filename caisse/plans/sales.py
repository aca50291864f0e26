"""Silver and gold sales models.

``sales_lines``           clean line-level sales (silver ``tb_sales``)
``item_categories``       raw category label -> consolidated category
``daily_weather``         hourly weather -> one row per UTC day with a label
``sales_fact``            reportable lines with tips, vouchers, calendar,
                          weather and a seven-row moving average (gold)
``top_items_by_weather``  best five items per weather, store and category

Physical plan notes.  Orders, lines and payments all meet on ``id_order``:
the latest-version window, the line join and the payment join share one
hash distribution, so each input is shuffled once.  Categories, weather and
store names are joined without hints: Spark broadcasts what is small in bytes.
The moving average does not sort a whole store in one task (see
``caisse.operators.moving``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.functions.categories import add_category
from caisse.operators.lookups import lookup_name
from caisse.operators.moving import rows_moving_average
from caisse.operators.payments import top_payments
from caisse.operators.versions import latest_versions
from caisse.schemas import MONEY

EXCLUDED_STORES = (6008,)
NON_SALE_TERMS = ("deposit", "conso")

SALES_LINE_COLUMNS = [
    "item_id", "item_name", "item_category", "item_price", "item_quantity",
    "id_order", "id_store", "id_table", "id_waiter", "order_date_opened",
    "order_date_closed", "dim_status", "order_price", "payed_price", "number_customer",
]

SALES_FACT_COLUMNS = [
    "item_id", "order_item", "consolidated_category", "item_category", "item_price",
    "item_quantity", "id_order", "id_store", "store_name", "id_table", "id_waiter",
    "order_date", "order_date_opened", "order_date_closed", "order_duration", "dim_status",
    "order_price", "order_price_weekly_moving_avg", "order_tip", "order_tip_percentage",
    "voucher_amount", "voucher_percentage", "number_customer", "type_dinner", "day_of_week",
    "hour_of_day", "avg_temp", "rain_cm", "weather_type",
]


def conform_orders(orders: DataFrame) -> DataFrame:
    """Order columns under their sales names; prices as exact decimals."""
    return orders.select(
        "id_order", "id_store", "id_table", "id_waiter",
        F.col("date_opened").alias("order_date_opened"),
        F.col("date_closed").alias("order_date_closed"),
        "dim_status",
        C.to_money("m_cached_price").alias("order_price"),
        C.to_money("m_cached_payed").alias("payed_price"),
        F.col("m_nb_customer").cast("long").alias("number_customer"),
    )


def priced_lines(lines: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Lines with a positive unit price, under their sales names."""
    return lines.filter(F.col("m_unit_price") > 0).select(
        F.col("id_order_line").alias("item_id"),
        F.col("dim_name_translated").alias("item_name"),
        F.col("dim_category_translated").alias("item_category"),
        F.col("m_total_price_inc_vat").alias("item_price"),
        F.col("m_quantity").alias("item_quantity"),
        "id_order", *extra)


def sales_lines(orders: DataFrame, lines: DataFrame, extra_line_columns: list[str] = ()) -> DataFrame:
    """Latest version of each keyed bill joined to its priced lines.

    The join is on ``id_order`` alone: an id kept in two stores gets its
    lines once per store, and repeated line rows stay repeated.
    """
    # The version window keeps one row per key map-side before its shuffle;
    # the join then shuffles the kept versions again by id_order.  A single
    # explicit repartition by id_order would save that second, smaller
    # exchange, but adaptive skew-join splitting only applies to shuffles the
    # planner inserts, and a hot bill id in the lines needs it.
    kept = conform_orders(latest_versions(orders))
    joined = kept.join(priced_lines(lines, list(extra_line_columns)), on="id_order", how="inner")
    return joined.select(*SALES_LINE_COLUMNS, *extra_line_columns)


def item_categories(lines: DataFrame, rules: Column | list[tuple[str, str]],
                    whole_words: bool = False) -> DataFrame:
    """Every distinct raw translated label (NULL included) with its category."""
    labels = lines.select(F.col("dim_category_translated").alias("original_category")).distinct()
    return add_category(labels, "original_category", "consolidated_category", rules, whole_words)


def daily_weather(hourly: DataFrame, tz: str | None = None) -> DataFrame:
    """One row per calendar day of hourly weather: mean temperature and total
    rain to two places, and the day's weather label from unrounded values.

    Days are UTC unless ``tz`` names another zone.
    """
    ts = F.col("date") if tz is None else F.from_utc_timestamp(F.col("date"), tz)
    daily = (hourly.groupBy(F.to_date(ts).alias("date_day"))
             .agg(F.avg("temperature_2m").alias("_t"),
                  F.sum("rain").alias("_r"),
                  F.sum("snowfall").alias("_s")))
    return daily.select(
        "date_day",
        F.round("_t", 2).alias("avg_temp"),
        F.round("_r", 2).alias("rain_cm"),
        C.classify_weather("_t", "_r", "_s").alias("weather_type"))


def reportable(sales: DataFrame, excluded_stores=EXCLUDED_STORES,
               terms=NON_SALE_TERMS) -> DataFrame:
    """Priced bills outside excluded stores, without deposits and staff items."""
    name = F.lower(F.col("item_name"))
    cond = (F.col("order_price") > 0) & ~F.col("id_store").isin(list(excluded_stores)) \
        & F.col("item_name").isNotNull()
    for t in terms:
        cond = cond & ~name.contains(t)
    return sales.filter(cond)


def unlabelled_sales(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid, reportable lines that ``sales_fact`` leaves out for want of a category label."""
    lost = reportable(sales.filter(F.col("item_category").isNull()))
    return lost.join(top_payments(payments).select("id_order"), "id_order", "left_semi")


def sales_fact(sales: DataFrame, payments: DataFrame, hourly: DataFrame,
               rules: Column | list[tuple[str, str]], store_names: DataFrame,
               moving_rows: int = 7, chunk_rows: int = 1 << 20,
               tz: str | None = None, moving_average: bool = True,
               excluded_stores=EXCLUDED_STORES, terms=NON_SALE_TERMS,
               categories: DataFrame | None = None) -> DataFrame:
    """Reportable sales lines with category, tips, calendar and weather.

    ``sales`` is the output of ``sales_lines``.  Only the order's largest
    payment counts toward tip and voucher, and bills without any payment
    row drop out.  ``tz`` shifts calendar fields and weather days to a local
    zone (UTC when None).  Reports that do not read the moving average pass
    ``moving_average=False``: same rows, without that column and its shuffle.
    With it, rows arrive dealt to tasks by month of closing.

    ``categories`` is the ``item_categories`` table (raw label -> category):
    its few hundred labels are classified once and joined to the lines as a
    size-checked broadcast.  Without it, each line is classified by the rules
    directly (the same result, with the patterns evaluated per line).
    """
    base = reportable(sales.filter(F.col("item_category").isNotNull()), excluded_stores, terms)
    paid = base.join(top_payments(payments).select("id_order", "top_amount"),
                     on="id_order", how="inner")
    if categories is None:
        paid = add_category(paid, "item_category", "consolidated_category", rules)
    else:
        labels = categories.filter(F.col("original_category").isNotNull()).select(
            F.col("original_category").alias("item_category"), "consolidated_category")
        paid = paid.join(labels, "item_category", "inner")

    closed_local = F.col("order_date_closed") if tz is None else \
        F.from_utc_timestamp(F.col("order_date_closed"), tz)
    duration = C.minutes_between("order_date_opened", "order_date_closed")
    shaped = paid.select(
        "item_id",
        C.sentence_case("item_name").alias("order_item"),
        "consolidated_category",
        "item_category", "item_price", "item_quantity", "id_order", "id_store", "id_table",
        C.default_waiter("id_waiter").alias("id_waiter"),
        F.to_date(closed_local).alias("order_date"),
        "order_date_opened", "order_date_closed",
        duration.alias("order_duration"),
        "dim_status", "order_price",
        C.tip_amount("top_amount", "order_price").alias("order_tip"),
        C.voucher_amount("top_amount", "order_price").alias("voucher_amount"),
        "number_customer",
        C.service_type(duration).alias("type_dinner"),
        C.day_of_week(closed_local).alias("day_of_week"),
        C.hour_of_day(closed_local).alias("hour_of_day"),
    )
    shaped = (shaped
              .withColumn("order_tip_percentage", C.safe_ratio("order_tip", "order_price"))
              .withColumn("voucher_percentage", C.safe_ratio("voucher_amount", "order_price")))

    weather = daily_weather(hourly, tz)
    with_weather = shaped.join(weather, shaped["order_date"] == weather["date_day"], "left") \
        .drop("date_day")
    named = lookup_name(with_weather, store_names, "id_store", "store_name")
    if not moving_average:
        return named.select(*[c for c in SALES_FACT_COLUMNS
                              if c != "order_price_weekly_moving_avg"])
    averaged = rows_moving_average(
        named, "order_price", ["id_store"], ["order_date_closed", "id_order", "item_id"],
        "order_price_weekly_moving_avg", rows=moving_rows, chunk_rows=chunk_rows,
        materialize=True, layout=F.coalesce(F.date_format("order_date_closed", "yyyy-MM"), F.lit("")))
    return averaged.select(*SALES_FACT_COLUMNS)


def top_items_by_weather(fact: DataFrame, k: int = 5, measure: str = "order_price") -> DataFrame:
    """Best ``k`` items per weather type, store name and consolidated category.

    With the default ``measure`` each line credits its whole bill's price, as
    the gold ranking view has always done; ``measure="item_price"`` ranks by
    the items' own line totals.
    """
    # Exact decimal sums: ranks must not depend on summation order.
    grouped = (fact.groupBy("weather_type", "order_item", "consolidated_category", "store_name")
               .agg(F.count(F.lit(1)).alias("item_sold_nb"),
                    F.sum(F.col(measure).cast(MONEY)).alias("item_sales")))
    if measure == "order_price":
        grouped = grouped.withColumn("item_sales", F.col("item_sales").cast(MONEY))
    else:
        grouped = grouped.withColumn("item_sales", F.col("item_sales").cast("double"))
    w = Window.partitionBy("weather_type", "store_name", "consolidated_category").orderBy(
        F.col("item_sales").desc_nulls_last(), F.col("order_item").asc_nulls_first())
    ranked = grouped.withColumn("item_rank", F.row_number().over(w).cast("long"))
    return (ranked.filter(F.col("item_rank") <= k)
            .select("weather_type", "order_item", "consolidated_category", "item_sold_nb",
                    "item_sales", "item_rank", "store_name"))


def sort_report(df: DataFrame) -> DataFrame:
    """Ranking report order: weather type, then store name (NULLs first)."""
    return df.orderBy(F.col("weather_type").asc_nulls_first(),
                      F.col("store_name").asc_nulls_first(),
                      F.col("consolidated_category").asc_nulls_first(),
                      F.col("item_rank"))
