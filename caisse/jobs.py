"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw tables it needs from ``root`` (``<root>/<name>.parquet``),
builds its result as one DataFrame plan, and returns it.  Jobs whose purpose
includes storing a table write it under the session's shared checkpoint
folder and return the stored table.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse import session as S
from caisse.functions.categories import rules_from_table
from caisse.operators import baskets, quality, sketches
from caisse.operators.moving import range_moving_average
from caisse.plans import (accounting, audits, dashboard, items, local_weather, models, operations,
                          reports)
from caisse.plans import refresh as refresh_plans
from caisse.plans import sales as sales_plans
from caisse.plans import waiters as waiter_plans
from caisse.plans import weather as weather_plans
from caisse.sources.bills import BillStore
from caisse.sources.weather import archived_responses, gap_requests, hourly_rows
from caisse.sources.sinks import Warehouse, materialize_view
from caisse.sources.tables import read_table


class Inputs:
    """Raw tables of one folder and the models derived from them (lazily)."""

    def __init__(self, spark: SparkSession, root: str):
        S.use_utc(spark)
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("till_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("order_details")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @cached_property
    def hourly(self) -> DataFrame:
        return self.read("weather_hourly")

    @cached_property
    def store_names(self) -> DataFrame:
        return self.read("store_names")

    @cached_property
    def waiter_names(self) -> DataFrame:
        return self.read("waiter_names")

    @cached_property
    def rules(self) -> Column:
        return rules_from_table(self.read("category_rules"))

    @cached_property
    def sales_lines(self) -> DataFrame:
        return sales_plans.sales_lines(self.orders, self.lines)

    @cached_property
    def item_categories(self) -> DataFrame:
        """The category table, computed once: its size check and its
        broadcast then read the small stored result instead of scanning the
        lines twice."""
        return S.materialized(sales_plans.item_categories(self.lines, self.rules))

    def sales_fact(self, tz: str | None = None, moving_average: bool = True) -> DataFrame:
        return sales_plans.sales_fact(self.sales_lines, self.payments, self.hourly,
                                      self.rules, self.store_names, tz=tz,
                                      moving_average=moving_average,
                                      categories=self.item_categories)

    @cached_property
    def fact(self) -> DataFrame:
        return self.sales_fact()

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The sales fact's rows without the moving-average column."""
        return self.sales_fact(moving_average=False)


def warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse folder for one run, under the shared checkpoint root."""
    return Warehouse(spark, S.run_dir(spark, "warehouse"))


# -- silver and gold models --------------------------------------------------

def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean line-level sales, stored as the silver ``tb_sales`` table."""
    return warehouse(spark).replace(Inputs(spark, root).sales_lines, "silver", "tb_sales")


def sales_lines_by_bill(spark: SparkSession, root: str) -> DataFrame:
    """The same sales lines from tables stored by bill, which join without a shuffle."""
    i = Inputs(spark, root)
    path = S.run_dir(spark, "bills")
    store = BillStore(spark, path, path.rsplit("/", 1)[1].replace("-", "_"))
    store.save(i.orders, i.lines, i.payments)
    return store.model(lambda orders, lines, _: sales_plans.sales_lines(orders, lines))


def item_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw category label -> consolidated category, stored as silver."""
    return warehouse(spark).replace(Inputs(spark, root).item_categories,
                                    "silver", "tb_item_categories")


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily UTC weather: mean temperature, total rain and a weather label."""
    return sales_plans.daily_weather(Inputs(spark, root).hourly)


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Gold sales fact, stored partitioned by month of the order date."""
    return refresh_plans.store_fact(warehouse(spark), Inputs(spark, root).fact)


def top_items_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Best five items per weather, store and category, exposed as a view."""
    ranked = sales_plans.top_items_by_weather(Inputs(spark, root).fact_rows)
    return materialize_view(sales_plans.sort_report(ranked), "tb_sales_per_weather")


def top_items_by_weather_line_sales(spark: SparkSession, root: str) -> DataFrame:
    """Best five items ranked by their own line totals instead of whole bills."""
    return sales_plans.top_items_by_weather(Inputs(spark, root).fact_rows, measure="item_price")


# -- waiters -------------------------------------------------------------------

def waiter_performance(spark: SparkSession, root: str) -> DataFrame:
    """Waiter scorecard with the historical weighting, stored as silver."""
    i = Inputs(spark, root)
    df = waiter_plans.waiter_performance(i.sales_lines, i.payments, i.waiter_names,
                                         i.store_names)
    return warehouse(spark).replace(df, "silver", "tb_waiter")


def waiter_report(spark: SparkSession, root: str) -> DataFrame:
    """True sales, customers and tips per waiter and store."""
    i = Inputs(spark, root)
    return waiter_plans.waiter_report(i.sales_lines, i.payments, i.waiter_names, i.store_names)


# -- data quality --------------------------------------------------------------

RAW_TILL_TABLES = ["till_orders", "order_details", "payments", "stores"]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column of the four raw till tables."""
    i = Inputs(spark, root)
    return quality.null_profiles({t: i.read(t) for t in RAW_TILL_TABLES})


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Line ids occurring in more than one raw order line."""
    return quality.repeated_values(Inputs(spark, root).lines, "id_order_line") \
        .select("id_order_line", F.col("n").cast("long"))


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """(store, order) pairs repeated in the silver sales table."""
    return quality.repeated_combinations(Inputs(spark, root).sales_lines,
                                         ["id_store", "id_order"]) \
        .select("id_store", "id_order", F.col("n").cast("long"))


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate rows per raw till table; deduplicated copies are stored."""
    i = Inputs(spark, root)
    wh = warehouse(spark)
    parts = []
    for t in RAW_TILL_TABLES:
        raw = i.read(t)
        dedup = wh.replace(raw.distinct(), "bronze_dedup", t)
        parts.append(quality.duplicate_summary(raw, t, dedup))
    return reduce(DataFrame.unionByName, parts)


def _layer_inputs(i: "Inputs") -> dict:
    return dict(orders=i.orders, lines=i.lines, payments=i.payments, hourly=i.hourly,
                rules=i.rules, store_names=i.store_names, waiter_names=i.waiter_names)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten declared tests run on freshly built silver and gold tables."""
    return refresh_plans.built_quality(warehouse(spark), **_layer_inputs(Inputs(spark, root)))


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and gold from raw tables; row count per built table."""
    return refresh_plans.refresh_layers(warehouse(spark), **_layer_inputs(Inputs(spark, root)))


# -- reports over the sales fact ---------------------------------------------------

def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, customers, mean bill, tips and vouchers per store and
    service type."""
    return reports.sales_summary(Inputs(spark, root).fact_rows)


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per store by day, ISO week and month."""
    return reports.sales_trend(Inputs(spark, root).fact_rows)


def sales_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders by weekday and hour of closing."""
    return reports.sales_by_weekday_hour(Inputs(spark, root).fact_rows)


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling drinks and foods per store, by quantity."""
    return reports.top_sellers(Inputs(spark, root).fact_rows)


def sales_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per trading day by weather type and category."""
    return reports.sales_by_weather(Inputs(spark, root).fact_rows)


def store_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, bills, covers, average ticket and tips per store."""
    return reports.store_daily_kpis(Inputs(spark, root).fact_rows)


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per reportable bill."""
    return reports.order_fact(Inputs(spark, root).fact_rows)


def category_mix_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Category shares of each store's monthly revenue."""
    return reports.category_mix_by_store_month(Inputs(spark, root).fact_rows)


def store_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by revenue within each month."""
    return reports.store_monthly_rank(Inputs(spark, root).fact_rows)


def revenue_growth_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly store revenue against the previous week."""
    return reports.revenue_growth_week_over_week(Inputs(spark, root).fact_rows)


def item_pareto(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of items by cumulative revenue share per store."""
    return reports.item_pareto(Inputs(spark, root).fact_rows)


def table_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Seatings, covers and mean sitting time per table and day."""
    return reports.table_turnover(Inputs(spark, root).fact_rows)


def service_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of bill duration."""
    return reports.service_time_percentiles(Inputs(spark, root).fact_rows)


def order_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bills priced more than three standard deviations from the store mean."""
    return reports.order_value_outliers(Inputs(spark, root).fact_rows)


def weather_revenue_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per trading day by weather type against the store's average."""
    return reports.weather_revenue_uplift(Inputs(spark, root).fact_rows)


def sales_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each store's linear daily-revenue trend carried thirty days forward."""
    return reports.sales_projection(Inputs(spark, root).fact_rows)


def moving_avg_7_days(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving average of bill price per store, at bill grain."""
    b = reports.bills(Inputs(spark, root).fact_rows).select(
        "id_order", "id_store", "order_date_closed", "order_price")
    return range_moving_average(b, "order_price", ["id_store"], "order_date_closed",
                                "moving_avg_7d")


def sales_fact_local_time(spark: SparkSession, root: str,
                          tz: str = "Europe/Paris") -> DataFrame:
    """Calendar fields and weather of reportable lines in local time."""
    f = Inputs(spark, root).sales_fact(tz=tz, moving_average=False)
    return f.select("item_id", "id_order", "id_store", "order_date", "day_of_week",
                    "hour_of_day", "avg_temp", "rain_cm", "weather_type")


def tips_from_all_payments(spark: SparkSession, root: str) -> DataFrame:
    """Tip and voucher of each reportable bill from all accepted payments."""
    i = Inputs(spark, root)
    return audits.tips_from_all_payments(i.fact_rows, i.payments)


# -- sketches and baskets ------------------------------------------------------

def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct items sold per store and day."""
    f = Inputs(spark, root).fact_rows
    return f.groupBy("id_store", "order_date").agg(
        sketches.approx_distinct("order_item").alias("distinct_items"))


def approx_ticket_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bill price per store."""
    b = reports.bills(Inputs(spark, root).fact_rows) \
        .withColumn("price", F.col("order_price").cast("double"))
    g = b.groupBy("id_store").agg(
        F.count(F.lit(1)).cast("long").alias("bills"),
        sketches.approx_quantiles("price", [0.5, 0.9, 0.99]).alias("q"))
    return g.select("id_store", "bills", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    """Items making up at least one percent of all raw order lines."""
    hits = sketches.frequent_values(Inputs(spark, root).lines, "dim_name_translated", 0.01)
    return hits.select(F.col("dim_name_translated").alias("item_name"),
                       F.col("n").cast("long").alias("est_lines"))


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Item pairs bought on the same bill with support, confidence and lift."""
    return baskets.basket_pairs(Inputs(spark, root).fact_rows, 0.001)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Item sets bought together on at least half a percent of bills."""
    return baskets.frequent_itemsets(Inputs(spark, root).fact_rows, 0.005)


# -- categories -------------------------------------------------------------------

def category_match_whole_words(spark: SparkSession, root: str) -> DataFrame:
    """Category consolidation where rule alternatives match whole words only."""
    i = Inputs(spark, root)
    return sales_plans.item_categories(i.lines, i.rules, whole_words=True)


def uncategorized_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw labels that fall to Other, with line count and value."""
    i = Inputs(spark, root)
    return audits.uncategorized_labels(i.item_categories, i.lines)


# -- raw data audits ------------------------------------------------------------

def stale_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Bills exported in more than one version."""
    return audits.stale_order_versions(Inputs(spark, root).orders)


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose bill is missing."""
    i = Inputs(spark, root)
    return audits.orphan_lines(i.lines, i.orders)


def order_id_store_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Bill ids used by more than one store."""
    i = Inputs(spark, root)
    return audits.order_id_store_collisions(i.orders, i.lines)


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Closed, priced bills with no accepted payment."""
    i = Inputs(spark, root)
    return audits.unpaid_orders(i.orders, i.payments)


def bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bill price against priced lines and accepted payments."""
    i = Inputs(spark, root)
    return audits.bill_reconciliation(i.orders, i.lines, i.payments)


def store_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Payments with their store's postcode, country and currency."""
    i = Inputs(spark, root)
    return audits.store_attributes(i.payments, i.orders, i.stores)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accepted payment amounts per store, month and tender type."""
    i = Inputs(spark, root)
    return audits.payment_mix(i.payments, i.orders)


def tax_summary(spark: SparkSession, root: str) -> DataFrame:
    """VAT collected per store, month and tax rate."""
    i = Inputs(spark, root)
    lines = sales_plans.sales_lines(i.orders, i.lines,
                                    ["m_total_price_exc_vat", "m_tax_percent"])
    return audits.tax_summary(lines)


def item_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing history of each item's unit price per store."""
    i = Inputs(spark, root)
    return audits.item_price_history(sales_plans.sales_lines(i.orders, i.lines,
                                                             ["m_unit_price"]))


# -- floor operations -------------------------------------------------------------

def open_orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Bills open during each clock hour per store."""
    return operations.open_orders_by_hour(Inputs(spark, root).orders)


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Most bills open at once per store and day."""
    return operations.peak_concurrency(Inputs(spark, root).orders)


def waiter_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Waiters' bills grouped into shifts split by two idle hours."""
    return operations.waiter_shifts(Inputs(spark, root).orders)


# -- weather ---------------------------------------------------------------------

def weather_hourly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather responses expanded to one row per hour."""
    return hourly_rows(Inputs(spark, root).read("weather_responses"))


def append_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Incoming weather hours of days the stored table does not hold at all."""
    i = Inputs(spark, root)
    return weather_plans.append_missing_days(i.read("weather_responses"), i.hourly)


def append_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Incoming weather hours missing from the stored table."""
    i = Inputs(spark, root)
    return weather_plans.append_missing_hours(i.read("weather_responses"), i.hourly)


def weather_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load landed responses into a copy of the hourly weather table, adding
    only days it does not hold; returns the table after the load."""
    i = Inputs(spark, root)
    wh = warehouse(spark)
    table = wh.replace(i.hourly, "weather", "weather_hourly")
    new_rows = weather_plans.append_missing_days(i.read("weather_responses"), table)
    return wh.append(new_rows, "weather", "weather_hourly")


def weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days whose hourly weather is missing or incomplete."""
    return weather_plans.weather_gaps(Inputs(spark, root).hourly)


# -- learned and projected views ----------------------------------------------

def weather_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue learned from weather and calendar, predicted on held-out days."""
    return models.weather_demand_model(Inputs(spark, root).fact_rows)


def tip_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a held-out bill is tipped."""
    return models.tip_propensity_model(Inputs(spark, root).fact_rows)


def store_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Stores grouped by hourly and category sales profiles."""
    return models.store_clustering(Inputs(spark, root).fact_rows)


def item_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily quantity forecast of each item per store for the next two weeks."""
    return models.item_demand_forecast(Inputs(spark, root).fact_rows)


def weather_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Responses for re-fetch requests: every day the hourly weather table is
    missing or incomplete, at every location whose landed responses span it,
    answered from the archive of landed responses.  Requests the archive
    cannot answer come back with ``answered = false``; a deployment with
    network access passes them to ``sources.weather.fetch_responses``."""
    i = Inputs(spark, root)
    archive = i.read("weather_responses")
    return archived_responses(gap_requests(weather_plans.weather_gaps(i.hourly), archive), archive)


def store_weather_days(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, bills and covers per store and day next to that day's weather."""
    return reports.store_weather_days(Inputs(spark, root).fact_rows)


def category_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and share per consolidated category and month."""
    return reports.category_trend_by_month(Inputs(spark, root).fact_rows)


def waiter_tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Tipped share and mean tip fraction per waiter and closing hour."""
    return reports.waiter_tip_rate_by_hour(Inputs(spark, root).fact_rows)


def store_hourly_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Bills open per store and hour against the waiters serving them."""
    return operations.store_hourly_staffing(Inputs(spark, root).orders)


def refund_lines(spark: SparkSession, root: str) -> DataFrame:
    """Refund and correction lines per store and month, with their value."""
    i = Inputs(spark, root)
    return audits.refund_lines(i.orders, i.lines)


def waiter_shift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shifts, hours and takings per shift hour per waiter and month."""
    return operations.waiter_shift_summary(waiter_shifts(spark, root))


# -- dashboard ---------------------------------------------------------------------

def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals for every combination of store, month, category and weather filter."""
    return dashboard.dashboard_totals(Inputs(spark, root).fact_rows)


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of monthly store revenue by price, volume and range."""
    return dashboard.revenue_change_drivers(Inputs(spark, root).fact_rows)


def waiter_expected_sales(spark: SparkSession, root: str) -> DataFrame:
    """Waiters' sales against the store's mean for that hour and party size."""
    i = Inputs(spark, root)
    return dashboard.waiter_expected_sales(i.fact_rows, i.waiter_names)


def item_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per menu item across stores; the silver table
    ``tb_item_spellings`` maps every raw name to its item."""
    i = Inputs(spark, root)
    spellings = warehouse(spark).replace(items.item_spellings(i.lines, i.rules),
                                         "silver", "tb_item_spellings")
    return items.item_master(spellings)


def lost_sales_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Sales that the gold fact loses for want of a label, with their item's category."""
    i = Inputs(spark, root)
    lost = sales_plans.unlabelled_sales(i.sales_lines, i.payments)
    return items.lost_sales_recovery(lost, i.lines, i.rules)


def item_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each menu item's sales react to its price."""
    i = Inputs(spark, root)
    return items.item_price_elasticity(
        sales_plans.sales_lines(i.orders, i.lines, ["m_unit_price"]))


def accounting_journal(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookkeeping entries per store, which balance to zero."""
    i = Inputs(spark, root)
    return accounting.accounting_journal(i.orders, i.lines, i.payments)


def bill_local_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each bill's weather at its own store and hour, from the nearest station that reported."""
    i = Inputs(spark, root)
    return local_weather.bill_local_weather(
        reports.bills(i.fact_rows), i.read("store_places"), i.read("weather_stations"),
        i.read("station_readings"))


def gold_reports_publish(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the sales fact in the warehouse at ``path`` (by default a fresh
    one) and publish the dashboard's reports from it."""
    wh = Warehouse(spark, path) if path else warehouse(spark)
    refresh_plans.store_fact(wh, Inputs(spark, root).fact)
    return dashboard.publish_reports(wh)


def republish_reports(spark: SparkSession, path: str) -> DataFrame:
    """Publish again from the fact stored in the warehouse at ``path``."""
    S.use_utc(spark)
    return dashboard.publish_reports(Warehouse(spark, path))
