"""Audits of the raw till data and bill-level reconciliations.

These work directly on the raw tables (bills, lines, payments, stores):
versions and copies of bills, lines without bills, unpaid bills, price and
payment reconciliation, tender mix, VAT and price history.  Lookups of
small dimensions are broadcast behind a size check; everything keyed by
bill id meets on ``id_order``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions import columns as C
from caisse.operators.payments import accepted, accepted_totals
from caisse.operators.sessions import value_runs
from caisse.operators.versions import ORDER_COLUMNS, latest_order_per_id, latest_versions
from caisse.schemas import MONEY

MAX_LONG = 9_223_372_036_854_775_807


def stale_order_versions(orders: DataFrame) -> DataFrame:
    """Bills exported in more than one version: version count, first and last
    close, and the price of the first and of the latest version."""
    versions = orders.filter(F.col("id_order").isNotNull() & F.col("id_store").isNotNull()) \
        .distinct()
    rest = [c for c in ORDER_COLUMNS if c not in ("id_order", "id_store", "date_closed")]
    micros = F.unix_micros("date_closed")
    latest_key = F.struct(F.coalesce(-micros, F.lit(MAX_LONG)).alias("k"), *rest)
    first_key = F.struct(F.coalesce(micros, F.lit(MAX_LONG)).alias("k"), *rest)
    g = versions.groupBy("id_order", "id_store").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("date_closed").alias("first_closed"),
        F.max("date_closed").alias("last_closed"),
        F.min_by("m_cached_price", first_key).alias("first_price"),
        F.min_by("m_cached_price", latest_key).alias("last_price"))
    return g.filter(F.col("versions") >= 2).select(
        "id_order", "id_store", F.col("versions").cast("long"), "first_closed", "last_closed",
        "first_price", "last_price")


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose bill id is NULL or unknown to the orders table."""
    cols = ["id_order_line", "id_order", "date_created", "m_total_price_inc_vat",
            "dim_name_translated"]
    known = orders.filter(F.col("id_order").isNotNull()).select("id_order")
    unknown = lines.filter(F.col("id_order").isNotNull()).join(known, "id_order", "left_anti")
    return unknown.select(*cols).unionByName(
        lines.filter(F.col("id_order").isNull()).select(*cols))


def order_id_store_collisions(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Bill ids used by more than one store, with their line counts."""
    ids = (orders.filter(F.col("id_order").isNotNull() & F.col("id_store").isNotNull())
           .select("id_order", "id_store").distinct()
           .groupBy("id_order").agg(F.count(F.lit(1)).alias("stores"))
           .filter(F.col("stores") >= 2))
    counts = lines.filter(F.col("id_order").isNotNull()).groupBy("id_order") \
        .agg(F.count(F.lit(1)).alias("lines"))
    return ids.join(counts, "id_order", "left").select(
        "id_order", F.col("stores").cast("long"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed, priced latest bill versions with no accepted payment."""
    kept = latest_versions(orders)
    closed = kept.filter((F.upper(F.trim("dim_status")) == "CLOSED")
                         & (F.col("m_cached_price") > 0))
    paid = payments.filter(accepted() & F.col("m_amount").isNotNull()
                           & F.col("id_order").isNotNull()).select("id_order")
    return closed.join(paid, "id_order", "left_anti").select(
        "id_order", "id_store", "date_closed", "m_cached_price")


def bill_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Each latest bill version's price against its priced lines and its
    accepted payments, summed exactly in decimal."""
    kept = latest_versions(orders).select("id_order", "id_store", "m_cached_price")
    line_totals = (lines.filter((F.col("m_unit_price") > 0) & F.col("id_order").isNotNull())
                   .select("id_order_line", "id_order", "m_total_price_inc_vat")
                   .dropDuplicates(["id_order_line"])
                   .groupBy("id_order")
                   .agg(F.sum(C.to_money("m_total_price_inc_vat")).alias("lines_total")))
    paid = accepted_totals(payments).select("id_order", "paid_total")
    j = kept.join(line_totals, "id_order", "left").join(paid, "id_order", "left")
    price = C.to_money("m_cached_price")
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0).cast(MONEY))
    paid_total = F.coalesce(F.col("paid_total"), F.lit(0).cast(MONEY))
    price_gap = lines_total - price
    return j.select(
        "id_order", "id_store", F.col("m_cached_price").alias("order_price"),
        lines_total.cast("double").alias("lines_total"),
        paid_total.cast("double").alias("paid_total"),
        price_gap.cast("double").alias("price_gap"),
        (paid_total - price).cast("double").alias("pay_gap"),
        (F.abs(price_gap) < F.lit(0.005)).alias("price_matches"))


def clean_stores(stores: DataFrame) -> DataFrame:
    """Store attributes trimmed, with country and currency upper-cased."""
    return stores.select("id_store", F.trim("dim_zipcode").alias("dim_zipcode"),
                         F.upper(F.trim("dim_country")).alias("dim_country"),
                         F.upper(F.trim("dim_currency")).alias("dim_currency"))


def store_of_order(orders: DataFrame) -> DataFrame:
    """``id_order`` -> ``id_store`` of its latest version (closed last, NULL
    last, then the highest store)."""
    return latest_order_per_id(orders).select("id_order", "id_store")


def store_attributes(payments: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Every payment with its bill's store and the store's attributes."""
    with_store = payments.join(store_of_order(orders), "id_order", "left")
    attrs = clean_stores(stores).dropDuplicates(["id_store"])
    return with_store.join(attrs, "id_store", "left").select(
        "id_pay", "id_order", "m_amount", "id_store", "dim_zipcode", "dim_country",
        "dim_currency")


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Accepted amounts per store, month and tender type, with shares."""
    pays = (payments.filter(accepted() & F.col("m_amount").isNotNull()
                            & F.col("id_order").isNotNull())
            .dropDuplicates(["id_pay"]))
    j = pays.join(store_of_order(orders), "id_order", "inner") \
        .filter(F.col("id_store").isNotNull())
    g = (j.groupBy("id_store", C.month_start(F.to_date("date_created")).alias("month"),
                   F.upper(F.trim("dim_type")).alias("tender_type"))
         .agg(F.count(F.lit(1)).alias("payments"),
              F.sum(C.to_money("m_amount")).alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("id_store", "month"))
    share = F.col("amount").cast("double") / total.cast("double")
    return g.select("id_store", "month", "tender_type", F.col("payments").cast("long"),
                    F.col("amount").cast("double"),
                    F.when(total != 0, share).alias("share"))


def tax_summary(sales_with_tax: DataFrame) -> DataFrame:
    """VAT per store, month of closing and tax rate, from priced lines (each
    line id once per store).  ``sales_with_tax`` is ``sales_lines`` with the
    line's net amount and tax rate."""
    lines = sales_with_tax.dropDuplicates(["id_store", "item_id"])
    g = (lines.groupBy("id_store",
                       C.month_start(F.to_date("order_date_closed")).alias("month"),
                       F.col("m_tax_percent").alias("tax_rate"))
         .agg(F.sum(C.to_money("item_price")).alias("gross"),
              F.sum(C.to_money("m_total_price_exc_vat")).alias("net"),
              F.count(F.lit(1)).alias("lines")))
    return g.select("id_store", "month", "tax_rate", F.col("gross").cast("double"),
                    F.col("net").cast("double"),
                    (F.col("gross") - F.col("net")).cast("double").alias("vat"),
                    F.col("lines").cast("long"))


def uncategorized_labels(categories: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw labels falling to the default category, with line count and value."""
    other = categories.filter(F.col("consolidated_category") == "Other")
    usage = lines.groupBy(F.col("dim_category_translated").alias("label")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(C.to_money("m_total_price_inc_vat")).alias("line_value"))
    j = other.join(usage, other["original_category"].eqNullSafe(usage["label"]), "left")
    return j.select("original_category",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("line_value"), F.lit(0)).cast("double").alias("line_value"))


def tips_from_all_payments(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Each reportable bill's tip and voucher from all accepted payments."""
    b = (fact.groupBy("id_order", "id_store")
         .agg(F.first("order_price").alias("order_price"),
              F.first("order_tip").alias("order_tip"),
              F.first("voucher_amount").alias("voucher_amount")))
    j = b.join(accepted_totals(payments).select("id_order", "paid_total"), "id_order", "left")
    paid = F.coalesce(F.col("paid_total"), F.lit(0).cast(MONEY))
    d = paid - F.col("order_price")
    return j.select("id_order", "id_store", "order_price", "order_tip", "voucher_amount",
                    paid.cast("double").alias("paid_total"),
                    F.when(d > 0, d).otherwise(0).cast("double").alias("tip_all"),
                    F.when(d < 0, -d).otherwise(0).cast("double").alias("voucher_all"))


def item_price_history(sales_with_price: DataFrame) -> DataFrame:
    """Versions of each item's unit price per store: one row per run of
    equal prices, ordered by bill opening then line id.  ``sales_with_price``
    is ``sales_lines`` with the line's ``m_unit_price``."""
    lines = (sales_with_price.filter(F.col("item_name").isNotNull())
             .dropDuplicates(["id_store", "item_id"])
             .select("id_store", "item_name", "item_id", "order_date_opened",
                     F.col("m_unit_price").alias("unit_price")))
    key = ["id_store", "item_name"]
    runs = value_runs(lines, key, "order_date_opened", "item_id", "unit_price")
    versions = runs.groupBy(*key, "run_no").agg(
        F.first("unit_price").alias("unit_price"),
        F.min_by("order_date_opened", F.struct("order_date_opened", "item_id"))
        .alias("valid_from"),
        F.count(F.lit(1)).alias("lines"))
    following = versions.select(*key, (F.col("run_no") - 1).alias("run_no"),
                                F.col("valid_from").alias("valid_to"),
                                F.lit(True).alias("followed"))
    j = versions.join(following, [*key, "run_no"], "left")
    return j.select("id_store", "item_name", "unit_price", "valid_from", "valid_to",
                    F.col("lines").cast("long"), F.col("followed").isNull().alias("is_current"))


def refund_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with a negative quantity or unit price (refunds and corrections)
    per store and month of closing, each line id once per store."""
    kept = latest_versions(orders).select("id_order", "id_store", "date_closed")
    refunds = lines.filter((F.col("m_quantity") < 0) | (F.col("m_unit_price") < 0)).select(
        "id_order_line", "id_order", "m_total_price_inc_vat")
    j = kept.join(refunds, "id_order", "inner").dropDuplicates(["id_store", "id_order_line"])
    return (j.groupBy("id_store", C.month_start(F.to_date("date_closed")).alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum(C.to_money("m_total_price_inc_vat")).cast("double").alias("value")))
