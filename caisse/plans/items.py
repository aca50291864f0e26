"""Menu items across the spellings that tills send: one master list, the categories of
unlabelled sales, and how sales react to prices.

Names differ in case, spacing and HTML entities.  They are cleaned once per
distinct name and category label, after the lines are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.categories import DEFAULT_LABEL, add_category
from caisse.functions.columns import sentence_case

_ENTITY = r"(?i)&(?:amp|lt|gt|quot|apos|#[0-9]{1,7});"
_NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


def _decoded(entity: Column) -> Column:
    """The character an entity stands for; a number that is no character stays."""
    code = F.regexp_extract(entity, "[0-9]+", 0).try_cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    expr = F.when(valid, char)
    for name, text in _NAMED.items():
        expr = expr.when(F.lower(entity) == name, F.lit(text))
    return expr.otherwise(entity)


def clean_name(name: Column) -> Column:
    """HTML entities decoded once, white space runs as one space, edges trimmed."""
    around = F.split(name, _ENTITY, -1)
    entities = F.transform(F.regexp_extract_all(name, F.lit(_ENTITY), 0), _decoded)
    text = F.array_join(F.flatten(F.transform(
        F.arrays_zip(around.alias("t"), entities.alias("e")),
        lambda part: F.array(part["t"], F.coalesce(part["e"], F.lit(""))))), "")
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def item_spellings(lines: DataFrame, rules: Column | list[tuple[str, str]]) -> DataFrame:
    """Distinct lines per raw name and category, with the cleaned name and the
    item key (the cleaned name in lower case)."""
    counted = (lines.filter(F.col("dim_name_translated").isNotNull())
               .groupBy("id_order_line")
               .agg(F.min(F.struct("dim_name_translated", "dim_category_translated")).alias("l"))
               .groupBy(F.col("l.dim_name_translated").alias("raw_name"),
                        F.col("l.dim_category_translated").alias("label"))
               .agg(F.count(F.lit(1)).alias("lines")))
    cleaned = counted.withColumn("clean_name", clean_name(F.col("raw_name")))
    named = add_category(cleaned.filter(F.col("clean_name") != ""), "label", "category", rules)
    return named.select("raw_name", "clean_name", F.lower("clean_name").alias("item_key"), "lines",
                        "category")


def item_master(spellings: DataFrame) -> DataFrame:
    """One row per item key, with its commonest name and category (ties: the
    first by code point)."""
    def commonest(column, out):
        counts = spellings.groupBy("item_key", column).agg(F.sum("lines").alias("n"))
        return counts.groupBy("item_key").agg(
            F.min(F.struct(-F.col("n"), F.col(column)))[column].alias(out))

    totals = spellings.groupBy("item_key").agg(
        F.count_distinct("raw_name").alias("spellings"), F.sum("lines").alias("lines"))
    return (totals.join(commonest("clean_name", "item_name"), "item_key")
            .join(commonest("category", "consolidated_category"), "item_key")
            .select("item_key", "item_name", "spellings", "lines", "consolidated_category"))


def item_key(name: Column) -> Column:
    """What spellings of an item share; NULL where nothing is left of the name."""
    return F.nullif(F.lower(clean_name(name)), F.lit(""))


def lost_sales_recovery(unlabelled: DataFrame, lines: DataFrame,
                        rules: Column | list[tuple[str, str]]) -> DataFrame:
    """``unlabelled`` sales with the category that most labelled lines of their item have.

    ``category_share`` is how many of those lines agree.  An item that is never
    labelled falls to the default category.
    """
    known = item_spellings(lines.filter(F.col("dim_category_translated").isNotNull()), rules)
    votes = known.groupBy("item_key", "category").agg(F.sum("lines").alias("n"))
    chosen = votes.groupBy("item_key").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "category")).alias("best"), F.sum("n").alias("all"))
    return (unlabelled.withColumn("item_key", item_key(F.col("item_name")))
            .join(chosen, "item_key", "left")
            .select("item_id", "id_order", "id_store",
                    F.to_date("order_date_closed").alias("order_date"),
                    sentence_case("item_name").alias("order_item"), "item_price",
                    F.coalesce("best.category", F.lit(DEFAULT_LABEL)).alias("consolidated_category"),
                    (-F.col("best.n") / F.col("all")).alias("category_share")))


def item_price_elasticity(sales_with_price: DataFrame) -> DataFrame:
    """How an item's share of a store's month reacts to its price, in logarithms.

    A cell is an item in one store and month.  The slope is fitted over the
    item's cells with one constant per store, so that only price changes within
    a store count.  ``sales_with_price`` is ``sales_lines`` with ``m_unit_price``.
    """
    quantity = F.coalesce("item_quantity", F.lit(0.0))
    counted = (sales_with_price.filter(F.col("order_date_closed").isNotNull()
                                       & F.col("item_name").isNotNull())
               .dropDuplicates(["id_store", "item_id"])
               .groupBy("id_store", F.trunc("order_date_closed", "month").alias("month"),
                        "item_name", F.col("m_unit_price").alias("price"))
               .agg(F.sum(quantity).alias("quantity"), F.count(F.lit(1)).alias("lines")))
    cell = ["item_key", "id_store", "month"]
    # Names are cleaned after the lines are counted.
    by_price = (counted.withColumn("item_key", item_key(F.col("item_name")))
                .filter(F.col("item_key").isNotNull()).groupBy(*cell, "price")
                .agg(F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines")))
    cells = by_price.groupBy(*cell).agg(
        F.sum("quantity").alias("quantity"),
        F.min(F.struct((-F.col("lines")).alias("n"), "price"))["price"].alias("price")
    ).filter(F.col("quantity") > 0)
    total = F.sum("quantity").over(Window.partitionBy("id_store", "month"))
    logs = cells.select("item_key", "id_store", "price", F.log("price").alias("x"),
                        F.log(F.col("quantity") / total).alias("y"))
    n = F.count(F.lit(1))
    in_store = logs.groupBy("item_key", "id_store").agg(
        n.alias("cells"), (n * F.var_pop("x")).alias("xx"), (n * F.covar_pop("x", "y")).alias("xy"),
        (n * F.var_pop("y")).alias("yy"), (F.min("price") < F.max("price")).alias("moved"))
    fitted = in_store.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("cells").alias("cells"),
        *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")], F.max("moved").alias("moved"))
    slope = F.col("xy") / F.col("xx")
    free = F.col("cells") - F.col("stores") - 1
    rest = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return fitted.filter("moved").select(
        "item_key", "stores", "cells", slope.alias("elasticity"),
        F.when(free >= 1, F.sqrt(rest / free / F.col("xx"))).alias("standard_error"))
