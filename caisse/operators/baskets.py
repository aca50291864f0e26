"""Market-basket analysis over bills.

A basket is the set of distinct items of one bill.  Pair statistics only
ever concern items that are themselves frequent enough (a pair cannot be in
more baskets than either of its items), so items below the support
threshold are dropped before pairs are formed.  That bounds the pairs a
basket can produce by the number of frequent items, which is at most
(total item occurrences) / (threshold count) -- a constant independent of
how large any single basket grows.  Larger itemsets use Spark's parallel
FP-growth, which mines conditional trees instead of enumerating subsets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.session import materialized


def basket_items(fact: DataFrame, key=("id_order", "id_store"), item: str = "order_item") -> DataFrame:
    """Distinct ``(basket key, item)`` rows, NULL items dropped."""
    return (fact.filter(F.col(item).isNotNull())
            .select(*key, F.col(item).alias("item")).distinct())


def basket_pairs(fact: DataFrame, min_support: float = 0.001,
                 key=("id_order", "id_store")) -> DataFrame:
    """Pairs of items on the same bill with support, confidence and lift."""
    key = list(key)
    # Read three times below (basket count, item counts, pairs): computed once.
    items = materialized(basket_items(fact, key))
    n = F.lit(items.select(*key).distinct().count())
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = (item_counts.filter(F.col("baskets") >= F.lit(min_support) * n)
                .select("item", "baskets"))
    kept = items.join(frequent.select("item"), "item", "left_semi")
    a = kept.select(*key, F.col("item").alias("item_a"))
    b = kept.select(*key, F.col("item").alias("item_b"))
    pairs = (a.join(b, key, "inner").filter(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    fa = frequent.select(F.col("item").alias("item_a"), F.col("baskets").alias("n_a"))
    fb = frequent.select(F.col("item").alias("item_b"), F.col("baskets").alias("n_b"))
    stats = pairs.join(fa, "item_a").join(fb, "item_b").withColumn("N", n)
    support = F.col("together") / F.col("N")
    return (stats.filter(support >= min_support)
            .select("item_a", "item_b", F.col("together").cast("long"),
                    support.cast("double").alias("support"),
                    (F.col("together") / F.col("n_a")).cast("double").alias("confidence_ab"),
                    (F.col("together") / F.col("n_b")).cast("double").alias("confidence_ba"),
                    (support * F.col("N") * F.col("N") / (F.col("n_a") * F.col("n_b")))
                    .cast("double").alias("lift")))


def frequent_itemsets(fact: DataFrame, min_support: float = 0.005,
                      key=("id_order", "id_store")) -> DataFrame:
    """All item sets contained in at least ``min_support`` of the baskets."""
    key = list(key)
    baskets = materialized(basket_items(fact, key).groupBy(*key)
                           .agg(F.collect_list("item").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.withColumn("N", F.lit(baskets.count()))
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("long").alias("size"),
                       F.col("freq").cast("long").alias("baskets"),
                       (F.col("freq") / F.col("N")).cast("double").alias("support"))
