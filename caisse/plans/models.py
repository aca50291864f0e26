"""Learned and projected views of sales, built with Spark ML.

* ``weather_demand_model`` learns daily revenue (all stores) from weather and
  calendar on a training period and predicts a held-out period;
* ``tip_propensity_model`` learns the probability that a bill is tipped
  from bill attributes known at the till (never from payments);
* ``store_clustering`` groups stores by their hourly and category revenue
  profiles (k-means on shares);
* ``item_demand_forecast`` projects each store's daily item quantities for
  the next days from the same weekday's mean over recent weeks.

Training tables are aggregates (one row per day, bill or store), built by
Spark from the fact and stored before fitting, so that no fitting step reads
the fact again; the estimators fit on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.plans.reports import bills
from caisse.session import materialized

HOLDOUT_START = "2021-07-01"


def _categorical(cols: list[str]):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols],
                        outputCols=[f"{c}_oh" for c in cols], handleInvalid="keep")
    return idx + [enc], [f"{c}_oh" for c in cols]


def daily_revenue_features(fact: DataFrame) -> DataFrame:
    """Revenue per closing date (all stores) with that day's weather and calendar."""
    day = fact.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum("item_price").alias("revenue"),
        F.first("avg_temp", ignorenulls=True).alias("avg_temp"),
        F.first("rain_cm", ignorenulls=True).alias("rain_cm"),
        F.first("weather_type", ignorenulls=True).alias("weather_type"))
    return day.select(
        "order_date", "revenue",
        F.coalesce("avg_temp", F.lit(0.0)).alias("temp"),
        F.coalesce("rain_cm", F.lit(0.0)).alias("rain"),
        F.col("avg_temp").isNull().cast("double").alias("no_weather"),
        F.coalesce("weather_type", F.lit("unknown")).alias("weather"),
        F.date_format("order_date", "EEE").alias("weekday"),
        F.month("order_date").cast("string").alias("month"),
        (F.datediff("order_date", F.lit("2018-01-01").cast("date")) / 365.25).alias("years"))


def weather_demand_model(fact: DataFrame, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Held-out days with actual and predicted daily revenue.

    The plain average of three forecasts: the weekday's mean, the weekday's
    median, and gradient-boosted trees with absolute loss over weekday, month,
    weather label, temperature, rain and a linear time index.  Trees alone do
    worse than the weekday's mean where there are only a few bills a day; the
    average errs less than either.
    """
    days = materialized(daily_revenue_features(fact).withColumns({
        "dow": F.dayofweek("order_date").cast("double"),
        "mon": F.month("order_date").cast("double")}))
    cut = F.lit(holdout_start).cast("date")
    train, test = days.filter(F.col("order_date") < cut), days.filter(F.col("order_date") >= cut)
    weather = StringIndexer(inputCol="weather", outputCol="weather_ix", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["dow", "mon", "temp", "rain", "weather_ix", "years"],
                               outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="revenue", lossType="absolute",
                       maxIter=60, maxDepth=3, seed=1)
    model = Pipeline(stages=[weather, assemble, gbt]).fit(train)
    usual = train.groupBy("dow").agg(F.avg("revenue").alias("mean"),
                                     F.median("revenue").alias("median"))
    learned = F.col("prediction")
    # A weekday without training days has only the trees' forecast.
    mean = (learned + F.coalesce("mean", learned) + F.coalesce("median", learned)) / 3
    return model.transform(test).join(usual, "dow", "left").select(
        "order_date", F.col("revenue").cast("double").alias("actual"),
        mean.cast("double").alias("predicted"))


def weekday_baseline(fact: DataFrame, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Reference forecast: the mean training revenue of the same weekday."""
    days = daily_revenue_features(fact)
    cut = F.lit(holdout_start).cast("date")
    means = days.filter(F.col("order_date") < cut).groupBy("weekday").agg(
        F.avg("revenue").alias("predicted"))
    return days.filter(F.col("order_date") >= cut).join(means, "weekday", "left").select(
        "order_date", F.col("revenue").alias("actual"), "predicted")


def tip_features(fact: DataFrame) -> DataFrame:
    """One row per bill with till-side attributes and the tipped label."""
    b = bills(fact)
    return b.select(
        "id_order", "id_store", "order_date",
        (F.col("order_tip") > 0).alias("tipped"),
        (F.col("order_tip") > 0).cast("double").alias("label"),
        F.col("id_store").cast("string").alias("store"),
        F.coalesce("type_dinner", F.lit("unknown")).alias("service"),
        F.coalesce("day_of_week", F.lit("unknown")).alias("weekday"),
        F.coalesce(F.col("hour_of_day").cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce(F.col("order_duration").cast("double"), F.lit(-1.0)).alias("minutes"),
        F.coalesce(F.col("number_customer").cast("double"), F.lit(0.0)).alias("covers"),
        F.col("order_price").cast("double").alias("price"),
        F.col("lines").cast("double").alias("lines"))


def tip_propensity_model(fact: DataFrame, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Held-out bills with their tipped flag and predicted tip probability."""
    data = materialized(tip_features(fact))
    cut = F.lit(holdout_start).cast("date")
    train = data.filter(F.col("order_date") < cut)
    test = data.filter(F.col("order_date").isNull() | (F.col("order_date") >= cut))
    stages, encoded = _categorical(["store", "service", "weekday"])
    assemble = VectorAssembler(inputCols=encoded + ["hour", "minutes", "covers", "price", "lines"],
                               outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                        seed=7)
    model = Pipeline(stages=stages + [assemble, gbt]).fit(train)
    return model.transform(test).select(
        "id_order", "id_store", "tipped",
        vector_to_array("probability")[1].alias("tip_probability"))


def store_profiles(fact: DataFrame) -> DataFrame:
    """Per store: share of revenue by closing hour (24) and by category."""
    # One pass over the fact; the totals below read this small table.
    fact = materialized(fact.groupBy("id_store", "store_name", "hour_of_day", "consolidated_category")
                        .agg(F.sum("item_price").alias("item_price")))
    total = fact.groupBy("id_store").agg(F.sum("item_price").alias("_total"),
                                         F.first("store_name", ignorenulls=True)
                                         .alias("store_name"))
    hours = (fact.groupBy("id_store").pivot("hour_of_day", list(range(24)))
             .agg(F.sum("item_price")).na.fill(0.0))
    cats = ["Non-Alcoholic Drinks", "Alcoholic Drinks", "Menu", "Appetizer", "Main Dish",
            "Dessert", "Other"]
    by_cat = (fact.groupBy("id_store").pivot("consolidated_category", cats)
              .agg(F.sum("item_price")).na.fill(0.0))
    j = total.join(hours, "id_store").join(by_cat, "id_store")
    share = [(F.col(f"`{c}`") / F.col("_total")).alias(f"h{c}") for c in range(24)] + \
        [(F.col(f"`{c}`") / F.col("_total")).alias(f"c{i}") for i, c in enumerate(cats)]
    return j.filter(F.col("_total") > 0).select("id_store", "store_name",
                                                F.col("_total").alias("revenue"), *share)


def store_clustering(fact: DataFrame, k: int = 4) -> DataFrame:
    """Stores grouped by hourly and category revenue profiles."""
    prof = materialized(store_profiles(fact))
    inputs = [c for c in prof.columns if c.startswith(("h", "c")) and c[1:].isdigit()]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", k=k, seed=11, predictionCol="cluster")]).fit(prof)
    peak = F.array_max(F.array(*[F.struct(F.col(f"h{h}").alias("share"),
                                          F.lit(h).alias("hour")) for h in range(24)]))
    return model.transform(prof).select(
        "id_store", "store_name", F.col("cluster").cast("long"),
        F.col("revenue").cast("double"), peak["hour"].cast("long").alias("peak_hour"),
        (F.col("c0") + F.col("c1")).alias("drink_share"))


def item_demand_forecast(fact: DataFrame, days: int = 14, half_life_weeks: int = 4) -> DataFrame:
    """Daily quantity forecast per store and item for the ``days`` days after
    the last trading day: the weighted mean quantity of the same weekday over
    all weeks, days without sales counting as zero.  A week weighs half as
    much as one ``half_life_weeks`` later, so items long unsold fade to zero."""
    daily = materialized(fact.filter(F.col("order_date").isNotNull())
                         .groupBy("id_store", "order_item", "order_date")
                         .agg(F.sum("item_quantity").alias("quantity")))
    first, last = (F.lit(d) for d in daily.agg(F.min("order_date"), F.max("order_date")).first())
    fade = 0.5 ** (1 / half_life_weeks)
    weeks = F.floor(F.datediff(last, first) / 7) + 1
    weight = F.pow(F.lit(fade), F.floor(F.datediff(last, F.col("order_date")) / 7))
    by_weekday = daily.groupBy("id_store", "order_item", F.dayofweek("order_date").alias("dow")).agg(
        (F.sum(F.col("quantity").cast("double") * weight) * (1 - fade)
         / F.first(1 - F.pow(F.lit(fade), weeks))).alias("forecast"))
    items = daily.select("id_store", "order_item").distinct()
    ahead = items.select("id_store", "order_item", F.explode(F.sequence(
        F.date_add(last, 1), F.date_add(last, days))).alias("day"))
    out = ahead.withColumn("dow", F.dayofweek("day")).join(
        by_weekday, ["id_store", "order_item", "dow"], "left")
    # Refund lines carry negative quantities; demand itself is never negative.
    forecast = F.greatest(F.coalesce(F.col("forecast"), F.lit(0.0)), F.lit(0.0))
    return out.select("id_store", "order_item", "day",
                      forecast.cast("double").alias("forecast_quantity"))


def mean_absolute_error(pred: DataFrame) -> DataFrame:
    return pred.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"))


def area_under_roc(scored: DataFrame) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = scored.select(F.col("tipped").cast("double").alias("label"),
                         F.col("tip_probability").alias("p"))
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label",
                                         metricName="areaUnderROC").evaluate(data)

