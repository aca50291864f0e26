"""Learned views checked on held-out data from the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from caisse import jobs
from caisse.plans import models as M
from conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_demand_model_beats_weekday_means(spark, size):
    root = os.path.join(data_root(), size)
    pred = jobs.weather_demand_model(spark, root)
    base = M.weekday_baseline(jobs.Inputs(spark, root).fact_rows)
    assert pred.filter(F.col("predicted").isNull()).count() == 0
    assert M.mean_absolute_error(pred).first()[0] < M.mean_absolute_error(base).first()[0]
    assert pred.agg(F.min("order_date")).first()[0].isoformat() >= "2021-07-01"


def test_tip_model_ranks_tipped_bills_higher(spark, root):
    scored = jobs.tip_propensity_model(spark, root)
    assert scored.filter((F.col("tip_probability") < 0) | (F.col("tip_probability") > 1)).count() == 0
    assert M.area_under_roc(scored) >= 0.6


def test_store_clustering_assigns_each_store_once(spark, root):
    out = jobs.store_clustering(spark, root).collect()
    stores = [r.id_store for r in out]
    assert len(stores) == len(set(stores)) > 0
    assert all(0 <= r.cluster < 4 and 0 <= r.peak_hour < 24 for r in out)


def test_item_forecast_covers_every_item_for_two_weeks(spark, root):
    fc = jobs.item_demand_forecast(spark, root)
    sold = jobs.sales_fact(spark, root).where("order_date IS NOT NULL")
    pairs = sold.select("id_store", "order_item").distinct()
    assert fc.select("id_store", "order_item").distinct().count() == pairs.count()
    per_item = fc.groupBy("id_store", "order_item").agg(F.count(F.lit(1)).alias("n"),
                                                        F.min("forecast_quantity").alias("lo"))
    assert per_item.filter((F.col("n") != 14) | (F.col("lo") < 0)).count() == 0
