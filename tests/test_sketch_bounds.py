"""Approximate queries checked against exact answers within their stated
bounds, on the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from caisse import jobs
from caisse.plans.reports import bills
from conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_items_within_ten_percent_and_exact_when_small(spark, root):
    est = jobs.approx_distinct_items(spark, root)
    exact = (jobs.Inputs(spark, root).fact_rows.groupBy("id_store", "order_date")
             .agg(F.count_distinct("order_item").alias("exact")))
    rows = est.join(exact, ["id_store", "order_date"], "full_outer").collect()
    assert all(r.distinct_items is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact <= 10:
            assert r.distinct_items == r.exact
        else:
            assert abs(r.distinct_items - r.exact) <= 0.1 * r.exact


def test_ticket_percentiles_within_rank_error(spark, root):
    got = {r.id_store: r for r in jobs.approx_ticket_percentiles(spark, root).collect()}
    prices = (bills(jobs.Inputs(spark, root).fact_rows)
              .groupBy("id_store").agg(F.collect_list(F.col("order_price").cast("double"))
                                       .alias("p")).collect())
    for r in prices:
        xs = sorted(r.p)
        n = len(xs)
        g = got[r.id_store]
        assert g.bills == n
        for value, q in ((g.p50, 0.5), (g.p90, 0.9), (g.p99, 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_are_complete(spark, root):
    lines = jobs.Inputs(spark, root).lines
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.filter(F.col("dim_name_translated").isNotNull())
             .groupBy("dim_name_translated").count().collect()}
    got = {r.item_name: r.est_lines for r in jobs.heavy_hitter_items(spark, root).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
