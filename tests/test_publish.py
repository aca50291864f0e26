"""Reports published from a stored fact, again and again, and the order of the ranking report."""

import os

from caisse import jobs
from caisse.plans.sales import sort_report


def test_publishing_again_gives_the_same_reports_without_raw_tables(spark, small_dir, tmp_path):
    path = str(tmp_path)
    first = jobs.gold_reports_publish(spark, small_dir, path).collect()
    before = {r.report_name: sorted(map(str, jobs.Warehouse(spark, path).read(
        "reports", r.report_name).collect())) for r in first}
    again = jobs.republish_reports(spark, path).collect()
    assert [(r.report_name, r.rows) for r in again] == [(r.report_name, r.rows) for r in first]
    assert all(r.rows > 0 for r in first) and len(first) == 7
    for name, rows in before.items():
        assert sorted(map(str, jobs.Warehouse(spark, path).read("reports", name).collect())) == rows
    assert sorted(os.listdir(path)) == ["gold", "reports"]


def test_ranking_report_is_sorted_with_unnamed_stores_first(spark):
    rows = [("snow", "B", "Menu", 1), ("dry", "B", "Menu", 2), ("dry", None, "Menu", 1),
            ("dry", "B", "Menu", 1), (None, "A", "Menu", 1), ("dry", "B", "Dessert", 3)]
    df = spark.createDataFrame(rows, "weather_type string, store_name string, "
                                     "consolidated_category string, item_rank long")
    assert [tuple(r) for r in sort_report(df.repartition(3)).collect()] == [
        (None, "A", "Menu", 1), ("dry", None, "Menu", 1), ("dry", "B", "Dessert", 3),
        ("dry", "B", "Menu", 1), ("dry", "B", "Menu", 2), ("snow", "B", "Menu", 1)]
