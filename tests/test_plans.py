"""Physical-plan checks: the models stay in the JVM, push their filters and
column selections into the scans, and never funnel the data through one task
or a cartesian product."""

import contextlib
import io
import os

import pytest

from caisse import jobs
from caisse.plans import reports
from caisse.plans import sales as S
from caisse.plans.waiters import waiter_performance
from conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")
NO_GO = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs.Inputs(spark, os.path.join(data_root(), "sf0.01"))


def _models(inputs):
    i = inputs
    return {
        "sales_lines": i.sales_lines,
        "item_categories": i.item_categories,
        "fact_rows": i.fact_rows,
        "fact": i.fact,
        "top_items": S.top_items_by_weather(i.fact_rows),
        "waiters": waiter_performance(i.sales_lines, i.payments, i.waiter_names,
                                      i.store_names),
        "summary": reports.sales_summary(i.fact_rows),
        "trend": reports.sales_trend(i.fact_rows),
    }


def test_models_stay_in_the_jvm_and_parallel(inputs):
    for name, df in _models(inputs).items():
        text = plan(df)
        for node in PYTHON_NODES + NO_GO:
            assert node not in text, f"{name} plan contains {node}"


def test_filters_and_columns_reach_the_scans(inputs):
    text = plan(inputs.sales_lines)
    assert "GreaterThan(m_unit_price,0.0)" in text
    assert "IsNotNull(id_order)" in text and "IsNotNull(id_store)" in text
    line_schemas = [ln for ln in text.splitlines()
                    if "ReadSchema" in ln and "id_order_line" in ln]
    assert line_schemas and all("dim_unit_measure" not in ln for ln in line_schemas)


def test_join_keeps_planner_shuffles_and_map_side_limit(spark, inputs):
    """Without broadcasts (as at scale): versions are limited map-side before
    their shuffle, and the line join runs on planner-inserted shuffles, which
    adaptive skew-join splitting can act on."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            S.sales_lines(inputs.orders, inputs.lines).explain()
        text = out.getvalue()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "REPARTITION_BY_COL" not in text
    assert text.count("ENSURE_REQUIREMENTS") == 3
    assert "row_number(), 1, Partial" in text


def test_lookups_are_broadcast(inputs):
    text = plan(inputs.fact_rows)
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_fact_rows_are_shuffled_once_and_arrive_by_month(inputs):
    """The moving average and the write by month share one exchange."""
    text = plan(inputs.fact)
    assert text.count("rangepartitioning") == text.count(") Exchange\nInput") == 1
    assert "hashpartitioning" not in text
