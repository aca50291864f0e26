"""A small hand-worked example whose expected values were worked out on paper.

Eight bills (one with a stale earlier version) in January 2024, eleven lines,
payments and two days of weather.  Store 1 is North, store 2 is South, store
9 is unnamed and excluded from reporting.
"""

from datetime import datetime as dt

import pytest

from caisse import schemas
from caisse.operators.quality import quality_report
from caisse.plans import sales as S
from caisse.plans import waiters as W

RULES = [("Non-Alcoholic Drinks", "coffee|tea"), ("Alcoholic Drinks", "beer|wine"),
         ("Menu", "lunch"), ("Appetizer", "soup|salads"),
         ("Main Dish", "pizza|pasta|salads"), ("Dessert", "dessert")]


def _orders():
    o = []
    def add(i, store, table, waiter, opened, closed, cust, price):
        o.append((i, store, table, waiter, None, opened, closed, "CLOSED", None, cust,
                  float(price), float(price)))
    add(1, 1, 5, 11, dt(2024, 1, 1, 12), dt(2024, 1, 1, 12, 30), 2, 25)
    add(1, 1, 5, 11, dt(2024, 1, 1, 12), dt(2024, 1, 1, 12, 45), 2, 30)
    add(2, 1, None, 11, dt(2024, 1, 1, 13, 0, 50), dt(2024, 1, 1, 13, 2, 10), 1, 12)
    add(3, 1, 6, None, dt(2024, 1, 2, 23, 30), dt(2024, 1, 3, 0, 10), 3, 18)
    add(4, 9, 7, 12, dt(2024, 1, 1, 19), dt(2024, 1, 1, 20), 2, 10)
    add(5, 2, 8, 13, dt(2024, 1, 2, 19), dt(2024, 1, 2, 19, 2), 1, 20)
    add(6, 2, 8, 13, dt(2024, 1, 2, 20), dt(2024, 1, 2, 20, 30), 1, 8)
    add(7, None, 9, 11, dt(2024, 1, 2, 21), dt(2024, 1, 2, 21, 30), 1, 5)
    return o


LINES = [(101, 1, "big PIZZA", "Pizza", 1, 20, 20), (102, 1, "lager", "Beer", 2, 5, 10),
         (103, 1, "extra ice", "Beer", 1, 0, 0), (201, 2, "ribeye", "Steaks", 1, 12, 12),
         (301, 3, "tart", "Desserts", 1, 15, 15), (302, 3, "Cup deposit", "Gift card", 1, 1, 1),
         (303, 3, "mystery", None, 1, 2, 2), (401, 4, "espresso", "Coffee", 4, 2.5, 10),
         (501, 5, "set lunch", "Lunch", 1, 20, 20), (601, 6, "onion soup", "Soups", 1, 8, 8),
         (701, 7, "lager", "Beer", 1, 5, 5)]

PAYMENTS = [(10, 1, 33.0), (20, 2, 9.0), (21, 2, 3.0), (30, 3, 18.0), (40, 4, 11.0),
            (50, 5, 35.0), (70, 7, 5.0)]


@pytest.fixture(scope="module")
def example(spark):
    orders = spark.createDataFrame(_orders(), schemas.struct_of(schemas.ORDER_FIELDS))
    line_rows = [(i, o, None, None, float(q), float(u), None, float(t), None, 0.1, None,
                  "PRODUCT", None, None, None, None, None, None, cat, name)
                 for i, o, name, cat, q, u, t in LINES]
    lines = spark.createDataFrame(line_rows, schemas.struct_of(schemas.ORDER_LINE_FIELDS))
    payments = spark.createDataFrame(
        [(p, o, "ACCEPTED", "CARD", a, 0.0, 0.0, None) for p, o, a in PAYMENTS],
        schemas.struct_of(schemas.PAYMENT_FIELDS))
    weather = spark.createDataFrame(
        [(dt(2024, 1, 1, 0), 8.0, None, None, None, 0.5, 0.0),
         (dt(2024, 1, 1, 1), 12.0, None, None, None, 0.25, 0.0),
         (dt(2024, 1, 2, 0), 19.0, None, None, None, 0.0, 0.0),
         (dt(2024, 1, 2, 1), 21.0, None, None, None, 0.0, 0.0)], schemas.WEATHER_SCHEMA)
    stores = spark.createDataFrame([(1, "North"), (2, "South")], "id_store long, store_name string")
    waiters = spark.createDataFrame([(11, "Ann"), (12, "Bob"), (13, "Cy")],
                                    "id_waiter long, waiter_name string")
    sales = S.sales_lines(orders, lines)
    fact = S.sales_fact(sales, payments, weather, RULES, stores, excluded_stores=(9,),
                        chunk_rows=7)
    return dict(orders=orders, lines=lines, payments=payments, weather=weather,
                stores=stores, waiters=waiters, sales=sales, fact=fact)


def test_sales_lines_and_categories(example):
    assert example["sales"].count() == 9
    cats = dict(S.item_categories(example["lines"], RULES).collect())
    assert len(cats) == 9
    assert cats["Gift card"] == "Other" and cats[None] == "Other"
    assert cats["Steaks"] == "Non-Alcoholic Drinks"


def test_sales_fact_rows(example):
    rows = {r["item_id"]: r for r in example["fact"].collect()}
    assert sorted(rows) == [101, 102, 201, 301, 501]
    r = rows[101]
    assert (r.order_item, r.consolidated_category, r.id_waiter, r.order_duration,
            r.type_dinner, r.day_of_week, r.hour_of_day) == \
        ("Big pizza", "Main Dish", 11, 45, "dine in", "Mon.", 12)
    assert r.order_price_weekly_moving_avg == pytest.approx(30)
    assert (r.order_tip, r.order_tip_percentage) == pytest.approx((3, 0.1))
    assert (r.avg_temp, r.rain_cm, r.weather_type) == (10.0, 0.75, "rain_cold")
    r = rows[201]
    assert (r.consolidated_category, r.order_duration, r.type_dinner, r.hour_of_day) == \
        ("Non-Alcoholic Drinks", 1, "take away", 13)
    assert r.order_price_weekly_moving_avg == pytest.approx(24)
    assert (r.voucher_amount, r.voucher_percentage) == pytest.approx((3, 0.25))
    r = rows[301]
    assert (r.id_waiter, r.order_duration, r.day_of_week, r.hour_of_day) == (0, 40, "Wed.", 0)
    assert r.order_price_weekly_moving_avg == pytest.approx(22.5)
    assert (r.avg_temp, r.rain_cm, r.weather_type) == (None, None, None)
    r = rows[501]
    assert (r.consolidated_category, r.order_duration, r.day_of_week) == ("Menu", 2, "Tue.")
    assert r.order_price_weekly_moving_avg == pytest.approx(20)
    assert (r.order_tip, r.order_tip_percentage) == pytest.approx((15, 0.75))
    assert (r.avg_temp, r.rain_cm, r.weather_type) == (20.0, 0.0, None)


def test_top_items_credit_whole_bill(example):
    ranked = S.top_items_by_weather(example["fact"]).collect()
    assert len(ranked) == 5
    assert all(r.item_sold_nb == 1 and r.item_rank == 1 for r in ranked)
    sales = sorted(float(r.item_sales) for r in ranked)
    assert sales == [12, 18, 20, 30, 30]


def test_waiter_scorecard(example):
    e = example
    out = {r.id_waiter: r for r in W.waiter_performance(
        e["sales"], e["payments"], e["waiters"], e["stores"]).collect()}
    assert sorted(out) == [11, 12]
    a = out[11]
    assert (a.store_name, a.nb_tables) == ("North", 1)
    assert (a.nb_customers_tst, a.nb_orders_tst, a.avg_order_duration_min, a.total_tips,
            a.avg_tip, a.waiter_sales_tst) == pytest.approx((0.9, 0.5, 36, 12, 2.4, 7.2))
    b = out[12]
    assert b.store_name is None
    assert (b.nb_tables, b.nb_customers_tst, b.nb_orders_tst, b.avg_order_duration_min,
            b.total_tips, b.avg_tip, b.waiter_sales_tst) == \
        pytest.approx((1, 0.2, 0.1, 60, 1, 1.0, 1.0))


def test_waiter_report_true_totals(example):
    e = example
    rows = {r.id_waiter: r for r in W.waiter_report(
        e["sales"], e["payments"], e["waiters"], e["stores"]).collect()}
    a = rows[11]
    assert (a.orders, a.customers, a.tips, a.sales) == (2, 3, 3.0, 42.0)


def test_quality_report_three_failures(example, spark):
    e = example
    tables = {"tb_sales": e["sales"],
              "tb_waiter": W.waiter_performance(e["sales"], e["payments"], e["waiters"],
                                                e["stores"]),
              "tb_item_categories": S.item_categories(e["lines"], RULES),
              "tb_sales_final": e["fact"]}
    rows = quality_report(tables).collect()
    assert len(rows) == 10
    failing = {(r.table_name, r.check_name, r.column_names): r.failures
               for r in rows if not r.passed}
    assert failing == {("tb_sales", "unique_combination", "id_store,id_order"): 2,
                       ("tb_sales_final", "unique_combination", "id_store,id_order"): 1,
                       ("tb_item_categories", "not_null", "original_category"): 1}


def test_empty_inputs_keep_schema(example, spark):
    e = example
    empty_orders = e["orders"].limit(0)
    sales = S.sales_lines(empty_orders, e["lines"])
    fact = S.sales_fact(sales, e["payments"], e["weather"], RULES, e["stores"])
    assert sales.count() == 0 and fact.count() == 0
    assert fact.columns == S.SALES_FACT_COLUMNS
    assert S.top_items_by_weather(fact).count() == 0
