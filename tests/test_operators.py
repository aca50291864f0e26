"""Custom operators checked against brute-force versions on small built rows.

Rows are generated with a fixed seed and include the awkward cases: NULL
timestamps, ties, several keys, groups that cross block and chunk edges.
"""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caisse.operators.baskets import basket_pairs, frequent_itemsets
from caisse.operators.intervals import open_per_hour, peak_open
from caisse.operators.moving import (range_moving_average, rows_moving_average,
                                     rows_moving_average_plain)
from caisse.operators.sessions import sessionize, value_runs
from caisse.operators.sketches import approx_distinct, approx_quantiles
from caisse.operators.versions import latest_versions
from caisse import schemas
from caisse.plans.audits import item_price_history

T0 = datetime(2024, 3, 1)


def _rows(seed=7, n=300, stores=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        ts = None if rnd.random() < 0.05 else T0 + timedelta(minutes=rnd.randrange(0, 60 * 24 * 9))
        out.append((rnd.randrange(1, stores + 1), ts, rnd.randrange(1, 40), i,
                    float(rnd.randrange(1, 50))))
    return out


def _busy_store(n=400):
    """One very busy store: a third of its bills were never closed, some dates are far off."""
    rows = [(1, None if i % 3 == 0 else T0 + timedelta(seconds=i % 97), i // 4, i, 0.0)
            for i in range(n)]
    return rows + [(1, datetime(1970, 1, 2), 1, n, 0.0), (1, datetime(2100, 1, 1), 2, n + 1, 0.0),
                   (1, None, None, n + 2, 0.0), (None, None, 5, n + 3, 0.0), (2, T0, 6, n + 4, 0.0)]


@pytest.mark.parametrize("layout", [None, "coalesce(date_format(ts, 'yyyy-MM-dd'), '')"])
@pytest.mark.parametrize("chunk", [1, 8, 50, 1 << 20])
def test_moving_average_in_blocks_equals_plain_window(spark, chunk, layout):
    df = spark.createDataFrame(_rows() + [(r[0] and r[0] + 10, r[1], r[2], r[3] + 1000, r[4])
                                          for r in _busy_store()],
                               "store long, ts timestamp, bill long, item long, price double")
    # Rows tied on (ts, bill) share a price within a bill, as lines of one bill do.
    df = df.selectExpr("store", "ts", "bill", "item", "cast(bill as double) as price")
    order = ["ts", "bill", "item"]
    got = {r.item: r.avg for r in rows_moving_average(
        df, "price", ["store"], order, "avg", rows=7, chunk_rows=chunk,
        layout=layout and F.expr(layout)).collect()}
    want = {r.item: r.avg for r in rows_moving_average_plain(
        df, "price", ["store"], order, "avg", rows=7).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_eight_bills_priced_one_to_eight(spark):
    rows = [(1, T0 + timedelta(hours=i), i, i, float(i)) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "store long, ts timestamp, bill long, item long, price double")
    out = sorted((r.item, r.avg) for r in rows_moving_average(
        df, "price", ["store"], ["ts", "bill", "item"], "avg", rows=7, chunk_rows=7).collect())
    assert [a for _, a in out][-2:] == [4.0, 5.0]


def test_range_moving_average_brute_force(spark):
    rows = _rows(seed=3) + [(r[0], r[1], r[2], r[3] + 1000, r[4] + r[3] % 7)
                            for r in _busy_store(200)]
    df = spark.createDataFrame(rows, "store long, ts timestamp, bill long, item long, price double")
    got = {r.item: r.avg for r in range_moving_average(
        df, "price", ["store"], "ts", "avg", span_seconds=2 * 86400).collect()}
    assert got.keys() == {r[3] for r in rows}
    for store, ts, _, item, _ in rows:
        if ts is None:
            assert got[item] is None
            continue
        window = [p for s, t, _, _, p in rows
                  if s == store and t and ts - timedelta(days=2) < t <= ts]
        assert got[item] == pytest.approx(sum(window) / len(window))


def _brute_sessions(bills, gap):
    by_key = defaultdict(list)
    for key, start, end, tie in bills:
        by_key[key].append((start, tie, end))
    out = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0], r[1]))
        n, latest = 0, None
        for start, tie, end in rows:
            if latest is None or start > latest + gap:
                n += 1
            latest = end if latest is None else max(latest, end)
            out[(key, tie)] = n
    return out


def test_sessionize_brute_force(spark):
    rnd = random.Random(11)
    bills = []
    for i in range(400):
        start = T0 + timedelta(minutes=rnd.randrange(0, 60 * 24 * 6))
        end = start + timedelta(minutes=rnd.choice([5, 30, 90, 60 * 30]))
        bills.append((rnd.randrange(1, 4), start, end, i))
    df = spark.createDataFrame(bills, "waiter long, start timestamp, stop timestamp, bill long")
    got = {(r.waiter, r.bill): r.session_no
           for r in sessionize(df, "waiter", "start", "stop", "bill", 7200).collect()}
    assert got == _brute_sessions(bills, timedelta(hours=2))


def test_value_runs_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(1, 3), None if rnd.random() < 0.05 else
             T0 + timedelta(hours=rnd.randrange(0, 24 * 5)), i, float(rnd.choice([1, 1, 2])))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k long, ts timestamp, i long, v double")
    got = {r.i: r.run_no for r in value_runs(df, ["k"], "ts", "i", "v").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k),
                     key=lambda r: (r[1] is not None, r[1] or T0, r[2]))
        n, prev = 0, None
        for _, _, i, v in seq:
            if prev is None or v != prev:
                n += 1
            want[i], prev = n, v
    assert got == want


def _intervals(seed=2, n=120):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        o = T0 + timedelta(minutes=rnd.randrange(0, 60 * 24 * 3))
        c = o + timedelta(minutes=rnd.choice([1, 45, 60, 200, 60 * 26]))
        out.append((rnd.randrange(1, 3), i, o, c))
    # Bills touching at an instant: one closes exactly when another opens.
    out.append((1, 1000, T0 + timedelta(hours=5), T0 + timedelta(hours=6)))
    out.append((1, 1001, T0 + timedelta(hours=6), T0 + timedelta(hours=7)))
    return out


def test_open_per_hour_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "id_store long, id long, opened timestamp, closed timestamp")
    got = {(r.id_store, r.hour_start): r.open_bills for r in open_per_hour(df).collect()}
    want = Counter()
    for store, _, o, c in rows:
        h = o.replace(minute=0, second=0, microsecond=0)
        while h < c:
            want[(store, h)] += 1
            h += timedelta(hours=1)
    assert got == dict(want)


def test_peak_open_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "id_store long, id long, opened timestamp, closed timestamp")
    got = {(r.id_store, r.day): (r.peak_open, r.peak_at) for r in peak_open(df).collect()}
    want = {}
    days = {(s, (o + timedelta(days=k)).date()) for s, _, o, c in rows
            for k in range((c - timedelta(microseconds=1)).date().toordinal()
                           - o.date().toordinal() + 1)}
    for store, day in days:
        start = datetime.combine(day, datetime.min.time())
        instants = [start] + [o for s, _, o, _ in rows if s == store and start < o
                              < start + timedelta(days=1)]
        best = None
        for t in sorted(instants):
            n = sum(1 for s, _, o, c in rows if s == store and o <= t < c)
            if best is None or n > best[0]:
                best = (n, t)
        want[(store, day)] = best
    assert got == want


def _baskets(seed=4, n=200):
    rnd = random.Random(seed)
    items = [f"item{i:02d}" for i in range(12)]
    out = []
    for b in range(n):
        for it in rnd.sample(items, rnd.randrange(1, 5)):
            out.append((b, 1, it))
            if rnd.random() < 0.1:
                out.append((b, 1, it))  # a repeated line of the same item
    return out


def test_basket_pairs_brute_force(spark):
    rows = _baskets()
    df = spark.createDataFrame(rows, "id_order long, id_store long, order_item string")
    got = {(r.item_a, r.item_b): (r.together, r.lift) for r in basket_pairs(df, 0.02).collect()}
    baskets = defaultdict(set)
    for b, s, it in rows:
        baskets[(b, s)].add(it)
    n = len(baskets)
    single = Counter(i for items in baskets.values() for i in items)
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    want = {p: (c, (c / n) * n * n / (single[p[0]] * single[p[1]]))
            for p, c in pairs.items() if c / n >= 0.02}
    assert got.keys() == want.keys()
    for p in want:
        assert got[p][0] == want[p][0] and got[p][1] == pytest.approx(want[p][1])


def test_frequent_itemsets_brute_force(spark):
    rows = _baskets(seed=9, n=150)
    df = spark.createDataFrame(rows, "id_order long, id_store long, order_item string")
    got = {tuple(r.items): r.baskets for r in frequent_itemsets(df, 0.05).collect()}
    baskets = defaultdict(set)
    for b, s, it in rows:
        baskets[(b, s)].add(it)
    want = Counter()
    for items in baskets.values():
        for k in range(1, len(items) + 1):
            for c in combinations(sorted(items), k):
                want[c] += 1
    need = 0.05 * len(baskets)
    assert got == {k: v for k, v in want.items() if v >= need}


def test_latest_versions_ignore_partitioning(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(200):
        closed = None if rnd.random() < 0.2 else T0 + timedelta(minutes=rnd.randrange(0, 50))
        rows.append((rnd.randrange(1, 30), rnd.randrange(1, 3), None, None, None, T0, closed,
                     rnd.choice(["OPEN", "CLOSED"]), None, 1, 1.0, float(rnd.randrange(1, 9))))
    df = spark.createDataFrame(rows, schemas.struct_of(schemas.ORDER_FIELDS))
    a = sorted(latest_versions(df).collect())
    b = sorted(latest_versions(df.repartition(7)).collect())
    c = sorted(latest_versions(df.unionByName(df).repartition(3)).collect())
    assert a == b == c
    assert len(a) == len({(r[0], r[1]) for r in rows})


def test_sketches_small_groups_exact(spark):
    rnd = random.Random(8)
    rows = [(g, f"v{rnd.randrange(0, g * 3)}", float(rnd.randrange(0, 1000)))
            for g in range(1, 6) for _ in range(200)]
    df = spark.createDataFrame(rows, "g long, v string, x double")
    got = {r.g: r.d for r in df.groupBy("g").agg(approx_distinct("v").alias("d")).collect()}
    want = {g: len({v for gg, v, _ in rows if gg == g}) for g in range(1, 6)}
    assert got == want
    q = df.groupBy("g").agg(approx_quantiles("x", [0.5, 0.9]).alias("q")).collect()
    for r in q:
        xs = sorted(x for gg, _, x in rows if gg == r.g)
        for value, p in zip(r.q, [0.5, 0.9]):
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            target = -(-p * len(xs) // 1)
            assert any(abs(k - target) <= 0.01 * len(xs) + 1 for k in ranks)


def test_only_the_last_price_version_is_current(spark):
    """Two versions without an opening time: the later one follows the earlier."""
    sales = spark.createDataFrame(
        [(1, "Tea", 1, None, 2.0), (1, "Tea", 2, None, 3.0), (1, "Cake", 3, None, 4.0),
         (1, "Cake", 4, T0, 5.0)],
        "id_store long, item_name string, item_id long, order_date_opened timestamp, "
        "m_unit_price double")
    got = {(r.item_name, r.unit_price): (r.valid_to, r.is_current)
           for r in item_price_history(sales).collect()}
    assert got == {("Tea", 2.0): (None, False), ("Tea", 3.0): (None, True),
                   ("Cake", 4.0): (T0, False), ("Cake", 5.0): (None, True)}
