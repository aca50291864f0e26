"""Run reference SQL in DuckDB and compare results with Spark's as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["till_orders", "order_details", "payments", "stores", "store_names",
          "waiter_names", "category_rules", "weather_hourly", "weather_responses",
          "store_places", "weather_stations", "station_readings"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, int):
            out.append((1, f"{float(v):.3f}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, root: str, sql: str, columns: list[str] | None = None,
                tolerance: dict[str, float] | None = None):
    """Equal as multisets; ``tolerance`` gives absolute slack per column, e.g.
    for values rounded to two places where a tie may round either way."""
    cols, ref = duck(root, sql)
    got_cols = spark_df.columns
    if columns is not None:
        assert got_cols == columns, (got_cols, columns)
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = sorted(spark_rows(spark_df), key=_sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in ref], key=_sort_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    slack = [(tolerance or {}).get(c, 1e-6) for c in got_cols]
    for i, (g, e) in enumerate(zip(got, exp)):
        if not all(_close(a, b, abs_=s) for a, b, s in zip(g, e, slack)):
            raise AssertionError(f"row {i} differs:\n spark {g}\n sql   {e}")
