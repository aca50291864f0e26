"""Reference SQL (DuckDB dialect) for the layer refresh and its data tests,
composed from the models' own reference SQL; used by the tests."""

from caisse.plans.sales_sql import (ITEM_CATEGORIES_SQL, SALES_FACT_SQL, SALES_LINES_SQL,
                                    TOP_ITEMS_BY_WEATHER_SQL)
from caisse.plans.waiters_sql import WAITER_PERFORMANCE_SQL

MODEL_SQL = {
    "tb_sales": SALES_LINES_SQL,
    "tb_item_categories": ITEM_CATEGORIES_SQL,
    "tb_waiter": WAITER_PERFORMANCE_SQL,
    "tb_sales_final": SALES_FACT_SQL,
    "tb_sales_per_weather": TOP_ITEMS_BY_WEATHER_SQL,
}

REFRESH_LAYERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in MODEL_SQL.items())


def _failures(sql: str, check: str, cols: list[str]) -> str:
    if check == "not_null":
        return f"(SELECT count(*) FROM ({sql}) WHERE {cols[0]} IS NULL)"
    if check == "unique":
        return (f"(SELECT count(*) FROM (SELECT {cols[0]} FROM ({sql}) WHERE {cols[0]} IS NOT NULL"
                f" GROUP BY {cols[0]} HAVING count(*) > 1))")
    keys = ", ".join(cols)
    return f"(SELECT count(*) FROM (SELECT {keys} FROM ({sql}) GROUP BY {keys} HAVING count(*) > 1))"


# The ten declared tests: (table, check, columns).
_TESTS = [
    ("tb_sales", "not_null", ["id_order"]),
    ("tb_sales", "not_null", ["id_store"]),
    ("tb_sales", "unique_combination", ["id_store", "id_order"]),
    ("tb_waiter", "unique", ["id_waiter"]),
    ("tb_waiter", "not_null", ["id_waiter"]),
    ("tb_item_categories", "not_null", ["original_category"]),
    ("tb_item_categories", "not_null", ["consolidated_category"]),
    ("tb_sales_final", "not_null", ["id_order"]),
    ("tb_sales_final", "not_null", ["id_store"]),
    ("tb_sales_final", "unique_combination", ["id_store", "id_order"]),
]

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, '{','.join(cols)}' AS column_names, "
    f"{_failures(MODEL_SQL[t], c, cols)} AS failures, "
    f"{_failures(MODEL_SQL[t], c, cols)} = 0 AS passed"
    for t, c, cols in _TESTS)
