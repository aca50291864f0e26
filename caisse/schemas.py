"""Declared schemas of the raw till tables and of hourly weather.

Each raw table is described as a field list of ``(name, type, mode)`` in
file order, the form a till export ships with; ``REQUIRED`` marks the key
column that must never be empty.  ``struct_of`` turns a field list into a
Spark ``StructType``.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(24, 9)

_TYPES = {
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "NUMERIC": MONEY,
}

# Field lists of the four till extracts, in file order: (name, type, mode).
ORDER_FIELDS = [
    ("id_order", "INTEGER", "REQUIRED"),
    ("id_store", "INTEGER", "NULLABLE"),
    ("id_table", "INTEGER", "NULLABLE"),
    ("id_waiter", "INTEGER", "NULLABLE"),
    ("id_device", "INTEGER", "NULLABLE"),
    ("date_opened", "TIMESTAMP", "NULLABLE"),
    ("date_closed", "TIMESTAMP", "NULLABLE"),
    ("dim_status", "STRING", "NULLABLE"),
    ("dim_source", "STRING", "NULLABLE"),
    ("m_nb_customer", "INTEGER", "NULLABLE"),
    ("m_cached_payed", "FLOAT", "NULLABLE"),
    ("m_cached_price", "FLOAT", "NULLABLE"),
]

ORDER_LINE_FIELDS = [
    ("id_order_line", "INTEGER", "REQUIRED"),
    ("id_order", "INTEGER", "NULLABLE"),
    ("date_opended", "TIMESTAMP", "NULLABLE"),
    ("date_created", "TIMESTAMP", "NULLABLE"),
    ("m_quantity", "FLOAT", "NULLABLE"),
    ("m_unit_price", "FLOAT", "NULLABLE"),
    ("m_unit_price_exc_vat", "FLOAT", "NULLABLE"),
    ("m_total_price_inc_vat", "FLOAT", "NULLABLE"),
    ("m_total_price_exc_vat", "FLOAT", "NULLABLE"),
    ("m_tax_percent", "FLOAT", "NULLABLE"),
    ("m_discount_amount", "FLOAT", "NULLABLE"),
    ("dim_type", "STRING", "NULLABLE"),
    ("dim_category", "STRING", "NULLABLE"),
    ("dim_name", "STRING", "NULLABLE"),
    ("dim_status", "STRING", "NULLABLE"),
    ("dim_feature_type", "STRING", "NULLABLE"),
    ("dim_unit_measure", "STRING", "NULLABLE"),
    ("dim_unit_measure_display", "STRING", "NULLABLE"),
    ("dim_category_translated", "STRING", "NULLABLE"),
    ("dim_name_translated", "STRING", "NULLABLE"),
]

PAYMENT_FIELDS = [
    ("id_pay", "INTEGER", "REQUIRED"),
    ("id_order", "INTEGER", "NULLABLE"),
    ("dim_status", "STRING", "NULLABLE"),
    ("dim_type", "STRING", "NULLABLE"),
    ("m_amount", "FLOAT", "NULLABLE"),
    ("m_cashback", "FLOAT", "NULLABLE"),
    ("m_credit", "FLOAT", "NULLABLE"),
    ("date_created", "TIMESTAMP", "NULLABLE"),
]

STORE_FIELDS = [
    ("id_store", "INTEGER", "REQUIRED"),
    ("date_created", "TIMESTAMP", "NULLABLE"),
    ("dim_zipcode", "STRING", "NULLABLE"),
    ("dim_country", "STRING", "NULLABLE"),
    ("dim_currency", "STRING", "NULLABLE"),
]

WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
]

WEATHER_FIELDS = [("date", "TIMESTAMP", "REQUIRED")] + [
    (m, "FLOAT", "NULLABLE") for m in WEATHER_MEASURES
]

# Raw till tables by name, with their field lists.
TILL_TABLES = {
    "till_orders": ORDER_FIELDS,
    "order_details": ORDER_LINE_FIELDS,
    "payments": PAYMENT_FIELDS,
    "stores": STORE_FIELDS,
}


def struct_of(fields) -> T.StructType:
    """StructType of a field list; accepts dicts with ``name``/``type`` keys
    (``field_type`` or ``type``) or ``(name, type, mode)`` tuples."""
    out = []
    for f in fields:
        if isinstance(f, dict):
            name = f["name"]
            ftype = f.get("field_type", f.get("type"))
            mode = f.get("mode", "NULLABLE")
        else:
            name, ftype, mode = f
        out.append(T.StructField(name, _TYPES[ftype.upper()],
                                 nullable=mode.upper() != "REQUIRED"))
    return T.StructType(out)


def read_fields(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """The ``(name, type, mode)`` field list in a JSON schema file: a list of
    objects with ``name``, ``field_type`` or ``type``, and ``mode``."""
    declared = json.loads(spark.read.text(path, wholetext=True).first()[0])
    return [(f["name"], f.get("field_type", f.get("type")).upper(),
             f.get("mode", "NULLABLE").upper()) for f in declared]


def required_columns(fields) -> list[str]:
    """Names of the REQUIRED fields of a field list."""
    names = []
    for f in fields:
        if isinstance(f, dict):
            if f.get("mode", "NULLABLE").upper() == "REQUIRED":
                names.append(f["name"])
        elif f[2].upper() == "REQUIRED":
            names.append(f[0])
    return names


WEATHER_SCHEMA = struct_of(WEATHER_FIELDS)
