"""Column expressions shared by the sales and waiter models.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar functions read the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caisse.schemas import MONEY

MICROS_PER_MINUTE = 60_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sentence_case(col) -> Column:
    """First character upper-cased, the rest lower-cased; nothing trimmed.

    Unlike ``initcap`` this capitalises only the first word.
    """
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def table_order_key(table, order) -> Column:
    """Table id and order id as text with no separator; NULL if either is."""
    return F.concat(_c(table).cast("string"), _c(order).cast("string"))


def minutes_between(opened, closed) -> Column:
    """Whole minutes from ``opened`` to ``closed``, truncated toward zero."""
    diff = F.unix_micros(_c(closed)) - F.unix_micros(_c(opened))
    # The cast to long truncates toward zero, as the duration is defined;
    # working on instants keeps it independent of the session time zone.
    return (diff / F.lit(MICROS_PER_MINUTE)).cast("long")


def day_of_week(ts) -> Column:
    """Three-letter English weekday followed by a full stop, e.g. ``Mon.``."""
    return F.concat(F.date_format(_c(ts), "EEE"), F.lit("."))


def hour_of_day(ts) -> Column:
    return F.hour(_c(ts)).cast("long")


def default_waiter(col) -> Column:
    """A bill with no waiter is booked to waiter 0."""
    return F.coalesce(_c(col), F.lit(0).cast("long"))


def safe_ratio(num, den) -> Column:
    """Division that gives NULL on a zero divisor."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def to_money(col) -> Column:
    """A double amount as an exact decimal (its shortest decimal text)."""
    return _c(col).cast(MONEY)


def tip_amount(paid, price) -> Column:
    """Payment above the bill price, else 0 (also 0 when payment is NULL)."""
    d = to_money(paid) - _c(price)
    return F.when(d > 0, d).otherwise(F.lit(0)).cast("double")


def voucher_amount(paid, price) -> Column:
    """Bill price not covered by the payment, else 0 (0 when payment is NULL)."""
    d = to_money(paid) - _c(price)
    return F.when(d < 0, -d).otherwise(F.lit(0)).cast("double")


def service_type(minutes, threshold: int = 2) -> Column:
    """``take away`` for bills open under ``threshold`` minutes, else ``dine in``.

    A bill with no duration (never closed) counts as ``dine in``.
    """
    return F.when(_c(minutes) < threshold, F.lit("take away")).otherwise(F.lit("dine in"))


def classify_weather(mean_temp, rain_total, snow_total) -> Column:
    """One of nine day labels from unrounded daily aggregates.

    ``snow`` when snowfall exceeds 0.01; otherwise ``rain_`` or ``dry_``
    (rain above 0.01) followed by ``very_cold`` (< 10), ``cold`` (< 15),
    ``warm`` (< 20) or ``hot`` (> 20).  A mean of exactly 20, or no mean,
    gives NULL.
    """
    t = _c(mean_temp)
    suffix = (F.when(t < 10, F.lit("very_cold"))
              .when(t < 15, F.lit("cold"))
              .when(t < 20, F.lit("warm"))
              .when(t > 20, F.lit("hot")))
    prefix = F.when(_c(rain_total) > 0.01, F.lit("rain_")).otherwise(F.lit("dry_"))
    return F.when(_c(snow_total) > 0.01, F.lit("snow")).otherwise(F.concat(prefix, suffix))


def month_start(date_col) -> Column:
    return F.trunc(_c(date_col), "month")


def week_start(date_col) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _c(date_col)).cast("date")
