"""Point-of-sale analytics on Spark.

Till exports (bills, bill lines, payments, stores) and hourly weather are
cleaned into silver tables, joined into a gold sales fact, and reported on:
best sellers by weather, waiter scorecards, trends and data-quality checks.
Every job is a plain DataFrame transformation, so Catalyst plans it and the
work spreads over the cluster.
"""

__all__ = ["session", "schemas"]
