"""Quality gates seen passing and failing on batches built here."""

import datetime as dt

import pytest

from storefold import schemas
from storefold.operators import datatests, staging

UTC = dt.timezone.utc
TODAY = dt.date(2026, 11, 30)


def _orders(spark, rows):
    full = [(i, c, 1, "n", "c", "s", 1, p, "USD", "S-1", d, d, "I", "r")
            for i, c, p, d in rows]
    return staging.stg_orders(spark.createDataFrame(full, schemas.ORDER_CHANGES), TODAY)


def test_expression_rules_count_nan_but_not_null(spark):
    now = dt.datetime(2026, 11, 30, 9, tzinfo=UTC)
    stg = _orders(spark, [(1, 5, float("nan"), now), (2, 5, None, now), (3, 5, -1.0, now)])
    models = {"stg_orders": stg, "stg_exchange_rates": spark.createDataFrame(
        [], "rate_to_usd double"), "fact_orders": spark.createDataFrame(
        [], "total_amount_usd double")}
    got = {(r.model, r.column_name): r.failing_rows
           for r in datatests.test_expression_is_true(models).collect()}
    assert got[("stg_orders", "unit_price_local")] == 2
