"""Staging and mart behaviour on small batches built here."""

import datetime as dt

from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import marts, staging

UTC = dt.timezone.utc


def _change(order_id, updated, op="I", day=dt.datetime(2026, 1, 10, 12, tzinfo=UTC), cur="EUR",
            product=1, price=10.0, qty=2):
    return (order_id, 5, product, "n", "c", "s", qty, price, cur, " S-001 ", day, updated, op, "r")


def test_latest_delete_removes_order(spark):
    rows = [_change(1, dt.datetime(2026, 1, 10, tzinfo=UTC)),
            _change(1, dt.datetime(2026, 1, 11, tzinfo=UTC), op="D"),
            _change(2, dt.datetime(2026, 1, 11, tzinfo=UTC), op="d"),
            _change(3, None, op=None)]
    out = staging.stg_orders(spark.createDataFrame(rows, schemas.ORDER_CHANGES), "2026-11-30")
    got = {r.order_id: r for r in out.collect()}
    assert set(got) == {2, 3}
    assert got[3].cdc_operation == "I" and got[3].store_key == "S-001"


def test_future_winner_is_dropped_without_fallback(spark):
    rows = [_change(1, dt.datetime(2026, 1, 10, tzinfo=UTC)),
            _change(1, dt.datetime(2026, 1, 11, tzinfo=UTC),
                    day=dt.datetime(2026, 12, 5, tzinfo=UTC))]
    out = staging.stg_orders(spark.createDataFrame(rows, schemas.ORDER_CHANGES), "2026-11-30")
    assert out.count() == 0


def test_equal_versions_have_one_winner_under_any_partitioning(spark):
    rows = [_change(1, dt.datetime(2026, 1, 10, tzinfo=UTC), product=p) for p in range(1, 30)]
    df = spark.createDataFrame(rows, schemas.ORDER_CHANGES)
    winners = {staging.stg_orders(df.repartition(n), "2026-11-30").first().product_id
               for n in (1, 3, 7)}
    assert winners == {29}


def test_exact_day_rate_or_stale(spark):
    orders = staging.stg_orders(spark.createDataFrame(
        [_change(1, None, day=dt.datetime(2026, 1, 10, 23, 59, tzinfo=UTC)),
         _change(2, None, day=dt.datetime(2026, 1, 11, 1, tzinfo=UTC))],
        schemas.ORDER_CHANGES), "2026-11-30")
    rates = staging.stg_exchange_rates(spark.createDataFrame(
        [(" eur", 1.25, "USD", "2026-01-10", "2026-01-10T12:00:00+00:00", "r"),
         ("EUR", 9.0, "USD", "2026-01-10", "2026-01-10T06:00:00+00:00", "r")], schemas.FX_RATES))
    got = {r.order_id: r for r in marts.orders_enriched(orders, rates).collect()}
    assert got[1].total_amount_usd == 25.0 and not got[1].rate_is_stale
    assert got[2].total_amount_usd == 20.0 and got[2].rate_is_stale


def test_calendar_weeks_start_on_sunday(spark):
    days = {r.full_date.isoformat(): r.week_of_year for r in marts.dim_date(spark).collect()}
    assert [days[d] for d in ["2023-01-01", "2026-01-01", "2026-01-04", "2027-01-01"]] == [
        1, 0, 1, 0]
    assert len(days) == 1826


def test_orders_are_dealt_out_before_they_are_sorted(spark):
    """A task that reads one well-compressed file must not sort all of its rows at once."""
    changes = spark.createDataFrame([], schemas.ORDER_CHANGES)
    plan = staging.latest_order_versions(changes, "product_id")._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]


def test_orders_that_compress_well_are_not_merged_into_one_task(spark):
    changes = spark.range(2000).select(*[
        (F.col("id") if f.name == "order_id" else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schemas.ORDER_CHANGES.fields])
    latest = staging.latest_order_versions(changes, "order_id")
    assert latest.select(F.spark_partition_id()).distinct().count() > 1


def test_products_that_compress_well_are_not_merged_into_one_task(spark):
    values = {"order_id": F.col("id"), "product_id": F.col("id") % 500, "quantity": F.col("id")}
    changes = spark.range(2000).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.ORDER_CHANGES.fields])
    latest = staging.latest_order_versions(changes, "product_id")
    assert latest.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(r.quantity for r in latest.collect()) == list(range(1500, 2000))
