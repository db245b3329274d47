"""The daily job over one lake, undone loading runs and the live sales board."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import incremental, marts, staging
from storefold.plans import daily, ingest
from storefold.session import fresh_folder
from storefold.sources import bronze
from storefold.streaming import sales_board

UTC = dt.timezone.utc
FIRST, SECOND, THIRD = (dt.date(2026, 3, d) for d in (1, 2, 3))


def at(day, hour=9):
    return dt.datetime.combine(day, dt.time(hour), UTC)


def change(order_id, placed, version, price=2.0, customer=5, op="I", run="r", store="S-1"):
    return (order_id, customer, 6, "Rake", "Garden", "Tools", 2, price, "SEK", store, at(placed), at(version), op, run)


def orders(spark, *rows):
    return spark.createDataFrame(rows, schemas.ORDER_CHANGES)


def arrivals(spark, changes, customers=(), rates=()):
    return {
        "order_changes": orders(spark, *changes),
        "customer_records": spark.createDataFrame(
            [(c, f"Customer {c}", "a@b.example", "Oslo", "NO", "2025-01-01", "Gold", "r") for c in customers],
            schemas.CUSTOMER_RECORDS),
        "rate_payloads": spark.createDataFrame(
            [(i, at(day), json.dumps({"timestamp": at(day).timestamp(), "rates": {"SEK": rate}}))
             for i, (day, rate) in enumerate(rates)], schemas.RATE_PAYLOADS),
        "catalog_files": spark.createDataFrame([], schemas.CATALOG_FILES)}


def fact_rows(spark, root):
    return {r.order_id: (r.order_date, r.total_amount_usd)
            for r in incremental.read_fact(spark, f"{root}/marts/fact_orders").collect()}


def test_days_follow_each_other_over_one_lake(spark):
    root = fresh_folder(spark, "lake")
    run = lambda day, batch, **more: daily.run_day(spark, root, batch, day, **more).first()
    first = run(FIRST, arrivals(spark, [change(1, FIRST, FIRST), change(2, FIRST, FIRST), change(3, FIRST, FIRST, -1.0)],
                                customers=[5, 8], rates=[(FIRST, 0.5)]))
    assert tuple(first)[2:] == ("SUCCESS", 3, 1, False, 2, 4.0)

    # No order of the second day: the gate stops the build, what has arrived stays in the lake.
    stopped = run(SECOND, arrivals(spark, [change(2, FIRST, SECOND, op="D")], rates=[(THIRD, 0.25)]))
    assert tuple(stopped)[2:] == ("FAILED", 1, 0, False, 2, 4.0)
    assert fact_rows(spark, root) == {1: (FIRST, 2.0), 2: (FIRST, 2.0)}

    # The third day takes both in: a deleted order, and a customer known before the first order.
    batch = arrivals(spark, [change(4, THIRD, THIRD, 8.0, customer=8), change(5, THIRD, THIRD, -2.0)])
    third = run(THIRD, batch)
    assert tuple(third)[2:] == ("SUCCESS", 2, 1, False, 2, 6.0)
    assert fact_rows(spark, root) == {1: (FIRST, 2.0), 4: (THIRD, 4.0)}
    assert {r.customer_id for r in spark.read.parquet(f"{root}/marts/dim_customers").collect()} == {5, 8}
    assert run(THIRD, arrivals(spark, [change(9, THIRD, THIRD)])) == third
    assert fact_rows(spark, root) == {1: (FIRST, 2.0), 4: (THIRD, 4.0)}

    raw = bronze.bronze_scan(spark, root)
    full = marts.fact_orders(marts.orders_enriched(staging.stg_orders(raw["raw_orders"], THIRD),
                                                   staging.stg_exchange_rates(raw["raw_exchange_rates"])))
    assert sorted(full.collect()) == sorted(incremental.read_fact(spark, f"{root}/marts/fact_orders").collect())
    audit = spark.read.parquet(ingest.audit_path(root)).orderBy("start_time").collect()
    assert [r.status for r in audit] == ["SUCCESS", "FAILED", "SUCCESS"]


def test_limits_depend_on_the_environment_and_errors_must_be_repeated(spark):
    root = fresh_folder(spark, "lake")
    bad = [change(10 + i, FIRST, FIRST, -1.0) for i in range(6)]
    broken = {**arrivals(spark, bad), "rate_payloads": spark.range(1)}
    with pytest.raises(Exception, match="body"):
        daily.run_day(spark, root, broken, FIRST, "test")
    with pytest.raises(RuntimeError, match="repeat it first"):
        daily.run_day(spark, root, arrivals(spark, []), SECOND, "test")
    again = daily.run_day(spark, root, arrivals(spark, [*bad, change(1, FIRST, FIRST)]), FIRST, "test").first()
    assert (again.status, again.quarantine_alert, again.fact_orders) == ("SUCCESS", True, 1)
    assert daily.ENVIRONMENTS["prod"].quarantined_orders > 6


def test_undoing_a_run_restores_what_it_had_changed(spark):
    root = fresh_folder(spark, "lake")
    changes = orders(spark, change(1, FIRST, FIRST), change(1, SECOND, SECOND, 3.0, run="bad"),
                     change(2, THIRD, SECOND, run="bad"), change(3, FIRST, FIRST),
                     change(3, FIRST, SECOND, op="D", run="bad"), change(4, FIRST, SECOND, run="bad"),
                     change(4, FIRST, THIRD, 7.0))
    rates = spark.createDataFrame([("SEK", 0.5, "USD", str(FIRST), f"{FIRST}T00:00:00+00:00", "r"),
                                   ("SEK", 0.1, "USD", str(FIRST), f"{FIRST}T01:00:00+00:00", "bad")], schemas.FX_RATES)
    build = lambda c, r: marts.fact_orders(marts.orders_enriched(staging.stg_orders(c, THIRD),
                                                                 staging.stg_exchange_rates(r)))
    incremental.write_fact(build(changes, rates), f"{root}/marts/fact_orders")
    good = F.col("pipeline_run_id") != "bad"
    expected = sorted(build(changes.where(good), rates.where(good)).collect())
    for run_id in ("bad", "bad", "unknown"):
        assert sorted(daily.undo_run(spark, root, changes, rates, run_id, THIRD).collect()) == expected
    assert {r.order_id: r.total_amount_usd for r in expected} == {1: 2.0, 3: 2.0, 4: 7.0}
    assert not bronze.exists(spark, f"{root}/marts/fact_orders/order_date={THIRD}")
    assert daily.without_undone(changes, root).where(~good).count() == 0
    assert [r.run_id for r in spark.read.parquet(ingest.audit_path(root)).collect()] == ["undo-bad"]


def test_the_board_is_right_after_every_batch_and_a_repeated_one(spark):
    root = fresh_folder(spark, "board")
    no_orders, no_rates = orders(spark), spark.createDataFrame([], schemas.FX_RATES)
    rate = spark.createDataFrame([("SEK", 0.5, "USD", str(SECOND), "x", "r")], schemas.FX_RATES)
    board = lambda: sorted(tuple(r) for r in sales_board.read_board(spark, root).collect())
    # A newer version comes first; then the older one, a moved order, a late rate and a delete.
    steps = [(orders(spark, change(1, FIRST, THIRD, 3.0), change(2, FIRST, FIRST)), no_rates,
              [(FIRST, "S-1", 2, 10.0)]),
             (orders(spark, change(1, FIRST, FIRST), change(2, SECOND, SECOND, store="S-2")), no_rates,
              [(FIRST, "S-1", 1, 6.0), (SECOND, "S-2", 1, 4.0)]),
             (no_orders, rate, [(FIRST, "S-1", 1, 6.0), (SECOND, "S-2", 1, 2.0)]),
             (orders(spark, change(1, FIRST, THIRD, 3.0, op="U"), change(2, SECOND, THIRD, op="D")), no_rates,
              [(FIRST, "S-1", 1, 6.0)])]
    for batch_id, (changes, rates, expected) in enumerate(steps):
        for _ in range(2):
            sales_board.update_board(changes, rates, root, batch_id, THIRD)
            assert board() == expected


def test_rows_are_not_dealt_out_by_run(spark):
    """One run may have landed nearly all rows."""
    root = fresh_folder(spark, "lake")
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "pipeline_run_id string, n int")
    for undone, left in ((None, [1, 2, 3]), ("b", [1, 2])):
        if undone:
            spark.createDataFrame([(undone,)], "pipeline_run_id string").write.parquet(daily._undone_path(root))
        kept = daily.without_undone(rows, root)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["n"] for r in kept.collect()) == left
