"""Incremental fact maintenance: the change-data merge must equal a full rebuild."""

import contextlib
import io

from storefold.plans import build, queries


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_cdc_merge_equals_full_rebuild(spark, sf0001):
    merged = build.fact_incremental_merge(spark, sf0001)
    _same(merged, queries.fact_orders(spark, sf0001))


def test_partitioned_write_round_trip(spark, sf0001):
    back = build.fact_partitioned_write(spark, sf0001)
    _same(back, queries.fact_orders(spark, sf0001))
    day = back.select("order_date").first()["order_date"]
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        back.where(back.order_date == day).explain()
    assert "PartitionFilters: [isnotnull(order_date" in buffer.getvalue()


def test_order_date_mode_keeps_existing_rows(spark, sf0001):
    out = build.fact_incremental_order_date(spark, sf0001)
    assert out.groupBy("order_id").count().where("count > 1").count() == 0
