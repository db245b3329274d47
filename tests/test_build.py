"""The gated build writes marts only behind passing gates."""

import datetime as dt

import pytest

from storefold import schemas
from storefold.operators import datatests
from storefold.plans import build
from storefold.session import fresh_folder

PLACED = dt.datetime(2025, 1, 5, 9, tzinfo=dt.timezone.utc)


def raw_tables(spark):
    order = (1, 5, 6, "Rake", "Garden", "Tools", 2, 2.0, "SEK", "S-2", PLACED, PLACED, "I", "r")
    return {"raw_orders": spark.createDataFrame([order], schemas.RAW_ORDERS),
            "raw_customers": spark.createDataFrame([], schemas.RAW_CUSTOMERS),
            "raw_exchange_rates": spark.createDataFrame([], schemas.RAW_EXCHANGE_RATES),
            "raw_supplier_catalog": spark.createDataFrame([], schemas.RAW_SUPPLIER_CATALOG)}


def test_a_passed_build_reports_its_orphans(spark):
    root = fresh_folder(spark, "build")
    gates, report, written = build.build_marts(spark, raw_tables(spark), root, PLACED.date())
    assert all(g.status == "PASSED" for g in gates)
    assert written["fact_orders"].count() == written["dim_products"].count() == 1
    assert len(report) == 42
    assert {r.test_name for r in report if not r.passed} == {
        "relationships_fact_orders_customer_id", "assert_no_orphan_orders"}


def test_staged_tables_are_stored_for_marts_and_tests(spark):
    root = fresh_folder(spark, "build")
    build.build_marts(spark, raw_tables(spark), root, PLACED.date())
    for name, rows in {"stg_orders": 1, "stg_products": 1, "stg_customers": 0, "stg_exchange_rates": 0}.items():
        assert spark.read.parquet(f"{root}/staging/{name}").count() == rows


def test_orphans_of_a_repeated_customer_are_all_found(spark):
    rows = spark.createDataFrame([(i, c) for i, c in enumerate([1, 1, 2, None])], "order_id long, customer_id long")
    known = spark.createDataFrame([(2,), (None,)], "customer_id long")
    assert {r.order_id for r in datatests.test_orphan_orders(rows, known).collect()} == {0, 1, 3}
