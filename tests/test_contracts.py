"""Contract rules on small hand-built batches, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import contracts

NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
# An invented order that meets every rule.
BASE = dict(order_id=70_001, customer_id=3, product_id=8, product_name=None, category="Garden",
            subcategory=None, quantity=1, unit_price_local=0.01, currency_code="NOK", store_key="S-9",
            order_date=NOW, updated_at=NOW, cdc_operation=None, pipeline_run_id="nightly")


def _orders(spark, *changes):
    rows = [tuple({**BASE, **c}[f.name] for f in schemas.ORDER_CHANGES.fields) for c in changes]
    return spark.createDataFrame(rows, schemas.ORDER_CHANGES)


def _errors(spark, **change):
    df = contracts.check(_orders(spark, change), contracts.orders_contract(NOW))
    return df.select("error_fields").first()[0]


def test_a_row_at_the_limits_is_valid(spark):
    assert _errors(spark) == []


def test_every_rule_rejects_its_own_field_only(spark):
    bad = {"order_id": [None, 0], "product_id": [None, 0], "quantity": [None, 0],
           "unit_price_local": [None, 0.0, float("nan")],
           "currency_code": [None, "", "nok", " NOK", "NOK\n", "NO1", "NOKK"],
           "order_date": [None, NOW + dt.timedelta(days=3)]}
    cases = [(name, value) for name, values in bad.items() for value in values]
    checked = contracts.check(_orders(spark, *[{name: value} for name, value in cases]),
                              contracts.orders_contract(NOW)).select("error_fields").collect()
    assert [r[0] for r in checked] == [[name] for name, _ in cases]


def test_all_failures_listed_sorted(spark):
    assert _errors(spark, order_id=0, currency_code=None, customer_id=None) == [
        "currency_code", "customer_id", "order_id"]


def test_split_puts_every_row_on_one_side(spark):
    batch = _orders(spark, {}, {"order_id": -1}, {}, {"quantity": None}, {})
    valid, rejected = contracts.validate_split(batch, contracts.orders_contract(NOW), "R", NOW)
    assert valid.count() == 3 and rejected.count() == 2
    assert valid.columns == ["order_id", "customer_id", "product_id", "quantity",
                             "unit_price_local", "currency_code", "order_date", "store_key",
                             "pipeline_run_id"]
    env = rejected.orderBy("raw_record").collect()
    assert {e.contract for e in env} == {"orders"} and {e.pipeline_run_id for e in env} == {"R"}
    assert [x.field for x in env[0].errors] in (["order_id"], ["quantity"])


def test_empty_batch_splits_to_nothing(spark):
    empty = spark.createDataFrame([], schemas.ORDER_CHANGES)
    valid, rejected = contracts.validate_split(empty, contracts.orders_contract(NOW), "R", NOW)
    assert valid.count() == 0 and rejected.count() == 0


def test_rate_base_defaults_to_usd(spark):
    rows = [("EUR", 1.08, None, "2026-01-01", "t", "r"), ("EUR", 0.0, "usd", "2026-01-01", "t", "r")]
    df = contracts.check(spark.createDataFrame(rows, schemas.FX_RATES),
                         contracts.exchange_rates_contract()).orderBy("rate_to_usd").collect()
    assert df[0].base_currency == "usd" and df[0].error_fields == ["rate_to_usd"]
    assert df[1].base_currency == "USD" and df[1].error_fields == []


def test_catalog_text_rules(spark):
    cols = ["product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
            "unit_cost", "source_file"]
    rows = [(" 12 ", " ", "c", "s", "b", "+7", "1.50", "f"),
            ("3.0", "n", "c", "s", "b", "7", "12,50", "f"),
            ("P-12", "", "c", "s", None, "0", "n/a", "f"),
            ("5", "n", "c", "s", "b", "5", "NaN", "f")]
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))
    out = contracts.check(df, contracts.supplier_catalog_contract()).collect()
    assert out[0].error_fields == []
    assert out[1].error_fields == ["product_id", "unit_cost"]
    assert out[2].error_fields == ["brand", "product_id", "product_name", "supplier_id",
                                   "unit_cost"]
    assert out[3].error_fields == ["unit_cost"]
    valid, _ = contracts.validate_split(df, contracts.supplier_catalog_contract(), "R", NOW)
    row = valid.first()
    assert (row.product_id, row.supplier_id, row.unit_cost) == (12, 7, 1.5)


def test_customer_rules(spark):
    rows = [(1, " ", None, "c", "GB", "2024-01-01", "Gold", "r"),
            (0, "", "e", "c", "gbr", "x", None, "r")]
    out = contracts.check(spark.createDataFrame(rows, schemas.CUSTOMER_RECORDS),
                          contracts.customers_contract()).orderBy(F.desc("customer_id")).collect()
    assert out[0].error_fields == ["email"]
    assert out[1].error_fields == ["country", "customer_id", "customer_segment", "name"]
