"""Reviews over time, on small invented rows with results worked out by hand."""

import datetime as dt

from storefold import schemas
from storefold.operators import analytics, incremental

UTC = dt.timezone.utc
D = dt.date
RUNS = "run_id string, start_time timestamp"


def at(day, month=1):
    return dt.datetime(2025, month, day, 9, tzinfo=UTC)


def fact(spark, *rows):
    """Fact rows from (customer, product, quantity, USD total, day)."""
    return spark.createDataFrame([
        (i, c, "S-1", p, None, "USD", q, 1.0, 1.0, 1.0, total, False, day, "r")
        for i, (c, p, q, total, day) in enumerate(rows)], schemas.FACT_ORDERS)


PRODUCTS = ("product_id long, product_name string, category string, subcategory string, brand string, "
            "supplier_id long, unit_cost double")


def test_products_and_categories_by_revenue(spark):
    products = spark.createDataFrame([(1, "Rake", "Garden", "s", "b", 4, 2.5), (2, "Rake", "Garden", "s", "b", 4, 1.0),
                                      (3, "Cup", None, "s", None, None, None)], PRODUCTS)
    orders = fact(spark, (1, 1, 2, 10.0, D(2025, 1, 1)), (2, 2, 3, 6.5, D(2025, 1, 1)), (2, 3, 1, 20.0, D(2025, 1, 1)))
    top = analytics.top_products(orders, products).collect()
    assert [r.product_name for r in top][:2] == ["Cup", "Rake"]
    assert 16.5 in tuple(top[1]) and 5 in tuple(top[1])
    by_category = analytics.revenue_by_category(orders, products).collect()
    assert [tuple(r)[0] for r in by_category] == ["Uncategorized", "Garden"]
    assert set(tuple(by_category[1])[1:]) == {16.5, 2}


def test_load_marks_can_move_back(spark):
    marks = spark.createDataFrame([("a", at(5)), ("b", at(5))], schemas.LOAD_MARKS)
    newer = spark.createDataFrame([("a", at(2)), ("c", at(9))], schemas.LOAD_MARKS)
    after = incremental.upsert_watermarks(marks, newer)
    assert {r.table_name: r.last_loaded_at.day for r in after.collect()} == {"a": 2, "b": 5, "c": 9}
    changes = spark.createDataFrame([(1, at(2)), (2, at(3)), (3, None)], "order_id long, updated_at timestamp")
    found = incremental.newer_than(changes, incremental.watermark(after, "a"))
    assert [r.order_id for r in found.collect()] == [2]
    assert incremental.newer_than(changes, incremental.watermark(after, "missing")).count() == 2
