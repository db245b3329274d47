"""Data tests over the built models.

Each test is declared as data (model, column, rule) and evaluated as one
aggregate per model, so the 42 tests cost a handful of scans rather than one
job each. Counts, never the violating rows themselves, come back to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns declared not-null, per model.
NOT_NULL = [
    ("stg_orders", ["order_id", "customer_id", "product_id", "quantity", "unit_price_local",
                    "currency_code", "order_date", "store_key"]),
    ("stg_customers", ["customer_id"]),
    ("stg_exchange_rates", ["currency_code", "rate_to_usd"]),
    ("stg_products", ["product_id"]),
    ("fact_orders", ["order_id", "customer_id", "product_id", "date_key", "store_key",
                     "total_amount_usd"]),
    ("dim_customers", ["customer_id"]),
    ("dim_products", ["product_id"]),
    ("dim_date", ["date_key"]),
    ("dim_currency", ["currency_code"]),
    ("dim_store", ["store_key"]),
]

# Columns declared unique.
UNIQUE = [("stg_orders", "order_id"), ("stg_customers", "customer_id"),
          ("stg_products", "product_id"), ("fact_orders", "order_id"),
          ("dim_customers", "customer_id"), ("dim_products", "product_id"),
          ("dim_date", "date_key"), ("dim_currency", "currency_code"),
          ("dim_store", "store_key")]

# Foreign keys of the fact: (column, parent model, parent column).
RELATIONSHIPS = [("customer_id", "dim_customers", "customer_id"),
                 ("product_id", "dim_products", "product_id"),
                 ("date_key", "dim_date", "date_key"),
                 ("store_key", "dim_store", "store_key")]

# Value rules: (model, column, operator, bound).
EXPRESSIONS = [("stg_orders", "quantity", ">", 0), ("stg_orders", "unit_price_local", ">", 0),
               ("stg_exchange_rates", "rate_to_usd", ">", 0),
               ("fact_orders", "total_amount_usd", ">=", 0)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every declared not-null column (NaN is not null)."""
    parts = []
    for model, cols in NOT_NULL:
        agg = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                            for c in cols])
        parts.append(agg.select(F.lit(model).alias("model"), F.inline(stacked)))
    return _union(parts)


def test_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null values occurring in more than one row, per declared column."""
    parts = []
    for model, col in UNIQUE:
        repeated = (models[model].where(F.col(col).isNotNull()).groupBy(col)
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                    .agg(F.count(F.lit(1)).alias("repeated_values")))
        parts.append(repeated.select(F.lit(model).alias("model"),
                                     F.lit(col).alias("column_name"), "repeated_values"))
    return _union(parts)


def test_relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign key has no parent row."""
    fact = models["fact_orders"]
    parts = []
    for col, parent, parent_col in RELATIONSHIPS:
        keys = models[parent].select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
        orphans = (fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                   .join(keys.distinct(), col, "left_anti")
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows")))
        parts.append(orphans.select(F.lit(col).alias("column_name"),
                                    F.lit(parent).alias("parent"), "orphan_rows"))
    return _union(parts)


def _violates(col: str, op: str, bound: float) -> F.Column:
    c = F.col(col)
    holds = (c > bound) if op == ">" else (c >= bound)
    # NaN fails every comparison; null passes.
    return c.isNotNull() & (F.isnan(c) | ~holds)


def test_expression_is_true(models: Mapping[str, DataFrame]) -> DataFrame:
    """Rows violating each declared value rule."""
    parts = []
    for model, col, op, bound in EXPRESSIONS:
        agg = models[model].agg(F.count_if(_violates(col, op, bound)).alias("failing_rows"))
        parts.append(agg.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                F.lit(f"{op} {bound}").alias("expression"), "failing_rows"))
    return _union(parts)


def test_orphan_orders(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact rows whose customer has no dimension row; null customers included."""
    keys = dim_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    rows = fact.select("order_id", "customer_id")
    # Few customers are missing, so the orders themselves meet only a short list.
    missing = (rows.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
               .join(keys.distinct(), "customer_id", "left_anti"))
    return (rows.join(missing, "customer_id", "left_semi").select("order_id", "customer_id")
            .unionByName(rows.where(F.col("customer_id").isNull())))


def negative_revenue(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative (or NaN) USD total."""
    c = F.col("total_amount_usd")
    return fact.where(c.isNotNull() & (F.isnan(c) | (c < 0))).select("order_id",
                                                                     "total_amount_usd")


def test_suite(models: Mapping[str, DataFrame]) -> DataFrame:
    """All 42 tests: test_name, failures, passed."""
    not_null = test_not_null(models).select(
        F.concat_ws("_", F.lit("not_null"), "model", "column_name").alias("test_name"),
        F.col("null_rows").alias("failures"))
    unique = test_unique(models).select(
        F.concat_ws("_", F.lit("unique"), "model", "column_name").alias("test_name"),
        F.col("repeated_values").alias("failures"))
    rel = test_relationships(models).select(
        F.concat(F.lit("relationships_fact_orders_"), "column_name").alias("test_name"),
        F.col("orphan_rows").alias("failures"))
    expr = test_expression_is_true(models).select(
        F.concat_ws("_", F.lit("expression_is_true"), "model", "column_name").alias("test_name"),
        F.col("failing_rows").alias("failures"))
    orphan = test_orphan_orders(models["fact_orders"], models["dim_customers"]).agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("assert_no_orphan_orders").alias("test_name"), "failures")
    negative = negative_revenue(models["fact_orders"]).agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("assert_positive_revenue").alias("test_name"), "failures")
    return _union([not_null, unique, rel, expr, orphan, negative]).select(
        "test_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"))
