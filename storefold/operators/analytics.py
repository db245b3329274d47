"""Dashboard queries over the marts.

Revenue (``REV``) is the USD total of a fact row, else its unconverted
local amount. Money is summed exactly and rounded half up to cents (see
``storefold.functions.money``). Queries that join the fact to a dimension
aggregate the fact per join key first, so the join sees one row per key even
when one customer, store or product holds a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.money import (finish, money_avg, money_sum, partial_nan,
                                       partial_sum, rev)

UNCATEGORIZED = "Uncategorized"
UNKNOWN_SEGMENT = "Unknown"


def _with_rev(fact: DataFrame) -> DataFrame:
    return fact.withColumn("__rev", rev())


def freshness(fact: DataFrame) -> DataFrame:
    """Order date range, number of loading runs and rows in the fact."""
    return fact.agg(
        F.max("order_date").alias("latest_order"),
        F.min("order_date").alias("earliest_order"),
        F.count_distinct("pipeline_run_id").alias("pipeline_runs"),
        F.count(F.lit(1)).alias("total_rows"),
    )


# A sketch of 2^14 registers; it counts up to a few hundred values exactly.
SKETCH_BITS = 14


def approx_distinct(col: str) -> Column:
    """About how many distinct non-null values there are; sketches merge map-side."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS)),
                      F.lit(0)).cast("bigint")


def revenue_kpis(fact: DataFrame, approximate: bool = False) -> DataFrame:
    """Headline figures: orders, customers, revenue, average order value, currencies, stores.

    With ``approximate`` the three distinct counts use sketches, so the distinct
    values themselves are never shuffled.
    """
    f = _with_rev(fact)

    def distinct(col: str):
        return approx_distinct(col) if approximate else F.count_distinct(col).cast("bigint")

    return f.agg(
        F.count(F.lit(1)).alias("total_orders"),
        distinct("customer_id").alias("unique_customers"),
        money_sum("__rev").alias("total_revenue"),
        money_avg("__rev").alias("avg_order_value"),
        distinct("currency_code").alias("currencies_used"),
        distinct("store_key").alias("stores"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """USD revenue and orders per order day, oldest first; days without orders are absent."""
    return (_with_rev(fact).groupBy(F.col("order_date").alias("order_day"))
            .agg(money_sum("__rev").alias("daily_revenue"),
                 F.count(F.lit(1)).alias("daily_orders"))
            .orderBy("order_day"))


def revenue_by_currency(fact: DataFrame, top: int = 10) -> DataFrame:
    """Top currencies by unconverted local revenue."""
    local = F.col("unit_price_local") * F.col("quantity")
    return (fact.withColumn("__local", local).groupBy("currency_code")
            .agg(money_sum("__local").alias("revenue_local"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("revenue_local").desc_nulls_last(),
                     F.col("currency_code").asc_nulls_last())
            .limit(top))


def revenue_by_store(fact: DataFrame) -> DataFrame:
    """USD revenue, orders and distinct customers per store, highest revenue first."""
    return (_with_rev(fact).groupBy("store_key")
            .agg(money_sum("__rev").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_key").asc_nulls_last()))


def _per_product(fact: DataFrame, by_customer: bool = False) -> DataFrame:
    keys = ["product_id", "customer_id"] if by_customer else ["product_id"]
    return (_with_rev(fact).where(F.col("product_id").isNotNull()).groupBy(*keys)
            .agg(partial_sum("__rev").alias("__sum"), partial_nan("__rev").alias("__nan"),
                 F.sum("quantity").alias("__units"), F.count(F.lit(1)).alias("__rows")))


def top_products(fact: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Top products by USD revenue, grouped by name and category (not id)."""
    joined = _per_product(fact).join(products, "product_id", "inner")
    category = F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))
    return (joined.groupBy("product_name", category.alias("category"))
            .agg(finish(F.sum("__sum"), F.bool_or("__nan")).alias("revenue"),
                 F.sum("__units").cast("bigint").alias("units_sold"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
                     F.col("category").asc_nulls_last())
            .limit(top))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """USD revenue, order rows and distinct buyers per product category."""
    joined = _per_product(fact, by_customer=True).join(products, "product_id", "inner")
    category = F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))
    return (joined.groupBy(category.alias("category"))
            .agg(finish(F.sum("__sum"), F.bool_or("__nan")).alias("revenue"),
                 F.sum("__rows").cast("bigint").alias("order_count"),
                 F.count_distinct("customer_id").alias("unique_buyers"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


def catalog_summary(products: DataFrame) -> DataFrame:
    """Distinct products, brands and subcategories per category."""
    category = F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))
    return (products.groupBy(category.alias("category"))
            .agg(F.count_distinct("product_id").alias("products"),
                 F.count_distinct("brand").alias("brands"),
                 F.count_distinct("subcategory").alias("subcategories"))
            .orderBy(F.col("products").desc(), F.col("category").asc_nulls_last()))


def customer_segments(customers: DataFrame) -> DataFrame:
    """Customers per segment, largest first; a missing segment is Unknown."""
    segment = F.coalesce(F.col("customer_segment"), F.lit(UNKNOWN_SEGMENT))
    return (customers.groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("segment").asc()))


def _per_customer(fact: DataFrame) -> DataFrame:
    return (_with_rev(fact).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(partial_sum("__rev").alias("__sum"), partial_nan("__rev").alias("__nan"),
                 F.count(F.lit(1)).alias("__rows")))


def top_customers(fact: DataFrame, customers: DataFrame, top: int = 10) -> DataFrame:
    """Top customers by lifetime USD revenue in the fact."""
    joined = _per_customer(fact).join(customers.select("customer_id", "name"), "customer_id")
    name = F.coalesce(F.col("name"),
                      F.concat(F.lit("Customer #"), F.col("customer_id").cast("string")))
    return (joined.select(
                "customer_id", name.alias("customer_name"),
                finish(F.col("__sum"), F.col("__nan")).alias("lifetime_revenue"),
                F.col("__rows").alias("total_orders"))
            .orderBy(F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id").asc())
            .limit(top))


def _customers_with_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return customers.join(_per_customer(fact), "customer_id", "left")


def customers_by_country(fact: DataFrame, customers: DataFrame, top: int = 15) -> DataFrame:
    """Top countries by USD revenue, counting customers without orders."""
    joined = _customers_with_orders(fact, customers)
    return (joined.groupBy("country")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 finish(F.sum("__sum"), F.bool_or("__nan"), default_zero=True)
                 .alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
            .limit(top))


def customer_list(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer with location, segment, orders and USD revenue, highest revenue first."""
    joined = _customers_with_orders(fact, customers)
    return (joined.select(
                "customer_id", F.col("name").alias("customer_name"), "city", "country",
                F.coalesce(F.col("customer_segment"), F.lit(UNKNOWN_SEGMENT)).alias("segment"),
                F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("orders"),
                finish(F.col("__sum"), F.col("__nan"), default_zero=True).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()))


def dedup_proof(raw_orders: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows at the raw, staged and fact layers and the order ids repeated in the fact.

    Four one-row counts are stacked and folded into one row by a single
    aggregate (no join between them).
    """
    def count_as(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("k"), "n")

    dupes = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    stacked = (count_as(raw_orders, "raw_rows").unionByName(count_as(staged, "staged_rows"))
               .unionByName(count_as(fact, "mart_rows"))
               .unionByName(count_as(dupes, "duplicate_count")))
    names = ["raw_rows", "staged_rows", "mart_rows", "duplicate_count"]
    return stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("n"))).alias(n) for n in names])


def layer_row_counts(layers: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count per (layer, zone) for the given models, one row each."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("layer"), F.lit(zone).alias("zone"), "row_count")
             for name, zone, df in layers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_history(fact: DataFrame) -> DataFrame:
    """Fact rows and their order date range per loading run, earliest first."""
    return (fact.groupBy("pipeline_run_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("order_date").alias("earliest_order"),
                 F.max("order_date").alias("latest_order"))
            .orderBy(F.col("earliest_order").asc_nulls_last(),
                     F.col("pipeline_run_id").asc_nulls_last()))


def fx_coverage(stg_rates: DataFrame) -> DataFrame:
    """Staged currency-day rows and the first and last rate day."""
    return stg_rates.agg(F.count(F.lit(1)).alias("total_currencies"),
                         F.min("rate_date").alias("earliest_rate"),
                         F.max("rate_date").alias("latest_rate"))


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col), "month").alias("month")


def stale_rate_orders(fact: DataFrame) -> DataFrame:
    """Per currency and month: orders, orders priced without a same-day rate, and
    their unconverted local amount."""
    stale = F.col("rate_is_stale")
    local = F.when(stale, F.col("unit_price_local") * F.col("quantity"))
    return (fact.withColumn("__stale_local", local)
            .groupBy("currency_code", _month("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(stale, F.lit(1))).alias("stale_orders"),
                 money_sum("__stale_local", default_zero=True).alias("stale_local_amount"))
            .orderBy(F.col("currency_code").asc_nulls_last(), "month"))


def store_customers_approx(fact: DataFrame) -> DataFrame:
    """Per store and month: exact revenue and orders, approximate distinct customers."""
    return (_with_rev(fact).groupBy("store_key", _month("order_date"))
            .agg(money_sum("__rev").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 approx_distinct("customer_id").alias("customers_estimate"))
            .orderBy(F.col("store_key").asc_nulls_last(), "month"))


def customer_value_reconciliation(dim_customers: DataFrame, fact: DataFrame,
                                  rel_tol: float = 1e-6) -> DataFrame:
    """Customers whose dimension totals disagree with the sum over a (possibly stale) fact."""
    per = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count_distinct("order_id").alias("fact_orders"),
                F.sum(F.when(~F.isnan("total_amount_usd"),
                             F.col("total_amount_usd").cast("decimal(38,10)")))
                .alias("__sum"),
                F.bool_or(F.isnan("total_amount_usd")).alias("__nan")))
    joined = dim_customers.select("customer_id", "total_orders", "lifetime_value_usd").join(
        per, "customer_id", "left")
    fact_value = F.when(F.coalesce(F.col("__nan"), F.lit(False)), F.lit(float("nan"))).otherwise(
        F.coalesce(F.col("__sum").cast("double"), F.lit(0.0)))
    out = joined.select(
        "customer_id",
        F.col("total_orders").alias("dim_orders"),
        F.coalesce(F.col("fact_orders"), F.lit(0)).cast("bigint").alias("fact_orders"),
        F.col("lifetime_value_usd").alias("dim_value"),
        fact_value.alias("fact_value"))
    dv, fv = F.col("dim_value"), F.col("fact_value")
    differs = (F.isnan(dv) | F.isnan(fv)
               | (F.abs(dv - fv) > F.lit(rel_tol) * F.greatest(F.abs(dv), F.abs(fv))))
    return out.where((F.col("dim_orders") != F.col("fact_orders")) | differs)
