"""Runnable queries: each takes a session and a folder of landed tables and
returns a DataFrame.

These are the named entry points a scheduler or dashboard calls. They build
the model graph of the folder lazily and apply one operator to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import (analytics, contracts, datatests, forecast, insights, marts
                                 )
from storefold.plans import ingest
from storefold.plans.warehouse import SNAPSHOT_NOW, TESTED_MODELS, Warehouse
from storefold.session import fresh_folder
from storefold.sources import catalog_csv
from storefold.sources.tables import cdc_feed_scan as read_feed


def _w(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


# -- staging and marts --------------------------------------------------------
def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every order (latest version, deletes and future orders dropped)."""
    return _w(spark, folder).stg_orders


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cleaned version of every customer."""
    return _w(spark, folder).stg_customers


def stg_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fetched rate per raw currency code and day, cleaned and typed."""
    return _w(spark, folder).stg_exchange_rates


def stg_supplier_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Valid catalog rows with trimmed text, every row kept."""
    return _w(spark, folder).stg_supplier_catalog


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Order-side and catalog products combined, repeats kept."""
    return _w(spark, folder).stg_products


def stg_products_one_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order-side and catalog products combined, one row per product id."""
    return _w(spark, folder).stg_products_one_per_key


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders priced in USD with the exact-day rate."""
    return _w(spark, folder).orders_enriched


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order's local amount and its USD value."""
    from pyspark.sql import functions as F
    from storefold.functions.time import utc_day
    w = _w(spark, folder)
    amount = F.col("quantity") * F.col("unit_price_local")
    return marts.convert_to_usd(w.stg_orders, w.stg_exchange_rates, amount, "currency_code",
                                utc_day("order_date"), ["order_id"])


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact, full build."""
    return _w(spark, folder).fact_orders


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer order statistics."""
    w = _w(spark, folder)
    return marts.customer_order_stats(w.stg_customers, w.orders_enriched, w.as_of)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Overwrite a mart table with ``df`` and read it back."""
    path = f"{fresh_folder(df.sparkSession, 'marts')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension, written in full and read back."""
    return _written(_w(spark, folder).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension, written in full and read back."""
    return _written(_w(spark, folder).dim_products, "dim_products")


def dim_currency(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).dim_currency


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).dim_store


def country_region_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Country name and region attached to each current customer."""
    w = _w(spark, folder)
    return marts.customers_with_region(w.stg_customers, w.table("country_regions"))


# -- dashboard --------------------------------------------------------------
def freshness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.freshness(_w(spark, folder).fact_orders)


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_kpis(_w(spark, folder).fact_orders)


def revenue_kpis_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_kpis(_w(spark, folder).fact_orders, approximate=True)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue(_w(spark, folder).fact_orders)


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_currency(_w(spark, folder).fact_orders)


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_store(_w(spark, folder).fact_orders)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.top_products(w.fact_orders, w.dim_products)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.revenue_by_category(w.fact_orders, w.dim_products)


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.catalog_summary(_w(spark, folder).dim_products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_segments(_w(spark, folder).dim_customers)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.top_customers(w.fact_orders, w.dim_customers)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.customers_by_country(w.fact_orders, w.dim_customers)


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.customer_list(w.fact_orders, w.dim_customers)


def dedup_proof(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.dedup_proof(w.order_changes, w.stg_orders, w.fact_orders)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return analytics.layer_row_counts([
        ("raw_orders", "staging", w.order_changes),
        ("stg_orders", "staging", w.stg_orders),
        ("stg_customers", "staging", w.stg_customers),
        ("stg_products", "staging", w.stg_products),
        ("stg_exchange_rates", "staging", w.stg_exchange_rates),
        ("fact_orders", "marts", w.fact_orders),
        ("dim_customers", "marts", w.dim_customers),
        ("dim_products", "marts", w.dim_products),
        ("dim_date", "marts", w.dim_date),
        ("dim_currency", "marts", w.dim_currency),
    ])


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.run_history(_w(spark, folder).fact_orders)


def fx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fx_coverage(_w(spark, folder).stg_exchange_rates)


def stale_rate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stale_rate_orders(_w(spark, folder).fact_orders)


def store_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_customers_approx(_w(spark, folder).fact_orders)


# -- sources and contracts ----------------------------------------------------
def cdc_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The order change feed with its declared schema, stamped with the current run."""
    return read_feed(spark, folder, run_id=_w(spark, folder).run_id)


def catalog_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_csv.catalog_csv_scan(_w(spark, folder).catalog_files)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_csv.csv_header_check(_w(spark, folder).catalog_files)


def incremental_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of catalog files not yet in the processed-files manifest, which then lists them."""
    w = _w(spark, folder)
    return ingest.read_new_files(w.catalog_files, fresh_folder(spark, "lake"), w.now,
                                 w.table("seen_files"))


def contract_orders(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.check(_w(spark, folder).order_changes,
                           contracts.orders_contract(SNAPSHOT_NOW))


def contract_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.check(_w(spark, folder).fx_rates, contracts.exchange_rates_contract())


def contract_customers(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.check(_w(spark, folder).customer_records, contracts.customers_contract())


def contract_supplier_catalog(spark: SparkSession, folder: str) -> DataFrame:
    rows = catalog_csv.catalog_csv_scan(_w(spark, folder).catalog_files)
    return contracts.check(rows, contracts.supplier_catalog_contract())


def validate_split(spark: SparkSession, folder: str) -> DataFrame:
    """Valid side of splitting the order feed by the order contract (no pass-through)."""
    w = _w(spark, folder)
    valid, _ = contracts.validate_split(w.order_changes, contracts.orders_contract(w.now),
                                        w.run_id, w.now)
    return valid


def quarantine_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine envelopes of the order rows the contract rejects."""
    w = _w(spark, folder)
    _, rejected = contracts.validate_split(w.order_changes, contracts.orders_contract(w.now),
                                           w.run_id, w.now)
    return rejected


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return contracts.lineage_stamp(w.order_changes, w.run_id).select(
        "order_id", "updated_at", "pipeline_run_id")


def customer_keys_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.customer_keys_from_orders(_w(spark, folder).order_changes)


def test_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return datatests.test_not_null(_w(spark, folder).models())


def test_unique(spark: SparkSession, folder: str) -> DataFrame:
    return datatests.test_unique(_w(spark, folder).models())


def test_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return datatests.test_relationships(_w(spark, folder).models())


def test_expression_is_true(spark: SparkSession, folder: str) -> DataFrame:
    return datatests.test_expression_is_true(_w(spark, folder).models())


def test_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return datatests.test_orphan_orders(w.fact_orders, w.dim_customers)


def test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All data tests; each model is built once and then read by its tests."""
    return datatests.test_suite(_w(spark, folder).store(fresh_folder(spark, "models"), *TESTED_MODELS))


# -- insights ----------------------------------------------------------------------
def order_rates_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders priced with the last exchange rate known on their day."""
    w = _w(spark, folder)
    return insights.orders_at_last_rate(w.stg_orders, w.stg_exchange_rates, w.as_of)


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought by the same customers, with confidence and lift."""
    return insights.also_bought(_written(insights.baskets(_w(spark, folder).stg_orders), "baskets"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who order again, and what they spend, per month after their first order."""
    w = _w(spark, folder)
    return insights.customer_retention(w.fact_orders, w.as_of)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers by month, store region and category, with all subtotals."""
    w = _w(spark, folder)
    return insights.revenue_cube(w.fact_orders, w.dim_products)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders per category: the last four weeks with their forecast, and the next four."""
    w = _w(spark, folder)
    demand = _written(forecast.category_demand(w.stg_orders, w.dim_products), "category_demand")
    return forecast.tested_forecast(demand, w.as_of)
