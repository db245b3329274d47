"""Daily build jobs: gated mart build, incremental fact loads, the daily run and
the dashboard snapshot."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import analytics, datatests, incremental, marts, quality, staging
from storefold.plans import ingest
from storefold.plans.lake import LOAD_DAY, _inputs, _lake, reload_raw_tables
from storefold.plans.warehouse import TESTED_MODELS, Warehouse
from storefold.session import fresh_folder

log = logging.getLogger(__name__)

CUT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
CUT_AS_OF = dt.date(2026, 5, 31)


def _before_cut(w: Warehouse):
    """Inputs as they stood before the cut: earlier change rows and rate fetches."""
    cut = F.lit(CUT).cast("timestamp")
    changes = w.order_changes.where(F.col("updated_at").isNull() | (F.col("updated_at") < cut))
    new_changes = w.order_changes.where(F.col("updated_at") >= cut)
    rates = w.fx_rates.where(F.try_to_timestamp("fetched_at") < cut)
    return changes, new_changes, rates


def _staged_rates(rates: DataFrame, path: str) -> DataFrame:
    """Staged rates, written once for the steps that look them up."""
    staging.stg_exchange_rates(rates).write.parquet(path)
    return rates.sparkSession.read.parquet(path)


def _fact_over(changes: DataFrame, stg_rates: DataFrame, as_of) -> DataFrame:
    return marts.fact_orders(marts.orders_enriched(staging.stg_orders(changes, as_of), stg_rates))


def fact_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact as of the cut, then merge every later change in change-data mode."""
    w = Warehouse(spark, folder)
    root = _lake(spark)
    table = f"{root}/marts/fact_orders"
    old_changes, new_changes, old_rates = _before_cut(w)
    old_rates, new_rates = (_staged_rates(r, f"{root}/models/{name}") for r, name in
                            ((old_rates, "rates_before"), (w.fx_rates, "rates_now")))
    incremental.write_fact(_fact_over(old_changes, old_rates, CUT_AS_OF), table)
    incremental.apply_cdc_merge(spark, table, fresh_folder(spark, "fact-staging"), w.order_changes,
                                new_changes, old_rates, new_rates, CUT_AS_OF, w.as_of)
    mark = w.order_changes.agg(F.max("updated_at").alias("last_loaded_at")).select(
        F.lit("fact_orders").alias("table_name"), "last_loaded_at")
    incremental.upsert_watermarks(w.table("load_marks"), mark).write.mode("overwrite").parquet(
        f"{root}/control/etl_watermarks")
    return incremental.read_fact(spark, table)


def fact_incremental_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date-based incremental load: only orders dated after the fact's latest day."""
    w = Warehouse(spark, folder)
    old_changes, _, old_rates = _before_cut(w)
    existing = _fact_over(old_changes, staging.stg_exchange_rates(old_rates), CUT_AS_OF)
    return incremental.order_date_increment(existing, w.fact_orders)


def customer_value_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose dimension totals disagree with the date-based incremental fact."""
    w = Warehouse(spark, folder)
    return analytics.customer_value_reconciliation(
        w.dim_customers, fact_incremental_order_date(spark, folder))


def fact_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written partitioned by day and sorted by store and product, read back."""
    path = f"{_lake(spark)}/marts/fact_orders"
    incremental.write_fact(Warehouse(spark, folder).fact_orders, path)
    return incremental.read_fact(spark, path)


def watermark_read(spark: SparkSession, folder: str) -> DataFrame:
    """Order changes newer than the raw orders table's load watermark."""
    w = Warehouse(spark, folder)
    mark = incremental.watermark(w.table("load_marks"), "raw_orders")
    return incremental.newer_than(w.order_changes, mark)


def watermark_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load marks after upserting the marks of this load, rewritten in place."""
    w = Warehouse(spark, folder)
    orders_mark = w.order_changes.agg(F.max("updated_at").alias("m"))
    catalog_mark = w.catalog_files.agg(F.max("landed_at").alias("m"))
    new = (orders_mark.select(F.lit("raw_orders").alias("table_name"),
                              F.col("m").alias("last_loaded_at"))
           .unionByName(catalog_mark.select(F.lit("raw_supplier_catalog").alias("table_name"),
                                            F.col("m").alias("last_loaded_at")))
           .unionByName(catalog_mark.select(F.lit("catalog_files").alias("table_name"),
                                            F.col("m").alias("last_loaded_at"))))
    path = f"{_lake(spark)}/control/etl_watermarks"
    incremental.upsert_watermarks(w.table("load_marks"), new).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.LOAD_MARKS).parquet(path)


# -- gated build ---------------------------------------------------------------------------
MART_NAMES = ["dim_date", "dim_currency", "dim_store", "dim_products", "dim_customers"]


def build_marts(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of,
                threshold: float = quality.NULL_CUSTOMER_THRESHOLD):
    """Staging from raw tables, gates, then marts and the fact, then the data tests.

    Raises ``CriticalGatesFailed`` before writing any mart if a critical gate fails.
    Staged tables are written once below ``root``, since marts and tests read them many times.
    Returns (gate results, test report rows, the written marts).
    """
    def staged(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/staging/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/staging/{name}")

    stg_orders = staged("stg_orders", staging.stg_orders(raw["raw_orders"], as_of))
    gates = quality.run_gates(stg_orders, as_of, threshold)
    stg_rates = staged("stg_exchange_rates", staging.stg_exchange_rates(raw["raw_exchange_rates"]))
    stg_customers = staged("stg_customers", staging.stg_customers(raw["raw_customers"]))
    stg_products = staged("stg_products", staging.stg_products(raw["raw_orders"],
                                                               raw["raw_supplier_catalog"]))
    enriched = marts.orders_enriched(stg_orders, stg_rates)
    built = {
        "dim_date": marts.dim_date(spark),
        "dim_currency": marts.dim_currency(stg_rates),
        "dim_store": marts.dim_store(stg_orders),
        "dim_products": marts.dim_products(staging.stg_products_one_per_key(
            raw["raw_orders"], raw["raw_supplier_catalog"])),
        "dim_customers": marts.dim_customers(stg_customers, enriched, as_of),
    }
    written = {}
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{root}/marts/{name}")
        written[name] = spark.read.parquet(f"{root}/marts/{name}")
    fact_path = f"{root}/marts/fact_orders"
    incremental.write_fact(marts.fact_orders(enriched), fact_path)
    written["fact_orders"] = incremental.read_fact(spark, fact_path)
    models = {**written, "stg_orders": stg_orders, "stg_customers": stg_customers,
              "stg_exchange_rates": stg_rates, "stg_products": stg_products}
    report = datatests.test_suite(models).collect()
    return gates, report, written


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{root}/raw/{t}") for t in
            ["raw_orders", "raw_customers", "raw_exchange_rates", "raw_supplier_catalog"]}


def gated_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, reload raw tables, then the gated build; the fact as written."""
    w = Warehouse(spark, folder)
    root = _lake(spark)
    ingest.ingest_job(spark, _inputs(w), root, w.run_id, LOAD_DAY, w.now,
                      manifest_base=w.table("seen_files"))
    reload_raw_tables(spark, root)
    _, _, written = build_marts(spark, _raw_tables(spark, root), root, w.as_of)
    return written["fact_orders"]


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run end to end, recorded as one audit row (returned)."""
    w = Warehouse(spark, folder)
    root = _lake(spark)
    run_id = ingest.new_run_id()
    started = dt.datetime.now(dt.timezone.utc)
    status, passed, failed, counts = "SUCCESS", 0, 0, []
    try:
        result = ingest.ingest_job(spark, _inputs(w), root, run_id, LOAD_DAY, w.now,
                                   manifest_base=w.table("seen_files"), audit=False)
        counts = result.counts
        reload_raw_tables(spark, root)
        try:
            gates, _, _ = build_marts(spark, _raw_tables(spark, root), root, w.as_of)
        except quality.CriticalGatesFailed as stop:
            log.error("%s", stop)
            status, gates = "FAILED", stop.results
        passed = sum(g.status == "PASSED" for g in gates)
        failed = sum(g.status == "FAILED" for g in gates)
    except Exception:
        log.exception("The daily run %s failed", run_id)
        status = "FAILED"
    ended = dt.datetime.now(dt.timezone.utc)
    row = ingest.audit_row(spark, run_id, status, counts, started, ended,
                           checks_passed=passed, checks_failed=failed)
    ingest.run_audit_append(row, root)
    return spark.read.schema(schemas.RUN_AUDIT).parquet(ingest.audit_path(root)).select(
        "run_id", "status", "records_extracted", "records_validated", "records_quarantined",
        "records_loaded", "quality_checks_passed", "quality_checks_failed", "duration_seconds")


DASHBOARD = {
    "freshness": lambda m: analytics.freshness(m["fact_orders"]),
    "revenue_kpis": lambda m: analytics.revenue_kpis(m["fact_orders"]),
    "daily_revenue": lambda m: analytics.daily_revenue(m["fact_orders"]),
    "revenue_by_currency": lambda m: analytics.revenue_by_currency(m["fact_orders"]),
    "revenue_by_store": lambda m: analytics.revenue_by_store(m["fact_orders"]),
    "top_products": lambda m: analytics.top_products(m["fact_orders"], m["dim_products"]),
    "revenue_by_category": lambda m: analytics.revenue_by_category(m["fact_orders"],
                                                                   m["dim_products"]),
    "catalog_summary": lambda m: analytics.catalog_summary(m["dim_products"]),
    "customer_segments": lambda m: analytics.customer_segments(m["dim_customers"]),
    "top_customers": lambda m: analytics.top_customers(m["fact_orders"], m["dim_customers"]),
    "customers_by_country": lambda m: analytics.customers_by_country(m["fact_orders"],
                                                                     m["dim_customers"]),
    "customer_list": lambda m: analytics.customer_list(m["fact_orders"], m["dim_customers"]),
    "dedup_proof": lambda m: analytics.dedup_proof(m["raw_orders"], m["stg_orders"],
                                                   m["fact_orders"]),
    "layer_row_counts": lambda m: analytics.layer_row_counts(
        [(n, z, m[n]) for n, z in [("raw_orders", "staging"), ("stg_orders", "staging"),
                                   ("stg_customers", "staging"), ("stg_products", "staging"),
                                   ("stg_exchange_rates", "staging"), ("fact_orders", "marts"),
                                   ("dim_customers", "marts"), ("dim_products", "marts"),
                                   ("dim_date", "marts"), ("dim_currency", "marts")]]),
    "run_history": lambda m: analytics.run_history(m["fact_orders"]),
    "fx_coverage": lambda m: analytics.fx_coverage(m["stg_exchange_rates"]),
}


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the marts once, compute all sixteen dashboard results from them and
    store each under ``dashboard/<name>``; returns (result, rows, path) per result."""
    w = Warehouse(spark, folder)
    root = _lake(spark)
    marts_in = {"raw_orders": w.order_changes, **w.store(f"{root}/models", *TESTED_MODELS)}
    out = []
    for name, query in DASHBOARD.items():
        path = f"{root}/dashboard/{name}"
        query(marts_in).write.mode("overwrite").parquet(path)
        out.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(out, "result string, rows bigint, path string")
