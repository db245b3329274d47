"""Runnable jobs over a folder of landed tables that write to a lake.

Each function takes a session and the folder of landed tables, runs a job
into a fresh lake folder under the cluster's checkpoint root, and returns
what the job wrote, read back, as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import contracts
from storefold.plans import ingest
from storefold.plans.warehouse import DEFAULT_RUN_ID, SNAPSHOT_NOW, Warehouse
from storefold.session import fresh_folder
from storefold.sources import bronze

LOAD_DAY = SNAPSHOT_NOW.date()


def _inputs(w: Warehouse) -> dict[str, DataFrame]:
    return {"rate_payloads": w.table("rate_payloads"), "order_changes": w.order_changes,
            "customer_records": w.customer_records, "catalog_files": w.catalog_files}


def _lake(spark: SparkSession) -> str:
    return fresh_folder(spark, "lake")


def _bronze_rows(spark: SparkSession, root: str, source: str, run_id: str, fmt="parquet"):
    schema = bronze.SOURCES[source][1]
    path = bronze.run_folder(root, "bronze", source, LOAD_DAY, run_id)
    try:
        return bronze.read_run(spark, path, schema, fmt)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def orders_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order rows landed in bronze by one ingestion run, read back."""
    w, root = Warehouse(spark, folder), _lake(spark)
    ingest.orders_ingest_run(w.order_changes, root, w.run_id, LOAD_DAY, w.now)
    return _bronze_rows(spark, root, "orders", w.run_id)


def rates_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flattened rate rows landed in bronze by one ingestion run, read back."""
    w, root = Warehouse(spark, folder), _lake(spark)
    ingest.rates_ingest_run(w.table("rate_payloads"), root, w.run_id, LOAD_DAY, w.now)
    return _bronze_rows(spark, root, "exchange_rates", w.run_id)


def customers_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Valid referenced customer records landed in bronze by one run, read back."""
    w, root = Warehouse(spark, folder), _lake(spark)
    ingest.customers_ingest_run(w.order_changes, w.customer_records, root, w.run_id, LOAD_DAY,
                                w.now)
    return _bronze_rows(spark, root, "customers", w.run_id)


def catalog_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of not-yet-processed catalog files landed in bronze, read back."""
    w, root = Warehouse(spark, folder), _lake(spark)
    manifest = ingest.read_manifest(spark, root, w.table("seen_files"))
    ingest.catalog_ingest_run(w.catalog_files, manifest, root, w.run_id, LOAD_DAY, w.now)
    return _bronze_rows(spark, root, "supplier_catalog", w.run_id)


def _run_ingest_job(spark: SparkSession, folder: str, root: str, run_id: str = DEFAULT_RUN_ID):
    w = Warehouse(spark, folder, run_id=run_id)
    return w, ingest.ingest_job(spark, _inputs(w), root, run_id, LOAD_DAY, w.now,
                                manifest_base=w.table("seen_files"))


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per source of one daily ingestion run."""
    _, result = _run_ingest_job(spark, folder, _lake(spark))
    return ingest.counts_frame(spark, result.counts)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run-level totals of one ingestion run, from the rows it wrote."""
    _, result = _run_ingest_job(spark, folder, _lake(spark))
    c = ingest.counts_frame(spark, result.counts)
    duration = (result.ended - result.started).total_seconds()
    return c.agg(*[F.sum(k).cast("bigint").alias(f"records_{k}")
                   for k in ("extracted", "validated", "quarantined", "loaded")]).select(
        F.lit(result.run_id).alias("run_id"), F.lit(result.status).alias("status"),
        "records_extracted", "records_validated", "records_quarantined", "records_loaded",
        F.lit(duration).alias("duration_seconds"))


def run_audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table (existing run log plus this run's appended row)."""
    root = _lake(spark)
    w, _ = _run_ingest_job(spark, folder, root, run_id=ingest.new_run_id())
    appended = spark.read.schema(schemas.RUN_AUDIT).parquet(ingest.audit_path(root))
    return w.table("run_log").unionByName(appended)


def raw_table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four raw tables from all of bronze; row count per table."""
    root = _lake(spark)
    _run_ingest_job(spark, folder, root)
    return reload_raw_tables(spark, root)


def reload_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    counts = []
    for table, df in bronze.bronze_scan(spark, root).items():
        path = f"{root}/raw/{table}"
        df.write.mode("overwrite").parquet(path)
        counts.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def raw_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Two appends to the raw order table (before and after a cut); rows per append."""
    w, root = Warehouse(spark, folder), _lake(spark)
    cut = F.lit(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    early = F.col("updated_at").isNull() | (F.col("updated_at") < cut)
    table = f"{root}/raw/raw_orders"
    out = []
    for run_id, part in (("run-1", w.order_changes.where(early)),
                         ("run-2", w.order_changes.where(~early))):
        valid, _ = contracts.validate_split(part, contracts.orders_contract(w.now), run_id, w.now,
                                            ingest.ORDER_PASSTHROUGH)
        out.append((run_id, append_rows(valid.select(*ingest.ORDER_OUTPUT), table)))
    return spark.createDataFrame(out, "pipeline_run_id string, rows_appended bigint")


def append_rows(df: DataFrame, table_path: str) -> int:
    """Append a batch to a raw table; returns the rows appended (0 writes nothing)."""
    obs_count = df.count()
    if obs_count:
        df.write.mode("append").parquet(table_path)
    return obs_count


def bronze_parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order rows written to bronze Parquet for one run and read back."""
    return orders_ingest_run(spark, folder)


def bronze_jsonl_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Valid customer rows written to bronze as JSON lines (nulls kept) and read back."""
    w, root = Warehouse(spark, folder), _lake(spark)
    candidates = ingest.customer_candidates(w.order_changes, w.customer_records)
    valid, _ = contracts.validate_split(candidates, contracts.customers_contract(), w.run_id,
                                        w.now)
    bronze.write_bronze(valid.select(*ingest.CUSTOMER_OUTPUT), root, "customers", LOAD_DAY,
                        w.run_id, fmt="json")
    return _bronze_rows(spark, root, "customers", w.run_id, fmt="json")


def quarantine_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected order rows written as quarantine envelopes and read back."""
    w, root = Warehouse(spark, folder), _lake(spark)
    _, rejected = contracts.validate_split(w.order_changes, contracts.orders_contract(w.now),
                                           w.run_id, w.now)
    path = bronze.write_quarantine(rejected, root, "orders", LOAD_DAY, w.run_id)
    return bronze.read_quarantine(spark, path)


def quarantine_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined orders that pass once their currency code is cleaned, landed in bronze."""
    w, root = Warehouse(spark, folder), _lake(spark)
    ingest.orders_ingest_run(w.order_changes, root, w.run_id, LOAD_DAY, w.now)
    return ingest.redrive_orders(spark, root, LOAD_DAY, w.run_id, ingest.new_run_id(), w.now)


def _two_runs(spark: SparkSession, folder: str) -> str:
    root = _lake(spark)
    _run_ingest_job(spark, folder, root, run_id="run-1")
    _run_ingest_job(spark, folder, root, run_id="run-2")
    return root


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw table and run read from every bronze file, after two runs."""
    root = _two_runs(spark, folder)
    parts = [df.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "pipeline_run_id", "row_count")
             for t, df in bronze.bronze_scan(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data files per bronze source folder, after two runs."""
    return bronze.bronze_file_counts(spark, _two_runs(spark, folder))
