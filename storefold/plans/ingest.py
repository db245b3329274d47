"""Ingestion runs: read a source, check its contract, land bronze and quarantine.

One run handles one batch per source. Every input row is either landed or
quarantined, and the counts are taken while the rows are written.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.functions.text import clean_code
from storefold.functions.time import JSON_TIMESTAMP
from storefold.operators import contracts
from storefold.session import fresh_folder
from storefold.sources import bronze, catalog_csv
from storefold.sources.rate_payloads import fx_payload_flatten

log = logging.getLogger(__name__)

ORDER_PASSTHROUGH = ["product_name", "category", "subcategory", "updated_at", "cdc_operation"]
ORDER_OUTPUT = [f.name for f in schemas.ORDER_CHANGES.fields]


@dataclass
class SourceCounts:
    source: str
    extracted: int
    validated: int
    quarantined: int
    loaded: int


def new_run_id() -> str:
    return str(uuid.uuid4())


def land_batch(batch: DataFrame, contract: contracts.Contract, source: str, root: str,
               run_id: str, load_day: dt.date | str, now: dt.datetime,
               passthrough: list[str] | None = None, output_columns: list[str] | None = None,
               dry_run: bool = False, fmt: str = "parquet") -> SourceCounts:
    """Validate one batch and land both sides; returns the counts actually written.

    All rows are counted while the valid ones are written, so the counts are those
    of the write. A rerun of the same run id replaces both sides, also with nothing.
    """
    ok = F.size(contracts.error_fields(contract)) == 0
    seen = [F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("valid")]
    checked = contracts.with_defaults(batch, contract)
    if dry_run:
        counts = checked.agg(*seen).first().asDict()
    else:
        rows, landed = Observation(), Observation()
        valid, rejected = contracts.validate_split(checked.observe(rows, *seen), contract, run_id,
                                                   now, passthrough or [])
        if output_columns:
            valid = valid.select(*output_columns)
        bronze.write_bronze(valid.observe(landed, F.count(F.lit(1)).alias("loaded")), root, source,
                            load_day, run_id, fmt)
        counts = {**rows.get, **landed.get}
        _, rejected = contracts.validate_split(checked, contract, run_id, now)
        bronze.write_quarantine(rejected, root, source, load_day, run_id)
    total, valid_n = counts.get("n", 0), counts.get("valid", 0)
    return SourceCounts(source, total, valid_n, total - valid_n, counts.get("loaded", 0))


def orders_ingest_run(changes: DataFrame, root: str, run_id: str, load_day, now,
                      dry_run: bool = False) -> SourceCounts:
    """Order change feed: every row checked; valid rows keep every column, stamped with the run."""
    return land_batch(changes, contracts.orders_contract(now), "orders", root, run_id, load_day,
                      now, passthrough=ORDER_PASSTHROUGH, output_columns=ORDER_OUTPUT,
                      dry_run=dry_run)


def redrive_orders(spark: SparkSession, root: str, load_day: dt.date | str, run_id: str,
                   redrive_id: str, now: dt.datetime) -> DataFrame:
    """Check a run's quarantined orders again with cleaned currency codes; returns those that pass.

    They land in bronze under ``redrive_id``, and only then leave the quarantine. What
    stays there is first written beside it, so that repeating a redrive that was
    stopped (with the same id) loses and doubles nothing. A ``redrive_id`` belongs to
    one redrive; once that is through, repeating it returns its rows and changes nothing.
    """
    quarantine = bronze.run_folder(root, "quarantine", "orders", load_day, run_id)
    kept_path = bronze.run_folder(root, "control", "redrive", load_day, f"{run_id}-{redrive_id}")
    bronze_path = bronze.run_folder(root, "bronze", "orders", load_day, redrive_id)
    done_path = f"{kept_path}-written"
    if not bronze.exists(spark, done_path):
        rows = bronze.read_envelopes(spark, quarantine)
        record = F.from_json("raw_record", schemas.ORDER_CHANGES, {"timestampFormat": JSON_TIMESTAMP})
        restored = (rows.select(F.struct(*rows.columns).alias("envelope"), record.alias("record"))
                    .select("envelope", "record.*").withColumn("currency_code", clean_code("currency_code"))
                    .withColumn("passes", F.size(contracts.error_fields(contracts.orders_contract(now))) == 0))
        recovered = contracts.lineage_stamp(restored.where("passes"), redrive_id)
        bronze.write_bronze(recovered.select(*ORDER_OUTPUT), root, "orders", load_day, redrive_id)
        restored.where("not passes").select("envelope.*").write.mode("overwrite").parquet(kept_path)
        spark.range(1).write.mode("overwrite").parquet(done_path)
    bronze.write_quarantine(spark.read.schema(bronze.QUARANTINE_SCHEMA).parquet(kept_path), root,
                            "orders", load_day, run_id)
    return bronze.read_run(spark, bronze_path, schemas.ORDER_CHANGES)


RATE_OUTPUT = ["currency_code", "rate_to_usd", "base_currency", "rate_date", "fetched_at",
               "pipeline_run_id"]


def rates_ingest_run(payloads: DataFrame, root: str, run_id: str, load_day, now,
                     dry_run: bool = False) -> SourceCounts:
    """Rate payloads flattened to one row per currency, checked and landed.

    Unparseable payloads yield no rows and do not fail the run.
    """
    flat = fx_payload_flatten(payloads, run_id).drop("payload_id")
    counts = land_batch(flat, contracts.exchange_rates_contract(), "exchange_rates", root,
                        run_id, load_day, now, output_columns=RATE_OUTPUT, dry_run=dry_run)
    counts.source = "rates"
    return counts


def customer_candidates(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Customer records referenced by the order feed (all versions and repeats kept)."""
    keys = contracts.customer_keys_from_orders(changes)
    return records.join(keys, "customer_id", "left_semi")


CUSTOMER_OUTPUT = [f.name for f in schemas.CUSTOMER_RECORDS.fields]


def customers_ingest_run(changes: DataFrame, records: DataFrame, root: str, run_id: str,
                         load_day, now, dry_run: bool = False) -> SourceCounts:
    return land_batch(customer_candidates(changes, records), contracts.customers_contract(),
                      "customers", root, run_id, load_day, now,
                      output_columns=CUSTOMER_OUTPUT, dry_run=dry_run)


CATALOG_OUTPUT = [f.name for f in schemas.RAW_SUPPLIER_CATALOG.fields]


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/control/processed_files"


def read_manifest(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """Processed catalog file names: an optional base manifest plus names this lake recorded.

    ``pipeline_run_id`` is the run that read a file, if known.
    """
    recorded = read_or_empty(spark, manifest_path(root), schemas.FILE_MANIFEST)
    return recorded if base is None else recorded.unionByName(
        base.select("file_name", "processed_at"), allowMissingColumns=True)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def parsed_path(root: str, load_day, run_id: str) -> str:
    return f"{root.rstrip('/')}/landed/supplier_catalog/dt={load_day}/{run_id}"


def read_new_files(catalog_files: DataFrame, root: str, now: dt.datetime,
                   base: DataFrame | None = None) -> DataFrame:
    """Parsed rows of files that no manifest names yet; their names are then recorded.

    The rows are written before the names, so a crash in between repeats the files
    rather than losing them.
    """
    spark = catalog_files.sparkSession
    manifest = read_manifest(spark, root, base)
    path = f"{root.rstrip('/')}/landed/catalog_rows/{uuid.uuid4().hex}"
    catalog_csv.incremental_file_ingest(catalog_files, manifest).write.parquet(path)
    names = catalog_csv.unseen_landings(catalog_files, manifest).select(
        "file_name", F.lit(now).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("string").alias("pipeline_run_id"))
    names.write.mode("append").parquet(manifest_path(root))
    return spark.read.parquet(path)


def header_report_path(root: str, load_day, run_id: str) -> str:
    return f"{root.rstrip('/')}/control/missing_columns/dt={load_day}/{run_id}"


def catalog_ingest_run(catalog_files: DataFrame, manifest: DataFrame, root: str, run_id: str,
                       load_day, now, dry_run: bool = False,
                       keep_parsed: bool = False) -> SourceCounts:
    """New catalog files only: parse by header, check, land, then record them as processed.

    A run that is repeated after more files have landed reads its own files again
    with them, because it replaces all it had landed; it fails if one of them is
    missing from ``catalog_files``. Without new files, everything stays as it is.

    Columns that a file's header lacks are reported per file under
    ``control/missing_columns``. The manifest is appended only after both writes succeeded, so a crash
    leaves the files unrecorded and the next run reads them again. With
    ``keep_parsed`` the parsed text rows (with landing time) are also kept
    under ``landed/supplier_catalog`` for audit and replay.
    """
    own = F.col("pipeline_run_id").eqNullSafe(F.lit(run_id))
    before = manifest.where(own).select("file_name").distinct()
    # Stored rather than cached: a cached table keeps a partition, and so a Python task in
    # each of the steps below, for every shuffle partition, however few files there are.
    spark = catalog_files.sparkSession
    unseen = catalog_csv.unseen_landings(catalog_files, manifest.where(~own))
    store = fresh_folder(spark, "new-catalogs")
    unseen.write.parquet(store)
    landings = spark.read.schema(unseen.schema).parquet(store)
    new = landings.join(before, "file_name", "left_anti")
    if new.isEmpty():
        return SourceCounts("supplier_catalog", 0, 0, 0, 0)
    gone = before.join(landings, "file_name", "left_anti").first()
    if gone:
        raise ValueError(f"Run {run_id} has read {gone['file_name']}, which has not been given again")
    if not dry_run:
        catalog_csv.missing_columns(landings).write.mode("overwrite").json(
            header_report_path(root, load_day, run_id))
    parsed = catalog_csv.parse_catalog_files(landings)
    if keep_parsed and not dry_run:
        parsed = parsed.drop("line_number")
        parsed.write.mode("overwrite").parquet(parsed_path(root, load_day, run_id))
        parsed = spark.read.schema(parsed.schema).parquet(parsed_path(root, load_day, run_id))
    rows = parsed.select(*catalog_csv.EXPECTED_COLUMNS, "source_file")
    counts = land_batch(rows, contracts.supplier_catalog_contract(), "supplier_catalog", root,
                        run_id, load_day, now, output_columns=CATALOG_OUTPUT,
                        dry_run=dry_run)
    if not dry_run:
        new.select("file_name", F.lit(now).cast("timestamp").alias("processed_at"),
                   F.lit(run_id).alias("pipeline_run_id")) \
            .write.mode("append").parquet(manifest_path(root))
    return counts


def audit_path(root: str) -> str:
    return f"{root.rstrip('/')}/control/pipeline_runs"


def audit_row(spark: SparkSession, run_id: str, status: str, counts: list[SourceCounts],
              started: dt.datetime, ended: dt.datetime, dag_id: str = "retail_daily",
              checks_passed: int | None = None, checks_failed: int | None = None) -> DataFrame:
    tot = {k: sum(getattr(c, k) for c in counts)
           for k in ("extracted", "validated", "quarantined", "loaded")}
    row = (run_id, dag_id, started, ended, status, tot["extracted"], tot["validated"],
           tot["quarantined"], tot["loaded"], checks_passed, checks_failed,
           (ended - started).total_seconds())
    return spark.createDataFrame([row], schemas.RUN_AUDIT)


def run_audit_append(row: DataFrame, root: str) -> bool:
    """Append one run row to the audit table; a failed append is reported, not raised."""
    try:
        row.write.mode("append").parquet(audit_path(root))
        return True
    except Exception:
        log.exception("The audit row of a run could not be written to %s", audit_path(root))
        return False


@dataclass
class IngestResult:
    run_id: str
    status: str
    counts: list[SourceCounts]
    started: dt.datetime
    ended: dt.datetime


def ingest_job(spark: SparkSession, inputs: dict[str, DataFrame], root: str, run_id: str,
               load_day, now, dry_run: bool = False, manifest_base: DataFrame | None = None,
               audit: bool = True) -> IngestResult:
    """Daily ingestion over rates, orders, customers and the catalog, in that order.

    ``inputs`` holds ``rate_payloads``, ``order_changes``, ``customer_records`` and
    ``catalog_files``. Customers land if an order names them; ``customer_keys``, if
    given, holds the ids to go by instead. Any failure other than an unparseable payload fails the
    run; the audit row is appended either way.
    """
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    counts: list[SourceCounts] = []
    status = "SUCCESS"
    try:
        counts.append(rates_ingest_run(inputs["rate_payloads"], root, run_id, load_day, now,
                                       dry_run))
        counts.append(orders_ingest_run(inputs["order_changes"], root, run_id, load_day, now,
                                        dry_run))
        counts.append(customers_ingest_run(inputs.get("customer_keys", inputs["order_changes"]),
                                           inputs["customer_records"], root, run_id, load_day, now,
                                           dry_run))
        manifest = read_manifest(spark, root, manifest_base)
        counts.append(catalog_ingest_run(inputs["catalog_files"], manifest, root, run_id,
                                         load_day, now, dry_run))
    except Exception:
        status = "FAILED"
        raise
    finally:
        ended = started + dt.timedelta(seconds=time.monotonic() - t0)
        if audit and not dry_run:
            run_audit_append(audit_row(spark, run_id, status, counts, started, ended), root)
    return IngestResult(run_id, status, counts, started, ended)


def counts_frame(spark: SparkSession, counts: list[SourceCounts]) -> DataFrame:
    rows = [(c.source, c.extracted, c.validated, c.quarantined, c.loaded) for c in counts]
    return spark.createDataFrame(
        rows, "source string, extracted bigint, validated bigint, quarantined bigint, "
              "loaded bigint")
