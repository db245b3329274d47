"""The daily job over a lasting lake.

Each business day takes in what has arrived, checks it, and brings the star schema up
to date. The lake remembers what it has received, so a day works on its own arrivals:
the fact is merged, not rebuilt, and only the order days that changed are rewritten.

A day can be repeated. One that went through is left alone; one that failed starts
again and replaces what it had landed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.functions.money import money_sum, rev
from storefold.functions.time import as_date, utc_day
from storefold.operators import contracts, datatests, incremental, marts, quality, staging
from storefold.plans import ingest
from storefold.plans.warehouse import Warehouse
from storefold.session import fresh_folder
from storefold.sources import bronze

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Limits:
    """Share of orders without a customer, and number of rejected orders, that a day may have."""
    null_customer_rate: float
    quarantined_orders: int


ENVIRONMENTS = {"dev": Limits(0.05, 10), "test": Limits(0.10, 5), "prod": Limits(0.01, 50)}

SUCCESS, FAILED = "SUCCESS", "FAILED"
DAY_REPORT = ("business_day date, run_id string, status string, orders_received long, "
              "orders_quarantined long, quarantine_alert boolean, fact_orders long, fact_revenue double")


def _read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every file below a folder, whatever its depth; none if there is no folder."""
    if not bronze.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def day_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per business day that has run, with its latest outcome."""
    return _read_all(spark, f"{root}/control/days", DAY_REPORT)


# -- undone runs ----------------------------------------------------------------------------
def _undone_path(root: str) -> str:
    return f"{root}/control/undone_runs"


def without_undone(rows: DataFrame, root: str) -> DataFrame:
    """Leave out the rows of runs that have been undone."""
    undone = ingest.read_or_empty(rows.sparkSession, _undone_path(root), "pipeline_run_id string")
    # A run can hold nearly all rows, so they are not dealt out by run; undone runs are few.
    return rows.join(F.broadcast(undone.distinct()), "pipeline_run_id", "left_anti").select(*rows.columns)


def undo_run(spark: SparkSession, root: str, changes: DataFrame, rates: DataFrame, run_id: str,
             as_of: dt.date | str) -> DataFrame:
    """Bring the fact below ``root`` to what it would be had a loading run never landed anything.

    ``changes`` and ``rates`` hold all rows received, with their runs; they are only
    read. Later builds leave the run out through ``without_undone``. Only order days
    with an affected order are rewritten. A run that is unknown or already undone
    changes nothing. Returns the fact.
    """
    started = dt.datetime.now(dt.timezone.utc)
    fact = f"{root}/marts/fact_orders"
    changes, rates = without_undone(changes, root), without_undone(rates, root)
    faulty = F.col("pipeline_run_id") == F.lit(run_id)
    n_rows = changes.where(faulty).count() + rates.where(faulty).count()
    if n_rows:
        _merge_changes(spark, root, changes.where(~faulty | faulty.isNull()), changes.where(faulty), rates,
                       rates.where(~faulty | faulty.isNull()), as_of, as_of)
        spark.createDataFrame([(run_id,)], "pipeline_run_id string").write.mode("append").parquet(
            _undone_path(root))
        undone = ingest.SourceCounts("undone", n_rows, 0, 0, 0)
        ingest.run_audit_append(ingest.audit_row(
            spark, f"undo-{run_id}", SUCCESS, [undone], started, dt.datetime.now(dt.timezone.utc),
            dag_id="run_rollback"), root)
    return incremental.read_fact(spark, fact)


def _merge_changes(spark: SparkSession, root: str, changes: DataFrame, changed: DataFrame,
                   old_rates: DataFrame, rates: DataFrame, old_as_of, as_of) -> None:
    """Recompute the orders in ``changed`` and those whose rate differs between the two sets."""
    work = fresh_folder(spark, "fact-merge")
    staged = []
    for name, raw in (("old", old_rates), ("new", rates)):
        staging.stg_exchange_rates(raw).write.parquet(f"{work}/{name}-rates")
        staged.append(spark.read.parquet(f"{work}/{name}-rates"))
    incremental.apply_cdc_merge(spark, f"{root}/marts/fact_orders", f"{work}/days", changes, changed,
                                *staged, old_as_of, as_of)


# -- one business day --------------------------------------------------------------------------
def _customers_to_land(spark: SparkSession, root: str, day: dt.date,
                       arrivals: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(records, keys): customer records that an order names by now and that have not landed.

    Records may arrive before the first order of their customer, so all are kept.
    """
    kept, keys = f"{root}/landed/customer_records", f"{root}/landed/customer_keys"
    arrivals["customer_records"].write.mode("overwrite").parquet(f"{kept}/dt={day}")
    contracts.customer_keys_from_orders(arrivals["order_changes"]).write.mode("overwrite").parquet(
        f"{keys}/dt={day}")
    today = F.col("dt") == F.lit(day)
    records = spark.read.schema(f"{_ddl(schemas.CUSTOMER_RECORDS)}, dt date").parquet(kept)
    named = spark.read.schema("customer_id long, dt date").parquet(keys).where(F.col("dt") <= F.lit(day))
    first_named = named.groupBy("customer_id").agg(F.min("dt").alias("first_named"))
    late = F.greatest("first_named", "dt") == F.lit(day)
    due = records.where(F.col("dt") <= F.lit(day)).join(first_named, "customer_id").where(late)
    return due.select(*schemas.CUSTOMER_RECORDS.names), named.select("customer_id")


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _gates(received: DataFrame, day: dt.date, limits: Limits) -> list[quality.GateResult]:
    """Gates over the day's current orders; only orders with a version of that day are staged."""
    ids = received.where(utc_day("order_date") == F.lit(day)).select("order_id").distinct()
    current = staging.stg_orders(received.join(ids, "order_id", "left_semi"), day)
    return quality.run_gates(current, day, limits.null_customer_rate)


def _build(spark: SparkSession, root: str, raw: Mapping[str, DataFrame], day: dt.date,
           merged: DataFrame) -> DataFrame:
    """Bring fact and dimensions up to date and test them; returns the test report.

    ``merged`` are the reports of the days whose rows the fact already holds.
    """
    orders, rates = raw["raw_orders"], raw["raw_exchange_rates"]
    last = merged.agg(F.max("business_day")).first()[0]
    fact_path = f"{root}/marts/fact_orders"
    if last is None:
        incremental.write_fact(marts.fact_orders(marts.orders_enriched(
            staging.stg_orders(orders, day), staging.stg_exchange_rates(rates))), fact_path)
    else:
        # One row per business day.
        known = F.broadcast(merged.select(F.col("run_id").alias("pipeline_run_id")))
        new = orders.join(known, "pipeline_run_id", "left_anti").select(*orders.columns)
        _merge_changes(spark, root, orders, new, rates.join(known, "pipeline_run_id", "left_semi"),
                       rates, last, day)
    fact = incremental.read_fact(spark, fact_path)
    customers = staging.stg_customers(raw["raw_customers"])
    built = {
        "stg_exchange_rates": staging.stg_exchange_rates(rates),
        "dim_date": marts.dim_date(spark),
        "dim_store": marts.dim_store(fact),
        "dim_products": marts.dim_products(staging.stg_products_one_per_key(
            orders, raw["raw_supplier_catalog"])),
        "dim_customers": marts.dim_customers(customers, fact, day),
    }
    models = {"fact_orders": fact}
    for name, model in built.items():
        path = f"{root}/marts/{name}"
        model.write.mode("overwrite").parquet(path)
        models[name] = spark.read.parquet(path)
    marts.dim_currency(models["stg_exchange_rates"]).write.mode("overwrite").parquet(
        f"{root}/marts/dim_currency")
    # The fact has the staged orders' tested columns, and the dimensions the staged keys.
    models |= {"dim_currency": spark.read.parquet(f"{root}/marts/dim_currency"), "stg_orders": fact,
               "stg_customers": models["dim_customers"], "stg_products": models["dim_products"]}
    report = datatests.test_suite(models)
    report.write.mode("overwrite").parquet(f"{root}/control/data_tests/dt={day}")
    return spark.read.parquet(f"{root}/control/data_tests/dt={day}")


def run_day(spark: SparkSession, root: str, arrivals: Mapping[str, DataFrame],
            business_day: dt.date | str, environment: str = "prod",
            manifest_base: DataFrame | None = None) -> DataFrame:
    """Run one business day over the lake at ``root``; returns its row of ``day_reports``.

    ``arrivals`` holds what has come in since the day before: ``order_changes``,
    ``customer_records``, ``rate_payloads`` and ``catalog_files``. A critical gate that
    fails leaves the marts as they were; what the day received has then landed, and
    the next day takes it in. An error while data lands is raised, and the day must
    be repeated before a later one runs. Every attempt adds a row to the run audit.
    """
    day, limits = as_date(business_day), ENVIRONMENTS[environment]
    run_id, started = f"daily-{day}", dt.datetime.now(dt.timezone.utc)
    reports = day_reports(spark, root)
    done = reports.where((F.col("business_day") == F.lit(day)) & (F.col("status") == SUCCESS))
    if not done.isEmpty():
        return done
    unfinished = reports.where((F.col("business_day") < F.lit(day)) & F.col("orders_received").isNull()).first()
    if unfinished:
        raise RuntimeError(f"{unfinished['business_day']} has not landed its data; repeat it first")
    merged = spark.createDataFrame(reports.where(F.col("status") == SUCCESS).collect(), DAY_REPORT)
    now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    status, counts, orders, passed, failed = FAILED, [], None, None, None
    try:
        records, keys = _customers_to_land(spark, root, day, arrivals)
        result = ingest.ingest_job(spark, {**arrivals, "customer_records": records, "customer_keys": keys},
                                   root, run_id, day, now, manifest_base=manifest_base, audit=False)
        counts = result.counts
        orders = next(c for c in counts if c.source == "orders")
        raw = {name: without_undone(rows, root) for name, rows in bronze.bronze_scan(spark, root).items()}
        try:
            gates = _gates(raw["raw_orders"], day, limits)
            _build(spark, root, raw, day, merged)
            status = SUCCESS
        except quality.CriticalGatesFailed as stop:
            log.error("%s", stop)
            gates = stop.results
        passed = sum(g.status == "PASSED" for g in gates)
        failed = len(gates) - passed
    finally:
        fact = (incremental.read_fact(spark, f"{root}/marts/fact_orders")
                if bronze.exists(spark, f"{root}/marts/fact_orders")
                else spark.createDataFrame([], schemas.FACT_ORDERS))
        report = fact.agg(F.count("*").alias("fact_orders"), money_sum(rev()).alias("fact_revenue")).select(
            F.lit(day).alias("business_day"), F.lit(run_id).alias("run_id"), F.lit(status).alias("status"),
            F.lit(orders and orders.extracted).cast("long").alias("orders_received"),
            F.lit(orders and orders.quarantined).cast("long").alias("orders_quarantined"),
            F.lit(orders and orders.quarantined > limits.quarantined_orders).cast("boolean")
            .alias("quarantine_alert"), "fact_orders", "fact_revenue")
        report.write.mode("overwrite").parquet(f"{root}/control/days/{day}")
        ingest.run_audit_append(ingest.audit_row(
            spark, run_id, status, counts, started, dt.datetime.now(dt.timezone.utc),
            checks_passed=passed, checks_failed=failed), root)
    return spark.read.schema(DAY_REPORT).parquet(f"{root}/control/days/{day}")


# -- jobs over landed tables ---------------------------------------------------------------------
def arrivals_by_day(w: Warehouse, last_day: dt.date) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The landed tables in two parts: all that came before, and what arrived on ``last_day``.

    Orders and customers arrive when their loading run starts.
    """
    # The runs of one day.
    runs = F.broadcast(w.table("run_log").where(utc_day("start_time") == F.lit(last_day)).select(
        F.col("run_id").alias("pipeline_run_id")))
    before, after = {}, {}
    for name in ("order_changes", "customer_records"):
        rows = w.table(name)
        before[name] = rows.join(runs, "pipeline_run_id", "left_anti").select(*rows.columns)
        after[name] = rows.join(runs, "pipeline_run_id", "left_semi").select(*rows.columns)
    for name, time in (("rate_payloads", "received_at"), ("catalog_files", "landed_at")):
        today = F.coalesce(utc_day(time) == F.lit(last_day), F.lit(False))
        before[name], after[name] = w.table(name).where(~today), w.table(name).where(today)
    return before, after


def consecutive_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The last two business days, run one after the other over a new lake."""
    w, root = Warehouse(spark, folder), fresh_folder(spark, "lake")
    days = (w.as_of - dt.timedelta(days=1), w.as_of)
    reports = [run_day(spark, root, arrivals, day, manifest_base=w.table("seen_files"))
               for day, arrivals in zip(days, arrivals_by_day(w, w.as_of))]
    return reports[0].union(reports[1]).drop("run_id")


def run_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after undoing the latest successful loading run."""
    w, root = Warehouse(spark, folder), fresh_folder(spark, "lake")
    incremental.write_fact(w.fact_orders, f"{root}/marts/fact_orders")
    latest = (w.table("run_log").where(F.col("status") == SUCCESS)
              .orderBy(F.desc("start_time"), F.desc("run_id")).first())
    return undo_run(spark, root, w.order_changes, w.fx_rates, latest["run_id"] if latest else "", w.as_of)
