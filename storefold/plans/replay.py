"""Backfill of the order fact by replaying past loading runs in calendar batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.functions.time import as_date, utc_day
from storefold.operators import incremental, staging
from storefold.plans.ingest import read_or_empty
from storefold.plans.warehouse import Warehouse
from storefold.session import fresh_folder

PROGRESS = "batch int, step string"
STAGED, MERGED = "staged", "merged"
STAGED_RATES = ("currency_code string, rate_to_usd double, base_currency string, rate_date date, "
                "fetched_at timestamp, pipeline_run_id string")


def run_batches(changes: DataFrame, rates: DataFrame, runs: DataFrame, period: str,
                as_of: dt.date) -> tuple[DataFrame, list[dt.date]]:
    """(pipeline_run_id, batch) of every run, and the business day on which each batch ends.

    Batches number the UTC days, weeks or months in which runs started. Runs that the
    log lacks join the last one, which ends on ``as_of``.
    """
    ids = changes.select("pipeline_run_id").unionByName(rates.select("pipeline_run_id")).distinct()
    started = ids.join(runs.select(F.col("run_id").alias("pipeline_run_id"),
                                   utc_day("start_time").alias("day")), "pipeline_run_id", "left")
    start = F.col("day") if period == "day" else F.trunc("day", period)
    started = started.withColumn("begins", start)
    # One row per period.
    found = started.where("begins is not null").groupBy("begins").agg(F.max("day").alias("ends")).collect()
    found = sorted((r["begins"], r["ends"]) for r in found)
    ends = [end for _, end in found[:-1]] + [as_of]
    number = F.lit(len(ends) - 1)
    if found:
        numbers = F.create_map(*[F.lit(x) for i, (begins, _) in enumerate(found) for x in (begins, i)])
        number = F.coalesce(F.try_element_at(numbers, F.col("begins")), number)
    return started.select("pipeline_run_id", number.cast("int").alias("batch")), ends


def replay_fact(spark: SparkSession, root: str, changes: DataFrame, rates: DataFrame,
                runs: DataFrame, as_of: dt.date | str, period: str = "month") -> DataFrame:
    """Build the fact below ``root`` by one change-data merge per batch of runs.

    After each batch the fact equals a full build over the rows received by then. A
    stopped replay, started again with the same ``root``, goes on after the last batch
    that was merged; ``period`` (day, week or month) never changes the result.
    """
    table, progress = f"{root}/marts/fact_orders", f"{root}/control/replay"
    batches, ends = run_batches(changes, rates, runs, period, as_date(as_of))
    done = {(r["batch"], r["step"]) for r in read_or_empty(spark, progress, PROGRESS).collect()}

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(batches), "pipeline_run_id").select(*rows.columns, "batch")

    def note(batch: int, step: str) -> None:
        spark.range(1, numPartitions=1).select(F.lit(batch).alias("batch"), F.lit(step).alias("step")) \
            .write.mode("append").parquet(progress)

    if (-1, MERGED) not in done:
        # Sorted, so that each merge reads only the pages with its batch and days.
        staging.order_versions(numbered(changes)).sortWithinPartitions("batch", "day") \
            .write.mode("overwrite").parquet(f"{root}/received/changes")
        numbered(rates).write.mode("overwrite").parquet(f"{root}/received/rates")
        incremental.write_fact(spark.createDataFrame([], schemas.FACT_ORDERS), table)
        staging.stg_exchange_rates(rates.limit(0)).write.mode("overwrite").parquet(
            f"{root}/staging/rates-0")
        note(-1, MERGED)
    versions = spark.read.schema(f"{_ddl(changes)}, batch int, day date, until int, day_before date") \
        .parquet(f"{root}/received/changes")
    priced = spark.read.schema(f"{_ddl(rates)}, batch int").parquet(f"{root}/received/rates")
    # Bounded by the calendar: the days for which each batch brings rates.
    rate_days = {r["batch"]: r["days"] for r in priced.groupBy("batch").agg(
        F.collect_set(staging.iso_day("rate_date")).alias("days")).collect()}

    def rates_of(batch: int) -> DataFrame:
        return spark.read.schema(STAGED_RATES).parquet(f"{root}/staging/rates-{batch + 1}")

    for batch, end in enumerate(ends):
        if (batch, MERGED) in done:
            continue
        work = f"{root}/staging/batch-{batch}"
        if (batch, STAGED) not in done:
            staging.stg_exchange_rates(priced.where(F.col("batch") <= batch).drop("batch")) \
                .write.mode("overwrite").parquet(f"{root}/staging/rates-{batch + 1}")
            last_end = ends[batch - 1] if batch else end
            # What is new, and older versions that still hold on days with new rates or newly due.
            day, arrived = F.col("day"), F.col("batch")
            holds = (arrived < batch) & (F.col("until").isNull() | (F.col("until") > batch))
            touched = day.isin(rate_days.get(batch, [])) | ((day > F.lit(last_end)) & (day <= F.lit(end)))
            current = incremental.rewritten(
                versions.where((arrived == batch) | (holds & touched)), f"{work}/versions")
            new = current.where(arrived == batch)
            incremental.stage_merge(
                spark, table, work, current, new, rates_of(batch - 1), rates_of(batch), last_end, end,
                new.select(F.col("day_before").alias(incremental.DAY)).dropna())
            note(batch, STAGED)
        incremental.swap_in(spark, table, work)
        note(batch, MERGED)
    return incremental.read_fact(spark, table)


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def fact_run_replay_batched(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after replaying all loading runs month by month."""
    w = Warehouse(spark, folder)
    return replay_fact(spark, fresh_folder(spark, "lake"), w.order_changes, w.fx_rates,
                       w.table("run_log"), w.as_of)
