"""Incremental maintenance of the order fact on plain Parquet.

Two modes:

* ``order_date`` – load only candidates dated after the latest day already in
  the fact, replacing those order ids. Cheap, but it misses late orders,
  updates that keep their day, deletes and repriced days.
* ``cdc`` – recompute exactly the orders whose fact row can have changed:
  orders with new change rows, orders on a currency-day whose rate is new or
  changed, and orders whose day has newly reached ``as_of``. Everything else
  is provably unchanged, so the merged fact equals a full rebuild.

The fact table is partitioned by order day. A merge rewrites only the day
partitions that hold affected orders (before or after the merge) and removes
days that become empty; the load watermark moves only after the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.functions.text import clean_code
from storefold.functions.time import as_date, utc_day
from storefold.operators import marts, staging

FACT_KEY = "order_id"
DAY = "order_date"


def order_date_increment(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace or add candidates dated strictly after the fact's latest order day."""
    latest = existing.agg(F.max(DAY).alias("m")).first()["m"]
    if latest is None:
        return candidates
    selected = candidates.where(F.col(DAY) > F.lit(latest))
    kept = existing.join(selected.select(FACT_KEY), FACT_KEY, "left_anti")
    return kept.unionByName(selected)


def changed_rate_days(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """(currency_code, rate_date) keys whose chosen rate is new, gone or different."""
    o = marts.rate_per_currency_day(old_rates).withColumnRenamed("__rate", "old_rate")
    n = marts.rate_per_currency_day(new_rates).withColumnRenamed("__rate", "new_rate")
    both = o.join(n, ["currency_code", "rate_date"], "full_outer")
    differs = ~F.col("old_rate").eqNullSafe(F.col("new_rate"))
    # A key present on one side only is a change even if its rate is null.
    one_sided = F.col("old_rate").isNull() != F.col("new_rate").isNull()
    return both.where(differs | one_sided).select("currency_code", "rate_date").distinct()


def affected_orders(all_changes: DataFrame, new_changes: DataFrame, old_rates: DataFrame,
                    new_rates: DataFrame, old_as_of: dt.date | str,
                    new_as_of: dt.date | str) -> DataFrame:
    """Order ids whose fact row may differ between the old and the new inputs.

    A superset is safe (recomputing an unchanged order gives the same row), so
    any version of an order on a changed rate day or newly due day marks it.
    """
    day = F.col("rate_date")
    due = (day > F.lit(as_date(old_as_of))) & (day <= F.lit(as_date(new_as_of)))
    repriced = changed_rate_days(old_rates, new_rates).withColumn("repriced", F.lit(True))
    stale = (all_changes.select(FACT_KEY, clean_code("currency_code").alias("currency_code"),
                                utc_day("order_date").alias("rate_date"))
             .join(repriced, ["currency_code", "rate_date"], "left")
             .where(F.col("repriced") | due).select(FACT_KEY))
    return new_changes.select(FACT_KEY).unionByName(stale).distinct()


def recompute_fact_rows(all_changes: DataFrame, new_rates: DataFrame, ids: DataFrame,
                        as_of: dt.date | str, latest_only: bool = False) -> DataFrame:
    """Full-rebuild fact rows, but only for the given order ids; ``new_rates`` are staged.

    With ``latest_only``, the changes hold just the latest version of each order.
    """
    subset = all_changes.join(ids, FACT_KEY, "left_semi")
    orders = (staging.current_orders if latest_only else staging.stg_orders)(subset, as_of)
    return marts.fact_orders(marts.orders_enriched(orders, new_rates))


def cdc_merge(existing: DataFrame, all_changes: DataFrame, new_changes: DataFrame,
              old_rates: DataFrame, new_rates: DataFrame, old_as_of, new_as_of) -> DataFrame:
    """The merged fact as a DataFrame: unaffected rows kept, affected orders recomputed."""
    ids = affected_orders(all_changes, new_changes, old_rates, new_rates, old_as_of, new_as_of)
    kept = existing.join(ids, FACT_KEY, "left_anti")
    return kept.unionByName(recompute_fact_rows(all_changes, new_rates, ids, new_as_of))


# -- the partitioned fact table ---------------------------------------------------------
def write_fact(fact: DataFrame, path: str, only_days_present: bool = False) -> None:
    """Write the fact partitioned by order day, rows sorted by store then product.

    Range partitioning on (day, store, product) spreads a heavy day over many
    tasks instead of sending a whole day to one, and sorts each file so that
    store and product filters skip row groups by their statistics. With
    ``only_days_present``, days without rows in ``fact`` stay as they are.
    """
    (fact.repartitionByRange(DAY, "store_key", "product_id")
     .sortWithinPartitions(DAY, "store_key", "product_id")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if only_days_present else "static")
     .partitionBy(DAY).parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_ORDERS).parquet(path).select(
        *schemas.FACT_ORDERS_COLUMNS)


def _remove_partition(spark: SparkSession, table_path: str, day: dt.date) -> None:
    """Delete one emptied day partition of a fact table written by ``write_fact``."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{DAY}={day.isoformat()}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        fs.delete(target, True)


def stage_merge(spark: SparkSession, table_path: str, work: str,
                all_changes: DataFrame, new_changes: DataFrame, old_rates: DataFrame,
                new_rates: DataFrame, old_as_of, new_as_of,
                replaced_days: DataFrame | None = None) -> None:
    """Write to ``work`` what the days with affected orders will hold after a merge.

    The fact table itself is only read. Rates come staged. ``replaced_days`` can be given if
    ``all_changes`` hold just the latest version of each order: the days of the versions that
    ``new_changes`` replace. The table is then not searched for them.
    """
    latest_only = replaced_days is not None
    existing = read_fact(spark, table_path)
    ids = rewritten(affected_orders(all_changes, new_changes, old_rates, new_rates, old_as_of,
                                     new_as_of), f"{work}/ids")
    fresh = rewritten(recompute_fact_rows(all_changes, new_rates, ids, new_as_of, latest_only),
                       f"{work}/fresh")
    old_days = replaced_days if latest_only else existing.join(ids, FACT_KEY, "left_semi").select(DAY)
    days = rewritten(old_days.unionByName(fresh.select(DAY)).distinct(), f"{work}/days")
    # Bounded by the calendar, not by the orders.
    day_list = [r[DAY] for r in days.collect()]
    in_days = existing.where(F.col(DAY).isin(day_list)) if day_list else existing.limit(0)
    rewritten(in_days.join(ids, FACT_KEY, "left_anti").unionByName(fresh), f"{work}/content")


def rewritten(df: DataFrame, path: str) -> DataFrame:
    """Write a table anew and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def swap_in(spark: SparkSession, table_path: str, work: str) -> list[dt.date]:
    """Replace the days of a staged merge in the fact table; returns those days.

    It reads the staged rows only, so it can be repeated if it was stopped.
    """
    staged = spark.read.schema(schemas.FACT_ORDERS).parquet(f"{work}/content")
    write_fact(staged, table_path, only_days_present=True)
    days = [row[DAY] for row in spark.read.schema(f"{DAY} date").parquet(f"{work}/days").collect()]
    remove_empty_days(spark, table_path, work, days)
    return days


def remove_empty_days(spark: SparkSession, table_path: str, work: str, days: list[dt.date]) -> None:
    """Remove those of a staged merge's days from a table that are left without orders."""
    filled = {row[DAY] for row in spark.read.schema(schemas.FACT_ORDERS).parquet(f"{work}/content")
              .select(DAY).distinct().collect()}
    for day in days:
        if day not in filled:
            _remove_partition(spark, table_path, day)


def apply_cdc_merge(spark: SparkSession, table_path: str, staging_path: str,
                    all_changes: DataFrame, new_changes: DataFrame, old_rates: DataFrame,
                    new_rates: DataFrame, old_as_of, new_as_of) -> list[dt.date]:
    """Merge into the partitioned fact at ``table_path``; returns the rewritten days.

    Only days holding affected orders are rewritten: their new content is
    first written to ``staging_path`` (the table is never read and overwritten
    in one job), then swapped in with dynamic partition overwrite. Days left
    without rows are removed.
    """
    work = staging_path.rstrip("/")
    stage_merge(spark, table_path, work, all_changes, new_changes, old_rates, new_rates,
                old_as_of, new_as_of)
    return swap_in(spark, table_path, work)


# -- watermarks ---------------------------------------------------------------------------
EPOCH_START = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def watermark(marks: DataFrame | None, table_name: str) -> dt.datetime:
    """Last load time of a table; the start of year 1 when the row or table is missing."""
    if marks is None:
        return EPOCH_START
    row = marks.where(F.col("table_name") == table_name).agg(
        F.max("last_loaded_at").alias("m")).first()
    return row["m"] if row and row["m"] is not None else EPOCH_START


def newer_than(changes: DataFrame, mark: dt.datetime) -> DataFrame:
    """Change rows with updated_at strictly after the mark (null updated_at excluded)."""
    return changes.where(F.col("updated_at") > F.lit(mark).cast("timestamp"))


def upsert_watermarks(marks: DataFrame, new_marks: DataFrame) -> DataFrame:
    """One row per table: the new mark where given (even if earlier), else the old row."""
    kept = marks.join(new_marks.select("table_name"), "table_name", "left_anti")
    return kept.unionByName(new_marks.select("table_name", "last_loaded_at"))
