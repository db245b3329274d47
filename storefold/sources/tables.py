"""Read the landed input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas

TABLE_SCHEMAS = {
    "order_changes": schemas.ORDER_CHANGES,
    "customer_records": schemas.CUSTOMER_RECORDS,
    "fx_rates": schemas.FX_RATES,
    "rate_payloads": schemas.RATE_PAYLOADS,
    "catalog_files": schemas.CATALOG_FILES,
    "seen_files": schemas.SEEN_FILES,
    "country_regions": schemas.COUNTRY_REGIONS,
    "run_log": schemas.RUN_LOG,
    "load_marks": schemas.LOAD_MARKS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` bound by column name to its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def cdc_feed_scan(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The landed order change feed with its 14 declared columns.

    With ``run_id`` every record is stamped with the current run instead of
    the run that landed it.
    """
    feed = read_table(spark, folder, "order_changes")
    if run_id is None:
        return feed
    return feed.withColumn("pipeline_run_id", F.lit(run_id))
