"""The bronze lake and quarantine: immutable per-run folders of landed rows.

Layout: ``<root>/bronze/<source>/dt=<load day>/<run id>/`` holds one run's
valid rows (Parquet, or JSON lines as a fallback format), and
``<root>/quarantine/<source>/dt=<load day>/<run id>/`` its rejects as JSON
lines. Writing a run again replaces that run's folder only, so a retried or
replayed run is idempotent and other runs are untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from storefold import schemas
from storefold.functions.time import JSON_TIMESTAMP

# Source folder name -> (raw table name, declared raw schema).
SOURCES = {
    "orders": ("raw_orders", schemas.RAW_ORDERS),
    "customers": ("raw_customers", schemas.RAW_CUSTOMERS),
    "exchange_rates": ("raw_exchange_rates", schemas.RAW_EXCHANGE_RATES),
    "supplier_catalog": ("raw_supplier_catalog", schemas.RAW_SUPPLIER_CATALOG),
}

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("raw_record", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()), T.StructField("message", T.StringType())]))),
    T.StructField("contract", T.StringType()),
    T.StructField("pipeline_run_id", T.StringType()),
    T.StructField("quarantined_at", T.StringType()),
])


def run_folder(root: str, zone: str, source: str, load_day: dt.date | str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{source}/dt={load_day}/{run_id}"


def write_bronze(df: DataFrame, root: str, source: str, load_day: dt.date | str, run_id: str,
                 fmt: str = "parquet") -> str:
    """Write one run's valid rows of a source, replacing only that run's folder."""
    path = run_folder(root, "bronze", source, load_day, run_id)
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP).json(path)
    else:
        writer.parquet(path)
    return path


def write_quarantine(envelopes: DataFrame, root: str, source: str, load_day: dt.date | str,
                     run_id: str) -> str:
    """Write quarantine envelopes as JSON lines under the source and load day.

    Without envelopes nothing is written, unless an earlier attempt of the same run
    left some: those are overwritten with none.
    """
    path = run_folder(root, "quarantine", source, load_day, run_id)
    if envelopes.isEmpty() and not exists(envelopes.sparkSession, path):
        return path
    envelopes.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; what lies below is not listed."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_run(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
             ) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine envelopes as written; none if nothing was."""
    return (spark.read.schema(QUARANTINE_SCHEMA).json(path) if exists(spark, path)
            else spark.createDataFrame([], QUARANTINE_SCHEMA))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine envelopes read back, with the failing field names."""
    return read_envelopes(spark, path).select(
        "contract", "pipeline_run_id", "quarantined_at", "raw_record",
        F.transform("errors", lambda e: e["field"]).alias("error_fields"))


def _read_all(spark: SparkSession, base: str, schema: T.StructType, fmt: str) -> DataFrame | None:
    suffix = ".json" if fmt == "json" else ".parquet"
    reader = (spark.read.schema(schema).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", f"*{suffix}"))
    try:
        return reader.json(base) if fmt == "json" else reader.parquet(base)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def bronze_scan(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every bronze file of each known source, in either format, bound by name to the
    source's declared raw schema (absent columns are null). Unknown folders are skipped."""
    tables = {}
    for source, (table, schema) in SOURCES.items():
        base = f"{root.rstrip('/')}/bronze/{source}"
        df = spark.createDataFrame([], schema)
        for fmt in ("parquet", "json"):
            part = _read_all(spark, base, schema, fmt)
            if part is not None:
                df = df.unionByName(part)
        tables[table] = df
    return tables


def bronze_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of data files (Parquet or JSON lines, any depth) per source folder.

    Only file paths are read (no contents). Hidden and marker files are not
    data files.
    """
    base = f"{root.rstrip('/')}/bronze"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(base).select("path"))
    rel = F.substring_index(F.regexp_replace("path", r"^.*?/bronze/", ""), "/", 1)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    data = files.where(~name.startswith(".") & ~name.startswith("_")
                       & (name.endswith(".parquet") | name.endswith(".json")))
    return data.groupBy(rel.alias("source")).agg(F.count(F.lit(1)).alias("file_count"))
