"""Declared schemas of the raw inputs and the star schema.

Inputs are read with these schemas so a file is bound to columns by name and
types never depend on inference.
"""

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(), "BOOLEAN": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``"name TYPE, name TYPE, ..."`` with the simple types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ORDER_CHANGES = _struct(
    "order_id BIGINT, customer_id BIGINT, product_id BIGINT, product_name STRING, "
    "category STRING, subcategory STRING, quantity BIGINT, unit_price_local DOUBLE, "
    "currency_code STRING, store_key STRING, order_date TIMESTAMP, updated_at TIMESTAMP, "
    "cdc_operation STRING, pipeline_run_id STRING")

CUSTOMER_RECORDS = _struct(
    "customer_id BIGINT, name STRING, email STRING, city STRING, country STRING, "
    "signup_date STRING, customer_segment STRING, pipeline_run_id STRING")

FX_RATES = _struct(
    "currency_code STRING, rate_to_usd DOUBLE, base_currency STRING, rate_date STRING, "
    "fetched_at STRING, pipeline_run_id STRING")

RATE_PAYLOADS = _struct("payload_id BIGINT, received_at TIMESTAMP, body STRING")

CATALOG_FILES = _struct("file_name STRING, landed_at TIMESTAMP, content STRING")

SEEN_FILES = _struct("file_name STRING, processed_at TIMESTAMP")
# Files that this lake has processed, each with the run that did.
FILE_MANIFEST = _struct("file_name STRING, processed_at TIMESTAMP, pipeline_run_id STRING")

COUNTRY_REGIONS = _struct("country_code STRING, country_name STRING, region STRING")

RUN_LOG = _struct(
    "run_id STRING, dag_id STRING, start_time TIMESTAMP, end_time TIMESTAMP, status STRING, "
    "records_extracted BIGINT, records_validated BIGINT, records_quarantined BIGINT, "
    "records_loaded BIGINT, quality_checks_passed BIGINT, quality_checks_failed BIGINT, "
    "duration_seconds DOUBLE")

LOAD_MARKS = _struct("table_name STRING, last_loaded_at TIMESTAMP")

# Raw supplier catalog as parsed from CSV: every value is text.
CATALOG_TEXT_COLUMNS = ["product_id", "product_name", "category", "subcategory",
                        "brand", "supplier_id", "unit_cost"]
CATALOG_ROWS = _struct(
    "product_id STRING, product_name STRING, category STRING, subcategory STRING, "
    "brand STRING, supplier_id STRING, unit_cost STRING, source_file STRING")

# Raw tables loaded from bronze (typed, with lineage).
RAW_ORDERS = ORDER_CHANGES
RAW_CUSTOMERS = CUSTOMER_RECORDS
RAW_EXCHANGE_RATES = _struct(
    "currency_code STRING, rate_to_usd DOUBLE, base_currency STRING, rate_date STRING, "
    "fetched_at TIMESTAMP, pipeline_run_id STRING")
RAW_SUPPLIER_CATALOG = _struct(
    "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, "
    "brand STRING, supplier_id BIGINT, unit_cost DOUBLE, source_file STRING, "
    "pipeline_run_id STRING")

FACT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "store_key", "product_id", "date_key", "currency_code",
    "quantity", "unit_price_local", "rate_to_usd", "unit_price_usd", "total_amount_usd",
    "rate_is_stale", "order_date", "pipeline_run_id"]

FACT_ORDERS = _struct(
    "order_id BIGINT, customer_id BIGINT, store_key STRING, product_id BIGINT, "
    "date_key BIGINT, currency_code STRING, quantity BIGINT, unit_price_local DOUBLE, "
    "rate_to_usd DOUBLE, unit_price_usd DOUBLE, total_amount_usd DOUBLE, "
    "rate_is_stale BOOLEAN, order_date DATE, pipeline_run_id STRING")

RUN_AUDIT = RUN_LOG
