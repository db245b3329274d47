"""The model graph over one folder of landed tables, built lazily.

Each property is a DataFrame plan; nothing runs until a query result is
collected or written, and Catalyst prunes every model down to the columns
and rows the final query needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storefold.functions.time import as_date
from storefold.operators import contracts, marts, staging
from storefold.session import prepare
from storefold.sources import catalog_csv
from storefold.sources.tables import read_table

# Business day of the landed snapshot ("today" for the current state of orders).
SNAPSHOT_DAY = dt.date(2026, 11, 30)
# Contract checks compare order dates against the start of the next day.
SNAPSHOT_NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
# Run id stamped on rows this package loads when the caller names no run.
DEFAULT_RUN_ID = "storefold-run"
# Staged tables come first, so that the others can be built from them.
TESTED_MODELS = ["stg_orders", "stg_exchange_rates", "stg_customers", "stg_products", "fact_orders",
                 "dim_customers", "dim_products", "dim_date", "dim_currency", "dim_store"]


class Warehouse:
    """Raw inputs, staging models and marts of one landed snapshot."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | str = SNAPSHOT_DAY,
                 run_id: str = DEFAULT_RUN_ID, now: dt.datetime = SNAPSHOT_NOW):
        self.spark = prepare(spark)
        self.folder = folder
        self.as_of = as_date(as_of)
        self.run_id = run_id
        self.now = now

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # -- inputs -----------------------------------------------------------
    @cached_property
    def order_changes(self) -> DataFrame:
        return self.table("order_changes")

    @cached_property
    def customer_records(self) -> DataFrame:
        return self.table("customer_records")

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")

    @cached_property
    def catalog_files(self) -> DataFrame:
        return self.table("catalog_files")

    @cached_property
    def raw_catalog(self) -> DataFrame:
        """Valid, typed catalog rows of the first landing of every file."""
        parsed = catalog_csv.parse_catalog_files(
            catalog_csv.earliest_landings(self.catalog_files))
        valid, _ = contracts.validate_split(
            parsed.select(*catalog_csv.EXPECTED_COLUMNS, "source_file"),
            contracts.supplier_catalog_contract(), self.run_id, self.now)
        return valid

    # -- staging ----------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.order_changes, self.as_of)

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stg_exchange_rates(self.fx_rates)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customer_records)

    @cached_property
    def stg_supplier_catalog(self) -> DataFrame:
        return staging.stg_supplier_catalog(self.raw_catalog)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.order_changes, self.raw_catalog)

    @cached_property
    def stg_products_one_per_key(self) -> DataFrame:
        return staging.stg_products_one_per_key(self.order_changes, self.raw_catalog)

    # -- marts ------------------------------------------------------------
    @cached_property
    def orders_enriched(self) -> DataFrame:
        return marts.orders_enriched(self.stg_orders, self.stg_exchange_rates)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return marts.fact_orders(self.orders_enriched)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.orders_enriched, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products_one_per_key)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return marts.dim_currency(self.stg_exchange_rates)

    @cached_property
    def dim_store(self) -> DataFrame:
        return marts.dim_store(self.stg_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    def store(self, root: str, *names: str) -> dict[str, DataFrame]:
        """Write models below ``root``, in the order given, and read them back.

        Models that come later are built from those already written, not from the raw
        inputs again.
        """
        for name in names:
            model = getattr(self, name)
            model.write.mode("overwrite").parquet(f"{root}/{name}")
            setattr(self, name, self.spark.read.schema(model.schema).parquet(f"{root}/{name}"))
        return {name: getattr(self, name) for name in names}

    def models(self) -> dict[str, DataFrame]:
        """The models the data tests run over."""
        return {name: getattr(self, name) for name in TESTED_MODELS}
