"""Staging models: resolve change records and versions, clean codes and text.

Ranking always happens before filtering and cleaning: the latest version of an
order decides whether it is kept, and rate codes are grouped as stored before
they are cleaned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.text import clean_code, trim_ws
from storefold.functions.time import as_date, utc_day
from storefold.operators.latest import desc_order, latest_per_key, tie_break
from storefold.session import shuffle_partitions

STG_ORDERS_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price_local",
                      "currency_code", "order_date", "store_key", "cdc_operation",
                      "updated_at", "pipeline_run_id"]


# Enough shares of orders for partitions of similar size.
SHARES_PER_PARTITION = 16


def order_version(df: DataFrame) -> F.Column:
    """Version time of an order row: updated_at, else order_date."""
    return F.coalesce(F.col("updated_at"), F.col("order_date"))


def latest_order_versions(changes: DataFrame, *keys: str) -> DataFrame:
    """The winning change row per key: latest version, ties broken by every other column.

    Rows are dealt out by order before they are sorted, since a compressed file block
    can unfold to many times its size. So can shuffled rows: the number of partitions is
    given, because Spark would merge them by their compressed size. Other keys than orders
    are ranked within shares of the orders first, so that a frequent key sends few rows on.
    """
    v, share = "__version", "__share"
    parts = shuffle_partitions(changes.sparkSession)
    ranked = changes.withColumn(v, order_version(changes))
    order = desc_order([v, *tie_break(changes, keys)])
    if "order_id" in keys:
        return latest_per_key(ranked.repartition(parts, "order_id"), keys, order).drop(v)
    shares = ranked.withColumn(share, F.pmod(F.hash("order_id"), F.lit(SHARES_PER_PARTITION * parts)))
    best = latest_per_key(shares.repartition(parts, share), [share, *keys], order)
    return latest_per_key(best.repartition(parts, *keys), keys, order).drop(v, share)


def order_versions(changes: DataFrame) -> DataFrame:
    """The change rows that became the latest version of their order when they arrived.

    ``changes`` carry the number of the ``batch`` that brought them. A version holds from
    its batch until just before batch ``until`` (null: for good). ``day`` is its order day
    and ``day_before`` that of the version it took over from.
    """
    keys = ["order_id", "batch"]
    in_turn = Window.partitionBy("order_id").orderBy("batch")
    # Structs compare like the ranking: column by column, nulls lowest.
    version = F.struct(order_version(changes).alias("version"), *tie_break(changes, keys))
    best = F.max("__version").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    return (latest_order_versions(changes, *keys)
            .withColumn("__version", version).withColumn("__best", best)
            .where(F.col("__best").isNull() | (F.col("__version") > F.col("__best")))
            .drop("__version", "__best")
            .withColumn("day", utc_day("order_date"))
            .withColumn("until", F.lead("batch").over(in_turn))
            .withColumn("day_before", F.lag("day").over(in_turn)))


def stg_orders(changes: DataFrame, as_of: dt.date | str, per: tuple[str, ...] = ()) -> DataFrame:
    """Current state of each order as of a business day.

    The latest version wins; the order is then dropped if that version is a
    delete (``D`` exactly; a missing operation counts as an insert) or dated
    after ``as_of``. An older version never comes back in its place. With ``per``,
    each value of those columns gets a state of its own.
    """
    return current_orders(latest_order_versions(changes, "order_id", *per), as_of, per)


def current_orders(latest: DataFrame, as_of: dt.date | str, per: tuple[str, ...] = ()) -> DataFrame:
    """Clean the latest versions of orders, and drop deletes and orders dated after ``as_of``."""
    as_of = as_date(as_of)
    op = F.coalesce(F.col("cdc_operation"), F.lit("I"))
    kept = latest.where((op != F.lit("D")) & (utc_day("order_date") <= F.lit(as_of)))
    return kept.select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price_local",
        clean_code("currency_code").alias("currency_code"),
        "order_date",
        trim_ws("store_key").alias("store_key"),
        op.alias("cdc_operation"),
        order_version(kept).alias("updated_at"),
        "pipeline_run_id", *per,
    )


ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_day(col: str) -> F.Column:
    """A date from YYYY-MM-DD text; anything else (or an impossible day) is null."""
    c = F.col(col)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def stg_customers(records: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Latest version of each customer (greatest signup_date text), cleaned.

    With columns named in ``per``, the latest of each customer and value of those.
    """
    keys = ["customer_id", *per]
    latest = latest_per_key(
        records, keys, desc_order(["signup_date", *tie_break(records, keys, ["signup_date"])]))
    return latest.select(
        *keys,
        trim_ws("name").alias("name"),
        F.lower(trim_ws("email")).alias("email"),
        trim_ws("city").alias("city"),
        clean_code("country").alias("country"),
        iso_day("signup_date").alias("signup_date"),
        trim_ws("customer_segment").alias("customer_segment"),
    )


def stg_exchange_rates(rates: DataFrame) -> DataFrame:
    """Latest fetch per raw (currency_code, rate_date), then codes cleaned and types set."""
    keys = ["currency_code", "rate_date"]
    order = desc_order(["fetched_at", "rate_to_usd",
                        *tie_break(rates, keys, ["fetched_at", "rate_to_usd"])])
    latest = latest_per_key(rates, keys, order)
    fetched = F.col("fetched_at")
    return latest.select(
        clean_code("currency_code").alias("currency_code"),
        "rate_to_usd",
        clean_code("base_currency").alias("base_currency"),
        F.when(F.col("rate_date").rlike(ISO_DAY),
               F.try_to_date("rate_date", "yyyy-MM-dd")).alias("rate_date"),
        (fetched if dict(rates.dtypes)["fetched_at"] == "timestamp"
         else F.try_to_timestamp(fetched)).alias("fetched_at"),
        "pipeline_run_id",
    )


def stg_supplier_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Raw catalog rows with a product id, four text fields trimmed; no deduplication."""
    return raw_catalog.where(F.col("product_id").isNotNull()).select(
        "product_id",
        trim_ws("product_name").alias("product_name"),
        trim_ws("category").alias("category"),
        trim_ws("subcategory").alias("subcategory"),
        trim_ws("brand").alias("brand"),
        "supplier_id", "unit_cost", "source_file", "pipeline_run_id",
    )


PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory",
                   "brand", "supplier_id", "unit_cost"]


def _combine_products(order_side: DataFrame, catalog_side: DataFrame) -> DataFrame:
    o = order_side.alias("o")
    c = catalog_side.alias("c")
    joined = o.join(c, F.col("o.product_id") == F.col("c.product_id"), "full_outer")
    pick = {name: F.coalesce(F.col(f"c.{name}"), F.col(f"o.{name}")).alias(name)
            for name in ["product_id", "product_name", "category", "subcategory"]}
    return joined.select(
        pick["product_id"], pick["product_name"], pick["category"], pick["subcategory"],
        F.col("c.brand").alias("brand"), F.col("c.supplier_id").alias("supplier_id"),
        F.col("c.unit_cost").alias("unit_cost"))


def stg_products(changes: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Products seen in orders, full-outer-joined to the catalog; the catalog wins per column.

    Repeats are kept: a product under two names, or in two catalog files,
    gives several rows.
    """
    order_side = (changes.where(F.col("product_id").isNotNull())
                  .select("product_id", "product_name", "category", "subcategory").distinct())
    catalog_side = raw_catalog.select(*PRODUCT_COLUMNS)
    return _combine_products(order_side, catalog_side)


def stg_products_one_per_key(changes: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """One row per product id: latest order version's attributes, overridden by the
    catalog row from the greatest source file."""
    with_product = changes.where(F.col("product_id").isNotNull())
    order_side = latest_order_versions(with_product, "product_id").select(
        "product_id", "product_name", "category", "subcategory")
    catalog_rows = raw_catalog.where(F.col("product_id").isNotNull())
    catalog_side = latest_per_key(
        catalog_rows, ["product_id"],
        desc_order(["source_file", "unit_cost", "supplier_id", "product_name", "category",
                    "subcategory", "brand"])).select(*PRODUCT_COLUMNS)
    return _combine_products(order_side, catalog_side)
