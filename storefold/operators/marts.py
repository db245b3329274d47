"""Enrichment and the star schema: USD pricing, dimensions and the order fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.functions.money import exact_sum
from storefold.functions.time import as_date, day_key, utc_day
from storefold.operators.latest import desc_order, latest_per_key

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def rate_per_currency_day(stg_rates: DataFrame) -> DataFrame:
    """One rate per cleaned (currency_code, rate_date): latest fetch, then the greater rate.

    Its size is bounded by currencies times days, not by order volume.
    """
    rates = stg_rates.where(F.col("currency_code").isNotNull() & F.col("rate_date").isNotNull())
    best = latest_per_key(rates, ["currency_code", "rate_date"],
                          desc_order(["fetched_at", "rate_to_usd"]))
    return best.select("currency_code", "rate_date", F.col("rate_to_usd").alias("__rate"))


def _priced(orders: DataFrame, stg_rates: DataFrame, day_col: str) -> DataFrame:
    """Left-join each order to the rate of its exact currency and day.

    The lookup holds one row per currency and day, so its size is bounded by
    the calendar, not by order volume. No broadcast is forced: the planner
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffled join otherwise.
    """
    lookup = rate_per_currency_day(stg_rates)
    return orders.join(
        lookup,
        (orders["currency_code"] == lookup["currency_code"])
        & (orders[day_col] == lookup["rate_date"]),
        "left",
    ).drop(lookup["currency_code"]).drop(lookup["rate_date"])


def orders_enriched(stg_orders: DataFrame, stg_rates: DataFrame) -> DataFrame:
    """Current orders priced in USD with the rate of the exact order day.

    No other day is used: a missing or null rate becomes 1.0 and the row is
    flagged ``rate_is_stale``.
    """
    day = "__day"
    priced = _priced(stg_orders.withColumn(day, utc_day("order_date")), stg_rates, day)
    rate = F.coalesce(F.col("__rate"), F.lit(1.0))
    return priced.select(
        "order_id", "customer_id", "product_id", "store_key", "quantity", "unit_price_local",
        "currency_code",
        F.col(day).alias("order_date"),
        "pipeline_run_id",
        rate.alias("rate_to_usd"),
        (F.col("unit_price_local") * rate).alias("unit_price_usd"),
        ((F.col("quantity") * F.col("unit_price_local")) * rate).alias("total_amount_usd"),
        F.col("__rate").isNull().alias("rate_is_stale"),
    )


def convert_to_usd(df: DataFrame, stg_rates: DataFrame, amount: F.Column, currency: str,
                   day: F.Column, keep: list[str]) -> DataFrame:
    """Convert any amount to USD by currency and day (rate 1.0 when unknown).

    The rates are reduced to one per key before the join, so rows are never
    multiplied.
    """
    base = df.select(*keep, amount.alias("amount_local"), F.col(currency).alias("currency_code"),
                     day.alias("__day"))
    priced = _priced(base, stg_rates, "__day")
    return priced.select(
        *keep, "amount_local",
        (F.col("amount_local") * F.coalesce(F.col("__rate"), F.lit(1.0))).alias("amount_usd"))


def fact_orders(enriched: DataFrame, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> DataFrame:
    """The order fact: enriched orders plus the calendar key of the order day.

    The key is computed from the day itself rather than joined from the
    calendar, so rows can never be dropped or multiplied; days outside the
    calendar get a null key.
    """
    day = F.col("order_date")
    in_calendar = day.between(F.lit(start), F.lit(end))
    return enriched.withColumn("date_key", F.when(in_calendar, day_key(day))).select(
        *schemas.FACT_ORDERS_COLUMNS)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day: key, parts, names and a weekend flag.

    Weeks start on Sunday and run 0-53 (week 0 holds the days before the
    first Sunday of the year); day_of_week counts Sunday as 1.
    """
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    full = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(full.alias("full_date"))
    d = F.col("full_date")
    return base.select(
        day_key(d).alias("date_key"),
        d,
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint").alias("week_of_year"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


# The five store locations, in bucket order 0-4: (city, region, country).
STORE_LOCATIONS = [
    ("New York", "North America", "US"),
    ("London", "Europe", "GB"),
    ("Tokyo", "Asia Pacific", "JP"),
    ("São Paulo", "Latin America", "BR"),
    ("Sydney", "Asia Pacific", "AU"),
]


def store_bucket(key: F.Column) -> F.Column:
    """First 8 hex digits of the key's MD5, as an unsigned number, modulo 5."""
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 5).cast("int")


def dim_store(stg_orders: DataFrame) -> DataFrame:
    """One row per distinct store key of current orders, placed by a hash bucket."""
    keys = stg_orders.where(F.col("store_key").isNotNull()).select("store_key").distinct()
    bucket = store_bucket(F.col("store_key")) + 1
    loc = [F.array(*[F.lit(loc[i]) for loc in STORE_LOCATIONS]) for i in range(3)]
    return keys.select(
        "store_key",
        F.concat(F.lit("Store "), F.col("store_key")).alias("store_name"),
        F.element_at(loc[0], bucket).alias("city"),
        F.element_at(loc[1], bucket).alias("region"),
        F.element_at(loc[2], bucket).alias("country"),
    )


def dim_currency(stg_rates: DataFrame) -> DataFrame:
    """Latest known rate per cleaned currency and the day it applies to."""
    rates = stg_rates.where(F.col("currency_code").isNotNull())
    best = latest_per_key(rates, ["currency_code"],
                          desc_order(["rate_date", "fetched_at", "rate_to_usd"]))
    return best.select("currency_code", F.col("rate_to_usd").alias("latest_rate_to_usd"),
                       F.col("rate_date").alias("rate_as_of"))


def customer_order_stats(stg_customers: DataFrame, enriched: DataFrame,
                         as_of: dt.date | str) -> DataFrame:
    """Per staged customer: orders, lifetime USD value, first/last order day, recency.

    Orders are aggregated per customer before the join (map-side combine), so
    a customer holding a large share of all orders adds one row to the join.
    ``enriched`` has one row per order id, so counting rows counts distinct orders.
    """
    stats = (enriched.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("total_orders"),
                  exact_sum("total_amount_usd").alias("lifetime_value_usd"),
                  F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("last_order_date")))
    joined = stg_customers.join(stats, "customer_id", "left")
    return joined.select(
        "customer_id", "name", "email", "city", "country", "signup_date", "customer_segment",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("lifetime_value_usd"), F.lit(0.0)).alias("lifetime_value_usd"),
        "first_order_date", "last_order_date",
        F.datediff(F.lit(as_date(as_of)), F.col("last_order_date")).cast("bigint")
        .alias("days_since_last_order"),
    )


def dim_customers(stg_customers: DataFrame, enriched: DataFrame,
                  as_of: dt.date | str) -> DataFrame:
    """SCD-1 customer dimension: latest state plus order statistics, rebuilt in full."""
    return customer_order_stats(stg_customers, enriched, as_of)


def dim_products(products_one_per_key: DataFrame) -> DataFrame:
    """Product dimension: one row per product id."""
    return products_one_per_key.where(F.col("product_id").isNotNull())


def customers_with_region(stg_customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach country name and region to each customer by exact country code.

    The lookup is a fixed-size reference table; customers are never dropped
    or repeated because country codes are unique in it.
    """
    lookup = countries.select(F.col("country_code").alias("country"), "country_name", "region")
    return stg_customers.select("customer_id", "country").join(lookup, "country", "left").select(
        "customer_id", "country", "country_name", "region")
