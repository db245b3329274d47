"""Sales insights: carried-forward rates, cross-selling, customer retention and a revenue cube."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.money import finish, partial_sum, rev
from storefold.functions.time import as_date, utc_day
from storefold.operators.latest import desc_order, latest_per_key
from storefold.operators.marts import STORE_LOCATIONS, store_bucket

UNCATEGORIZED = "Uncategorized"
UNKNOWN_REGION = "Unknown"


def _revenue(partial: str) -> Column:
    """Exact partial sums added up, in cents; 0 when there are none."""
    return finish(F.sum(partial), F.lit(False), default_zero=True)


# -- exchange rates carried forward -------------------------------------------------------
def carried_rates(stg_rates: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(currency_code, day, rate_date, rate_to_usd): the last usable rate known on each day.

    Every rate is repeated until the next one of its currency, so an order finds its
    rate by currency and day. The table has a row per currency and calendar day,
    however many orders there are, and no currency is ever gathered with its orders.
    """
    rate = F.col("rate_to_usd")
    usable = stg_rates.where((rate > 0) & ~F.isnan(rate) & F.col("currency_code").isNotNull()
                             & (F.col("rate_date") <= F.lit(as_date(as_of))))
    daily = latest_per_key(usable, ["currency_code", "rate_date"], desc_order(["fetched_at", "rate_to_usd"]))
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")), 1), F.lit(as_date(as_of)))
    return (daily.withColumn("until", until)
            .select("currency_code", "rate_date", "rate_to_usd",
                    F.explode(F.sequence("rate_date", "until")).alias("day")))


def orders_at_last_rate(stg_orders: DataFrame, stg_rates: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Current orders in US dollars at the last rate known on their day, however old.

    An order before the first rate of its currency counts 1.0 and has no rate day.
    """
    orders = stg_orders.select("order_id", "currency_code", utc_day("order_date").alias("day"),
                               (F.col("quantity") * F.col("unit_price_local")).alias("local"))
    priced = orders.join(carried_rates(stg_rates, as_of), ["currency_code", "day"], "left")
    age = F.datediff("day", "rate_date").cast("bigint")
    rate = F.coalesce("rate_to_usd", F.lit(1.0))
    return priced.select(
        "order_id", "currency_code", F.col("day").alias("order_date"), "rate_date",
        age.alias("rate_age_days"), rate.alias("rate_to_usd"),
        F.coalesce(age > 1, F.lit(True)).alias("rate_is_stale"), (F.col("local") * rate).alias("total_amount_usd"))


# -- cross-selling ------------------------------------------------------------------------
# Customers with more products than this, such as shared accounts, are looked up per pair.
LARGE_BASKET = 1000
# A pair counts if one customer in so many has bought both.
ONE_IN = 1000


def baskets(stg_orders: DataFrame) -> DataFrame:
    """(customer_id, product_id): what each customer has bought, once."""
    return stg_orders.where("customer_id is not null and product_id is not null").select(
        "customer_id", "product_id").distinct()


def also_bought(bought: DataFrame, one_in: int = ONE_IN, large_basket: int = LARGE_BASKET) -> DataFrame:
    """Products bought by the same customers, in both directions.

    ``bought`` are ``baskets``, read several times and so best stored. Only products
    with enough buyers of their own are paired. A large basket is not spread into its
    pairs: there are fewer such customers than a pair needs, so every pair that counts
    shows up in other baskets first, and is then looked up in the large ones.
    """
    n = bought.agg(F.count_distinct("customer_id")).first()[0]
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") * one_in >= n)
    common = bought.join(buyers.select("product_id"), "product_id", "left_semi")
    large = common.groupBy("customer_id").count().where(F.col("count") > large_basket).select("customer_id")
    n_large = large.count()
    if n_large * one_in >= n:
        large, n_large = large.limit(0), 0
    small = common.join(large, "customer_id", "left_anti") if n_large else common
    first, second = (small.select("customer_id", F.col("product_id").alias(c)) for c in ("a", "b"))
    pairs = (first.join(second, "customer_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("both"))
             .where((F.col("both") + n_large) * one_in >= n))
    if n_large:
        first, second = (common.join(large, "customer_id", "left_semi").select(
            "customer_id", F.col("product_id").alias(c)) for c in ("a", "b"))
        more = (pairs.select("a", "b").join(first, "a").join(second, ["customer_id", "b"])
                .groupBy("a", "b").agg(F.count("*").alias("more")))
        pairs = (pairs.join(more, ["a", "b"], "left")
                 .select("a", "b", (F.col("both") + F.coalesce("more", F.lit(0))).alias("both"))
                 .where(F.col("both") * one_in >= n))
    counts = [buyers.select(F.col("product_id").alias(c), F.col("buyers").alias(f"buyers_{c}")) for c in ("a", "b")]
    known = pairs.join(counts[0], "a").join(counts[1], "b")
    lift = F.col("both") * F.lit(float(n)) / (F.col("buyers_a") * F.col("buyers_b"))
    ways = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id"),
                              F.col("both").alias("customers_both"),
                              (F.col("both") / F.col(f"buyers_{x}")).alias("confidence"), lift.alias("lift"))
                     for x, y in (("a", "b"), ("b", "a"))])
    return known.select(F.inline(ways))


# -- retention ----------------------------------------------------------------------------
def customer_retention(fact: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per month of first orders and month since: customers who order again, and their revenue.

    Orders are first added up per customer and month, so a busy account weighs no
    more than any other.
    """
    month = F.trunc("order_date", "month")
    monthly = (fact.where("customer_id is not null").groupBy("customer_id", month.alias("month"))
               .agg(partial_sum(rev()).alias("revenue"))
               .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    active = monthly.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), _revenue("revenue").alias("revenue"))
    cohorts = active.where("month = cohort_month").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"),
        F.explode(F.sequence("cohort_month", F.trunc(F.lit(as_date(as_of)), "month"),
                             F.expr("interval 1 month"))).alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    n = F.coalesce("active_customers", F.lit(0))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", later.cast("bigint").alias("months_later"), "cohort_customers",
        n.alias("active_customers"), (n / F.col("cohort_customers")).alias("retention_rate"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


# -- revenue cube -------------------------------------------------------------------------
CUBE = ("month", "region", "category")


def _first_of_customer(rows: DataFrame) -> DataFrame:
    """Add ``first_<i>``: 1 on one row per customer and cell of the grouping with that grouping_id.

    Three orders serve all eight groupings, as each order has the cells of its leading
    columns side by side.
    """
    for order, depths in ((CUBE, range(4)), (("region", "category", "month"), (1, 2)),
                          (("category", "month", "region"), (1, 2))):
        window = Window.partitionBy("customer_id").orderBy(*order)
        before = F.lag(F.struct(*order)).over(window)
        rows = rows.withColumn("before", before)
        for depth in depths:
            kept = order[:depth]
            number = sum(4 >> i for i, c in enumerate(CUBE) if c not in kept)
            same = F.lit(True)
            for c in kept:
                same &= F.col(c).eqNullSafe(F.col("before")[c])
            rows = rows.withColumn(f"first_{number}", F.when(F.col("before").isNotNull() & same, 0).otherwise(1))
    return rows.drop("before", "customer_id")


def revenue_cube(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Orders, customers and revenue by month, region and category, with all subtotals.

    A null month, region or category means the total over it. Orders are first added
    up per customer, so that the eight groupings work on few rows. Each of these rows
    notes in which groupings it is the first of its customer; a cell's customers are
    the sum of these notes, so no grouping needs the customers themselves.
    """
    regions = F.array(*[F.lit(region) for _, region, _ in STORE_LOCATIONS])
    # A null index would pick some element.
    region = F.when(F.col("store_key").isNull(), F.lit(UNKNOWN_REGION)).otherwise(
        F.element_at(regions, store_bucket(F.col("store_key")) + 1))
    sums = [F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    per_product = fact.groupBy(F.trunc("order_date", "month").alias("month"), region.alias("region"),
                               "product_id", "customer_id").agg(
        F.count("*").alias("orders"), partial_sum(rev()).alias("revenue"))
    categories = dim_products.select("product_id", "category")
    per_customer = (per_product.join(categories, "product_id", "left")
                    .withColumn("category", F.coalesce("category", F.lit(UNCATEGORIZED)))
                    .groupBy("month", "region", "category", "customer_id").agg(*sums))
    known = _first_of_customer(per_customer.where("customer_id is not null"))
    unknown = per_customer.where("customer_id is null").select(
        *CUBE, "orders", "revenue", *[F.lit(0).alias(f"first_{i}") for i in range(8)])
    # The bits of grouping_id are set for the columns that are totalled.
    firsts = F.array(*[F.sum(f"first_{i}") for i in range(8)])
    cells = known.unionByName(unknown).cube(*CUBE).agg(
        F.sum("orders").alias("orders"), firsts.alias("firsts"), F.grouping_id().alias("totalled"),
        _revenue("revenue").alias("revenue")).select(
            *CUBE, "orders", F.element_at("firsts", (F.col("totalled") + 1).cast("int")).alias("customers"),
            "revenue")
    # An empty fact has no grand total either.
    return cells.where("orders is not null")
