"""Daily demand forecasts per product category.

Single categories have few orders a day, so what they have in common is learned from
all orders together: how busy each month of the year is, how the days of the week
differ, and how much business has grown since last year. A category then takes its
share of that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.functions.time import as_date, utc_day
from storefold.operators.insights import UNCATEGORIZED

# 52 weeks, so that the day of the week stays the same.
YEAR = 364
RECENT = 28


def category_demand(stg_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(day, category, orders); days without orders are absent."""
    daily = stg_orders.groupBy(utc_day("order_date").alias("day"), "product_id").agg(F.count("*").alias("n"))
    return (daily.join(dim_products.select("product_id", "category"), "product_id", "left")
            .groupBy("day", F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"))
            .agg(F.sum("n").alias("orders")))


def _between(first: dt.date, last: dt.date):
    return F.sum(F.when(F.col("day").between(F.lit(first), F.lit(last)), F.col("orders")))


def forecast_demand(demand: DataFrame, last_known: dt.date | str, days: int = RECENT) -> DataFrame:
    """(day, category, forecast_orders) for the ``days`` after ``last_known``.

    Only demand up to that day is used, and every category that has some gets a
    forecast. Where last year is unknown, the last four weeks stand in for it.
    """
    last = as_date(last_known)
    back = lambda n: last - dt.timedelta(days=n)
    known = demand.where(F.col("day") <= F.lit(last))
    sums = known.agg(_between(back(RECENT - 1), last).alias("now"),
                     _between(back(RECENT - 1 + YEAR), back(YEAR)).alias("then"),
                     _between(back(YEAR - 1), last).alias("year"), F.min("day").alias("first")).first()
    now, then, year = (sums[k] or 0 for k in ("now", "then", "year"))
    growth = now / then if then else 1.0
    first = sums["first"] or last

    month = F.trunc("day", "month")
    # Days of the month that the known orders can cover.
    covered = F.datediff(F.least(F.last_day("month"), F.lit(last)), F.greatest("month", F.lit(first))) + 1
    levels = (known.groupBy(month.alias("month")).agg(F.sum("orders").alias("orders"))
              .select("month", (F.col("orders") / covered * growth).alias("level")))
    this_year = known.where(F.col("day") > F.lit(back(YEAR)))
    weekdays = this_year.groupBy(F.dayofweek("day").alias("weekday")).agg(
        (F.sum("orders") * 7 / F.lit(float(year or 1))).alias("weekday_factor"))
    shares = known.groupBy("category").agg(
        (F.coalesce(F.sum(F.when(F.col("day") > F.lit(back(YEAR)), F.col("orders"))), F.lit(0))
         / F.lit(float(year or 1))).alias("share"))
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days))))
    grid = shares.select("category", "share", ahead.alias("day")).select(
        "*", F.trunc(F.date_sub("day", YEAR), "month").alias("month"), F.dayofweek("day").alias("weekday"))
    return grid.join(levels, "month", "left").join(weekdays, "weekday", "left").select(
        "day", "category", (F.coalesce("level", F.lit(now / RECENT)) * F.coalesce("weekday_factor", F.lit(0.0))
                            * F.col("share")).alias("forecast_orders"))


def tested_forecast(demand: DataFrame, as_of: dt.date | str, days: int = RECENT) -> DataFrame:
    """(day, category, actual_orders, forecast_orders): the last ``days``, and the next ones.

    The past ones are forecast from what was known before them, for comparison. A
    category appears if it had orders by then.
    """
    last = as_date(as_of)
    before = last - dt.timedelta(days=days)
    test = forecast_demand(demand, before, days)
    actual = test.join(demand, ["day", "category"], "left").select(
        "day", "category", F.coalesce("orders", F.lit(0)).cast("bigint").alias("actual_orders"), "forecast_orders")
    known = test.select("category").distinct()
    coming = forecast_demand(demand, last, days).join(known, "category", "left_semi").select(
        "day", "category", F.lit(None).cast("bigint").alias("actual_orders"), "forecast_orders")
    return actual.unionByName(coming)
