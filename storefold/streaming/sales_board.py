"""A live sales board: orders and revenue per day and store, from two streams.

Order changes and exchange rates arrive in any order. Every batch is merged into the
order fact by the change-data rules, and only the board's days that this touched are
added up again. So a newer version of an order replaces the older one, a late rate
reprices orders already counted, and no row is ever too late.

What a batch changes is staged before any table is touched. A batch that is repeated
after a stop finds it there, and ends in the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefold import schemas
from storefold.functions.money import finish, partial_sum, rev
from storefold.operators import incremental, staging
from storefold.sources import bronze
from storefold.streaming.ingest_streams import batches_to, file_stream

BOARD = "order_date date, store_key string, orders long, revenue double"


def day_store_totals(fact: DataFrame) -> DataFrame:
    """Orders and revenue per order day and store; orders without a store are one group."""
    return fact.groupBy(incremental.DAY, "store_key").agg(
        F.count("*").alias("orders"), finish(partial_sum(rev()), F.lit(False), True).alias("revenue"))


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the last batch."""
    return spark.read.schema(BOARD).parquet(f"{root}/marts/sales_board").select(
        F.col(incremental.DAY).alias("order_day"), "store_key", "orders", "revenue")


def _received(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.read.schema(f"{columns}, batch long").parquet(f"{root}/received/{name}")


def _stage(spark: SparkSession, root: str, work: str, batch_id: int, as_of: dt.date) -> None:
    """Write what the order days touched by a batch will hold."""
    orders = _received(spark, root, "orders", schemas.ORDER_CHANGES).where(F.col("batch") <= batch_id)
    rates = _received(spark, root, "rates", schemas.FX_RATES)
    for name, known in (("old", F.col("batch") < batch_id), ("new", F.col("batch") <= batch_id)):
        staging.stg_exchange_rates(rates.where(known).drop("batch")).write.mode("overwrite").parquet(
            f"{work}/{name}-rates")
    incremental.stage_merge(spark, f"{root}/marts/fact_orders", work, orders.drop("batch"),
                            orders.where(F.col("batch") == batch_id).drop("batch"),
                            spark.read.parquet(f"{work}/old-rates"), spark.read.parquet(f"{work}/new-rates"),
                            as_of, as_of)


def update_board(orders: DataFrame, rates: DataFrame, root: str, batch_id: int, as_of: dt.date) -> None:
    """Take one batch of order changes and rates into the fact and the board."""
    spark, work = orders.sparkSession, f"{root}/staging/batch-{batch_id}"
    fact, board = f"{root}/marts/fact_orders", f"{root}/marts/sales_board"
    if not bronze.exists(spark, board):
        incremental.write_fact(spark.createDataFrame([], schemas.FACT_ORDERS), fact)
        spark.createDataFrame([], BOARD).write.mode("overwrite").partitionBy(incremental.DAY).parquet(board)
    if not bronze.exists(spark, f"{work}/staged"):
        orders.write.mode("overwrite").parquet(f"{root}/received/orders/batch={batch_id}")
        rates.write.mode("overwrite").parquet(f"{root}/received/rates/batch={batch_id}")
        _stage(spark, root, work, batch_id, as_of)
        spark.range(1).write.parquet(f"{work}/staged")
    days = incremental.swap_in(spark, fact, work)
    # The staged rows are all that these days hold now.
    totals = day_store_totals(spark.read.schema(schemas.FACT_ORDERS).parquet(f"{work}/content"))
    (totals.repartition(incremental.DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(incremental.DAY).parquet(board))
    incremental.remove_empty_days(spark, board, work, days)


def sales_board_stream(spark: SparkSession, order_landing: str, rate_landing: str, root: str, checkpoint: str,
                       as_of: dt.date, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the board below ``root`` right while files of order changes and rates land."""
    orders = file_stream(spark, files_per_batch).schema(schemas.ORDER_CHANGES).parquet(order_landing)
    rates = file_stream(spark, files_per_batch).schema(schemas.FX_RATES).parquet(rate_landing)
    both = orders.select(F.struct("*").alias("change")).unionByName(
        rates.select(F.struct("*").alias("rate")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_board(batch.where("change is not null").select("change.*"),
                     batch.where("rate is not null").select("rate.*"), root, batch_id, as_of)

    return batches_to(both, handle, checkpoint, available_now)
