"""Stream queries over the given tables: stage the tables into landing folders in
arrival order, run each stream with a stop and restart in between, and read
back what it landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold import schemas
from storefold.plans.warehouse import SNAPSHOT_NOW, Warehouse
from storefold.session import fresh_folder
from storefold.sources import bronze
from storefold.streaming import ingest_streams, sales_board

LOAD_DAY = SNAPSHOT_NOW.date()
CUT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _folders(spark: SparkSession):
    base = fresh_folder(spark, "stream")
    return f"{base}/landing", f"{base}/lake", f"{base}/checkpoint"


def _run(start) -> None:
    query = start()
    query.awaitTermination()
    query.stop()


def _land(rows: DataFrame, folder: str) -> None:
    """Add rows to a landing folder, in a file per partition that they are read in.

    One task writes each file, and may have to read it alone.
    """
    rows.write.mode("append").parquet(folder)


def order_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    landing, root, ckpt = _folders(spark)
    cut = F.lit(CUT).cast("timestamp")
    early = F.col("updated_at").isNull() | (F.col("updated_at") < cut)
    for part in (w.order_changes.where(early), w.order_changes.where(~early)):
        _land(part, landing)
        _run(lambda: ingest_streams.order_feed_stream(spark, landing, root, ckpt, LOAD_DAY,
                                                      w.now))
    return spark.read.schema(schemas.ORDER_CHANGES).option("recursiveFileLookup", "true") \
        .parquet(f"{root}/bronze/orders")


def rate_payload_stream(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    landing, root, ckpt = _folders(spark)
    payloads = w.table("rate_payloads")
    cut = F.lit(CUT).cast("timestamp")
    for part in (payloads.where(F.col("received_at") < cut),
                 payloads.where(F.col("received_at") >= cut)):
        _land(part.repartitionByRange("received_at"), landing)
        _run(lambda: ingest_streams.rate_payload_stream(spark, landing, root, ckpt, LOAD_DAY,
                                                        w.now))
    return spark.read.schema(bronze.SOURCES["exchange_rates"][1]) \
        .option("recursiveFileLookup", "true").parquet(f"{root}/bronze/exchange_rates")


def sales_board_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The sales board after both feeds have streamed in, with a restart halfway.

    The first half of the orders comes before most exchange rates.
    """
    w = Warehouse(spark, folder)
    landing, root, ckpt = _folders(spark)
    early = F.coalesce(F.col("updated_at") < F.lit(CUT).cast("timestamp"), F.lit(False))
    old_rates = F.col("rate_date") < F.lit("2025-01-01")
    for orders, rates in ((w.order_changes.where(early), w.fx_rates.where(old_rates)),
                          (w.order_changes.where(~early), w.fx_rates.where(~old_rates))):
        _land(orders, f"{landing}/orders")
        _land(rates, f"{landing}/rates")
        _run(lambda: sales_board.sales_board_stream(spark, f"{landing}/orders", f"{landing}/rates", root,
                                                    ckpt, w.as_of))
    return sales_board.read_board(spark, root)
