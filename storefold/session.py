"""Session settings and shared working folders.

All day arithmetic in this package is done in UTC. Jobs that write
intermediate results put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark merges small shuffle partitions but never splits those that a window or aggregate
# reads, so there must be enough at first. Up to this number it writes them without sorting.
INITIAL_PARTITIONS = "200"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "storefold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this package expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; timestamps are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Work in UTC, and shuffle into enough partitions for large tables unless a number is set."""
    if spark.conf.get(PARTITIONS_KEY, None) is None:
        spark.conf.set(PARTITIONS_KEY, INITIAL_PARTITIONS)
    return use_utc(spark)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions that a shuffle starts with, before Spark merges small ones."""
    return int(spark.conf.get(PARTITIONS_KEY, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster sets it; this package only reads it. A missing setting is an
    error because intermediate tables must live on shared storage.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs that write")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
