"""From raw documents to balanced training shards, in five stages.

Each stage takes all documents that the one before has kept. Between stages the
documents are written as Parquet below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.llm.common import saved, table
from storefold.llm.decontaminate import without_benchmark
from storefold.llm.mixing import mix_documents
from storefold.llm.quality import good_documents
from storefold.llm.sharding import sharded_documents
from storefold.llm.simhash import one_per_group


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mix_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document of the mix in one of eight shards of equal size."""
    return sharded_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that the stages keep, with its shard and slot."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
