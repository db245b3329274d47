"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefold.session import fresh_folder

# A word: a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. bytes.split() cuts UTF-8 text the same way.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage, so lost executors cost only their running tasks, and
    gives the planner the true size of the table.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def count_words(text: Column | str) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def map_texts(df: DataFrame, text_col: str,
              make: Callable[[list[bytes | None]], Sequence[pa.Array]],
              fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Replace the text column by columns that ``make`` derives from the whole texts.

    ``make`` gets the UTF-8 texts of one Arrow batch and returns one array per
    field; the other columns pass through.
    """
    kept = [f for f in df.schema.fields if f.name != text_col]
    added = T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in fields)).fields
    names = [f.name for f in (*kept, *added)]
    spot = df.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = batch.column(spot).cast(pa.binary()).to_pylist()
            rest = [c for i, c in enumerate(batch.columns) if i != spot]
            yield pa.RecordBatch.from_arrays([*rest, *make(texts)], names=names)

    return df.mapInArrow(run, T.StructType([*kept, *added]))


def numbered(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str], purpose: str,
             row: str = "row") -> DataFrame:
    """Number the rows from 0 in a global order, and add running totals.

    Column ``row`` holds the number of rows before this one; ``<c>_before`` the
    sum of ``c`` over them. Rows are dealt by ranges of the order and numbered
    range by range; only one total per range meets in a single task.
    """
    part = free_name(df, "range_no")
    dealt = saved(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), purpose)
    ahead = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy(part)
              .agg(F.count("*").alias("n_"), *[F.sum(c).alias(f"{c}_n_") for c in sums])
              .select(part, *[F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(c)
                              for c in ("n_", *[f"{c}_n_" for c in sums])]))
    inside = Window.partitionBy(part).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: no more than there are shuffle partitions.
    out = dealt.join(F.broadcast(totals), part)
    return out.select(
        *df.columns, (F.col("n_") + F.row_number().over(inside) - 1).alias(row),
        *[(F.col(f"{c}_n_") + F.coalesce(F.sum(c).over(before), F.lit(0))).alias(f"{c}_before")
          for c in sums])
