"""Keep the latest row per key.

Written as ``row_number() = 1`` over a window, which Spark turns into a
partial top-1 on the map side (before the shuffle) and a final top-1 after
it, so a key with very many versions sends only one row per map task across
the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_order(columns: Iterable[Column | str]) -> list[Column]:
    """Descending, nulls last, for each column."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in columns]


def tie_break(df: DataFrame, keys: Sequence[str], leading: Sequence[str] = ()) -> list[str]:
    """Every column not in ``keys`` or ``leading``, in table order."""
    skip = set(keys) | set(leading)
    return [c for c in df.columns if c not in skip]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (a total order makes it deterministic)."""
    rank = "__rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)
