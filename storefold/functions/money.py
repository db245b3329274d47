"""Exact money aggregation.

Money columns are doubles, but summing doubles gives a result that depends
on the order rows arrive in, which changes with partitioning. Here every
value is converted to DECIMAL(38,6) and summed exactly, so the total is the
same however the work is split, and partial sums can be combined across
stages (map-side combine, per-key pre-aggregation) without drift. NaN
cannot be held by a decimal, so a separate flag carries it through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"
NAN = float("nan")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rev() -> Column:
    """Revenue of a fact row: USD total, else the unconverted local amount."""
    return F.coalesce(F.col("total_amount_usd"),
                      F.col("unit_price_local") * F.col("quantity"))


def partial_sum(col: Column | str) -> Column:
    """Exact decimal sum of the non-NaN values (null when there are none)."""
    c = _c(col)
    return F.sum(F.when(~F.isnan(c), c.cast(MONEY)))


def partial_nan(col: Column | str) -> Column:
    """True when any value is NaN."""
    return F.bool_or(F.isnan(_c(col)))


def finish(total: Column, has_nan: Column, default_zero: bool = False) -> Column:
    """Round an exact partial total half up to cents, with NaN propagated."""
    if default_zero:
        total = F.coalesce(total, F.lit(0).cast(MONEY))
    rounded = F.round(total, 2).cast("double")
    return F.when(F.coalesce(has_nan, F.lit(False)), F.lit(NAN)).otherwise(rounded)


def money_sum(col: Column | str, default_zero: bool = False) -> Column:
    """Sum to 6 decimals exactly, round half up to 2; NaN propagates."""
    return finish(partial_sum(col), partial_nan(col), default_zero)


def money_avg(col: Column | str) -> Column:
    """Mean of the non-null values, exact to 6 decimals, rounded half up to 2."""
    c = _c(col)
    # Narrow enough types for a quotient with 18 decimals, so that it is rounded once.
    mean = partial_sum(c).cast("decimal(26,6)") / F.count(c).cast("decimal(12,0)")
    return F.when(partial_nan(c), F.lit(NAN)).otherwise(F.round(mean, 2).cast("double"))


def exact_sum(col: Column | str, scale: int = 10) -> Column:
    """Unrounded sum that is independent of row order; NaN propagates."""
    c = _c(col)
    total = F.sum(F.when(~F.isnan(c), c.cast(f"decimal(38,{scale})"))).cast("double")
    return F.when(F.bool_or(F.isnan(c)), F.lit(NAN)).otherwise(total)
