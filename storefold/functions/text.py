"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF; inner text and null stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def clean_code(col: Column | str) -> Column:
    """Trim, then upper-case (currency and country codes)."""
    return F.upper(trim_ws(col))
