"""Supplier catalog CSV files landed as rows of (file_name, landed_at, content).

Each file is parsed with its own header, so columns bind by name even when a
supplier reorders, drops or adds columns. Parsing runs inside the executors
through Arrow batches (``mapInPandas``): Spark spreads the files over tasks
and each task parses its files with Python's ``csv`` module, which handles
quoted fields with commas, line breaks and doubled quotes, and CRLF or LF.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.operators.latest import desc_order, latest_per_key

EXPECTED_COLUMNS = ["product_id", "product_name", "category", "subcategory", "brand",
                    "supplier_id", "unit_cost"]
NAME_PREFIX = "supplier_catalog_"
NAME_SUFFIX = ".csv"

PARSED_SCHEMA = ("product_id string, product_name string, category string, subcategory string, "
                 "brand string, supplier_id string, unit_cost string, source_file string, "
                 "landed_at timestamp, line_number bigint")
HEADER_SCHEMA = "source_file string, landed_at timestamp, header array<string>, data_rows bigint"


def catalog_names(landings: DataFrame) -> DataFrame:
    """Only files named like supplier catalogs (``supplier_catalog_*.csv``)."""
    name = F.col("file_name")
    return landings.where(name.startswith(NAME_PREFIX) & name.endswith(NAME_SUFFIX))


def latest_landings(catalog_files: DataFrame) -> DataFrame:
    """The most recent landing of each catalog file name."""
    return latest_per_key(catalog_names(catalog_files), ["file_name"],
                          desc_order(["landed_at", "content"]))


def earliest_landings(catalog_files: DataFrame) -> DataFrame:
    """The first landing of each catalog file name (later landings are ignored)."""
    return latest_per_key(catalog_names(catalog_files), ["file_name"],
                          [F.col("landed_at").asc_nulls_last(), F.col("content").desc_nulls_last()])


def _records(content: str) -> tuple[list[str] | None, Iterator[list[str]]]:
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(content or "", newline=""))
    header = next(reader, None)
    return header, (row for row in reader if row)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = EXPECTED_COLUMNS + ["source_file", "landed_at", "line_number"]
    for batch in batches:
        out: list[tuple] = []
        for name, landed, content in zip(batch["file_name"], batch["landed_at"],
                                         batch["content"]):
            header, rows = _records(content)
            if not header:
                continue
            for number, row in enumerate(rows, start=1):
                values = dict(zip(header, row))
                out.append(tuple(values.get(c) for c in EXPECTED_COLUMNS)
                           + (name, landed, number))
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=columns)


def _header_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for name, landed, content in zip(batch["file_name"], batch["landed_at"],
                                         batch["content"]):
            header, rows = _records(content)
            out.append((name, landed, list(header or []), sum(1 for _ in rows)))
        yield pd.DataFrame(out, columns=["source_file", "landed_at", "header", "data_rows"])


def parse_catalog_files(landings: DataFrame) -> DataFrame:
    """One row per data line: the seven catalog columns as text, bound by header name.

    A column absent from the header is null; a short line gives null for the
    rest; blank lines are skipped; header-only and empty files give no rows.
    """
    files = landings.select("file_name", "landed_at", "content")
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def catalog_headers(landings: DataFrame) -> DataFrame:
    """Header names and number of data lines per file."""
    files = landings.select("file_name", "landed_at", "content")
    return files.mapInPandas(_header_batches, HEADER_SCHEMA)


def catalog_csv_scan(catalog_files: DataFrame) -> DataFrame:
    """Rows of the latest landing of every catalog file, tagged with the file name."""
    parsed = parse_catalog_files(latest_landings(catalog_files))
    return parsed.select(*EXPECTED_COLUMNS, "source_file")


def csv_header_check(catalog_files: DataFrame) -> DataFrame:
    """Files with data rows whose header lacks expected columns, with the missing names.

    Looks at the same files as ``catalog_csv_scan`` (latest landing per name).
    """
    return missing_columns(latest_landings(catalog_files))


def missing_columns(landings: DataFrame) -> DataFrame:
    """Per landed file with data rows, the expected columns that its header lacks."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    heads = catalog_headers(landings).where(F.col("data_rows") > 0)
    missing = F.array_sort(F.array_except(expected, F.col("header")))
    return (heads.select("source_file", missing.alias("missing_columns"))
            .where(F.size("missing_columns") > 0))


def unseen_landings(catalog_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Earliest landing of every file name absent from the processed-files manifest.

    A name in the manifest is never read again, even when it lands again with
    new content. The manifest grows with the lake, so this is an anti join,
    not a driver-side set.
    """
    seen = manifest.select("file_name").distinct()
    return earliest_landings(catalog_files.join(seen, "file_name", "left_anti"))


def incremental_file_ingest(catalog_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parsed rows of every not-yet-processed catalog file, with its landing time."""
    parsed = parse_catalog_files(unseen_landings(catalog_files, manifest))
    return parsed.select(*EXPECTED_COLUMNS, "source_file", "landed_at")
