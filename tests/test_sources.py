"""Sources: CSV parsing by header and payload flattening, against brute-force Python."""

import csv
import datetime as dt
import io
import json

from storefold import schemas
from storefold.sources import catalog_csv

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up supplier files: reordered, missing and extra columns, quotes, CRLF, a BOM.
FILES = [
    ("supplier_catalog_2026_01_a.csv",
     'product_id,product_name,category,subcategory,brand,supplier_id,unit_cost\r\n'
     '1,"Lamp, tall",Home,Lamps,"The ""Best"" Co",3,4.50\r\n\r\n2,Mug,Home,Cups,B,4\r\n'),
    ("supplier_catalog_2026_01_b.csv",
     'category,brand,product_name,unit_cost,supplier_id,product_id,subcategory\n'
     'Toys,K,"Kite\nlong",1.0,9,7,Kites\n'),
    ("supplier_catalog_2026_02_c.csv", 'product_id,product_name,category,subcategory,supplier_id\n8,X,Y,Z,1\n'),
    ("supplier_catalog_2026_02_d.csv", '﻿product_id,product_name,category,subcategory,brand,supplier_id,unit_cost,notes\n9,A,B,C,D,1,2,n\n'),
    ("supplier_catalog_2026_03_e.csv", 'product_id,product_name,category,subcategory,brand,supplier_id,unit_cost\r\n'),
    ("supplier_catalog_2026_03_f.csv", ''),
    ("notes.txt", 'product_id\n1\n'),
]


def _files(spark):
    return spark.createDataFrame([(n, T0, c) for n, c in FILES], schemas.CATALOG_FILES)


def _brute_force():
    out = []
    for name, content in FILES:
        if not (name.startswith("supplier_catalog_") and name.endswith(".csv")):
            continue
        for row in csv.DictReader(io.StringIO(content, newline="")):
            out.append(tuple(row.get(c) for c in catalog_csv.EXPECTED_COLUMNS) + (name,))
    return sorted(out, key=repr)


def test_csv_scan_binds_by_header_name(spark):
    got = sorted((tuple(r) for r in catalog_csv.catalog_csv_scan(_files(spark)).collect()),
                 key=repr)
    assert got == _brute_force()


def test_header_check_reports_missing_columns(spark):
    got = {r.source_file: r.missing_columns
           for r in catalog_csv.csv_header_check(_files(spark)).collect()}
    assert got == {"supplier_catalog_2026_02_c.csv": ["brand", "unit_cost"],
                   "supplier_catalog_2026_02_d.csv": ["product_id"]}


def test_unseen_landings_read_each_name_once(spark):
    later = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    files = _files(spark).unionByName(spark.createDataFrame(
        [("supplier_catalog_2026_01_a.csv", later, "product_id\n99\n")], schemas.CATALOG_FILES))
    seen = spark.createDataFrame([("supplier_catalog_2026_01_b.csv", T0)], schemas.SEEN_FILES)
    rows = catalog_csv.incremental_file_ingest(files, seen).collect()
    names = {r.source_file for r in rows}
    assert "supplier_catalog_2026_01_b.csv" not in names
    assert {r.product_id for r in rows if r.source_file == "supplier_catalog_2026_01_a.csv"} == {
        "1", "2"}


# Made-up rate API bodies, including broken ones.
BODIES = [
    '{"base": "USD", "timestamp": 1767225600, "rates": {"EUR": 0.92, "gbp": "n/a", "JPY": null}}',
    '{"timestamp": 1767225600.9, "rates": {"CHF": "0.8"}}',
    '{"base": "EUR", "rates": {"USD": 1.1}}',
    '{"rates": {}}',
    '{"rates": {"EUR": 1}',
    '[1, 2]',
]


def _flatten_brute_force():
    out = []
    for pid, body in enumerate(BODIES):
        try:
            d = json.loads(body)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        day = dt.datetime.fromtimestamp(int(d.get("timestamp") or 0), dt.timezone.utc).date()
        for k, v in (d.get("rates") or {}).items():
            try:
                rate = float(v) if v is not None else None
            except (TypeError, ValueError):
                rate = None
            out.append((pid, k, rate, d.get("base") or "USD", day.isoformat()))
    return sorted(out, key=repr)
