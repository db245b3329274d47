"""Ingestion runs, sinks and streams on small invented batches."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import analytics
from storefold.plans import ingest
from storefold.session import fresh_folder
from storefold.sources import bronze, catalog_csv

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 5, 4, 12, tzinfo=UTC)
DAY = NOW.date()


def orders(spark, *rows):
    """Orders from (id, quantity), placed at a time with microseconds."""
    at = dt.datetime(2026, 5, 3, 1, 2, 3, 456789, tzinfo=UTC)
    return spark.createDataFrame([(i, 5, 6, "n", "c", "s", q, 2.5, "SEK", "S-2", at, at, "I", "old")
                                  for i, q in rows], schemas.ORDER_CHANGES)


def landed(spark, root, run):
    valid = bronze.read_run(spark, bronze.run_folder(root, "bronze", "orders", DAY, run),
                            schemas.ORDER_CHANGES)
    bad = bronze.read_quarantine(spark, bronze.run_folder(root, "quarantine", "orders", DAY, run))
    return sorted(r.order_id for r in valid.collect()), bad.collect()


def test_a_corrected_rerun_leaves_no_old_rows(spark):
    root = fresh_folder(spark, "test")
    first = ingest.orders_ingest_run(orders(spark, (1, 1), (2, -1)), root, "r", DAY, NOW)
    assert (first.extracted, first.validated, first.quarantined, first.loaded) == (2, 1, 1, 1)
    ids, bad = landed(spark, root, "r")
    assert ids == [1] and bad[0].error_fields == ["quantity"]
    assert json.loads(bad[0].raw_record)["order_date"].startswith("2026-05-03T01:02:03.456789")
    again = ingest.orders_ingest_run(orders(spark, (2, 4), (3, 1)), root, "r", DAY, NOW)
    assert (again.quarantined, again.loaded) == (0, 2)
    assert landed(spark, root, "r") == ([2, 3], [])


def test_no_rejects_write_no_folder(spark):
    root = fresh_folder(spark, "test")
    ingest.orders_ingest_run(orders(spark, (1, 1)), root, "r", DAY, NOW)
    assert not bronze.exists(spark, f"{root}/quarantine")
    only_bad = ingest.orders_ingest_run(orders(spark, (1, 0)), root, "s", DAY, NOW)
    assert (only_bad.loaded, only_bad.quarantined) == (0, 1)
    assert landed(spark, root, "s")[0] == []


def test_json_lines_keep_microseconds(spark):
    root = fresh_folder(spark, "test")
    rows = orders(spark, (1, 1))
    path = bronze.write_bronze(rows, root, "orders", DAY, "r", fmt="json")
    assert bronze.read_run(spark, path, schemas.ORDER_CHANGES, "json").collect() == rows.collect()


CSV = "product_id,product_name,category,subcategory,brand,supplier_id,unit_cost\n{},Rake,Garden,Tools,B,4,2.5\n"


def files(spark, *rows):
    return spark.createDataFrame([(n, NOW + dt.timedelta(days=d), c) for n, d, c in rows],
                                 schemas.CATALOG_FILES)


def test_each_catalog_file_is_read_once(spark):
    root = fresh_folder(spark, "test")
    first = files(spark, ("supplier_catalog_a.csv", 0, CSV.format(1)), ("supplier_catalog_a.csv", 2, CSV.format(2)))
    assert [r.product_id for r in ingest.read_new_files(first, root, NOW).collect()] == ["1"]
    more = first.union(files(spark, ("supplier_catalog_b.csv", 3, CSV.format(3).replace("brand", "make"))))
    assert [r.product_id for r in ingest.read_new_files(more, root, NOW).collect()] == ["3"]
    assert ingest.read_new_files(more, root, NOW).count() == 0


def test_catalog_run_reports_missing_columns_and_survives_a_replay(spark):
    root = fresh_folder(spark, "test")
    batch = files(spark, ("supplier_catalog_b.csv", 0, CSV.format(3).replace("brand", "make")))
    run = lambda: ingest.catalog_ingest_run(batch, ingest.read_manifest(spark, root), root, "r", DAY, NOW,
                                            keep_parsed=True)
    run()
    report = spark.read.json(ingest.header_report_path(root, DAY, "r")).first()
    assert (report.source_file, report.missing_columns) == ("supplier_catalog_b.csv", ["brand"])
    assert run().extracted == 0
    assert spark.read.parquet(ingest.parsed_path(root, DAY, "r")).count() == 1


def test_a_repeated_run_keeps_its_files_when_more_have_landed(spark):
    root = fresh_folder(spark, "test")
    first = files(spark, ("supplier_catalog_a.csv", 0, CSV.format(1)))
    both = first.union(files(spark, ("supplier_catalog_b.csv", 1, CSV.format(2))))
    run = lambda batch, run_id: ingest.catalog_ingest_run(batch, ingest.read_manifest(spark, root), root,
                                                          run_id, DAY, NOW)
    landed_ids = lambda run_id: sorted(r.product_id for r in spark.read.parquet(
        bronze.run_folder(root, "bronze", "supplier_catalog", DAY, run_id)).collect())
    run(first, "r")
    assert run(both, "r").loaded == 2 and landed_ids("r") == [1, 2]
    assert run(both, "r").extracted == 0 and landed_ids("r") == [1, 2]
    assert run(both, "other").extracted == 0
    with pytest.raises(ValueError, match="supplier_catalog_[ab].csv"):
        run(files(spark, ("supplier_catalog_c.csv", 2, CSV.format(3))), "r")
    assert landed_ids("r") == [1, 2]


def test_sketches_count_small_groups_exactly(spark):
    rows = spark.range(0, 99 * 100).selectExpr("id % 99 g", "int(id / 99) % (g + 1) v")
    counts = rows.groupBy("g").agg(analytics.approx_distinct("v").alias("n")).collect()
    assert all(r.n == r.g + 1 for r in counts)
    many = spark.range(50_000).agg(analytics.approx_distinct("id")).first()[0]
    assert abs(many - 50_000) < 2500
    assert spark.range(3).selectExpr("null v").selectExpr("int(v) v").agg(
        analytics.approx_distinct("v")).first()[0] == 0


def test_a_redrive_recovers_orders_whose_currency_only_needed_cleaning(spark):
    root = fresh_folder(spark, "test")
    rows = orders(spark, (1, 1), (1, 1), (2, -1), (3, 1)).withColumn("currency_code", F.lit(" sek\n"))
    batch = rows.union(orders(spark, (4, 1), (5, 0)))
    ingest.orders_ingest_run(batch, root, "r", DAY, NOW)
    found = ingest.redrive_orders(spark, root, DAY, "r", "again", NOW)
    expected = orders(spark, (1, 1), (1, 1), (3, 1)).withColumn("pipeline_run_id", F.lit("again"))
    assert sorted(found.collect()) == sorted(expected.collect())
    left = {json.loads(r.raw_record)["order_id"]: r.error_fields for r in landed(spark, root, "r")[1]}
    assert left == {2: ["currency_code", "quantity"], 5: ["quantity"]}
    assert ingest.redrive_orders(spark, root, DAY, "r", "third", NOW).count() == 0
    assert len(landed(spark, root, "r")[1]) == 2


def test_few_catalog_files_take_few_tasks(spark, monkeypatch):
    # Made up for this test.
    files = spark.createDataFrame(
        [(f"supplier_catalog_{i}.csv", NOW, f"product_id,product_name\n{i},Lamp") for i in range(3)],
        "file_name string, landed_at timestamp, content string")
    root, parse, parts = fresh_folder(spark, "lake"), catalog_csv.parse_catalog_files, []

    def counted(landings):
        parts.append(landings.rdd.getNumPartitions())
        return parse(landings)

    monkeypatch.setattr(catalog_csv, "parse_catalog_files", counted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        counts = ingest.catalog_ingest_run(files, ingest.read_manifest(spark, root), root, "run", "2026-11-30", NOW)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts.extracted == 3 and max(parts) <= 4
