"""Replaying loading runs in batches must give the same fact as one full build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storefold import schemas
from storefold.operators import incremental, marts, staging
from storefold.plans import replay
from storefold.session import fresh_folder

UTC = dt.timezone.utc
AS_OF = dt.date(2025, 3, 31)


def at(month, day, hour=0):
    return dt.datetime(2025, month, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def inputs(spark):
    def order(i, qty, placed, updated, op, run, code="SEK"):
        return (i, 5, 6, "n", "c", "s", qty, 2.0, code, "S-2", placed, updated, op, run)

    changes = spark.createDataFrame([
        order(1, 1, at(1, 5), at(1, 5), "I", "jan"), order(2, 1, at(1, 5), at(1, 5), "I", "jan"),
        order(3, 1, at(1, 6), None, None, "jan"), order(4, 1, at(2, 20), at(1, 7), "I", "jan"),
        order(1, 9, at(1, 5), at(2, 2), "U", "feb"), order(2, 1, at(1, 5), at(2, 2), "D", "feb"),
        order(3, 1, at(2, 3), at(2, 3), "U", "mar"), order(5, 2, at(1, 9), at(1, 9), "I", "unlogged")],
        schemas.ORDER_CHANGES)
    rates = spark.createDataFrame([
        ("SEK", 0.1, "USD", "2025-01-05", "2025-01-05T01:00:00+00:00", "jan"),
        ("SEK", 0.3, "USD", "2025-01-05", "2025-03-01T01:00:00+00:00", "mar")], schemas.FX_RATES)
    runs = spark.createDataFrame([(r, at(m, 8)) for m, r in enumerate(("jan", "feb", "mar"), 1)],
                                 "run_id string, start_time timestamp")
    return changes, rates, runs


def rebuilt(changes, rates, as_of=AS_OF):
    return sorted(marts.fact_orders(marts.orders_enriched(
        staging.stg_orders(changes, as_of), staging.stg_exchange_rates(rates))).collect())


def test_a_stopped_replay_goes_on_and_equals_a_full_build(spark, inputs, monkeypatch):
    changes, rates, _ = inputs
    root, swap, calls = fresh_folder(spark, "replay"), incremental.swap_in, []

    def stops_once(spark, table, work):
        calls.append(work)
        done = swap(spark, table, work)
        if len(calls) == 2:
            raise RuntimeError("made to stop after the second batch was swapped in, before it was noted")
        return done

    monkeypatch.setattr(incremental, "swap_in", stops_once)
    with pytest.raises(RuntimeError):
        replay.replay_fact(spark, root, *inputs, AS_OF)
    early = ["jan", "feb"]
    assert sorted(incremental.read_fact(spark, f"{root}/marts/fact_orders").collect()) == rebuilt(
        changes.where(changes.pipeline_run_id.isin(early)), rates.where(rates.pipeline_run_id.isin(early)),
        dt.date(2025, 2, 8))
    fact = replay.replay_fact(spark, root, *inputs, AS_OF)
    assert [c[-1] for c in calls] == ["0", "1", "1", "2"]
    assert sorted(fact.collect()) == rebuilt(changes, rates)


def test_runs_without_a_log_form_one_batch(spark, inputs):
    changes, rates, runs = inputs
    fact = replay.replay_fact(spark, fresh_folder(spark, "replay"), changes, rates, runs.limit(0), AS_OF, "week")
    assert sorted(fact.collect()) == rebuilt(changes, rates)


def test_a_batch_reads_only_orders_that_it_can_change(spark, inputs):
    root = fresh_folder(spark, "replay")
    replay.replay_fact(spark, root, *inputs, AS_OF)
    read = [{(r.order_id, r.quantity) for r in spark.read.parquet(f"{root}/staging/batch-{b}/versions").collect()}
            for b in range(3)]
    # February: two new versions, and order 4 falls due. March: the new rate of 5 January.
    assert read == [{(1, 1), (2, 1), (3, 1), (4, 1)}, {(1, 9), (2, 1)}, {(1, 9), (2, 1), (3, 1), (4, 1), (5, 2)}]


def test_an_old_version_that_arrives_late_changes_nothing(spark, inputs):
    changes, rates, runs = inputs
    late = changes.where("order_id = 1 and quantity = 1").withColumn("pipeline_run_id", F.lit("mar"))
    fact = replay.replay_fact(spark, fresh_folder(spark, "replay"), changes.unionByName(late), rates, runs, AS_OF)
    assert sorted(fact.collect()) == rebuilt(changes, rates)
