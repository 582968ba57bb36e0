"""Upserts rewrite only the buckets that they touch, and end in the same tables as a full replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facility_analytics.plans import replay
from facility_analytics.plans.loads import LoadRunner
from facility_analytics.sources.store import TableStore, new_store_root
from facility_analytics.streaming import incremental
from helpers import LOAD_STARTS, facility_rows, visit_rows
from table_checks import rows_of_spark, same_rows

IDS = [str(100_000 + i) for i in range(40)]


def feeds(spark):
    # Made-up feeds: a full load, then a load with one facility only.
    fac = [dict(load_id=1, _seq=i, facility_id=f, facility_name=f"H{f}", state="CA") for i, f in enumerate(IDS)]
    vis = [dict(load_id=1, _seq=100 + i, facility_id=f, measure_id="M1", score=str(i), end_date="06/30/2023") for i, f in enumerate(IDS)]
    fac += [dict(load_id=2, _seq=200, facility_id=IDS[7], facility_name="New name", state="TX")]
    vis += [
        dict(load_id=2, _seq=201, facility_id=IDS[7], measure_id="M1", score="99", end_date="06/30/2023"),
        dict(load_id=2, _seq=202, facility_id=IDS[7], measure_id="M2", score="98", end_date=None),
    ]
    return facility_rows(spark, fac), visit_rows(spark, vis)


def changed(before, after):
    return [b for b in after if after[b] != before.get(b)]


def places(table):
    return {p.bucket: p.path for p in table._places(None)}


def test_a_load_with_one_facility_rewrites_one_bucket(spark):
    fac, vis = feeds(spark)
    runner = LoadRunner(spark, TableStore(spark, new_store_root(spark, "buckets")), buckets=8)
    tables = runner.hospital_table, runner.measure_table
    runner.run_load(1, LOAD_STARTS[1].replace(tzinfo=None), fac.where("load_id = 1"), vis.where("load_id = 1"))
    before = [places(t) for t in tables]
    assert [len(p) for p in before] == [8, 8]
    runner.run_load(2, LOAD_STARTS[2].replace(tzinfo=None), fac.where("load_id = 2"), vis.where("load_id = 2"))
    assert [len(changed(b, places(t))) for b, t in zip(before, tables)] == [1, 1]
    assert same_rows(rows_of_spark(runner.hospitals()), rows_of_spark(replay.current_hospitals(fac)))
    assert same_rows(rows_of_spark(runner.measures()), rows_of_spark(replay.current_measures(vis, fac)))
    found = runner.measure_table.lookup(IDS[7])
    assert len(found.inputFiles()) == 1 and sorted(r.metric_id for r in found.collect()) == [8, 41]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_micro_batches_in_any_order_equal_a_replay(spark, order):
    fac, vis = feeds(spark)
    both = fac.withColumn("dataset", F.lit("facilities")).unionByName(vis.withColumn("dataset", F.lit("visits")), allowMissingColumns=True)
    store = TableStore(spark, new_store_root(spark, "buckets"))
    for number, load in enumerate(order):
        before = [places(t) for t in incremental.state_tables(spark, store)]
        incremental.apply_batch(spark, store, both.where(F.col("load_id") == load), number)
        if load == 2:
            assert [len(changed(b, places(t))) for b, t in zip(before, incremental.state_tables(spark, store))] == [1, 1]
    incremental.apply_batch(spark, store, both.where(F.col("load_id") == order[1]), 1)  # delivered again
    hospitals, measures = incremental.published_tables(spark, store.root)
    assert same_rows(rows_of_spark(hospitals), rows_of_spark(replay.current_hospitals(fac)))
    assert same_rows(rows_of_spark(measures), rows_of_spark(replay.current_measures(vis, fac)))


def test_versions_are_published_together_or_not_at_all(spark):
    store = TableStore(spark, new_store_root(spark, "buckets"))
    one = spark.range(1)
    with pytest.raises(RuntimeError), store.published_together():
        store.write("a", 1, one)
        raise RuntimeError("made up for the test")
    with store.published_together():
        store.write("b", 1, one)
    again = TableStore(spark, store.root)
    for s in (store, again):
        assert s.latest_version("a") is None and s.latest_version("b") is not None
