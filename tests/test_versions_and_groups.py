"""Intervals and stored groups answer what the full tables would."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from facility_analytics import schemas
from facility_analytics.operators import bi, quality_groups, summaries, versions
from facility_analytics.plans import jobs, replay
from facility_analytics.plans.loads import LoadRunner
from facility_analytics.sources.store import TableStore, new_store_root
from helpers import LOAD_STARTS, facility_rows
from table_checks import norm, rows_of_spark, same_rows, sf_dir


@pytest.fixture(scope="module")
def feed(spark):
    return jobs.facility_feed(spark, sf_dir("odd")).checkpoint()


def test_intervals_by_hand(spark):
    # Made-up loads: a name changes and changes back, a load lacks one hospital, a state moves.
    rows = [
        dict(load_id=1, _seq=1, facility_id="1", facility_name="A", state="CA", hospital_overall_rating="5"),
        dict(load_id=1, _seq=2, facility_id="2", facility_name="B", state="CA"),
        dict(load_id=2, _seq=3, facility_id="1", facility_name="a", state="CA", hospital_overall_rating="5"),
        dict(load_id=3, _seq=4, facility_id="1", facility_name="A", state="TX", hospital_overall_rating="4"),
        dict(load_id=3, _seq=5, facility_id="2", facility_name="B", state="CA"),
    ]
    fac = facility_rows(spark, rows)
    got = versions.hospital_versions(replay.hospital_snapshots(fac))
    start = {load: at.replace(tzinfo=None) for load, at in LOAD_STARTS.items()}
    assert sorted(tuple(r) for r in got.select("facility_id", "version", "valid_from", "valid_to", "facility_name").collect()) == [
        ("1", 1, start[1], start[2], "A"), ("1", 2, start[2], start[3], "a"), ("1", 3, start[3], None, "A"), ("2", 1, start[1], None, "B"),
    ]
    loads = spark.createDataFrame(list(start.items()), "load_id long, as_of timestamp_ntz")
    trend = versions.state_trend(got, loads).select("load_id", "state", "total_hospitals", "avg_rating", "rating_change")
    assert sorted(tuple(r) for r in trend.collect()) == [
        (1, "CA", 2, Decimal("5.00"), None), (2, "CA", 2, Decimal("5.00"), Decimal("0.00")), (3, "CA", 1, None, None),
        (3, "TX", 1, Decimal("4.00"), None),
    ]


def test_table_as_of_any_moment(spark, feed):
    held = versions.hospital_versions(replay.hospital_snapshots(feed)).checkpoint()
    for at in (r.at for r in feed.groupBy("load_id").agg(F.max("fetched_at").alias("at")).collect()[:3]):
        want = replay.current_hospitals(feed.where(F.col("fetched_at") <= F.lit(at))).drop("updated_at")
        assert same_rows(rows_of_spark(versions.as_of(held, at)), rows_of_spark(want))
    assert versions.as_of(held, datetime(2000, 1, 1)).count() == 0


def test_state_trend_equals_a_summary_after_each_load(spark, feed):
    trend = [norm(tuple(r)) for r in jobs.state_trend_job(spark, sf_dir("odd")).collect()]
    for load in (1, 4, 8):
        want = summaries.state_summary(replay.current_hospitals(feed.where(F.col("load_id") <= load)))
        assert sorted(r[2:7] for r in trend if r[0] == load) == sorted(norm(tuple(r)) for r in want.collect())
    averages = {(r[0], r[2]): r[5] for r in trend}
    for load, _, state, *_, average, _, change in trend:
        before = averages.get((load - 1, state))
        assert change == (None if before is None or average is None else pytest.approx(average - before))


def test_loads_keep_the_state_summary(spark, feed):
    runner = LoadRunner(spark, TableStore(spark, new_store_root(spark, "summary")), with_measures=False)
    for load in (1, 2, 3):
        at = LOAD_STARTS[load].replace(tzinfo=None)
        runner.run_load(load, at, feed.where(F.col("load_id") == load), None)
        assert rows_of_spark(runner.state_summary()) == rows_of_spark(summaries.state_summary(runner.hospitals()))
    runner.run_load(3, at + timedelta(days=1), feed.where("load_id = 3"), None)  # applied again
    assert rows_of_spark(runner.state_summary()) == rows_of_spark(summaries.state_summary(runner.hospitals()))


def test_stored_groups_answer_every_selection(spark):
    joined = jobs.measures_joined(spark, sf_dir("odd")).checkpoint()
    groups = quality_groups.quality_groups(joined).checkpoint()
    cube = {}
    for r in quality_groups.quality_cube(groups).collect():
        cube.setdefault(r.grouped_by, []).append(r)
    assert len(cube) == 16
    for size in range(5):
        for by in combinations(quality_groups.SLICERS, size):
            if size in (2, 3) and by[0] != "state":
                continue
            want = {tuple(r[c] for c in by): r for r in bi.quality_measures(joined, by=list(by)).collect()}
            exact = {tuple(r[c] for c in by): r.n for r in joined.groupBy(*by).agg(F.count_distinct("facility_id").alias("n")).collect()}
            got = cube[",".join(by)]
            assert len(got) == len(want)
            for r in got:
                key = tuple(r[c] for c in by)
                assert norm(tuple(r)[5:14]) == norm(tuple(want[key])[size:])
                assert abs(r.hospitals - exact[key]) <= max(1, 0.05 * exact[key])
    slicers = {"state": ["CA", "TX"], "hospital_type": ["Acute Care Hospitals"]}
    sliced = quality_groups.sliced_measures(groups, slicers).drop("hospitals")
    assert same_rows(rows_of_spark(sliced), rows_of_spark(bi.quality_measures(joined, slicers)))


def test_groups_of_no_rows(spark):
    columns = [*schemas.MEASURES.fields, *(f for f in schemas.HOSPITALS.fields if f.name in ("state", "hospital_type"))]
    groups = quality_groups.quality_groups(spark.createDataFrame([], schemas.StructType(columns)))
    assert quality_groups.quality_cube(groups).collect() == [] == quality_groups.box_plots(groups).collect()
