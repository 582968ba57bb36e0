"""Steps whose rows are read more than once are saved, and large values are handled one at a time."""

from __future__ import annotations

import pandas as pd

from facility_analytics.plans import jobs
from facility_analytics.sources import feeds
from helpers import facility_rows, visit_rows


def made_up_tables(spark, folder):
    """Two invented hospitals with a measure each, over two loads."""
    hospitals = [
        {"load_id": load, "_seq": load * 100 + n, "facility_id": f"01000{n}", "facility_name": f"Made-up {load}", "state": "AL"}
        for load in (1, 2) for n in (1, 2)
    ]
    measures = [
        {"load_id": load, "_seq": load * 100 + n, "facility_id": f"01000{n}", "measure_id": "M_1", "score": str(load * n), "end_date": "03/31/2023"}
        for load in (1, 2) for n in (1, 2)
    ]
    facility_rows(spark, hospitals).write.parquet(f"{folder}/facility_feed.parquet")
    visit_rows(spark, measures).write.parquet(f"{folder}/visit_feed.parquet")
    spark.createDataFrame([], jobs.schemas.RUN_EVENTS).write.parquet(f"{folder}/run_events.parquet")
    return str(folder)


def test_pages_are_parsed_one_at_a_time():
    body = '{"results": [{"state": "AL"}]}'
    parsed = list(feeds.parsed_bodies(iter([pd.Series([body, None, body])])))
    assert [len(p) for p in parsed] == [1, 1, 1]
    assert parsed[0][0][0]["state"] == "AL" and parsed[1][0] is None


def test_averages_read_saved_rows(spark, tmp_path):
    got = jobs.state_measure_averages_job(spark, made_up_tables(spark, tmp_path))
    assert got.inputFiles() == []
    assert [(r.state, r.measure_id, float(r.avg_score), r.record_count) for r in got.collect()] == [("AL", "M_1", 3.0, 2)]


def test_snapshot_reads_saved_tables(spark, tmp_path, monkeypatch):
    seen, build = [], jobs.dashboard.dashboard_snapshot
    monkeypatch.setattr(jobs.dashboard, "dashboard_snapshot", lambda h, m, *rest: seen.extend([h, m]) or build(h, m, *rest))
    row = jobs.dashboard_snapshot_job(spark, made_up_tables(spark, tmp_path)).first()
    assert [table.inputFiles() for table in seen] == [[], []]
    assert row.metrics_count == 2 and row.kpi.total_hospitals == 2


def test_changes_are_written_load_by_load(spark, tmp_path):
    got = jobs.table_changes_job(spark, made_up_tables(spark, tmp_path))
    assert not any("load_id=" in file for file in got.inputFiles())
    updates = [(r.load_id, r.attribute, r.old_value, r.new_value) for r in got.where("action = 'update' and dataset = 'measures'").collect()]
    assert sorted(updates) == [(2, "score", "1.00", "2.00"), (2, "score", "2.00", "4.00")]
