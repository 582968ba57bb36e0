"""The per-load pipeline, the set-wise replay and the stream agree, and loads are safe to rerun."""

from __future__ import annotations

import tempfile

import pytest

from table_checks import rows_of_spark, same_rows
from facility_analytics.operators import bi
from facility_analytics.plans import replay
from facility_analytics.plans.loads import LoadRunner, PhaseError
from facility_analytics.sources.store import TableStore, new_store_root
from helpers import facility_rows, visit_rows


def feeds(spark):
    # Made-up loads: a hospital twice in a load, one dropping out, one arriving late, null names.
    fac = facility_rows(spark, [
        dict(load_id=1, _seq=1, facility_id="100001", facility_name="Alpha", state="ca", hospital_overall_rating="4"),
        dict(load_id=1, _seq=2, facility_id="100001", facility_name="Alpha Two", state="CA", hospital_overall_rating="5"),
        dict(load_id=1, _seq=3, facility_id="100002", facility_name="Beta", state="TX"),
        dict(load_id=1, _seq=4, facility_id="100003", facility_name=None, state="TX"),
        dict(load_id=2, _seq=10, facility_id="100001", facility_name="Alpha Two", state="CA", hospital_overall_rating=None),
        dict(load_id=2, _seq=11, facility_id="100003", facility_name="Gamma", state="NY"),
        dict(load_id=2, _seq=11, facility_id="100003", facility_name="Gamma", state="NY"),
        dict(load_id=3, _seq=20, facility_id="100002", facility_name="Beta", state="TX", emergency_services="Yes"),
    ])
    vis = visit_rows(spark, [
        dict(load_id=1, _seq=5, facility_id="100001", measure_id="M1", score="1.5", end_date="06/30/2023"),
        dict(load_id=1, _seq=6, facility_id="100001", measure_id="M1", score="2.5", end_date="2023-06-30"),
        dict(load_id=1, _seq=7, facility_id="100003", measure_id="M1", score="3", end_date="06/30/2023"),
        dict(load_id=1, _seq=8, facility_id="100002", measure_id="M2", score="4", end_date=None),
        dict(load_id=1, _seq=9, facility_id="100002", measure_id="M2", score="1e7", end_date="06/30/2023"),
        dict(load_id=2, _seq=12, facility_id="100003", measure_id="M1", score="5", end_date="06/30/2023"),
        dict(load_id=2, _seq=13, facility_id="100002", measure_id="M2", score="6", end_date=None),
        dict(load_id=2, _seq=14, facility_id="100001", measure_id="M1", score="7", end_date="06/30/2022"),
        dict(load_id=3, _seq=21, facility_id="100001", measure_id="M1", score="8", end_date="06/30/2023"),
        dict(load_id=3, _seq=22, facility_id="999999", measure_id="M1", score="9", end_date="06/30/2023"),
    ])
    return fac, vis


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


@pytest.fixture(scope="module")
def loaded(spark):
    fac, vis = feeds(spark)
    runner = LoadRunner(spark, fresh_store(spark), keep_history=True)
    runner.run_all(fac, vis)
    return runner, fac, vis


def test_pipeline_equals_replay(spark, loaded):
    runner, fac, vis = loaded
    assert same_rows(rows_of_spark(runner.hospitals()), rows_of_spark(replay.current_hospitals(fac)))
    assert same_rows(rows_of_spark(runner.measures()), rows_of_spark(replay.current_measures(vis, fac)))
    assert same_rows(rows_of_spark(runner.history()), rows_of_spark(replay.hospital_snapshots(fac)))


def test_expected_tables(spark, loaded):
    runner, _, _ = loaded
    h = {r["facility_id"]: r for r in runner.hospitals().collect()}
    assert set(h) == {"100001", "100002", "100003"}
    assert h["100001"]["facility_name"] == "Alpha Two" and h["100001"]["overall_rating"] is None
    assert h["100002"]["emergency_services"] == "Y"
    m = {(r["facility_id"], r["measure_id"], r["period_end"]): r for r in runner.measures().collect()}
    # 100003's load-1 row is an orphan (its hospital arrived in load 2); 999999 never exists.
    assert len(m) == 4
    ids = sorted((r["metric_id"], r["facility_id"], str(r["period_end"])) for r in m.values())
    assert [i[0] for i in ids] == [1, 2, 3, 4]
    first = [k for k in m.values() if k["metric_id"] == 1][0]
    assert first["facility_id"] == "100001" and float(first["score"]) == 8.0


def test_run_log_counts(spark, loaded):
    runner, fac, vis = loaded
    log = {r["log_id"]: r for r in runner.run_log().collect()}
    assert [log[i]["status"] for i in (1, 2, 3)] == ["SUCCESS"] * 3
    assert [log[i]["hospitals_loaded"] for i in (1, 2, 3)] == [3, 3, 1]
    assert [log[i]["metrics_loaded"] for i in (1, 2, 3)] == [3, 3, 1]
    counts = {r["load_id"]: (r["hospitals_loaded"], r["metrics_loaded"]) for r in replay.load_counts(vis, fac).collect()}
    assert counts == {1: (3, 3), 2: (3, 3), 3: (1, 1)}
    assert all(log[i]["run_end"] >= log[i]["run_start"] for i in log)


def test_rerun_changes_nothing(spark, loaded):
    runner, fac, vis = loaded
    before_h, before_m = rows_of_spark(runner.hospitals()), rows_of_spark(runner.measures())
    assert runner.run_all(fac, vis) == []
    # Applying the last load again on top of itself leaves the same rows.
    again = LoadRunner(spark, runner.store)
    again.run_load(3, replay.cleaned_hospital_rows(fac).where("load_id = 3").first()["as_of"],
                   fac.where("load_id = 3"), vis.where("load_id = 3"))
    assert same_rows(rows_of_spark(runner.hospitals()), before_h)
    assert same_rows(rows_of_spark(runner.measures()), before_m)


def test_strict_mode_fails_phase_and_keeps_tables(spark):
    fac, vis = feeds(spark)
    runner = LoadRunner(spark, fresh_store(spark), strict=True)
    with pytest.raises(PhaseError):
        runner.run_load(1, replay.cleaned_hospital_rows(fac).first()["as_of"], fac.where("load_id = 1"), vis.where("load_id = 1"))
    log = runner.run_log().first()
    assert log["status"] == "FAILED" and log["hospitals_loaded"] is None and "facility name" in log["error_message"]
    assert runner.hospitals().count() == 0
    # Load 3 has clean hospitals; its measures are fine too.
    ok = runner.run_load(3, replay.cleaned_hospital_rows(fac).where("load_id = 3").first()["as_of"],
                         fac.where("load_id = 3"), vis.where("load_id = 3"))
    assert ok.status == "SUCCESS"


def test_measure_failure_keeps_hospitals(spark):
    fac, vis = feeds(spark)
    ok_hospitals = fac.where("load_id = 1 AND facility_name IS NOT NULL")
    runner = LoadRunner(spark, fresh_store(spark), strict=True)
    with pytest.raises(PhaseError):
        runner.run_load(1, replay.cleaned_hospital_rows(fac).first()["as_of"], ok_hospitals, vis.where("load_id = 1"))
    log = runner.run_log().first()
    assert log["status"] == "FAILED" and log["hospitals_loaded"] == 3 and log["metrics_loaded"] is None
    assert runner.hospitals().count() == 2 and runner.measures().count() == 0


def test_change_counts_match_snapshot_comparison(spark):
    fac, _ = feeds(spark)
    runner = LoadRunner(spark, fresh_store(spark), hospital_mode="changed", with_measures=False)
    runner.run_all(fac, None)
    got = rows_of_spark(runner.changes())
    want = rows_of_spark(bi.changes_per_load(replay.hospital_snapshots(fac), ["facility_name", "overall_rating", "emergency_services"]))
    assert same_rows(got, want)
    d = {(r[0], r[1]): r[2] for r in got}
    assert d[(1, "inserted")] == 2 and d[(2, "updated")] == 1 and d[(2, "inserted")] == 1 and d[(3, "updated")] == 1


def test_legacy_keys_reinsert_missing_period_ends(spark):
    fac, vis = feeds(spark)
    legacy = replay.legacy_measures(vis, fac).collect()
    nulls = [r for r in legacy if r["period_end"] is None]
    assert len(nulls) == 2
    assert sorted(r["metric_id"] for r in legacy) == list(range(1, len(legacy) + 1))


def test_quarantine_and_orphans(spark):
    fac, vis = feeds(spark)
    q = {(r["dataset"], r["_seq"]): r["reasons"] for r in replay.quarantine_report(vis, fac).collect()}
    assert q[("facilities", 4)] == ["no_name"]
    assert q[("visits", 7)] == ["orphan"]
    assert q[("visits", 9)] == ["score_range"]
    assert q[("visits", 22)] == ["orphan"]
    orphans = {r["_seq"] for r in replay.orphan_measures(vis, fac).collect()}
    assert orphans == {7, 22}


def test_landed_pages_load_equals_replay_with_pages_last(spark):
    from table_checks import sf_dir
    from facility_analytics.plans import jobs
    from facility_analytics.sources import feeds as feed_io
    from pyspark.sql import functions as F

    d = sf_dir("sf0.001")
    got = jobs.load_landed_pages_job(spark, d)
    fac, vis = jobs.facility_feed(spark, d), jobs.visit_feed(spark, d)
    page_h, page_v = feed_io.pages_as_feeds(jobs.read_raw(spark, d, "feed_pages"))
    top = max(fac.agg(F.max("_seq")).first()[0], vis.agg(F.max("_seq")).first()[0]) + 1
    # Page rows arrive after every feed row; shifting their order keeps it within the load.
    all_h = fac.unionByName(page_h.withColumn("_seq", F.col("_seq") + top))
    all_v = vis.unionByName(page_v.withColumn("_seq", F.col("_seq") + top))
    want = replay.current_measures(all_v, all_h)
    assert same_rows(rows_of_spark(got), rows_of_spark(want))


def test_tables_do_not_depend_on_partitioning(spark):
    from table_checks import sf_dir
    from facility_analytics.plans import jobs

    d = sf_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of_spark(jobs.measures(spark, d)), rows_of_spark(jobs.state_summary_job(spark, d))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for m, s in results[1:]:
        assert same_rows(m, results[0][0])
        assert s == results[0][1]


def test_a_rerun_after_a_failed_load_gives_the_tables_of_one_clean_run(spark):
    """Load 2 fails in its measure phase, load 3 goes through, and the rerun applies both again."""
    def outcome(runner):
        tables = [runner.hospitals(), runner.measures(), runner.quarantine(), runner.store.read_parts("orphans", "load_id long, _seq long, facility_id string, measure_id string")]
        return [sorted(map(repr, rows_of_spark(t.select(*sorted(t.columns))))) for t in tables]

    clean = LoadRunner(spark, TableStore(spark, new_store_root(spark, "clean")))
    clean.run_all(*feeds(spark))
    broken = LoadRunner(spark, TableStore(spark, new_store_root(spark, "broken")))
    phase = broken._measure_phase

    def failing(load_id, *rest):
        if load_id == 2:
            raise RuntimeError("made up for the test")
        return phase(load_id, *rest)

    broken._measure_phase = failing
    with pytest.raises(RuntimeError):
        broken.run_all(*feeds(spark))
    broken.run_all(*feeds(spark), continue_on_failure=True)
    broken._measure_phase = phase
    assert [r.load_id for r in broken.run_all(*feeds(spark))] == [2, 3]
    assert outcome(broken) == outcome(clean)
    assert broken.run_all(*feeds(spark)) == []
