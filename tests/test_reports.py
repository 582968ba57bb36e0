"""Summaries, run log, lookups and BI measures on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from facility_analytics import schemas
from facility_analytics.operators import bi, lookups, quality_groups, runlog, summaries


def hospitals(spark, rows):
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in schemas.HOSPITALS.fields))
    return spark.createDataFrame(full, schemas.HOSPITALS)


def test_state_summary_rounds_half_up(spark):
    h = hospitals(spark, [
        dict(facility_id="1", facility_name="a", state="CA", overall_rating=5, emergency_services="Y"),
        dict(facility_id="2", facility_name="b", state="CA", overall_rating=4),
        dict(facility_id="3", facility_name="c", state="CA"),
        dict(facility_id="4", facility_name="d", state="TX"),
        dict(facility_id="5", facility_name="e", state=None, overall_rating=1),
    ])
    rows = summaries.state_summary(h).collect()
    assert [r["state"] for r in rows] == ["CA", "TX"]
    assert rows[0]["total_hospitals"] == 3 and rows[0]["avg_rating"] == Decimal("4.50") and rows[0]["top_rated_count"] == 1
    assert rows[0]["with_emergency"] == 1 and rows[1]["avg_rating"] is None
    kpi = summaries.national_kpis(h).first()
    assert kpi["total_hospitals"] == 4 and kpi["avg_rating"] == Decimal("4.50")


def test_exact_rounding_of_41_over_40(spark):
    rows = [dict(facility_id=str(i), facility_name="x", state="CA", overall_rating=1) for i in range(39)]
    rows.append(dict(facility_id="99", facility_name="x", state="CA", overall_rating=2))
    assert summaries.state_summary(hospitals(spark, rows)).first()["avg_rating"] == Decimal("1.03")


def test_weighted_kpis_weigh_by_all_hospitals(spark):
    h = hospitals(spark, [
        dict(facility_id="1", facility_name="a", state="CA", overall_rating=5),
        dict(facility_id="2", facility_name="b", state="CA"),
        dict(facility_id="3", facility_name="c", state="CA"),
        dict(facility_id="4", facility_name="d", state="TX", overall_rating=1),
    ])
    row = summaries.weighted_kpis(h).first()
    assert row["avg_rating"] == pytest.approx(4.0) and row["total_hospitals"] == 4
    assert summaries.national_kpis(h).first()["avg_rating"] == Decimal("3.00")


def test_empty_summaries_count_zero(spark):
    h = hospitals(spark, [])
    assert tuple(summaries.completeness(h).first()) == (0, 0, 0, 0, 0)
    kpi = summaries.national_kpis(h).first()
    assert kpi["total_hospitals"] == 0 and kpi["avg_rating"] is None


def ntz(s):
    return dt.datetime.fromisoformat(s)


def runs(spark, rows):
    return spark.createDataFrame(rows, schemas.RUN_LOG)


def test_duration_counts_second_boundaries(spark):
    r = runs(spark, [
        (1, ntz("2024-01-01 00:00:00.900"), ntz("2024-01-01 00:00:01.100"), 1, 1, "SUCCESS", None),
        (2, ntz("2024-01-01 00:00:05"), None, None, None, "RUNNING", None),
    ])
    d = {x["log_id"]: x["duration_sec"] for x in runlog.run_history(r).collect()}
    assert d == {1: 1, 2: None}


def test_recent_runs_fixed_offset_and_order(spark):
    r = runs(spark, [
        (1, ntz("2024-01-01 07:59:59"), ntz("2024-01-01 08:00:00"), 1, 1, "SUCCESS", None),
        (2, ntz("2024-01-01 07:59:59"), None, None, None, "RUNNING", None),
    ])
    got = runlog.recent_runs(r).collect()
    assert [x["log_id"] for x in got] == [2, 1] and got[0]["run_start"] == "2023-12-31 23:59"


def test_last_status_blank_when_tied_runs_disagree(spark):
    r = runs(spark, [
        (1, ntz("2024-01-01 00:00:00"), ntz("2024-01-01 00:01:00"), 5, 10, "SUCCESS", None),
        (2, ntz("2024-01-02 00:00:00"), ntz("2024-01-02 00:01:00"), 5, None, "FAILED", "boom"),
        (3, ntz("2024-01-02 00:00:00"), None, None, None, "RUNNING", None),
    ])
    m = runlog.run_measures(runlog.operations_view(r)).first()
    assert m["total_runs"] == 3 and m["success_rate_pct"] == pytest.approx(100 / 3)
    assert m["avg_duration_sec"] == 60 and m["total_hospitals_loaded"] == 10 and m["total_metrics_loaded"] == 10
    assert m["last_status"] is None and m["last_run"] == ntz("2024-01-02 00:00:00")


def test_fold_run_log_events(spark):
    ev = spark.createDataFrame([
        (1, "start", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "RUNNING", None, None, None),
        (1, "end", dt.datetime(2024, 1, 1, 0, 5, tzinfo=dt.timezone.utc), "FAILED", 3, None, "x" * 5000),
        (1, "end", dt.datetime(2024, 1, 1, 0, 5, tzinfo=dt.timezone.utc), "FAILED", 3, None, "x" * 5000),
        (2, "start", dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), "RUNNING", None, None, None),
    ], schemas.RUN_EVENTS)
    got = {r["log_id"]: r for r in runlog.fold_run_log(ev).collect()}
    assert got[1]["status"] == "FAILED" and len(got[1]["error_message"]) == 4000 and got[1]["hospitals_loaded"] == 3
    assert got[2]["status"] == "RUNNING" and got[2]["run_end"] is None


def test_better_share_ignores_not_available(spark):
    j = spark.createDataFrame(
        [("M", c, Decimal("1.00")) for c in ["Better", "Same", "Worse", "Worse", "Not Available"]],
        "measure_id string, compared_to_national string, score decimal(8,2)",
    )
    row = bi.quality_measures(j).first()
    assert row["better_pct"] == pytest.approx(25.0) and row["total_records"] == 5


def test_score_distribution_interpolates(spark):
    j = spark.createDataFrame([("M", Decimal(v)) for v in ["1", "2", "3", "4", "10"]], "measure_id string, score decimal(8,2)")
    row = bi.score_distribution(j).first()
    assert (row["min_score"], row["q1"], row["median"], row["q3"], row["max_score"]) == (1.0, 2.0, 3.0, 4.0, 10.0)
    j2 = spark.createDataFrame([("M", Decimal(v)) for v in ["1", "2"]], "measure_id string, score decimal(8,2)")
    assert bi.score_distribution(j2).first()["median"] == pytest.approx(1.5)


def test_list_arguments_are_clamped(spark):
    assert lookups.clamp_int("0", 20, 1, 500) == 1
    assert lookups.clamp_int("9999", 20, 1, 500) == 500
    assert lookups.clamp_int("abc", 20, 1, 500) == 20
    h = hospitals(spark, [dict(facility_id=f"{i:06d}", facility_name=f"n{i}", state="CA") for i in range(30)])
    page = lookups.list_hospitals_page(h, state="ZZ", limit="abc")
    assert page.rows.count() == 20 and page.total.first()["total"] == 30
    with pytest.raises(lookups.InvalidArgument):
        lookups.list_hospitals_page(h, rating="4.5")


def test_pages_are_disjoint_and_cover_the_total(spark):
    h = hospitals(spark, [dict(facility_id=f"{i:06d}", facility_name=("Same" if i % 2 else "same"), state="CA") for i in range(25)])
    seen = []
    for off in (0, 10, 20):
        seen += [r["facility_id"] for r in lookups.list_hospitals(h, state="ca", limit=10, offset=off).collect()]
    assert len(seen) == 25 and len(set(seen)) == 25


def test_detail_errors(spark):
    h = hospitals(spark, [dict(facility_id="050455", facility_name="x")])
    with pytest.raises(lookups.InvalidArgument):
        lookups.hospital_detail(h, "invalid_id")
    with pytest.raises(lookups.NotFound):
        lookups.hospital_detail(h, "999999")
    assert lookups.hospital_detail(h, " 050455 ").count() == 1


def test_search_ignores_case_not_accents(spark):
    h = hospitals(spark, [dict(facility_id="1", facility_name="Cedars Medical"), dict(facility_id="2", facility_name="CÉDARS"),
                          dict(facility_id="3", facility_name="cedar")])
    assert [r["facility_id"] for r in lookups.search_hospitals(h, "CEDAR%").collect()] == ["3", "1"]


def test_approximate_quartiles_stay_within_rank_tolerance(spark):
    import math

    from table_checks import sf_dir
    from facility_analytics.plans import jobs

    d = sf_dir("sf0.01")
    joined = jobs.measures_joined(spark, d)
    scores = {}
    for r in joined.where("score IS NOT NULL").select("measure_id", "score").collect():
        scores.setdefault(r["measure_id"], []).append(float(r["score"]))
    rows = quality_groups.box_plots(quality_groups.quality_groups(joined)).collect()
    assert {r["measure_id"] for r in rows} == set(scores)
    for r in rows:
        v = sorted(scores[r["measure_id"]])
        n = len(v)
        assert r["n_scores"] == n and r["min_score"] == v[0] and r["max_score"] == v[-1]
        tol = math.ceil(0.01 * n)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = max(1, math.ceil(p * n))
            allowed = {v[k - 1] for k in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert r[name] in allowed
        assert r["q1"] <= r["median"] <= r["q3"]


def test_means_that_differ_after_the_sixth_decimal_rank_rightly(spark):
    """B's mean is smaller than A's by 1e-7; both round to the same six decimals."""
    from facility_analytics.operators import bi

    n = 100_000
    rows = spark.range(2 * n).selectExpr(
        f"if(id < {n}, 'A', 'B') as facility_id", "'x' as facility_name", "'M' as measure_id", "'Same' as compared_to_national",
        f"cast(if(id = 0, 1.01, 1.00) as decimal(8,2)) as score",
    )
    top = bi.top_facilities(rows, n=2).collect()
    assert [r.facility_id for r in top] == ["B", "A"]
    assert top[1].avg_score == 1.0000001
