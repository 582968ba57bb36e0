"""Lookups, rankings, summaries and report measures against rows worked out by hand, ties and nulls included.

The hospitals, measures and runs are made up.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from facility_analytics import schemas
from facility_analytics.operators import bi, constraints, joins, lookups, runlog, summaries

OLD, NEW, LAST = datetime(2023, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)
P23, P24 = date(2023, 6, 30), date(2024, 6, 30)
LONG_TYPE = "Critical Access Hospitals (Rural)"

HOSPITALS = [
    ("100001", "beta", "CA", "Short", "Y", 5),
    ("100002", "Alpha", "CA", LONG_TYPE, "N", 4),
    ("100003", "alpha", "CA", LONG_TYPE, None, None),
    ("100004", "Gamma", "TX", "Short", "Y", 3),
    ("100005", "Delta", "TX", None, "Y", 3),
    ("100006", "No state", None, "Short", "N", 1),
]
MEASURES = [
    (1, "100001", NEW, "M1", D("2.00"), "Better", P24),
    (2, "100001", LAST, "M1", D("1.00"), "Same", P23),
    (3, "100002", NEW, "M1", D("1.00"), "Better", P24),
    (4, "100002", NEW, "M2", None, "Better", None),
    (5, "100004", OLD, "M1", D("0.50"), "Worse", P24),
    (6, "100006", NEW, "M1", D("9.25"), None, P24),
    (7, "100003", NEW, "M2", D("-1.00"), "Not Available", P24),
    (8, "999999", NEW, "M1", D("0.10"), "Better", P24),
]
RUNS = [
    (1, datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 1), 5, 10, "SUCCESS", None),
    (2, datetime(2024, 1, 1, 12), None, None, None, "RUNNING", None),
    (3, datetime(2024, 1, 31, 12), datetime(2024, 1, 31, 12, 2), 5, None, "FAILED", "made up"),
]


def table(spark, schema, names, rows):
    made = [dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in made], schema)


@pytest.fixture(scope="module")
def tables(spark):
    def build(hospitals, measures):
        names = ["facility_id", "facility_name", "state", "hospital_type", "emergency_services", "overall_rating"]
        h = table(spark, schemas.HOSPITALS, names, hospitals)
        names = ["metric_id", "facility_id", "collected_at", "measure_id", "score", "compared_to_national", "period_end"]
        m = table(spark, schemas.MEASURES, names, measures)
        return h, m, joins.measures_with_hospital(m, h)

    return build(HOSPITALS, MEASURES), build([], [])


@pytest.fixture(scope="module")
def full(tables):
    return tables[0]


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_measures_join_their_hospital_and_drop_others(full):
    got = rows(full[2], "metric_id", "facility_name", "state", "overall_rating")
    assert sorted(got) == [
        (1, "beta", "CA", 5), (2, "beta", "CA", 5), (3, "Alpha", "CA", 4), (4, "Alpha", "CA", 4), (5, "Gamma", "TX", 3),
        (6, "No state", None, 1), (7, "alpha", "CA", None),
    ]


def test_measure_history_is_newest_first(full):
    h, m, _ = full
    columns = ["measure_id", "collected_at", "period_end"]
    assert rows(lookups.measure_history(m, h, "100001"), *columns) == [("M1", LAST, P23), ("M1", NEW, P24)]
    assert rows(lookups.measure_history(m, h, " 100002 ", "M2"), *columns) == [("M2", NEW, None)]
    assert rows(lookups.measure_history(m, h, "100001", limit=0), *columns) == [("M1", LAST, P23)]
    assert rows(lookups.measure_history(m, h, "100005")) == []
    for wrong, error in (("999999", lookups.NotFound), ("x", lookups.InvalidArgument), (None, lookups.InvalidArgument)):
        with pytest.raises(error):
            lookups.measure_history(m, h, wrong)


def test_rankings_take_the_lowest_scores_and_break_ties_by_id_and_period(full):
    j = full[2]
    assert rows(lookups.top_by_measure(j, "M1"), "facility_id", "score", "period_end") == [
        ("100004", D("0.50"), P24), ("100001", D("1.00"), P23), ("100002", D("1.00"), P24), ("100001", D("2.00"), P24), ("100006", D("9.25"), P24),
    ]
    assert rows(lookups.top_by_measure(j, "M1", state="ca ", limit=2), "facility_id") == [("100001",), ("100002",)]
    assert rows(lookups.top_by_measure_all(j, 1), "measure_id", "rank", "facility_id") == [("M1", 1, "100004"), ("M2", 1, "100003")]
    assert sorted(rows(lookups.top_by_measure_state(j, 1), "state", "measure_id", "rank", "facility_id")) == [
        ("CA", "M1", 1, "100001"), ("CA", "M2", 1, "100003"), ("TX", "M1", 1, "100004"),
    ]
    # Rows of the class without a score come first.
    assert rows(lookups.top_by_comparison(j, "M2"), "facility_id", "score") == [("100002", None)]
    assert rows(lookups.top_by_comparison(j, "M1", "Better"), "facility_id", "score") == [("100002", D("1.00")), ("100001", D("2.00"))]
    for call in (lambda: lookups.top_by_measure(j, "M 1"), lambda: lookups.top_by_measure(j, "M1", "XX"), lambda: lookups.top_by_comparison(j, "M1", "better")):
        with pytest.raises(lookups.InvalidArgument):
            call()


def test_export_pages_are_disjoint_and_add_up(full):
    pages = [lookups.export_measures_page(full[2], limit=3, offset=at) for at in (0, 3, 6, 9)]
    got = [rows(p.rows, "facility_id", "measure_id", "period_end") for p in pages]
    # By name in any case, then measure, then id, then period.
    assert sum(got, []) == [
        ("100002", "M1", P24), ("100002", "M2", None), ("100003", "M2", P24), ("100001", "M1", P23), ("100001", "M1", P24),
        ("100004", "M1", P24), ("100006", "M1", P24),
    ]
    assert list(map(len, got)) == [3, 3, 1, 0] and rows(pages[0].total) == [(7,)]
    texas = lookups.export_measures_page(full[2], state="tx")
    assert rows(texas.rows, "facility_id") == [("100004",)] and rows(texas.total) == [(1,)] and texas.limit == 1000


def test_state_drilldown_is_best_first(full):
    assert rows(lookups.state_drilldown(full[0], "ca"), "facility_id", "overall_rating") == [("100001", 5), ("100002", 4), ("100003", None)]
    assert rows(lookups.state_drilldown(full[0], "TX"), "facility_name") == [("Delta",), ("Gamma",)]


def test_distributions(full):
    h, m, _ = full
    assert rows(summaries.measure_count(m)) == [(8,)]
    assert rows(summaries.rating_distribution(h)) == [(1, 1, "1 Star"), (3, 2, "3 Star"), (4, 1, "4 Star"), (5, 1, "5 Star")]
    assert sorted(rows(summaries.emergency_distribution(h))) == [("N", 2), ("Y", 3)]
    assert rows(summaries.top_states(h)) == [("CA", 3, D("4.50")), ("TX", 2, D("3.00"))]
    assert rows(summaries.top_states(h, 1)) == [("CA", 3, D("4.50"))]
    assert rows(summaries.top_states_by_rating(h)) == [("CA", D("4.50"), 3), ("TX", D("3.00"), 2)]
    assert rows(summaries.type_distribution(h)) == [("Short", 3, "Short"), (LONG_TYPE, 2, "Critical Access Hospit...")]
    assert rows(summaries.type_distribution_by_state(h)) == [("CA", LONG_TYPE, 2), ("CA", "Short", 1), ("TX", "Short", 1)]
    assert rows(summaries.comparison_distribution(m)) == [("Better", 4), ("Not Available", 1), ("Same", 1), ("Worse", 1)]


def test_state_averages_count_scores_of_the_last_year(full):
    got = rows(summaries.state_measure_averages(full[2], datetime(2024, 1, 3)))
    assert got == [(None, "M1", D("9.250000"), 1), ("CA", "M1", D("1.333333"), 3), ("CA", "M2", D("-1.000000"), 1)]
    # The first moment of the year counts.
    assert (("TX", "M1", D("0.500000"), 1)) in rows(summaries.state_measure_averages(full[2], datetime(2024, 1, 1)))


def test_report_pages(full):
    h, _, j = full
    overview = {r[0]: r[1:] for r in rows(bi.overview_measures(h))}
    assert overview["CA"] == (3, 4.5, pytest.approx(100 / 3), 1, 1, 0, 0, 0, 1, 1) and overview[None] == (1, 1.0, 0.0, 0, 0, 1, 0, 0, 0, 0)
    assert [r[0] for r in rows(bi.overview_measures(h, {"state": ["TX"], "overall_rating": [3]}))] == ["TX"]
    # The slicer picks the groups; the figures are those of the whole state.
    context = rows(bi.state_context_measures(h, {"overall_rating": [5, 1]}))
    assert sorted(context, key=str) == [("CA", "Short", 3, 4.5, pytest.approx(100 / 3)), (None, "Short", 1, 1.0, 0.0)]
    assert sorted(rows(bi.comparison_by_state(j)), key=str) == [("CA", 3, 1, 0), ("TX", 0, 0, 1), (None, 0, 0, 0)]
    assert rows(bi.score_trend(j, {"state": ["CA"]})) == [("M1", P23, 1.0), ("M1", P24, 1.5), ("M2", None, None), ("M2", P24, -1.0)]


def test_ratings_are_compared_with_the_snapshot_before(spark):
    history = spark.createDataFrame([("a", 1, 3), ("a", 4, None), ("a", 5, 2), ("a", 6, 4), ("b", 5, 1)], "facility_id string, load_id long, overall_rating int")
    got = rows(bi.rating_trend(history.selectExpr("*", "timestamp_ntz'2024-01-01' as as_of")).drop("as_of"))
    assert sorted(got) == [("a", 1, 3, None, None), ("a", 4, None, 3, None), ("a", 5, 2, None, None), ("a", 6, 4, 2, 2), ("b", 5, 1, None, None)]


def test_runs_by_status_and_day_and_cards(spark, full):
    runs = spark.createDataFrame(RUNS, schemas.RUN_LOG)
    month = runlog.run_status_distribution(runs, datetime(2024, 1, 31, 12))
    assert sorted(rows(month)) == [("FAILED", 1), ("RUNNING", 1)]
    assert rows(runlog.load_volume_trend(runlog.operations_view(runs))) == [(date(2024, 1, 1), 10, 2), (date(2024, 1, 31), 0, 1)]
    card = bi.report_cards(full[0], full[2], runs, states=["TX"], measure_ids=["M1"]).first().asDict()
    assert card == {
        "total_hospitals": 6, "avg_rating": 3.2, "emergency_coverage_pct": 50.0, "top_rated": 1, "state_hospitals": 2, "state_avg_rating": 3.0,
        "state_emergency_pct": 100.0, "better": 0, "better_pct": 0.0, "unique_measures": 1, "total_runs": 3,
        "success_rate_pct": pytest.approx(100 / 3), "avg_duration_sec": 60.0, "last_run": datetime(2024, 1, 31, 12), "last_status": "FAILED",
    }


def test_views_answer_sql(spark, full):
    names = bi.register_views(spark, full[0], full[2], spark.createDataFrame(RUNS, schemas.RUN_LOG))
    counts = {page: spark.sql(f"SELECT count(*) FROM {view}").first()[0] for page, view in names.items()}
    assert counts == {"overview": 6, "state": 2, "quality": 7, "operations": 3}
    assert spark.sql(f"SELECT duration_sec, run_date FROM {names['operations']} WHERE log_id = 3").first() == (120, date(2024, 1, 31))


def test_broken_table_rules(spark, full):
    h = full[0].unionByName(table(spark, schemas.HOSPITALS, ["facility_id", "emergency_services", "overall_rating"], [("100001", "X", 6)]))
    got = rows(constraints.check_constraints(h, constraints.HOSPITAL_CHECKS, key=["facility_id"]), "facility_id", "broken")
    assert sorted(got) == [
        ("100001", ["facility_name_not_null", "emergency_services_y_n", "overall_rating_1_to_5", "primary_key"]), ("100001", ["primary_key"]),
    ]
    orphans = constraints.check_constraints(full[1], constraints.MEASURE_CHECKS, ["metric_id"], (full[0], ["facility_id"]))
    assert rows(orphans, "metric_id", "broken") == [(8, ["foreign_key"])]
    runs = spark.createDataFrame([*RUNS, (4, LAST, None, None, None, "DONE", None)], schemas.RUN_LOG)
    assert rows(constraints.check_constraints(runs, constraints.RUN_LOG_CHECKS, ["log_id"]), "log_id", "broken") == [(4, ["status_value"])]


def test_empty_tables(tables):
    h, m, j = tables[1]
    assert rows(summaries.measure_count(m)) == [(0,)]
    empty = [
        summaries.rating_distribution(h), summaries.top_states(h), summaries.type_distribution(h), summaries.comparison_distribution(m),
        summaries.state_measure_averages(j, NEW), bi.overview_measures(h), bi.comparison_by_state(j), bi.score_trend(j),
        lookups.top_by_measure(j, "M1"), lookups.top_by_measure_all(j), lookups.export_measures_page(j).rows, lookups.state_drilldown(h, "CA"),
    ]
    assert [rows(df) for df in empty] == [[]] * len(empty)
