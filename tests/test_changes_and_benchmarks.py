"""Changes, the account of landed rows, benchmarks and the storage forecast against plain Python."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from facility_analytics import schemas
from facility_analytics.operators import telemetry
from facility_analytics.plans import jobs
from table_checks import norm, rows_of_spark, sf_dir


def test_changes_applied_in_order_give_the_current_tables(spark):
    d = sf_dir("odd")
    tables = {"hospitals": {}, "measures": {}}
    found = jobs.table_changes_job(spark, d).collect()
    for r in sorted(found, key=lambda r: r.load_id):
        rows = tables[r.dataset]
        key = r.facility_id, r.measure_id, r.period_end
        assert (r.action == "insert") == (r.attribute not in rows.get(key, {}))
        assert rows.setdefault(key, {}).get(r.attribute) == r.old_value and (r.action == "insert" or r.old_value != r.new_value)
        rows[key][r.attribute] = r.new_value
    text = lambda r, attrs: {a: None if r[a] is None else str(r[a]) for a in attrs}
    want = {(r.facility_id, None, None): text(r, schemas.HOSPITAL_ATTRS) for r in jobs.hospitals(spark, d).collect()}
    assert tables["hospitals"] == want
    want = {(r.facility_id, r.measure_id, r.period_end): text(r, schemas.MEASURE_ATTRS) for r in jobs.measures(spark, d).collect()}
    assert tables["measures"] == want
    account = {(r.load_id, r.dataset): r for r in jobs.load_reconciliation_job(spark, d).collect()}
    for feed, dataset, table in (("facility_feed", "facilities", "hospitals"), ("visit_feed", "visits", "measures")):
        rows = 0
        for load, n in sorted(jobs.read_raw(spark, d, feed).groupBy("load_id").count().collect()):
            r = account[load, dataset]
            changed = {a: {c[2:5] for c in found if (c.load_id, c.dataset, c.action) == (load, table, a)} for a in ("insert", "update")}
            rows += r.inserted
            assert r.landed == n == r.rejected + r.superseded + r.inserted + r.updated + r.unchanged and r.superseded >= 0
            assert (r.inserted, r.updated, r.table_rows) == (len(changed["insert"]), len(changed["update"]), rows)
        assert rows == len(tables[table])


def test_benchmarks_equal_counting_peers(spark):
    d = sf_dir("odd")
    rows = [r for r in jobs.measures_joined(spark, d).collect() if r.score is not None]
    want, groups = [], {}
    for r in rows:
        groups.setdefault((r.measure_id, r.period_end), []).append(r)
    for r in rows:
        figures = []
        nation = groups[r.measure_id, r.period_end]
        for peers in (nation, [p for p in nation if p.state == r.state]):
            figures += [float(sum(p.score for p in peers)) / len(peers), 1 + sum(p.score < r.score for p in peers), len(peers)]
        want.append(norm((r.facility_id, r.measure_id, r.period_end, r.facility_name, r.state, r.score, *figures)))
    assert sorted(rows_of_spark(jobs.hospital_benchmarks_job(spark, d)), key=str) == sorted(want, key=str)


def test_storage_forecast(spark):
    # Made-up databases: growing by 10 a day with a gap, full, shrinking, and with one day only.
    start = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)
    series = {"grows": {0: 100, 1: 110, 3: 130}, "full": {0: 990, 1: 1000}, "shrinks": {0: 50, 1: 40}, "new": {2: 7}}
    points = [(start + timedelta(days=day), name, " Storage", float(v), start) for name, days in series.items() for day, v in days.items()]
    points += [(start, "grows", "storage", v, start) for v in (3.0, float("nan"), float("inf"), None)] + [(start, "cpu", "cpu_percent", 5.0, start)]
    got = {r.resource: tuple(r)[1:] for r in telemetry.storage_forecast(spark.createDataFrame(points, schemas.TELEMETRY_POINTS), 1000).collect()}
    assert got == {
        "grows": (date(2024, 3, 4), 130.0, pytest.approx(10), pytest.approx(87)),
        "full": (date(2024, 3, 2), 1000.0, pytest.approx(10), 0.0),
        "shrinks": (date(2024, 3, 2), 40.0, pytest.approx(-10), None),
        "new": (date(2024, 3, 3), 7.0, None, None),
    }
