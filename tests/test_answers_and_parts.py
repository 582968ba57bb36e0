"""Answers to logged requests, and exports as ordered part files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from table_checks import rows_of_spark, sf_dir
from facility_analytics import schemas
from facility_analytics.operators import answers
from facility_analytics.plans import jobs
from facility_analytics.sources import sinks
from facility_analytics.sources.store import new_store_root


def test_answers_in_order_of_precedence(spark):
    # Requests made up for the test: (method, path, query, expected status).
    cases = [
        ("GET", "/api/hospitals", "", 200), ("GET", "/api/hospitals", "rating=4&rating=x", 200),
        ("GET", "/api/hospitals", "rating=", 400), ("GET", "/api/hospitals", "rating=%204+", 200),
        ("GET", "/api/hospitals/050001", "", 200), ("GET", "/api/hospitals/%20050001", "", 200),
        ("GET", "/api/hospitals/050001+", "", 400), ("GET", "/api/hospitals/999999", "", 404),
        ("GET", "/api/hospitals/1%", "", 400), ("GET", "/api/hospitals/999999/metrics", "measure_id=a-b", 400),
        ("GET", "/api/hospitals/050001/metrics", "measure_id=", 200), ("GET", "/api/metrics/top", "", 400),
        ("GET", "/api/metrics/top", "measure_id=EDAC_30_HF&state=ca", 200), ("GET", "/api/metrics/top", "measure_id=A&state=XX", 400),
        ("GET", "/api/export/metrics", "state=+&x=1", 200), ("GET", "/api/metrics/export", "state=ZZ", 400),
        ("GET", "/api/states/summary", "state=ZZ", 200), ("POST", "/api/hospitals", "", None), ("GET", "/favicon.ico", "", None),
    ]
    start = datetime(2024, 5, 1, tzinfo=timezone.utc)
    fields = schemas.RAW_TABLES["api_requests"].fieldNames()
    rows = [
        dict(request_id=i, ts=start + timedelta(minutes=5 * i), received_at=start, forwarded_for="192.0.2.1", method=m, path=p, query=q)
        for i, (m, p, q, _) in enumerate(cases)
    ]
    # Unrouted requests do not count for the limit, so of three at once the second routed one is rejected.
    late = start + timedelta(days=1)
    for i, path in enumerate(["/favicon.ico", "/api/hospitals", "/api/hospitals/1"]):
        rows.append(rows[0] | dict(request_id=100 + i, ts=late + timedelta(seconds=i), path=path))
    requests = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.RAW_TABLES["api_requests"])
    got = {r.request_id: (r.status, r.error) for r in answers.answer_requests(requests, spark.createDataFrame([("050001",)], "facility_id string"), 60, 1).collect()}
    codes = {None: None, 200: None, 400: "INVALID_PARAM", 404: "NOT_FOUND"}
    assert {i: got[i] for i in range(len(cases))} == {i: (c[3], codes[c[3]]) for i, c in enumerate(cases)}
    assert [got[i] for i in (100, 101, 102)] == [(None, None), (200, None), (429, "RATE_LIMITED")]


def test_parts_in_name_order_are_the_export(spark):
    folder = sf_dir("odd")
    parts = sorted(rows_of_spark(jobs.export_measures_parts_job(spark, folder)), key=lambda r: r[1])
    assert [r[1] for r in parts] == list(range(1, len(parts) + 1))
    assert [r[0] for r in parts] == sorted(r[0] for r in parts)
    assert [r[2:] for r in parts] == rows_of_spark(jobs.export_measures_csv_job(spark, folder))


def test_throughput_counts_what_the_loads_accept(spark):
    folder = sf_dir("odd")
    rows = {r.phase: r for r in jobs.load_throughput_job(spark, folder).collect()}
    counts = jobs.replay.load_counts(jobs.visit_feed(spark, folder), jobs.facility_feed(spark, folder)).collect()
    assert rows["hospitals"].rows_loaded == sum(r.hospitals_loaded for r in counts)
    assert rows["measures"].rows_loaded == sum(r.metrics_loaded for r in counts)
    assert all(r.duration_sec > 0 and r.rows_per_sec * r.duration_sec > r.rows_loaded * 0.999 for r in rows.values())


def test_many_tasks_read_a_joined_file_with_line_breaks(spark):
    # Made-up fields with quotes, commas and line breaks, some longer than what one task reads.
    fields = ["plain", 'say "hi"', "a,b", "two\nlines", '"\n"\n,"', "x\r\ny", "x\ry", None, "\n".join('"' * (i % 3) for i in range(900))]
    rows = [(f"{i:04d}", fields[i % len(fields)], fields[i // 7 % len(fields)], "AK" if i < 300 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, a string, b string, state string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for folder, order in ((None, ["id"]), ("state", ["state", "id"])):
        path = new_store_root(spark, "joined")
        sinks.write_joined_csv(df.orderBy(*order), path, folder)
        columns = ["id", "a", "b"] + ([] if folder else ["state"])
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
        try:
            back = sinks.read_joined_csv(spark, path, columns, folder)
            got = [tuple(r) for r in back.collect()]
            reading = spark.read.text(path).rdd.getNumPartitions()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert reading > 10
        want = [tuple(v or "" for v in r) for r in rows]
        assert (sorted(got) if folder else got) == want
