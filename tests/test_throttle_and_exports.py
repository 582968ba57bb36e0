"""The limiter against a brute-force judge, and exports read back exactly."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from table_checks import sf_dir
from facility_analytics import schemas
from facility_analytics.operators import throttle
from facility_analytics.plans import dashboard, jobs
from facility_analytics.sources import feeds, paged_http
from facility_analytics.sources.feeds import read_raw
from facility_analytics.sources.store import new_store_root


def brute_force(rows, window_us, max_requests):
    """Judge requests one by one per client, keeping every admitted time."""
    by_client = defaultdict(list)
    for rid, fwd, ts in rows:
        first = (fwd or "").split(",")[0].strip()
        by_client[first or "unknown"].append((ts, rid))
    out = {}
    for client, reqs in by_client.items():
        admitted = []
        for ts, rid in sorted(reqs):
            n = sum(1 for a in admitted if ts - window_us <= a <= ts)
            ok = n < max_requests
            if ok:
                admitted.append(ts)
            out[rid] = (client, ok)
    return out


def micros(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if t.tzinfo is None else int(t.timestamp() * 1_000_000)


def test_two_per_minute_vector(spark):
    # Made-up requests from one invented client address.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame(
        [(i, base + dt.timedelta(seconds=s), base, "10.0.0.1", "GET", "/", "", None) for i, s in enumerate([0, 1, 2, 60, 61])],
        schemas.API_REQUESTS,
    )
    got = {r["request_id"]: r["admitted"] for r in throttle.throttle(reqs, 60, 2).collect()}
    assert [got[i] for i in range(5)] == [True, True, False, False, True]


def test_matches_brute_force_on_odd_requests(spark):
    reqs = read_raw(spark, sf_dir("odd"), "api_requests")
    rows = [(r["request_id"], r["forwarded_for"], micros(r["ts"])) for r in reqs.select("request_id", "forwarded_for", "ts").collect()]
    for window, max_requests in [(60, 60), (60, 5), (3600, 20)]:
        want = brute_force(rows, window * 1_000_000, max_requests)
        got = {r["request_id"]: (r["client"], r["admitted"]) for r in throttle.throttle(reqs, window, max_requests).collect()}
        assert got == want
        if max_requests == 5:
            assert any(not ok for _, ok in got.values())


def test_hospitals_csv_round_trip(spark):
    h = jobs.hospitals(spark, sf_dir("odd"))
    back = dashboard.export_hospitals_csv(spark, h, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/h")
    want = {r["facility_id"]: r for r in h.collect()}
    got = back.collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["facility_id"]]
        assert r["facility_name"] == w["facility_name"]
        assert r["latitude"] == ("" if w["latitude"] is None else f"{w['latitude']:.6f}")
        assert r["overall_rating"] == ("" if w["overall_rating"] is None else str(w["overall_rating"]))


def test_csv_quotes_commas_quotes_and_line_breaks(spark):
    df = spark.createDataFrame([("a,b", 'say "hi"', "line\nbreak", " padded ", None)], "a string, b string, c string, d string, e string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/q"
    from facility_analytics.sources import sinks

    sinks.write_csv(df, path)
    back = sinks.read_csv_text(spark, path, ["a", "b", "c", "d", "e"]).first()
    assert tuple(back) == ("a,b", 'say "hi"', "line\nbreak", " padded ", "")
    text = "".join(open(p).read() for p in glob.glob(path + "/*.csv"))
    assert '"a,b","say ""hi""","line\nbreak", padded ,' in text


def test_export_json_keeps_nulls_and_decimal_text(spark):
    joined = jobs.measures_joined(spark, sf_dir("sf0.001"))
    out = dashboard.export_measures_json(spark, joined, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/j")
    rows = out.orderBy("ord").collect()
    assert [r["ord"] for r in rows] == list(range(1, joined.count() + 1))
    doc = json.loads(rows[0]["json"])
    assert list(doc)[:3] == ["facility_id", "facility_name", "state"] and len(doc) == 14
    assert all(isinstance(json.loads(r["json"])["score"], (str, type(None))) for r in rows)


def test_snapshot_reloads_the_same(spark):
    d = sf_dir("sf0.001")
    snap = jobs.dashboard_snapshot_job(spark, d)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/snap"
    dashboard.save_snapshot(snap, path)
    again = dashboard.load_snapshot(spark, path, snap.schema)
    assert again.collect() == snap.collect()


def test_paged_reader_retries_and_stops(spark, tmp_path):
    calls = defaultdict(int)

    def flaky(url, offset, limit, timeout):
        calls[offset] += 1
        if calls[offset] < 3:
            raise IOError("slow feed")
        return 200, json.dumps({"count": 2500, "results": [{"facility_id": str(i)} for i in range(offset, min(offset + limit, 2500))]})

    status, body = paged_http.fetch_with_retries(flaky, "u", 0, 1000, 1, 3, 0)
    assert status == 200 and calls[0] == 3
    calls.clear()

    def always_failing(url, offset, limit, timeout):
        raise IOError("down")

    try:
        paged_http.fetch_with_retries(always_failing, "u", 0, 1000, 1, 3, 0)
        raise AssertionError("expected a failure")
    except RuntimeError as exc:
        assert "3 attempts" in str(exc)


def _records(spark, fetcher, pages_per_partition=1):
    from facility_analytics.sources.feeds import ingest_feed_pages

    pages = paged_http.read_paged_feed(
        spark, "memory://feed", "facilities", 9, page_size=1000, delay=0,
        fetcher=f"tests.fake_feed:{fetcher}", pages_per_partition=pages_per_partition,
    )
    return pages, ingest_feed_pages(pages)


def test_paged_reader_offsets(spark):
    pages, recs = _records(spark, "full_pages")
    assert sorted(r["page_offset"] for r in pages.collect()) == [0, 1000, 2000]
    got = sorted(r["_seq"] for r in recs.collect())
    assert got == list(range(2500))


def test_paged_reader_short_pages_do_not_skip(spark):
    pages, recs = _records(spark, "short_pages", pages_per_partition=2)
    ids = sorted(int(r["facility_id"]) for r in recs.collect())
    assert ids == list(range(2500))


def test_paged_reader_without_count_reads_one_page(spark):
    pages, recs = _records(spark, "no_count")
    assert [r["page_offset"] for r in pages.collect()] == [0] and recs.count() == 1000


def test_page_values_keep_their_text_and_odd_bodies_are_set_aside(spark):
    # Bodies made up for the test; the second goes on after its object, the third is cut off.
    bodies = [
        '{"results": [{"facility_id": "050001", "score": 1.50, "lat": 1e3, "footnote": [1.0, {"a": null}], "phone": true}, 7]}',
        '{"results": []} {"more": 1}', '{"results": [{"facility_id": "0', '[]', '{"results": null}', '{"results": []}',
    ]
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([("visits", 9, 1000 * i, at, 200, b) for i, b in enumerate(bodies)], schemas.FEED_PAGES)
    rows = feeds.ingest_feed_pages(pages).orderBy("_seq").collect()
    assert [(r._seq, r.facility_id, r.score, r.lat, r.footnote, r.phone, r.state) for r in rows] == [
        (0, "050001", "1.50", "1e3", '[1.0,{"a":null}]', "true", None), (1, *[None] * 6),
    ]
    assert sorted(r.page_offset for r in feeds.unreadable_pages(pages).collect()) == [1000, 2000, 3000, 4000]


def test_cut_off_page_is_fetched_again():
    answers = iter([(200, '{"results": ['), (200, '{"results": []}')])
    assert paged_http.fetch_with_retries(lambda *a: next(answers), "u", 0, 10, 1, 3, 0) == (200, '{"results": []}')
    assert paged_http.fetch_with_retries(lambda *a: (200, "{"), "u", 0, 10, 1, 3, 0) == (200, "{")


def test_states_export_stops_when_a_job_fails(spark, monkeypatch):
    rows = spark.range(30).selectExpr("concat('S', id) state", "'Y' emergency_services", "cast(5 as int) overall_rating")
    assert dashboard.export_states_csv(spark, rows, new_store_root(spark, "states-csv")).count() == 30
    # Without the column for the summary, the top 20 are left.
    assert dashboard.export_states_csv(spark, rows.drop("emergency_services"), new_store_root(spark, "states-csv")).count() == 20

    def lost(hospitals):
        raise RuntimeError("executors lost")

    monkeypatch.setattr(dashboard.summaries, "state_summary", lost)
    with pytest.raises(RuntimeError, match="executors lost"):
        dashboard.export_states_csv(spark, rows, new_store_root(spark, "states-csv"))
