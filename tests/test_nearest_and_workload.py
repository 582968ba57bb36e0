"""The nearest hospital against a plain search over all pairs, and the columns that answered requests filter on."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from table_checks import sf_dir
from facility_analytics import schemas
from facility_analytics.functions.rules import VALID_STATES
from facility_analytics.operators import answers, nearest
from facility_analytics.plans import jobs

SCHEMA = "facility_id string, latitude decimal(9,6), longitude decimal(9,6), emergency_services string"


def angle(a, b):
    """The angle between two points, by their vectors."""
    vectors = []
    for lat, lon in (a, b):
        lat, lon = math.radians(lat), math.radians(lon)
        vectors.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    return 2 * math.asin(min(1, math.dist(*vectors) / 2))


def check(spark, rows):
    found = {r.facility_id: r for r in nearest.nearest_emergency(spark.createDataFrame(rows, SCHEMA)).collect()}
    places = {i: (float(lat), float(lon)) for i, lat, lon, _ in rows if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180}
    assert set(found) == set(places)
    is_open = {i for i, _, _, flag in rows if flag == "Y" and i in places}
    for i, place in places.items():
        others = {o: 6371 * angle(place, places[o]) for o in is_open - {i}}
        if not others:
            assert found[i].nearest_id is None and found[i].distance_km is None
            continue
        least = min(others.values())
        assert abs(found[i].distance_km - least) < 1e-4
        assert found[i].nearest_id == min(o for o, km in others.items() if km < least + 1e-7)


def test_nearest_equals_search_over_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for n in range(400):
        # Crowded, spread out, and along the line where longitudes change sign.
        lat, lon = [(rng.gauss(40, 0.05), rng.gauss(-75, 0.05)), (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                    (rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(179, 180))][n % 3]
        rows.append((f"{n:06d}", round(Decimal(lat), 6), round(Decimal(lon), 6), rng.choice(["Y", "N", None])))
    copies = [(f"C{n}", *rows[n // 3][1:3], "Y" if n % 2 else "N") for n in range(30)]
    odd = [("P1", Decimal(90), Decimal(10), "Y"), ("P2", Decimal(90), Decimal(-50), "N"), ("D1", Decimal(5), Decimal(180), "Y"),
           ("D2", Decimal(5), Decimal(-180), "Y"), ("X1", None, Decimal(1), "Y"), ("X2", Decimal(91), Decimal(1), "Y")]
    check(spark, rows + copies + odd)


def test_far_away_single_and_none(spark):
    far = [("A", Decimal(10), Decimal(20), "Y"), ("B", Decimal(-10), Decimal(-160), "N"), ("C", Decimal(-11), Decimal(-160), None)]
    check(spark, far)
    check(spark, far[1:])
    check(spark, [])


def test_nearest_over_odd_rows(spark):
    table = jobs.hospitals(spark, sf_dir("odd")).select("facility_id", "latitude", "longitude", "emergency_services")
    check(spark, [tuple(r) for r in table.collect()])


def test_workload(spark):
    # Requests made up for the test: (path, query, endpoint, filters); None where the answer has no rows.
    cases = [
        ("/api/hospitals", "", "list", ""), ("/api/hospitals", "state=zz&emergency=x", "list", ""),
        ("/api/hospitals", "state=ca&rating=4&emergency=y", "list", "emergency_services,overall_rating,state"),
        ("/api/hospitals/050001", "state=CA", "detail", "facility_id"), ("/api/hospitals/999999", "", None, None),
        ("/api/hospitals/050001/metrics", "measure_id=", "history", "facility_id"),
        ("/api/hospitals/050001/metrics", "measure_id=A_1", "history", "facility_id,measure_id"),
        ("/api/states/summary", "state=CA", "states", ""), ("/api/metrics/top", "measure_id=A", "top", "measure_id"),
        ("/api/metrics/top", "state=tx&measure_id=A", "top", "measure_id,state"), ("/api/metrics/top", "state=TX", None, None),
        ("/api/export/metrics", "state=tx", "export", "state"), ("/api/metrics/export", "state=tx&measure_id=A", "export", "state"),
        ("/api/metrics/export", "", "export", ""), ("/favicon.ico", "", None, None),
    ]
    start, schema = datetime(2024, 5, 1, tzinfo=timezone.utc), schemas.RAW_TABLES["api_requests"]
    rows = [dict(request_id=i, ts=start + timedelta(minutes=5 * i), received_at=start, forwarded_for=f"192.0.2.{i % 2}, 10.0.0.1",
                 method="GET", path=path, query=query) for i, (path, query, _, _) in enumerate(cases)]
    requests = spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)
    hospitals = spark.createDataFrame([("050001",)], "facility_id string")
    want = {}
    for i, (_, _, endpoint, filters) in enumerate(cases):
        if endpoint:
            want.setdefault((endpoint, filters), []).append(i % 2)
    got = {(r.endpoint, r.filters): (r.requests, r.clients) for r in answers.query_workload(requests, hospitals).collect()}
    assert "CA" in VALID_STATES and got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_workload_adds_up(spark):
    for folder in ("odd", "sf0.001"):
        answered = jobs.replay_requests_job(spark, sf_dir(folder)).where("status = 200").count()
        rows = jobs.query_workload_job(spark, sf_dir(folder)).collect()
        assert sum(r.requests for r in rows) == answered and all(r.requests >= r.clients > 0 for r in rows)
