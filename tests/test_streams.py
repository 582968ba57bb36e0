"""Streaming jobs against brute force and their batch forms, and how little of their history a batch reads."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from facility_analytics import schemas
from facility_analytics.operators import telemetry
from facility_analytics.sources.store import TableStore, new_store_root
from facility_analytics.streaming import telemetry_stream, throttle_stream
from table_checks import rows_of_spark, same_rows

START = datetime(2024, 5, 1, tzinfo=timezone.utc)


def test_late_requests_are_judged_like_any_other(spark):
    """The log is made up: bursts around full hours, and requests that arrive ten days late."""
    rng = random.Random(1)
    log = []
    for i in range(400):
        ts = START + timedelta(seconds=3600 * rng.randint(0, 3) + rng.randint(-40, 40))
        late = timedelta(days=10) if rng.random() < 0.1 else timedelta(seconds=rng.randint(0, 5))
        log.append((i, ts, ts + late, rng.choice(["10.0.0.1", "10.0.0.2, 10.9.9.9", None]), "GET", "/", "", None))
    admitted, want = {}, {}
    for i, ts, _, address, *_ in sorted(log, key=lambda r: (r[2], r[0])):
        client = (address or "unknown").split(",")[0]
        times = admitted.setdefault(client, [])
        want[i] = client, sum(ts - timedelta(seconds=60) <= t <= ts for t in times) < 5
        if want[i][1]:
            times.append(ts)
    assert len({ok for _, ok in want.values()}) == 2
    log.sort(key=lambda r: (r[2], r[0]))
    landing, out, checkpoint = (new_store_root(spark, "requests") for _ in range(3))
    for at in range(0, 400, 150):
        # Each part is judged before the next one lands, so every later one is a restart.
        spark.createDataFrame(log[at : at + 150], schemas.API_REQUESTS).coalesce(1).write.mode("append").parquet(landing)
        got = throttle_stream.run_throttle_stream(spark, landing, out, checkpoint, max_requests=5)
    assert {r.request_id: (r.client, r.admitted) for r in got.collect()} == want


def test_a_request_reads_two_hours_at_most():
    class State:
        read = []

        def containsKey(self, key):
            self.read.append(key)
            return False

    hour = throttle_stream.HOUR_MICROS
    for t in (5 * hour, 5 * hour + 10**9):
        State.read.clear()
        assert throttle_stream.AdmittedTimes(State()).between(t - 60_000_000, t) == 0
        assert len(State.read) == 1 + (t == 5 * hour)


def test_rollup_follows_late_and_repeated_points(spark):
    points = [
        (START + timedelta(minutes=m), "db1", metric, value, START)
        for m, metric, value in [(1, "cpu_percent", 90.0), (2, "CPU_percent", 80.0), (3, "deadlock", 1.0), (70, "storage", 5.0), (200, "storage", 7.0)]
    ]
    batches = [points[1:4], points[4:] + points[1:2], points[:1] + [(START, "db1", "cpu_percent", None, START)], [], points[:1]]
    store, hours = TableStore(spark, new_store_root(spark, "telemetry")), []
    for number, batch in enumerate(batches):
        hours.append(telemetry_stream.apply_batch(store, spark.createDataFrame(batch, schemas.TELEMETRY_POINTS), number))
    first = int(START.timestamp()) // 3600
    assert hours == [[first, first + 1], [first, first + 3], [first], [], [first]]
    want = telemetry.telemetry_rollup(spark.createDataFrame(points, schemas.TELEMETRY_POINTS))
    assert same_rows(rows_of_spark(telemetry_stream.current_rollup(store)), rows_of_spark(want.select(*telemetry.ROLLUP_COLS)))
    alerts = {(r.rule, r.value) for r in telemetry_stream.current_alerts(store).collect()}
    assert alerts == {("cpu_high", 85.0), ("deadlocks", 1.0)}
