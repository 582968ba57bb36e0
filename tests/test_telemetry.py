"""Telemetry rollup and alerts on made-up database metrics."""

from __future__ import annotations

import datetime as dt
import math

from facility_analytics import schemas
from facility_analytics.operators import telemetry

UTC = dt.timezone.utc


def points(spark, rows):
    # Made-up metric points of an invented database name.
    base = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
    out = [(base + dt.timedelta(seconds=s), "db-test", m, v, base + dt.timedelta(hours=1)) for s, m, v in rows]
    return spark.createDataFrame(out, schemas.TELEMETRY_POINTS)


def test_rollup_rules(spark):
    p = points(spark, [
        (0, "cpu_percent", 50.0), (60, " CPU_PERCENT ", 70.0), (120, "cpu_percent", float("nan")), (180, "cpu_percent", None),
        (0, "storage", 10.0), (240, "storage", 30.0),
        (0, "connection_failed", 6.0), (0, "connection_failed", 6.0), (60, "connection_failed", 6.0),
        (300, "deadlock", 1.0), (299, "deadlock", 2.0),
        (0, "log_write_percent", 99.0),
    ])
    got = {r["bucket_start"].replace(tzinfo=None) if r["bucket_start"].tzinfo else r["bucket_start"]: r
           for r in telemetry.telemetry_rollup(p).collect()}
    first = got[dt.datetime(2024, 3, 1, 12, 0)]
    assert first["cpu_percent"] == 60.0 and first["storage"] == 30.0
    assert first["connection_failed"] == 12.0 and first["deadlock"] == 2.0 and first["connection_successful"] is None
    second = got[dt.datetime(2024, 3, 1, 12, 5)]
    assert second["deadlock"] == 1.0 and second["cpu_percent"] is None
    assert len(got) == 2 and not any(isinstance(v, float) and math.isnan(v) for r in got.values() for v in r)


def test_alerts_are_strict(spark):
    rollup = spark.createDataFrame(
        [("db", dt.datetime(2024, 1, 1, tzinfo=UTC), 80.0, None, None, 10.0, 0.0),
         ("db", dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC), 80.5, None, None, 11.0, 1.0),
         ("db", dt.datetime(2024, 1, 1, 0, 10, tzinfo=UTC), None, None, None, None, None)],
        "resource string, bucket_start timestamp, cpu_percent double, storage double, "
        "connection_successful double, connection_failed double, deadlock double",
    )
    got = sorted((r["rule"], r["severity"], r["value"], r["threshold"]) for r in telemetry.threshold_alerts(rollup).collect())
    assert got == [("connections_failed", 2, 11.0, 10.0), ("cpu_high", 2, 80.5, 80.0), ("deadlocks", 1, 1.0, 0.0)]
