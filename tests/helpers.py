"""Builders of small made-up feed rows for the tests (invented values, not real hospitals)."""

from __future__ import annotations

from datetime import datetime, timezone

from facility_analytics import schemas

LOAD_STARTS = {
    1: datetime(2024, 1, 8, 0, 0, 7, tzinfo=timezone.utc),
    2: datetime(2024, 2, 19, 12, 0, 5, tzinfo=timezone.utc),
    3: datetime(2024, 4, 1, 0, 0, 11, tzinfo=timezone.utc),
}


def facility_rows(spark, rows):
    """rows: dicts with load_id, _seq and any raw hospital fields (the rest NULL)."""
    out = []
    for r in rows:
        load = r.get("load_id", 1)
        out.append(tuple(
            [load, r.get("fetched_at", LOAD_STARTS.get(load)), r["_seq"]] + [r.get(f) for f in schemas.HOSPITAL_FIELDS]
        ))
    return spark.createDataFrame(out, schemas.FACILITY_FEED)


def visit_rows(spark, rows):
    out = []
    for r in rows:
        load = r.get("load_id", 1)
        out.append(tuple(
            [load, r.get("fetched_at", LOAD_STARTS.get(load)), r["_seq"]] + [r.get(f) for f in schemas.VISIT_FIELDS]
        ))
    return spark.createDataFrame(out, schemas.VISIT_FEED)
