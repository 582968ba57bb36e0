"""A made-up paged feed served from memory, standing in for the public service in tests."""

from __future__ import annotations

import json

TOTAL = 2500


def _page(offset: int, limit: int, cap: int, with_count: bool = True):
    end = min(offset + min(limit, cap), TOTAL)
    records = [{"facility_id": f"{i:06d}", "facility_name": f"Made-up Hospital {i}"} for i in range(offset, end)]
    doc = {"results": records}
    if with_count:
        doc["count"] = TOTAL
    return 200, json.dumps(doc)


def full_pages(url, offset, limit, timeout):
    return _page(offset, limit, cap=limit)


def short_pages(url, offset, limit, timeout):
    """Answers at most 600 records per request, whatever the limit asked for."""
    return _page(offset, limit, cap=600)


def no_count(url, offset, limit, timeout):
    return _page(offset, limit, cap=limit, with_count=False)
