"""Reading a public feed page by page (limit/offset) as a Spark data source.

Spark's driver fetches the first page to learn the record ``count`` and cuts the offsets into ranges;
each range is one input partition, fetched by an executor.  Within a range the reader advances by
the rows actually received, so a short page does not skip records, and stops at the end of its
range or at an empty page.  A page without ``count`` means a single page.  Every fetch is tried
``attempts`` times, ``delay`` seconds apart, then the read fails.

Rows are landed pages: ``dataset, load_id, page_offset, fetched_at, http_status, body`` (the raw
text), ready for :func:`facility_analytics.sources.feeds.ingest_feed_pages`.

The fetch function is pluggable (option ``fetcher`` = ``module:function`` taking
``(url, offset, limit, timeout)`` and returning ``(status, body)``); the default uses HTTP GET.
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from facility_analytics.schemas import FEED_PAGES


def http_fetch(url: str, offset: int, limit: int, timeout: float):
    """GET ``url`` with ``offset`` and ``limit`` query parameters; returns (status, body)."""
    sep = "&" if "?" in url else "?"
    full = f"{url}{sep}{urllib.parse.urlencode({'offset': offset, 'limit': limit})}"
    with urllib.request.urlopen(full, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


def _load_fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def fetch_with_retries(fetch, url, offset, limit, timeout, attempts, delay):
    """Call ``fetch`` up to ``attempts`` times, ``delay`` seconds apart; the last error is raised.

    A body that was cut off is fetched again too. If it never comes whole, it is returned as it is.
    """
    last = None
    for attempt in range(attempts):
        try:
            status, body = fetch(url, offset, limit, timeout)
            if status != 200:
                raise IOError(f"HTTP {status} at offset {offset}")
            if attempt + 1 < attempts:
                json.loads(body)
            return status, body
        except Exception as exc:
            last = exc
            if attempt + 1 < attempts:
                time.sleep(delay)
    raise RuntimeError(f"feed page at offset {offset} failed after {attempts} attempts: {last}")


def page_size_of(body: str, page_size: int | None = None) -> tuple[int | None, int]:
    """(count, number of results) of a page body.

    A body that does not parse is landed as it is (ingest sets it aside); the reader then assumes
    a full page, so the next offset is one page on.
    """
    try:
        doc = json.loads(body)
    except ValueError:
        if page_size is None:
            raise
        return None, page_size
    return doc.get("count"), len(doc.get("results") or [])


class OffsetRange(InputPartition):
    def __init__(self, start: int, end: int | None):
        self.start, self.end = start, end


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.dataset = options.get("dataset", "facilities")
        self.load_id = int(options.get("load_id", "0"))
        self.page_size = int(options.get("page_size", "1000"))
        self.pages_per_partition = int(options.get("pages_per_partition", "8"))
        self.attempts = int(options.get("attempts", "3"))
        self.delay = float(options.get("delay", "5"))
        self.timeout = float(options.get("timeout", "30"))
        self.fetcher = options.get("fetcher")

    def _fetch(self, offset, limit=None):
        return fetch_with_retries(
            _load_fetcher(self.fetcher), self.url, offset, limit or self.page_size, self.timeout, self.attempts,
            self.delay,
        )

    def partitions(self):
        _, body = self._fetch(0)
        count, _ = page_size_of(body)
        if count is None:
            return [OffsetRange(0, None)]
        span = self.page_size * self.pages_per_partition
        return [OffsetRange(s, min(s + span, count)) for s in range(0, max(count, 1), span)]

    def read(self, partition: OffsetRange):
        offset = partition.start
        while True:
            # Never ask past the range's end, so ranges never overlap when the service sends short pages.
            limit = self.page_size if partition.end is None else min(self.page_size, partition.end - offset)
            status, body = self._fetch(offset, limit)
            yield (self.dataset, self.load_id, offset, datetime.now(timezone.utc), status, body)
            count, received = page_size_of(body, limit)
            if partition.end is None or received == 0:
                return
            offset += received
            if offset >= partition.end:
                return


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed").option("url", ...).load()``."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return PagedFeedReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedFeedSource)


def read_paged_feed(spark, url: str, dataset: str, load_id: int, page_size: int = 1000, attempts: int = 3,
                    delay: float = 5, fetcher: str | None = None, pages_per_partition: int = 8):
    """Landed pages of one feed, fetched in parallel by offset range."""
    register(spark)
    reader = (
        spark.read.format("paged_feed")
        .option("url", url).option("dataset", dataset).option("load_id", str(load_id))
        .option("page_size", str(page_size)).option("attempts", str(attempts)).option("delay", str(delay))
        .option("pages_per_partition", str(pages_per_partition))
    )
    if fetcher:
        reader = reader.option("fetcher", fetcher)
    return reader.load()
