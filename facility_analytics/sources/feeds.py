"""Readers for the landed tables: raw feeds, feed pages, audit events, request log, telemetry."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics import schemas


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema (column pruning and filters reach the scan)."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


class _Number(str):
    """A JSON number as it was written."""


def _json_text(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def page_records(body: str | None) -> list[dict] | None:
    """The records of a page with every field as text; None unless the body is one object with a results array.

    Spark's own JSON functions rewrite numbers (1.50 becomes 1.5) and accept text after the object.
    """
    try:
        # int refuses NaN and Infinity, which are not JSON.
        page = json.loads(body or "", parse_float=_Number, parse_int=_Number, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    results = page.get("results") if isinstance(page, dict) else None
    if not isinstance(results, list):
        return None
    records = (r if isinstance(r, dict) else {} for r in results)
    return [
        {f: v if (v := r.get(f)) is None or type(v) is str else _json_text(v) for f in schemas.FEED_FIELDS} for r in records
    ]


def parsed_bodies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The records of each body, one page at a time, as parsed pages take many times the room of their bodies."""
    for bodies in batches:
        for body in bodies:
            yield pd.Series([page_records(body)], dtype=object)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Decode page bodies once: adds ``records`` (NULL for an unreadable body) to the newest copy of each page.

    A page counts only in its newest fetch for (dataset, page_offset).  The choice is an aggregate
    keyed by page, so copies are resolved without a global sort.
    """
    newest = Window.partitionBy("dataset", "page_offset").orderBy(F.col("fetched_at").desc())
    latest = (
        pages.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )

    @F.pandas_udf(schemas.PAGE_RECORDS)
    def records(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from parsed_bodies(batches)

    # Declared nondeterministic so that a filter on the result does not parse every body again.
    body = F.when(F.col("http_status") == 200, F.col("body"))
    return latest.withColumn("records", records.asNondeterministic()(body)).withColumn("readable", F.col("records").isNotNull())


def ingest_feed_pages(pages: DataFrame) -> DataFrame:
    """One text record per element of ``results`` of every readable page, with its arrival order.

    ``_seq`` is the page offset plus the element's position in the page.  Values are kept as landed:
    JSON strings as they are, other JSON values as their JSON text, NULL when absent.
    """
    good = parse_pages(pages).where("readable")
    rows = good.select(
        "dataset", "load_id", "page_offset", F.posexplode("records").alias("pos", "rec")
    )
    return rows.select(
        "dataset",
        "load_id",
        (F.col("page_offset") + F.col("pos")).alias("_seq"),
        *[F.col(f"rec.{f}").alias(f) for f in schemas.FEED_FIELDS],
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages set aside because their body does not parse as a page, with what identifies them."""
    return (
        parse_pages(pages)
        .where(~F.col("readable"))
        .select("dataset", "load_id", "page_offset", "fetched_at", "http_status",
                F.when(F.col("http_status") != 200, F.lit("http_status")).otherwise(F.lit("unparsable_body")).alias("reason"))
    )


def pages_as_feeds(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ingested page records into a hospital feed and a visit feed of the landed shapes.

    ``fetched_at`` of every row is the earliest fetch time of its load's pages, the load's start.
    """
    recs = ingest_feed_pages(pages)
    starts = pages.groupBy("load_id").agg(F.min("fetched_at").alias("fetched_at"))
    recs = recs.join(F.broadcast(starts), "load_id")
    facilities = recs.where(F.col("dataset") == "facilities").select(
        *[f.name for f in schemas.FACILITY_FEED.fields]
    )
    visits = recs.where(F.col("dataset") == "visits").select(*[f.name for f in schemas.VISIT_FEED.fields])
    return facilities, visits
