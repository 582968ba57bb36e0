"""Lookups on the published tables read a small share of their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facility_analytics import schemas
from facility_analytics.plans.loads import LoadRunner
from facility_analytics.sources.store import TableStore, new_store_root

ROWS = 40_000


def rows_read(found):
    """How many rows the scan of a lookup reads; the rest is skipped by folders, statistics and Bloom filters."""
    found.collect()
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


@pytest.fixture(scope="module")
def runner(spark):
    """Made-up tables in files with short pages, as large files have many."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.page.row.count.limit", "100")
    runner = LoadRunner(spark, TableStore(spark, new_store_root(spark, "layout")))
    n = F.col("id")
    made = {"facility_id": F.format_string("%06d", n), "facility_name": F.concat(F.lit("Hospital "), F.hex(F.hash(n))),
            "state": F.concat(F.lit("S"), (n % 50).cast("string"))}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.HOSPITALS.fields]
    runner.hospital_table.replace(1, spark.range(ROWS).select(*columns))
    made = {"metric_id": n, "facility_id": F.format_string("%06d", n % 2000), "score": F.hash(n) % 1000,
            "measure_id": F.concat(F.lit("M"), (F.floor(n / 2000) % 10).cast("string")),
            "collected_at": F.timestamp_seconds(F.floor(n / 20_000) * 86_400 * 30 + F.lit(1_700_000_000)).cast("timestamp_ntz")}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.MEASURES.fields]
    runner.measure_table.replace(1, spark.range(ROWS).select(*columns))
    runner.publish_by_measure(1)
    conf.unset("parquet.page.row.count.limit")
    return runner


def test_hospitals_by_id_state_and_name(runner):
    hospitals = runner.hospitals()
    name = hospitals.where("facility_id = '000777'").first()["facility_name"]
    one = runner.hospital_table.lookup("000777")
    assert one.count() == 1 and rows_read(one) <= ROWS / 10
    state = hospitals.where("state = 'S7'")
    assert len(state.collect()) == ROWS / 50 and rows_read(state) <= ROWS / 8
    named = hospitals.where(F.col("facility_name") == name)
    assert len(named.collect()) == 1 and rows_read(named) <= ROWS / 8


def test_measures_by_facility_measure_and_collection_time(runner):
    one = runner.measure_table.lookup("000777")
    assert len(one.collect()) == ROWS / 2000 and rows_read(one) <= ROWS / 10
    measures = runner.measures_by_measure()
    assert measures.count() == ROWS
    measure = measures.where("measure_id = 'M3'")
    assert len(measure.collect()) == ROWS / 10 and rows_read(measure) <= ROWS / 6
    both = measures.where("measure_id = 'M3' AND score < 100")
    assert rows_read(both) <= ROWS / 12
    newest = runner.measures_by_measure(since=measures.agg(F.max("collected_at")).first()[0])
    assert len(newest.collect()) == ROWS / 2 == rows_read(newest)
