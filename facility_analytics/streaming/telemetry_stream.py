"""The telemetry rollup and its alerts, kept up to date as points are ingested.

Every point counts once, however late it comes or often it is delivered, so none may be forgotten. They are kept
in a stored table, cut by the hour of their bucket, and not in the stream's state. A micro-batch reads and
rewrites only the hours of its own points, and rolls only those up again. A batch that is delivered again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from facility_analytics import schemas
from facility_analytics.operators import telemetry
from facility_analytics.sources.buckets import BucketedTable
from facility_analytics.sources.store import TableStore

HOUR = 3600

POINTS = StructType([
    StructField("ts", TimestampType()),
    StructField("resource", StringType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
    StructField("bucket_start", TimestampType()),
])
ROLLUP = StructType([
    StructField("resource", StringType()),
    StructField("bucket_start", TimestampType()),
    *(StructField(metric, DoubleType()) for metric, _ in telemetry.METRICS),
])


def _table(store: TableStore, name: str, schema: StructType) -> BucketedTable:
    return BucketedTable(store, name, schema, "bucket_start", ["resource", "bucket_start"], span=HOUR)


def apply_batch(store: TableStore, points: DataFrame, batch_id: int, bucket_seconds: int = 300) -> list[int]:
    """Add a micro-batch's points and roll up the hours that they fall in, which are returned."""
    kept, rollup = _table(store, "points", POINTS), _table(store, "rollup", ROLLUP)
    new = telemetry.counted_points(points, bucket_seconds).checkpoint()
    if hours := kept.touched_by(new):
        with store.published_together():
            kept.replace(batch_id, kept.read(hours).unionByName(new).distinct(), hours)
            rolled = kept.read(hours).groupBy("resource", "bucket_start").agg(*telemetry.rollup_aggregates())
            rollup.replace(batch_id, rolled, hours)
    return hours


def run_telemetry_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                         bucket_seconds: int = 300, max_files_per_trigger: int = 1) -> TableStore:
    """Process everything landed so far (available-now trigger); returns the store of results."""
    store = TableStore(spark, store_root)
    stream = (
        spark.readStream.schema(schemas.TELEMETRY_POINTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(store, df, bid, bucket_seconds) and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def current_rollup(store: TableStore) -> DataFrame:
    """The rollup as of the last micro-batch."""
    return _table(store, "rollup", ROLLUP).read()


def current_alerts(store: TableStore) -> DataFrame:
    """The alerts that the current rollup raises."""
    return telemetry.threshold_alerts(current_rollup(store))
