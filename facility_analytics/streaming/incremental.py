"""The load as a stream: newly landed feed rows are upserted as they arrive.

Both feeds are read as file streams and unioned.  Each micro-batch is reduced to the same
order-independent state the batch replay uses (per facility: latest row and first load; per
measure key and load: latest row and first arrival) and merged into the stored state by the same
aggregate.  The merge is idempotent, so a replayed batch changes nothing, and it does not depend on
how rows are split into batches.  The state lies in hash buckets of the facility id, and a micro-batch
reads and rewrites only the buckets of its own facilities.  Which measure rows count, and their ids,
follow from the state when the tables are read: a hospital that arrives late changes both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facility_analytics import schemas
from facility_analytics.plans import replay
from facility_analytics.sources.buckets import BUCKETS, BucketedTable
from facility_analytics.sources.store import TableStore


def state_tables(spark: SparkSession, store: TableStore, buckets: int = BUCKETS) -> tuple[BucketedTable, BucketedTable]:
    """The stored state of the hospitals and of the measures."""
    no_hospitals = replay.hospital_state(spark.createDataFrame([], schemas.FACILITY_FEED))
    no_measures = replay.measure_state(spark.createDataFrame([], schemas.VISIT_FEED)).drop("rows")
    return (
        BucketedTable(store, "hospital_state", no_hospitals.schema, "facility_id", ["state", "facility_name"], buckets),
        BucketedTable(store, "measure_state", no_measures.schema, "facility_id", schemas.MEASURE_KEY, buckets),
    )


def merge_touched(table: BucketedTable, batch_id: int, new: DataFrame, merge: Callable[..., DataFrame]) -> None:
    """Merge state rows into the buckets that they belong to."""
    new = new.checkpoint()
    if touched := table.touched_by(new):
        table.replace(batch_id, merge(table.read(touched), new), touched)


def apply_batch(spark: SparkSession, store: TableStore, batch: DataFrame, batch_id: int, buckets: int = BUCKETS) -> None:
    """Merge one micro-batch of feed rows into the stored state."""
    facilities = batch.where(F.col("dataset") == "facilities").select(*schemas.FACILITY_FEED.fieldNames())
    visits = batch.where(F.col("dataset") == "visits").select(*schemas.VISIT_FEED.fieldNames())
    hospitals, measures = state_tables(spark, store, buckets)
    with store.published_together():
        merge_touched(hospitals, batch_id, replay.hospital_state(facilities), replay.merge_hospital_state)
        merge_touched(measures, batch_id, replay.measure_state(visits).drop("rows"), replay.merge_measure_state)


def feed_stream(spark: SparkSession, facility_landing: str, visit_landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Both landed feeds as one stream of text rows tagged with their dataset."""
    h = (
        spark.readStream.schema(schemas.FACILITY_FEED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(facility_landing)
        .withColumn("dataset", F.lit("facilities"))
    )
    v = (
        spark.readStream.schema(schemas.VISIT_FEED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(visit_landing)
        .withColumn("dataset", F.lit("visits"))
    )
    return h.unionByName(v, allowMissingColumns=True)


def incremental_load(spark: SparkSession, facility_landing: str, visit_landing: str, store_root: str,
                     checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the incremental load; with ``available_now`` it processes what has landed and stops.

    Returns the :class:`TableStore` holding the published tables and the streaming query.
    """
    store = TableStore(spark, store_root)
    stream = feed_stream(spark, facility_landing, visit_landing, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, store, df, bid))
        .option("checkpointLocation", checkpoint)
        .queryName(f"incremental_load_{abs(hash(store_root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return store, query


def published_tables(spark: SparkSession, store_root: str) -> tuple[DataFrame, DataFrame]:
    """The hospitals and measures tables as of the last micro-batch."""
    hospitals, measures = (table.read() for table in state_tables(spark, TableStore(spark, store_root)))
    accepted = replay.accepted_state(measures, hospitals.select("facility_id", "first_load"))
    return replay.hospitals_from_state(hospitals), replay.measures_from_state(accepted)
