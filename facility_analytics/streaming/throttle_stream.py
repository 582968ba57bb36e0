"""The request limiter as a stream over the request log, judging each request when it is stored.

A request may come any time late, and its answer must not depend on how the log is cut into micro-batches. So
the admitted times of a client are kept for good, in a map from the hour to its times. A request reads the
entries of its own hour and of the one in which its window begins, however long the client's history is. A
micro-batch judges a client's new requests in storage order (``received_at``, then ``request_id``), so a late one is
judged against the admitted requests that arrived before it.  Spark checkpoints the state and the file sink's
log, so a restart resumes without judging a request twice.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from facility_analytics import schemas
from facility_analytics.operators.throttle import HOUR_MICROS, client_key

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: The state store that holds maps.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class AdmittedTimes:
    """A client's admitted request times by hour; hours are read when asked for and written back if changed."""

    def __init__(self, state):
        self.state, self.hours, self.changed = state, {}, set()

    def of(self, hour: int) -> list[int]:
        if hour not in self.hours:
            self.hours[hour] = list(self.state.getValue((hour,))[0]) if self.state.containsKey((hour,)) else []
        return self.hours[hour]

    def between(self, start: int, end: int) -> int:
        """How many lie from ``start`` to ``end``, both included."""
        hours = map(self.of, range(start // HOUR_MICROS, end // HOUR_MICROS + 1))
        return sum(bisect.bisect_right(times, end) - bisect.bisect_left(times, start) for times in hours)

    def add(self, time: int) -> None:
        bisect.insort(self.of(time // HOUR_MICROS), time)
        self.changed.add(time // HOUR_MICROS)

    def save(self) -> None:
        for hour in self.changed:
            self.state.updateValue((hour,), (self.hours[hour],))


class Limiter(StatefulProcessor):
    """Judges the requests of one client."""

    def __init__(self, max_requests: int, window_micros: int):
        self.max_requests, self.window_micros = max_requests, window_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.admitted = handle.getMapState("admitted", "hour long", "times array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        requests = pd.concat(list(rows)).sort_values(["r", "request_id"], kind="mergesort")
        times, admitted = AdmittedTimes(self.admitted), []
        for t in requests["t"].tolist():
            admitted.append(times.between(t - self.window_micros, t) < self.max_requests)
            if admitted[-1]:
                times.add(t)
        times.save()
        yield pd.DataFrame({"request_id": requests["request_id"], "client": key[0], "admitted": admitted})

    def close(self) -> None:
        pass


def throttle_stream(requests: DataFrame, window_seconds: int = 60, max_requests: int = 60) -> DataFrame:
    """Streaming DataFrame of (request_id, client, admitted), one row per request as it arrives."""
    rows = requests.select(
        "request_id",
        client_key(F.col("forwarded_for")).alias("client"),
        F.unix_micros("ts").alias("t"),
        F.unix_micros("received_at").alias("r"),
    )
    return rows.groupBy("client").transformWithStateInPandas(
        Limiter(max_requests, int(window_seconds * 1e6)), schemas.THROTTLE_RESULT, outputMode="append", timeMode="none"
    )


def run_throttle_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files_per_trigger: int = 1, **kw) -> DataFrame:
    """Judge everything landed so far (available-now trigger) and return all judgements written."""
    stream = spark.readStream.schema(schemas.API_REQUESTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    writer = (
        throttle_stream(stream, **kw)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return spark.read.schema(schemas.THROTTLE_RESULT).parquet(output)
