"""The API's per-client request limiter as a batch job over a request log.

A request at time t is rejected when at least ``max_requests`` earlier admitted requests of the
same client have a time in ``[t - window, t]``; rejected requests never count.  Admission depends
on earlier admissions, so within a client the requests are judged in order.

To keep a hot client from landing in one task, each client's requests are cut into *segments*
wherever the gap to the previous request exceeds the window: nothing before such a gap can count,
so segments are independent.  Segments are found with windows keyed by (client, hour) plus a
small per-hour carry table, never with a window over a whole client.  A segment with at most
``max_requests`` requests admits all of them without leaving the JVM; only longer segments go
through a small pandas loop, in partitions keyed by (client, segment).
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics.functions.rules import strip
from facility_analytics.schemas import THROTTLE_RESULT

HOUR_MICROS = 3_600_000_000


def client_key(forwarded_for) -> F.Column:
    """First address of the X-Forwarded-For list, stripped; 'unknown' when empty."""
    first = strip(F.substring_index(F.coalesce(forwarded_for, F.lit("")), ",", 1))
    return F.when(first == "", F.lit("unknown")).otherwise(first)


def _segments(requests: DataFrame, window_micros: int, bucket_micros: int) -> DataFrame:
    r = requests.select(
        "request_id", client_key(F.col("forwarded_for")).alias("client"), F.unix_micros("ts").alias("t")
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_micros)))
    in_bucket = Window.partitionBy("client", "bucket").orderBy("t", "request_id")
    r = r.withColumn("_prev", F.lag("t").over(in_bucket))
    # Last request time of each earlier bucket of the client: a small table (one row per busy hour).
    buckets = r.groupBy("client", "bucket").agg(F.max("t").alias("_last"))
    by_bucket = Window.partitionBy("client").orderBy("bucket")
    buckets = buckets.withColumn("_prev_bucket_last", F.lag("_last").over(by_bucket))
    r = r.join(buckets.select("client", "bucket", "_prev_bucket_last"), ["client", "bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    r = r.withColumn("_start", F.when(prev.isNull() | (F.col("t") - prev > window_micros), F.col("t")))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("_seg_in_bucket", F.max("_start").over(upto))
    # A segment that began in an earlier bucket: the latest segment start of the earlier buckets.
    starts = r.groupBy("client", "bucket").agg(F.max("_start").alias("_bucket_start"))
    carry = starts.withColumn(
        "_carry", F.max("_bucket_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    )
    r = r.join(carry.select("client", "bucket", "_carry"), ["client", "bucket"])
    return r.select("request_id", "client", "t", F.coalesce("_seg_in_bucket", "_carry").alias("segment"))


def _judge(max_requests: int, window_micros: int):
    def run(batches):
        key = None
        admitted: deque = deque()
        for pdf in batches:
            out = []
            for rid, client, seg, t in zip(pdf["request_id"], pdf["client"], pdf["segment"], pdf["t"]):
                if (client, seg) != key:
                    key, admitted = (client, seg), deque()
                while admitted and admitted[0] < t - window_micros:
                    admitted.popleft()
                ok = len(admitted) < max_requests
                if ok:
                    admitted.append(t)
                out.append((rid, client, ok))
            yield pd.DataFrame(out, columns=["request_id", "client", "admitted"])
    return run


def throttle(requests: DataFrame, window_seconds: int = 60, max_requests: int = 60,
             bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Each request with its client key and whether the limiter admits it.

    The segmented rows, with their segment sizes from a window keyed by (client, segment), are
    checkpointed once; both the short and the long segments are read from there.  The long ones
    keep that partitioning, so ordering them for the pandas loop needs no further shuffle.
    """
    window_micros = int(window_seconds * 1_000_000)
    seg = _segments(requests, window_micros, bucket_micros)
    sized = seg.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("client", "segment"))).checkpoint(eager=True)
    short = sized.where(F.col("_n") <= max_requests).select("request_id", "client", F.lit(True).alias("admitted"))
    long_rows = (
        sized.where(F.col("_n") > max_requests)
        .select("request_id", "client", "segment", "t")
        .sortWithinPartitions("client", "segment", "t", "request_id")
    )
    judged = long_rows.mapInPandas(_judge(max_requests, window_micros), THROTTLE_RESULT)
    return short.unionByName(judged)
