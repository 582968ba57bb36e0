"""Database telemetry: rollup per resource and time bucket, and the documented alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics.functions.rules import strip, utc_wall_time

# The five charted metrics and how each is rolled up per bucket.
METRICS = [
    ("cpu_percent", "avg"),
    ("storage", "max"),
    ("connection_successful", "sum"),
    ("connection_failed", "sum"),
    ("deadlock", "sum"),
]

# The documented alert rules: (rule, metric, threshold, severity); a figure above the threshold alerts.
ALERT_RULES = [
    ("cpu_high", "cpu_percent", 80.0, 2),
    ("connections_failed", "connection_failed", 10.0, 2),
    ("deadlocks", "deadlock", 0.0, 1),
]

ROLLUP_COLS = ["resource", "bucket_start"] + [m for m, _ in METRICS]


def counted_points(points: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Points of the charted metrics with a value, metric normalised, bucket start attached."""
    metric = F.lower(strip("metric"))
    width = F.lit(int(bucket_seconds * 1_000_000))
    micros = F.unix_micros("ts")
    start = F.timestamp_micros(micros - F.pmod(micros, width))
    return points.select(
        "ts", "resource", metric.alias("metric"), "value", start.alias("bucket_start")
    ).where(F.col("metric").isin([m for m, _ in METRICS]) & F.col("value").isNotNull() & ~F.isnan("value"))


def rollup_aggregates() -> list:
    fns = {"avg": F.avg, "max": F.max, "sum": F.sum}
    return [fns[how](F.when(F.col("metric") == m, F.col("value"))).alias(m) for m, how in METRICS]


def telemetry_rollup(points: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per resource and bucket: mean CPU, peak storage and summed connection and deadlock counts.

    Identical points count once.  The points are partitioned once by (resource, bucket); the
    de-duplication and the rollup both reuse that partitioning.
    """
    pts = counted_points(points, bucket_seconds)
    distinct = pts.repartition("resource", "bucket_start").dropDuplicates(["ts", "resource", "metric", "value", "bucket_start"])
    return distinct.groupBy("resource", "bucket_start").agg(*rollup_aggregates())


def threshold_alerts(rollup: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """One row per resource, bucket and broken rule; a NULL figure breaks nothing.

    All rules are checked in one pass: each rollup row yields the array of its broken rules.
    """
    broken = F.array_compact(F.array(*[
        F.when(F.col(metric) > F.lit(threshold), F.struct(
            F.lit(rule).alias("rule"), F.lit(severity).cast("int").alias("severity"),
            F.col(metric).cast("double").alias("value"), F.lit(threshold).cast("double").alias("threshold"),
        ))
        for rule, metric, threshold, severity in rules
    ]))
    return rollup.select("resource", "bucket_start", F.explode(broken).alias("a")).select(
        "resource", "bucket_start", "a.rule", "a.severity", "a.value", "a.threshold"
    )


#: Bytes that a database may store.
STORAGE_CAP = 5 * (1 << 30)


def storage_forecast(points: DataFrame, cap: float = STORAGE_CAP) -> DataFrame:
    """When each database reaches its storage cap if it grows on as in the least-squares line through its days.

    A day's storage is its largest value, so late and repeated points need no care. Days are counted from the
    newest one, where the line's intercept then lies. A database with one day has no line, and one that doesn't grow
    no date unless it is full already.
    """
    usable = (F.lower(strip("metric")) == "storage") & (F.abs("value") < float("inf"))
    daily = points.where(usable).groupBy("resource", F.to_date(utc_wall_time("ts")).alias("day")).agg(F.max("value").alias("storage"))
    newest = F.max("day").over(Window.partitionBy("resource"))
    back = daily.withColumn("back", F.datediff("day", newest))
    line = back.groupBy("resource").agg(
        F.max("day").alias("last_day"),
        F.max_by("storage", "day").alias("last_storage"),
        F.regr_slope("storage", "back").alias("bytes_per_day"),
        F.regr_intercept("storage", "back").alias("_now"),
    )
    left = F.when(F.col("_now") >= cap, 0.0).when(F.col("bytes_per_day") > 0, (F.lit(cap) - F.col("_now")) / F.col("bytes_per_day"))
    return line.select("resource", "last_day", "last_storage", "bytes_per_day", F.when(F.col("bytes_per_day").isNotNull(), left).alias("days_left"))
