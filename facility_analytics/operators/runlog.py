"""The load audit log: start/end events folded to one row per run, and the reports on it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.functions.rules import ntz_literal, utc_wall_time, whole_seconds_between

ERROR_MESSAGE_MAX = 4000


def fold_run_log(run_events: DataFrame) -> DataFrame:
    """One run-log row per ``log_id`` from its start and end events.

    A run without an end event is RUNNING.  Repeated identical events count once; events may
    arrive in any order.  The fold is one grouped aggregate, combined map-side.
    """
    ev = run_events.withColumn("_ts", utc_wall_time("event_ts"))
    end = F.when(
        F.col("event") == "end",
        F.struct(
            F.col("_ts").alias("run_end"),
            F.col("hospitals_loaded"),
            F.col("metrics_loaded"),
            F.col("status"),
            F.substring("error_message", 1, ERROR_MESSAGE_MAX).alias("error_message"),
        ),
    )
    g = ev.groupBy("log_id").agg(
        F.min(F.when(F.col("event") == "start", F.col("_ts"))).alias("_start"),
        F.min("_ts").alias("_earliest"),
        F.max(end).alias("_end"),
    )
    return g.select(
        "log_id",
        F.coalesce("_start", "_earliest").alias("run_start"),
        F.col("_end.run_end").alias("run_end"),
        F.col("_end.hospitals_loaded").alias("hospitals_loaded"),
        F.col("_end.metrics_loaded").alias("metrics_loaded"),
        F.coalesce(F.col("_end.status"), F.lit("RUNNING")).alias("status"),
        F.col("_end.error_message").alias("error_message"),
    )


def with_duration(runs: DataFrame) -> DataFrame:
    return runs.withColumn("duration_sec", whole_seconds_between("run_start", "run_end"))


def run_history(runs: DataFrame, limit: int | None = None) -> DataFrame:
    """Runs newest first with their duration in whole-second boundaries crossed."""
    out = with_duration(runs).orderBy(F.col("run_start").desc(), F.col("log_id").desc())
    if limit is not None:
        out = out.limit(limit)
    return out.select("log_id", "run_start", "run_end", "duration_sec", "hospitals_loaded", "metrics_loaded", "status")


def dashboard_time(c) -> F.Column:
    """A time shown on the dashboard: UTC minus a fixed 8 hours, to the minute (seconds dropped)."""
    return F.date_format(c - F.expr("INTERVAL 8 HOURS"), "yyyy-MM-dd HH:mm")


def recent_runs(runs: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` latest runs (ties by larger id), start shown at UTC-8 to the minute."""
    return (
        with_duration(runs)
        .orderBy(F.col("run_start").desc(), F.col("log_id").desc())
        .limit(n)
        .select("log_id", "status", "hospitals_loaded", "metrics_loaded", "duration_sec",
                dashboard_time(F.col("run_start")).alias("run_start"))
    )


def operations_view(runs: DataFrame) -> DataFrame:
    """The run log with duration and the UTC run date, as the operations report reads it."""
    return with_duration(runs).select(
        "log_id", "run_start", "run_end", "duration_sec", "hospitals_loaded", "metrics_loaded", "status",
        "error_message", F.to_date("run_start").alias("run_date"),
    )


def run_measures(ops: DataFrame) -> DataFrame:
    """Run count, success share, mean successful duration, load totals and the latest run."""
    success = F.col("status") == "SUCCESS"
    overall = ops.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.try_divide(F.count_if(success) * F.lit(100.0), F.count(F.lit(1))).alias("success_rate_pct"),
        F.avg(F.when(success, F.col("duration_sec"))).alias("avg_duration_sec"),
        F.coalesce(F.sum("hospitals_loaded"), F.lit(0)).cast("bigint").alias("total_hospitals_loaded"),
        F.coalesce(F.sum("metrics_loaded"), F.lit(0)).cast("bigint").alias("total_metrics_loaded"),
        F.max("run_start").alias("last_run"),
    )
    latest = ops.join(overall.select(F.col("last_run").alias("run_start")), "run_start").agg(
        F.count_distinct("status").alias("_statuses"), F.max("status").alias("_status")
    )
    both = overall.unionByName(latest, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["total_runs", "success_rate_pct", "avg_duration_sec",
                                      "total_hospitals_loaded", "total_metrics_loaded", "last_run",
                                      "_statuses", "_status"]]
    )
    return both.select(
        F.coalesce("total_runs", F.lit(0)).cast("bigint").alias("total_runs"),
        "success_rate_pct", "avg_duration_sec",
        F.coalesce("total_hospitals_loaded", F.lit(0)).cast("bigint").alias("total_hospitals_loaded"),
        F.coalesce("total_metrics_loaded", F.lit(0)).cast("bigint").alias("total_metrics_loaded"),
        "last_run",
        F.when(F.col("_statuses") == 1, F.col("_status")).alias("last_status"),
    )


def run_status_distribution(runs: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Runs per status that started in ``[as_of - days, as_of]``."""
    lo = ntz_literal(as_of - timedelta(days=days))
    hi = ntz_literal(as_of)
    return (
        runs.where((F.col("run_start") >= lo) & (F.col("run_start") <= hi))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def load_volume_trend(ops: DataFrame) -> DataFrame:
    """Measure rows loaded and runs per run date."""
    return (
        ops.groupBy("run_date")
        .agg(F.coalesce(F.sum("metrics_loaded"), F.lit(0)).cast("bigint").alias("metrics_loaded"),
             F.count(F.lit(1)).alias("runs"))
        .orderBy("run_date")
    )
