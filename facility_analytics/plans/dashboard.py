"""The dashboard snapshot, the exports, and the nightly chain that rebuilds them after a load."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics.functions.rules import ntz_literal
from facility_analytics.operators import lookups, runlog, summaries
from facility_analytics.sources import sinks

STATES_CSV_COLS = ["state", "total_hospitals", "avg_rating", "with_emergency", "top_rated_count"]
RUNS_CSV_COLS = ["log_id", "run_start", "status", "hospitals_loaded", "metrics_loaded", "duration_sec"]


def number_in_order(df: DataFrame, order: list) -> DataFrame:
    """Add ``ord``, the row's position from 1 in ``order`` (which must be a unique ordering).

    A global sort range-partitions the rows; each row gets its position inside its partition and
    the sizes of the earlier partitions (one small row per partition) give the offsets.  The
    sorted rows are checkpointed once, so positions and sizes come from the same stored rows.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(part, 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: its size is bounded by the partition count.
    return (
        sorted_rows.withColumn("_part", part)
        .withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn("ord", F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset", "_mid")
    )


def _collect_struct(df: DataFrame, name: str, fields: list[str], order: list[str]) -> DataFrame:
    """One row holding ``df`` (a small, bounded aggregate) as an ordered array of structs."""
    keyed = df.select(F.struct(*[F.col(o) for o in order]).alias("_k"), F.struct(*fields).alias("_v"))
    agg = keyed.agg(F.sort_array(F.collect_list(F.struct("_k", "_v"))).alias("_a"))
    return agg.select(F.transform("_a", lambda e: e["_v"]).alias(name))


def _ranked(df: DataFrame, order: list) -> DataFrame:
    return df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))


def dashboard_snapshot(hospitals: DataFrame, measures: DataFrame, runs: DataFrame, as_of: datetime) -> DataFrame:
    """One row with the dashboard's figures: KPIs, counts, distributions, top states and recent runs.

    Every part is an aggregate whose size is bounded by its domain (ratings, flags, states, types,
    comparison classes, eight runs), so gathering each into an array is safe at any data size.
    The parts are combined by a union and one aggregate, without a cross join.
    """
    kpi = summaries.national_kpis(hospitals).select(
        F.struct(
            "total_hospitals", F.col("avg_rating").cast("double").alias("avg_rating"), "with_emergency", "top_rated"
        ).alias("kpi")
    )
    count = summaries.measure_count(measures).select(F.col("cnt").alias("metrics_count"))
    ratings = _collect_struct(summaries.rating_distribution(hospitals), "rating_dist", ["rating", "count"], ["rating"])
    emergency = _collect_struct(summaries.emergency_distribution(hospitals), "emergency_dist", ["emergency", "count"], ["emergency"])
    states = _ranked(summaries.top_states(hospitals), [F.col("hospitals").desc(), F.col("state")])
    states = _collect_struct(
        states.withColumn("avg_rating", F.col("avg_rating").cast("double")), "top_states",
        ["state", "hospitals", "avg_rating"], ["_pos"],
    )
    types = _ranked(summaries.type_distribution(hospitals), [F.col("count").desc(), F.col("type")])
    types = _collect_struct(types, "hospital_types", ["type", "count"], ["_pos"])
    comparison = _ranked(summaries.comparison_distribution(measures), [F.col("count").desc(), F.col("result")])
    comparison = _collect_struct(comparison, "national_comparison", ["result", "count"], ["_pos"])
    recent = runlog.with_duration(runs).orderBy(F.col("run_start").desc(), F.col("log_id").desc()).limit(8)
    recent = _ranked(recent, [F.col("run_start").desc(), F.col("log_id").desc()]).withColumn(
        "run_start", runlog.dashboard_time(F.col("run_start"))
    )
    recent = _collect_struct(
        recent, "recent_runs",
        ["log_id", "status", "hospitals_loaded", "metrics_loaded", "duration_sec", "run_start"], ["_pos"],
    )
    parts = [kpi, count, ratings, emergency, states, types, comparison, recent]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    names = ["kpi", "metrics_count", "rating_dist", "emergency_dist", "top_states", "hospital_types",
             "national_comparison", "recent_runs"]
    row = combined.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return row.select(
        runlog.dashboard_time(ntz_literal(as_of)).alias("generated_at"),
        "kpi",
        F.coalesce("metrics_count", F.lit(0)).alias("metrics_count"),
        *[F.coalesce(n, F.array()).cast(combined.schema[n].dataType).alias(n)
          for n in names[2:]],
    )


def save_snapshot(snapshot: DataFrame, path: str) -> str:
    """Save the snapshot as a JSON document (one line, nulls kept)."""
    snapshot.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def load_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reload a saved snapshot instead of building it live."""
    return spark.read.schema(schema).json(path)


# Exports ----------------------------------------------------------------------------------------

def export_hospitals_csv(spark: SparkSession, hospitals: DataFrame, path: str) -> DataFrame:
    """All hospitals in the list endpoint's columns and order, as one CSV file; returns it read back."""
    rows = hospitals.orderBy(F.lower("facility_name").asc_nulls_first(), "facility_id").select(*lookups.HOSPITAL_LIST_COLS)
    sinks.write_csv(rows, path, single_file=True)
    return sinks.read_csv_text(spark, path, lookups.HOSPITAL_LIST_COLS)


def export_measures_csv(spark: SparkSession, joined: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Every joined measure row in export order as CSV; returns it read back."""
    if single_file:
        sinks.write_joined_csv(lookups.export_rows(joined), path)
        return sinks.read_joined_csv(spark, path, lookups.EXPORT_COLS)
    sinks.write_csv(lookups.export_rows(joined), path, single_file=False)
    return sinks.read_csv_text(spark, path, lookups.EXPORT_COLS)


def export_measures_parts(spark: SparkSession, joined: DataFrame, path: str) -> DataFrame:
    """Every joined measure row in export order as part files that many tasks write; returns them read back."""
    sinks.write_csv(lookups.export_rows(joined), path, single_file=False)
    return sinks.read_csv_parts(spark, path, lookups.EXPORT_COLS)


def export_measures_by_state(spark: SparkSession, joined: DataFrame, path: str) -> DataFrame:
    """One CSV file per state (and one for rows without a state), each in export order.

    The rows are sorted by state first, so a state with many rows is written by many tasks.
    """
    rows = joined.select(*lookups.EXPORT_COLS, F.col("state").alias("file_state"))
    sinks.write_joined_csv(rows.orderBy("file_state", *lookups.export_order()), path, "file_state")
    return sinks.read_joined_csv(spark, path, lookups.EXPORT_COLS, "file_state").select("file_state", *lookups.EXPORT_COLS)


def export_states_csv(spark: SparkSession, hospitals: DataFrame, path: str) -> DataFrame:
    """The state summary as a five-column CSV; the top 20 states if ``hospitals`` lacks columns for it.

    Any other error, such as a failed job, stops the export.
    """
    try:
        rows = summaries.state_summary(hospitals).select(*STATES_CSV_COLS)
    except AnalysisException:
        logging.getLogger(__name__).warning("No state summary; exporting the top 20 states", exc_info=True)
        rows = summaries.top_states(hospitals, 20).select(
            "state", F.col("hospitals").alias("total_hospitals"), "avg_rating",
            F.lit(None).cast("string").alias("with_emergency"), F.lit(None).cast("string").alias("top_rated_count"),
        )
    sinks.write_csv(rows, path, single_file=True)
    return sinks.read_csv_text(spark, path, STATES_CSV_COLS)


def export_runs_csv(spark: SparkSession, runs: DataFrame, path: str, n: int = 8) -> DataFrame:
    """The dashboard's recent runs as a six-column CSV; returns it read back."""
    rows = runlog.recent_runs(runs, n).select(*RUNS_CSV_COLS)
    sinks.write_csv(rows, path, single_file=True)
    return sinks.read_csv_text(spark, path, RUNS_CSV_COLS)


def export_measures_json(spark: SparkSession, joined: DataFrame, path: str) -> DataFrame:
    """Joined measure rows as API JSON objects with their position in export order."""
    rows = joined.select(*lookups.EXPORT_COLS)
    numbered = number_in_order(rows, [
        F.lower(F.col("facility_name")).asc_nulls_first(), F.col("measure_id").asc(), F.col("facility_id").asc(),
        F.col("period_end").asc_nulls_first(),
    ])
    out = numbered.select("ord", sinks.api_json(numbered.select(*lookups.EXPORT_COLS)).alias("json"))
    out = out.checkpoint(eager=True)
    sinks.write_json_lines(out.orderBy("ord"), path)
    return out


def nightly_refresh(spark: SparkSession, hospitals: DataFrame, measures: DataFrame, joined: DataFrame,
                    runs: DataFrame, out_root: str, as_of: datetime) -> DataFrame:
    """After a load: rebuild the snapshot and every CSV export into ``out_root``; list what was written."""
    run_id = uuid.uuid4().hex[:12]
    base = f"{out_root.rstrip('/')}/refresh-{run_id}"
    snapshot = dashboard_snapshot(hospitals, measures, runs, as_of)
    written = [
        ("snapshot", save_snapshot(snapshot, f"{base}/snapshot")),
        ("hospitals_csv", base + "/hospitals_csv"),
        ("measures_csv", base + "/measures_csv"),
        ("states_csv", base + "/states_csv"),
        ("runs_csv", base + "/runs_csv"),
    ]
    counts = {
        "snapshot": 1,
        "hospitals_csv": export_hospitals_csv(spark, hospitals, base + "/hospitals_csv").count(),
        "measures_csv": export_measures_csv(spark, joined, base + "/measures_csv", single_file=False).count(),
        "states_csv": export_states_csv(spark, hospitals, base + "/states_csv").count(),
        "runs_csv": export_runs_csv(spark, runs, base + "/runs_csv").count(),
    }
    return spark.createDataFrame(
        [(name, path, int(counts[name])) for name, path in written], "artifact string, path string, rows bigint"
    )
