"""Hospitals over time, from intervals in which their attributes held.

A snapshot per load repeats every hospital; an interval begins only where something changed. The table as of any
moment is a filter on the intervals, and figures over time are sums of what each change adds and takes away.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics import schemas
from facility_analytics.functions.rules import ntz_literal
from facility_analytics.operators import summaries

VERSION_COLS = ["facility_id", "version", "valid_from", "valid_to", *schemas.HOSPITAL_ATTRS]


def hospital_versions(snapshots: DataFrame) -> DataFrame:
    """One row per hospital and stretch of loads over which none of its attributes changed.

    ``load_id`` and ``next_load`` are the loads that began it and the next one. A change to or from null counts. A
    hospital's snapshots, one per load at most, are compared in one task.
    """
    by_load = Window.partitionBy("facility_id").orderBy("load_id")
    differs = (~F.col(c).eqNullSafe(F.lag(c).over(by_load)) for c in schemas.HOSPITAL_ATTRS)
    starts = reduce(Column.__or__, differs, F.lag("load_id").over(by_load).isNull())
    return snapshots.withColumn("_starts", starts).where("_starts").select(
        "facility_id",
        F.row_number().over(by_load).alias("version"),
        F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(by_load).alias("valid_to"),
        *schemas.HOSPITAL_ATTRS,
        "load_id",
        F.lead("load_id").over(by_load).alias("next_load"),
    )


def as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The hospitals table as it stood at a moment, without its stamps."""
    at = ntz_literal(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(held).select(*schemas.HOSPITAL_COLS)


def state_trend(versions: DataFrame, loads: DataFrame) -> DataFrame:
    """The state summary after every load of ``loads`` (load_id, as_of), with the change of the average rating.

    Each version adds its hospital to its state's figures at one load and takes it away at the next version's.
    """
    begun = summaries.rating_counts(versions, by=["load_id"])
    ended = summaries.rating_counts(versions.where("next_load IS NOT NULL").drop("load_id").withColumnRenamed("next_load", "load_id"), -1, ["load_id"])
    changes = begun.unionByName(ended).groupBy("state", "load_id").agg(*(F.sum(c).alias(c) for c in summaries.COUNTS))
    # A row per load, not per hospital.
    schedule = [F.struct(F.lit(r.load_id).cast("long").alias("load_id"), ntz_literal(r.as_of).alias("as_of")) for r in loads.orderBy("load_id").collect()]
    if not schedule:
        schedule = [F.lit(None).cast("struct<load_id: bigint, as_of: timestamp_ntz>")]
    after = changes.select("state").distinct().select("state", F.inline(F.array(*schedule))).join(changes, ["state", "load_id"], "left")
    by_load = Window.partitionBy("state").orderBy("load_id")
    upto = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = after.select("load_id", "as_of", "state", *(F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in summaries.COUNTS))
    figures = summaries.summary_figures(counts, "load_id", "as_of")
    change = (F.col("avg_rating") - F.lag("avg_rating").over(by_load)).cast("decimal(5,2)")
    return figures.withColumn("rating_change", change).where("total_hospitals > 0")
