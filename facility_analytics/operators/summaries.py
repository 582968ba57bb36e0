"""State and national summaries of the hospitals and measures tables.

All are grouped or global aggregates that Spark runs as a partial aggregate in every map task
followed by a small final aggregate, so their shuffle is one row per group per task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.functions.rules import ntz_literal, round_half_up_avg


def _rating_parts():
    return [
        F.count(F.lit(1)).alias("total_hospitals"),
        F.count_if(F.col("emergency_services") == "Y").alias("with_emergency"),
        F.sum("overall_rating").alias("_rating_sum"),
        F.count("overall_rating").alias("_rated"),
        F.count_if(F.col("overall_rating") == 5).alias("top_rated_count"),
    ]


#: Figures of a state that add up, so that a change of some hospitals updates them.
COUNTS = ["total_hospitals", "with_emergency", "_rating_sum", "_rated", "top_rated_count"]


def rating_counts(hospitals: DataFrame, sign: int = 1, by: list[str] | None = None) -> DataFrame:
    """What hospitals add to their states' figures, or take away with a ``sign`` of -1."""
    g = hospitals.where(F.col("state").isNotNull()).groupBy("state", *(by or [])).agg(*_rating_parts())
    return g.select("state", *(by or []), *((F.coalesce(c, F.lit(0)) * F.lit(sign)).cast("long").alias(c) for c in COUNTS))


def summary_figures(counts: DataFrame, *keys: str) -> DataFrame:
    """The state summary's columns from the figures that add up."""
    return counts.select(
        *keys,
        "state",
        "total_hospitals",
        "with_emergency",
        round_half_up_avg(F.col("_rating_sum"), F.col("_rated")).alias("avg_rating"),
        "top_rated_count",
    )


def state_summary(hospitals: DataFrame) -> DataFrame:
    """Per state: hospitals, emergency count, average rating (exact half-up, 2 places), five-star count."""
    return summary_figures(rating_counts(hospitals)).orderBy(F.col("total_hospitals").desc(), F.col("state"))


def national_kpis(hospitals: DataFrame) -> DataFrame:
    """The dashboard's national figures over hospitals that have a state, as one row."""
    g = hospitals.where(F.col("state").isNotNull()).agg(*_rating_parts())
    return g.select(
        "total_hospitals",
        round_half_up_avg(F.col("_rating_sum"), F.col("_rated")).alias("avg_rating"),
        "with_emergency",
        F.col("top_rated_count").alias("top_rated"),
    )


def measure_count(measures: DataFrame) -> DataFrame:
    """Row count of the measures table."""
    return measures.agg(F.count(F.lit(1)).alias("cnt"))


def rating_distribution(hospitals: DataFrame) -> DataFrame:
    """Hospitals per overall rating, with the chart label 'N Star'."""
    return (
        hospitals.where(F.col("overall_rating").isNotNull())
        .groupBy(F.col("overall_rating").alias("rating"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("label", F.concat(F.col("rating").cast("string"), F.lit(" Star")))
        .orderBy("rating")
    )


def emergency_distribution(hospitals: DataFrame) -> DataFrame:
    """Hospitals per emergency-services flag."""
    return (
        hospitals.where(F.col("emergency_services").isNotNull())
        .groupBy(F.col("emergency_services").alias("emergency"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _state_ratings(hospitals: DataFrame) -> DataFrame:
    return (
        hospitals.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("hospitals"), F.sum("overall_rating").alias("_s"), F.count("overall_rating").alias("_n"))
        .withColumn("avg_rating", round_half_up_avg(F.col("_s"), F.col("_n")))
    )


def top_states(hospitals: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` states with the most hospitals, with their average rating."""
    return (
        _state_ratings(hospitals)
        .orderBy(F.col("hospitals").desc(), F.col("state"))
        .limit(n)
        .select("state", "hospitals", "avg_rating")
    )


def top_states_by_rating(hospitals: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` states with the best average rating (states with no rated hospital left out)."""
    return (
        _state_ratings(hospitals)
        .where(F.col("avg_rating").isNotNull())
        .orderBy(F.col("avg_rating").desc(), F.col("hospitals").desc(), F.col("state"))
        .limit(n)
        .select("state", "avg_rating", "hospitals")
    )


def short_label(c, width: int = 25, keep: int = 22):
    """The text if at most ``width`` characters, else its first ``keep`` characters and '...'."""
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)


def type_distribution(hospitals: DataFrame) -> DataFrame:
    """Hospitals per hospital type, largest first, with a short chart label."""
    return (
        hospitals.where(F.col("hospital_type").isNotNull())
        .groupBy(F.col("hospital_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("label", short_label(F.col("type")))
        .orderBy(F.col("count").desc(), F.col("type"))
    )


def type_distribution_by_state(hospitals: DataFrame) -> DataFrame:
    """Hospitals per state and hospital type."""
    return (
        hospitals.where(F.col("state").isNotNull() & F.col("hospital_type").isNotNull())
        .groupBy("state", F.col("hospital_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("state", F.col("count").desc(), "type")
    )


def comparison_distribution(measures: DataFrame) -> DataFrame:
    """Measure rows per comparison class, Not Available included, largest first."""
    return (
        measures.where(F.col("compared_to_national").isNotNull())
        .groupBy(F.col("compared_to_national").alias("result"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("result"))
    )


def state_measure_averages(joined: DataFrame, as_of: datetime, days: int = 365) -> DataFrame:
    """Average score and row count per state and measure over scores collected since ``as_of - days``.

    The mean is exact: the decimal sum divided by the count, rounded half up to six places.
    """
    since = as_of - timedelta(days=days)
    rows = joined.where(
        F.col("score").isNotNull() & (F.col("collected_at") >= ntz_literal(since))
    )
    g = rows.groupBy("state", "measure_id").agg(F.sum("score").alias("_s"), F.count(F.lit(1)).alias("record_count"))
    return g.select(
        "state",
        "measure_id",
        F.round(F.col("_s") / F.col("record_count").cast("decimal(20,0)"), 6).cast("decimal(12,6)").alias("avg_score"),
        "record_count",
    ).orderBy(F.col("state").asc_nulls_first(), "measure_id")


def completeness(hospitals: DataFrame) -> DataFrame:
    """Row count and NULL counts of city, rating, latitude and phone, in one pass."""
    return hospitals.agg(
        F.count(F.lit(1)).alias("total_hospitals"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(F.col("overall_rating").isNull()).alias("null_rating"),
        F.count_if(F.col("latitude").isNull()).alias("null_latitude"),
        F.count_if(F.col("phone").isNull()).alias("null_phone"),
    )


def weighted_kpis(hospitals: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Headline figures rolled up from the state summary.

    The average weighs each state's rounded average by all of its hospitals, over states whose
    average is above 0, and falls back to the national average when no state qualifies.
    """
    summary = summary if summary is not None else state_summary(hospitals)
    rated = F.col("avg_rating") > 0
    roll = summary.agg(
        F.sum("with_emergency").alias("with_emergency"),
        F.try_divide(
            F.sum(F.when(rated, F.col("avg_rating").cast("double") * F.col("total_hospitals"))),
            F.sum(F.when(rated, F.col("total_hospitals"))).cast("double"),
        ).alias("_weighted"),
    )
    total = hospitals.agg(F.count(F.lit(1)).alias("total_hospitals"))
    national = national_kpis(hospitals).select(F.col("avg_rating").cast("double").alias("_national"))
    one = total.unionByName(roll, allowMissingColumns=True).unionByName(national, allowMissingColumns=True)
    merged = one.agg(
        F.max("total_hospitals").alias("total_hospitals"),
        F.max("with_emergency").alias("with_emergency"),
        F.max("_weighted").alias("_weighted"),
        F.max("_national").alias("_national"),
    )
    return merged.select(
        F.coalesce("total_hospitals", F.lit(0)).cast("bigint").alias("total_hospitals"),
        F.coalesce("with_emergency", F.lit(0)).cast("bigint").alias("with_emergency"),
        F.coalesce("_weighted", "_national").alias("avg_rating"),
    )
