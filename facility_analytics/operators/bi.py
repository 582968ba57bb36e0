"""The report's measures, evaluated under slicers.

A report context is two arguments: ``filters`` (column to allowed values, combined with AND; a
NULL value is never allowed) and the grouping.  Counts of no rows are 0; a ratio is NULL only when
its denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics.operators import runlog, summaries

QUANTILES = [("min_score", 0.0), ("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("max_score", 1.0)]


def apply_filters(df: DataFrame, filters: dict | None) -> DataFrame:
    """Keep rows whose every filtered column holds one of its allowed values."""
    for column, allowed in (filters or {}).items():
        df = df.where(F.col(column).isin(list(allowed)))
    return df


def _mean(column: str):
    """The mean of a decimal column as a double; Spark's own average keeps only four more decimals."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def _pct(part, whole):
    return F.try_divide(part * F.lit(100.0), whole)


def overview_measures(hospitals: DataFrame, filters: dict | None = None, by: list[str] | None = None) -> DataFrame:
    """Hospital count, mean rating, emergency coverage, top rated, unrated and counts per rating."""
    by = by if by is not None else ["state"]
    rating = F.col("overall_rating")
    return apply_filters(hospitals, filters).groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_hospitals"),
        F.avg(rating).cast("double").alias("avg_rating"),
        _pct(F.count_if(F.col("emergency_services") == "Y"), F.count(F.lit(1))).alias("emergency_coverage_pct"),
        F.count_if(rating == 5).alias("top_rated"),
        F.count_if(rating.isNull()).alias("unrated"),
        *[F.count_if(rating == k).alias(f"rating_{k}") for k in range(1, 6)],
    )


def state_context_measures(hospitals: DataFrame, filters: dict | None = None) -> DataFrame:
    """Per state and hospital type present after the slicers, the state's own unsliced figures."""
    groups = apply_filters(hospitals, filters).select("state", "hospital_type").distinct()
    ctx = hospitals.groupBy(F.col("state").alias("_state")).agg(
        F.count(F.lit(1)).alias("state_hospitals"),
        F.avg("overall_rating").cast("double").alias("state_avg_rating"),
        _pct(F.count_if(F.col("emergency_services") == "Y"), F.count(F.lit(1))).alias("state_emergency_pct"),
    )
    return groups.join(ctx, groups["state"].eqNullSafe(ctx["_state"]), "inner").select(
        "state", "hospital_type", "state_hospitals", "state_avg_rating", "state_emergency_pct"
    )


def quality_measures(joined: DataFrame, filters: dict | None = None, by: list[str] | None = None) -> DataFrame:
    """Records, score mean/min/max, comparison counts, Better share and distinct measures."""
    by = by if by is not None else ["measure_id"]
    cmp = F.col("compared_to_national")
    better, same, worse = (F.count_if(cmp == c) for c in ("Better", "Same", "Worse"))
    return apply_filters(joined, filters).groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_records"),
        _mean("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        better.alias("better"),
        same.alias("same"),
        worse.alias("worse"),
        F.try_divide(better * F.lit(100.0), better + same + worse).alias("better_pct"),
        F.count_distinct("measure_id").alias("unique_measures"),
    )


def report_cards(hospitals: DataFrame, joined: DataFrame, runs: DataFrame, states: list[str] | None = None,
                 measure_ids: list[str] | None = None) -> DataFrame:
    """The headline cards of all report pages in one row.

    The national cards and those of the load runs ignore the slicers. ``states`` narrows the state and
    the measure cards, ``measure_ids`` only the measure cards.
    """
    on_state = {} if states is None else {"state": states}
    on_measure = {} if measure_ids is None else {"measure_id": measure_ids}
    national = ["total_hospitals", "avg_rating", "emergency_coverage_pct", "top_rated"]
    in_states = ["state_hospitals", "state_avg_rating", "state_emergency_pct"]
    pages = [
        overview_measures(hospitals, by=[]).select(*national),
        overview_measures(hospitals, on_state, by=[]).select(*national[:3]).toDF(*in_states),
        quality_measures(joined, on_state | on_measure, by=[]).select("better", "better_pct", "unique_measures"),
        runlog.run_measures(runlog.operations_view(runs)).select(
            "total_runs", "success_rate_pct", "avg_duration_sec", "last_run", "last_status"
        ),
    ]
    # Each page has one row; a union and one aggregate put them side by side.
    cards = pages[0]
    for page in pages[1:]:
        cards = cards.unionByName(page, allowMissingColumns=True)
    return cards.agg(*[F.max(c).alias(c) for c in cards.columns])


def comparison_by_state(joined: DataFrame, filters: dict | None = None) -> DataFrame:
    """Better, Same and Worse counts per state (a NULL state is its own group)."""
    cmp = F.col("compared_to_national")
    return apply_filters(joined, filters).groupBy("state").agg(
        F.count_if(cmp == "Better").alias("better"),
        F.count_if(cmp == "Same").alias("same"),
        F.count_if(cmp == "Worse").alias("worse"),
    )


def score_trend(joined: DataFrame, filters: dict | None = None, by: list[str] | None = None) -> DataFrame:
    """Mean score per measure and period end (plus any extra grouping such as the hospital)."""
    by = by or []
    return (
        apply_filters(joined, filters)
        .groupBy("measure_id", "period_end", *by)
        .agg(_mean("score").alias("avg_score"))
        .orderBy("measure_id", F.col("period_end").asc_nulls_first(), *by)
    )


def score_distribution(joined: DataFrame, filters: dict | None = None) -> DataFrame:
    """Exact box-plot figures per measure: linear interpolation at position (n - 1) p.

    Scores are first counted per distinct value (combined map-side), so a measure holding most
    rows is reduced to its distinct scores before any ordering.  Running counts over the distinct
    values then locate the two neighbours of every quantile position.
    """
    rows = apply_filters(joined, filters).where(F.col("score").isNotNull())
    counts = rows.groupBy("measure_id", F.col("score").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("measure_id").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("measure_id")
    ranked = counts.select(
        "measure_id", "v",
        (F.sum("c").over(upto) - F.col("c")).alias("first"),
        F.sum("c").over(upto).alias("end"),
        F.sum("c").over(whole).alias("n"),
    )
    probes = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in QUANTILES])
    located = ranked.select("*", F.explode(probes).alias("q")).select(
        "measure_id", "v", "first", "end", "n", F.col("q.name").alias("name"),
        ((F.col("n") - 1) * F.col("q.p")).alias("pos"),
    ).withColumn("lo", F.floor("pos")).withColumn("hi", F.ceil("pos"))

    def inside(k):
        return (F.col(k) >= F.col("first")) & (F.col(k) < F.col("end"))

    per_q = located.where(inside("lo") | inside("hi")).groupBy("measure_id", "name").agg(
        F.max("n").alias("n"),
        F.max("pos").alias("pos"),
        F.max(F.when(inside("lo"), F.col("v"))).alias("v_lo"),
        F.max(F.when(inside("hi"), F.col("v"))).alias("v_hi"),
    ).withColumn("value", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.floor("pos")))
    out = per_q.groupBy("measure_id").agg(
        F.max("n").alias("n_scores"),
        *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name, _ in QUANTILES],
    )
    return out.select("measure_id", "n_scores", *[name for name, _ in QUANTILES]).orderBy("measure_id")


def top_facilities(joined: DataFrame, filters: dict | None = None, n: int = 10) -> DataFrame:
    """The ``n`` facilities with the lowest mean score under the slicers."""
    rows = apply_filters(joined, filters).where(F.col("score").isNotNull())
    g = rows.groupBy("facility_id").agg(
        F.max("facility_name").alias("facility_name"),
        _mean("score").alias("_avg"),
        F.count(F.lit(1)).alias("n_scores"),
    )
    return g.orderBy("_avg", "facility_id").limit(n).select(
        "facility_id", "facility_name", F.col("_avg").alias("avg_score"), "n_scores"
    )


def rating_trend(history: DataFrame) -> DataFrame:
    """Each snapshot's rating with the rating of the facility's previous snapshot and the change."""
    w = Window.partitionBy("facility_id").orderBy("load_id")
    prev = F.lag("overall_rating").over(w)
    return history.select(
        "facility_id", "load_id", "as_of", "overall_rating", prev.alias("previous_rating"),
    ).withColumn("rating_change", F.col("overall_rating") - F.col("previous_rating"))


def changes_per_load(history: DataFrame, watch: list[str]) -> DataFrame:
    """Per load, how many winners were inserted, updated (a watched column changed) or unchanged.

    A hospital's stored watched values are those of its previous snapshot, so each snapshot is
    compared with the facility's previous one; a change to or from NULL counts.
    """
    w = Window.partitionBy("facility_id").orderBy("load_id")
    differs = None
    for c in watch:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        differs = d if differs is None else differs | d
    labelled = history.select(
        "load_id",
        F.when(F.lag("load_id").over(w).isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
        .alias("action"),
    )
    counts = labelled.groupBy("load_id", "action").agg(F.count(F.lit(1)).alias("rows"))
    grid = history.select("load_id").distinct().select(
        "load_id", F.explode(F.array(*[F.lit(a) for a in ("inserted", "updated", "unchanged")])).alias("action")
    )
    return grid.join(counts, ["load_id", "action"], "left").select(
        "load_id", "action", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    ).orderBy("load_id", "action")


VIEW_NAMES = {
    "overview": "hospital_overview",
    "state": "state_summary_view",
    "quality": "measure_quality",
    "operations": "load_operations",
}


def register_views(spark: SparkSession, hospitals: DataFrame, joined: DataFrame, runs: DataFrame) -> dict[str, str]:
    """Register the report's four views as temporary views and return their names."""
    hospitals.createOrReplaceTempView(VIEW_NAMES["overview"])
    summaries.state_summary(hospitals).createOrReplaceTempView(VIEW_NAMES["state"])
    joined.createOrReplaceTempView(VIEW_NAMES["quality"])
    runlog.operations_view(runs).createOrReplaceTempView(VIEW_NAMES["operations"])
    return dict(VIEW_NAMES)


def refresh_report(spark: SparkSession, hospitals: DataFrame, joined: DataFrame, runs: DataFrame,
                   filters: dict | None = None) -> DataFrame:
    """Register the views and evaluate every measure on them, as one long table.

    Rows are (report, group, measure, value, text); the group is the state, measure id or '' for the
    whole report. Figures that are not numbers (the last run and its status) stand in ``text``. A slicer
    holds for the tables that have its column.
    """
    names = register_views(spark, hospitals, joined, runs)
    h = spark.table(names["overview"])
    q = spark.table(names["quality"])
    ops = spark.table(names["operations"])
    on_h, on_q = ({c: v for c, v in (filters or {}).items() if c in t.columns} for t in (h, q))

    def long(df: DataFrame, report: str, group: str | None) -> DataFrame:
        measures = [c for c in df.columns if c != group]
        wide = df.select(
            F.coalesce(F.col(group).cast("string"), F.lit("")) if group else F.lit(""),
            *[F.col(c).cast("double").alias(c) for c in measures],
        ).toDF("group", *measures)
        return wide.unpivot("group", measures, "measure", "value").select(
            F.lit(report).alias("report"), "group", "measure", "value", F.lit(None).cast("string").alias("text")
        )

    overview = overview_measures(h, on_h, by=[])
    by_state = overview_measures(h, on_h)
    context = state_context_measures(h, on_h).groupBy("state").agg(
        F.max("state_hospitals").alias("state_hospitals"),
        F.max("state_avg_rating").alias("state_avg_rating"),
        F.max("state_emergency_pct").alias("state_emergency_pct"),
    )
    quality = quality_measures(q, on_q)
    run_figures = runlog.run_measures(ops)
    runs_row = run_figures.drop("last_run", "last_status")
    last = run_figures.select(F.col("last_run").cast("string"), "last_status").unpivot([], ["last_run", "last_status"], "measure", "text")
    last = last.select(
        F.lit("operations").alias("report"), F.lit("").alias("group"), "measure", F.lit(None).cast("double").alias("value"), "text"
    )
    parts = [
        long(overview, "overview", None),
        long(by_state, "overview_by_state", "state"),
        long(context, "state_context", "state"),
        long(quality, "quality", "measure_id"),
        long(runs_row, "operations", None),
        last,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
