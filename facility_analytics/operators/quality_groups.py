"""The quality page's figures for any slicers, from groups that are stored once.

Each group holds counts, sums and sketches of its rows, which can be merged. So a selection reads groups and never
the measure rows: counts, sums and extremes come out exact, distinct hospitals and quartiles within the error of
their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facility_analytics.operators.bi import apply_filters

SLICERS = ["state", "hospital_type", "measure_id", "period_end"]
#: Sizes of the sketches: distinct hospitals within about 2.5 %, ranks of scores within about 0.2 %.
DISTINCT_BITS, RANK_SIZE = 14, 1600
CLASSES = {"better": "Better", "same": "Same", "worse": "Worse"}


def quality_groups(joined: DataFrame) -> DataFrame:
    """One row per combination of slicer values, null being a value of its own, with figures that can be merged."""
    return joined.groupBy(*SLICERS).agg(
        F.count("*").alias("records"),
        F.count("score").alias("scores"),
        F.sum("score").alias("score_sum"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *(F.count_if(F.col("compared_to_national") == value).alias(name) for name, value in CLASSES.items()),
        F.hll_sketch_agg("facility_id", DISTINCT_BITS).alias("facilities"),
        F.kll_sketch_agg_double(F.col("score").cast("double"), RANK_SIZE).alias("ranks"),
    )


def _figures() -> list[Column]:
    better, same, worse = (F.sum(name) for name in CLASSES)
    return [
        F.sum("records").alias("total_records"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias("avg_score"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        better.alias("better"),
        same.alias("same"),
        worse.alias("worse"),
        F.try_divide(better * F.lit(100.0), better + same + worse).alias("better_pct"),
        F.count_distinct("measure_id").alias("unique_measures"),
        F.hll_sketch_estimate(F.hll_union_agg("facilities")).alias("hospitals"),
    ]


def sliced_measures(groups: DataFrame, filters: dict | None = None, by: list[str] | None = None) -> DataFrame:
    """The quality measures per ``by`` under slicers, as the measure rows would give them, and distinct hospitals."""
    return apply_filters(groups, filters).groupBy(*(by if by is not None else ["measure_id"])).agg(*_figures())


def quality_cube(groups: DataFrame) -> DataFrame:
    """The quality measures for every subset of the slicers, named in ``grouped_by``; slicers outside it are null."""
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in SLICERS))
    cube = groups.cube(*SLICERS).agg(names.alias("grouped_by"), *_figures())
    # Without groups Spark still gives a row for the empty subset.
    return cube.where("total_records > 0").select("grouped_by", *SLICERS, *cube.columns[len(SLICERS) + 1 :])


def box_plots(groups: DataFrame, filters: dict | None = None, by: str = "measure_id") -> DataFrame:
    """Box-plot figures of the scores per ``by`` under slicers: quartiles from merged sketches, the rest exact."""
    merged = apply_filters(groups, filters).where("scores > 0").groupBy(by).agg(
        F.sum("scores").alias("n_scores"),
        F.min("min_score").cast("double").alias("min_score"),
        F.kll_merge_agg_double("ranks").alias("ranks"),
        F.max("max_score").cast("double").alias("max_score"),
    )
    quartiles = [F.kll_sketch_get_quantile_double("ranks", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select(by, "n_scores", "min_score", *quartiles, "max_score").orderBy(by)
