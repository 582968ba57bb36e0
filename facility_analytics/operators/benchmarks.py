"""Each hospital's score on each measure beside those of its state and of the nation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BENCHMARK_COLS = [
    "facility_id", "measure_id", "period_end", "facility_name", "state", "score",
    "national_avg", "national_rank", "national_peers", "state_avg", "state_rank", "state_peers",
]


def _standings(scored: DataFrame, group: list[str], name: str) -> DataFrame:
    """Mean, rank and number of peers of each distinct score of a group.

    Equal scores are counted before anything is ordered, so a window holds a group's distinct scores only.
    """
    counts = scored.groupBy(*group, "score").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    below = whole.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    peers = F.sum("n").over(whole)
    return counts.select(
        *(F.col(c).alias(f"_{c}") for c in [*group, "score"]),
        (F.sum(F.col("score") * F.col("n")).over(whole).cast("double") / peers).alias(f"{name}_avg"),
        (F.coalesce(F.sum("n").over(below), F.lit(0)) + 1).alias(f"{name}_rank"),
        peers.alias(f"{name}_peers"),
    )


def hospital_benchmarks(joined: DataFrame) -> DataFrame:
    """One row per scored measure row: averages, ranks (lowest score first, ties alike) and peers in nation and state.

    Peers share measure and period, null being a period and a state of its own.
    """
    scored = joined.where(F.col("score").isNotNull())
    for name, group in {"national": ["measure_id", "period_end"], "state": ["measure_id", "period_end", "state"]}.items():
        standings = _standings(joined.where(F.col("score").isNotNull()), group, name)
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "score"]))
        scored = scored.join(standings, same).drop(*(f"_{c}" for c in [*group, "score"]))
    return scored.select(*BENCHMARK_COLS)
