"""What each load changed, row by row and value by value, from the rows that the loads apply.

A load's winning row for a key stands until a later load has one, so the row before it in load order is what the
table held. Both the published changes and the account of every landed row follow from that comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics import schemas

CHANGE_COLS = ["load_id", "dataset", "facility_id", "measure_id", "period_end", "attribute", "action", "old_value", "new_value"]


def labelled(winners: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """Each load's winning rows with ``action`` (insert, update, unchanged) and the values before it in ``old``.

    Changes to and from null count, and text compares exactly.
    """
    by_load = Window.partitionBy(*key).orderBy("load_id")
    old = winners.select("load_id", *key, *attrs, F.lag(F.struct(*attrs)).over(by_load).alias("old"))
    differs = reduce(Column.__or__, (~F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in attrs))
    action = F.when(F.col("old").isNull(), "insert").when(differs, "update").otherwise("unchanged")
    return old.withColumn("action", action)


def changed_values(rows: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per changed value of labelled rows: every value of an inserted row, else those that differ."""
    values = F.array(*(
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(f"old.{c}").cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value"),
            (F.col("old").isNull() | ~F.col(c).eqNullSafe(F.col(f"old.{c}"))).alias("changed"),
        )
        for c in attrs
    ))
    return rows.where("action <> 'unchanged'").select("*", F.inline(values)).where("changed")


def table_changes(hospitals: DataFrame, measures: DataFrame) -> DataFrame:
    """Every value that a load changed, from the hospital and measure rows that the loads apply.

    The changed rows are saved, so the changes of one load can be read without finding all anew.
    """
    h, m = (
        labelled(rows, key, attrs).where("action <> 'unchanged'").checkpoint()
        for rows, key, attrs in ((hospitals, ["facility_id"], schemas.HOSPITAL_ATTRS), (measures, schemas.MEASURE_KEY, schemas.MEASURE_ATTRS))
    )
    h = changed_values(h, schemas.HOSPITAL_ATTRS)
    h = h.withColumns({"dataset": F.lit("hospitals"), "measure_id": F.lit(None).cast("string"), "period_end": F.lit(None).cast("date")})
    m = changed_values(m, schemas.MEASURE_ATTRS)
    return h.select(*CHANGE_COLS).unionByName(m.withColumn("dataset", F.lit("measures")).select(*CHANGE_COLS))


def load_reconciliation(feeds: dict[str, DataFrame], winners: dict[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Per load and dataset, what became of every landed row; ``feeds`` and ``winners`` are named by dataset.

    ``winners`` are labelled rows, ``rejected`` (dataset, load_id) has one row per rejected feed row. Accepted rows
    that lost to a later one of their key are ``superseded``.
    """
    parts = [rejected.select("dataset", "load_id", F.lit("rejected").alias("what"))]
    for dataset, feed in feeds.items():
        parts.append(feed.select(F.lit(dataset).alias("dataset"), "load_id", F.lit("landed").alias("what")))
        parts.append(winners[dataset].select(F.lit(dataset).alias("dataset"), "load_id", F.col("action").alias("what")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("dataset", "load_id").agg(*(
        F.count_if(F.col("what") == what).alias(name)
        for name, what in {"landed": "landed", "rejected": "rejected", "inserted": "insert", "updated": "update", "unchanged": "unchanged"}.items()
    ))
    # A row per load from here on.
    upto = Window.partitionBy("dataset").orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    superseded = F.expr("landed - rejected - inserted - updated - unchanged")
    return counts.select(
        "load_id", "dataset", "landed", "rejected", superseded.alias("superseded"), "inserted", "updated", "unchanged",
        F.sum("inserted").over(upto).alias("table_rows"),
    )
