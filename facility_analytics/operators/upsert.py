"""Keyed upserts on immutable tables: last row per key, id assignment, merge, change detection.

Tables are plain Parquet, so an upsert computes the merged table as a DataFrame; the caller
writes it to a new location and publishes it (see :mod:`facility_analytics.sources.store`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Width of the ranges of the ordering column that assign_ids numbers in one task.
ID_BUCKET_WIDTH = 1 << 20


def latest_per_key(df: DataFrame, keys: list[str], attrs: list[str], order: str = "_seq",
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """The row with the largest ``order`` value per key (the last duplicate of a batch wins).

    Written as an aggregate rather than a ranking window, so Spark combines map-side before the
    shuffle: a key that holds a third of the rows is reduced in every map task, never gathered
    into one.  ``extra`` adds more aggregates per key (for example the first arrival).
    """
    aggs = [F.max_by(F.struct(*attrs), F.col(order)).alias("_w")]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_w.{a}").alias(a) for a in attrs], *(extra or {}).keys())


def assign_ids(df: DataFrame, order: str, base: Column | int = 0, id_col: str = "metric_id",
               bucket_width: int = ID_BUCKET_WIDTH, materialize: bool = True) -> DataFrame:
    """Number the rows 1, 2, 3, ... (plus ``base``) in ascending order of the unique column ``order``.

    The rows are cut into ranges of ``order`` (``bucket_width`` values each, so at most that many
    rows), counted per range, and offset by the sizes of the earlier ranges.  Only the small table
    of range sizes is ordered globally; the rows are numbered inside their own range, in parallel.

    With ``materialize`` the rows are checkpointed once to the session's checkpoint folder, so the
    range sizes and the numbering read the same stored rows instead of computing ``df`` twice.
    """
    if materialize:
        df = df.checkpoint(eager=True)
    b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        b.join(offsets, "_bucket")
        .withColumn(id_col, (base_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def upsert_hospitals(target: DataFrame, winners: DataFrame, as_of: Column, key: str = "facility_id") -> DataFrame:
    """Overwrite every attribute of a matched hospital (NULLs included) and insert the rest.

    ``winners`` holds one row per key.  Hospitals missing from the batch are kept; nothing is
    deleted.  ``updated_at`` is restamped on every winner.
    """
    stamped = winners.withColumn("updated_at", as_of)
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(stamped.select(*target.columns))


def with_ids(batch: DataFrame, target: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """The batch with the id that ``target`` has for each key, null for a new key.

    The key match is NULL-safe, so a missing period end matches a missing period end.
    """
    ids = target.select(*(F.col(k).alias(f"_{k}") for k in key), id_col)
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key))
    return batch.join(ids, same, "left").drop(*(f"_{k}" for k in key))


def upsert_changed(target: DataFrame, winners: DataFrame, watch: list[str], as_of: Column,
                   key: str = "facility_id") -> tuple[DataFrame, DataFrame]:
    """Apply winners only where a watched column changed; return (new table, labelled winners).

    A change to or from NULL counts as a change.  Unchanged hospitals keep their stored row and
    stamp.  The labelled winners carry ``action`` in ('inserted', 'updated', 'unchanged').
    """
    old = target.select(key, F.lit(True).alias("_present"), *[F.col(c).alias(f"_old_{c}") for c in watch])
    joined = winners.join(old, key, "left")
    differs = None
    for c in watch:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else differs | d
    labelled = joined.withColumn(
        "action",
        F.when(F.col("_present").isNull(), F.lit("inserted")).when(differs, F.lit("updated")).otherwise(F.lit("unchanged")),
    ).drop("_present", *[f"_old_{c}" for c in watch])
    applied = labelled.where(F.col("action") != "unchanged").drop("action")
    table = upsert_hospitals(target, applied, as_of, key)
    return table, labelled


def append_snapshot(history: DataFrame | None, winners: DataFrame, load_id: int, as_of: Column) -> DataFrame:
    """The snapshot rows a load adds: its winners stamped with load id and time, minus any already kept."""
    rows = winners.withColumn("load_id", F.lit(load_id).cast("bigint")).withColumn("as_of", as_of)
    if history is None:
        return rows
    return rows.join(history.select("load_id", "facility_id"), ["load_id", "facility_id"], "left_anti")
