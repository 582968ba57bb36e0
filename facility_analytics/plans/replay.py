"""The state after applying every load in order, computed set-wise in one pass over the feeds.

Applying loads one after another (see :mod:`facility_analytics.plans.loads`) has a closed form,
because every rule is decided by arrival order and a later load always arrives later:

* a hospital's row is the winner of the last load that carries it, which is its row with the
  largest ``_seq`` overall; ``updated_at`` is that load's start;
* a measure row is an orphan when its hospital first appears in a later load (or never);
* a measure key's row is its accepted row with the largest ``_seq``; ``collected_at`` is that
  row's load start; new keys are numbered in order of load and then of first arrival, which is
  the order of the key's smallest accepted ``_seq``.

So the published tables are aggregates keyed by id, computed with map-side combining and no
per-load loop.  The per-load pipeline gives the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics import schemas
from facility_analytics.functions.rules import utc_wall_time
from facility_analytics.operators import cleaning
from facility_analytics.operators.upsert import assign_ids, latest_per_key


def cleaned_hospital_rows(facility_feed: DataFrame) -> DataFrame:
    """Cleaned hospital rows with the load start as ``as_of`` (UTC wall time)."""
    return cleaning.clean_hospitals(facility_feed, keep_fetched_at=True).withColumn(
        "as_of", utc_wall_time("fetched_at")
    ).drop("fetched_at")


def accepted_hospital_rows(facility_feed: DataFrame) -> DataFrame:
    """Hospital rows a load applies: cleaned rows that have a name (null names are quarantined)."""
    return cleaned_hospital_rows(facility_feed).where(F.col("facility_name").isNotNull())


def hospital_state(facility_feed: DataFrame) -> DataFrame:
    """Per facility id: its latest accepted row (with ``as_of`` and ``last_seq``) and first load.

    Merging two such states is the same aggregate again, so the state can be built batch by batch.
    """
    acc = accepted_hospital_rows(facility_feed).withColumn("last_seq", F.col("_seq"))
    return latest_per_key(
        acc, ["facility_id"], schemas.HOSPITAL_ATTRS + ["as_of", "last_seq"], extra={"first_load": F.min("load_id")}
    )


def merge_hospital_state(*states: DataFrame) -> DataFrame:
    both = states[0]
    for s in states[1:]:
        both = both.unionByName(s)
    return latest_per_key(
        both, ["facility_id"], schemas.HOSPITAL_ATTRS + ["as_of", "last_seq"], order="last_seq",
        extra={"first_load": F.min("first_load")},
    )


def hospitals_from_state(state: DataFrame) -> DataFrame:
    return state.select(*schemas.HOSPITAL_COLS, F.col("as_of").alias("updated_at"))


def current_hospitals(facility_feed: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """The hospitals table after the last load: one row per facility id.

    ``attrs`` limits the attributes carried (for a summary that needs only a few), so the scan
    and the shuffle of the last-row aggregate hold only those columns.
    """
    attrs = list(attrs) if attrs else schemas.HOSPITAL_ATTRS
    acc = accepted_hospital_rows(facility_feed)
    winners = latest_per_key(acc, ["facility_id"], attrs + ["as_of"])
    return winners.select("facility_id", *attrs, F.col("as_of").alias("updated_at"))


def hospital_first_loads(facility_feed: DataFrame) -> DataFrame:
    """Per facility id, the first load that put it in the hospitals table."""
    return accepted_hospital_rows(facility_feed).groupBy("facility_id").agg(F.min("load_id").alias("first_load"))


def cleaned_measure_rows(visit_feed: DataFrame, count_range=None) -> DataFrame:
    """Cleaned measure rows with ``as_of`` and a flag for scores out of the decimal(8,2) range."""
    return cleaning.clean_measures(
        visit_feed, count_range=count_range, keep_fetched_at=True, flag_score_range=True
    ).withColumn("as_of", utc_wall_time("fetched_at")).drop("fetched_at")


def measure_rows_with_status(visit_feed: DataFrame, facility_feed: DataFrame, count_range=None) -> DataFrame:
    """Every cleaned measure row with ``orphan`` (its hospital is not loaded yet) judged per row."""
    rows = cleaned_measure_rows(visit_feed, count_range)
    firsts = hospital_first_loads(facility_feed)
    joined = rows.join(firsts, "facility_id", "left")
    orphan = F.col("first_load").isNull() | (F.col("first_load") > F.col("load_id"))
    return joined.withColumn("orphan", orphan).drop("first_load")


MEASURE_STATE_ATTRS = schemas.MEASURE_ATTRS + ["as_of", "_seq"]


def measure_state(visit_feed: DataFrame, count_range=None, attrs: list[str] | None = None) -> DataFrame:
    """Score-accepted measure rows reduced to one row per (key, load): the latest row, the first
    arrival and the row count.  Reducing before the orphan join means a hot facility reaches the
    join as a few rows per key and load, not as all of its raw rows.
    """
    rows = cleaned_measure_rows(visit_feed, count_range).where(~F.col("score_out_of_range"))
    carried = (list(attrs) + ["as_of", "_seq"]) if attrs is not None else MEASURE_STATE_ATTRS
    return latest_per_key(
        rows,
        schemas.MEASURE_KEY + ["load_id"],
        carried,
        extra={"first_seq": F.min("_seq"), "rows": F.count(F.lit(1))},
    )


def merge_measure_state(*states: DataFrame) -> DataFrame:
    """Merge measure states (row counts dropped); merging a state already included changes nothing."""
    both = states[0].drop("rows")
    for s in states[1:]:
        both = both.unionByName(s.drop("rows"))
    return latest_per_key(
        both, schemas.MEASURE_KEY + ["load_id"], MEASURE_STATE_ATTRS, extra={"first_seq": F.min("first_seq")}
    )


def accepted_state(state: DataFrame, first_loads: DataFrame) -> DataFrame:
    """The (key, load) rows whose hospital was loaded by then (not orphans)."""
    return state.join(first_loads, "facility_id", "inner").where(
        F.col("first_load") <= F.col("load_id")
    ).drop("first_load")


def _accepted_per_key_and_load(visit_feed: DataFrame, facility_feed: DataFrame, count_range=None,
                               attrs: list[str] | None = None) -> DataFrame:
    return accepted_state(measure_state(visit_feed, count_range, attrs), hospital_first_loads(facility_feed))


def measures_from_state(accepted: DataFrame, attrs: list[str] | None = None, numbered: bool = True) -> DataFrame:
    """The measures table from accepted (key, load) rows: latest row per key, ids by first arrival.

    ``attrs`` limits the measure attributes carried (all by default). Without ``numbered`` there is no
    metric_id, and the rows need not be stored and ordered for it.
    """
    attrs = list(attrs) if attrs is not None else schemas.MEASURE_ATTRS
    per_key = latest_per_key(
        accepted,
        schemas.MEASURE_KEY,
        attrs + ["as_of"],
        order="_seq",
        extra={"first_seq": F.min("first_seq")},
    )
    rows = (assign_ids(per_key, "first_seq") if numbered else per_key).withColumnRenamed("as_of", "collected_at")
    rest = [c for c in schemas.MEASURE_COLS if c in ("measure_id", "period_end") or c in attrs]
    return rows.select(*(["metric_id"] if numbered else []), "facility_id", "collected_at", *rest)


def current_measures(visit_feed: DataFrame, facility_feed: DataFrame, count_range=None,
                     attrs: list[str] | None = None, numbered: bool = True) -> DataFrame:
    """The measures table after the last load: one row per (facility, measure, period end)."""
    return measures_from_state(_accepted_per_key_and_load(visit_feed, facility_feed, count_range, attrs), attrs, numbered)


def legacy_measures(visit_feed: DataFrame, facility_feed: DataFrame) -> DataFrame:
    """The measures table as the legacy merge leaves it: a missing period end never matches.

    Keyed rows behave as in :func:`current_measures`.  Every accepted row without a period end is
    inserted as a new row in its load, copies included.  Ids follow load order, then ``_seq``
    (the smallest ``_seq`` of a keyed row's key within its first load).
    """
    per_load = _accepted_per_key_and_load(visit_feed, facility_feed)
    keyed = latest_per_key(
        per_load.where(F.col("period_end").isNotNull()),
        schemas.MEASURE_KEY,
        schemas.MEASURE_ATTRS + ["as_of"],
        extra={"first_seq": F.min("first_seq")},
    ).withColumn("_copy", F.lit(0).cast("bigint"))
    rows = measure_rows_with_status(visit_feed, facility_feed).where(
        ~F.col("orphan") & ~F.col("score_out_of_range") & F.col("period_end").isNull()
    )
    # Copies of one landed row share _seq; number them apart by position among the copies.
    unkeyed = rows.groupBy(*schemas.MEASURE_KEY, *schemas.MEASURE_ATTRS, "as_of", "_seq").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    unkeyed = unkeyed.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
    unkeyed = unkeyed.withColumnRenamed("_seq", "first_seq").drop("_copies")
    both = keyed.unionByName(unkeyed.select(*keyed.columns))
    # The order key is unique: _seq scaled up by the most copies of a row, plus the copy number.
    both = both.checkpoint()
    most = (both.agg(F.max("_copy")).first()[0] or 0) + 1
    both = both.withColumn("_order", F.col("first_seq") * F.lit(most) + F.col("_copy"))
    numbered = assign_ids(both, "_order", materialize=False)
    return numbered.select(
        "metric_id", "facility_id", F.col("as_of").alias("collected_at"), "measure_id", "measure_name", "score",
        "number_of_patients", "number_returned", "compared_to_national", "period_start", "period_end",
    )


def orphan_measures(visit_feed: DataFrame, facility_feed: DataFrame) -> DataFrame:
    """Cleaned measure rows whose hospital was not in the hospitals table when their load applied."""
    return measure_rows_with_status(visit_feed, facility_feed).where("orphan").select(
        "load_id", "_seq", "facility_id", "measure_id"
    )


def quarantine_report(visit_feed: DataFrame, facility_feed: DataFrame) -> DataFrame:
    """Every feed row the loads reject, with each broken rule once, in rule order."""
    h = cleaning.hospital_rows(facility_feed, keep_raw_id=True)
    h_out = h.select(
        F.lit("facilities").alias("dataset"), "load_id", "_seq", F.col("raw_facility_id").alias("facility_id"),
        F.array_compact(F.array(
            F.when(F.col("facility_id").isNull(), F.lit("no_id")),
            F.when(F.col("facility_name").isNull(), F.lit("no_name")),
        )).alias("reasons"),
    )
    v = cleaning.measure_rows(visit_feed, keep_raw_id=True).select(
        "load_id", "_seq", "raw_facility_id", "facility_id", "measure_id", "score_out_of_range"
    )
    v = v.join(hospital_first_loads(facility_feed), "facility_id", "left")
    both_ids = F.col("facility_id").isNotNull() & F.col("measure_id").isNotNull()
    orphan = both_ids & (F.col("first_load").isNull() | (F.col("first_load") > F.col("load_id")))
    v_out = v.select(
        F.lit("visits").alias("dataset"), "load_id", "_seq", F.col("raw_facility_id").alias("facility_id"),
        F.array_compact(F.array(
            F.when(F.col("facility_id").isNull(), F.lit("no_id")),
            F.when(F.col("measure_id").isNull(), F.lit("no_measure_id")),
            F.when(orphan, F.lit("orphan")),
            F.when(F.col("score_out_of_range"), F.lit("score_range")),
        )).alias("reasons"),
    )
    return h_out.unionByName(v_out).where(F.size("reasons") > 0)


def hospital_snapshots(facility_feed: DataFrame) -> DataFrame:
    """One row per load and facility: the load's winning row, stamped with load id and start."""
    acc = accepted_hospital_rows(facility_feed)
    winners = latest_per_key(acc, ["load_id", "facility_id"], schemas.HOSPITAL_ATTRS + ["as_of"])
    return winners.select("load_id", "as_of", *schemas.HOSPITAL_COLS)


def measure_snapshots(visit_feed: DataFrame, facility_feed: DataFrame) -> DataFrame:
    """One row per load and measure key that the load applies: its winning row, with load id and start."""
    rest = [c for c in schemas.MEASURE_COLS if c not in ("metric_id", "facility_id", "collected_at")]
    return _accepted_per_key_and_load(visit_feed, facility_feed).select("load_id", "as_of", "facility_id", *rest)


def accepted_measure_count(visit_feed: DataFrame, facility_feed: DataFrame) -> int:
    """How many measure rows the loads apply, repeated rows included."""
    return _accepted_per_key_and_load(visit_feed, facility_feed, attrs=[]).agg(F.sum("rows")).first()[0] or 0


def load_counts(visit_feed: DataFrame, facility_feed: DataFrame) -> DataFrame:
    """Per load: its start, the accepted hospital rows and the accepted measure rows."""
    h = accepted_hospital_rows(facility_feed).groupBy("load_id").agg(
        F.min("as_of").alias("as_of"), F.count(F.lit(1)).alias("hospitals_loaded")
    )
    m = _accepted_per_key_and_load(visit_feed, facility_feed).groupBy("load_id").agg(
        F.sum("rows").alias("metrics_loaded")
    )
    return h.join(m, "load_id", "left").select(
        "load_id", "as_of", F.col("hospitals_loaded").cast("int"),
        F.coalesce(F.col("metrics_loaded"), F.lit(0)).cast("int").alias("metrics_loaded"),
    )
