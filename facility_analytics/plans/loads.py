"""The scheduled load, one load at a time, on versioned tables.

A load logs a start event, runs the hospital phase (clean, quarantine, last row per id, upsert,
publish), then the measure phase (clean, orphan test against the hospitals just published,
quarantine, last row per key, merge, publish), and logs an end event.  Each phase is published as a
whole when all its writes are done, so a failed phase leaves the previous version readable and a rerun
of the load starts again from the versions older than the load.  Both tables lie in hash buckets of
the facility id, and a phase reads and rewrites only the buckets that its rows touch.
"""

from __future__ import annotations

import traceback
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from facility_analytics import schemas
from facility_analytics.functions.rules import ntz_literal
from facility_analytics.operators import cleaning, lookups, runlog, summaries
from facility_analytics.operators.upsert import (
    append_snapshot,
    assign_ids,
    latest_per_key,
    upsert_changed,
    upsert_hospitals,
    with_ids,
)
from facility_analytics.sources.buckets import BUCKETS, BucketedTable
from facility_analytics.sources.store import TableStore

QUARANTINE = StructType([
    StructField("dataset", StringType()),
    StructField("load_id", LongType()),
    StructField("_seq", LongType()),
    StructField("facility_id", StringType()),
    StructField("reasons", ArrayType(StringType())),
])

HISTORY = StructType(
    [StructField("load_id", LongType()), StructField("as_of", schemas.HOSPITALS["updated_at"].dataType)]
    + [f for f in schemas.HOSPITALS.fields if f.name != "updated_at"]
)

CHANGES = StructType([
    StructField("load_id", LongType()),
    StructField("action", StringType()),
    StructField("rows", LongType()),
])

STATE_COUNTS = StructType([StructField("state", StringType()), *(StructField(c, LongType()) for c in summaries.COUNTS)])

BY_MEASURE = StructType([*schemas.MEASURES.fields, StructField("collected_on", DateType())])

NAME_GROUPS = StructType([StructField("name_group", StringType()), *(schemas.HOSPITALS[c] for c in lookups.SEARCH_COLS)])

WATCHED = ["facility_name", "overall_rating", "emergency_services"]


class PhaseError(RuntimeError):
    """A phase refused its input (strict mode) or could not finish."""


@dataclass
class LoadResult:
    log_id: int
    load_id: int
    status: str
    hospitals_loaded: int | None = None
    metrics_loaded: int | None = None
    error: str | None = None
    phases: list[str] = field(default_factory=list)


class LoadRunner:
    """Applies loads to a :class:`TableStore`.

    ``strict`` fails a phase on the first bad row instead of quarantining it.  ``hospital_mode``
    is ``"overwrite"`` (every winner restamps its row) or ``"changed"`` (only a change of name,
    rating or emergency flag is applied).  ``keep_history`` appends each load's winners as a dated
    snapshot.
    """

    def __init__(self, spark: SparkSession, store: TableStore, strict: bool = False,
                 hospital_mode: str = "overwrite", keep_history: bool = False, with_measures: bool = True,
                 count_range=None, buckets: int = BUCKETS):
        self.spark = spark
        self.store = store
        self.strict = strict
        self.hospital_mode = hospital_mode
        self.keep_history = keep_history
        self.with_measures = with_measures
        self.count_range = count_range
        self._last_log_id: int | None = None
        self.hospital_table = BucketedTable(
            store, "hospitals", schemas.HOSPITALS, "facility_id", ["state", "facility_name"], buckets, find_by=["facility_name"]
        )
        self.measure_table = BucketedTable(
            store, "measures", schemas.MEASURES, "facility_id", ["facility_id", "measure_id", "collected_at"], buckets
        )

    # audit events -----------------------------------------------------------------------------

    def _event(self, log_id: int, event: str, ts: datetime, status: str, hospitals=None, metrics=None, error=None):
        row = [(int(log_id), event, ts, status, hospitals, metrics, error)]
        self.store.append("run_events", self.spark.createDataFrame(row, schemas.RUN_EVENTS).coalesce(1))

    def events(self) -> DataFrame:
        return self.store.read_appended("run_events", schemas.RUN_EVENTS)

    def run_log(self) -> DataFrame:
        return runlog.fold_run_log(self.events())

    def _next_log_id(self) -> int:
        """The next run number: read from the audit events once, then counted here (one writer)."""
        if self._last_log_id is None:
            self._last_log_id = self.events().agg(F.max("log_id")).first()[0] or 0
        self._last_log_id += 1
        return self._last_log_id

    def completed_at(self, load_id: int) -> datetime | None:
        """When the load's last phase was published, or None."""
        return (self.measure_table if self.with_measures else self.hospital_table).published_at(load_id)

    # phases ------------------------------------------------------------------------------------

    def _hospital_phase(self, load_id: int, as_of: datetime, raw: DataFrame) -> int:
        cleaned = cleaning.clean_hospitals(raw)
        no_name = F.col("facility_name").isNull()
        if self.strict:
            if cleaned.where(no_name).limit(1).count() > 0:
                raise PhaseError(f"load {load_id}: hospital rows without a facility name")
        if not self.strict:
            rejected = cleaning.hospital_rows(raw, keep_raw_id=True).select(
                F.lit("facilities").alias("dataset"), "load_id", "_seq", F.col("raw_facility_id").alias("facility_id"),
                F.array_compact(F.array(
                    F.when(F.col("facility_id").isNull(), F.lit("no_id")),
                    F.when(F.col("facility_name").isNull(), F.lit("no_name")),
                )).alias("reasons"),
            )
            self.store.put_part("quarantined_hospitals", load_id, rejected.where(F.size("reasons") > 0))
        accepted = cleaned.where(~no_name)
        seen = Observation(f"hospitals_{load_id}")
        accepted = accepted.observe(seen, F.count(F.lit(1)).alias("rows"))
        winners = latest_per_key(accepted, ["facility_id"], schemas.HOSPITAL_ATTRS).checkpoint(eager=True)
        touched = self.hospital_table.touched_by(winners)
        target = self.hospital_table.read(touched, before=load_id)
        stamp = ntz_literal(as_of)
        if self.hospital_mode == "changed":
            table, labelled = upsert_changed(target, winners, WATCHED, stamp)
            counts = labelled.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
            actions = self.spark.createDataFrame([(a,) for a in ("inserted", "updated", "unchanged")], "action string")
            counts = actions.join(counts, "action", "left").select(
                F.lit(load_id).cast("bigint").alias("load_id"), "action",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            )
            self.store.put_part("hospital_changes", load_id, counts.coalesce(1))
        else:
            table = upsert_hospitals(target, winners, stamp)
        self.hospital_table.replace(load_id, table, touched, before=load_id)
        self._update_state_counts(load_id, touched)
        if self.keep_history:
            add = append_snapshot(None, winners, load_id, stamp)
            self.store.put_part("hospital_history", load_id, add.select(*HISTORY.fieldNames()))
        return int(seen.get["rows"])

    def _update_state_counts(self, load_id: int, touched: list[int]) -> None:
        """Take the old rows of the touched buckets out of the states' figures and add the new ones."""
        counts = self.store.read("state_counts", STATE_COUNTS, before=load_id)
        counts = counts.unionByName(summaries.rating_counts(self.hospital_table.read(touched, before=load_id), -1))
        counts = counts.unionByName(summaries.rating_counts(self.hospital_table.read(touched, before=load_id + 1)))
        counts = counts.groupBy("state").agg(*(F.sum(c).alias(c) for c in summaries.COUNTS)).where("total_hospitals > 0")
        self.store.write("state_counts", load_id, counts.coalesce(1))

    def state_summary(self) -> DataFrame:
        """The state summary as of the last load, without reading the hospitals."""
        counts = self.store.read("state_counts", STATE_COUNTS)
        return summaries.summary_figures(counts).orderBy(F.col("total_hospitals").desc(), "state")

    def _measure_phase(self, load_id: int, as_of: datetime, raw: DataFrame) -> int:
        cleaned = cleaning.clean_measures(raw, count_range=self.count_range, flag_score_range=True)
        known = self.hospital_table.read(before=load_id + 1).select("facility_id", F.lit(True).alias("_known"))
        # Cleaned and judged once, then stored: orphans, quarantine and accepted rows all read it.
        rows = (
            cleaned.join(known, "facility_id", "left")
            .withColumn("_orphan", F.col("_known").isNull())
            .drop("_known")
            .checkpoint(eager=True)
        )
        orphan = F.col("_orphan")
        out_of_range = ~orphan & F.col("score_out_of_range")
        if self.strict and rows.where(out_of_range).limit(1).count() > 0:
            raise PhaseError(f"load {load_id}: measure scores outside decimal(8,2)")
        self.store.put_part("orphans", load_id, rows.where(orphan).select("load_id", "_seq", "facility_id", "measure_id"))
        if not self.strict:
            self.store.put_part("quarantined_measures", load_id, rows.where(out_of_range).select(
                F.lit("visits").alias("dataset"), "load_id", "_seq", "facility_id",
                F.array(F.lit("score_range")).alias("reasons"),
            ))
        accepted = rows.where(~orphan & ~F.col("score_out_of_range"))
        seen = Observation(f"measures_{load_id}")
        accepted = accepted.observe(seen, F.count(F.lit(1)).alias("rows"))
        batch = latest_per_key(
            accepted, schemas.MEASURE_KEY, schemas.MEASURE_ATTRS, extra={"first_seq": F.min("_seq")}
        ).checkpoint(eager=True)
        touched = self.measure_table.touched_by(batch)
        target = self.measure_table.read(touched, before=load_id)
        batch = with_ids(batch, target, schemas.MEASURE_KEY, "metric_id").checkpoint(eager=True)
        unknown = F.col("metric_id").isNull()
        base, added = self.measure_table.last_id(before=load_id), batch.where(unknown).count()
        fresh = assign_ids(batch.where(unknown).drop("metric_id"), "first_seq", base=base, materialize=False)
        known = batch.where(~unknown)
        applied = known.unionByName(fresh).withColumn("collected_at", ntz_literal(as_of))
        kept = target.join(known.select("metric_id"), "metric_id", "left_anti")
        table = kept.unionByName(applied.select(*schemas.MEASURES.fieldNames()))
        self.measure_table.replace(load_id, table, touched, last_id=base + added, before=load_id)
        return int(seen.get["rows"])

    # one load ------------------------------------------------------------------------------------

    def run_load(self, load_id: int, as_of: datetime, hospital_rows: DataFrame, visit_rows: DataFrame | None) -> LoadResult:
        """Apply one load; logs the outcome and re-raises a failure after logging it."""
        log_id = self._next_log_id()
        start = as_of.replace(tzinfo=timezone.utc)
        self._event(log_id, "start", start, "RUNNING")
        result = LoadResult(log_id=log_id, load_id=load_id, status="RUNNING")
        try:
            with self.store.published_together():
                result.hospitals_loaded = self._hospital_phase(load_id, as_of, hospital_rows)
            result.phases.append("hospitals")
            if self.with_measures and visit_rows is not None:
                with self.store.published_together():
                    result.metrics_loaded = self._measure_phase(load_id, as_of, visit_rows)
                result.phases.append("measures")
        except Exception as exc:
            message = "".join(traceback.format_exception_only(type(exc), exc))[: runlog.ERROR_MESSAGE_MAX]
            result.status, result.error = "FAILED", message
            self._event(log_id, "end", _finished_after(start), "FAILED", result.hospitals_loaded, None, message)
            raise
        result.status = "SUCCESS"
        self._event(log_id, "end", _finished_after(start), "SUCCESS", result.hospitals_loaded, result.metrics_loaded)
        return result

    def run_all(self, facility_feed: DataFrame, visit_feed: DataFrame | None,
                continue_on_failure: bool = False) -> list[LoadResult]:
        """Apply every load of the feeds in load order, skipping loads already completed.

        A load counts as completed only if it was published after the load before it. So a rerun goes
        on from the first failed load and applies the later ones again, which gives the tables,
        quarantine and orphans of one clean run. A failure stops the run unless told otherwise.

        The schedule (the load ids and their start times) is a small aggregate; the rows of each
        load stay in Spark.
        """
        starts = facility_feed.groupBy("load_id").agg(F.min("fetched_at").alias("fetched_at"))
        if visit_feed is not None:
            starts = starts.unionByName(visit_feed.groupBy("load_id").agg(F.min("fetched_at").alias("fetched_at")))
        schedule = starts.groupBy("load_id").agg(F.min("fetched_at").alias("fetched_at")).orderBy("load_id").collect()
        results, before = [], datetime.min
        for row in schedule:
            load_id = int(row["load_id"])
            done = self.completed_at(load_id)
            if before is not None and done is not None and done >= before:
                before = done
                continue
            before = None
            as_of = row["fetched_at"].astimezone(timezone.utc).replace(tzinfo=None)
            h = facility_feed.where(F.col("load_id") == load_id)
            v = visit_feed.where(F.col("load_id") == load_id) if visit_feed is not None else None
            try:
                results.append(self.run_load(load_id, as_of, h, v))
            except Exception as exc:
                results.append(LoadResult(log_id=-1, load_id=load_id, status="FAILED", error=str(exc)))
                if not continue_on_failure:
                    raise
        if self.with_measures and any(r.status == "SUCCESS" for r in results):
            self.publish_by_measure(int(schedule[-1]["load_id"]))
        return results

    def publish_by_measure(self, version: int) -> None:
        """A second copy of the measures for lookups by measure, score and collection time.

        The table itself is laid out by facility, and every facility has most measures. Collection dates have a
        folder each, as Spark does not compare timestamps without a zone with a file's statistics.
        """
        order = ["collected_on", "measure_id", "score"]
        rows = self.measures().withColumn("collected_on", F.to_date("collected_at"))
        self.store.write("measures_by_measure", version, rows, partition_by=order[:1], range_by=order, sort_by=order)

    def publish_name_groups(self, version: int) -> None:
        """The hospitals by each three characters of their names, for searches within names."""
        order = ["name_group", "facility_id"]
        self.store.write("name_groups", version, lookups.name_groups(self.hospitals()), range_by=order, sort_by=order)

    # published tables -----------------------------------------------------------------------------

    def hospitals(self) -> DataFrame:
        return self.hospital_table.read()

    def measures(self) -> DataFrame:
        return self.measure_table.read()

    def search_hospitals(self, pattern: str, limit: int = 20, offset: int = 0) -> DataFrame:
        """Hospitals as of the last ``publish_name_groups`` whose whole name fits a LIKE pattern, ignoring letter case."""
        return lookups.search_by_groups(self.store.read("name_groups", NAME_GROUPS), self.hospitals(), pattern, limit, offset)

    def measures_by_measure(self, since: datetime | None = None) -> DataFrame:
        """The measures as of the last run of loads (collected at ``since`` or later), sorted by measure and score."""
        rows = self.store.read("measures_by_measure", BY_MEASURE)
        if since is not None:
            rows = rows.where((F.col("collected_on") >= F.lit(since.date())) & (F.col("collected_at") >= ntz_literal(since)))
        return rows.drop("collected_on")

    def quarantine(self) -> DataFrame:
        parts = [self.store.read_parts(f"quarantined_{rows}", QUARANTINE) for rows in ("hospitals", "measures")]
        return parts[0].unionByName(parts[1])

    def history(self) -> DataFrame:
        return self.store.read_parts("hospital_history", HISTORY)

    def changes(self) -> DataFrame:
        return self.store.read_parts("hospital_changes", CHANGES)


def _finished_after(start: datetime) -> datetime:
    """Now, and never before the run's start."""
    now = datetime.now(timezone.utc)
    return now if now >= start else start
