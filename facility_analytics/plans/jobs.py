"""Jobs over a folder of landed Parquet tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the raw tables it needs, builds the current tables with :mod:`replay` (or runs the
per-load pipeline where the job is the load itself) and applies one operator.  Parameters keep the
defaults of the service they come from.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facility_analytics import schemas
from facility_analytics.functions.rules import MEASURE_ID_PATTERN, utc_wall_time
from facility_analytics.operators import (
    answers, benchmarks, bi, changes, cleaning, joins, lookups, nearest, quality_groups, runlog, summaries, telemetry, throttle, versions,
)
from facility_analytics.plans import dashboard, replay
from facility_analytics.plans.loads import LoadRunner
from facility_analytics.sources import feeds
from facility_analytics.sources.feeds import read_raw
from facility_analytics.sources.store import TableStore, new_store_root


def facility_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "facility_feed")


def visit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "visit_feed")


def hospitals(spark: SparkSession, data_dir: str, attrs: list[str] | None = None) -> DataFrame:
    """The current hospitals table, one row per facility, as the loads leave it (optionally fewer columns)."""
    return replay.current_hospitals(facility_feed(spark, data_dir), attrs)


RATING_ATTRS = ["state", "emergency_services", "overall_rating"]


def _with_filter_columns(attrs: list[str], filters: dict | None) -> list[str]:
    """The attributes a query reads plus those its slicers filter on."""
    return attrs + [c for c in (filters or {}) if c not in attrs and c != "facility_id"]


def measures(spark: SparkSession, data_dir: str, attrs: list[str] | None = None, numbered: bool = False) -> DataFrame:
    """The current measures table, one row per natural key, as the loads leave it.

    Optionally with fewer columns; with metric_id only if ``numbered``.
    """
    return replay.current_measures(visit_feed(spark, data_dir), facility_feed(spark, data_dir), attrs=attrs, numbered=numbered)


def measures_joined(spark: SparkSession, data_dir: str, numbered: bool = False) -> DataFrame:
    return joins.measures_with_hospital(measures(spark, data_dir, numbered=numbered), hospitals(spark, data_dir))


def newest_collection(df: DataFrame) -> datetime:
    """The latest ``collected_at`` of a measures table (one aggregate row to the driver)."""
    return df.agg(F.max("collected_at")).first()[0]


# Cleaning and validation --------------------------------------------------------------------------

def clean_hospitals_job(spark, data_dir):
    return cleaning.clean_hospitals(facility_feed(spark, data_dir))


def clean_measures_job(spark, data_dir):
    return cleaning.clean_measures(visit_feed(spark, data_dir))


def clean_measures_capped_counts_job(spark, data_dir):
    return cleaning.clean_measures(visit_feed(spark, data_dir), count_range=(1, 5))


def validate_hospital_identifiers_job(spark, data_dir):
    return cleaning.validate_hospital_identifiers(facility_feed(spark, data_dir))


def validate_measure_identifiers_job(spark, data_dir):
    return cleaning.validate_measure_identifiers(visit_feed(spark, data_dir))


def standardize_contacts_job(spark, data_dir):
    return cleaning.standardize_contacts(hospitals(spark, data_dir))


def orphan_measures_job(spark, data_dir):
    return replay.orphan_measures(visit_feed(spark, data_dir), facility_feed(spark, data_dir))


def quarantine_report_job(spark, data_dir):
    return replay.quarantine_report(visit_feed(spark, data_dir), facility_feed(spark, data_dir))


def measures_with_hospital_job(spark, data_dir):
    return measures_joined(spark, data_dir, numbered=True)


def snapshot_history_job(spark, data_dir):
    """Each load's snapshot is a part of the history table, so applying a load again adds nothing."""
    store = TableStore(spark, new_store_root(spark, "hospital-history"))
    snapshots = replay.hospital_snapshots(facility_feed(spark, data_dir)).checkpoint()
    for row in snapshots.select("load_id").distinct().orderBy("load_id").collect():
        store.put_part("hospital_history", row.load_id, snapshots.where(F.col("load_id") == row.load_id))
    return store.read_parts("hospital_history", snapshots.schema)


def hospital_versions_job(spark, data_dir):
    return versions.hospital_versions(replay.hospital_snapshots(facility_feed(spark, data_dir))).select(*versions.VERSION_COLS)


def state_trend_job(spark, data_dir):
    """Each state's figures after every load, those of hospitals that a load lacks included."""
    fac = facility_feed(spark, data_dir)
    loads = fac.groupBy("load_id").agg(F.min(utc_wall_time("fetched_at")).alias("as_of"))
    return versions.state_trend(versions.hospital_versions(replay.hospital_snapshots(fac)), loads)


def table_changes_job(spark, data_dir):
    """Every load's changes are a part of the stored table, so applying a load again adds nothing."""
    store = TableStore(spark, new_store_root(spark, "table-changes"))
    fac, vis = facility_feed(spark, data_dir), visit_feed(spark, data_dir)
    found = changes.table_changes(replay.hospital_snapshots(fac), replay.measure_snapshots(vis, fac))
    # Written load by load, so no task has to sort its changes by load.
    for row in fac.select("load_id").union(vis.select("load_id")).distinct().orderBy("load_id").collect():
        store.put_part("table_changes", row.load_id, found.where(F.col("load_id") == row.load_id))
    return store.read_parts("table_changes", found.schema)


def load_reconciliation_job(spark, data_dir):
    feeds_by_name = {"facilities": facility_feed(spark, data_dir), "visits": visit_feed(spark, data_dir)}
    fac, vis = feeds_by_name.values()
    winners = {
        "facilities": changes.labelled(replay.hospital_snapshots(fac), ["facility_id"], schemas.HOSPITAL_ATTRS),
        "visits": changes.labelled(replay.measure_snapshots(vis, fac), schemas.MEASURE_KEY, schemas.MEASURE_ATTRS),
    }
    return changes.load_reconciliation(feeds_by_name, winners, replay.quarantine_report(vis, fac))


def measure_snapshots_job(spark, data_dir):
    """Each load's measure rows are a part of the history table, so applying a load again adds nothing."""
    store = TableStore(spark, new_store_root(spark, "measure-history"))
    snapshots = replay.measure_snapshots(visit_feed(spark, data_dir), facility_feed(spark, data_dir)).checkpoint()
    for row in snapshots.select("load_id").distinct().orderBy("load_id").collect():
        store.put_part("measure_history", row.load_id, snapshots.where(F.col("load_id") == row.load_id))
    return store.read_parts("measure_history", snapshots.schema)


def restore_to_time_job(spark, data_dir, restore_time: datetime | None = None):
    """The measures table as of ``restore_time``; by default five minutes before the newest load.

    Both tables are restored under names of their own, beside the current ones. The table restore_counts
    holds the number of rows of each, current and restored.
    """
    fac, vis = facility_feed(spark, data_dir), visit_feed(spark, data_dir)
    if restore_time is None:
        loads = fac.select("load_id", "fetched_at").union(vis.select("load_id", "fetched_at"))
        newest = loads.agg(F.max_by("fetched_at", "load_id")).first()[0]
        restore_time = newest - timedelta(minutes=5) if newest else datetime.now()
    store = TableStore(spark, new_store_root(spark, "restored"))
    then = F.col("fetched_at") <= F.lit(restore_time)
    store.write("hospitals_restored", 1, replay.current_hospitals(fac.where(then)))
    store.write("measures_restored", 1, replay.current_measures(vis.where(then), fac.where(then)))
    restored = {"hospitals": store.read("hospitals_restored", schemas.HOSPITALS), "measures": store.read("measures_restored", schemas.MEASURES)}
    current = {"hospitals": hospitals(spark, data_dir, ["state"]), "measures": measures(spark, data_dir, [])}
    counts = [(name, current[name].count(), table.count()) for name, table in restored.items()]
    store.write("restore_counts", 1, spark.createDataFrame(counts, "table string, current long, restored long"))
    return restored["measures"]


def load_throughput_job(spark, data_dir):
    """Accepted rows per second of each phase of the whole load, from the feed to the published table."""
    fac, vis = facility_feed(spark, data_dir), visit_feed(spark, data_dir)
    store = TableStore(spark, new_store_root(spark, "facility-store"))
    phases = {"hospitals": lambda: replay.current_hospitals(fac), "measures": lambda: replay.current_measures(vis, fac)}
    seconds = {}
    for name, table in phases.items():
        start = time.monotonic()
        store.write(name, 1, table())
        seconds[name] = time.monotonic() - start
    accepted = {"hospitals": replay.accepted_hospital_rows(fac).count(), "measures": replay.accepted_measure_count(vis, fac)}
    rows = [(name, accepted[name], s, accepted[name] / s) for name, s in seconds.items()]
    return spark.createDataFrame(rows, "phase string, rows_loaded long, duration_sec double, rows_per_sec double")


def load_measures_legacy_keys_job(spark, data_dir):
    return replay.legacy_measures(visit_feed(spark, data_dir), facility_feed(spark, data_dir))


# Summaries ----------------------------------------------------------------------------------------

def state_summary_job(spark, data_dir):
    return summaries.state_summary(hospitals(spark, data_dir, RATING_ATTRS))


def national_kpis_job(spark, data_dir):
    return summaries.national_kpis(hospitals(spark, data_dir, RATING_ATTRS))


def measure_count_job(spark, data_dir):
    return summaries.measure_count(measures(spark, data_dir, []))


def rating_distribution_job(spark, data_dir):
    return summaries.rating_distribution(hospitals(spark, data_dir, ["overall_rating"]))


def emergency_distribution_job(spark, data_dir):
    return summaries.emergency_distribution(hospitals(spark, data_dir, ["emergency_services"]))


def top_states_job(spark, data_dir):
    return summaries.top_states(hospitals(spark, data_dir, RATING_ATTRS))


def top_states_by_rating_job(spark, data_dir):
    return summaries.top_states_by_rating(hospitals(spark, data_dir, RATING_ATTRS))


def type_distribution_job(spark, data_dir):
    return summaries.type_distribution(hospitals(spark, data_dir, ["hospital_type"]))


def type_distribution_by_state_job(spark, data_dir):
    return summaries.type_distribution_by_state(hospitals(spark, data_dir, ["state", "hospital_type"]))


def comparison_distribution_job(spark, data_dir):
    return summaries.comparison_distribution(measures(spark, data_dir, ["compared_to_national"]))


def state_measure_averages_job(spark, data_dir, as_of: datetime | None = None, days: int = 365):
    """Averages over the last ``days`` before ``as_of``; by default the newest collection time."""
    joined = joins.measures_with_hospital(measures(spark, data_dir, ["score"]), hospitals(spark, data_dir))
    # Read twice, so it is saved first.
    joined = joined.select("state", "measure_id", "score", "collected_at").checkpoint()
    as_of = as_of or newest_collection(joined)
    return summaries.state_measure_averages(joined, as_of, days)


def completeness_job(spark, data_dir):
    return summaries.completeness(hospitals(spark, data_dir, ["city", "overall_rating", "latitude", "phone"]))


def weighted_kpis_job(spark, data_dir):
    return summaries.weighted_kpis(hospitals(spark, data_dir, RATING_ATTRS))


# Defaults drawn from the data -----------------------------------------------------------------------

def busiest(df: DataFrame, column: str):
    """The most frequent non-null value of ``column`` (ties by value); one row to the driver."""
    row = (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(column)).first()
    )
    return row[0] if row else None


def first_valid_facility(hospitals_df: DataFrame, measures_df: DataFrame | None = None):
    """The smallest well-formed facility id (with measures, when a measures table is given)."""
    from facility_analytics.functions.rules import FACILITY_ID_PATTERN

    ids = hospitals_df.select("facility_id").where(F.col("facility_id").rlike(FACILITY_ID_PATTERN))
    if measures_df is not None:
        ids = ids.join(measures_df.select("facility_id").distinct(), "facility_id", "left_semi")
    return ids.agg(F.min("facility_id")).first()[0]


# Lookups ------------------------------------------------------------------------------------------

def list_hospitals_job(spark, data_dir, **kw):
    return lookups.list_hospitals(hospitals(spark, data_dir), **kw)


def hospital_detail_job(spark, data_dir, facility_id=None):
    h = hospitals(spark, data_dir)
    return lookups.hospital_detail(h, facility_id or first_valid_facility(h))


def measure_history_job(spark, data_dir, facility_id=None, measure_id=None, limit=10):
    h, m = hospitals(spark, data_dir), measures(spark, data_dir)
    return lookups.measure_history(m, h, facility_id or first_valid_facility(h, m), measure_id, limit)


def search_hospitals_job(spark, data_dir, pattern="%medical%", limit=20, offset=0):
    return lookups.search_hospitals(hospitals(spark, data_dir), pattern, limit, offset)


def top_by_measure_job(spark, data_dir, measure_id=None, state=None, limit=10):
    joined = measures_joined(spark, data_dir)
    named = joined.where(F.col("measure_id").rlike(MEASURE_ID_PATTERN))
    return lookups.top_by_measure(joined, measure_id or busiest(named, "measure_id"), state, limit)


def top_by_measure_all_job(spark, data_dir, limit=10):
    return lookups.top_by_measure_all(measures_joined(spark, data_dir), limit)


def top_by_measure_state_job(spark, data_dir, limit=10):
    return lookups.top_by_measure_state(measures_joined(spark, data_dir), limit)


def top_by_comparison_job(spark, data_dir, measure_id=None, compared="Better", limit=50):
    joined = measures_joined(spark, data_dir)
    return lookups.top_by_comparison(joined, measure_id or busiest(joined, "measure_id"), compared, limit)


def export_measures_page_job(spark, data_dir, state=None, limit=1000, offset=0):
    return lookups.export_measures_page(measures_joined(spark, data_dir), state, limit, offset).rows


def state_drilldown_job(spark, data_dir, state=None):
    h = hospitals(spark, data_dir)
    return lookups.state_drilldown(h, state or busiest(h, "state"))


# Run log --------------------------------------------------------------------------------------------

def runs(spark, data_dir):
    return runlog.fold_run_log(read_raw(spark, data_dir, "run_events"))


def fold_run_log_job(spark, data_dir):
    return runs(spark, data_dir)


def run_history_job(spark, data_dir, limit=None):
    return runlog.run_history(runs(spark, data_dir), limit)


def recent_runs_job(spark, data_dir, n=8):
    return runlog.recent_runs(runs(spark, data_dir), n)


def operations_view_job(spark, data_dir):
    """Registers the report's four views and returns that of the load runs."""
    names = bi.register_views(spark, hospitals(spark, data_dir), measures_joined(spark, data_dir), runs(spark, data_dir))
    return spark.table(names["operations"])


def run_measures_job(spark, data_dir):
    return runlog.run_measures(runlog.operations_view(runs(spark, data_dir)))


def run_status_distribution_job(spark, data_dir, as_of: datetime | None = None, days=30):
    r = runs(spark, data_dir)
    as_of = as_of or r.agg(F.max("run_start")).first()[0]
    return runlog.run_status_distribution(r, as_of, days)


def load_volume_trend_job(spark, data_dir):
    return runlog.load_volume_trend(runlog.operations_view(runs(spark, data_dir)))


# BI measures ------------------------------------------------------------------------------------------

def overview_measures_job(spark, data_dir, filters=None):
    return bi.overview_measures(hospitals(spark, data_dir, _with_filter_columns(RATING_ATTRS, filters)), filters)


def state_context_measures_job(spark, data_dir, filters=None):
    return bi.state_context_measures(hospitals(spark, data_dir, _with_filter_columns(RATING_ATTRS + ["hospital_type"], filters)), filters)


def quality_measures_job(spark, data_dir, filters=None):
    return bi.quality_measures(measures_joined(spark, data_dir), filters)


def comparison_by_state_job(spark, data_dir, filters=None):
    return bi.comparison_by_state(measures_joined(spark, data_dir), filters)


def score_trend_job(spark, data_dir, filters=None):
    return bi.score_trend(measures_joined(spark, data_dir), filters)


def score_distribution_job(spark, data_dir, filters=None):
    return bi.score_distribution(measures_joined(spark, data_dir), filters)


def stored_quality_groups(spark, data_dir):
    """The groups that answer any selection of the quality page, written once and read back."""
    store = TableStore(spark, new_store_root(spark, "quality-groups"))
    groups = quality_groups.quality_groups(measures_joined(spark, data_dir))
    store.write("quality_groups", 1, groups)
    return store.read("quality_groups", groups.schema)


def score_distribution_approx_job(spark, data_dir, filters=None):
    return quality_groups.box_plots(stored_quality_groups(spark, data_dir), filters)


def quality_cube_job(spark, data_dir):
    return quality_groups.quality_cube(stored_quality_groups(spark, data_dir))


def top_facilities_job(spark, data_dir, filters=None, n=10):
    return bi.top_facilities(measures_joined(spark, data_dir), filters, n)


def hospital_benchmarks_job(spark, data_dir):
    return benchmarks.hospital_benchmarks(measures_joined(spark, data_dir))


def nearest_emergency_job(spark, data_dir):
    """Reads the hospitals table twice, so it is saved first."""
    table = hospitals(spark, data_dir, ["latitude", "longitude", "emergency_services"]).checkpoint()
    return nearest.nearest_emergency(table)


def report_cards_job(spark, data_dir, states=None, measure_ids=None):
    return bi.report_cards(hospitals(spark, data_dir, RATING_ATTRS), measures_joined(spark, data_dir), runs(spark, data_dir), states, measure_ids)


def rating_trend_job(spark, data_dir):
    return bi.rating_trend(replay.hospital_snapshots(facility_feed(spark, data_dir)))


def bi_refresh_job(spark, data_dir, filters=None):
    return bi.refresh_report(spark, hospitals(spark, data_dir), measures_joined(spark, data_dir), runs(spark, data_dir), filters)


# Landed pages --------------------------------------------------------------------------------------------

def ingest_feed_pages_job(spark, data_dir):
    return feeds.ingest_feed_pages(read_raw(spark, data_dir, "feed_pages"))


# Load pipeline --------------------------------------------------------------------------------------------

def run_all_loads(spark, data_dir, past_events: DataFrame | None = None, **runner_options) -> LoadRunner:
    """Apply every load of the feeds into a fresh store in the shared folder; returns the runner.

    The run log goes on from ``past_events``.
    """
    store = TableStore(spark, new_store_root(spark, "facility-store"))
    if past_events is not None:
        store.append("run_events", past_events)
    runner = LoadRunner(spark, store, **runner_options)
    with_measures = runner_options.get("with_measures", True)
    # A strict run is about its log, which tells of every load.
    runner.run_all(facility_feed(spark, data_dir), visit_feed(spark, data_dir) if with_measures else None,
                   continue_on_failure=runner.strict)
    return runner


def load_hospitals_job(spark, data_dir):
    return run_all_loads(spark, data_dir).hospitals()


def load_measures_job(spark, data_dir):
    return run_all_loads(spark, data_dir).measures()


def run_load_audit_job(spark, data_dir):
    return run_all_loads(spark, data_dir).run_log()


def run_load_strict_job(spark, data_dir):
    return run_all_loads(spark, data_dir, strict=True).run_log()


def upsert_changed_hospitals_job(spark, data_dir):
    return run_all_loads(spark, data_dir, hospital_mode="changed", with_measures=False).changes().orderBy("load_id", "action")


def load_landed_pages_job(spark, data_dir):
    """Build the tables of loads 1..8 set-wise, then apply the landed pages of the newest load."""
    store = TableStore(spark, new_store_root(spark, "facility-store"))
    fac, vis = facility_feed(spark, data_dir), visit_feed(spark, data_dir)
    last = fac.agg(F.max("load_id")).first()[0] or 0
    runner = LoadRunner(spark, store)
    runner.hospital_table.replace(last, replay.current_hospitals(fac))
    measures = replay.current_measures(vis, fac).checkpoint()
    runner.measure_table.replace(last, measures, last_id=measures.count())
    pages = read_raw(spark, data_dir, "feed_pages")
    store.append("unreadable_pages", feeds.unreadable_pages(pages))
    # The load reads its rows several times, so the pages are parsed and saved first.
    page_h, page_v = (rows.checkpoint() for rows in feeds.pages_as_feeds(pages))
    runner.run_all(page_h, page_v)
    return runner.measures()


def nightly_refresh_job(spark, data_dir):
    runner = run_all_loads(spark, data_dir, past_events=read_raw(spark, data_dir, "run_events"))
    h, m = runner.hospitals(), runner.measures()
    joined = joins.measures_with_hospital(m, h)
    as_of = newest_collection(m)
    return dashboard.nightly_refresh(spark, h, m, joined, runner.run_log(), new_store_root(spark, "exports"), as_of)


# Snapshot and exports ---------------------------------------------------------------------------------------

def dashboard_snapshot_job(spark, data_dir, as_of: datetime | None = None):
    # Each figure reads the tables anew, so the columns that they need are saved first.
    m = measures(spark, data_dir, ["compared_to_national"]).select("collected_at", "compared_to_national").checkpoint()
    h = hospitals(spark, data_dir, RATING_ATTRS + ["hospital_type"]).checkpoint()
    live = dashboard.dashboard_snapshot(h, m, runs(spark, data_dir), as_of or newest_collection(m))
    saved = dashboard.save_snapshot(live, f"{new_store_root(spark, 'dashboard')}/snapshot")
    return dashboard.load_snapshot(spark, saved, live.schema)


def export_hospitals_csv_job(spark, data_dir):
    return dashboard.export_hospitals_csv(spark, hospitals(spark, data_dir), new_store_root(spark, "hospitals-csv"))


def export_measures_csv_job(spark, data_dir):
    return dashboard.export_measures_csv(spark, measures_joined(spark, data_dir), new_store_root(spark, "measures-csv"))


def export_measures_parts_job(spark, data_dir):
    return dashboard.export_measures_parts(spark, measures_joined(spark, data_dir), new_store_root(spark, "measures-parts"))


def export_measures_by_state_job(spark, data_dir):
    return dashboard.export_measures_by_state(spark, measures_joined(spark, data_dir), new_store_root(spark, "measures-by-state"))


def export_states_csv_job(spark, data_dir):
    return dashboard.export_states_csv(spark, hospitals(spark, data_dir), new_store_root(spark, "states-csv"))


def export_runs_csv_job(spark, data_dir):
    return dashboard.export_runs_csv(spark, runs(spark, data_dir), new_store_root(spark, "runs-csv"))


def export_measures_json_job(spark, data_dir):
    return dashboard.export_measures_json(spark, measures_joined(spark, data_dir), new_store_root(spark, "measures-json"))


# Request log and telemetry ----------------------------------------------------------------------------------

def throttle_requests_job(spark, data_dir, window_seconds=60, max_requests=60):
    return throttle.throttle(read_raw(spark, data_dir, "api_requests"), window_seconds, max_requests)


def replay_requests_job(spark, data_dir, window_seconds=60, max_requests=60):
    """The status and error code that the API gives each logged request over the current tables."""
    return answers.answer_requests(read_raw(spark, data_dir, "api_requests"), hospitals(spark, data_dir, ["state"]), window_seconds, max_requests)


def query_workload_job(spark, data_dir, window_seconds=60, max_requests=60):
    requests = read_raw(spark, data_dir, "api_requests")
    return answers.query_workload(requests, hospitals(spark, data_dir, ["state"]), window_seconds, max_requests)


def telemetry_rollup_job(spark, data_dir, bucket_seconds=300):
    return telemetry.telemetry_rollup(read_raw(spark, data_dir, "telemetry_points"), bucket_seconds)


def threshold_alerts_job(spark, data_dir, bucket_seconds=300):
    return telemetry.threshold_alerts(telemetry_rollup_job(spark, data_dir, bucket_seconds))


def storage_forecast_job(spark, data_dir, cap=telemetry.STORAGE_CAP):
    return telemetry.storage_forecast(read_raw(spark, data_dir, "telemetry_points"), cap)


def constraint_report_job(spark, data_dir):
    """Rows of the current hospitals, measures and run log tables that break a table rule, with the rules."""
    from facility_analytics.operators import constraints

    h, m = hospitals(spark, data_dir), measures(spark, data_dir, numbered=True)
    bad_h = constraints.check_constraints(h, constraints.HOSPITAL_CHECKS, key=["facility_id"]).select(
        F.lit("hospitals").alias("table"), F.col("facility_id").alias("row_key"), "broken"
    )
    bad_m = constraints.check_constraints(
        m, constraints.MEASURE_CHECKS, key=["metric_id"], references=(h, ["facility_id"])
    ).select(F.lit("measures").alias("table"), F.col("metric_id").cast("string").alias("row_key"), "broken")
    bad_r = constraints.check_constraints(runs(spark, data_dir), constraints.RUN_LOG_CHECKS, key=["log_id"]).select(
        F.lit("run_log").alias("table"), F.col("log_id").cast("string").alias("row_key"), "broken"
    )
    return bad_h.unionByName(bad_m).unionByName(bad_r)
