"""DuckDB SQL for the queries whose result SQL can state, over the landed tables.

The shared prefix rebuilds the cleaned feeds and the current tables with the same rules as the
Spark jobs, written independently in SQL; the tests run both and compare.  Tables are read as
views named after the landed tables (``facility_feed``, ``visit_feed``, ``run_events``, ...).
"""

from __future__ import annotations

from facility_analytics.functions.rules import VALID_STATES

# Unicode White_Space characters, as in the Spark rules (RE2 syntax).
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _t(x: str, n: int | None = None) -> str:
    s = _strip(x)
    body = f"substr({s}, 1, {n})" if n else s
    return f"(CASE WHEN {s} IN ('', 'N/A', 'Not Available') THEN NULL ELSE {body} END)"


def _fallback(a: str, b: str) -> str:
    return f"(CASE WHEN {a} IS NULL OR {a} = '' THEN {b} ELSE {a} END)"


def _dbl(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_NUM}') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"


def _dec(x: str, p: int, s: int) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_NUM}') THEN TRY_CAST(round(TRY_CAST({x} AS DECIMAL(38,18)), {s}) AS DECIMAL({p},{s})) END)"


def _int(x: str, lo: int = -2147483648, hi: int = 2147483647) -> str:
    d = _dbl(x)
    return f"(CASE WHEN trunc({d}) BETWEEN {lo} AND {hi} THEN CAST(trunc({d}) AS INTEGER) END)"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE)"
        f" WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def _cmp(x: str) -> str:
    low = f"lower({x})"

    def any_of(words):
        return " OR ".join(f"contains({low}, '{w}')" for w in words)

    return (
        f"(CASE WHEN {any_of(['fewer', 'better', 'lower'])} THEN 'Better'"
        f" WHEN {any_of(['average', 'same', 'no different'])} THEN 'Same'"
        f" WHEN {any_of(['more', 'worse', 'higher'])} THEN 'Worse'"
        f" WHEN {any_of(['not available', 'too small', 'not applicable'])} THEN 'Not Available' END)"
    )


def _flag(x: str) -> str:
    return f"(CASE WHEN upper(left({x}, 1)) IN ('Y', 'N') THEN upper(left({x}, 1)) END)"


def _avg2(s: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN CAST(((200 * {s} + {n}) // (2 * {n})) / 100.0 AS DECIMAL(4,2)) END)"


CLEAN_HOSPITALS_SQL = f"""
SELECT load_id, _seq, timezone('UTC', fetched_at) AS as_of,
  {_t('facility_id', 10)} AS facility_id,
  {_t('facility_name', 200)} AS facility_name,
  {_t('address', 200)} AS address,
  {_t(_fallback('citytown', 'city'), 100)} AS city,
  upper({_t('state', 2)}) AS state,
  {_t('zip_code', 10)} AS zip_code,
  {_t(_fallback('telephone_number', 'phone'), 20)} AS phone,
  {_t('hospital_type', 100)} AS hospital_type,
  {_flag(_t('emergency_services'))} AS emergency_services,
  {_int(_t('hospital_overall_rating'), 1, 5)} AS overall_rating,
  {_dec(_t('lat'), 9, 6)} AS latitude,
  {_dec(_t('lng'), 9, 6)} AS longitude
FROM facility_feed
"""


def _clean_measures_sql(lo: int = -2147483648, hi: int = 2147483647) -> str:
    return f"""
SELECT load_id, _seq, timezone('UTC', fetched_at) AS as_of,
  {_t('facility_id', 10)} AS facility_id,
  {_t('measure_id', 50)} AS measure_id,
  {_t('measure_name', 300)} AS measure_name,
  {_dec(_t('score'), 8, 2)} AS score,
  {_int(_t('number_of_patients'), lo, hi)} AS number_of_patients,
  {_int(_t(_fallback('number_returned', 'number_of_patients_returned')), lo, hi)} AS number_returned,
  {_cmp(_t('compared_to_national'))} AS compared_to_national,
  {_date(_t('start_date'))} AS period_start,
  {_date(_t('end_date'))} AS period_end,
  ({_dbl(_t('score'))} IS NOT NULL AND {_dec(_t('score'), 8, 2)} IS NULL) AS score_out_of_range
FROM visit_feed
"""


CLEAN_MEASURES_SQL = _clean_measures_sql()

# Cleaned rows, current hospitals and current measures as common table expressions.
TABLES_PREFIX = f"""
WITH ch AS ({CLEAN_HOSPITALS_SQL}),
acc_h AS (SELECT * FROM ch WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL),
hospitals AS (
  SELECT facility_id, facility_name, address, city, state, zip_code, phone, hospital_type, emergency_services,
         overall_rating, latitude, longitude, as_of AS updated_at
  FROM acc_h QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY _seq DESC) = 1
),
first_load AS (SELECT facility_id, min(load_id) AS first_load FROM acc_h GROUP BY facility_id),
cm AS (SELECT * FROM ({CLEAN_MEASURES_SQL}) WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL),
cm_status AS (
  SELECT cm.*, (f.first_load IS NULL OR f.first_load > cm.load_id) AS orphan
  FROM cm LEFT JOIN first_load f ON cm.facility_id = f.facility_id
),
acc_m AS (SELECT * FROM cm_status WHERE NOT orphan AND NOT score_out_of_range),
keyed AS (
  SELECT *, min(_seq) OVER (PARTITION BY facility_id, measure_id, period_end) AS first_seq
  FROM acc_m QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, period_end ORDER BY _seq DESC) = 1
),
measures AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq) AS BIGINT) AS metric_id, facility_id, as_of AS collected_at,
         measure_id, measure_name, score, number_of_patients, number_returned, compared_to_national,
         period_start, period_end
  FROM keyed
),
joined AS (
  SELECT m.*, h.facility_name, h.state, h.city, h.hospital_type, h.emergency_services, h.overall_rating
  FROM measures m JOIN hospitals h ON m.facility_id = h.facility_id
),
runs AS (
  SELECT log_id,
    coalesce(min(CASE WHEN event = 'start' THEN timezone('UTC', event_ts) END), min(timezone('UTC', event_ts))) AS run_start,
    max(CASE WHEN event = 'end' THEN timezone('UTC', event_ts) END) AS run_end,
    max(CASE WHEN event = 'end' THEN hospitals_loaded END) AS hospitals_loaded,
    max(CASE WHEN event = 'end' THEN metrics_loaded END) AS metrics_loaded,
    coalesce(max(CASE WHEN event = 'end' THEN status END), 'RUNNING') AS status,
    max(CASE WHEN event = 'end' THEN left(error_message, 4000) END) AS error_message
  FROM run_events GROUP BY log_id
),
ops AS (
  SELECT log_id, run_start, run_end,
    CAST(floor(epoch_us(run_end) / 1e6) - floor(epoch_us(run_start) / 1e6) AS BIGINT) AS duration_sec,
    hospitals_loaded, metrics_loaded, status, error_message, CAST(run_start AS DATE) AS run_date
  FROM runs
)
"""

_RATING_PARTS = """count(*)::BIGINT AS total_hospitals, count_if(coalesce(emergency_services = 'Y', false))::BIGINT AS with_emergency,
  sum(overall_rating) AS s, count(overall_rating) AS n, count_if(coalesce(overall_rating = 5, false))::BIGINT AS top_rated_count"""

STATE_SUMMARY_SQL = TABLES_PREFIX + f"""
SELECT state, total_hospitals, with_emergency, {_avg2('s', 'n')} AS avg_rating, top_rated_count
FROM (SELECT state, {_RATING_PARTS} FROM hospitals WHERE state IS NOT NULL GROUP BY state)
ORDER BY total_hospitals DESC, state
"""

NATIONAL_KPIS_SQL = TABLES_PREFIX + f"""
SELECT total_hospitals, {_avg2('s', 'n')} AS avg_rating, with_emergency, top_rated_count AS top_rated
FROM (SELECT {_RATING_PARTS} FROM hospitals WHERE state IS NOT NULL)
"""

MEASURE_COUNT_SQL = TABLES_PREFIX + "SELECT count(*)::BIGINT AS cnt FROM measures"

RATING_DISTRIBUTION_SQL = TABLES_PREFIX + """
SELECT overall_rating AS rating, count(*)::BIGINT AS count, overall_rating || ' Star' AS label
FROM hospitals WHERE overall_rating IS NOT NULL GROUP BY overall_rating ORDER BY rating
"""

EMERGENCY_DISTRIBUTION_SQL = TABLES_PREFIX + """
SELECT emergency_services AS emergency, count(*)::BIGINT AS count
FROM hospitals WHERE emergency_services IS NOT NULL GROUP BY emergency_services
"""

_STATE_RATINGS = f"""(SELECT state, count(*)::BIGINT AS hospitals, {_avg2('sum(overall_rating)', 'count(overall_rating)')} AS avg_rating
  FROM hospitals WHERE state IS NOT NULL GROUP BY state)"""

TOP_STATES_SQL = TABLES_PREFIX + f"SELECT state, hospitals, avg_rating FROM {_STATE_RATINGS} ORDER BY hospitals DESC, state LIMIT 20"

TOP_STATES_BY_RATING_SQL = TABLES_PREFIX + f"""
SELECT state, avg_rating, hospitals FROM {_STATE_RATINGS} WHERE avg_rating IS NOT NULL
ORDER BY avg_rating DESC, hospitals DESC, state LIMIT 15
"""

TYPE_DISTRIBUTION_SQL = TABLES_PREFIX + """
SELECT hospital_type AS type, count(*)::BIGINT AS count,
  CASE WHEN length(hospital_type) > 25 THEN left(hospital_type, 22) || '...' ELSE hospital_type END AS label
FROM hospitals WHERE hospital_type IS NOT NULL GROUP BY hospital_type ORDER BY count DESC, type
"""

TYPE_DISTRIBUTION_BY_STATE_SQL = TABLES_PREFIX + """
SELECT state, hospital_type AS type, count(*)::BIGINT AS count FROM hospitals
WHERE state IS NOT NULL AND hospital_type IS NOT NULL GROUP BY state, hospital_type ORDER BY state, count DESC, type
"""

COMPARISON_DISTRIBUTION_SQL = TABLES_PREFIX + """
SELECT compared_to_national AS result, count(*)::BIGINT AS count FROM measures
WHERE compared_to_national IS NOT NULL GROUP BY compared_to_national ORDER BY count DESC, result
"""

COMPLETENESS_SQL = TABLES_PREFIX + """
SELECT count(*)::BIGINT AS total_hospitals, count_if(coalesce(city IS NULL, false))::BIGINT AS null_city,
  count_if(coalesce(overall_rating IS NULL, false))::BIGINT AS null_rating, count_if(coalesce(latitude IS NULL, false))::BIGINT AS null_latitude,
  count_if(coalesce(phone IS NULL, false))::BIGINT AS null_phone
FROM hospitals
"""

STATE_MEASURE_AVERAGES_SQL = TABLES_PREFIX + """
SELECT state, measure_id, CAST(round(sum(score) / count(*), 6) AS DECIMAL(12,6)) AS avg_score, count(*)::BIGINT AS record_count
FROM joined
WHERE score IS NOT NULL AND collected_at >= (SELECT max(collected_at) FROM joined) - INTERVAL 365 DAY
GROUP BY state, measure_id ORDER BY state NULLS FIRST, measure_id
"""

CLEAN_HOSPITALS_ORACLE = TABLES_PREFIX + """
SELECT load_id, _seq, facility_id, facility_name, address, city, state, zip_code, phone, hospital_type,
  emergency_services, overall_rating, latitude, longitude FROM ch WHERE facility_id IS NOT NULL
"""

_MEASURE_OUT = """load_id, _seq, facility_id, measure_id, measure_name, score, number_of_patients, number_returned,
  compared_to_national, period_start, period_end"""

CLEAN_MEASURES_ORACLE = TABLES_PREFIX + f"SELECT {_MEASURE_OUT} FROM cm"

CLEAN_MEASURES_CAPPED_SQL = f"""
SELECT {_MEASURE_OUT} FROM ({_clean_measures_sql(1, 5)}) WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
"""

LOAD_HOSPITALS_SQL = TABLES_PREFIX + "SELECT * FROM hospitals"
LOAD_MEASURES_SQL = TABLES_PREFIX + "SELECT * FROM measures"
MEASURES_WITH_HOSPITAL_SQL = TABLES_PREFIX + "SELECT * FROM joined"

ORPHAN_MEASURES_SQL = TABLES_PREFIX + "SELECT load_id, _seq, facility_id, measure_id FROM cm_status WHERE orphan"

SNAPSHOT_HISTORY_SQL = TABLES_PREFIX + """
SELECT load_id, as_of, facility_id, facility_name, address, city, state, zip_code, phone, hospital_type,
  emergency_services, overall_rating, latitude, longitude
FROM acc_h QUALIFY row_number() OVER (PARTITION BY load_id, facility_id ORDER BY _seq DESC) = 1
"""

MEASURE_SNAPSHOTS_SQL = TABLES_PREFIX + """
SELECT load_id, as_of, facility_id, measure_id, measure_name, score, number_of_patients, number_returned,
  compared_to_national, period_start, period_end
FROM acc_m QUALIFY row_number() OVER (PARTITION BY load_id, facility_id, measure_id, period_end ORDER BY _seq DESC) = 1
"""

_BEFORE_NEWEST = """(SELECT max_by(fetched_at, load_id) - INTERVAL 5 MINUTE FROM
  (SELECT load_id, fetched_at FROM facility_feed UNION ALL SELECT load_id, fetched_at FROM visit_feed))"""

RESTORE_TO_TIME_SQL = TABLES_PREFIX.replace("FROM facility_feed", f"FROM facility_feed WHERE fetched_at <= {_BEFORE_NEWEST}").replace(
    "FROM visit_feed", f"FROM visit_feed WHERE fetched_at <= {_BEFORE_NEWEST}"
) + "SELECT * FROM measures"

RATING_TREND_SQL = TABLES_PREFIX + """
SELECT facility_id, load_id, as_of, overall_rating,
  lag(overall_rating) OVER (PARTITION BY facility_id ORDER BY load_id) AS previous_rating,
  overall_rating - lag(overall_rating) OVER (PARTITION BY facility_id ORDER BY load_id) AS rating_change
FROM (
  SELECT facility_id, load_id, as_of, overall_rating
  FROM acc_h QUALIFY row_number() OVER (PARTITION BY load_id, facility_id ORDER BY _seq DESC) = 1
)
"""

FOLD_RUN_LOG_SQL = TABLES_PREFIX + "SELECT * FROM runs"

RUN_HISTORY_SQL = TABLES_PREFIX + """
SELECT log_id, run_start, run_end, duration_sec, hospitals_loaded, metrics_loaded, status
FROM ops ORDER BY run_start DESC, log_id DESC
"""

RECENT_RUNS_SQL = TABLES_PREFIX + """
SELECT log_id, status, hospitals_loaded, metrics_loaded, duration_sec,
  strftime(run_start - INTERVAL 8 HOUR, '%Y-%m-%d %H:%M') AS run_start
FROM ops ORDER BY ops.run_start DESC, log_id DESC LIMIT 8
"""

OPERATIONS_VIEW_SQL = TABLES_PREFIX + "SELECT * FROM ops"

LOAD_VOLUME_TREND_SQL = TABLES_PREFIX + """
SELECT run_date, coalesce(sum(metrics_loaded), 0)::BIGINT AS metrics_loaded, count(*)::BIGINT AS runs
FROM ops GROUP BY run_date ORDER BY run_date
"""

RUN_STATUS_DISTRIBUTION_SQL = TABLES_PREFIX + """
SELECT status, count(*)::BIGINT AS runs FROM runs
WHERE run_start >= (SELECT max(run_start) FROM runs) - INTERVAL 30 DAY AND run_start <= (SELECT max(run_start) FROM runs)
GROUP BY status
"""

OVERVIEW_MEASURES_SQL = TABLES_PREFIX + """
SELECT state, count(*)::BIGINT AS total_hospitals, avg(overall_rating) AS avg_rating,
  100.0 * count_if(coalesce(emergency_services = 'Y', false)) / count(*) AS emergency_coverage_pct,
  count_if(coalesce(overall_rating = 5, false))::BIGINT AS top_rated, count_if(coalesce(overall_rating IS NULL, false))::BIGINT AS unrated,
  count_if(coalesce(overall_rating = 1, false))::BIGINT AS rating_1, count_if(coalesce(overall_rating = 2, false))::BIGINT AS rating_2,
  count_if(coalesce(overall_rating = 3, false))::BIGINT AS rating_3, count_if(coalesce(overall_rating = 4, false))::BIGINT AS rating_4,
  count_if(coalesce(overall_rating = 5, false))::BIGINT AS rating_5
FROM hospitals GROUP BY state
"""

STATE_CONTEXT_MEASURES_SQL = TABLES_PREFIX + """
SELECT g.state, g.hospital_type, c.state_hospitals, c.state_avg_rating, c.state_emergency_pct
FROM (SELECT DISTINCT state, hospital_type FROM hospitals) g
JOIN (SELECT state, count(*)::BIGINT AS state_hospitals, avg(overall_rating) AS state_avg_rating,
        100.0 * count_if(coalesce(emergency_services = 'Y', false)) / count(*) AS state_emergency_pct
      FROM hospitals GROUP BY state) c
ON g.state IS NOT DISTINCT FROM c.state
"""

QUALITY_MEASURES_SQL = TABLES_PREFIX + """
SELECT measure_id, count(*)::BIGINT AS total_records, CAST(avg(score) AS DOUBLE) AS avg_score,
  min(score) AS min_score, max(score) AS max_score,
  count_if(coalesce(compared_to_national = 'Better', false))::BIGINT AS better, count_if(coalesce(compared_to_national = 'Same', false))::BIGINT AS same,
  count_if(coalesce(compared_to_national = 'Worse', false))::BIGINT AS worse,
  CASE WHEN count_if(coalesce(compared_to_national IN ('Better', 'Same', 'Worse'), false)) > 0
    THEN 100.0 * count_if(coalesce(compared_to_national = 'Better', false)) / count_if(coalesce(compared_to_national IN ('Better', 'Same', 'Worse'), false)) END AS better_pct,
  count(DISTINCT measure_id)::BIGINT AS unique_measures
FROM joined GROUP BY measure_id
"""

COMPARISON_BY_STATE_SQL = TABLES_PREFIX + """
SELECT state, count_if(coalesce(compared_to_national = 'Better', false))::BIGINT AS better,
  count_if(coalesce(compared_to_national = 'Same', false))::BIGINT AS same, count_if(coalesce(compared_to_national = 'Worse', false))::BIGINT AS worse
FROM joined GROUP BY state
"""

SCORE_TREND_SQL = TABLES_PREFIX + """
SELECT measure_id, period_end, CAST(avg(score) AS DOUBLE) AS avg_score FROM joined
GROUP BY measure_id, period_end ORDER BY measure_id, period_end NULLS FIRST
"""

SCORE_DISTRIBUTION_SQL = TABLES_PREFIX + """
SELECT measure_id, count(*)::BIGINT AS n_scores, min(v) AS min_score, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_score
FROM (SELECT measure_id, CAST(score AS DOUBLE) AS v FROM joined WHERE score IS NOT NULL)
GROUP BY measure_id ORDER BY measure_id
"""

TOP_FACILITIES_SQL = TABLES_PREFIX + """
SELECT facility_id, max(facility_name) AS facility_name, CAST(avg(score) AS DOUBLE) AS avg_score, count(*)::BIGINT AS n_scores
FROM joined WHERE score IS NOT NULL GROUP BY facility_id ORDER BY avg(score), facility_id LIMIT 10
"""

_RANKING = "facility_id, facility_name, state, city, score, compared_to_national, number_of_patients, period_end"

TOP_BY_MEASURE_STATE_SQL = TABLES_PREFIX + f"""
SELECT state, measure_id, CAST(rank AS INTEGER) AS rank, {_RANKING.replace(' state,', '')} FROM (
  SELECT *, row_number() OVER (PARTITION BY state, measure_id ORDER BY score, facility_id, period_end NULLS FIRST) AS rank
  FROM joined WHERE score IS NOT NULL AND state IN ({', '.join(f"'{s}'" for s in VALID_STATES)})
) WHERE rank <= 10
"""

TOP_BY_MEASURE_ALL_SQL = TABLES_PREFIX + f"""
SELECT measure_id, CAST(rank AS INTEGER) AS rank, {_RANKING} FROM (
  SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY score, facility_id, period_end NULLS FIRST) AS rank
  FROM joined WHERE score IS NOT NULL
) WHERE rank <= 10 ORDER BY measure_id, rank
"""

_BUSIEST_MEASURE = "(SELECT measure_id FROM joined GROUP BY measure_id ORDER BY count(*) DESC, measure_id LIMIT 1)"

TOP_BY_MEASURE_SQL = TABLES_PREFIX + f"""
SELECT {_RANKING} FROM joined WHERE measure_id = {_BUSIEST_MEASURE} AND score IS NOT NULL
ORDER BY score, facility_id, period_end NULLS FIRST LIMIT 10
"""

TOP_BY_COMPARISON_SQL = TABLES_PREFIX + f"""
SELECT {_RANKING} FROM joined WHERE measure_id = {_BUSIEST_MEASURE} AND compared_to_national = 'Better'
ORDER BY score NULLS FIRST, facility_id, period_end NULLS FIRST LIMIT 50
"""

_EXPORT = """facility_id, facility_name, state, city, hospital_type, emergency_services, overall_rating, measure_id,
  measure_name, score, compared_to_national, number_of_patients, period_start, period_end"""

EXPORT_MEASURES_PAGE_SQL = TABLES_PREFIX + f"""
SELECT {_EXPORT} FROM joined ORDER BY lower(facility_name), measure_id, facility_id, period_end NULLS FIRST LIMIT 1000
"""

_LIST = """facility_id, facility_name, address, city, state, zip_code, phone, hospital_type, emergency_services,
  overall_rating, latitude, longitude"""

LIST_HOSPITALS_SQL = TABLES_PREFIX + f"SELECT {_LIST} FROM hospitals ORDER BY lower(facility_name), facility_id LIMIT 20"

SEARCH_HOSPITALS_SQL = TABLES_PREFIX + """
SELECT facility_id, facility_name, city, state, emergency_services, overall_rating, hospital_type
FROM hospitals WHERE facility_name ILIKE '%medical%' ORDER BY lower(facility_name), facility_id LIMIT 20
"""

STATE_DRILLDOWN_SQL = TABLES_PREFIX + """
SELECT facility_id, facility_name, city, hospital_type, overall_rating, emergency_services FROM hospitals
WHERE state = (SELECT state FROM hospitals WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)
ORDER BY overall_rating DESC NULLS LAST, lower(facility_name), facility_id
"""

HOSPITAL_DETAIL_SQL = TABLES_PREFIX + f"""
SELECT {_LIST}, updated_at FROM hospitals
WHERE facility_id = (SELECT min(facility_id) FROM hospitals WHERE regexp_full_match(facility_id, '[A-Z0-9]{{6,10}}'))
"""

VALIDATE_HOSPITAL_IDENTIFIERS_SQL = f"""
SELECT load_id, _seq,
  CASE WHEN regexp_full_match({_strip('facility_id')}, '[A-Z0-9]{{6,10}}') THEN {_strip('facility_id')} END AS facility_id,
  CASE WHEN upper({_strip('state')}) IN ({", ".join(repr(s) for s in VALID_STATES)})
    THEN upper({_strip('state')}) END AS state,
  list_filter([
    CASE WHEN facility_id IS NULL THEN 'no_facility_id' END,
    CASE WHEN facility_id IS NOT NULL AND NOT regexp_full_match({_strip('facility_id')}, '[A-Z0-9]{{6,10}}') THEN 'bad_facility_id' END,
    CASE WHEN state IS NULL THEN 'no_state' END,
    CASE WHEN state IS NOT NULL AND upper({_strip('state')}) NOT IN ({", ".join(repr(s) for s in VALID_STATES)}) THEN 'bad_state' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM facility_feed
"""

TELEMETRY_ROLLUP_SQL = f"""
WITH pts AS (
  SELECT DISTINCT ts, resource, lower({_strip('metric')}) AS metric, value,
    make_timestamp(epoch_us(ts) - (epoch_us(ts) % 300000000)) AS bucket_start
  FROM telemetry_points
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND lower({_strip('metric')}) IN ('cpu_percent', 'storage', 'connection_successful', 'connection_failed', 'deadlock')
)
SELECT resource, bucket_start,
  avg(CASE WHEN metric = 'cpu_percent' THEN value END) AS cpu_percent,
  max(CASE WHEN metric = 'storage' THEN value END) AS storage,
  sum(CASE WHEN metric = 'connection_successful' THEN value END) AS connection_successful,
  sum(CASE WHEN metric = 'connection_failed' THEN value END) AS connection_failed,
  sum(CASE WHEN metric = 'deadlock' THEN value END) AS deadlock
FROM pts GROUP BY resource, bucket_start
"""

THRESHOLD_ALERTS_SQL = f"""
WITH r AS ({TELEMETRY_ROLLUP_SQL})
SELECT resource, bucket_start, 'cpu_high' AS rule, 2 AS severity, cpu_percent AS value, 80.0 AS threshold FROM r WHERE cpu_percent > 80
UNION ALL
SELECT resource, bucket_start, 'connections_failed', 2, connection_failed, 10.0 FROM r WHERE connection_failed > 10
UNION ALL
SELECT resource, bucket_start, 'deadlocks', 1, deadlock, 0.0 FROM r WHERE deadlock > 0
"""


QUARANTINE_REPORT_SQL = TABLES_PREFIX + f"""
, raw_h AS (
  SELECT f.load_id, f._seq, f.facility_id AS raw_id, {_t('f.facility_id', 10)} AS fid, {_t('f.facility_name', 200)} AS fname
  FROM facility_feed f
),
raw_v AS (
  SELECT v.load_id, v._seq, v.facility_id AS raw_id, {_t('v.facility_id', 10)} AS fid, {_t('v.measure_id', 50)} AS mid,
    ({_dbl(_t('v.score'))} IS NOT NULL AND {_dec(_t('v.score'), 8, 2)} IS NULL) AS out_of_range
  FROM visit_feed v
)
SELECT * FROM (
  SELECT 'facilities' AS dataset, load_id, _seq, raw_id AS facility_id,
    list_filter([CASE WHEN fid IS NULL THEN 'no_id' END, CASE WHEN fname IS NULL THEN 'no_name' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_h
  UNION ALL
  SELECT 'visits', r.load_id, r._seq, r.raw_id,
    list_filter([
      CASE WHEN r.fid IS NULL THEN 'no_id' END,
      CASE WHEN r.mid IS NULL THEN 'no_measure_id' END,
      CASE WHEN r.fid IS NOT NULL AND r.mid IS NOT NULL AND (fl.first_load IS NULL OR fl.first_load > r.load_id) THEN 'orphan' END,
      CASE WHEN r.out_of_range THEN 'score_range' END
    ], lambda x: x IS NOT NULL)
  FROM raw_v r LEFT JOIN first_load fl ON r.fid = fl.facility_id
) WHERE len(reasons) > 0
"""

VALIDATE_MEASURE_IDENTIFIERS_SQL = f"""
SELECT load_id, _seq,
  CASE WHEN regexp_full_match({_strip('facility_id')}, '[A-Z0-9]{{6,10}}') THEN {_strip('facility_id')} END AS facility_id,
  CASE WHEN regexp_full_match({_strip('measure_id')}, '[A-Za-z0-9_]{{1,50}}') THEN {_strip('measure_id')} END AS measure_id,
  list_filter([
    CASE WHEN facility_id IS NULL THEN 'no_facility_id' END,
    CASE WHEN facility_id IS NOT NULL AND NOT coalesce(regexp_full_match({_strip('facility_id')}, '[A-Z0-9]{{6,10}}'), false) THEN 'bad_facility_id' END,
    CASE WHEN measure_id IS NULL THEN 'no_measure_id' END,
    CASE WHEN measure_id IS NOT NULL AND NOT coalesce(regexp_full_match({_strip('measure_id')}, '[A-Za-z0-9_]{{1,50}}'), false) THEN 'bad_measure_id' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM visit_feed
"""


LOAD_MEASURES_LEGACY_KEYS_SQL = TABLES_PREFIX + """
, legacy AS (
  SELECT facility_id, as_of, measure_id, measure_name, score, number_of_patients, number_returned,
         compared_to_national, period_start, period_end, first_seq AS ord
  FROM keyed WHERE period_end IS NOT NULL
  UNION ALL
  SELECT facility_id, as_of, measure_id, measure_name, score, number_of_patients, number_returned,
         compared_to_national, period_start, period_end, _seq AS ord
  FROM acc_m WHERE period_end IS NULL
)
SELECT CAST(row_number() OVER (ORDER BY ord) AS BIGINT) AS metric_id, facility_id, as_of AS collected_at, measure_id,
  measure_name, score, number_of_patients, number_returned, compared_to_national, period_start, period_end
FROM legacy
"""


def _txt(cols: str) -> str:
    """Each column as export text, NULL as an empty string."""
    return ", ".join(f"coalesce(CAST({c.strip()} AS VARCHAR), '') AS {c.strip()}" for c in cols.split(","))


EXPORT_HOSPITALS_CSV_SQL = TABLES_PREFIX + f"""
SELECT {_txt(_LIST)} FROM hospitals ORDER BY lower(facility_name), facility_id
"""

EXPORT_MEASURES_CSV_SQL = TABLES_PREFIX + f"""
SELECT {_txt(_EXPORT)} FROM joined ORDER BY lower(facility_name), measure_id, facility_id, period_end NULLS FIRST
"""

REPORT_CARDS_SQL = TABLES_PREFIX + """
SELECT h.*, h.total_hospitals AS state_hospitals, h.avg_rating AS state_avg_rating, h.emergency_coverage_pct AS state_emergency_pct, q.*, r.*
FROM (SELECT count(*) AS total_hospitals, avg(overall_rating) AS avg_rating,
    100.0 * count(*) FILTER (emergency_services = 'Y') / nullif(count(*), 0) AS emergency_coverage_pct,
    count(*) FILTER (overall_rating = 5) AS top_rated FROM hospitals) h,
  (SELECT count(*) FILTER (compared_to_national = 'Better') AS better,
    100.0 * better / nullif(count(*) FILTER (compared_to_national IN ('Better', 'Same', 'Worse')), 0) AS better_pct,
    count(DISTINCT measure_id) AS unique_measures FROM joined) q,
  (SELECT count(*) AS total_runs, 100.0 * count(*) FILTER (status = 'SUCCESS') / nullif(count(*), 0) AS success_rate_pct,
    avg(duration_sec) FILTER (status = 'SUCCESS') AS avg_duration_sec, max(run_start) AS last_run,
    (SELECT CASE WHEN count(DISTINCT status) = 1 THEN max(status) END FROM ops WHERE run_start = (SELECT max(run_start) FROM ops)) AS last_status
   FROM ops) r
"""

EXPORT_MEASURES_BY_STATE_SQL = TABLES_PREFIX + f"""
SELECT coalesce(state, '') AS file_state, {_txt(_EXPORT)} FROM joined
"""

EXPORT_STATES_CSV_SQL = f"""
SELECT {_txt("state, total_hospitals, avg_rating, with_emergency, top_rated_count")}
FROM ({STATE_SUMMARY_SQL})
"""

EXPORT_RUNS_CSV_SQL = f"""
SELECT {_txt("log_id, run_start, status, hospitals_loaded, metrics_loaded, duration_sec")}
FROM ({RECENT_RUNS_SQL})
"""


ORACLES: dict[str, str] = {
    "state_summary": STATE_SUMMARY_SQL,
    "national_kpis": NATIONAL_KPIS_SQL,
    "measure_count": MEASURE_COUNT_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "emergency_distribution": EMERGENCY_DISTRIBUTION_SQL,
    "top_states": TOP_STATES_SQL,
    "top_states_by_rating": TOP_STATES_BY_RATING_SQL,
    "type_distribution": TYPE_DISTRIBUTION_SQL,
    "type_distribution_by_state": TYPE_DISTRIBUTION_BY_STATE_SQL,
    "comparison_distribution": COMPARISON_DISTRIBUTION_SQL,
    "completeness": COMPLETENESS_SQL,
    "state_measure_averages": STATE_MEASURE_AVERAGES_SQL,
    "clean_hospitals": CLEAN_HOSPITALS_ORACLE,
    "clean_measures": CLEAN_MEASURES_ORACLE,
    "clean_measures_capped_counts": CLEAN_MEASURES_CAPPED_SQL,
    "load_hospitals": LOAD_HOSPITALS_SQL,
    "load_measures": LOAD_MEASURES_SQL,
    "incremental_load": LOAD_MEASURES_SQL,
    "measures_with_hospital": MEASURES_WITH_HOSPITAL_SQL,
    "orphan_measures": ORPHAN_MEASURES_SQL,
    "snapshot_history": SNAPSHOT_HISTORY_SQL,
    "measure_snapshots": MEASURE_SNAPSHOTS_SQL,
    "restore_to_time": RESTORE_TO_TIME_SQL,
    "report_cards": REPORT_CARDS_SQL,
    "top_by_measure_state": TOP_BY_MEASURE_STATE_SQL,
    "rating_trend": RATING_TREND_SQL,
    "fold_run_log": FOLD_RUN_LOG_SQL,
    "run_history": RUN_HISTORY_SQL,
    "recent_runs": RECENT_RUNS_SQL,
    "operations_view": OPERATIONS_VIEW_SQL,
    "load_volume_trend": LOAD_VOLUME_TREND_SQL,
    "run_status_distribution": RUN_STATUS_DISTRIBUTION_SQL,
    "overview_measures": OVERVIEW_MEASURES_SQL,
    "state_context_measures": STATE_CONTEXT_MEASURES_SQL,
    "quality_measures": QUALITY_MEASURES_SQL,
    "comparison_by_state": COMPARISON_BY_STATE_SQL,
    "score_trend": SCORE_TREND_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "top_facilities": TOP_FACILITIES_SQL,
    "top_by_measure_all": TOP_BY_MEASURE_ALL_SQL,
    "top_by_measure": TOP_BY_MEASURE_SQL,
    "top_by_comparison": TOP_BY_COMPARISON_SQL,
    "export_measures_page": EXPORT_MEASURES_PAGE_SQL,
    "list_hospitals": LIST_HOSPITALS_SQL,
    "search_hospitals": SEARCH_HOSPITALS_SQL,
    "state_drilldown": STATE_DRILLDOWN_SQL,
    "hospital_detail": HOSPITAL_DETAIL_SQL,
    "validate_hospital_identifiers": VALIDATE_HOSPITAL_IDENTIFIERS_SQL,
    "validate_measure_identifiers": VALIDATE_MEASURE_IDENTIFIERS_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "load_measures_legacy_keys": LOAD_MEASURES_LEGACY_KEYS_SQL,
    "export_hospitals_csv": EXPORT_HOSPITALS_CSV_SQL,
    "export_measures_csv": EXPORT_MEASURES_CSV_SQL,
    "export_states_csv": EXPORT_STATES_CSV_SQL,
    "export_measures_by_state": EXPORT_MEASURES_BY_STATE_SQL,
    "export_runs_csv": EXPORT_RUNS_CSV_SQL,
    "telemetry_rollup": TELEMETRY_ROLLUP_SQL,
    "threshold_alerts": THRESHOLD_ALERTS_SQL,
}
