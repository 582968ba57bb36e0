"""Explicit schemas of the raw feeds and of the typed tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _strings(names):
    return [StructField(n, StringType()) for n in names]


# Text fields of the hospital general-information feed, as landed.
HOSPITAL_FIELDS = [
    "facility_id", "facility_name", "address", "citytown", "city", "state", "zip_code",
    "telephone_number", "phone", "hospital_type", "hospital_ownership", "emergency_services",
    "hospital_overall_rating", "lat", "lng",
]

# Text fields of the unplanned-visit measure feed, as landed.
VISIT_FIELDS = [
    "facility_id", "measure_id", "measure_name", "score", "number_of_patients", "number_returned",
    "number_of_patients_returned", "compared_to_national", "footnote", "start_date", "end_date",
]

# Every record field of either feed, in the order landed pages are read out.
FEED_FIELDS = HOSPITAL_FIELDS + [f for f in VISIT_FIELDS if f not in HOSPITAL_FIELDS]

_LOAD_COLS = [
    StructField("load_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("_seq", LongType()),
]

FACILITY_FEED = StructType(_LOAD_COLS + _strings(HOSPITAL_FIELDS))
VISIT_FEED = StructType(_LOAD_COLS + _strings(VISIT_FIELDS))

FEED_PAGES = StructType([
    StructField("dataset", StringType()),
    StructField("load_id", LongType()),
    StructField("page_offset", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

# The records of a landed page, their values as text.
PAGE_RECORDS = ArrayType(StructType(_strings(FEED_FIELDS)))

RUN_EVENTS = StructType([
    StructField("log_id", LongType()),
    StructField("event", StringType()),
    StructField("event_ts", TimestampType()),
    StructField("status", StringType()),
    StructField("hospitals_loaded", IntegerType()),
    StructField("metrics_loaded", IntegerType()),
    StructField("error_message", StringType()),
])

API_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("forwarded_for", StringType()),
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("query", StringType()),
    StructField("user_agent", StringType()),
])

TELEMETRY_POINTS = StructType([
    StructField("ts", TimestampType()),
    StructField("resource", StringType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
    StructField("ingested_at", TimestampType()),
])

RAW_TABLES = {
    "facility_feed": FACILITY_FEED,
    "visit_feed": VISIT_FEED,
    "feed_pages": FEED_PAGES,
    "run_events": RUN_EVENTS,
    "api_requests": API_REQUESTS,
    "telemetry_points": TELEMETRY_POINTS,
}

HOSPITAL_ATTRS = [
    "facility_name", "address", "city", "state", "zip_code", "phone", "hospital_type",
    "emergency_services", "overall_rating", "latitude", "longitude",
]
HOSPITAL_COLS = ["facility_id"] + HOSPITAL_ATTRS

HOSPITALS = StructType([
    StructField("facility_id", StringType(), False),
    StructField("facility_name", StringType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("zip_code", StringType()),
    StructField("phone", StringType()),
    StructField("hospital_type", StringType()),
    StructField("emergency_services", StringType()),
    StructField("overall_rating", IntegerType()),
    StructField("latitude", DecimalType(9, 6)),
    StructField("longitude", DecimalType(9, 6)),
    StructField("updated_at", TimestampNTZType()),
])

MEASURE_KEY = ["facility_id", "measure_id", "period_end"]
MEASURE_ATTRS = [
    "measure_name", "score", "number_of_patients", "number_returned", "compared_to_national",
    "period_start",
]
MEASURE_COLS = [
    "metric_id", "facility_id", "collected_at", "measure_id", "measure_name", "score",
    "number_of_patients", "number_returned", "compared_to_national", "period_start", "period_end",
]

MEASURES = StructType([
    StructField("metric_id", LongType(), False),
    StructField("facility_id", StringType(), False),
    StructField("collected_at", TimestampNTZType()),
    StructField("measure_id", StringType(), False),
    StructField("measure_name", StringType()),
    StructField("score", DecimalType(8, 2)),
    StructField("number_of_patients", IntegerType()),
    StructField("number_returned", IntegerType()),
    StructField("compared_to_national", StringType()),
    StructField("period_start", DateType()),
    StructField("period_end", DateType()),
])

RUN_LOG_COLS = [
    "log_id", "run_start", "run_end", "hospitals_loaded", "metrics_loaded", "status", "error_message",
]
RUN_LOG = StructType([
    StructField("log_id", LongType(), False),
    StructField("run_start", TimestampNTZType()),
    StructField("run_end", TimestampNTZType()),
    StructField("hospitals_loaded", IntegerType()),
    StructField("metrics_loaded", IntegerType()),
    StructField("status", StringType()),
    StructField("error_message", StringType()),
])

THROTTLE_RESULT = StructType([
    StructField("request_id", LongType()),
    StructField("client", StringType()),
    StructField("admitted", BooleanType()),
])
