"""What the query API answers to each request of its log, and by which columns the answered ones select rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facility_analytics.functions.rules import FACILITY_ID_PATTERN, MEASURE_ID_PATTERN, VALID_STATES, strip
from facility_analytics.operators.throttle import client_key, throttle

HOSPITAL_PATH = r"^/api/hospitals/([^/]+?)(?:/metrics)?$"
EXPORT_PATHS = ["/api/metrics/export", "/api/export/metrics"]
OTHER_PATHS = ["/api/hospitals", "/api/states/summary", "/api/metrics/top", *EXPORT_PATHS]


def percent_decoded(text: Column) -> Column:
    """Text with %XX decoded as UTF-8 and + as a blank; a % that starts no such code stays."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def _argument(name: str) -> Column:
    """The first value of a query argument, decoded and stripped; empty when it is absent."""
    return strip(percent_decoded(F.regexp_extract("query", f"(?:^|&){name}=([^&]*)", 1)))


def answer_requests(requests: DataFrame, hospitals: DataFrame, window_seconds: int = 60, max_requests: int = 60) -> DataFrame:
    """(request_id, status, error) of every request; both are null where no route fits.

    The limiter counts routed requests only. It comes first, then invalid arguments, then unknown hospitals.
    """
    path, given_id = F.col("path"), F.regexp_extract("path", HOSPITAL_PATH, 1)
    routed = (F.col("method") == "GET") & (path.isin(OTHER_PATHS) | (given_id != ""))
    measure, state = _argument("measure_id"), F.upper(_argument("state"))
    facility = strip(percent_decoded(F.replace(given_id, F.lit("+"), F.lit("%2B"))))
    bad_measure = ~measure.rlike(MEASURE_ID_PATTERN)
    invalid = (
        F.when(given_id != "", ~facility.rlike(FACILITY_ID_PATTERN) | (path.endswith("/metrics") & (measure != "") & bad_measure))
        .when(path == "/api/hospitals", F.col("query").rlike("(^|&)rating=") & ~_argument("rating").rlike("^[+-]?[0-9]+$"))
        .when(path == "/api/metrics/top", bad_measure | ((state != "") & ~state.isin(VALID_STATES)))
        .when(path.isin(EXPORT_PATHS), (state != "") & ~state.isin(VALID_STATES))
        .otherwise(False)
    )
    judged = requests.select(
        "request_id", routed.alias("routed"), invalid.alias("invalid"), F.when(given_id != "", facility).alias("facility_id")
    )
    admitted = throttle(requests.where(routed), window_seconds, max_requests).select("request_id", "admitted")
    known = hospitals.select("facility_id", F.lit(True).alias("known"))
    rows = judged.join(admitted, "request_id", "left").join(known, "facility_id", "left")
    status = (
        F.when(~F.col("routed"), None)
        .when(~F.col("admitted"), 429)
        .when(F.col("invalid"), 400)
        .when(F.col("facility_id").isNotNull() & F.col("known").isNull(), 404)
        .otherwise(200)
    )
    error = F.when(status == 429, "RATE_LIMITED").when(status == 400, "INVALID_PARAM").when(status == 404, "NOT_FOUND")
    return rows.select("request_id", status.alias("status"), error.alias("error"))


def query_workload(requests: DataFrame, hospitals: DataFrame, window_seconds: int = 60, max_requests: int = 60) -> DataFrame:
    """(endpoint, filters, requests, clients) of the requests that are answered with rows.

    ``filters`` are the columns that restrict an answer, in alphabetical order: what tables should be laid out for.
    Arguments that the endpoint ignores, such as an unknown state in a list of hospitals, don't count.
    """
    path, one = F.col("path"), F.regexp_extract("path", HOSPITAL_PATH, 1) != ""
    endpoint = (
        F.when(one, F.when(path.endswith("/metrics"), "history").otherwise("detail"))
        .when(path == "/api/hospitals", "list")
        .when(path == "/api/states/summary", "states")
        .when(path == "/api/metrics/top", "top")
        .otherwise("export")
    )
    state, listed = F.upper(_argument("state")), endpoint == "list"
    filters = {
        "emergency_services": listed & F.upper(_argument("emergency")).isin("Y", "N"),
        "facility_id": one,
        "measure_id": endpoint.isin("history", "top") & (_argument("measure_id") != ""),
        "overall_rating": listed & F.col("query").rlike("(^|&)rating="),
        "state": F.when(listed, state.isin(VALID_STATES)).otherwise(endpoint.isin("top", "export") & (state != "")),
    }
    used = F.concat_ws(",", *(F.when(holds, name) for name, holds in filters.items()))
    answered = answer_requests(requests, hospitals, window_seconds, max_requests).where("status = 200").select("request_id")
    rows = requests.select("request_id", endpoint.alias("endpoint"), used.alias("filters"), client_key(F.col("forwarded_for")).alias("client"))
    return rows.join(answered, "request_id").groupBy("endpoint", "filters").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients")
    )
