"""Lookups, rankings and pages, with the query API's argument rules.

Arguments are checked and clamped on the driver; the rest is one lazy plan: a pushed-down filter,
and for pages and top-k a single ``TakeOrderedAndProject`` (it keeps offset + limit rows per task).
Every sort ends with a unique tie-breaker, so pages are stable and disjoint.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facility_analytics.functions.rules import FACILITY_ID_PATTERN, MEASURE_ID_PATTERN, VALID_STATES

HOSPITAL_LIST_COLS = [
    "facility_id", "facility_name", "address", "city", "state", "zip_code", "phone", "hospital_type",
    "emergency_services", "overall_rating", "latitude", "longitude",
]
HISTORY_COLS = [
    "measure_id", "measure_name", "score", "number_of_patients", "number_returned", "compared_to_national",
    "period_start", "period_end", "collected_at",
]
SEARCH_COLS = ["facility_id", "facility_name", "city", "state", "emergency_services", "overall_rating", "hospital_type"]
RANKING_COLS = [
    "facility_id", "facility_name", "state", "city", "score", "compared_to_national", "number_of_patients", "period_end",
]
EXPORT_COLS = [
    "facility_id", "facility_name", "state", "city", "hospital_type", "emergency_services", "overall_rating",
    "measure_id", "measure_name", "score", "compared_to_national", "number_of_patients", "period_start", "period_end",
]
COMPARISON_CLASSES = ["Better", "Same", "Worse", "Not Available"]

#: Largest page Spark takes.
LARGEST = (1 << 31) - 1

_WS = re.compile(r"^\s+|\s+$")


class InvalidArgument(ValueError):
    """An argument the API rejects (the HTTP service answers 400)."""


class NotFound(LookupError):
    """A well-formed id with no row (the HTTP service answers 404)."""


@dataclass
class Page:
    """One page of rows with the unpaged total, as the paged endpoints return it."""

    rows: DataFrame
    total: DataFrame
    limit: int
    offset: int


def _strip(v) -> str:
    return _WS.sub("", str(v))


def clamp_int(value, default: int, low: int, high: int) -> int:
    """An integer argument clamped to ``[low, high]``; a non-integer gives ``default``."""
    if value is None:
        return default
    try:
        n = int(str(value).strip())
    except ValueError:
        return default
    return max(low, min(high, n))


def check_facility_id(value) -> str:
    fid = _strip(value if value is not None else "")
    if not re.fullmatch(FACILITY_ID_PATTERN.strip("^$"), fid):
        raise InvalidArgument(f"invalid facility id: {value!r}")
    return fid


def check_measure_id(value) -> str:
    mid = _strip(value if value is not None else "")
    if not re.fullmatch(MEASURE_ID_PATTERN.strip("^$"), mid):
        raise InvalidArgument(f"invalid measure id: {value!r}")
    return mid


def check_state(value, valid=VALID_STATES) -> str:
    st = _strip(value).upper()
    if st not in valid:
        raise InvalidArgument(f"invalid state: {value!r}")
    return st


def _by_name():
    return [F.lower(F.col("facility_name")).asc_nulls_first(), F.col("facility_id").asc_nulls_first()]


def list_hospitals_page(hospitals: DataFrame, state=None, emergency=None, rating=None, limit=20, offset=0) -> Page:
    """Hospitals filtered by state, emergency flag and minimum rating, sorted by name, one page.

    An unknown state or flag is ignored (as the endpoint does); a non-integer rating is an error.
    """
    limit = clamp_int(limit, 20, 1, 500)
    offset = clamp_int(offset, 0, 0, 1_000_000)
    cond = F.lit(True)
    if state is not None:
        st = _strip(state).upper()
        if st in VALID_STATES:
            cond = cond & (F.col("state") == st)
    if emergency is not None:
        em = _strip(emergency).upper()
        if em in ("Y", "N"):
            cond = cond & (F.col("emergency_services") == em)
    if rating is not None:
        try:
            r = int(str(rating).strip())
        except ValueError as exc:
            raise InvalidArgument(f"invalid rating: {rating!r}") from exc
        cond = cond & (F.col("overall_rating") >= r)
    rows = hospitals.where(cond)
    page = rows.orderBy(*_by_name()).offset(offset).limit(limit).select(*HOSPITAL_LIST_COLS)
    return Page(page, rows.agg(F.count(F.lit(1)).alias("total")), limit, offset)


def list_hospitals(hospitals: DataFrame, **kw) -> DataFrame:
    return list_hospitals_page(hospitals, **kw).rows


def hospital_detail(hospitals: DataFrame, facility_id) -> DataFrame:
    """All columns of one hospital; ``InvalidArgument`` for a malformed id, ``NotFound`` for an unknown one."""
    fid = check_facility_id(facility_id)
    row = hospitals.where(F.col("facility_id") == fid)
    if row.limit(1).count() == 0:
        raise NotFound(f"hospital {fid} not found")
    return row.select(*HOSPITAL_LIST_COLS, "updated_at")


def measure_history(measures: DataFrame, hospitals: DataFrame, facility_id, measure_id=None, limit=10) -> DataFrame:
    """A hospital's newest measure rows, optionally for one measure; ``NotFound`` for an unknown hospital."""
    fid = check_facility_id(facility_id)
    mid = check_measure_id(measure_id) if measure_id is not None else None
    limit = clamp_int(limit, 10, 1, 200)
    if hospitals.where(F.col("facility_id") == fid).limit(1).count() == 0:
        raise NotFound(f"hospital {fid} not found")
    rows = measures.where(F.col("facility_id") == fid)
    if mid is not None:
        rows = rows.where(F.col("measure_id") == mid)
    return rows.orderBy(
        F.col("collected_at").desc(), F.col("measure_id").asc(), F.col("period_end").asc_nulls_first()
    ).limit(limit).select(*HISTORY_COLS)


def search_hospitals(hospitals: DataFrame, pattern: str, limit=20, offset=0) -> DataFrame:
    """Hospitals whose whole name fits a LIKE pattern (% and _), ignoring letter case."""
    limit, offset = clamp_int(limit, 20, 0, LARGEST), clamp_int(offset, 0, 0, LARGEST)
    return (
        hospitals.where(F.col("facility_name").ilike(pattern.replace("\\", "\\\\")))
        .orderBy(*_by_name())
        .offset(offset)
        .limit(limit)
        .select(*SEARCH_COLS)
    )


def name_groups(hospitals: DataFrame) -> DataFrame:
    """The columns of a name search once for each group of three characters (``name_group``) in a hospital's name."""
    name = F.lower("facility_name")
    groups = F.transform(F.sequence(F.lit(1), F.char_length(name) - 2), lambda i: F.substr(name, i, F.lit(3)))
    rows = hospitals.where(F.char_length(name) >= 3)
    return rows.select(F.explode(F.array_distinct(groups)).alias("name_group"), *SEARCH_COLS)


def search_by_groups(groups: DataFrame, hospitals: DataFrame, pattern: str, limit=20, offset=0) -> DataFrame:
    """``search_hospitals`` that reads only the names with the pattern's rarest group of three characters.

    ``groups`` is the stored result of ``name_groups``, sorted by group. A pattern without three characters
    in a row is searched for in all hospitals.
    """
    parts = re.split("[%_]", pattern.lower())
    wanted = {part[i : i + 3] for part in parts for i in range(len(part) - 2)}
    if not wanted:
        return search_hospitals(hospitals, pattern, limit, offset)
    # One row per group of the pattern.
    sizes = dict(groups.where(F.col("name_group").isin(wanted)).groupBy("name_group").count().collect())
    rarest = min(sorted(wanted), key=lambda group: sizes.get(group, 0))
    return search_hospitals(groups.where(F.col("name_group") == rarest), pattern, limit, offset)


def _ranking_order():
    return [F.col("score").asc_nulls_first(), F.col("facility_id").asc(), F.col("period_end").asc_nulls_first()]


def top_by_measure(joined: DataFrame, measure_id, state=None, limit=10) -> DataFrame:
    """The lowest non-null scores of one measure, optionally in one state; every period competes."""
    mid = check_measure_id(measure_id)
    limit = clamp_int(limit, 10, 1, 100)
    rows = joined.where((F.col("measure_id") == mid) & F.col("score").isNotNull())
    if state is not None:
        rows = rows.where(F.col("state") == check_state(state))
    return rows.orderBy(*_ranking_order()).limit(limit).select(*RANKING_COLS)


def top_by_measure_all(joined: DataFrame, limit: int = 10) -> DataFrame:
    """The ``top_by_measure`` ranking of every measure at once, with the rank from 1.

    A ranking window capped at ``limit``; Spark runs the cap in every map task before the
    shuffle, so a measure with most of the rows still moves only ``limit`` rows per task.
    """
    w = Window.partitionBy("measure_id").orderBy(*_ranking_order())
    return (
        joined.where(F.col("score").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("measure_id", F.col("rank").cast("int").alias("rank"), *RANKING_COLS)
        .orderBy("measure_id", "rank")
    )


def top_by_measure_state(joined: DataFrame, limit=10) -> DataFrame:
    """The ``top_by_measure`` ranking of every valid state and measure at once, with the rank from 1."""
    w = Window.partitionBy("state", "measure_id").orderBy(*_ranking_order())
    return (
        joined.where(F.col("score").isNotNull() & F.col("state").isin(VALID_STATES))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= clamp_int(limit, 10, 1, 100))
        .select("state", "measure_id", "rank", *[c for c in RANKING_COLS if c != "state"])
    )


def top_by_comparison(joined: DataFrame, measure_id, compared="Better", limit=50) -> DataFrame:
    """The lowest scores of one measure within one comparison class; NULL scores sort first."""
    if compared not in COMPARISON_CLASSES:
        raise InvalidArgument(f"invalid comparison class: {compared!r}")
    limit = clamp_int(limit, 50, 0, LARGEST)
    rows = joined.where((F.col("measure_id") == str(measure_id)) & (F.col("compared_to_national") == compared))
    return rows.orderBy(*_ranking_order()).limit(limit).select(*RANKING_COLS)


def export_order():
    return [
        F.lower(F.col("facility_name")).asc_nulls_first(), F.col("measure_id").asc(), F.col("facility_id").asc(),
        F.col("period_end").asc_nulls_first(),
    ]


def export_measures_page(joined: DataFrame, state=None, limit=1000, offset=0) -> Page:
    """One page of joined measure rows by hospital name then measure, with the unpaged total."""
    limit = clamp_int(limit, 1000, 1, 2000)
    offset = clamp_int(offset, 0, 0, 10_000_000)
    rows = joined
    if state is not None:
        rows = rows.where(F.col("state") == check_state(state))
    page = rows.orderBy(*export_order()).offset(offset).limit(limit).select(*EXPORT_COLS)
    return Page(page, rows.agg(F.count(F.lit(1)).alias("total")), limit, offset)


def export_rows(joined: DataFrame) -> DataFrame:
    """All joined measure rows in export order (the bulk form of the export page)."""
    return joined.orderBy(*export_order()).select(*EXPORT_COLS)


def state_drilldown(hospitals: DataFrame, state: str) -> DataFrame:
    """A state's hospitals, best rated first, then by name."""
    st = _strip(state).upper()
    return (
        hospitals.where(F.col("state") == st)
        .orderBy(F.col("overall_rating").desc_nulls_last(), *_by_name())
        .select("facility_id", "facility_name", "city", "hospital_type", "overall_rating", "emergency_services")
    )
