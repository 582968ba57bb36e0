"""Cleaning jobs: raw text feeds to typed rows, identifier checks and display forms.

Each job is a few chained projections (plus a filter) of native expressions, which Spark runs in
one code-generated stage next to the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.functions import rules as R


def _passthrough(raw: DataFrame, keep_fetched_at: bool) -> list:
    names = ["load_id", "_seq"] + (["fetched_at"] if keep_fetched_at else [])
    return [c for c in names if c in raw.columns]


def _raw_id(keep: bool) -> list:
    return [F.col("facility_id").alias("raw_facility_id")] if keep else []


HOSPITAL_OUT = [
    "facility_id", "facility_name", "address", "city", "state", "zip_code", "phone", "hospital_type",
    "emergency_services", "overall_rating", "latitude", "longitude",
]


def hospital_rows(raw: DataFrame, keep_fetched_at: bool = False, keep_raw_id: bool = False) -> DataFrame:
    """The twelve typed hospital columns of every raw record (ids may be NULL).

    Cleaning runs in stages (text, then parsed values, then typed columns) so each rule is
    evaluated once per value; Spark keeps the stages apart instead of repeating a costly
    expression wherever a later rule reads it.
    """
    keep = _passthrough(raw, keep_fetched_at)
    text = raw.select(
        *keep, *_raw_id(keep_raw_id),
        R.clean_text("facility_id", 10).alias("facility_id"),
        R.clean_text("facility_name", 200).alias("facility_name"),
        R.clean_text("address", 200).alias("address"),
        R.clean_text(R.fallback("citytown", "city"), 100).alias("city"),
        F.upper(R.clean_text("state", 2)).alias("state"),
        R.clean_text("zip_code", 10).alias("zip_code"),
        R.clean_text(R.fallback("telephone_number", "phone"), 20).alias("phone"),
        R.clean_text("hospital_type", 100).alias("hospital_type"),
        R.clean_text("emergency_services").alias("_t_flag"),
        R.clean_text("hospital_overall_rating").alias("_t_rating"),
        R.clean_text("lat").alias("_t_lat"),
        R.clean_text("lng").alias("_t_lng"),
    )
    parsed = text.select(
        *keep, *(["raw_facility_id"] if keep_raw_id else []), *HOSPITAL_OUT[:8],
        R.emergency_flag(F.col("_t_flag")).alias("emergency_services"),
        R.truncated_int(F.col("_t_rating")).alias("_rating"),
        R.rounded_decimal(F.col("_t_lat"), 9, 6).alias("latitude"),
        R.rounded_decimal(F.col("_t_lng"), 9, 6).alias("longitude"),
    )
    rating = F.col("_rating")
    return parsed.select(
        *keep, *(["raw_facility_id"] if keep_raw_id else []), *HOSPITAL_OUT[:9],
        F.when(rating.between(1, 5), rating).alias("overall_rating"), "latitude", "longitude",
    )


def clean_hospitals(raw: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Typed hospital rows; records whose cleaned facility id is NULL are dropped.

    Repeated input rows stay repeated: de-duplication is the load's job (last row per key wins).
    """
    return hospital_rows(raw, keep_fetched_at).where(F.col("facility_id").isNotNull())


MEASURE_OUT = [
    "facility_id", "measure_id", "measure_name", "score", "number_of_patients", "number_returned",
    "compared_to_national", "period_start", "period_end",
]


def measure_rows(raw: DataFrame, count_range: tuple[int, int] | None = None, keep_fetched_at: bool = False,
                 keep_raw_id: bool = False) -> DataFrame:
    """The nine typed measure columns of every raw record, plus ``score_out_of_range``.

    ``count_range=(1, 5)`` reproduces the legacy loader, whose patient counts went through the
    1-to-5 rating parser; by default any integer count is kept.  Staged as in :func:`hospital_rows`.
    """
    keep = _passthrough(raw, keep_fetched_at)
    rid = ["raw_facility_id"] if keep_raw_id else []
    names = ["facility_id", "measure_id", "measure_name", "score", "number_of_patients", "compared_to_national", "start_date", "end_date"]
    stripped = raw.select(
        *keep, *_raw_id(keep_raw_id), *(R.strip(c).alias(c) for c in names),
        R.strip(R.fallback("number_returned", "number_of_patients_returned")).alias("number_returned"),
    )
    text = stripped.select(
        *keep, *rid,
        R.stripped_value("facility_id", 10).alias("facility_id"),
        R.stripped_value("measure_id", 50).alias("measure_id"),
        R.stripped_value("measure_name", 300).alias("measure_name"),
        R.stripped_value("score").alias("_t_score"),
        R.stripped_value("number_of_patients").alias("_t_patients"),
        R.stripped_value("number_returned").alias("_t_returned"),
        R.stripped_value("compared_to_national").alias("_t_cmp"),
        R.stripped_value("start_date").alias("_t_start"),
        R.stripped_value("end_date").alias("_t_end"),
    )
    parsed = text.select(
        *keep, *rid, "facility_id", "measure_id", "measure_name",
        R.finite_double(F.col("_t_score")).alias("_d_score"),
        R.rounded_decimal(F.col("_t_score"), 8, 2).alias("score"),
        R.truncated_int(F.col("_t_patients")).alias("_patients"),
        R.truncated_int(F.col("_t_returned")).alias("_returned"),
        R.comparison_class(F.col("_t_cmp")).alias("compared_to_national"),
        R.parse_date(F.col("_t_start")).alias("period_start"),
        R.parse_date(F.col("_t_end")).alias("period_end"),
    )
    if count_range is None:
        def count(c):
            return c
    else:
        low, high = count_range

        def count(c):
            return F.when(c.between(low, high), c)
    # Always true, but not for Spark to foresee: else a filter on the result would repeat the rules on the raw text.
    computed = F.monotonically_increasing_id() >= 0
    return parsed.select(
        *keep, *rid, "facility_id", "measure_id", "measure_name", "score",
        count(F.col("_patients")).alias("number_of_patients"),
        count(F.col("_returned")).alias("number_returned"),
        "compared_to_national", "period_start", "period_end",
        (F.col("_d_score").isNotNull() & F.col("score").isNull() & computed).alias("score_out_of_range"),
    )


def clean_measures(raw: DataFrame, count_range: tuple[int, int] | None = None,
                   keep_fetched_at: bool = False, flag_score_range: bool = False) -> DataFrame:
    """Typed measure rows; records without a cleaned facility id or measure id are dropped."""
    # Judged on the raw ids, as Spark would repeat all the rules for a filter on cleaned ones.
    rows = measure_rows(raw.where(R.has_value("facility_id") & R.has_value("measure_id")), count_range, keep_fetched_at)
    return rows if flag_score_range else rows.drop("score_out_of_range")


def _reasons(*pairs) -> F.Column:
    """An array of the reason labels whose condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in pairs]))


def validate_hospital_identifiers(raw: DataFrame, valid_states=R.VALID_STATES) -> DataFrame:
    """Normalised facility id and state of every raw hospital record, with the reasons they fail."""
    fid = R.strip("facility_id")
    st = F.upper(R.strip("state"))
    fid_ok = fid.rlike(R.FACILITY_ID_PATTERN)
    st_ok = st.isin(*valid_states)
    return raw.select(
        "load_id",
        "_seq",
        F.when(fid_ok, fid).alias("facility_id"),
        F.when(st_ok, st).alias("state"),
        _reasons(
            ("no_facility_id", F.col("facility_id").isNull()),
            ("bad_facility_id", F.col("facility_id").isNotNull() & ~F.coalesce(fid_ok, F.lit(False))),
            ("no_state", F.col("state").isNull()),
            ("bad_state", F.col("state").isNotNull() & ~F.coalesce(st_ok, F.lit(False))),
        ).alias("reasons"),
    )


def validate_measure_identifiers(raw: DataFrame) -> DataFrame:
    """Normalised facility id and measure id of every raw visit record, with the reasons they fail."""
    fid = R.strip("facility_id")
    mid = R.strip("measure_id")
    fid_ok = fid.rlike(R.FACILITY_ID_PATTERN)
    mid_ok = mid.rlike(R.MEASURE_ID_PATTERN)
    return raw.select(
        "load_id",
        "_seq",
        F.when(fid_ok, fid).alias("facility_id"),
        F.when(mid_ok, mid).alias("measure_id"),
        _reasons(
            ("no_facility_id", F.col("facility_id").isNull()),
            ("bad_facility_id", F.col("facility_id").isNotNull() & ~F.coalesce(fid_ok, F.lit(False))),
            ("no_measure_id", F.col("measure_id").isNull()),
            ("bad_measure_id", F.col("measure_id").isNotNull() & ~F.coalesce(mid_ok, F.lit(False))),
        ).alias("reasons"),
    )


def standardize_contacts(hospitals: DataFrame) -> DataFrame:
    """Title-cased name and city and a '(XXX) XXX-XXXX' phone for every hospital."""
    return hospitals.select(
        "facility_id",
        R.title_case("facility_name").alias("facility_name"),
        R.title_case("city").alias("city"),
        R.display_phone("phone").alias("phone"),
    )
