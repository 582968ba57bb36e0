"""Edge cases of the cleaning rules, one small made-up record per case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from facility_analytics.operators import cleaning
from facility_analytics.plans import replay
from helpers import facility_rows, visit_rows


def clean_h(spark, **fields):
    df = facility_rows(spark, [dict(_seq=1, facility_id="050317", facility_name="X", **fields)])
    return cleaning.clean_hospitals(df).first()


def clean_v(spark, count_range=None, **fields):
    base = dict(_seq=1, facility_id="050317", measure_id="EDV_30_HF")
    base.update(fields)
    return cleaning.clean_measures(visit_rows(spark, [base]), count_range=count_range).first()


@pytest.mark.parametrize("raw,want", [
    ("\ta\n", "a"), (" N/A ", None), ("n/a", "n/a"), ("Not Available", None), (" b　", "b"), ("", None),
])
def test_text_rule(spark, raw, want):
    assert clean_h(spark, address=raw)["address"] == want


def test_state_is_cut_then_upper_cased(spark):
    assert clean_h(spark, state="California")["state"] == "CA"
    assert clean_h(spark, state=" ca ")["state"] == "CA"


@pytest.mark.parametrize("citytown,city,want", [("", "X", "X"), ("N/A", "X", None), (" ", "X", None), (None, "Y", "Y")])
def test_city_fallback_is_judged_before_cleaning(spark, citytown, city, want):
    assert clean_h(spark, citytown=citytown, city=city)["city"] == want


@pytest.mark.parametrize("raw,want", [
    ("4.9", 4), ("5.9", 5), ("1e0", 1), ("0.9", None), ("6", None), ("-1", None), ("nan", None), ("4d", None),
    ("inf", None), ("Not Available", None), ("3.0", 3),
])
def test_rating(spark, raw, want):
    assert clean_h(spark, hospital_overall_rating=raw)["overall_rating"] == want


@pytest.mark.parametrize("raw,want", [
    ("yes", "Y"), ("YES ", "Y"), ("None", "N"), ("Not Available", None), ("not available", "N"), ("true", None),
])
def test_emergency_flag(spark, raw, want):
    assert clean_h(spark, emergency_services=raw)["emergency_services"] == want


def test_coordinates_round_half_up_and_reject_out_of_range(spark):
    r = clean_h(spark, lat="41.1234565", lng="1000")
    assert r["latitude"] == Decimal("41.123457") and r["longitude"] is None


def test_rows_without_id_are_dropped(spark):
    df = facility_rows(spark, [dict(_seq=1, facility_id="N/A"), dict(_seq=2, facility_id=None), dict(_seq=3, facility_id=" 1 ")])
    assert [r["facility_id"] for r in cleaning.clean_hospitals(df).collect()] == ["1"]


@pytest.mark.parametrize("raw,want", [
    ("-18.5", Decimal("-18.50")), ("1e2", Decimal("100.00")), ("Not Applicable", None), ("1e7", None),
    ("12,5", None), ("4d", None), ("2.675", Decimal("2.68")), (" 3 ", Decimal("3.00")),
])
def test_score(spark, raw, want):
    assert clean_v(spark, score=raw)["score"] == want


def test_score_out_of_range_is_flagged(spark):
    df = visit_rows(spark, [dict(_seq=1, facility_id="050317", measure_id="M", score="1e7"),
                            dict(_seq=2, facility_id="050317", measure_id="M", score="NaN")])
    flags = [r["score_out_of_range"] for r in cleaning.clean_measures(df, flag_score_range=True).orderBy("_seq").collect()]
    assert flags == [True, False]


@pytest.mark.parametrize("raw,want,capped", [("3", 3, 3), ("412", 412, None), ("412.0", 412, None), ("1,234", None, None), ("4.9", 4, 4)])
def test_counts(spark, raw, want, capped):
    assert clean_v(spark, number_of_patients=raw)["number_of_patients"] == want
    assert clean_v(spark, count_range=(1, 5), number_of_patients=raw)["number_of_patients"] == capped


def test_returned_count_falls_back_to_the_older_field(spark):
    assert clean_v(spark, number_returned=None, number_of_patients_returned="7")["number_returned"] == 7
    assert clean_v(spark, number_returned="", number_of_patients_returned="7")["number_returned"] == 7
    assert clean_v(spark, number_returned="5", number_of_patients_returned="7")["number_returned"] == 5


@pytest.mark.parametrize("raw,want", [
    ("07/01/2021", dt.date(2021, 7, 1)), ("7/1/2021", dt.date(2021, 7, 1)), ("2021-7-1", dt.date(2021, 7, 1)),
    ("02/30/2021", None), ("07/01/21", None), ("2021-07-01 10:00", None), ("Not Available", None),
])
def test_dates(spark, raw, want):
    assert clean_v(spark, end_date=raw)["period_end"] == want


@pytest.mark.parametrize("raw,want", [
    ("Fewer Days Than Average", "Better"), ("More Days Than Average", "Same"),
    ("Worse Than the National Rate", "Worse"), ("Number of Cases Too Small", "Not Available"),
    ("N/A", None), ("HIGHER THAN EXPECTED", "Worse"), ("Unknown", None), ("No Different Than the National Rate", "Same"),
])
def test_comparison_classes(spark, raw, want):
    assert clean_v(spark, compared_to_national=raw)["compared_to_national"] == want


def test_measure_rows_need_both_ids(spark):
    df = visit_rows(spark, [dict(_seq=1, facility_id="050317", measure_id=""), dict(_seq=2, facility_id=None, measure_id="M"),
                            dict(_seq=3, facility_id="050317", measure_id="edv_30_hf")])
    assert [r["measure_id"] for r in cleaning.clean_measures(df).collect()] == ["edv_30_hf"]


def test_identifier_validation(spark):
    df = facility_rows(spark, [
        dict(_seq=1, facility_id="050317", state=" ca "), dict(_seq=2, facility_id="ab1234", state="AS"),
        dict(_seq=3, facility_id="12345", state=None), dict(_seq=4, facility_id=None, state="TX"),
    ])
    got = {r["_seq"]: (r["facility_id"], r["state"], r["reasons"]) for r in cleaning.validate_hospital_identifiers(df).collect()}
    assert got[1] == ("050317", "CA", [])
    assert got[2] == (None, None, ["bad_facility_id", "bad_state"])
    assert got[3] == (None, None, ["bad_facility_id", "no_state"])
    assert got[4] == (None, "TX", ["no_facility_id"])


def test_measure_identifier_validation(spark):
    df = visit_rows(spark, [dict(_seq=1, facility_id=" 050317 ", measure_id="edv_30_hf"), dict(_seq=2, facility_id="x", measure_id="bad id")])
    got = {r["_seq"]: (r["facility_id"], r["measure_id"], r["reasons"]) for r in cleaning.validate_measure_identifiers(df).collect()}
    assert got[1] == ("050317", "edv_30_hf", [])
    assert got[2] == (None, None, ["bad_facility_id", "bad_measure_id"])


def test_contact_display_forms(spark):
    h = spark.createDataFrame(
        [("1", "BRIAR-GLEN MEDICAL", "ST. MARY'S", "555.123.4567"), ("2", "ÉCOLE  du nord", None, "1 (555) 123-4567"),
         ("3", None, "x", "12345")],
        "facility_id string, facility_name string, city string, phone string",
    )
    got = {r["facility_id"]: r for r in cleaning.standardize_contacts(h).collect()}
    assert got["1"]["facility_name"] == "Briar-Glen Medical" and got["1"]["city"] == "St. Mary's"
    assert got["1"]["phone"] == "(555) 123-4567"
    assert got["2"]["facility_name"] == "École  Du Nord" and got["2"]["phone"] == "(555) 123-4567"
    assert got["3"]["facility_name"] is None and got["3"]["phone"] == "12345"


def test_check_constraints_reports_each_broken_rule(spark):
    from facility_analytics.operators import constraints

    h = spark.createDataFrame(
        [("1", "a", "Y", 3), ("1", None, "X", 9), ("2", "b", None, None)],
        "facility_id string, facility_name string, emergency_services string, overall_rating int",
    )
    got = {(r["facility_id"], r["facility_name"]): r["broken"]
           for r in constraints.check_constraints(h, constraints.HOSPITAL_CHECKS, key=["facility_id"]).collect()}
    assert got[("1", "a")] == ["primary_key"]
    assert got[("1", None)] == ["facility_name_not_null", "emergency_services_y_n", "overall_rating_1_to_5", "primary_key"]
    assert ("2", "b") not in got
    m = spark.createDataFrame([("1", "M"), ("9", "M"), (None, "M")], "facility_id string, measure_id string")
    fk = {r["facility_id"]: r["broken"] for r in constraints.check_constraints(m, [], references=(h, ["facility_id"])).collect()}
    assert fk == {"9": ["foreign_key"]}


def test_java_compiles_the_measure_rules(spark):
    """Java only interprets methods over 8,000 bytes, which takes about twice as long."""
    rows = replay.measure_state(visit_rows(spark, [{"_seq": 1}])).where("facility_id IS NOT NULL")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = rows._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert 1000 < max(sizes) < 7500
