"""Joins of facts to dimensions; adaptive execution broadcasts a small side and splits skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def measures_with_hospital(measures: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every measure row whose hospital exists, with the hospital's descriptive columns."""
    described = ["facility_name", "state", "city", "hospital_type", "emergency_services", "overall_rating"]
    dim = hospitals.select("facility_id", *described)
    return measures.join(dim, "facility_id").select(*measures.columns, *described)
