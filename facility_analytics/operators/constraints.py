"""Table constraints as a job: find the rows that break not-null, key, reference and value rules.

A rule is a name and a condition that must hold; as in SQL CHECK constraints, a condition that is
NULL passes.  Primary-key and foreign-key checks are a grouped count and an anti join, so the
whole check is a few shuffles however large the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The value rules of the typed tables, as SQL conditions.
HOSPITAL_CHECKS = [
    ("facility_id_not_null", "facility_id IS NOT NULL"),
    ("facility_name_not_null", "facility_name IS NOT NULL"),
    ("emergency_services_y_n", "emergency_services IN ('Y', 'N')"),
    ("overall_rating_1_to_5", "overall_rating BETWEEN 1 AND 5"),
]
MEASURE_CHECKS = [
    ("facility_id_not_null", "facility_id IS NOT NULL"),
    ("measure_id_not_null", "measure_id IS NOT NULL"),
    ("compared_to_national_class", "compared_to_national IN ('Better', 'Same', 'Worse', 'Not Available')"),
]
RUN_LOG_CHECKS = [
    ("status_value", "status IN ('RUNNING', 'SUCCESS', 'FAILED')"),
]


def broken_rules(df: DataFrame, rules: list[tuple[str, str]]) -> Column:
    """The names of the rules a row breaks (a NULL condition passes), in rule order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(F.expr(cond), F.lit(True)), F.lit(name)) for name, cond in rules]))


def check_constraints(df: DataFrame, rules: list[tuple[str, str]], key: list[str] | None = None,
                      references: tuple[DataFrame, list[str]] | None = None) -> DataFrame:
    """Rows of ``df`` with the array ``broken`` of every rule they break; rows breaking none are left out.

    ``key`` adds 'primary_key' for rows whose key occurs more than once.  ``references`` is a
    parent table and the columns that must match one of its rows; a row without a match breaks
    'foreign_key' (a NULL column passes, as in SQL).
    """
    out = df
    extra = []
    if key:
        counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
        out = out.join(counts, key, "left")
        extra.append(F.when(F.col("_key_rows") > 1, F.lit("primary_key")))
    if references is not None:
        parent, cols = references
        present = parent.select(*cols).distinct().withColumn("_parent", F.lit(True))
        out = out.join(present, cols, "left")
        any_null = None
        for c in cols:
            n = F.col(c).isNull()
            any_null = n if any_null is None else any_null | n
        extra.append(F.when(F.col("_parent").isNull() & ~any_null, F.lit("foreign_key")))
    broken = F.concat(broken_rules(out, rules), F.array_compact(F.array(*extra)) if extra else F.array().cast("array<string>"))
    return out.withColumn("broken", broken).where(F.size("broken") > 0).drop("_key_rows", "_parent")
